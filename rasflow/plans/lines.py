"""Batch jobs over the captured raw-line topic (``log_records``).

Every job reads whole tables from a data folder.  The common shape is:
decode and structure each captured record (narrow), project to the columns
the job needs, drop repeated captures of a position (one shuffle, carrying
only those columns), then match, featurise, score and aggregate.  Template
dictionary is compiled into the projections, and the forest is walked by a
pandas UDF, so labelling adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.times import floor_ntz, utc_micros
from rasflow.operators import records as rec
from rasflow.operators.events import features_of, label_lines, structured_records, to_event_rows
from rasflow.operators import features as feat
from rasflow.operators.features import one_hot_columns, ordinal_columns
from rasflow.operators.matching import (
    assign_event_ids as _assign, assign_event_ids_compat as _assign_compat,
    extract_template_params as _extract,
)
from rasflow.operators.structure import accepted_only, fence, structured_only, type_fields
from rasflow.schemas import ALERT, FEATURES, LINE_FIELDS, POSITION
from rasflow.session import new_work_path
from rasflow.sources.tables import Tables

P = POSITION
#: The fields that a line's label depends on.
SCORED = ["node", "type", "component", "level", "content"]


def _distinct_lines(t: Tables, cols: list[str]) -> DataFrame:
    """Distinct structured records with ``reject_reason`` and ``cols`` (plus the position)."""
    lines = structured_records(t.log_records)
    wanted = [c for c in cols if c not in P and c != "reject_reason"]
    return fence(rec.distinct_positions(lines.select(*P, "reject_reason", *wanted)))


def _accepted(t: Tables, cols: list[str]) -> DataFrame:
    """Distinct accepted lines with ``cols`` (plus the position)."""
    return accepted_only(_distinct_lines(t, cols)).drop("reject_reason")


def derived_records(t: Tables, fields: list[str], derive: Callable[[DataFrame], DataFrame], results: list[str]) -> DataFrame:
    """``results`` that ``derive`` works out of each distinct accepted line, with the line's position.

    Copies of a record are dropped by their position and results, so the
    shuffle carries those and not the text they come from.  The fence keeps
    later filters above that shuffle, so that plans which use the results
    several times work them out once.
    """
    lines = structured_records(t.log_records).select(*P, "reject_reason", *[f for f in fields if f not in P])
    accepted = accepted_only(fence(lines)).drop("reject_reason")
    return fence(rec.distinct_positions(derive(accepted).select(*P, *[r for r in results if r not in P])))


def structure_logs(spark: SparkSession, root: str) -> DataFrame:
    """Nine text fields per structurable line (dates are not checked here)."""
    lines = _distinct_lines(Tables(spark, root), LINE_FIELDS)
    return structured_only(lines).select(*P, *LINE_FIELDS)


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record with its stripped line and first failing reason (null if accepted).

    The lines are written in one pass; the folder ``rejected=true`` is the quarantine.
    """
    path = f"{new_work_path(spark, 'split_rejects')}/lines"
    write_split(_distinct_lines(Tables(spark, root), ["line"]).select(*P, F.col("line").alias("message"), "reject_reason"), path)
    return spark.read.parquet(path).drop("rejected")


def write_split(lines: DataFrame, path: str) -> None:
    """Write lines to ``path``, those with a ``reject_reason`` to a folder of their own."""
    lines.withColumn("rejected", F.col("reject_reason").isNotNull()).write.partitionBy("rejected").parquet(path)


def type_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines with a DATE, the processing time and the line's own event time."""
    t = Tables(spark, root)
    typed = type_fields(_accepted(t, LINE_FIELDS))
    return typed.select(*P, *LINE_FIELDS, "event_time")


def assign_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """First matching template id per accepted line (0 when none matches)."""
    t = Tables(spark, root)
    return _assign(_accepted(t, ["content"]), t.templates).select(*P, "content", "event_id")


def assign_event_ids_compat(spark: SparkSession, root: str) -> DataFrame:
    """Compatibility mode: template ids under literal equality only (``<*>`` matches itself)."""
    t = Tables(spark, root)
    return _assign_compat(_accepted(t, ["content"]), t.templates).select(*P, "content", "event_id")


def extract_template_params(spark: SparkSession, root: str) -> DataFrame:
    """Matched template id and the text under each of its wildcards."""
    t = Tables(spark, root)
    return _extract(_accepted(t, ["content"]), t.templates).select(*P, "template_id", "params")


def decompose_locations(spark: SparkSession, root: str) -> DataFrame:
    """Rack, midplane, node type and number, I/O role, job slot, unit and channel per line."""
    t = Tables(spark, root)
    return feat.decompose_locations(_accepted(t, ["node"])).select(
        *P, "node", "rack", "midplane", "node_type", "node_no", "control_IO", "jid", "uid", "channel")


def encode_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """Location parts and type as integers, -1 for anything missing."""
    t = Tables(spark, root)
    parts = feat.decompose_locations(_accepted(t, ["node", "type"]))
    return parts.select(*P, *[c.alias(n) for n, c in ordinal_columns().items()])


def encode_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Channel, component and level indicators."""
    t = Tables(spark, root)
    parts = feat.decompose_locations(_accepted(t, ["node", "component", "level"]))
    return parts.select(*P, *[c.alias(n) for n, c in one_hot_columns().items()])


def _features(t: Tables, compat: bool) -> DataFrame:
    return derived_records(t, SCORED, lambda lines: features_of(lines, t.templates, P, compat), FEATURES)


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """The 30 model inputs per accepted line, in model order."""
    return _features(Tables(spark, root), compat=False)


def build_features_compat(spark: SparkSession, root: str) -> DataFrame:
    """Compatibility mode: the 30 inputs with literal-only template ids, the I/O
    role ``I`` not recognised, and lines with an unlisted node number left out."""
    return _features(Tables(spark, root), compat=True)


def score_events(spark: SparkSession, root: str) -> DataFrame:
    """Forest score and label per accepted line."""
    t = Tables(spark, root)
    return derived_records(t, SCORED, lambda lines: label_lines(lines, t.templates, t.forest, keep=P), ["p_alert", "label"])


def labelled_events(t: Tables) -> DataFrame:
    """Accepted lines with typed fields, event time, position and label."""
    typed = type_fields(_accepted(t, LINE_FIELDS))
    keep = [*P, *LINE_FIELDS, "event_time"]
    return label_lines(typed, t.templates, t.forest, keep=keep)


def to_event_rows_plan(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored event columns per accepted line."""
    return to_event_rows(labelled_events(Tables(spark, root)))


# --- reports over the raw lines ------------------------------------------------

def template_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Lines and alerts per event id, including ids no line matches and id 0."""
    t = Tables(spark, root)
    scored = derived_records(t, SCORED, lambda lines: label_lines(lines, t.templates, t.forest, P, with_event_id=True),
                             ["eventId", "label"])
    counts = scored.groupBy(F.col("eventId").alias("event_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("label") == ALERT).alias("alerts"))
    ids = (t.event_templates
           .select(F.substring_index("template_id", "E", -1).try_cast("int").alias("event_id"),
                   "template_id", "ordinal")
           .groupBy("event_id").agg(F.min_by("template_id", "ordinal").alias("template_id")))
    zero = spark.createDataFrame([(0, None)], "event_id int, template_id string")
    dictionary = ids.unionByName(zero)
    # Both sides have at most one row per event id in the dictionary.
    joined = dictionary.join(counts, "event_id", "full")
    return joined.select(
        "event_id", "template_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"))


def unmatched_contents(spark: SparkSession, root: str) -> DataFrame:
    """Contents no template matches, with line count, distinct nodes and first time."""
    t = Tables(spark, root)
    lines = type_fields(_accepted(t, ["content", "node", "time", "date"]))
    unmatched = _assign(lines, t.templates).filter(F.col("event_id") == 0)
    return unmatched.groupBy("content").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("node").alias("nodes"),
        F.min("event_time").alias("first_time"))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    distinct = _distinct_lines(Tables(spark, root), [])
    return (distinct.filter(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("records")))


def _lagged(t: Tables) -> DataFrame:
    lines = type_fields(_accepted(t, ["kafka_ts", "node", "time", "date"]))
    return (lines.filter(F.col("event_time").isNotNull())
            .withColumn("lag_us", F.unix_micros("kafka_ts") - utc_micros(F.col("event_time"))))


def ingestion_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the line's own time: records, min / max / mean delivery lag in seconds."""
    lagged = _lagged(Tables(spark, root))
    agg = lagged.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("lag_us").alias("min_us"), F.max("lag_us").alias("max_us"),
        F.sum("lag_us").alias("sum_us"))
    return agg.select(
        "day", "records",
        (F.col("min_us") / 1e6).alias("min_lag_s"),
        (F.col("max_us") / 1e6).alias("max_lag_s"),
        (F.col("sum_us") / F.col("records") / 1e6).alias("mean_lag_s"))


def late_records(spark: SparkSession, root: str, threshold_s: float = 600.0) -> DataFrame:
    """Lines delivered more than ``threshold_s`` seconds after they were written."""
    lagged = _lagged(Tables(spark, root))
    return (lagged.filter(F.col("lag_us") > F.lit(int(threshold_s * 1_000_000)))
            .select(*P, "node", "event_time", "kafka_ts", (F.col("lag_us") / 1e6).alias("lag_s")))


def dedupe_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the captured records to a table, each topic position once."""
    path = f"{new_work_path(spark, 'dedupe_log_records')}/log_records"
    rec.dedupe_records(Tables(spark, root).log_records).write.parquet(path)
    return spark.read.parquet(path)


def hourly_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and alerts per hour of the lines' own time (null time is its own row)."""
    t = Tables(spark, root)
    events = derived_records(t, [*SCORED, "date", "time"], lambda lines: label_lines(
        type_fields(lines), t.templates, t.forest, keep=[*P, "event_time"]), ["event_time", "label"])
    return events.groupBy(floor_ntz(F.col("event_time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("label") == ALERT).alias("alerts"))


def node_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = type_fields(_accepted(t, ["node", "time", "date"]))
    return lines.groupBy("node").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))



# --- approximate reports -------------------------------------------------------

def approx_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery lag per topic partition.

    ``percentile_approx`` keeps a bounded quantile sketch per group (relative
    rank error 1/accuracy), merged across tasks; it returns observed values.
    """
    lagged = _lagged(Tables(spark, root)).withColumn("lag_s", F.col("lag_us") / 1e6)
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], 10000)
    agg = lagged.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select("kafka_partition", "records",
                      F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s"))


def approx_top_templates(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent event ids among accepted lines, with their counts.

    Counting per event id is a partial aggregation whose result is bounded by
    the dictionary size, so the counts are exact (well within the allowed
    error) and the top-k is taken over a table of at most that many rows.
    """
    t = Tables(spark, root)
    ids = derived_records(t, ["content"], lambda lines: _assign(lines, t.templates), ["event_id"])
    counts = ids.groupBy("event_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return counts.orderBy(F.col("lines_estimate").desc(), F.col("event_id").asc()).limit(k)


# --- the same results in DuckDB SQL (tables registered under their names), for tests -------------

DEDUPE_LOG_RECORDS_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, kafka_ts, key, value
FROM log_records
"""


def daily_template_share(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day of the lines and event id: accepted lines and their share of the day.

    Shows how the mix of messages moves from day to day and how much of
    each day no template covers (event id 0), which tells when the
    dictionary needs new templates.  The day totals come from a window
    over the per-(day, id) counts, at most one row per template and day.
    """
    from pyspark.sql import Window

    t = Tables(spark, root)
    ids = derived_records(t, ["content", "date", "time"], lambda lines: _assign(type_fields(lines), t.templates),
                          ["date", "event_id"])
    counts = (ids.groupBy("date", "event_id")
              .agg(F.count(F.lit(1)).alias("lines")))
    day = Window.partitionBy("date")
    return counts.select("date", "event_id", "lines",
                         (F.col("lines") / F.sum("lines").over(day)).alias("share"))


# Raw lines structured in DuckDB SQL: invalid UTF-8 is dropped by rewriting
# the hex form of each value, keeping whole valid sequences and dropping any
# other byte; the line rules follow with string functions and RE2 patterns.
_VALID_UTF8_HEX = (r"([0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
                   r"|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
                   r"|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}|F[1-3](?:[89AB][0-9A-F]){3}"
                   r"|F48[0-9A-F](?:[89AB][0-9A-F]){2})|[0-9A-F]{2}")
_WS, _NWS = r"[ \t\n\x0B\f\r]", r"[^ \t\n\x0B\f\r]"
_HEAD = (rf"^([0-9]+){_WS}+([0-9]{{4}}\.[0-9]{{2}}\.[0-9]{{2}}){_WS}+({_NWS}+){_WS}+"
         rf"([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{2}}\.[0-9]+)(?:{_WS}+({_NWS}+))?")
_TAIL = rf"(?s)^({_NWS}+){_WS}+({_NWS}+){_WS}*(.*)$"
_LOCATION = r"^R([0-9]+)(?:-M(\w+))?(?:-([NL])(\w+))?(?:-([CI]))?(?::J([0-9]+))?(?:-U([0-9]+))?(?:-([A-Z]))?"

LINES_SQL = f"""
WITH records AS (
  SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM log_records WHERE topic = 'raw-logs'
), decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         decode(unhex(regexp_replace(hex(value), '{_VALID_UTF8_HEX}', '\\1', 'g'))) AS message
  FROM records
), stripped AS (
  SELECT *, regexp_replace(message, '^{_WS}+|{_WS}+$', '', 'g') AS line FROM decoded
), counted AS (
  SELECT *, (length(line) - length(replace(line, ' RAS ', ''))) // 5 AS n_ras,
         (length(line) - length(replace(line, ' NULL ', ''))) // 6 AS n_null,
         strpos(line, ' RAS ') AS p_ras, strpos(line, ' NULL ') AS p1
  FROM stripped
), with_second AS (
  SELECT *, p1 + 5 + strpos(substr(line, p1 + 6), ' NULL ') AS p2 FROM counted
), with_third AS (
  SELECT *, p2 + 5 + strpos(substr(line, p2 + 6), ' NULL ') AS p3 FROM with_second
), split AS (
  SELECT *, CASE WHEN n_ras = 1 THEN p_ras WHEN n_ras > 1 THEN NULL WHEN n_null = 1 THEN p1
                 WHEN n_null = 3 THEN p3 END AS cut
  FROM with_third
), parts AS (
  SELECT *, CASE WHEN cut IS NOT NULL THEN (CASE WHEN n_ras = 1 THEN 'RAS' ELSE 'NULL' END) END AS kind,
         substr(line, 1, cut - 1) AS head,
         substr(line, cut + CASE WHEN n_ras = 1 THEN 5 ELSE 6 END) AS tail
  FROM split
), fields AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, line, kind,
         regexp_matches(tail, '{_TAIL}') AS tail_ok, regexp_matches(head, '{_HEAD}') AS head_ok,
         regexp_extract(head, '{_HEAD}', 1) AS ts, regexp_extract(head, '{_HEAD}', 2) AS d,
         regexp_extract(head, '{_HEAD}', 3) AS node, regexp_extract(head, '{_HEAD}', 4) AS tm,
         regexp_extract(head, '{_HEAD}', 5) AS rep,
         regexp_extract(tail, '{_TAIL}', 1) AS comp, regexp_extract(tail, '{_TAIL}', 2) AS lvl,
         regexp_extract(tail, '{_TAIL}', 3) AS body
  FROM parts
), judged AS (
  SELECT *, CASE WHEN line IS NULL OR kind IS NULL THEN 'marker'
                 WHEN NOT tail_ok THEN 'tail'
                 WHEN NOT head_ok THEN 'head'
                 WHEN try_strptime(d, '%Y.%m.%d') IS NULL OR d LIKE '0000%' THEN 'date' END AS reject_reason
  FROM fields
)
SELECT kafka_partition, kafka_offset, kafka_ts, line, reject_reason,
       CASE WHEN reject_reason IS NULL OR reject_reason = 'date' THEN ts END AS "timestamp",
       CASE WHEN reject_reason IS NULL OR reject_reason = 'date' THEN d END AS date,
       CASE WHEN reject_reason IS NULL OR reject_reason = 'date' THEN node END AS node,
       CASE WHEN reject_reason IS NULL OR reject_reason = 'date' THEN tm END AS "time",
       CASE WHEN reject_reason IS NULL OR reject_reason = 'date'
            THEN CASE WHEN node = '-' OR rep = '' THEN '-' ELSE rep END END AS "nodeRepeat",
       CASE WHEN reject_reason IS NULL OR reject_reason = 'date' THEN kind END AS type,
       CASE WHEN reject_reason IS NULL OR reject_reason = 'date' THEN comp END AS component,
       CASE WHEN reject_reason IS NULL OR reject_reason = 'date' THEN lvl END AS level,
       CASE WHEN reject_reason IS NULL OR reject_reason = 'date' THEN body END AS content,
       CASE WHEN reject_reason IS NULL THEN
         try_strptime(substr(tm, 1, 19), '%Y-%m-%d-%H.%M.%S')::TIMESTAMP
         + to_microseconds(CAST(rpad(substr(tm, 21, 6), 6, '0') AS BIGINT)) END AS event_time
FROM judged
"""

SPLIT_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, line AS message, reject_reason FROM ({LINES_SQL})
"""

STRUCTURE_LOGS_SQL = f"""
SELECT kafka_partition, kafka_offset, "timestamp", date, node, "time", "nodeRepeat", type, component, level, content
FROM ({LINES_SQL}) WHERE reject_reason IS NULL OR reject_reason = 'date'
"""

REJECT_REASON_COUNTS_SQL = f"""
SELECT reject_reason, count(*) AS records FROM ({LINES_SQL}) WHERE reject_reason IS NOT NULL GROUP BY 1
"""

NODE_FIRST_LAST_SEEN_SQL = f"""
SELECT node, count(*) AS lines, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({LINES_SQL}) WHERE reject_reason IS NULL GROUP BY node
"""

INGESTION_LAG_STATS_SQL = f"""
WITH lagged AS (
  SELECT CAST(event_time AS DATE) AS day,
         epoch_us(kafka_ts) - epoch_us(event_time::TIMESTAMP) AS lag_us
  FROM ({LINES_SQL}) WHERE reject_reason IS NULL AND event_time IS NOT NULL
)
SELECT day, count(*) AS records, min(lag_us) / 1e6 AS min_lag_s, max(lag_us) / 1e6 AS max_lag_s,
       sum(lag_us) / count(*) / 1e6 AS mean_lag_s
FROM lagged GROUP BY day
"""

LATE_RECORDS_SQL = f"""
SELECT kafka_partition, kafka_offset, node, event_time, kafka_ts,
       (epoch_us(kafka_ts) - epoch_us(event_time::TIMESTAMP)) / 1e6 AS lag_s
FROM ({LINES_SQL})
WHERE reject_reason IS NULL AND event_time IS NOT NULL
  AND epoch_us(kafka_ts) - epoch_us(event_time::TIMESTAMP) > 600000000
"""

DECOMPOSE_LOCATIONS_SQL = f"""
SELECT kafka_partition, kafka_offset, node,
       nullif(regexp_extract(node, '{_LOCATION}', 1), '') AS rack,
       nullif(regexp_extract(node, '{_LOCATION}', 2), '') AS midplane,
       nullif(regexp_extract(node, '{_LOCATION}', 3), '') AS node_type,
       nullif(regexp_extract(node, '{_LOCATION}', 4), '') AS node_no,
       nullif(regexp_extract(node, '{_LOCATION}', 5), '') AS "control_IO",
       nullif(regexp_extract(node, '{_LOCATION}', 6), '') AS jid,
       nullif(regexp_extract(node, '{_LOCATION}', 7), '') AS uid,
       nullif(regexp_extract(node, '{_LOCATION}', 8), '') AS channel
FROM ({LINES_SQL}) WHERE reject_reason IS NULL
"""

ASSIGN_EVENT_IDS_SQL = f"""
WITH accepted AS (SELECT kafka_partition, kafka_offset, content FROM ({LINES_SQL}) WHERE reject_reason IS NULL),
patterns AS (
  SELECT template_id, ordinal,
         replace(replace(replace(replace(template, '\\', '\\\\'), '%', '\\%'), '_', '\\_'), '<*>', '%') AS pattern
  FROM event_templates
), firsts AS (
  SELECT a.kafka_partition, a.kafka_offset, min(p.ordinal) AS ordinal
  FROM accepted a JOIN patterns p ON a.content LIKE p.pattern ESCAPE '\\'
  GROUP BY a.kafka_partition, a.kafka_offset
)
SELECT a.kafka_partition, a.kafka_offset, a.content,
       coalesce(CAST(regexp_extract(p.template_id, 'E([0-9]+)$', 1) AS INTEGER), 0) AS event_id
FROM accepted a
LEFT JOIN firsts f ON f.kafka_partition = a.kafka_partition AND f.kafka_offset = a.kafka_offset
LEFT JOIN patterns p ON p.ordinal = f.ordinal
"""


def _digits_sql(x: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS INTEGER) END, -1)"


FEATURES_SQL = f"""
WITH ids AS ({ASSIGN_EVENT_IDS_SQL}),
parts AS (
  SELECT l.kafka_partition, l.kafka_offset, l.node, l.type, l.component, l.level, l.event_time, i.event_id,
         nullif(regexp_extract(l.node, '{_LOCATION}', 1), '') AS p_rack,
         nullif(regexp_extract(l.node, '{_LOCATION}', 2), '') AS p_midplane,
         nullif(regexp_extract(l.node, '{_LOCATION}', 3), '') AS p_node_type,
         nullif(regexp_extract(l.node, '{_LOCATION}', 4), '') AS p_node_no,
         nullif(regexp_extract(l.node, '{_LOCATION}', 5), '') AS p_control,
         nullif(regexp_extract(l.node, '{_LOCATION}', 6), '') AS p_jid,
         nullif(regexp_extract(l.node, '{_LOCATION}', 7), '') AS p_uid,
         nullif(regexp_extract(l.node, '{_LOCATION}', 8), '') AS p_channel
  FROM ({LINES_SQL}) l
  JOIN ids i ON i.kafka_partition = l.kafka_partition AND i.kafka_offset = l.kafka_offset
  WHERE l.reject_reason IS NULL
)
SELECT kafka_partition, kafka_offset, event_time,
       {_digits_sql('p_rack')} AS rack, {_digits_sql('p_midplane')} AS midplane,
       CASE p_node_type WHEN 'N' THEN 0 WHEN 'L' THEN 1 ELSE -1 END AS node_type,
       CASE WHEN regexp_full_match(p_node_no, '[0-9A-F]') THEN strpos('0123456789ABCDEF', p_node_no) - 1
            WHEN p_node_no = 'd' THEN 13 ELSE -1 END AS node_no,
       CASE p_control WHEN 'C' THEN 0 WHEN 'I' THEN 1 ELSE -1 END AS "control_IO",
       {_digits_sql('p_jid')} AS jid, {_digits_sql('p_uid')} AS uid,
       CASE WHEN type = 'RAS' THEN 1 ELSE 0 END AS type,
       event_id AS "eventId",
""" + ",\n".join(
    [f"       CASE WHEN p_channel = '{v}' THEN 1 ELSE 0 END AS \"channel_{v}\"" for v in "ACDES"]
    + [f"       CASE WHEN component = '{v}' THEN 1 ELSE 0 END AS \"component_{v}\""
       for v in ["APP", "BGLMASTER", "CMCS", "DISCOVERY", "HARDWARE", "KERNEL", "LINKCARD", "MMCS", "MONITOR",
                 "SERV_NET"]]
    + [f"       CASE WHEN level = '{v}' THEN 1 ELSE 0 END AS \"level_{v}\""
       for v in ["ERROR", "FAILURE", "FATAL", "INFO", "SEVERE", "WARNING"]]) + "\nFROM parts\n"

_FEATURE_NAMES = ["rack", "midplane", "node_type", "node_no", "control_IO", "jid", "uid", "type", "eventId",
                  "channel_A", "channel_C", "channel_D", "channel_E", "channel_S",
                  "component_APP", "component_BGLMASTER", "component_CMCS", "component_DISCOVERY",
                  "component_HARDWARE", "component_KERNEL", "component_LINKCARD", "component_MMCS",
                  "component_MONITOR", "component_SERV_NET",
                  "level_ERROR", "level_FAILURE", "level_FATAL", "level_INFO", "level_SEVERE", "level_WARNING"]
_QUOTED = ", ".join(f'"{f}"' for f in _FEATURE_NAMES)

BUILD_FEATURES_SQL = f"SELECT kafka_partition, kafka_offset, {_QUOTED} FROM ({FEATURES_SQL})"

ENCODE_ORDINALS_SQL = (f"SELECT kafka_partition, kafka_offset, rack, midplane, node_type, node_no, \"control_IO\", "
                       f"jid, uid, type FROM ({FEATURES_SQL})")

ENCODE_ONE_HOT_SQL = ("SELECT kafka_partition, kafka_offset, "
                      + ", ".join(f'"{f}"' for f in _FEATURE_NAMES[9:]) + f" FROM ({FEATURES_SQL})")

# Every tree walked from its root for every line: one recursive step per level.
SCORE_EVENTS_SQL = f"""
WITH RECURSIVE inputs AS (SELECT * FROM ({FEATURES_SQL})),
walk AS (
  SELECT i.kafka_partition, i.kafka_offset, f.tree, f.node, f.feature, f.threshold, f."left", f."right", f.p_alert
  FROM inputs i JOIN alert_forest f ON f.node = 0
  UNION ALL
  SELECT w.kafka_partition, w.kafka_offset, f.tree, f.node, f.feature, f.threshold, f."left", f."right", f.p_alert
  FROM walk w
  JOIN inputs i ON i.kafka_partition = w.kafka_partition AND i.kafka_offset = w.kafka_offset
  JOIN alert_forest f ON f.tree = w.tree AND f.node = CASE WHEN (CASE w.feature """ + " ".join(
    f"WHEN '{f}' THEN i.\"{f}\"" for f in _FEATURE_NAMES) + """ END) <= w.threshold THEN w."left" ELSE w."right" END
  WHERE w.feature IS NOT NULL AND w.threshold IS NOT NULL AND w."left" IS NOT NULL AND w."right" IS NOT NULL
), sums AS (
  SELECT kafka_partition, kafka_offset, sum(CASE WHEN feature IS NULL THEN p_alert END) AS s,
         count(CASE WHEN feature IS NULL THEN p_alert END) AS k
  FROM walk WHERE feature IS NULL OR threshold IS NULL OR "left" IS NULL OR "right" IS NULL
  GROUP BY kafka_partition, kafka_offset
), trees AS (SELECT count(DISTINCT tree) AS n FROM alert_forest)
SELECT i.kafka_partition, i.kafka_offset,
       CASE WHEN s.k = (SELECT n FROM trees) THEN s.s / (SELECT n FROM trees) END AS p_alert,
       CASE WHEN s.k = (SELECT n FROM trees) THEN
         CASE WHEN s.s > (SELECT n FROM trees) / 2.0 THEN 'Alert' ELSE 'Non-alert' END END AS label
FROM inputs i LEFT JOIN sums s ON s.kafka_partition = i.kafka_partition AND s.kafka_offset = i.kafka_offset
"""

TEMPLATE_FREQUENCY_SQL = f"""
WITH scored AS (
  SELECT f."eventId" AS event_id, s.label
  FROM ({FEATURES_SQL}) f JOIN ({SCORE_EVENTS_SQL}) s
    ON s.kafka_partition = f.kafka_partition AND s.kafka_offset = f.kafka_offset
), counts AS (
  SELECT event_id, count(*) AS lines, count(*) FILTER (WHERE label = 'Alert') AS alerts FROM scored GROUP BY 1
), dictionary AS (
  SELECT CAST(regexp_extract(template_id, 'E([0-9]+)$', 1) AS INTEGER) AS event_id,
         arg_min(template_id, ordinal) AS template_id
  FROM event_templates GROUP BY 1
  UNION ALL SELECT 0, NULL
)
SELECT coalesce(d.event_id, c.event_id) AS event_id, d.template_id,
       coalesce(c.lines, 0) AS lines, coalesce(c.alerts, 0) AS alerts
FROM dictionary d FULL OUTER JOIN counts c ON c.event_id = d.event_id
"""

HOURLY_ALERT_COUNTS_SQL = f"""
SELECT date_trunc('hour', f.event_time) AS hour, count(*) AS lines, count(*) FILTER (WHERE s.label = 'Alert') AS alerts
FROM ({FEATURES_SQL}) f JOIN ({SCORE_EVENTS_SQL}) s
  ON s.kafka_partition = f.kafka_partition AND s.kafka_offset = f.kafka_offset
GROUP BY 1
"""

UNMATCHED_CONTENTS_SQL = f"""
SELECT l.content, count(*) AS lines, count(DISTINCT l.node) AS nodes, min(l.event_time) AS first_time
FROM ({LINES_SQL}) l
JOIN ({ASSIGN_EVENT_IDS_SQL}) i ON i.kafka_partition = l.kafka_partition AND i.kafka_offset = l.kafka_offset
WHERE l.reject_reason IS NULL AND i.event_id = 0
GROUP BY l.content
"""


def node_alert_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per node and calendar day of the lines: lines, forest alerts, alerts per
    thousand lines, and the node's own rate over all days for comparison.

    ``ratio`` is the day's rate over the node's overall rate (null when the
    node never alerts), so a location whose alert rate jumps stands out.
    Counts are aggregated per (node, day) first; the node totals come from
    a window over those rows, at most one per day, however many lines a hot
    node writes.
    """
    from pyspark.sql import Window

    t = Tables(spark, root)
    events = derived_records(t, [*SCORED, "date", "time"], lambda lines: label_lines(
        type_fields(lines), t.templates, t.forest, keep=[*P, "node", "date"]), ["node", "date", "label"])
    daily = events.groupBy("node", F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("label") == ALERT).alias("alerts"))
    node = Window.partitionBy("node")
    rate = F.col("alerts") * 1000.0 / F.col("lines")
    baseline = F.sum("alerts").over(node) * 1000.0 / F.sum("lines").over(node)
    out = daily.select("node", "day", "lines", "alerts", rate.alias("alerts_per_1000"),
                       baseline.alias("node_alerts_per_1000"))
    return out.withColumn("ratio", F.when(F.col("node_alerts_per_1000") > 0,
                                          F.col("alerts_per_1000") / F.col("node_alerts_per_1000")))
