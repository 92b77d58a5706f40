"""Batch jobs that write tables: landing, archiving, publishing, storing events.

Library functions here take explicit paths.  The ``(spark, root)``
functions run a job against a data folder, write under the session's
shared folder and read the written tables back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.forest import Forest
from rasflow.functions.templates import Template
from rasflow.functions.text import decode_utf8, strip_ascii
from rasflow.functions.times import instant_to_utc_ntz
from rasflow.operators import records as rec
from rasflow.operators.events import label_lines, stored_event_features, structured_records, to_event_rows
from rasflow.operators.records import spread
from rasflow.operators.scoring import score
from rasflow.operators.structure import accepted_only, fence, rejected_only, structure_lines, type_fields
from rasflow.plans.dashboards import EVENT_IDENTITY
from rasflow.schemas import EVENT_COLUMNS, LINE_FIELDS, PARSED_LOGS_FEATURES, POSITION
from rasflow.session import new_work_path
from rasflow.sinks import store
from rasflow.sinks.archive import archive_rows, read_archive, time_parts, write_archive
from rasflow.sinks.topic import TopicSink, as_records, publish, read_published
from rasflow.sources.tables import Tables

P = POSITION


# --- landing tables ------------------------------------------------------------

def land_rows(spark: SparkSession, path: str, rows: DataFrame, required: list[str],
              quarantine_path: str) -> DataFrame:
    """Store rows with a surrogate ``id`` and load time ``create_at``.

    Rows with a null in a ``required`` column break the table's NOT NULL rule:
    they are written to ``quarantine_path`` instead.  Each part is read and
    written on its own, without a copy of all rows in between: the few nulls
    are a filter that reaches the scan.  Returns the stored table.
    """
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    rows.filter(~ok).write.mode("append").parquet(quarantine_path)
    store.append_with_ids(spark, path, rows.filter(ok).withColumn("create_at", F.localtimestamp()))
    return spark.read.parquet(path)


def land_raw_logs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw records into the raw line table (message decoded, not stripped)."""
    t = Tables(spark, root)
    work = new_work_path(spark, "land_raw_logs")
    messages = rec.read_kafka_lines(t.log_records).select("message")
    stored = land_rows(spark, f"{work}/raw_logs", messages, ["message"], f"{work}/quarantine")
    return stored.select("id", "message", "create_at")


def land_test_raw_logs(spark: SparkSession, root: str) -> DataFrame:
    """Labelled lines into the labelled line table, pairs kept as given."""
    t = Tables(spark, root)
    work = new_work_path(spark, "land_test_raw_logs")
    pairs = t.labelled_lines.select("message", "label")
    stored = land_rows(spark, f"{work}/test_raw_logs", pairs, ["message", "label"], f"{work}/quarantine")
    return stored.select("id", "message", "label", "create_at")


def parsed_log_rows(t: Tables) -> DataFrame:
    """Model inputs of every accepted line with its event time, in the feature table's order."""
    feats = _features_with_time(t)
    return feats.select(F.col("event_time").alias("timestamp"),
                        F.col("eventId").alias("eventID"), *PARSED_LOGS_FEATURES[1:])


def _features_with_time(t: Tables) -> DataFrame:
    from rasflow.operators.events import with_event_ids
    from rasflow.operators.features import add_features
    from rasflow.plans.lines import _accepted

    lines = type_fields(_accepted(t, ["node", "type", "component", "level", "content", "date", "time"]))
    return add_features(with_event_ids(lines, t.templates), keep=["event_time"])


def land_parsed_logs(spark: SparkSession, root: str) -> DataFrame:
    """Features of every accepted line into the feature table."""
    t = Tables(spark, root)
    work = new_work_path(spark, "land_parsed_logs")
    stored = land_rows(spark, f"{work}/parsed_logs", parsed_log_rows(t), ["eventID"], f"{work}/quarantine")
    return stored.select("id", "timestamp", *PARSED_LOGS_FEATURES, "create_at")


# --- archive and topic -----------------------------------------------------------

def archive_records(records: DataFrame, path: str) -> None:
    """Write distinct non-null records as stripped text lines, one folder per minute of delivery."""
    distinct = rec.distinct_positions(records.select("topic", *P, "kafka_ts", "value"))
    rows = (distinct.filter(F.col("value").isNotNull())
            .select(strip_ascii(decode_utf8(F.col("value"))).alias("message"), "kafka_ts"))
    write_archive(archive_rows(rows, "message", "kafka_ts"), path, arrivals=records.select(*time_parts(F.col("kafka_ts"))))


def archive_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = f"{new_work_path(spark, 'archive_raw_lines')}/archive"
    archive_records(t.log_records, path)
    return read_archive(spark, path)


def write_kafka_lines_to(records: DataFrame, sink: TopicSink) -> None:
    """Publish each distinct non-null record, value unchanged and no key, to its row's topic."""
    distinct = rec.distinct_positions(records.filter(F.col("value").isNotNull()).select("topic", *P, "value"))
    publish(as_records(distinct), sink)


def write_kafka_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sink = TopicSink(folder=f"{new_work_path(spark, 'write_kafka_lines')}/topic")
    write_kafka_lines_to(t.log_records, sink)
    return read_published(spark, sink)


# --- event store jobs -------------------------------------------------------------

def append_events(spark: SparkSession, store_path: str, events: DataFrame) -> DataFrame:
    """Append event rows to the store with fresh surrogate ids; returns the whole store."""
    store.append_with_ids(spark, store_path, events.select(*EVENT_COLUMNS))
    return store.read_store(spark, store_path)


def dedupe_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Rewrite the store keeping, per group of copies, the row with the smallest id."""
    stored = store.read_store_with_batches(spark, store_path)
    first = stored.groupBy(*EVENT_IDENTITY).agg(
        F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in ("time", "batch")])
    store.rewrite_store(store_path, first.select(*stored.columns))
    return store.read_store(spark, store_path)


def relabel_rows(stored: DataFrame, templates: list[Template], forest: Forest) -> DataFrame:
    """Every stored row (as struct ``_row``) with a fresh ``p_alert`` and ``label``.

    Features come from the stored node, type, component, level and content;
    the whole row rides along, so re-labelling is one narrow pass.
    """
    nested = stored.select(F.struct(*[F.col(c) for c in stored.columns]).alias("_row"),
                           "node", "type", "component", "level", "content")
    feats = stored_event_features(nested, templates, keep=["_row"])
    return score(feats, forest, ["_row"])


def relabel_store(spark: SparkSession, store_path: str, templates: list[Template], forest: Forest) -> DataFrame:
    """Re-score every stored event and update its label by id; other columns stay as stored.

    Returns ``id, old_label, label``.
    """
    stored = store.read_store_with_batches(spark, store_path)
    scored = relabel_rows(stored, templates, forest).checkpoint()
    updated = scored.select(*[F.col("label") if c == "label" else F.col("_row")[c].alias(c)
                              for c in stored.columns])
    store.rewrite_store(store_path, updated)
    return scored.select(F.col("_row.id").alias("id"), F.col("_row.label").alias("old_label"), "label")


def backfill_events(spark: SparkSession, records: DataFrame, templates: list[Template], forest: Forest,
                    store_path: str, rejects_path: str, from_date: str | None = None,
                    to_date: str | None = None, delivery_margin_days: int | None = None) -> None:
    """Reprocess captured lines whose date is in [from_date, to_date] and merge by source record.

    The store is partitioned by date, so only the dates in the range are
    read and rewritten.  Rejected lines have no date; those delivered on the
    dates of the range (UTC) go to ``rejects_path``.
    The line's date is only known after parsing, so by default every record
    is parsed.  With ``delivery_margin_days`` the capture is first limited to
    records delivered within that many days around the range, which lets a
    capture partitioned by delivery time skip the rest; use it only when no
    line reaches the topic more than that margin before or after its date.
    """
    if delivery_margin_days is not None and (from_date or to_date):
        margin = F.expr(f"INTERVAL {int(delivery_margin_days)} DAYS")
        delivered = F.to_date(F.col("kafka_ts"))
        if from_date:
            records = records.filter(delivered >= F.lit(from_date).cast("date") - margin)
        if to_date:
            records = records.filter(delivered <= F.lit(to_date).cast("date") + margin)
    lines = fence(structured_records(records).select(*P, "kafka_ts", "line", "reject_reason", *LINE_FIELDS))

    def in_range(day: Column) -> Column:
        after = day >= F.lit(from_date).cast("date") if from_date else F.lit(True)
        return after & (day <= F.lit(to_date).cast("date") if to_date else F.lit(True))

    # Rejected and accepted lines are told apart before copies are dropped: either moves only what it needs.
    rejected = rejected_only(lines).filter(in_range(F.to_date(instant_to_utc_ntz(F.col("kafka_ts")))))
    rec.distinct_positions(rejected.select(*P, F.col("line").alias("message"), "reject_reason")).write.mode("overwrite").parquet(rejects_path)
    accepted = fence(rec.distinct_positions(accepted_only(lines).select(*P, *LINE_FIELDS)))
    events = label_lines(type_fields(accepted).filter(in_range(F.col("date"))), templates, forest, keep=[*P, *LINE_FIELDS])
    store.merge_by_key(spark, store_path, events.select(*P, *EVENT_COLUMNS), P, partition_col="date")


def score_log_lines(lines: DataFrame, templates: list[Template], forest: Forest,
                    events_path: str, rejects_path: str) -> DataFrame:
    """Structure, label and store log-file lines; rejects go aside with their reason."""
    structured = structure_lines(spread(lines, ["message"]), "message", strip=False).checkpoint()
    rejected_only(structured).select("message", "reject_reason").write.mode("overwrite").parquet(rejects_path)
    typed = type_fields(accepted_only(structured).select(*LINE_FIELDS))
    events = to_event_rows(label_lines(typed, templates, forest, keep=LINE_FIELDS))
    events.write.mode("overwrite").parquet(events_path)
    return lines.sparkSession.read.parquet(events_path)

