"""Dashboard reports over stored events (``event_logs``).

Each report is a single grouped count with partial aggregation before the
shuffle, so a hot key (one node or level holding a large share of rows)
is combined map-side and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rasflow.functions.locations import digits_or_minus_one, location_columns, location_parts
from rasflow.functions.times import epoch_seconds_text_to_ntz, utc_micros
from rasflow.operators.events import logs_view as _logs_view
from rasflow.operators.sessions import gap_sessions
from rasflow.schemas import ALERT
from rasflow.sources.tables import Tables

# Copies of a stored event agree on everything but id and processing time.
EVENT_IDENTITY = ["timestamp", "date", "node", "nodeRepeat", "type", "component", "level", "content", "label"]


def logs_view(spark: SparkSession, root: str, alert: bool | None = None) -> DataFrame:
    """Stored events with the dashboards' boolean alert flag."""
    return _logs_view(Tables(spark, root).event_logs, alert)


def alert_status_counts(view: DataFrame) -> DataFrame:
    status = F.when(F.col("is_alert"), F.lit("Alert")).otherwise(F.lit("Non-Alert"))
    return view.groupBy(status.alias("alert_status")).agg(F.count(F.lit(1)).alias("count"))


def alert_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Alerts against everything else (a null flag counts as Non-Alert)."""
    return alert_status_counts(logs_view(spark, root))


def count_by(view: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key`` (null is its own row), largest first, ties by key."""
    return (view.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(key).asc_nulls_last()))


def level_distribution(spark: SparkSession, root: str) -> DataFrame:
    return count_by(logs_view(spark, root), "level")


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    return count_by(logs_view(spark, root), "type")


def component_distribution(spark: SparkSession, root: str) -> DataFrame:
    return count_by(logs_view(spark, root), "component")


def alert_level_breakdown(spark: SparkSession, root: str, alert: bool = True) -> DataFrame:
    return count_by(logs_view(spark, root, alert), "level")


def alert_type_breakdown(spark: SparkSession, root: str, alert: bool = True) -> DataFrame:
    return count_by(logs_view(spark, root, alert), "type")


def alert_component_breakdown(spark: SparkSession, root: str, alert: bool = True) -> DataFrame:
    return count_by(logs_view(spark, root, alert), "component")


def daily_alert_counts_of(events: DataFrame) -> DataFrame:
    label = F.col("label")
    agg = events.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(label == ALERT).alias("alerts"),
        F.count_if(label.isNotNull() & (label != ALERT)).alias("non_alerts"),
        F.count_if(label.isNull()).alias("unscored"))
    return agg.withColumn("unscored_share", F.col("unscored") / F.col("events"))


def daily_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stored date: events, alerts, non-alerts, unscored and the unscored share."""
    return daily_alert_counts_of(Tables(spark, root).event_logs)


def top_alert_nodes(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` nodes with most stored alerts; ties broken by node."""
    events = Tables(spark, root).event_logs
    counts = (events.filter((F.col("label") == ALERT) & F.col("node").isNotNull())
              .groupBy("node").agg(F.count(F.lit(1)).alias("alerts")))
    order = [F.col("alerts").desc(), F.col("node").asc()]
    # A top-n: each partition keeps its best n before the final merge.
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "node", "alerts")


def rack_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and alerts rolled up: total, per rack, per rack and midplane."""
    events = Tables(spark, root).event_logs.withColumn("_parts", location_parts(F.col("node")))
    parts = location_columns(F.col("_parts"))
    coded = events.select(
        digits_or_minus_one(parts["rack"]).alias("rack"),
        digits_or_minus_one(parts["midplane"]).alias("midplane"),
        (F.col("label") == ALERT).alias("is_alert"))
    agg = coded.rollup("rack", "midplane").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_alert")).alias("alerts"),
        F.grouping_id().alias("gid"))
    rollup = (F.when(F.col("gid") == 0, F.lit("midplane"))
              .when(F.col("gid") == 1, F.lit("rack")).otherwise(F.lit("total")))
    return agg.select(rollup.alias("rollup"), "rack", "midplane", "events", "alerts")


def duplicate_groups(events: DataFrame) -> DataFrame:
    """Groups of copies (all identity columns equal, nulls equal): smallest id and size."""
    return (events.groupBy(*EVENT_IDENTITY)
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_id", "copies"))


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_groups(Tables(spark, root).event_logs)


def alert_times(events: DataFrame) -> DataFrame:
    """Stored alerts with a node and an all-digit epoch timestamp, as UTC times."""
    t = epoch_seconds_text_to_ntz(F.col("timestamp"))
    return (events.filter((F.col("label") == ALERT) & F.col("node").isNotNull())
            .select("node", t.alias("alert_time"))
            .filter(F.col("alert_time").isNotNull()))


def node_alert_sessions(spark: SparkSession, root: str, gap_s: int = 1800) -> DataFrame:
    """Per node, alerts grouped into sessions split by quiet gaps over ``gap_s`` seconds."""
    alerts = alert_times(Tables(spark, root).event_logs)
    return gap_sessions(alerts, "node", "alert_time", gap_s).select(
        "node", "session_start", "session_end", F.col("events").alias("alerts"))


def alert_bursts(spark: SparkSession, root: str, min_alerts: int = 5, window_s: int = 600) -> DataFrame:
    """(node, ten-minute window) pairs with at least ``min_alerts`` alerts."""
    alerts = alert_times(Tables(spark, root).event_logs)
    micros = utc_micros(F.col("alert_time"))
    step = window_s * 1_000_000
    start = F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(step)),
                            F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (alerts.groupBy("node", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("alerts"))
            .filter(F.col("alerts") >= min_alerts))


def approx_distinct_nodes_per_day(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct nodes per stored date, plus exact event count."""
    events = Tables(spark, root).event_logs
    return events.groupBy("date").agg(
        F.approx_count_distinct("node", rsd=0.01).cast("double").alias("nodes_estimate"),
        F.count(F.lit(1)).alias("events"))


# --- the same results in DuckDB SQL (tables registered under their names), for tests -------------

LOGS_VIEW_SQL = """
SELECT id, CASE WHEN label IS NULL THEN NULL ELSE label = 'Alert' END AS is_alert, level, type, component
FROM event_logs
"""

ALERT_DISTRIBUTION_SQL = """
SELECT CASE WHEN label = 'Alert' THEN 'Alert' ELSE 'Non-Alert' END AS alert_status, count(*) AS count
FROM event_logs GROUP BY 1
"""

LEVEL_DISTRIBUTION_SQL = """
SELECT level, count(*) AS count FROM event_logs GROUP BY level ORDER BY count DESC, level ASC NULLS LAST
"""

TYPE_DISTRIBUTION_SQL = """
SELECT type, count(*) AS count FROM event_logs GROUP BY type ORDER BY count DESC, type ASC NULLS LAST
"""

COMPONENT_DISTRIBUTION_SQL = """
SELECT component, count(*) AS count FROM event_logs GROUP BY component
ORDER BY count DESC, component ASC NULLS LAST
"""

ALERT_LEVEL_BREAKDOWN_SQL = """
SELECT level, count(*) AS count FROM event_logs WHERE label = 'Alert'
GROUP BY level ORDER BY count DESC, level ASC NULLS LAST
"""

ALERT_TYPE_BREAKDOWN_SQL = """
SELECT type, count(*) AS count FROM event_logs WHERE label = 'Alert'
GROUP BY type ORDER BY count DESC, type ASC NULLS LAST
"""

ALERT_COMPONENT_BREAKDOWN_SQL = """
SELECT component, count(*) AS count FROM event_logs WHERE label = 'Alert'
GROUP BY component ORDER BY count DESC, component ASC NULLS LAST
"""

DAILY_ALERT_COUNTS_SQL = """
SELECT date, count(*) AS events,
       count(*) FILTER (WHERE label = 'Alert') AS alerts,
       count(*) FILTER (WHERE label IS NOT NULL AND label <> 'Alert') AS non_alerts,
       count(*) FILTER (WHERE label IS NULL) AS unscored,
       (count(*) FILTER (WHERE label IS NULL))::DOUBLE / count(*) AS unscored_share
FROM event_logs GROUP BY date
"""

TOP_ALERT_NODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, node) AS INTEGER) AS rank, node, alerts
FROM (SELECT node, count(*) AS alerts FROM event_logs
      WHERE label = 'Alert' AND node IS NOT NULL GROUP BY node)
ORDER BY alerts DESC, node LIMIT 20
"""

RACK_ALERT_COUNTS_SQL = r"""
WITH parts AS (
  SELECT regexp_extract(node, '^R([0-9]+)(?:-M(\w+))?', 1) AS r,
         regexp_extract(node, '^R([0-9]+)(?:-M(\w+))?', 2) AS m,
         label = 'Alert' AS is_alert
  FROM event_logs
), coded AS (
  SELECT coalesce(CASE WHEN regexp_full_match(r, '[0-9]+') THEN TRY_CAST(r AS INTEGER) END, -1) AS rack,
         coalesce(CASE WHEN regexp_full_match(m, '[0-9]+') THEN TRY_CAST(m AS INTEGER) END, -1) AS midplane,
         is_alert
  FROM parts
)
SELECT CASE grouping(rack, midplane) WHEN 0 THEN 'midplane' WHEN 1 THEN 'rack' ELSE 'total' END AS rollup,
       CASE WHEN grouping(rack) = 0 THEN rack END AS rack,
       CASE WHEN grouping(midplane) = 0 THEN midplane END AS midplane,
       count(*) AS events, count(*) FILTER (WHERE is_alert) AS alerts
FROM coded GROUP BY ROLLUP (rack, midplane)
"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT min(id) AS first_id, count(*) AS copies FROM event_logs
GROUP BY timestamp, date, node, nodeRepeat, type, component, level, content, label
HAVING count(*) >= 2
"""

NODE_ALERT_SESSIONS_SQL = """
WITH alerts AS (
  SELECT node, CAST(timestamp AS BIGINT) AS t FROM event_logs
  WHERE label = 'Alert' AND node IS NOT NULL AND regexp_full_match(timestamp, '[0-9]+')
), flagged AS (
  SELECT node, t, CASE WHEN t - lag(t) OVER (PARTITION BY node ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new_session
  FROM alerts
), numbered AS (
  SELECT node, t, sum(new_session) OVER (PARTITION BY node ORDER BY t RANGE UNBOUNDED PRECEDING) AS s
  FROM flagged
)
SELECT node, CAST(to_timestamp(min(t)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS session_start,
       CAST(to_timestamp(max(t)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS session_end, count(*) AS alerts
FROM numbered GROUP BY node, s
"""

ALERT_BURSTS_SQL = """
SELECT node, CAST(to_timestamp(t // 600 * 600) AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start, count(*) AS alerts
FROM (SELECT node, CAST(timestamp AS BIGINT) AS t FROM event_logs
      WHERE label = 'Alert' AND node IS NOT NULL AND regexp_full_match(timestamp, '[0-9]+'))
GROUP BY node, t // 600 HAVING count(*) >= 5
"""
