"""Which harmless lines are soon followed by an alert at the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasflow.functions.times import utc_micros
from rasflow.schemas import ALERT, NON_ALERT


def followed_by_alert(lines: DataFrame, window_s: int = 3600) -> DataFrame:
    """Adds ``followed`` to non-alert lines: whether an alert at the same ``node`` comes within ``window_s`` seconds.

    ``lines`` has ``node, event_time, label``. Time is cut into intervals as long as the window. An alert that follows a
    line in time lies in the line's own interval, where the last alert decides, or in the next one, where the first does.
    So each node and interval needs two alert times, however many lines and alerts it has.
    """
    width = window_s * 1_000_000
    timed = lines.withColumn("_us", utc_micros(F.col("event_time")))
    timed = timed.withColumn("_interval", F.expr(f"(_us - pmod(_us, {width})) DIV {width}"))
    alerts = timed.where(F.col("label") == ALERT).groupBy("node", "_interval").agg(
        F.min("_us").alias("first"), F.max("_us").alias("last"))
    # An interval's last alert counts for its own lines, its first one for those of the interval before.
    told = F.expr("array(struct(_interval, last AS _last, CAST(NULL AS BIGINT) AS _next), "
                  "struct(_interval - 1 AS _interval, CAST(NULL AS BIGINT) AS _last, first AS _next))")
    times = alerts.select("node", F.inline(told)).groupBy("node", "_interval").agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    found = timed.where(F.col("label") == NON_ALERT).join(times, ["node", "_interval"], "left")
    followed = F.coalesce(F.col("_last") > F.col("_us"), F.lit(False)) | F.coalesce(F.col("_next") <= F.col("_us") + width, F.lit(False))
    return found.select(*lines.columns, followed.alias("followed"))


def precursor_rates(lines: DataFrame, key: str = "event_id", window_s: int = 3600) -> DataFrame:
    """Per ``key``: non-alert lines, those followed by an alert, their share, and its ratio to the share of all lines."""
    counts = followed_by_alert(lines, window_s).groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("followed").alias("followed"))
    everything = Window.partitionBy()  # over one row for each key
    share = F.col("followed") / F.col("lines")
    overall = F.sum("followed").over(everything) / F.sum("lines").over(everything)
    return counts.select(key, "lines", "followed", share.alias("followed_share"), F.try_divide(share, overall).alias("lift"))
