"""Gap-based sessions that stay balanced when one key holds most rows.

A session ends when the next event of the same key comes more than
``gap`` after the previous one.  Events in one time bucket of width
``gap`` are always less than ``gap`` apart, so each non-empty bucket lies
inside one session.  The job therefore:

1. aggregates events per ``(key, bucket)`` into first time, last time and
   count - a partial aggregation, combined map-side, so a hot key is split
   across all tasks by time;
2. orders each key's buckets (at most one per ``gap`` of elapsed time, no
   matter how many events) and starts a new session where the previous
   non-empty bucket ended more than ``gap`` earlier;
3. sums the buckets of each session.

No task ever holds a key's raw events, only its bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasflow.functions.times import epoch_ntz, utc_micros


def gap_sessions(events: DataFrame, key: str, time: str, gap_s: int) -> DataFrame:
    """One row per session: ``key, session_start, session_end, events``.

    ``time`` is a zone-less timestamp; a gap of exactly ``gap_s`` keeps the
    session open.
    """
    gap_us = gap_s * 1_000_000
    micros = utc_micros(F.col(time))
    buckets = (events.select(key, micros.alias("us"))
               .groupBy(key, F.floor(F.col("us") / F.lit(gap_us)).alias("bucket"))
               .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"),
                    F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(key).orderBy("bucket")
    starts = buckets.withColumn(
        "new_session",
        F.coalesce((F.col("first_us") - F.lag("last_us").over(w) > F.lit(gap_us)).cast("int"), F.lit(1)))
    numbered = starts.withColumn("session", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy(key, "session").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.sum("n").alias("events"))
    return sessions.select(
        key,
        F.timestamp_add("MICROSECOND", F.col("first_us"), epoch_ntz()).alias("session_start"),
        F.timestamp_add("MICROSECOND", F.col("last_us"), epoch_ntz()).alias("session_end"),
        F.col("events").cast("bigint").alias("events"))
