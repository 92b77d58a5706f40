"""Minute-partitioned text archive of raw lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.times import instant_to_utc_ntz

ARCHIVE_PARTS = ["year", "month", "day", "hour", "minute"]


def time_parts(ts: Column) -> list[Column]:
    """Year, month, day, hour and minute of an instant, in UTC whatever the session zone."""
    utc = instant_to_utc_ntz(ts)
    return [F.year(utc).alias("year"), F.month(utc).alias("month"), F.dayofmonth(utc).alias("day"),
            F.hour(utc).alias("hour"), F.minute(utc).alias("minute")]


def archive_rows(df: DataFrame, message: str, ts: str) -> DataFrame:
    return df.select(F.col(message).alias("value"), *time_parts(F.col(ts)))


def by_minute(rows: DataFrame, arrivals: DataFrame | None = None, file_lines: int = 500_000) -> DataFrame:
    """``rows`` dealt out by minute, so that a write makes one file for each, and more for minutes of over ``file_lines`` lines.

    So several tasks share a burst. ``arrivals`` has the minutes of the rows, or of more, where they are cheaper to count
    than ``rows``. The number of tasks is fixed, because adaptive execution goes by bytes and would let one task create
    the files of thousands of quiet minutes.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bursts = ((rows if arrivals is None else arrivals).groupBy(*ARCHIVE_PARTS).agg(F.count(F.lit(1)).alias("_lines"))
              .where(F.col("_lines") > file_lines))
    files = F.coalesce(F.ceil(F.col("_lines") / file_lines), F.lit(1))
    dealt = rows.join(F.broadcast(bursts), ARCHIVE_PARTS, "left").withColumn("_file", F.pmod(F.xxhash64("value"), files))
    return dealt.repartition(tasks, *ARCHIVE_PARTS, "_file").select(*rows.columns)


def write_archive(rows: DataFrame, path: str, mode: str = "append", arrivals: DataFrame | None = None) -> None:
    """Write ``value`` as text lines under ``year=/month=/day=/hour=/minute=`` folders.

    The number of files follows the minutes, not the number of tasks; tasks commit their files directly (committer
    algorithm 2), which matters when a write creates one folder per minute.
    """
    (by_minute(rows, arrivals).write.mode(mode)
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy(*ARCHIVE_PARTS).text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive back as ``year, month, day, hour, minute, message``."""
    return spark.read.option("basePath", path).text(path).select(
        *[F.col(p).cast("int").alias(p) for p in ARCHIVE_PARTS], F.col("value").alias("message"))
