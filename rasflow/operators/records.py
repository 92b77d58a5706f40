"""Raw topic records: topic selection, decoding and de-duplication by position.

A record is named by ``(topic, partition, offset)``; the capture may hold
exact copies of a record, which count once.  De-duplication is the only
shuffle on the ingest path, so callers first project down to the columns
they need and then call :func:`distinct_positions`, so the shuffle carries
only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasflow.functions.text import decode_utf8
from rasflow.schemas import POSITION

DEFAULT_TOPIC = "raw-logs"


def from_kafka_source(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the captured-topic names."""
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        "key", "value",
    )


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hash-partition a scan that yields fewer splits than the cluster has cores.

    Parsing is CPU-bound, so a capture stored in a few unsplittable files
    would otherwise be parsed by a few tasks.  Partitioning by record
    position is also what de-duplication needs, so the later aggregation
    reuses it and no second shuffle is added.  A scan that already has
    enough splits (any large input) is left alone.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *(keys or POSITION))


def select_topic(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return records.filter(F.col("topic") == F.lit(topic))


def decode_messages(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Narrow: one row per captured record of ``topic`` with the value decoded
    as UTF-8 (invalid bytes dropped, not stripped)."""
    return spread(select_topic(records, topic)).select(
        *POSITION, "kafka_ts", decode_utf8(F.col("value")).alias("message"))


def distinct_positions(df: DataFrame) -> DataFrame:
    """Keep one row per record position.

    Copies at one position are identical records, so every column derived
    from them is identical too and a plain ``distinct`` keeps exactly one
    row per position.  It runs as a hash aggregate with map-side
    combining, and when the input is already hash-partitioned by position
    (see :func:`spread`) it adds no shuffle.  Positions are spread evenly,
    so there is no hot key.
    """
    return df.distinct()


def read_kafka_lines(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per distinct record: ``kafka_partition, kafka_offset, kafka_ts, message``."""
    return distinct_positions(decode_messages(records, topic))


def dedupe_records(records: DataFrame) -> DataFrame:
    """Distinct records by ``(topic, kafka_partition, kafka_offset)``, all columns kept."""
    return records.select("topic", *POSITION, "kafka_ts", "key", "value").distinct()
