"""Publishing raw lines to a message topic.

The topic sink is Kafka (Spark's ``kafka`` data source, which takes the
target topic from each row's ``topic`` column).  Where no broker is
configured, records go to a topic folder instead: Parquet files of
``topic, value`` partitioned by topic, which keeps the same rows and can
be replayed later.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TopicSink:
    """Where published records go: ``bootstrap_servers`` for Kafka, else ``folder``."""

    bootstrap_servers: str | None = None
    folder: str | None = None

    def __post_init__(self):
        if not (self.bootstrap_servers or self.folder):
            raise ValueError("a topic sink needs bootstrap servers or a folder")


def as_records(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Bare records: the target ``topic`` (a fixed one, or the row's) and the value bytes, no key."""
    t = F.lit(topic) if topic is not None else F.col("topic")
    return df.select(t.alias("topic"), F.col("value").cast("binary").alias("value"))


def publish(records: DataFrame, sink: TopicSink, batch: str | None = None) -> None:
    """Publish ``topic, value`` records.

    Kafka writes are at-least-once.  In a topic folder each write lands in
    its own ``batch=`` sub-folder; writing the same batch again (a replayed
    micro-batch) replaces that batch's files instead of adding copies.
    """
    if sink.bootstrap_servers:
        (records.write.format("kafka")
         .option("kafka.bootstrap.servers", sink.bootstrap_servers).save())
        return
    name = batch if batch is not None else f"once-{uuid.uuid4().hex[:12]}"
    records.write.mode("overwrite").partitionBy("topic").parquet(f"{sink.folder}/batch={name}")


def read_published(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Records published to a topic folder, as ``topic, value``."""
    return spark.read.option("basePath", sink.folder).parquet(sink.folder).select("topic", "value")
