"""Neighbouring events of the same location: how long it stays silent, and in which order its messages come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasflow.functions.times import utc_micros


def neighbours(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``key, before, after``: each row of a key with the one before it, both as structs that start with ``order``.

    ``order`` names rows uniquely within a key and starts with a timestamp. Rows are sorted by key and day; only each
    day's first and last row are then put in line for the whole key, so that a busy key is shared out among tasks.
    """
    row = F.struct(*order, *[c for c in rows.columns if c != key and c not in order])
    dated = rows.select(key, F.to_date(order[0]).alias("_day"), row.alias("after"))
    within = F.lag("after").over(Window.partitionBy(key, "_day").orderBy("after"))
    days = dated.groupBy(key, "_day").agg(F.min("after").alias("first"), F.max("after").alias("last"))
    across = F.lag("last").over(Window.partitionBy(key).orderBy("_day"))
    return (dated.select(key, within.alias("before"), "after")
            .union(days.select(key, across.alias("before"), F.col("first").alias("after"))).where("before is not null"))


def usual_gaps(gaps: DataFrame) -> DataFrame:
    """``node, usual``: the smallest ``gap`` for which the gaps up to that length cover half of all time, per node.

    Gaps are first added up in classes of about 1 % in length. Only those of the class that reaches the half are sorted.
    """
    classed = gaps.select("node", "gap", F.floor(F.log2("gap") * 64).alias("class"))
    sums = classed.groupBy("node", "class").agg(F.sum("gap").alias("time"))
    upto = F.sum("time").over(Window.partitionBy("node").orderBy("class"))
    total = F.sum("time").over(Window.partitionBy("node"))
    middle = (sums.select("node", "class", (upto - F.col("time")).alias("shorter"), upto.alias("upto"), total.alias("total"))
              .where("2 * upto >= total and 2 * shorter < total").drop("upto"))
    lengths = classed.join(middle, ["node", "class"]).groupBy("node", "gap", "shorter", "total").agg(F.sum("gap").alias("time"))
    reached = F.col("shorter") + F.sum("time").over(Window.partitionBy("node").orderBy("gap"))
    return lengths.withColumn("reached", reached).where("2 * reached >= total").groupBy("node").agg(F.min("gap").alias("usual"))


def silences(events: DataFrame, factor: float = 4.0, min_times: int = 20) -> DataFrame:
    """``node, silent_from, silent_until, usual_gap``: the gaps longer than ``factor`` times the node's usual one.

    ``events`` has ``node, event_time``. The time from a node's last event to the latest of all counts as a gap without
    an end. Nodes with fewer than ``min_times`` distinct times are left out.
    """
    times = events.select("node", "event_time").distinct().checkpoint()
    pairs = neighbours(times, "node", ["event_time"]).select(
        "node", F.col("before.event_time").alias("silent_from"), F.col("after.event_time").alias("silent_until"))
    gaps = pairs.withColumn("gap", utc_micros(F.col("silent_until")) - utc_micros(F.col("silent_from")))
    latest = times.agg(F.max(utc_micros(F.col("event_time")))).first()[0]
    nodes = times.groupBy("node").agg(F.max("event_time").alias("silent_from"), F.count("*").alias("times")).where(F.col("times") >= min_times)
    ends = nodes.select(
        "node", "silent_from", F.lit(None).cast("timestamp_ntz").alias("silent_until"),
        (F.lit(latest).cast("long") - utc_micros(F.col("silent_from"))).alias("gap"))
    usual = usual_gaps(gaps).join(nodes.select("node"), "node")
    return gaps.union(ends).join(usual, "node").where(F.col("gap") > factor * F.col("usual")).select(
        "node", "silent_from", "silent_until", (F.col("usual") / 1_000_000).alias("usual_gap"))


def order_scores(events: DataFrame, learn_until: str) -> DataFrame:
    """Rate each step from one event id to the next at a node by the steps of all nodes before ``learn_until``.

    ``events`` has ``node, event_time, kafka_partition, kafka_offset, event_id``. Steps from ``learn_until`` on are returned:
    ``known`` counts the earlier steps from the same ``previous_id``, and ``share`` is the part of them that led to the same id.
    """
    steps = neighbours(events, "node", ["event_time", "kafka_partition", "kafka_offset"]).select(
        "after.*", F.col("before.event_id").alias("previous_id")).checkpoint()
    early = F.col("event_time") < F.lit(learn_until).cast("timestamp_ntz")
    counts = steps.where(early).groupBy("previous_id", "event_id").agg(F.count("*").alias("same"))
    known = counts.groupBy("previous_id").agg(F.sum("same").alias("known"))
    rated = steps.where(~early).join(known, "previous_id", "left").join(counts, ["previous_id", "event_id"], "left")
    share = F.when(F.col("known").isNotNull(), F.coalesce("same", F.lit(0)) / F.col("known"))
    return rated.select("kafka_partition", "kafka_offset", "previous_id", "event_id",
                        F.coalesce("known", F.lit(0)).alias("known"), share.alias("share"))
