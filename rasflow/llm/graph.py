"""Groups of linked items, found with joins and aggregations only.

Nodes are 64-bit numbers. No group is ever gathered in one task: a node's neighbours are only ever
reduced to their minimum, which Spark combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasflow.llm.storage import stored

#: Members outside a bucket's largest group that are compared with all others, whatever else they share.
CROWD = 16


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links to ``(node, component)``, component being the smallest node of the group.

    Alternates the large-star and small-star steps: each node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones. The links turn into stars around the smallest node of
    each group after a number of steps that grows with the logarithm of the longest chain. Nodes
    without a link to another node do not appear. An empty input gives an empty result.
    """
    links = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b"))))
        links = stored(small.distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if before == state:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _crowds(labelled: DataFrame) -> DataFrame:
    """``bucket, n, apart, largest``: members, those outside the bucket's largest group, and that group, where there are any."""
    return labelled.groupBy("bucket", "group").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("apart"),
        F.max_by("group", F.struct("n", "group")).alias("largest")).where("apart > 0")


def _meetings(labelled: DataFrame, crowds: DataFrame) -> DataFrame:
    """All pairs ``(node, sketch)`` and ``(other, its)`` of a bucket with a member outside the largest group and one of another group."""
    open_members = labelled.join(crowds.select("bucket", "largest"), "bucket")
    other = labelled.select("bucket", F.col("node").alias("other"), F.col("group").alias("theirs"), F.col("sketch").alias("its"))
    return (open_members.where("group <> largest").join(other, "bucket")
            .where("group <> theirs and (theirs = largest or node < other)"))


def link_buckets(buckets: DataFrame, compare: Callable[[DataFrame], DataFrame], threshold: float, turns: int = 2,
                 sketches: DataFrame | None = None, keys: Callable[[DataFrame], DataFrame] | None = None, likely: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Groups of similar nodes among those that share a bucket: ``(node, component)``.

    ``buckets`` holds ``(bucket, node)``, every pair once; ``compare`` adds ``similarity`` to pairs ``(a, b)``, and pairs of
    at least ``threshold`` are linked. In each turn, every bucket compares one of its members with all members of other
    groups: first the one that shares the fullest buckets, which tends to be the text that others were copied from, then
    ones outside the bucket's largest group. So the work of a turn grows with the members, not with their pairs.

    After the turns, few members are left outside the largest groups. Those of buckets with up to ``CROWD`` of them meet all
    members of other groups. Those of fuller buckets, where a common phrase brings unrelated nodes together, meet the ones
    with which they share a second bucket too. That one may be full as well; other common buckets bring them together anyway.

    With ``keys``, no pair is left out there: it gives ``(bucket, node)`` for a table of ``node``, such that two similar nodes
    always share a bucket. Only buckets of up to ``CROWD`` members compare all their pairs then; the members of all others
    meet in the buckets of their keys.

    With ``sketches``, ``(node, sketch)``, only pairs whose sketches are ``likely`` similar are compared.
    """
    buckets = buckets.repartition("bucket")  # once, for the counts and for the members
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
    shared = stored(buckets.join(sizes.where("low < high").select("bucket", "n"), "bucket"), "shared")
    central = shared.groupBy("node").agg(F.sum(F.log2("n")).alias("central"))
    known = central.withColumn("sketch", F.lit(0)) if sketches is None else central.join(sketches, "node")
    members = stored(shared.join(known, "node").select("bucket", "n", "node", "central", "sketch"), "members")
    labelled, stars, done = members.withColumn("group", F.col("node")), None, None
    met = ["node", "sketch", "other", "its"]
    for turn in range(turns + 1):
        crowds = stored(_crowds(labelled), "crowds") if turn else None  # at first, every member is a group of its own
        if turn == turns:
            crowd = F.col("apart" if keys is None else "n") > CROWD
            few = _meetings(labelled, crowds.where(~crowd))
            many = labelled.join(crowds.where(crowd).select("bucket"), "bucket", "left_semi")
            if keys is None:
                second = many.select("node", F.col("bucket").alias("second"))
                closer = many.join(second, "node").where("bucket < second").select(
                    F.xxhash64("bucket", "second").alias("bucket"), "node", "sketch", "group")
            else:
                many = stored(many.select("node", "sketch", "group").distinct(), "crowded")
                closer = keys(many.select("node")).join(many, "node").select("bucket", "node", "sketch", "group")
            closer = stored(closer, "closer")
            pairs = few.select(*met).union(_meetings(closer, _crowds(closer)).select(*met))
        else:
            candidates = labelled.join(crowds.select("bucket", "largest"), "bucket").where("group <> largest") if turn else labelled
            pivots = candidates.groupBy("bucket").agg(
                F.max(F.struct("central", "node", "group", "sketch")).alias("pivot")).select(
                "bucket", F.col("pivot.node").alias("other"), F.col("pivot.group").alias("theirs"), F.col("pivot.sketch").alias("its"))
            pairs = labelled.join(pivots, "bucket").where("group <> theirs").select(*met)
        if likely is not None:
            pairs = pairs.where(likely(F.col("sketch"), F.col("its")))
        pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        compared = stored(compare(pairs if done is None else pairs.join(done, ["a", "b"], "left_anti")), "compared")
        links = compared.where(F.col("similarity") >= threshold).select("a", "b")
        stars = connected_components(links if stars is None else links.union(stars.toDF("a", "b")))
        done = compared.select("a", "b") if done is None else done.union(compared.select("a", "b"))
        if turn < turns:
            # The first turn has compared the only pair of a bucket of two.
            labelled = members.where("n > 2").join(stars, "node", "left").select(
                "bucket", "node", "central", "sketch", F.coalesce("component", "node").alias("group"))
    return stars
