"""Near-duplicate embeddings, found with random spherical-cap filters and verified exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.graph import connected_components
from rasflow.llm.storage import stored
from rasflow.sources.tables import read_table

COSINE = 0.95
#: Share of the pairs right at the threshold that have a filter in common, whatever the number of vectors.
RECALL = 0.99
#: Filters that a vector passes, about what ``RECALL`` takes for up to 20 million vectors, and vectors that pass a filter.
#: The number of filters follows from both.
FILTERS_PER_VECTOR, VECTORS_PER_FILTER = 64, 300
#: Vectors that one comparison loads at a time; fuller filters are compared in several blocks.
BLOCK = 1000


def code_size(vectors: int) -> int:
    """Codewords per half: their pairs are the filters, and there are enough to keep the filters' shares of vectors even."""
    return max(16, round((vectors * FILTERS_PER_VECTOR / VECTORS_PER_FILTER) ** 0.5))


@cache
def product_code(dimensions: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the unit codewords of both halves of the rotated space."""
    draw = np.random.default_rng(dimensions)
    rotation = np.linalg.qr(draw.normal(size=(dimensions, dimensions)))[0]
    half = dimensions // 2
    halves = [draw.normal(size=(size, n)) for n in (half, dimensions - half)]
    first, second = (h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves)
    return rotation, first, second


@cache
def least_sum(dimensions: int, size: int, threshold: float, pairs: int = 1000) -> float:
    """The sum of products from which a vector passes a filter, so that ``RECALL`` of all pairs at the threshold share one.

    Random pairs are drawn right at the threshold. Each has a highest limit at which both still pass the same filter.
    """
    draw = np.random.default_rng(size)
    rotation, first, second = product_code(dimensions, size)
    half = dimensions // 2
    a, b = draw.normal(size=(2, pairs, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = threshold * a + (1 - threshold**2) ** 0.5 * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    x, y = (np.stack([v @ rotation[:, part] @ code.T for v in (a, b)], 1)
            for part, code in ((slice(half), first), (slice(half, None), second)))
    highest = []
    for own_x, own_y in zip(x, y):
        mean_x, mean_y = own_x.mean(0), own_y.mean(0)
        reached = (own_x[:, mean_x.argmax()] + own_y[:, mean_y.argmax()]).min() - 1e-9
        rows, columns = mean_x >= reached - mean_y.max(), mean_y >= reached - mean_x.max()  # no other pair is better
        highest.append((own_x[:, rows, None] + own_y[:, None, columns]).min(0).max())
    return float(np.quantile(highest, 1 - RECALL))


def passed_filters(unit: np.ndarray, size: int, threshold: float = COSINE) -> list[np.ndarray]:
    """For each unit vector, the filters whose direction it is close to.

    A filter's direction joins a codeword of either half, so the products with the codewords are computed once
    and the list of good pairs is read off their sums. Every vector passes at least its best filter.
    """
    dimensions = unit.shape[1]
    rotation, first, second = product_code(dimensions, size)
    turned = unit @ rotation
    half = dimensions // 2
    a, b = turned[:, :half] @ first.T, turned[:, half:] @ second.T
    least = least_sum(dimensions, size, threshold)
    found = []
    for x, y in zip(a, b):
        limit = min(least, x.max() + y.max())
        rows = np.flatnonzero(x >= limit - y.max())  # the others cannot reach the limit with any partner
        i, j = np.nonzero(x[rows, None] + y >= limit)
        found.append(rows[i] * size + j)
    return found


def compare_block(left: np.ndarray, right: np.ndarray, allowed: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of at least ``threshold``, in double precision, among the ``allowed`` ones."""
    return (left @ right.T >= threshold) & allowed


def near_vectors(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    Two vectors are linked if a filter that both pass brings them together and their cosine is at least ``threshold``.
    Equal vectors are always linked and take part as one. Vectors that are null, empty, zero or hold a null or
    non-finite number link with nothing and are their own component; so are vectors of another length to each other.
    """
    numbers = F.col("embedding").cast("array<double>")
    valid = F.coalesce(F.exists(numbers, lambda x: x != 0) & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.when(valid, numbers).alias("embedding"),
                                 F.when(valid, F.xxhash64(numbers)).alias("node")), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    distinct = (rows.join(nodes, ["node", "vec_id"]).dropDuplicates(["node"]).select("node", "copies", "embedding"))
    size = code_size(nodes.count())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.array(v, float) for v in batch["embedding"].to_pylist()]
            filters: list = [None] * len(lists)
            for length in {len(v) for v in lists}:
                at = [i for i, v in enumerate(lists) if len(v) == length]
                block = np.stack([lists[i] for i in at])
                block /= np.abs(block).max(1, keepdims=True)
                block /= np.linalg.norm(block, axis=1, keepdims=True)
                for i, unit, passed in zip(at, block, passed_filters(block, size, threshold)):
                    lists[i], filters[i] = unit, passed * 65536 + length % 65536
            yield pa.RecordBatch.from_arrays([batch["node"], batch["copies"], pa.array([v.tobytes() for v in lists], pa.binary()),
                                              pa.array(filters, pa.list_(pa.int64()))], names=["node", "copies", "unit", "filters"])

    decoded = stored(distinct.mapInArrow(decode, "node long, copies long, unit binary, filters array<long>"), "filters")
    passed = decoded.select("*", F.explode("filters").alias("filter"))
    blocks = passed.groupBy("filter").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    placed = passed.join(blocks, "filter").withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "filter", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "unit", "filters")

    def link(key: tuple, table: pa.Table) -> pa.Table:
        here, low, high = (k.as_py() for k in key)
        table = table.combine_chunks()
        node, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
        order = np.argsort(node)
        node, copies, own = node[order], copies[order], own[order]
        unit = np.stack([np.frombuffer(table["unit"][int(i)].as_py()) for i in order])
        filters = [table["filters"][int(i)].values.to_numpy() for i in order]
        allowed = np.triu(np.ones((len(node), len(node)), bool), 1)
        if low != high:
            allowed &= own[:, None] != own
        near = compare_block(unit, unit, allowed, threshold)
        for i, j in zip(*np.nonzero(near)):  # a pair counts in the first filter that both pass
            if np.intersect1d(filters[i], filters[j], assume_unique=True)[0] != here:
                near[i, j] = False
        near |= near.T
        links = near @ copies
        label = np.arange(len(node))
        while True:  # the smallest node that the links of this block reach
            lowest = np.minimum(label, np.where(near, label, len(node)).min(1, initial=len(node)))
            if (lowest == label).all():
                break
            label = lowest
        some = links > 0
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "low": node[label[some]]})

    found = stored(placed.groupBy("filter", "low", "high").applyInArrow(link, "node long, links long, low long"), "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    members = stored(rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left").join(counts, "node", "left")
                     .join(groups, "node", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")), "members")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        "vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors over the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
