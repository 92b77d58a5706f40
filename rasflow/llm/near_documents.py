"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.graph import link_buckets
from rasflow.llm.lines import with_rows
from rasflow.llm.storage import stored
from rasflow.llm.tokens import chunks, mix, shingle_hashes, word_hashes
from rasflow.sources.tables import read_table

SIMILARITY = 0.8
#: Two texts with a similarity of 0.8 share a band with a chance of 99.8 %, two with 0.6 with 62 %.
BANDS, ROWS = 20, 6
#: Shingle frequencies are kept in this many counters, whatever the size of the input.
COUNTERS = 1 << 18
_BLOCK = 1 << 10


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How many documents hold the shingles of each counter, less the counter's even share, and the number of documents.

    All shingles of all documents are counted. Shingles share counters; what an even spread would give a counter
    is subtracted, so that a shingle found in many documents stands out at every size of the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch["text"]):
                hashes, bounds = shingle_hashes(*word_hashes(data, offsets))
                slot = hashes >> np.uint64(64 - 18)
                owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
                once = np.unique(owner << np.uint64(18) | slot) & np.uint64(COUNTERS - 1)
                total += np.bincount(once.astype(np.int64), minlength=COUNTERS)
        blocks = total.reshape(-1, _BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()),
                                          pa.array([b.tobytes() for b in blocks], pa.binary())], names=["block", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BLOCK, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         names=["block", "counts"])

    schema = "block int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    total = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)]) if rows else np.zeros(COUNTERS)
    return np.maximum(total - total.mean(), 1.0), docs.count()


def shingle_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Inverse document frequency per counter, from 1 for a shingle of one document towards 0.5 for one of all.

    The floor keeps copies of a much copied text similar although the few words they differ in are rare.
    """
    rarity = np.log1p(documents / np.minimum(frequencies, max(documents, 1))) / np.log1p(max(documents, 1))
    return (0.5 + 0.5 * rarity).astype(np.float32)


def weighted_shingles(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct shingles in ascending order with their TF-IDF weights."""
    distinct, counts = np.unique(hashes, return_counts=True)
    return distinct, weights[(distinct >> np.uint64(64 - 18)).astype(np.int64)] * counts.astype(np.float32)


@cache
def _variates(samples: int) -> tuple[np.ndarray, ...]:
    """Gamma and uniform draws for each sample, shared by the shingles whose hashes end alike."""
    draw = np.random.default_rng(11)
    shape = (1 << 16, samples)
    r = draw.gamma(2, 1, shape).astype(np.float32)
    return r, np.log(draw.gamma(2, 1, shape)).astype(np.float32), draw.random(shape, np.float32)


def consistent_samples(shingles: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """Improved consistent weighted sampling: two texts agree in a sample with their weighted Jaccard similarity."""
    r, log_c, beta = _variates(samples)
    log_weight = np.log(weights)[:, None]
    best = np.full(samples, np.inf, np.float32)
    found = np.zeros(samples, np.uint64)
    for at in range(0, len(shingles), 512):
        some = slice(at, at + 512)
        row = (shingles[some] & np.uint64(0xFFFF)).astype(np.int64)
        rate, shift = r[row], beta[row]
        level = np.floor(log_weight[some] / rate + shift)
        value = log_c[row] - rate * (level - shift + 1)
        least = value.argmin(0)
        across = np.arange(samples)
        better = value[least, across] < best
        best = np.where(better, value[least, across], best)
        name = mix(shingles[some][least] + level[least, across].astype(np.int64).astype(np.uint64))
        found = np.where(better, name, found)
    return found


def band_keys(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``uid, node, bands``: a text's number and the hashes of its bands of samples. Texts without words have no bands."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    places = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = []
            for _, _, data, offsets in chunks(batch["text"]):
                hashes, bounds = shingle_hashes(*word_hashes(data, offsets))
                for a, b in zip(bounds[:-1], bounds[1:]):
                    if a == b:
                        bands.append(None)
                        continue
                    samples = consistent_samples(*weighted_shingles(hashes[a:b], shared.value), BANDS * ROWS)
                    key = (samples.reshape(BANDS, ROWS) * places).sum(1, dtype=np.uint64)
                    bands.append(mix(key + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["uid"], batch["node"], pa.array(bands, pa.list_(pa.int64()))],
                                             names=["uid", "node", "bands"])

    return docs.select("uid", "node", "text").mapInArrow(sign, "uid long, node long, bands array<long>")


def weighted_jaccard(pairs: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Adds the exact weighted Jaccard ``similarity`` to pairs ``(a, b)``; ``texts`` holds ``node, uid, text``, a row each."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for _, _, data, offsets in chunks(batch["text"]):
                hashes, bounds = shingle_hashes(*word_hashes(data, offsets))
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    distinct, counts = np.unique(short[a:b], return_counts=True)
                    often = np.flatnonzero(counts > 1)
                    packed.append(np.concatenate([[len(distinct)], distinct, often, counts[often]]).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(packed, pa.binary())], names=["node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(value: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
            data = np.frombuffer(value.as_buffer(), np.uint32)
            distinct, often = data[1:data[0] + 1], data[data[0] + 1:].reshape(2, -1)
            weight = shared.value[distinct >> np.uint32(32 - 18)].astype(np.float64)
            weight[often[0]] *= often[1]
            return distinct, weight

        for batch in batches:
            found = []
            for x, y in zip(batch["x"], batch["y"]):
                (ha, wa), (hb, wb) = read(x), read(y)
                at = np.minimum(np.searchsorted(hb, ha), len(hb) - 1)
                both = hb[at] == ha
                common = np.minimum(wa[both], wb[at[both]]).sum()
                found.append(common / (wa.sum() + wb.sum() - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found, pa.float64())],
                                             names=["a", "b", "similarity"])

    pairs = stored(pairs, "pairs")
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    sets = stored(texts.join(needed, "node", "left_semi").select("node", "text").mapInArrow(features, "node long, shingles binary"),
                  "shingles")
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, similarity double"))


def rare_shingles(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``bucket, node``: a text's rarest shingles, of which two texts with a similarity of ``SIMILARITY`` always share one.

    Such texts have at least that part of either one's weight in common. With all shingles in one order, the rarest first,
    the first common one has all of the common weight at and behind it. So only shingles with so much weight there count.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch["text"]):
                hashes, bounds = shingle_hashes(*word_hashes(data, offsets))
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                found = []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    distinct, counts = np.unique(short[a:b], return_counts=True)
                    rarity = shared.value[distinct >> np.uint32(32 - 18)].astype(np.float64)
                    order = np.lexsort((distinct, -rarity))
                    behind = np.cumsum((rarity * counts)[order][::-1])[::-1]
                    found.append(distinct[order][behind >= (SIMILARITY - 1e-6) * behind[:1]].astype(np.int64))
                nodes = np.repeat(batch["node"].to_numpy()[first:end], [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(nodes)], names=["bucket", "node"])

    return texts.select("node", "text").mapInArrow(choose, "bucket long, node long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id, kept`` for every row of ``docs``: documents linked by near copies share a group.

    Two texts are linked if the weighted Jaccard similarity of their TF-IDF shingles of five words is at
    least 0.8; equal texts always are. ``group_id`` is the smallest doc_id of the group, and one row with it is ``kept``.
    A text of fewer than five words is one shingle. Empty and null texts are equal texts. Every row is a document of its
    own, also if it shares its doc_id or has none; a group of only such rows has a null group_id. An empty table gives an
    empty one.
    """
    return row_groups(with_rows(docs)).drop("_row")


def row_groups(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicate_groups` of rows that ``_row`` tells apart, with that column."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("node"), F.col("_row").alias("uid"))
    frequencies, documents = document_frequencies(docs)
    weights = shingle_weights(frequencies, documents)
    signed = stored(band_keys(docs, weights), "bands")
    # Equal texts are one node, represented by one of their rows.
    rows = signed.groupBy("node").agg(F.min("uid").alias("uid"))
    buckets = (signed.join(rows, ["node", "uid"], "left_semi").dropDuplicates(["node"])
               .select(F.explode("bands").alias("bucket"), "node"))
    texts = docs.join(rows, ["uid", "node"], "left_semi").select("node", "uid", "text")
    groups = link_buckets(buckets, lambda pairs: weighted_jaccard(pairs, texts, weights), SIMILARITY,
                          keys=lambda nodes: rare_shingles(texts.join(nodes, "node", "left_semi"), weights))
    members = docs.select("doc_id", "uid", "node").join(groups, "node", "left").select(
        "doc_id", "uid", F.coalesce("component", "node").alias("component"))
    members = stored(members, "members")
    smallest = members.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "uid")).alias("first"))
    return members.join(smallest, "component").select(
        "doc_id", F.col("first.doc_id").alias("group_id"), (F.col("uid") == F.col("first.uid")).alias("kept"),
        F.col("uid").alias("_row"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest doc_id."""
    rows = with_rows(docs)
    return rows.join(row_groups(rows).where("not kept").select("_row"), "_row", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table: one row per document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
