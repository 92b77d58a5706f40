"""How the tokens of two tokenizers correspond: groups that cover the same bytes, and the strongest links between ids.

Each document is tokenised twice, by a byte-level tokenizer (A) and by a SentencePiece model (B). Byte offsets where
tokens of both end cut it into groups, and two tokens whose byte ranges overlap are linked. How often an id pair is
linked in the whole corpus takes three steps:

1. Texts are aligned in runs of a few megabytes. A run's records, one for each pair and document, are sorted by B id,
   then A id, and cut by B id into parts; each part is a compressed run of its own.
2. The runs of a part are merged in that order, which adds up the count of each pair. All pairs of a B id follow each
   other, so its highest count is known as soon as they have passed.
3. The counts pass through the runs once more, and each run hands back what its documents' links add up to.

Runs hold each pair's sum before anything is shuffled, so a frequent pair is one entry of a run, not one of a document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rasflow.llm.storage import stored
from rasflow.llm.subwords import ByteLevelWords, is_word, word_units
from rasflow.sources.tables import read_table

#: Text that is aligned and sorted together, parts that B ids are dealt into, and runs of a part that one task reads.
RUN_CHARS, PARTS, SLICE_RUNS = 4_000_000, 16, 256
#: Words that one Python worker remembers, and pairs that a merge takes from a run at a time.
MOST_WORDS, BLOCK = 500_000, 1 << 16

DOCUMENTS = "run long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def pack(*columns: np.ndarray) -> bytes:
    """Compress arrays of unsigned integers; equal bytes of neighbouring values are put next to each other."""
    parts = []
    for x in columns:
        parts.append(np.array([len(x), x.itemsize], "<u8").tobytes())
        parts.append(np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes())
    return zstandard.compress(b"".join(parts), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    plain, at, columns = zstandard.decompress(data), 0, []
    while at < len(plain):
        length, width = np.frombuffer(plain, "<u8", 2, at).tolist()
        planes = np.frombuffer(plain, np.uint8, length * width, at + 16).reshape(width, length)
        columns.append(np.ascontiguousarray(planes.T).view(f"<u{width}").ravel())
        at += 16 + length * width
    return columns


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in ascending order and the sum of each one's ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of ascending keys, each with its counts, into one.

    A heap holds the end of every run's next block. The least of them bounds what can be added up for good.
    """
    runs = [r for r in runs if len(r[0])]
    at = [0] * len(runs)
    heap = [(int(k[min(BLOCK, len(k)) - 1]), i) for i, (k, _) in enumerate(runs)]
    heapq.heapify(heap)
    done = []
    while heap:
        bound, i = heap[0]
        taken = []
        for j, (keys, counts) in enumerate(runs):
            end = at[j] + int(np.searchsorted(keys[at[j]:at[j] + BLOCK], np.uint64(bound), "right"))
            taken.append((keys[at[j]:end], counts[at[j]:end]))
            at[j] = end
        done.append(summed(*map(np.concatenate, zip(*taken))))
        keys = runs[i][0]
        if at[i] < len(keys):
            heapq.heapreplace(heap, (int(keys[min(at[i] + BLOCK, len(keys)) - 1]), i))
        else:
            heapq.heappop(heap)
    return tuple(map(np.concatenate, zip(*done))) if done else (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


class Aligner:
    """Aligns texts under both tokenizers. Both end a token before each word, so words are aligned one by one."""

    def __init__(self, a_path: str, b_path: str):
        self.a = ByteLevelWords(a_path, special_as_text=True)
        self.b = SentencePieceProcessor(model_file=b_path)
        byte = {c: b for b, c in enumerate(self.a.characters)}
        entries = {i: entry for entry, i in self.a.tokenizer.get_vocab().items()}
        self.a_bytes = [bytes(byte.get(c, 63) for c in entries.get(i, "")) for i in range(max(entries) + 1)]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))]
        self.a_sizes, self.b_sizes = list(map(len, self.a_bytes)), list(map(len, self.b_bytes))
        self.known: dict[str, tuple | None] = {}

    def align(self, data: bytes, a: list[int], b: list[int]) -> tuple[int, int, int, bytes, bytes]:
        """Tokens of A and B, groups, the groups as text, and the linked pairs (B id in the high half).

        Groups are -1 where a tokenizer's bytes are not those of the text.
        """
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return 0, 0, -1, b"", b""
        # Walk both sides at once; ``gap`` is how far A's current token ends after B's.
        links, groups, i, j, first_i, first_j = [], [], 0, 0, 0, 0
        gap = self.a_sizes[a[0]] - self.b_sizes[b[0]]
        while True:
            links.append(b[j] << 32 | a[i])
            if not gap:
                i, j = i + 1, j + 1
                groups.append(f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))}")
                if i == len(a):
                    break
                first_i, first_j = i, j
                gap = self.a_sizes[a[i]] - self.b_sizes[b[j]]
            elif gap < 0:
                i += 1
                gap += self.a_sizes[a[i]]
            else:
                j += 1
                gap -= self.b_sizes[b[j]]
        return len(a), len(b), len(groups), ";".join(groups).encode(), array("Q", links).tobytes()

    def text(self, text: str) -> tuple[int, int, int, bytes, bytes]:
        """Alignment of one whole text with a space before it."""
        return self.align(b" " + text.encode(), self.a.text_ids(" " + text), self.b.encode(text))

    def learn(self, units: set[str]) -> None:
        """Align words that are not known yet."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = [u for u in units if u not in self.known]
        words = [u for u in new if is_word(u)]
        self.known.update(dict.fromkeys(new))
        for unit, b in zip(words, self.b.encode(words, num_threads=1)):
            breaks = unit[0] == "\n"
            # The model puts a space before everything; before a line break it is a token of its own.
            self.known[unit] = self.align((unit if breaks else " " + unit).encode(), self.a.unit_ids(unit), b[breaks:])


@cache
def aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def aligned_run(known: Aligner, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Columns of figures for each text, and the pair and the text's place of every link."""
    cut = [word_units(" " + t)[1:] if t else [] for t in texts]
    known.learn({u for units in cut for u in units})
    code: dict = defaultdict(count().__next__)
    whole = {}
    for i, units in enumerate(cut):
        if any(known.known[u] is None for u in units):
            whole[i], cut[i] = known.text(texts[i]), [i]  # a number stands for the whole text
    numbers = np.fromiter(map(code.__getitem__, (u for units in cut for u in units)), np.int64)
    found = [whole[u] if isinstance(u, int) else known.known[u] for u in code]
    figures = np.array([(n_a, n_b, n_groups, len(links) // 8) for n_a, n_b, n_groups, _, links in found], np.int64).reshape(-1, 4)
    shown = [x[3] for x in found]
    links = np.frombuffer(b"".join(x[4] for x in found), "<u8")
    bounds = np.concatenate([[0], np.cumsum([len(u) for u in cut])]).astype(np.int64)
    place = np.repeat(np.arange(len(texts)), np.diff(bounds))
    lossy = np.bincount(place[figures[numbers, 2] < 0], minlength=len(texts)) > 0
    numbers, place = numbers[~lossy[place]], place[~lossy[place]]
    sums = [np.bincount(place, figures[numbers, k], len(texts)).astype(np.int64) for k in range(4)]
    hashes, at = [], 0
    for n in np.bincount(place, minlength=len(texts)).tolist():
        hashes.append(hashlib.sha256(b";".join([shown[x] for x in numbers[at:at + n].tolist()])).hexdigest() if n else "")
        at += n
    # All links of every word in turn, from where its own links start.
    lengths = figures[numbers, 3]
    starts = np.cumsum(figures[:, 3]) - figures[:, 3]
    into = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    columns = dict(zip(["n_a", "n_b", "n_groups", "n_links"], sums), groups_sha256=hashes)
    return columns, links[np.repeat(starts[numbers], lengths) + into], np.repeat(place, lengths)


def link_parts(pairs: np.ndarray, places: np.ndarray, texts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """A run's links by part of the B ids: the pairs with their sums, and how each sum is spread over places."""
    distinct, pair = np.unique(pairs, return_inverse=True)
    key, n = np.unique(pair * np.int64(texts) + places, return_counts=True)
    pair, places = np.divmod(key, texts)
    part = (distinct >> np.uint64(32)) % np.uint64(PARTS)
    for p in np.unique(part).tolist():
        mine = part == p
        chosen = mine[pair]
        per_pair = np.bincount(pair[chosen], minlength=len(distinct))[mine]
        totals = np.bincount(pair[chosen], n[chosen], len(distinct))[mine]
        yield (p, pack((distinct[mine] >> np.uint64(32)).astype("<u4"), distinct[mine].astype("<u4"), totals.astype("<u8")),
               pack(per_pair.astype("<u4"), places[chosen].astype("<u4"), n[chosen].astype("<u4")))


def pair_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    b, a, totals = unpack(packed)
    return b.astype(np.uint64) << np.uint64(32) | a, totals


def aligned_documents(docs: DataFrame, a_path: str, b_path: str, run_chars: int = RUN_CHARS) -> DataFrame:
    """Align every document; a row holds a document's own figures or one part of its run's links."""
    schema = DOCUMENTS + ", part int, pairs binary, places binary"
    kinds = pa.schema([("run", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in
                       ["n_a", "n_b", "n_groups", "n_links"]], ("groups_sha256", pa.string()), ("part", pa.int32()),
                       ("pairs", pa.binary()), ("places", pa.binary())])

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                           for f in kinds], schema=kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = aligner(a_path, b_path), TaskContext.get().partitionId() << 32

        def finish(ids: list, texts: list) -> Iterator[pa.RecordBatch]:
            figures, pairs, places = aligned_run(known, texts)
            yield rows(run=[number] * len(ids), place=range(len(ids)), doc_id=ids, **figures)
            for part, pairs, places in link_parts(pairs, places, len(ids)):
                yield rows(run=[number], part=[part], pairs=[pairs], places=[places])

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "") + 100
                if size > run_chars:
                    yield from finish(ids, texts)
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield from finish(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def merged_runs(runs: DataFrame, by: list[str]) -> DataFrame:
    """Merge the pair counts of all ``runs`` of a part (and slice) into one run, a few at a time."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = None, []

        def result() -> pa.RecordBatch:
            keys, counts = merge(waiting)
            packed = pack((keys >> np.uint64(32)).astype("<u4"), keys.astype("<u4"), counts.astype("<u8"))
            return pa.RecordBatch.from_pydict({"part": pa.array([held[0]], pa.int32()), "pairs": [packed]})

        for batch in batches:
            for *key, pairs in zip(*[batch[c].to_pylist() for c in by], batch["pairs"]):
                if held is not None and held != key:
                    yield result()
                    waiting = []
                held = key
                waiting.append(pair_counts(pairs.as_py()))
                if len(waiting) == 64:
                    waiting = [merge(waiting)]
        if waiting:
            yield result()

    return runs.select(*by, "pairs").repartition(*by).sortWithinPartitions(*by).mapInArrow(add, "part int, pairs binary")


def returned_counts(runs: DataFrame, counts: DataFrame, slices: int) -> DataFrame:
    """What the links of each document add up to: ``run, place, n_best, count_sum``, one row for each part at most.

    The counts of a part go before its runs in every slice, so a task holds those of one part and lets the runs pass.
    """
    first = counts.select("part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
                          F.lit(None).cast("long").alias("run"), "pairs", F.lit(None).cast("binary").alias("places"))
    dealt = first.unionByName(runs.select("part", "slice", "run", "pairs", "places")).repartition("part", "slice")

    def hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = totals = best = None
        for batch in batches:
            for run, pairs, places in zip(batch["run"].to_pylist(), batch["pairs"], batch["places"]):
                found, counts = pair_counts(pairs.as_py())
                if run is None:
                    keys, totals = found, counts
                    side = np.flatnonzero(np.diff(keys >> np.uint64(32), prepend=~np.uint64(0)))
                    highest = np.maximum.reduceat(totals, side) if len(side) else totals
                    best = totals == np.repeat(highest, np.diff(side, append=len(keys)))
                    continue
                at = np.searchsorted(keys, found)
                spread, place, n = unpack(places.as_py())
                at = np.repeat(at, spread)
                order = np.argsort(place, kind="stable")
                start = np.flatnonzero(np.diff(place[order].astype(np.int64), prepend=-1))
                n, at = n[order].astype(np.int64), at[order]
                yield pa.RecordBatch.from_pydict({
                    "run": np.full(len(start), run), "place": place[order][start].astype(np.int32),
                    "n_best": np.add.reduceat(n * best[at], start),
                    "count_sum": np.add.reduceat(n * totals[at].astype(np.int64), start)})

    return (dealt.sortWithinPartitions("part", "slice", F.col("run").asc_nulls_first()).select("run", "pairs", "places")
            .mapInArrow(hand_back, "run long, place int, n_best long, count_sum long"))


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, run_chars: int = RUN_CHARS) -> DataFrame:
    """Align the tokens of two tokenizers in every document: ``doc_id``, figures of its own and corpus-wide ones.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups and ``n_links`` links; ``n_best`` counts the links whose id pair
    is linked most often of all pairs of its B id, ties included, and ``count_sum`` adds up the counts of all links' pairs.
    ``groups_sha256`` is the SHA-256 of all groups in order, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either tokenizer does not reproduce byte for byte, have no tokens: zeros and an
    empty hash. Repeated rows and null ids are documents like any other, and other columns are ignored.
    """
    table = stored(aligned_documents(docs, a_path, b_path, run_chars), "aligned")
    links = table.where(F.col("part").isNotNull())
    slices = max(1, -(-links.count() // (PARTS * SLICE_RUNS)))
    links = links.withColumn("slice", F.pmod(F.xxhash64("run"), F.lit(slices)).cast("int"))
    counts = merged_runs(merged_runs(links, ["part", "slice"]), ["part"])
    sums = (returned_counts(links, stored(counts, "pair_counts"), slices).groupBy("run", "place")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    own = table.where(F.col("part").isNull()).select(*DOCUMENTS.replace(",", "").split()[::2])
    return own.join(sums, ["run", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` over the whole ``documents`` table.

    ``tokenizers`` is their folder; it defaults to the one that ``TOKENIZER_DIR`` names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                            os.path.join(tokenizers, "piece_bpe_32k.model"))
