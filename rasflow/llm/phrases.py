"""Phrases of two to four words that occur together more often than their parts suggest.

Texts are indexed in shards of a few megabytes. A shard's words are sorted by the words that follow (a suffix array)
and kept with the word before each (the Burrows-Wheeler transform), so every phrase is an interval of the sorted order.
Extending a phrase by a word to its left or right takes its interval to those of the longer phrases, and an interval's
width is the phrase's count in the shard.

A phrase is frequent only if all words and pairs in it are. So the shards first exchange the counts of words and pairs
by hash, and each gets back one bit for each of its own: whether it is frequent in the whole corpus. Only these are
extended, and only the phrases that result are added up by their text. The hashes merely choose what to count: equal
ones cost some work, never a wrong count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rasflow.llm.storage import stored
from rasflow.llm.tokens import mix
from rasflow.sources.tables import read_table

#: Text that is indexed together, and text whose words and pairs one task adds up.
SHARD_BYTES, PART_CHARS = 6_000_000, 15_000_000
#: Occurrences that a phrase needs, and phrases reported for each language.
LEAST_COUNT, MOST_PHRASES = 30, 2000

#: Lower case a-z, and one byte that no text holds for everything that ends a piece of text.
_BREAK = b"\xff"
_PLAIN = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


@dataclass
class Phrases:
    """Phrases of one length in a shard: the numbers of their words, and their intervals of the sorted order."""

    words: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return self.end - self.first

    def where(self, kept: np.ndarray) -> "Phrases":
        return Phrases(self.words[kept], self.first[kept], self.end[kept])


class WordIndex:
    """An index of a sequence of word numbers, in which 0 stands between pieces, for phrases of up to four words."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        padded = np.concatenate([words, np.zeros(4, words.dtype)]).astype(np.int64)
        size = int(padded.max()) + 1
        pairs = np.unique(padded[:-1] * size + padded[1:], return_inverse=True)[1]
        self.order = np.argsort(pairs[:n] * (n + 4) + pairs[2:n + 2], kind="stable")
        self.padded = padded
        self.before = padded[self.order - 1]  # the first word has the padding before it
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(padded[:n], minlength=size))])
        # Where each row's phrase goes when the word before it is put in front.
        self.back = np.empty(n, np.int64)
        self.back[np.argsort(self.before, kind="stable")] = np.arange(n)

    def single_words(self) -> Phrases:
        numbers = np.arange(1, len(self.starts) - 1)
        return Phrases(numbers[:, None], self.starts[1:-1], self.starts[2:]).where(np.diff(self.starts[1:]) > 0)

    def _rows(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """All rows of the phrases' intervals, and the phrase of each."""
        phrase = np.repeat(np.arange(len(phrases.first)), phrases.counts)
        skipped = np.cumsum(phrases.counts) - phrases.counts
        return phrases.first[phrase] + np.arange(len(phrase)) - skipped[phrase], phrase

    def _extended(self, phrases: Phrases, rows: np.ndarray, phrase: np.ndarray, word: np.ndarray, left: bool) -> Phrases:
        inside = word > 0
        rows, phrase, word = rows[inside], phrase[inside], word[inside]
        _, first, counts = np.unique(phrase * len(self.starts) + word, return_index=True, return_counts=True)
        known, new = phrases.words[phrase[first]], word[first][:, None]
        start = self.back[rows[first]] if left else rows[first]
        return Phrases(np.hstack([new, known] if left else [known, new]), start, start + counts)

    def extend_left(self, phrases: Phrases) -> Phrases:
        """All phrases with one more word in front."""
        rows, phrase = self._rows(phrases)
        return self._extended(phrases, rows, phrase, self.before[rows], left=True)

    def extend_right(self, phrases: Phrases) -> Phrases:
        """All phrases with one more word behind."""
        rows, phrase = self._rows(phrases)
        return self._extended(phrases, rows, phrase, self.padded[self.order[rows] + phrases.words.shape[1]], left=False)


class Shard:
    """Texts as word numbers, with the word and language of each number."""

    def __init__(self) -> None:
        self.next = count(1)
        self.codes: dict[str, dict[bytes, int]] = {}
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        if lang not in self.codes:
            self.codes[lang] = defaultdict(self.next.__next__, {_BREAK: 0})
        data = text.encode().lower().translate(_PLAIN).replace(_BREAK, b" \xff ") + b" \xff"
        self.parts.append(np.fromiter(map(self.codes[lang].__getitem__, data.split()), np.int32))
        self.size += len(data)

    def packed(self) -> dict[str, object]:
        words = sorted((n, lang, w) for lang, codes in self.codes.items() for w, n in codes.items() if n)
        langs = sorted(self.codes)
        number = {lang: i for i, lang in enumerate(langs)}
        return {"langs": langs, "lang_of": np.array([number[lang] for _, lang, _ in words], "<i4").tobytes(),
                "words": zstandard.compress(b" ".join(w for *_, w in words), 1),
                "sequence": zstandard.compress(np.concatenate(self.parts).tobytes(), 1)}


def word_keys(langs: list[str], lang_of: np.ndarray, words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word in its language, by word number (0: none)."""
    seeds = [xxhash.xxh64_intdigest(lang.encode()) for lang in langs]
    return np.array([0, *[xxhash.xxh64_intdigest(w, seeds[i]) for i, w in zip(lang_of.tolist(), words)]], np.uint64)


def phrase_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """48-bit hashes of phrases of one length, a column for each of their words."""
    found = mix(keys[words[:, 0]])
    for column in words.T[1:]:
        found = mix(found + keys[column] * np.uint64(0x9E3779B97F4A7C15))
    return found >> np.uint64(16)


def dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order of ``keys`` by part and value, and each filled part with its bounds in that order."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((keys, part))
    at = np.flatnonzero(np.diff(part[order], prepend=-1)).tolist()
    return order, list(zip(part[order][at].tolist(), at, [*at[1:], len(keys)]))


def indexed_shards(docs: DataFrame, parts: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Shards of texts, and rows with the counts of each shard's words and pairs, dealt into ``parts`` by hash."""
    names = ["shard", "part", "keys", "counts", "langs", "lang_of", "words", "sequence"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.binary(), pa.binary(), pa.binary()]
    schema = "shard long, part long, keys binary, counts binary, langs array<string>, lang_of binary, words binary, sequence binary"

    def rows(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in found], t) for c, t in zip(names, kinds)], names=names)

    def finish(number: int, shard: Shard) -> Iterator[pa.RecordBatch]:
        packed = shard.packed()
        yield rows([{"shard": number, **packed}])
        words = zstandard.decompress(packed["words"]).split()
        keys = word_keys(packed["langs"], np.frombuffer(packed["lang_of"], "<i4"), words)
        index = WordIndex(np.concatenate(shard.parts))
        single = index.single_words()
        pairs = index.extend_left(single)
        found = np.concatenate([phrase_keys(keys, single.words), phrase_keys(keys, pairs.words)])
        counts = np.concatenate([single.counts, pairs.counts]).astype("<u4")
        order, bounds = dealt(found, parts)
        found, counts = found[order], counts[order]
        yield rows([{"shard": number, "part": part, "keys": zstandard.compress(packed_keys(found[a:b]), 1),
                     "counts": zstandard.compress(counts[a:b].tobytes(), 1)} for part, a, b in bounds])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, Shard()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                shard.add(lang, text.as_py())
                if shard.size > shard_bytes:
                    yield from finish(number, shard)
                    number, shard = number + 1, Shard()
        if shard.parts:
            yield from finish(number, shard)

    return docs.mapInArrow(index, schema)


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the steps between them, equal bytes next to each other."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_keys(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def frequent_bits(counts: DataFrame, least: int) -> DataFrame:
    """For each shard and part, one bit for each key: whether its counts in all shards add up to ``least`` or more."""
    def add(table: pa.Table) -> pa.Table:
        keys = [unpacked_keys(zstandard.decompress(x.as_py())) for x in table["keys"]]
        sizes = [len(k) for k in keys]
        found = np.concatenate([np.frombuffer(zstandard.decompress(x.as_py()), "<u4") for x in table["counts"]])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        often = (np.bincount(place, found) >= least)[place]
        back = [np.packbits(x).tobytes() for x in np.split(often, np.cumsum(sizes)[:-1])]
        return pa.table({"shard": table["shard"], "part": table["part"], "frequent": pa.array(back, pa.binary())})

    return (counts.select("part", "shard", "keys", "counts").groupBy("part")
            .applyInArrow(add, "shard long, part long, frequent binary"))


def shard_phrases(keys: np.ndarray, sequence: np.ndarray, frequent: list[bytes], parts: int) -> Iterator[Phrases]:
    """A shard's phrases whose words and pairs are all frequent; ``frequent`` has the bits of each filled part in turn."""
    index = WordIndex(sequence)
    single = index.single_words()
    pairs = index.extend_left(single)
    found = np.concatenate([phrase_keys(keys, single.words), phrase_keys(keys, pairs.words)])
    order, bounds = dealt(found, parts)
    often = np.zeros(len(found), bool)
    for (_, a, b), bits in zip(bounds, frequent, strict=True):
        often[order[a:b]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
    yield single.where(often[:len(single.first)])
    pairs = pairs.where(often[len(single.first):])
    yield pairs
    known = phrase_keys(keys, pairs.words)
    triples = index.extend_left(pairs)
    triples = triples.where(np.isin(phrase_keys(keys, triples.words[:, :2]), known))
    yield triples
    fours = index.extend_right(triples)
    yield fours.where(np.isin(phrase_keys(keys, fours.words[:, 2:]), known))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Counts of all phrases of one to four words with ``least`` occurrences or more: ``lang, size, phrase, a``.

    A row of size 0 holds the number of all words of its language. ``docs`` has ``lang`` and ``text``, both filled.
    """
    parts = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS
    shards = stored(indexed_shards(docs, parts, SHARD_BYTES), "phrase_shards")
    texts = shards.where(F.col("part").isNull()).select("shard", "part", "langs", "lang_of", "words", "sequence")
    frequent = frequent_bits(shards.where(F.col("part").isNotNull()), least)

    def name(table: pa.Table) -> pa.Table:
        """A shard's phrases by part of their hash, as sorted text, which compresses well."""
        own, *back = sorted(table.to_pylist(), key=lambda r: -1 if r["part"] is None else r["part"])
        lang_of = np.frombuffer(own["lang_of"], "<i4")
        words = zstandard.decompress(own["words"]).split()
        sequence = np.frombuffer(zstandard.decompress(own["sequence"]), np.int32)
        keys = word_keys(own["langs"], lang_of, words)
        total = np.bincount(lang_of[sequence[sequence > 0] - 1], minlength=len(own["langs"]))
        rows = [(0, lang, b"", np.array([n], "<u4")) for lang, n in zip(own["langs"], total.tolist())]
        text = [b"", *words]
        for found in shard_phrases(keys, sequence, [r["frequent"] for r in back], parts):
            order, bounds = dealt(phrase_keys(keys, found.words), parts)
            lang, counts = lang_of[found.words[:, 0] - 1], found.counts.astype("<u4")
            for part, a, b in bounds:
                for i in np.unique(lang[order[a:b]]).tolist():
                    mine = order[a:b][lang[order[a:b]] == i]
                    named = sorted(zip([b" ".join(map(text.__getitem__, r)) for r in found.words[mine].tolist()], counts[mine].tolist()))
                    rows.append((part, own["langs"][i], b"\n".join(p for p, _ in named), np.array([n for _, n in named], "<u4")))
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int64()), "lang": pa.array([r[1] for r in rows], pa.string()),
                         "phrases": pa.array([zstandard.compress(r[2], 3) for r in rows], pa.binary()),
                         "counts": pa.array([zstandard.compress(r[3].tobytes(), 1) for r in rows], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        """Add up the counts of each phrase of one part and language."""
        phrases = [zstandard.decompress(x.as_py()).decode().split("\n") for x in table["phrases"]]
        found = pa.table({"phrase": pa.chunked_array([pa.array(p, pa.string()) for p in phrases]), "a": pa.array(np.concatenate(
            [np.frombuffer(zstandard.decompress(x.as_py()), "<u4") for x in table["counts"]]).astype(np.int64))})
        found = found.group_by("phrase", use_threads=False).aggregate([("a", "sum")])
        found = found.filter(pc.or_(pc.equal(found["phrase"], ""), pc.greater_equal(found["a_sum"], least)))
        size = pc.if_else(pc.equal(found["phrase"], ""), 0, pc.add(pc.count_substring(found["phrase"], " "), 1))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(found), pa.string()), "size": size.cast(pa.int32()),
                         "phrase": found["phrase"], "a": found["a_sum"]})

    named = (texts.unionByName(frequent, allowMissingColumns=True).groupBy("shard")
             .applyInArrow(name, "part long, lang string, phrases binary, counts binary"))
    return named.groupBy("part", "lang").applyInArrow(add, "lang string, size int, phrase string, a long")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to four words occurs ``a`` times, ``least`` or more, within pieces between ``.,;:!?`` and line breaks;
    a-z and A-Z count as equal. It is cut in two where that scores lowest; the parts occur ``l`` and ``r`` times, and the
    score is ``2,000,000 a / (l + r)``, rounded down: a million if the parts occur only together. ``n`` counts the
    language's words. Phrases that mostly (80 %) occur inside one longer phrase are left out.

    Null texts are empty, and a null language is ``und``. Repeated rows count each time, other columns are ignored, and
    texts without such phrases give no rows.
    """
    table = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(phrase_counts(table, least), "phrase_counts")
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("size") >= 2).withColumn("w", words)

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    parts = counts.where(F.col("size") >= 1)
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("left_part"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right_part"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left_part"), F.col("a").alias("l")), ["lang", "left_part"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right_part"), F.col("a").alias("r")), ["lang", "right_part"])
    # Decimals hold products that pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(19, 0)) * CAST(2000000 AS DECIMAL(7, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("filter(flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
                   "i -> array_join(slice(w, i, n), ' ')))), x -> true)")
    inner = (phrases.where(F.col("size") >= 3).select("lang", F.explode(spans).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (F.col("longest").cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * 80))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    total = counts.where(F.col("size") == 0).select("lang", F.col("a").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language over the whole ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))
