"""Scoring texts with a smoothed bigram model that is kept in compressed tries, one for each share of the words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.elias_fano import EliasFano, mapped
from rasflow.llm.tokens import chunks, mix, word_hashes
from rasflow.sources.tables import read_table

#: Weight of the single-word model next to the pairs seen after a word.
PRIOR = 100.0
#: Tokens that one task scores, and the text that is packed together on the way there.
SHARE_TOKENS, PACK_BYTES = 2_000_000, 1 << 22
#: A word that makes up more than this part of all tokens is frequent; its pairs are spread over all shares.
FREQUENT = 1e-3
END, START = np.uint64(0x51ED270B9F8A3C17), np.uint64(0x2545F4914F6CDD1D)


@dataclass
class Corpus:
    """What the training texts add up to. ``frequent`` and ``counts`` hold the words above ``FREQUENT``, a thousand at most."""

    documents: int
    tokens: int
    distinct: int
    frequent: np.ndarray
    counts: np.ndarray

    @property
    def scale(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)


def narrow(numbers: np.ndarray) -> bytes:
    """Natural numbers in as few bytes each as the largest one needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def widen(value: pa.Scalar, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`narrow` packed."""
    data = value.as_buffer()
    return np.frombuffer(data, f"u{data.size // n}" if n else np.uint8)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text's last word, and where each text's tokens start (with the end)."""
    words, bounds = word_hashes(data, offsets)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def corpus_counts(docs: DataFrame, documents: int) -> Corpus:
    """Count all tokens of all texts; tasks exchange each word once per batch of texts."""
    shares = max(64, documents // 4000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch["text"], PACK_BYTES):
                words, counts = np.unique(tokens(data, offsets)[0], return_counts=True)
                share = (words % np.uint64(shares)).astype(np.int64)
                order = np.argsort(share, kind="stable")
                at = np.flatnonzero(np.diff(share[order], prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(share[order][at]), pa.array([x.tobytes() for x in np.split(words[order], at[1:])], pa.binary()),
                     pa.array([x.astype(np.uint32).tobytes() for x in np.split(counts[order], at[1:])], pa.binary())],
                    names=["share", "words", "counts"])

    def add(table: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        distinct, place = np.unique(words, return_inverse=True)
        total = np.bincount(place, counts).astype(np.int64)
        often = total >= FREQUENT * total.sum()
        return pa.table({"tokens": [int(total.sum())], "distinct": [len(distinct)],
                         "words": [distinct[often].view(np.int64)], "counts": [total[often]]})

    rows = (docs.select("text").mapInArrow(count, "share long, words binary, counts binary").groupBy("share")
            .applyInArrow(add, "tokens long, distinct long, words array<long>, counts array<long>"))
    pairs = rows.select("tokens", "distinct", F.arrays_zip("words", "counts").alias("often")).collect()
    size = sum(r["tokens"] for r in pairs)
    often = sorted((np.int64(x["words"]).astype(np.uint64), x["counts"]) for r in pairs for x in r["often"]
                   if x["counts"] >= FREQUENT * size)
    return Corpus(docs.count(), size, sum(r["distinct"] for r in pairs), np.array([w for w, _ in often], np.uint64),
                  np.array([c for _, c in often], np.int64))


class BigramTrie:
    """Words, and below each the words seen before it, with the smoothed weight of each such pair.

    Both levels and the pointers between them are Elias-Fano sequences. A preceding word is stored relative to its
    parent, as half of its hash, and searched among the parent's children only. Weights are decimal logarithms of
    ``count(pair) + PRIOR * chance(word)`` in 65,536 steps.
    """

    def __init__(self, words: np.ndarray, before: np.ndarray, corpus: Corpus):
        """``words`` and ``before``: a training token and half the hash of its predecessor, in any order."""
        order = np.lexsort((before, words))
        words, before = words[order], before[order]
        new_word = np.diff(words, prepend=~words[:1]) != 0
        new_pair = new_word | (np.diff(before, prepend=~before[:1]) != 0)
        distinct, starts = words[new_word], np.flatnonzero(new_word)
        pairs = np.flatnonzero(new_pair)
        parent = np.cumsum(new_word)[pairs] - 1
        counts = np.diff(starts, append=len(words))
        if len(corpus.frequent):
            at = np.minimum(np.searchsorted(corpus.frequent, distinct), len(corpus.frequent) - 1)
            counts = np.where(corpus.frequent[at] == distinct, corpus.counts[at], counts)
        self.counts = mapped(counts)
        self.words = EliasFano(distinct, 1 << 64)
        self.pointers = EliasFano(np.searchsorted(parent, np.arange(len(distinct) + 1)), len(pairs) + 1)
        self.before = EliasFano(parent.astype(np.uint64) << np.uint64(32) | before[pairs], max(len(distinct), 1) << 32)
        weight = np.log10(np.diff(pairs, append=len(words)) + PRIOR * (counts[parent] + 0.5) / corpus.scale)
        self.least = weight.min(initial=0.0)
        self.step = max(weight.max(initial=0.0) - self.least, 1e-9) / 65535
        self.weights = mapped(np.rint((weight - self.least) / self.step).astype(np.uint16))

    def count(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each word, or -1, and how often the training texts have it."""
        at = self.words.find(words)
        return at, np.where(at >= 0, self.counts[at], 0) if len(self.counts) else np.zeros(len(words), np.int64)

    def weigh(self, at: np.ndarray, before: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Logarithm of each pair's smoothed weight; pairs never seen have only the word's own ``chance``."""
        result = np.log10(PRIOR * chance)
        known = np.flatnonzero(at >= 0)
        parent = at[known]
        pair = self.before.find(parent.astype(np.uint64) << np.uint64(32) | before[known],
                                self.pointers[parent].astype(np.int64), self.pointers[parent + 1].astype(np.int64))
        result[known[pair >= 0]] = self.least + self.step * self.weights[pair[pair >= 0]]
        return result


def score_texts(docs: DataFrame, training: str) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every text of ``docs``.

    The model learns from the rows for which the SQL condition ``training`` holds. A token is a run of characters other than ASCII
    white space, with A-Z as a-z, and each text has an end token. ``base_score`` is the decimal logarithm of the text's
    probability if tokens are independent; ``score`` mixes what followed each word in training into that. Null texts are
    empty. Repeated rows are scored each. Without training rows all tokens are equally unlikely.

    Each token travels once, with its predecessor, to the share of its word. The share builds its trie from the training tokens
    that arrive and scores all of them; only sums per text travel on.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(False)).alias("learn"))
    documents = docs.count()
    corpus = corpus_counts(docs.where("learn"), documents)
    share_of_training = max(corpus.documents, 1) / max(documents, 1)
    shares = max(16, round(corpus.tokens / share_of_training / SHARE_TOKENS))
    shared = docs.sparkSession.sparkContext.broadcast(corpus)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value.frequent
        pack = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        for batch in batches:
            ids, learn = batch["doc_id"].to_pylist(), batch["learn"].to_numpy(zero_copy_only=False)
            for first, end, data, offsets in chunks(batch["text"], PACK_BYTES):
                words, bounds = tokens(data, offsets)
                before = np.empty_like(words)
                before[1:] = words[:-1]
                before[bounds[:-1]] = START
                doc = np.repeat(np.arange(end - first, dtype=np.uint32), np.diff(bounds))
                spread = mix(words)
                if len(frequent):
                    often = frequent[np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)] == words
                    spread = np.where(often, mix(words + before), spread)
                share = (spread % np.uint64(shares)).astype(np.int64)
                order = np.lexsort((words, share))
                cuts = np.searchsorted(share[order], np.arange(shares + 1))
                rows = []
                for s in range(shares):
                    some = order[cuts[s]:cuts[s + 1]]
                    own = s == pack % shares  # one share passes on what identifies the texts
                    if not (own or len(some)):
                        continue
                    distinct, counts = np.unique(words[some], return_counts=True)
                    rows.append((s, pack, distinct.tobytes(), narrow(counts),
                                 (before[some] >> np.uint64(32)).astype(np.uint32).tobytes(), narrow(doc[some]),
                                 np.packbits(learn[first:end]).tobytes(),
                                 ids[first:end] if own else None, np.diff(bounds) if own else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), DEALT.types)], schema=DEALT)
                pack += 1

    def read(pack: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distinct = np.frombuffer(pack["words"].as_buffer(), np.uint64)
        words = np.repeat(distinct, widen(pack["counts"], len(distinct)))
        return words, np.frombuffer(pack["before"].as_buffer(), np.uint32), widen(pack["docs"], len(words))

    def score(table: pa.Table) -> pa.Table:
        corpus = shared.value
        packs = [dict(zip(table.column_names, row)) for row in zip(*table.columns)]

        def taught() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for pack in packs:
                words, before, doc = read(pack)
                some = np.unpackbits(np.frombuffer(pack["learn"].as_buffer(), np.uint8)).astype(bool)[doc]
                yield words[some], before[some]

        trie = BigramTrie(*map(np.concatenate, zip(*taught())), corpus)
        rows = []
        for pack in packs:  # one at a time: only the trie is as large as the share
            words, before, doc = read(pack)
            at, counts = trie.count(words)
            if len(corpus.frequent):  # a frequent word may be new to this share
                often = np.minimum(np.searchsorted(corpus.frequent, words), len(corpus.frequent) - 1)
                counts = np.where(corpus.frequent[often] == words, corpus.counts[often], counts)
            chance = (counts + 0.5) / corpus.scale
            follows = np.where(words == END, 0.0, np.log10(counts + PRIOR))  # of the word as the next token's predecessor
            texts, place = np.unique(doc, return_inverse=True)
            base, total, known = (np.bincount(place, x, len(texts)) for x in
                                  (np.log10(chance), trie.weigh(at, before, chance) - follows, counts > 0))
            rows.append((narrow(texts), base.tobytes(), total.astype(np.float32).tobytes(), narrow(known)))
        return pa.table([table["pack"], *[pa.array(c, pa.binary()) for c in zip(*rows)], table["ids"], table["lengths"]], schema=SUMS)

    def finish(table: pa.Table) -> pa.Table:
        corpus = shared.value
        own = next(i for i, x in enumerate(table["ids"]) if x.is_valid)
        n = len(table["ids"][own])
        base, score, known = np.zeros(n), np.zeros(n), np.zeros(n, np.int64)
        for docs, *parts in zip(*map(table.column, ("docs", "base", "score", "known"))):
            part = np.frombuffer(parts[0].as_buffer(), np.float64)
            texts = widen(docs, len(part))  # each is named once
            base[texts] += part
            score[texts] += np.frombuffer(parts[1].as_buffer(), np.float32)
            known[texts] += widen(parts[2], len(part))
        return pa.table({"doc_id": table["ids"][own].values, "n_tokens": table["lengths"][own].values,
                         "n_known": known, "train_tokens": np.full(n, corpus.tokens), "base_score": base,
                         "score": score - np.log10(corpus.documents + PRIOR)})

    dealt = docs.select(F.col("doc_id").cast("long"), "text", "learn").mapInArrow(
        deal, "share long, pack long, words binary, counts binary, before binary, docs binary, learn binary, "
              "ids array<long>, lengths array<long>")
    sums = dealt.groupBy("share").applyInArrow(
        score, "pack long, docs binary, base binary, score binary, known binary, ids array<long>, lengths array<long>")
    return sums.groupBy("pack").applyInArrow(
        finish, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


_LONGS = pa.list_(pa.int64())
DEALT = pa.schema([("share", pa.int64()), ("pack", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()),
                   ("before", pa.binary()), ("docs", pa.binary()), ("learn", pa.binary()), ("ids", _LONGS), ("lengths", _LONGS)])
SUMS = pa.schema([("pack", pa.int64()), ("docs", pa.binary()), ("base", pa.binary()), ("score", pa.binary()), ("known", pa.binary()),
                  ("ids", _LONGS), ("lengths", _LONGS)])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of four fifths of them; ``held_out`` marks the others, which it has not seen."""
    held_out = "pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 1"
    scored = score_texts(read_table(spark, folder, "documents"), f"not ({held_out})")
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
