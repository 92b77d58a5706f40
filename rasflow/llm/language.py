"""Language identification that weighs a text's letters against what its page, address and host say."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.llm.storage import stored
from rasflow.llm.tokens import chunks
from rasflow.sources.tables import read_table

#: The language of texts that look like none of the known ones, or have no letters at all.
OTHER = "und"
#: The most texts of each language, and bytes of each, that the letter statistics learn from. Texts are scored whole.
SAMPLE_TEXTS, SAMPLE_BYTES = 1000, 4000
#: Neighbouring letters tell much the same, so each counts for a part of an independent observation.
EVIDENCE = 0.25
#: Pages that a host's, suffix's or declaration's own counts must outweigh before they replace the wider ones.
PRIOR_PAGES = 20.0
_GRAMS = 1 << 16


def _grams(data: np.ndarray) -> np.ndarray:
    """Numbers of the runs of three bytes, A-Z as a-z; runs without two letters are 0."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    letter = ((lower >= 97) & (lower <= 122)) | (lower >= 128)
    number = (lower[:-2] * 0x9E3779B1 + lower[1:-1] * 0x85EBCA77 + lower[2:] * 0xC2B2AE3D) >> np.uint32(16)
    few = letter[:-2].astype(np.int8) + letter[1:-1] + letter[2:] < 2
    return np.where(few, 0, np.maximum(number, 1)).astype(np.int64)


class LetterModel:
    """Log probability of each run of three bytes in each language; ``OTHER`` finds all of them equally likely."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = [*sorted(texts), OTHER]
        self.logs = np.full((_GRAMS, len(self.languages)), -np.log(_GRAMS), np.float32)
        for i, language in enumerate(self.languages[:-1]):
            seen = np.zeros(_GRAMS)
            for text in texts[language]:
                data = np.frombuffer(text.encode("utf-8", "replace")[:SAMPLE_BYTES], np.uint8)
                if len(data) > 2:
                    seen += np.bincount(_grams(data), minlength=_GRAMS)
            seen[0] = 0
            self.logs[:, i] = np.log((seen + 0.05) / (seen.sum() + 0.05 * _GRAMS))
        self.logs[0] = 0

    def likelihoods(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log likelihood of each text in each language; all 0 for a text without letters."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        if len(data) < 3:
            return total
        grams = _grams(data)
        ends = np.clip(offsets[1:] - 2, 0, len(grams))
        full = np.flatnonzero(ends > offsets[:-1])
        if len(full):
            cuts = np.column_stack([offsets[:-1][full], ends[full]]).ravel()
            rows = np.concatenate([self.logs[grams], np.zeros((1, total.shape[1]), np.float32)])
            total[full] = np.add.reduceat(rows, cuts, axis=0, dtype=np.float64)[::2]
        return total * EVIDENCE


def fit_letters(docs: DataFrame) -> LetterModel:
    """Learn from ``text`` and ``lang``: at most ``SAMPLE_TEXTS`` texts of each language, drawn by a hash of doc_id."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    texts = {}
    for row in known.select("lang").distinct().collect():
        some = known.where(F.col("lang") == row[0]).select("doc_id", F.substring("text", 1, SAMPLE_BYTES).alias("text"))
        texts[row[0]] = [r["text"] for r in some.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_TEXTS).collect()]
    return LetterModel(texts)


def _posterior(logs: np.ndarray) -> np.ndarray:
    """Chances from log weights, row by row."""
    chance = np.exp(logs - logs.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def _smoothed(counts: np.ndarray, own: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """A key's languages without the row itself, filled up with ``PRIOR_PAGES`` of the wider ``prior``."""
    counts = np.maximum(counts - own, 0) + PRIOR_PAGES * prior
    return counts / counts.sum(1, keepdims=True)


def identify(rows: DataFrame, model: LetterModel) -> DataFrame:
    """Language of each row from ``id, text, declared, suffix, host``: ``id, language, probability, letters, declared``.

    The text's likelihoods are combined with three priors that grouped sums over all rows supply: how often each
    language goes with the declared one, with the address suffix, and with the host. A host's counts are smoothed by
    its suffix's, and these by those of all rows; a row's own text never counts towards its priors. ``letters`` is
    the likeliest language by the text alone. Nulls in ``declared``, ``suffix`` or ``host`` are a value of their own. Texts
    without letters (also null and empty ones) are ``und`` with probability 1. Repeated rows are judged alike.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    n = len(model.languages)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [shared.value.likelihoods(data, offsets) for _, _, data, offsets in chunks(batch["text"])]
            logs = np.concatenate(logs) if logs else np.zeros((0, n))
            own = np.where(logs.any(1, keepdims=True), _posterior(logs), 0.0)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["declared"], batch["suffix"], batch["host"], _lists(logs), _lists(own)],
                                             names=["id", "declared", "suffix", "host", "logs", "own"])

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            logs, own, declared, suffix, host = (
                batch[c].flatten().to_numpy().reshape(-1, n) for c in ("logs", "own", "by_declared", "by_suffix", "by_host"))
            prior = _smoothed(host, own, _smoothed(suffix, own, every))
            said = _smoothed(declared, own, every) / every  # what the declaration adds to the languages in general
            chance = _posterior(logs + np.log(prior) + np.log(said))
            blank = ~logs.any(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.where(blank, OTHER, names[chance.argmax(1)]), pa.string()),
                 pa.array(np.where(blank, 1.0, chance.max(1))), pa.array(np.where(blank, OTHER, names[own.argmax(1)]), pa.string()),
                 batch["declared"]], names=["id", "language", "probability", "letters", "declared"])

    clean = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("declared", "suffix", "host")]
    measured = stored(rows.select(F.col("id").cast("long"), "text", *clean).mapInArrow(
        measure, "id long, declared string, suffix string, host string, logs array<double>, own array<double>"), "letters")

    def sums(prefix: str, *keys: str) -> DataFrame:
        """Expected rows of each language per key, from the texts alone."""
        parts = [F.sum(F.col("own")[i]).alias(f"_{i}") for i in range(n)]
        return measured.groupBy(*keys).agg(*parts).select(*keys, F.array(*[f"_{i}" for i in range(n)]).alias(prefix))

    every = np.array([(x or 0.0) + 1.0 for x in sums("every").first()["every"]])
    every /= every.sum()
    joined = (measured.join(sums("by_declared", "declared"), "declared").join(sums("by_suffix", "suffix"), "suffix")
              .join(sums("by_host", "host", "suffix"), ["host", "suffix"]))
    return (joined.select("id", "declared", "logs", "own", "by_declared", "by_suffix", "by_host")
            .mapInArrow(fuse, "id long, language string, probability double, letters string, declared string")
            .withColumn("declared", F.nullif("declared", F.lit(""))))


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column."""
    n = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(range(0, values.size + 1, n), pa.int32()), pa.array(values.ravel()))


def page_rows(pages: DataFrame) -> DataFrame:
    """``id, text, declared, suffix, host`` of HTML pages: visible text, the html tag's lang, and parts of the address."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    declared = F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    return pages.select(F.col("page_id").alias("id"), text.alias("text"), declared.alias("declared"),
                        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page of the ``pages`` table, with letter statistics learnt from ``documents``."""
    model = fit_letters(read_table(spark, folder, "documents"))
    return identify(page_rows(read_table(spark, folder, "pages")), model).withColumnRenamed("id", "page_id")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` that are in one of the languages its ``lang`` column names.

    ``source`` serves as the host. Documents identified as none of the languages, or without letters, go.
    Rows that share a doc_id stay if one of them does.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id"), "text",
                       F.col("lang").alias("declared"), F.lit("").alias("suffix"), F.col("source").alias("host"))
    kept = identify(rows, fit_letters(docs)).where(F.col("language") != OTHER).select(F.col("id").alias("kept_id")).distinct()
    return docs.join(kept, F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"])) == kept["kept_id"], "left_semi")
