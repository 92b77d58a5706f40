"""Text quality from compression: how much better a text packs with a dictionary of good text than with one of bad text."""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.sources.tables import read_table

#: The most labelled texts of each quality that the dictionaries and the calibration learn from.
SAMPLE_TEXTS = 4000
#: Bytes of each sampled text that go into the dictionaries; texts are always scored whole.
EXCERPT_BYTES = 4096
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary),
                                    write_content_size=False, write_dict_id=False)


def features(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """What both dictionaries make of a text: the size difference over their sum, and each size over the text's own."""
    data = text.encode("utf-8", "replace")
    with_good, with_bad = len(good.compress(data)), len(bad.compress(data))
    return (with_bad - with_good) / (with_bad + with_good), with_good / (len(data) + 16), with_bad / (len(data) + 16)


def _columns(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x, x**2])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic curve over the features and their squares, by Newton's method."""
    x = _columns(x)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


class QualityModel:
    """Two zstandard dictionaries and the calibration of their size difference to the chance of good quality."""

    def __init__(self, good: list[str], bad: list[str]):
        """Half of the texts make the dictionaries, the other half calibrates. With one quality only, its share is the score."""
        self.share = (len(good) + 1) / (len(good) + len(bad) + 2)
        self.weights = None
        if min(len(good), len(bad)) < 4:
            return
        self.good, self.bad = (self._dictionary(texts[::2]) for texts in (good, bad))
        pair = _compressor(self.good), _compressor(self.bad)
        x = np.array([features(t, *pair) for t in good[1::2] + bad[1::2]])
        self.middle, self.spread = x.mean(0), x.std(0) + 1e-9
        y = np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
        self.weights = fit_logistic((x - self.middle) / self.spread, y)

    @staticmethod
    def _dictionary(texts: list[str]) -> bytes:
        """The dictionary is the texts' own content; zstandard finds the matches at the end of it cheapest."""
        return b"\n".join(t.encode("utf-8", "replace")[:EXCERPT_BYTES] for t in texts)[-DICTIONARY_BYTES:].ljust(8, b" ")

    def scores(self, texts: list[str]) -> np.ndarray:
        if self.weights is None or not texts:
            return np.full(len(texts), self.share)
        pair = _compressor(self.good), _compressor(self.bad)
        x = (np.array([features(t, *pair) for t in texts]) - self.middle) / self.spread
        return 1 / (1 + np.exp(-np.clip(_columns(np.clip(x, -6, 6)) @ self.weights, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_TEXTS) -> QualityModel:
    """Learn from at most ``most`` labelled texts of each quality, drawn evenly by a hash of their doc_id.

    Labels other than 0 and 1, labels without a document and repeated rows are ignored.
    """
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = None
    for quality in (0, 1):
        some = labels.where(F.col("quality") == quality).orderBy(order, "doc_id").limit(min(most, counts.get(quality, 0)))
        chosen = some if chosen is None else chosen.union(some)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "quality", F.coalesce("text", F.lit("")).alias("text")).collect())
    rows.sort(key=lambda r: r["doc_id"])
    return QualityModel([r["text"] for r in rows if r["quality"] == 1], [r["text"] for r in rows if r["quality"] == 0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 (likelier good). Null texts count as empty; other columns pass through.

    Only the texts are sent to Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores([t or "" for t in texts]), dtype="float64")

    return docs.withColumn("score", score("text"))


def _fold(modulus: int) -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of two thirds of the documents.

    Returns ``doc_id``, ``held_out`` (true for the third whose labels are not used), ``score`` and ``predicted`` (1 from 0.5).
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.1) -> DataFrame:
    """The documents of ``docs`` whose quality score is at least ``least``, with their columns unchanged.

    The low default only drops texts that are clearly bad, since a lost good document is gone for good.
    """
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), fit_quality(docs, labels))
    return scored.where(F.col("score") >= least).select("row.*")
