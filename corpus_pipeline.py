"""From raw documents to packed training sequences: filter, de-duplicate and pack a corpus in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rasflow.llm.language import drop_unknown_languages
from rasflow.llm.lines import drop_repeated_lines
from rasflow.llm.near_documents import drop_near_duplicates
from rasflow.llm.packing import pack_table
from rasflow.llm.quality import drop_low_quality
from rasflow.llm.storage import stored
from rasflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text compresses like well-rated text."""
    return drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus names."""
    return drop_unknown_languages(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without lines that occur in an earlier place."""
    return drop_repeated_lines(docs).drop("removed")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every token piece in training sequences of 4096 tokens."""
    return pack_table(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read back by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
