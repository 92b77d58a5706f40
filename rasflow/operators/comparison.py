"""Comparing two tables: how far their values differ, and which rows one lacks or has too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distribution_drift(live: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
    """How far the values of ``columns`` moved between two tables: ``feature, drift, unseen_share``, a row per column.

    ``drift`` is half the sum of the differences between each value's shares: 0 for equal distributions, 1 when no value
    is shared. ``unseen_share`` is the part of the live rows whose value no known row has. Both are null when a table is
    empty. All columns are counted in one pass over each table.
    """
    def values(df: DataFrame, live_rows: int, known_rows: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
        return df.select(F.inline(pairs), F.lit(live_rows).alias("live"), F.lit(known_rows).alias("known"))

    counts = (values(live, 1, 0).unionByName(values(known, 0, 1)).groupBy("feature", "value")
              .agg(F.sum("live").alias("live"), F.sum("known").alias("known")))
    # One row for each value may be many; their totals are again summed before they move.
    totals = counts.groupBy("feature").agg(F.sum("live").alias("live_rows"), F.sum("known").alias("known_rows"))
    # Whole numbers, in units of one part of all pairs of rows, so that rounding cannot put a part above the whole.
    ahead = F.expr("CAST(live AS DECIMAL(19, 0)) * known_rows - CAST(known AS DECIMAL(19, 0)) * live_rows")
    moved = counts.join(totals, "feature").select("feature", "known", ahead.alias("ahead"), F.expr(
        "CAST(CAST(live_rows AS DECIMAL(19, 0)) * known_rows AS DOUBLE)").alias("pairs")).groupBy("feature", "pairs").agg(
        F.sum(F.greatest("ahead", F.lit(0))).cast("double").alias("moved"),
        F.sum(F.when(F.col("known") == 0, F.col("ahead")).otherwise(0)).cast("double").alias("unseen"))
    names = live.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(moved, "feature", "left").select(
        "feature", F.try_divide("moved", "pairs").alias("drift"), F.try_divide("unseen", "pairs").alias("unseen_share"))


def row_digest(columns: list[str]) -> Column:
    """32 bytes that name the exact values of ``columns``; null differs from empty text, and no two columns can mix."""
    parts = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-"))
             for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def row_balance(expected: DataFrame, stored: DataFrame, columns: list[str], group: str) -> DataFrame:
    """How often each distinct row of ``columns`` is in either table: ``digest``, ``group``, ``expected``, ``stored``.

    Rows are equal when all their values are, nulls included. Only digests are exchanged, not the rows.
    """
    def digests(df: DataFrame, is_expected: int) -> DataFrame:
        return df.select(row_digest(columns).alias("digest"), group, F.lit(is_expected).alias("expected"),
                         F.lit(1 - is_expected).alias("stored"))

    return (digests(expected, 1).unionByName(digests(stored, 0)).groupBy("digest", group)
            .agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored")))


def missing_rows(expected: DataFrame, balance: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that ``stored`` lacks, each as often as it lacks it; ``balance`` is that of :func:`row_balance`."""
    lacking = balance.where(F.col("expected") > F.col("stored")).select(
        "digest", (F.col("expected") - F.col("stored")).alias("times"))
    rows = expected.select(row_digest(columns).alias("digest"), *columns).join(lacking, "digest")
    once = rows.groupBy("digest", "times").agg(F.any_value(F.struct(*columns)).alias("row"))
    return once.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")
