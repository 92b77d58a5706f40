"""Intermediate tables."""

from __future__ import annotations

from rasflow.llm.storage import FREE_SHUFFLES, stored


def _shuffle_files(spark) -> int:
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    return env.blockManager().diskBlockManager().getAllFiles().mkString("\n").count("shuffle_")


def test_a_stored_table_keeps_its_rows_and_no_shuffle(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    table = stored(counts, "counts")
    assert _shuffle_files(spark) <= before
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert sorted(table.collect()) == sorted(counts.collect()) == sorted(stored(counts, "counts").collect())
