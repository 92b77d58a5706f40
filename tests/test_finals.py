"""Windows and sessions are handed on once, when they are over; quarantines hold what was rejected."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rasflow.operators.records import read_kafka_lines
from rasflow.plans import jobs as batch_jobs
from rasflow.plans import lines
from rasflow.sources.tables import Tables
from rasflow.streaming import finals


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_late_change_withdraws_the_old_result(spark, tmp_path):
    path = str(tmp_path / "log")

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k string, n int")

    finals.hand_on(rows(("a", 1), ("b", 1)), path, 0)
    finals.hand_on(rows(("a", 2), ("b", 1), ("c", 1)), path, 1)
    finals.hand_on(rows(("a", 2), ("b", 1), ("c", 1)), path, 1)  # the batch runs again
    assert bag(finals.read_finals(spark, path)) == bag(rows(("a", 2), ("b", 1), ("c", 1)))
    assert bag(spark.read.parquet(f"{path}/batch=1")) == Counter({("a", 2, 1): 1, ("a", 1, -1): 1, ("c", 1, 1): 1})


def test_rejected_lines_are_quarantined(spark, small, tmp_path):
    split = lines.split_rejects(spark, small)
    path = split.inputFiles()[0].rsplit("/rejected=", 1)[0]
    quarantined = spark.read.parquet(f"{path}/rejected=true")
    assert bag(quarantined) == bag(split.where("reject_reason IS NOT NULL")) and quarantined.count() > 0

    t = Tables(spark, small)
    batch_jobs.backfill_events(spark, t.log_records, t.templates, t.forest, str(tmp_path / "store"), str(tmp_path / "rejects"),
                               "2026-02-03", "2026-02-05")
    delivered = read_kafka_lines(Tables(spark, small).log_records).where(F.to_date("kafka_ts").between("2026-02-03", "2026-02-05"))
    want = split.where("reject_reason IS NOT NULL").join(delivered.drop("message"), ["kafka_partition", "kafka_offset"], "left_semi")
    assert bag(spark.read.parquet(str(tmp_path / "rejects"))) == bag(want) and want.count() > 0
