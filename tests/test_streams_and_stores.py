"""Streams equal their batch counterparts; writing jobs read back what they should."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from rasflow.plans import jobs, lines
from rasflow.operators.records import read_kafka_lines
from rasflow.schemas import EVENT_COLUMNS, PARSED_LOGS_FEATURES
from rasflow.sinks.archive import ARCHIVE_PARTS, archive_rows, by_minute, read_archive, write_archive
from rasflow.sources.tables import Tables


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


NO_TIME = [c for c in EVENT_COLUMNS if c != "time"]


@pytest.fixture(scope="module")
def in_parts(spark, small, tmp_path_factory):
    """The small tables, with the topic in a folder of several files as large tables are."""
    root = tmp_path_factory.mktemp("parts")
    t = Tables(spark, small)
    t.log_records.repartition(3).write.parquet(str(root / "log_records.parquet"))
    for name in ("event_templates", "alert_forest", "labelled_lines"):
        t.table(name).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_archive_has_few_files_per_minute(spark, tmp_path):
    path = str(tmp_path / "archive")
    rows = spark.range(0, 4000, 1, 16).select(
        F.col("id").cast("string").alias("message"), F.timestamp_seconds(F.col("id") % 5 * 60).alias("ts"))
    write_archive(archive_rows(rows, "message", "ts"), path)
    assert len(list((tmp_path / "archive").rglob("part-*.txt"))) <= 5 * 4  # not 5 * 16
    assert bag(read_archive(spark, path), ["minute", "message"]) == Counter((i % 5, str(i)) for i in range(4000))


def test_archive_has_one_file_for_a_quiet_minute_and_several_for_a_burst(spark, tmp_path):
    path = tmp_path / "archive"
    rows = spark.range(0, 1000, 1, 8).select(F.col("id").cast("string").alias("message"), F.timestamp_seconds(
        F.when(F.col("id") < 900, 0).otherwise(60)).alias("ts"))
    by_minute(archive_rows(rows, "message", "ts"), file_lines=100).write.partitionBy(*ARCHIVE_PARTS).text(str(path))
    files = Counter(f.parent.name for f in path.rglob("part-*.txt"))
    assert files["minute=1"] == 1 and files["minute=0"] > 1
    assert bag(read_archive(spark, str(path)), ["minute", "message"]) == Counter((int(i >= 900), str(i)) for i in range(1000))


def test_landing_keeps_values_and_sets_nulls_aside(spark, small, tmp_path):
    t = Tables(spark, small)
    assert bag(jobs.land_test_raw_logs(spark, small), ["message", "label"]) == bag(t.labelled_lines, ["message", "label"])
    cols = ["timestamp", *PARSED_LOGS_FEATURES]
    parsed = jobs.land_parsed_logs(spark, small)
    assert bag(parsed, cols) == bag(jobs.parsed_log_rows(t), cols)
    assert parsed.select("id").distinct().count() == parsed.count()

    rows = spark.createDataFrame([("a", True), (None, True), ("b", None), ("a", True)], "message string, label boolean")
    for times in (1, 2):
        landed = jobs.land_rows(spark, str(tmp_path / "lines"), rows, ["message", "label"], str(tmp_path / "aside"))
        assert bag(landed, ["message", "label"]) == Counter({("a", True): 2 * times})
        assert landed.select("id").distinct().count() == 2 * times
    assert bag(spark.read.parquet(str(tmp_path / "aside")), ["message", "label"]) == Counter({(None, True): 2, ("b", None): 2})


def test_topic_and_landing(spark, small):
    published = jobs.write_kafka_lines(spark, small)
    records = lines.dedupe_log_records(spark, small).filter(F.col("value").isNotNull())
    assert bag(published, ["topic", "value"]) == bag(records, ["topic", "value"])
    raw = jobs.land_raw_logs(spark, small)
    assert raw.count() == raw.select("id").distinct().count() == records.count()
    assert raw.filter(F.col("create_at").isNull() | F.col("message").isNull()).count() == 0


@pytest.fixture()
def store(spark, small, tmp_path):
    path = str(tmp_path / "event_logs")
    Tables(spark, small).event_logs.write.parquet(path)
    return path


def test_store_dedupe_is_idempotent(spark, small, store):
    once = jobs.dedupe_store(spark, store)
    ids_once = sorted(r["id"] for r in once.select("id").collect())
    twice = jobs.dedupe_store(spark, store)
    assert sorted(r["id"] for r in twice.select("id").collect()) == ids_once
    original = Tables(spark, small).event_logs
    groups = original.select(*[c for c in original.columns if c not in ("id", "time")]).distinct().count()
    assert len(ids_once) == groups


def test_append_and_backfill(spark, small, store, tmp_path):
    t = Tables(spark, small)
    before = spark.read.parquet(store).count()
    new_rows = lines.to_event_rows_plan(spark, small)
    after = jobs.append_events(spark, store, new_rows)
    assert after.count() == before + new_rows.count()
    assert after.select("id").distinct().count() == after.count()

    target = str(tmp_path / "backfill")
    for _ in range(2):
        jobs.backfill_events(spark, t.log_records, t.templates, t.forest, target, str(tmp_path / "rejects"),
                             "2026-02-03", "2026-02-05")
    stored = spark.read.parquet(target)
    expected = lines.to_event_rows_plan(spark, small).filter(F.col("date").between("2026-02-03", "2026-02-05"))
    assert bag(stored, NO_TIME) == bag(expected, NO_TIME)
    assert stored.select("kafka_partition", "kafka_offset").distinct().count() == stored.count()

    # Limiting the capture by delivery date (lines arrive well within two
    # days of their date here) gives the same store.
    pruned = str(tmp_path / "backfill_pruned")
    jobs.backfill_events(spark, t.log_records, t.templates, t.forest, pruned, str(tmp_path / "rejects2"),
                         "2026-02-03", "2026-02-05", delivery_margin_days=2)
    assert bag(spark.read.parquet(pruned), NO_TIME) == bag(expected, NO_TIME)
