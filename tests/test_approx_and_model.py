"""Approximate reports within their error bounds, and the trained forest's held-out quality."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rasflow.plans import dashboards, lines, model
from rasflow.sources.tables import Tables


@pytest.fixture(scope="module")
def medium():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


def test_approx_distinct_nodes_within_five_percent(spark, medium):
    events = Tables(spark, medium).event_logs
    exact = {r["date"]: (r["n"], r["events"]) for r in events.groupBy("date").agg(
        F.count_distinct("node").alias("n"), F.count(F.lit(1)).alias("events")).collect()}
    got = {r["date"]: (r["nodes_estimate"], r["events"])
           for r in dashboards.approx_distinct_nodes_per_day(spark, medium).collect()}
    assert set(got) == set(exact)
    for d, (est, n_events) in got.items():
        n, e = exact[d]
        assert n_events == e
        assert abs(est - n) <= 0.05 * n


def test_approx_lag_percentiles_rank_bounds(spark, medium):
    lagged = lines._lagged(Tables(spark, medium)).select("kafka_partition", (F.col("lag_us") / 1e6).alias("lag"))
    per: dict[int, list[float]] = {}
    for r in lagged.collect():
        per.setdefault(r["kafka_partition"], []).append(r["lag"])
    for r in lines.approx_lag_percentiles(spark, medium).collect():
        values = sorted(per[r["kafka_partition"]])
        n = len(values)
        assert r["records"] == n
        for q, v in [(0.5, r["p50_s"]), (0.95, r["p95_s"]), (0.99, r["p99_s"])]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_top_templates_bounds(spark, medium):
    ids = lines.assign_event_ids(spark, medium)
    true = Counter(r["event_id"] for r in ids.collect())
    total = sum(true.values())
    tenth = sorted(true.values(), reverse=True)[min(9, len(true) - 1)]
    got = {r["event_id"]: r["lines_estimate"] for r in lines.approx_top_templates(spark, medium).collect()}
    assert len(got) == min(10, len(true))
    for e, est in got.items():
        assert abs(est - true[e]) <= 0.005 * total
        assert true[e] >= tenth - 0.01 * total
    assert all(e in got for e, n in true.items() if n > tenth + 0.01 * total)


def test_trained_forest_quality(spark, medium, tmp_path):
    t = Tables(spark, medium)
    scored, metrics = model.train_and_evaluate(t.labelled_lines, t.templates, str(tmp_path / "model"))
    assert metrics["rows"] >= 500
    assert metrics["accuracy"] >= 0.90
    assert metrics["roc_auc"] >= 0.85
    assert scored.filter((F.col("p_alert") < 0) | (F.col("p_alert") > 1)).count() == 0
    assert os.path.isdir(str(tmp_path / "model" / "model"))
