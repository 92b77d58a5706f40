"""Jobs that watch the labelling, against plain restatements over small tables and rows made up here."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rasflow.functions.forest import Forest
from rasflow.operators.comparison import distribution_drift
from rasflow.operators.mining import extend_dictionary, generalised
from rasflow.operators.precursors import followed_by_alert, precursor_rates
from rasflow.operators.scoring import score
from rasflow.plans import lines, model, monitoring
from rasflow.schemas import ALERT, FEATURES
from rasflow.sinks import versions
from rasflow.sources.tables import Tables

WS = " \t\n\x0b\x0c\r"


def by_position(df):
    return {(r["kafka_partition"], r["kafka_offset"]): r for r in df.collect()}


@pytest.mark.parametrize("content, expected", [
    ("core 12 at 0x1f 9 failed", "core <*> at <*> failed"), ("a1\t\tb2 c", "<*> c"), ("7", "<*>"), ("", ""), (" x 1 ", " x <*> "),
    ("no digits ٣ here", "no digits ٣ here"), ("a <*> 5", "a <*> <*>"), ("x1\xa0y z", "<*> z"), ("w" * 200_000 + " 1", "w" * 200_000 + " <*>"),
    ("1 " * 20_000 + "end", "<*> end"), ("50% of $1 \\2", "<*> of <*>")])
def test_words_with_digits_become_wildcards(spark, content, expected):
    df = spark.createDataFrame([(content,)], "content string")
    assert df.select(generalised(F.col("content"))).first()[0] == expected


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_extended_dictionary(spark, request, tables):
    folder = request.getfixturevalue(tables)
    t = Tables(spark, folder)
    before = by_position(lines.assign_event_ids(spark, folder))
    word = f"[^{WS}]*[0-9][^{WS}]*"
    texts = Counter(re.sub(f"(?<![^{WS}]){word}(?:[{WS}]+{word})*", "<*>", r["content"]) for r in before.values() if r["event_id"] == 0)
    want = sorted(((-n, x.encode()) for x, n in texts.items() if n >= 3 and x not in ("", "<*>")))
    extended = monitoring.extend_templates(spark, folder, min_lines=3)
    known = t.event_templates.collect()
    rows = {r["ordinal"]: r for r in extended.collect()}
    place = max(r["ordinal"] for r in known) + 1
    number = max(int(r["template_id"].rsplit("E", 1)[1]) for r in known) + 1
    assert len(rows) == len(known) + len(want)
    for i, (n, text) in enumerate(want):
        r = rows[place + i]
        assert (r["template_id"], r["template"], r["lines"]) == (f"E{number + i}", text.decode(), -n)
    # Lines that matched keep their id, and those behind the new templates match now.
    from rasflow.operators.matching import assign_event_ids, collect_templates
    content = lines.assign_event_ids(spark, folder).select("kafka_partition", "kafka_offset", "content")
    for position, r in by_position(assign_event_ids(content, collect_templates(extended))).items():
        old = before[position]["event_id"]
        text = re.sub(f"(?<![^{WS}]){word}(?:[{WS}]+{word})*", "<*>", r["content"])
        assert r["event_id"] == old if old else (r["event_id"] > 0) >= (text.encode() in {x for _, x in want})


def test_an_empty_dictionary_starts_at_its_first_place(spark):
    empty = spark.createDataFrame([], "template_id string, template string, ordinal int")
    unmatched = spark.createDataFrame([("b 1",)] * 2 + [("a 1",)] * 2 + [("once",)], "content string")
    assert [tuple(r) for r in extend_dictionary(empty, unmatched, 2).orderBy("ordinal").collect()] == \
        [("E1", "a <*>", 0, 2), ("E2", "b <*>", 1, 2)]


def test_param_stats_equal_a_plain_count(spark, small):
    values = defaultdict(list)
    for r in lines.extract_template_params(spark, small).collect():
        for i, x in enumerate(r["params"] or [], 1):
            values[r["template_id"], i].append(x)
    want = {}
    for key, texts in values.items():
        numbers = [float(x) for x in texts if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x)]
        want[key] = (len(texts), len(set(texts)), len(numbers), min(numbers, default=None), max(numbers, default=None))
    assert {(r[0], r[1]): tuple(r)[2:] for r in monitoring.template_param_stats(spark, small).collect()} == want


def followed(rows, window_s):
    """For every harmless line, look for the first alert after it at its node."""
    alerts = defaultdict(list)
    for node, time, _, label in rows:
        if label == ALERT:
            alerts[node].append(time)
    found = Counter(), Counter()
    for node, time, event, label in rows:
        if label == "Non-alert":
            times = sorted(alerts[node])
            at = bisect_right(times, time)
            found[0][event] += 1
            found[1][event] += at < len(times) and times[at] - time <= timedelta(seconds=window_s)
    return found


@pytest.mark.parametrize("window_s", [1, 60, 3600])
def test_precursors_equal_a_search_for_the_next_alert(spark, window_s):
    # Made-up lines: ties, lines before 1970, exact window ends, one busy node.
    start = datetime(1969, 12, 31, 23)
    rows = [(["a", "busy", "busy", ""][i % 4], start + timedelta(seconds=(i * 37) % 5000, microseconds=i % 3 // 2), i % 5,
             ALERT if i % 23 == 0 else "Non-alert" if i % 29 else None) for i in range(900)]
    rows += [("end", start, 9, "Non-alert"), ("end", start + timedelta(seconds=window_s), 9, ALERT)]
    df = spark.createDataFrame(rows, "node string, event_time timestamp_ntz, event_id int, label string")
    counts, hits = followed(rows, window_s)
    got = {r["event_id"]: r for r in precursor_rates(df, window_s=window_s).collect()}
    overall = sum(hits.values()) / sum(counts.values())
    assert {k: (r["lines"], r["followed"]) for k, r in got.items()} == {k: (counts[k], hits[k]) for k in counts}
    assert all(r["lift"] == pytest.approx(hits[k] / counts[k] / overall) for k, r in got.items())
    assert followed_by_alert(df.limit(0)).count() == 0


def test_precursors_of_the_topic(spark, small):
    typed, ids, labels = (by_position(q(spark, small)) for q in (lines.type_events, lines.assign_event_ids, lines.score_events))
    rows = [(r["node"], r["event_time"], ids[p]["event_id"], labels[p]["label"]) for p, r in typed.items()
            if r["event_time"] and re.match("R[0-9]", r["node"])]
    counts, hits = followed(rows, 86_400)
    got = monitoring.alert_precursors(spark, small, window_s=86_400).collect()
    assert sum(hits.values()) > 0
    assert {r["event_id"]: (r["lines"], r["followed"]) for r in got} == {k: (counts[k], hits[k]) for k in counts}


def test_drift_equals_a_plain_computation(spark):
    live = [(1, 5), (1, 6), (2, 6), (3, 5)]
    known = [(1, 7), (1, 7), (4, 7)]
    frames = [spark.createDataFrame(rows, "a int, b int") for rows in (live, known)]
    got = {r["feature"]: (r["drift"], r["unseen_share"]) for r in distribution_drift(*frames, ["a", "b"]).collect()}
    assert got["a"] == (pytest.approx((abs(2 / 4 - 2 / 3) + 1 / 4 + 1 / 4 + 1 / 3) / 2), 0.5)
    assert got["b"] == (1.0, 1.0)
    for pair in ((frames[0], frames[1].limit(0)), (frames[0].limit(0), frames[1]), (frames[0].limit(0), frames[1].limit(0))):
        assert [tuple(r)[1:] for r in distribution_drift(*pair, ["a", "b"]).collect()] == [(None, None)] * 2
    assert all(r["drift"] == r["unseen_share"] == 0 for r in distribution_drift(frames[0], frames[0], ["a", "b"]).collect())


def test_feature_drift_of_the_topic(spark, small):
    t = Tables(spark, small)
    sides = [lines.build_features(spark, small).collect(), model.labelled_features(t.labelled_lines, t.templates).collect()]
    got = {r["feature"]: r for r in monitoring.feature_drift(spark, small).collect()}
    assert set(got) == set(FEATURES)
    for name in ("rack", "eventId", "level_FATAL"):
        live, known = (Counter(r[name] for r in side) for side in sides)
        shares = [(live[v] / len(sides[0]), known[v] / len(sides[1])) for v in {*live, *known}]
        assert got[name]["drift"] == pytest.approx(sum(abs(a - b) for a, b in shares) / 2)
        assert got[name]["unseen_share"] == pytest.approx(sum(a for a, b in shares if b == 0))


def test_audit_finds_lost_and_repeated_events(spark, small, tmp_path):
    events = lines.type_events(spark, small).select(*monitoring.AUDITED, "kafka_offset").collect()
    # Made-up losses and doubles; one event is null in every column but its date, one has empty text there.
    schema = lines.type_events(spark, small).select(*monitoring.AUDITED).schema
    expected = [tuple(r)[:8] for r in events] + [(None, events[0]["date"], *[None] * 6)] * 3 + [("", events[0]["date"], *[""] * 6)]
    stored = [r for i, r in enumerate(expected) for _ in range(0 if i % 50 == 0 else 2 if i % 70 == 1 else 1)][:-3]
    frames = [spark.createDataFrame(rows, schema) for rows in (expected, stored)]
    report = monitoring.audit_events(*frames, str(tmp_path / "missing"))
    e, s = Counter(expected), Counter(stored)
    assert Counter(tuple(r) for r in spark.read.parquet(str(tmp_path / "missing")).collect()) == e - s
    for r in report.collect():
        def of(counts):
            return sum(n for x, n in counts.items() if x[1] == r["date"])
        assert tuple(r)[1:] == (of(e), of(s), of(e - s), of(s - e))
        assert r["expected"] - r["missing"] + r["surplus"] == r["stored"]


def test_retrained_forest_replaces_a_worse_one_only(spark, small, tmp_path):
    t = Tables(spark, small)
    path = str(tmp_path / "forest")
    bad = spark.createDataFrame([(0, 0, None, None, None, None, 1.0)], t.alert_forest.schema)  # says alert to everything
    versions.publish(path, bad)
    report = {r["forest"]: r for r in model.retrain_forest(t.labelled_lines, t.templates, path, str(tmp_path / "work"), num_trees=9).collect()}
    assert report["new"]["active"] and report["new"]["correct"] > report["stored"]["correct"]
    active = versions.read_latest(spark, path)
    rows = active.collect()
    for tree in {r["tree"] for r in rows}:
        nodes = {r["node"]: r for r in rows if r["tree"] == tree}
        children = [c for r in nodes.values() if r["feature"] for c in (r["left"], r["right"])]
        assert sorted([0, *children]) == sorted(nodes)
        for r in nodes.values():
            inner = (r["feature"] in FEATURES, r["threshold"] is not None, r["left"] is not None, r["right"] is not None, r["p_alert"] is None)
            assert all(inner) or (not any(inner) and 0 <= r["p_alert"] <= 1)
    # The exported forest says what the trained model says.
    from pyspark.ml.classification import RandomForestClassificationModel
    from pyspark.ml.feature import VectorAssembler
    feats = model.labelled_features(t.labelled_lines, t.templates)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    trained = {r["id"]: r["prediction"] == 1 for r in RandomForestClassificationModel.load(f"{tmp_path}/work/model").transform(vectors).collect()}
    assert {r["id"]: r["label"] == ALERT for r in score(feats, Forest.from_table(active), ["id"]).collect()} == trained
    # A second run with less training is no better and leaves the forest alone.
    again = model.retrain_forest(t.labelled_lines, t.templates, path, str(tmp_path / "again"), num_trees=1, max_depth=1).collect()
    assert [r["forest"] for r in again if r["active"]] == ["stored"]
    assert Counter(map(tuple, versions.read_latest(spark, path).collect())) == Counter(map(tuple, rows))
