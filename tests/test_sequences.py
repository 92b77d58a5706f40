"""Silences and message order per location, against plain restatements."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from rasflow.operators.sequences import order_scores, silences
from rasflow.plans import lines, monitoring


def plain_silences(events, factor, min_times):
    times = defaultdict(set)
    for node, time in events:
        times[node].add(time)
    latest = max((t for ts in times.values() for t in ts), default=None)
    found = set()
    for node, ts in times.items():
        ts = sorted(ts)
        if len(ts) < min_times:
            continue
        gaps = sorted(b - a for a, b in zip(ts, ts[1:]))
        covered = timedelta()
        for usual in gaps:
            covered += usual
            if 2 * covered >= ts[-1] - ts[0]:
                break
        found |= {(node, a, b, usual.total_seconds()) for a, b in zip(ts, ts[1:]) if b - a > factor * usual}
        if latest - ts[-1] > factor * usual:
            found.add((node, ts[-1], None, usual.total_seconds()))
    return found


def placed_lines(spark, folder):
    racks = {r[:2] for r in lines.decompose_locations(spark, folder).where("rack is not null").select("kafka_partition", "kafka_offset").collect()}
    rows = lines.type_events(spark, folder).where("event_time is not null").select("kafka_partition", "kafka_offset", "node", "event_time")
    return {r[:2]: r for r in rows.collect() if r[:2] in racks}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_silences_of_the_topic(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = plain_silences([(r.node, r.event_time) for r in placed_lines(spark, folder).values()], 2, 4)
    got = monitoring.location_silences(spark, folder, factor=2, min_times=4).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_silences_of_made_up_events(spark):
    start = datetime(2026, 2, 3, 23, 50)
    events = [("a", start + timedelta(minutes=m)) for m in (0, 0, 1, 2, 3, 4, 15, 16, 17, 5000)] + [("b", start)]
    schema = "node string, event_time timestamp_ntz"
    assert {tuple(r) for r in silences(spark.createDataFrame(events, schema), 4, 3).collect()} == plain_silences(events, 4, 3)
    events = events[:9] + [("b", start + timedelta(days=1))]
    found = {tuple(r) for r in silences(spark.createDataFrame(events, schema), 4, 3).collect()}
    assert found == plain_silences(events, 4, 3) and any(r[2] is None for r in found)
    assert silences(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_order_scores_of_the_topic(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ids = {r[:2]: r[2] for r in lines.assign_event_ids(spark, folder).select("kafka_partition", "kafka_offset", "event_id").collect()}
    texts = {r[:2]: r[2] for r in lines.split_rejects(spark, folder).select("kafka_partition", "kafka_offset", "message").collect()}
    first, by_node, until = {}, defaultdict(list), datetime(2026, 2, 9)
    for position, r in sorted(placed_lines(spark, folder).items()):
        if first.setdefault(texts[position], position) == position:
            by_node[r.node].append((r.event_time, *position, ids[position]))
    steps = [(b, a[3]) for rows in by_node.values() for a, b in zip(sorted(rows), sorted(rows)[1:])]
    same = Counter((p, b[3]) for b, p in steps if b[0] < until)
    known = Counter(p for b, p in steps if b[0] < until)
    want = {b[1:3]: (p, b[3], known[p], same[p, b[3]] / known[p] if known[p] else None) for b, p in steps if b[0] >= until}
    got = monitoring.event_order_scores(spark, folder).collect()
    assert len(got) == len(want) and {r[:2]: r[2:] for r in got} == want


def test_no_events_have_no_order(spark):
    schema = "node string, event_time timestamp_ntz, kafka_partition int, kafka_offset long, event_id int"
    assert order_scores(spark.createDataFrame([], schema), "2026-02-09").collect() == []
