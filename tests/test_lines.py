"""Line jobs checked row by row against a plain-Python statement of the rules,
over the small tables and the odd-rows tables (nulls, copies, dirty lines)."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from rasflow.plans import lines as L
from rasflow.schemas import FEATURES


def distinct_records(root: str) -> dict:
    t = pq.read_table(f"{root}/log_records.parquet").to_pylist()
    out = {}
    for r in t:
        if r["topic"] == "raw-logs":
            out.setdefault((r["kafka_partition"], r["kafka_offset"]), r)
    return out


def expected_lines(root: str) -> dict:
    out = {}
    for key, r in distinct_records(root).items():
        line = bf.strip(bf.decode(r["value"]))
        reason, fields = bf.split_reason(line)
        out[key] = (line, reason, fields)
    return out


def templates(root: str):
    return [(r["template_id"], r["template"], r["ordinal"])
            for r in pq.read_table(f"{root}/event_templates.parquet").to_pylist()]


def forest(root: str) -> dict:
    trees: dict = {}
    for r in pq.read_table(f"{root}/alert_forest.parquet").to_pylist():
        trees.setdefault(r["tree"], {})[r["node"]] = r
    return trees


def keyed(df, *cols):
    return {(r["kafka_partition"], r["kafka_offset"]): tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_split_rejects_matches_rules(spark, root):
    exp = expected_lines(root)
    got = keyed(L.split_rejects(spark, root), "message", "reject_reason")
    assert got == {k: (line, reason) for k, (line, reason, _) in exp.items()}


def test_structure_logs_matches_rules(spark, root):
    exp = {k: tuple(f[c] for c in bf_fields()) for k, (_, reason, f) in expected_lines(root).items()
           if reason in (None, "date")}
    got = keyed(L.structure_logs(spark, root), *bf_fields())
    assert got == exp


def bf_fields():
    return ["timestamp", "date", "node", "time", "nodeRepeat", "type", "component", "level", "content"]


def test_type_events_dates_and_times(spark, root):
    exp = {k: (bf.calendar_date(f["date"]), bf.line_time(f["time"]))
           for k, (_, reason, f) in expected_lines(root).items() if reason is None}
    got = keyed(L.type_events(spark, root), "date", "event_time")
    assert got == exp


def test_locations_and_encodings(spark, root):
    accepted = {k: f for k, (_, reason, f) in expected_lines(root).items() if reason is None}
    parts = keyed(L.decompose_locations(spark, root), "rack", "midplane", "node_type", "node_no",
                  "control_IO", "jid", "uid", "channel")
    assert parts == {k: tuple(bf.location(f["node"]).values()) for k, f in accepted.items()}
    names = ["rack", "midplane", "node_type", "node_no", "control_IO", "jid", "uid", "type"]
    codes = keyed(L.encode_ordinals(spark, root), *names)
    assert codes == {k: tuple(bf.ordinals(f)[n] for n in names) for k, f in accepted.items()}
    hot_names = FEATURES[9:]
    hot = keyed(L.encode_one_hot(spark, root), *hot_names)
    assert hot == {k: tuple(bf.one_hot(f)[n] for n in hot_names) for k, f in accepted.items()}


def test_template_ids_and_params(spark, root):
    ts = templates(root)
    accepted = {k: f for k, (_, reason, f) in expected_lines(root).items() if reason is None}
    exp = {k: bf.first_template(f["content"], ts) for k, f in accepted.items()}
    ids = keyed(L.assign_event_ids(spark, root), "event_id")
    assert ids == {k: (bf.event_number(tid),) for k, (tid, _) in exp.items()}
    params = keyed(L.extract_template_params(spark, root), "template_id", "params")
    assert params == {k: (tid, p) for k, (tid, p) in exp.items()}
    literal = {}
    for tid, text, _ in sorted(ts, key=lambda t: t[2]):
        literal.setdefault(text, bf.event_number(tid))
    compat = keyed(L.assign_event_ids_compat(spark, root), "event_id")
    assert compat == {k: (literal.get(f["content"], 0),) for k, f in accepted.items()}
    # A literal template shadowed by an earlier wildcard template (for
    # example "scrubber <*>" before "scrubber switched to safe mode") gives
    # different ids in the two modes; all other literal matches agree.
    shadowed = {k for k, c in compat.items() if c[0] != 0 and c != ids[k]}
    assert all(ids[k][0] != 0 for k in shadowed)


def test_features_and_forest_scores(spark, root):
    ts, trees = templates(root), forest(root)
    accepted = {k: f for k, (_, reason, f) in expected_lines(root).items() if reason is None}
    feats = {}
    for k, f in accepted.items():
        row = {**bf.ordinals(f), **bf.one_hot(f),
               "eventId": bf.event_number(bf.first_template(f["content"], ts)[0])}
        feats[k] = row
    got = keyed(L.build_features(spark, root), *FEATURES)
    assert got == {k: tuple(v[c] for c in FEATURES) for k, v in feats.items()}
    scores = keyed(L.score_events(spark, root), "p_alert", "label")
    n = len(trees)
    exp = {}
    for k, v in feats.items():
        s = bf.forest_sum(trees, v)
        exp[k] = (None, None) if s != s else (s / n, "Alert" if s > n / 2 else "Non-alert")
    assert scores == exp


def test_compat_features_drop_unlisted_node_numbers(spark, small):
    got = keyed(L.build_features_compat(spark, small), "node_no", "control_IO")
    full = keyed(L.build_features(spark, small), "node_no", "control_IO")
    assert set(got) <= set(full)
    assert all(v[0] >= 0 and v[1] in (0, -1) for v in got.values())


def test_daily_template_share(spark, root):
    from collections import Counter

    ts = templates(root)
    per = Counter()
    for _, (_, reason, f) in expected_lines(root).items():
        if reason is None:
            per[(bf.calendar_date(f["date"]), bf.event_number(bf.first_template(f["content"], ts)[0]))] += 1
    days = Counter()
    for (d, _), n in per.items():
        days[d] += n
    got = {(r["date"], r["event_id"]): (r["lines"], round(r["share"], 12))
           for r in L.daily_template_share(spark, root).collect()}
    assert got == {k: (n, round(n / days[k[0]], 12)) for k, n in per.items()}


def test_node_alert_rate(spark, small):
    from collections import defaultdict

    ts, trees = templates(small), forest(small)
    n = len(trees)
    per = defaultdict(lambda: [0, 0])
    for _, (_, reason, f) in expected_lines(small).items():
        if reason is None:
            row = {**bf.ordinals(f), **bf.one_hot(f),
                   "eventId": bf.event_number(bf.first_template(f["content"], ts)[0])}
            per[(f["node"], bf.calendar_date(f["date"]))][0] += 1
            per[(f["node"], bf.calendar_date(f["date"]))][1] += int(bf.forest_sum(trees, row) > n / 2)
    totals = defaultdict(lambda: [0, 0])
    for (node, _), (lines_, alerts) in per.items():
        totals[node][0] += lines_
        totals[node][1] += alerts
    got = {(r["node"], r["day"]): r for r in L.node_alert_rate(spark, small).collect()}
    assert set(got) == set(per)
    for k, (lines_, alerts) in per.items():
        r = got[k]
        assert (r["lines"], r["alerts"]) == (lines_, alerts)
        base = totals[k[0]][1] * 1000.0 / totals[k[0]][0]
        assert abs(r["node_alerts_per_1000"] - base) < 1e-9
        assert (r["ratio"] is None) == (base == 0)
