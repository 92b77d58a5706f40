"""Hand-written edge cases for the line rules, locations, templates, service logs,
fallback scoring and the dashboards' alert flag.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rasflow.functions.templates import Template
from rasflow.functions.times import epoch_seconds_text_to_ntz
from rasflow.operators.events import logs_view, structured_records
from rasflow.operators.fallback import OK, PERMANENT, TRANSIENT, score_with_fallback
from rasflow.operators.features import add_features, decompose_locations
from rasflow.operators.matching import assign_event_ids, assign_event_ids_compat, extract_template_params
from rasflow.operators.structure import structure_prefixed_lines, type_fields
from rasflow.plans.dashboards import alert_status_counts, count_by
from rasflow.schemas import TOPIC_RECORD_SCHEMA

P = "1117838570 2005.06.03"
N = "R02-M1-N0-C:J12-U11"
T = "2005-06-03-15.42.50.675872"

# (line, expected reason, node, nodeRepeat, type, component, level, content)
LINES = [
    (f"{P} {N} {T} {N} RAS KERNEL INFO cache parity error corrected", None, N, N, "RAS", "KERNEL", "INFO",
     "cache parity error corrected"),
    (f"{P} {N} {T} {N} NULL DISCOVERY SEVERE card missing", None, N, N, "NULL", "DISCOVERY", "SEVERE",
     "card missing"),
    (f"{P} {N} {T} RAS APP FATAL load failed", None, N, "-", "RAS", "APP", "FATAL", "load failed"),
    (f"{P} - {T} {N} RAS KERNEL INFO ok", None, "-", "-", "RAS", "KERNEL", "INFO", "ok"),
    (f"{P} {N} {T} {N} RAS KERNEL FATAL", None, N, N, "RAS", "KERNEL", "FATAL", ""),
    (f"{P} {N} {T} {N} extra RAS KERNEL INFO ok", None, N, N, "RAS", "KERNEL", "INFO", "ok"),
    (f"{P} NULL {T} NULL RAS MMCS ERROR down", None, "NULL", "NULL", "RAS", "MMCS", "ERROR", "down"),
    (f"{P} NULL {T} NULL  NULL MMCS ERROR down", None, "NULL", "NULL", "NULL", "MMCS", "ERROR", "down"),
    (f"{P} NULL {T} NULL NULL MMCS ERROR got NULL from card 7", None, "NULL", "NULL", "NULL", "from", "card",
     "7"),
    (f"{P} {N} {T} {N} NULL MMCS INFO lost RAS event queue 3", None, N, N, "RAS", "event", "queue", "3"),
    (f"{P} NULL {T} NULL NULL MMCS ERROR down", "marker", None, None, None, None, None, None),
    (f"{P} {N} {T} {N} RAS KERNEL INFO lost RAS event", "marker", None, None, None, None, None, None),
    ("truncated record 97", "marker", None, None, None, None, None, None),
    (f"{P} {N} {T} {N} RAS KERNEL", "tail", None, None, None, None, None, None),
    (f"- {P} {N} {T} {N} RAS KERNEL INFO ok", "head", None, None, None, None, None, None),
    (f"1117838570 2005.13.40 {N} {T} {N} RAS KERNEL INFO ok", "date", N, N, "RAS", "KERNEL", "INFO", "ok"),
    (f"  {P} {N} {T} {N} RAS KERNEL INFO padded\t\r ", None, N, N, "RAS", "KERNEL", "INFO", "padded"),
    (None, "marker", None, None, None, None, None, None),
]


def records(spark, values):
    ts = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    rows = [("raw-logs", 0, i, ts, None, None if v is None else v.encode() if isinstance(v, str) else v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_line_rules(spark):
    got = {r["kafka_offset"]: r for r in structured_records(records(spark, [x[0] for x in LINES])).collect()}
    for i, (line, reason, *fields) in enumerate(LINES):
        r = got[i]
        assert r["reject_reason"] == reason, line
        if fields[0] is not None:
            assert [r[c] for c in ["node", "nodeRepeat", "type", "component", "level", "content"]] == fields, line


def test_invalid_bytes_are_dropped_not_replaced(spark):
    raw = b"\xff" + f"{P} {N} {T} {N} RAS KERNEL INFO caf\xc3\xa9 \xe2\x82 ok".encode("latin-1")
    r = structured_records(records(spark, [raw])).collect()[0]
    assert r["message"] == raw.decode("utf-8", "ignore")
    assert r["content"] == "café  ok"


def test_odd_characters_inside_fields(spark):
    raw = b"\xff" + f"{P} {N} {T} {N} RAS \x01KERNEL INFO kept \ufffd sign".encode() + b"\xed\xa0\x80"
    r = structured_records(records(spark, [raw])).first()
    assert (r["reject_reason"], r["component"], r["content"]) == (None, "\x01KERNEL", "kept \ufffd sign")


def test_whole_text_patterns_include_a_final_line_end(spark):
    df = spark.createDataFrame([("machine check x\u0085",)], "content string")
    assert extract_template_params(df, TEMPLATES).first()["params"] == ["x\u0085"]
    prefixed = spark.createDataFrame([("081109\u0085 203615 x",)], "line string")
    assert structure_prefixed_lines(prefixed).first()["reject_reason"] == "date"
    times = spark.createDataFrame([("0000000000001",), ("1\n",), ("",), (None,)], "t string")
    got = [r[0] for r in times.select(epoch_seconds_text_to_ntz(F.col("t"))).collect()]
    assert got == [dt.datetime(1970, 1, 1, 0, 0, 1), None, None, None]


def test_event_time_and_date(spark):
    values = [f"{P} {N} 2005-06-03-15.42.50.1234567 {N} RAS KERNEL INFO x",
              f"{P} {N} 2005-06-03-15.42.50.5 {N} RAS KERNEL INFO x",
              f"{P} {N} 2005-06-03-24.00.00.0 {N} RAS KERNEL INFO x",
              f"1117838570 2005.02.29 {N} {T} {N} RAS KERNEL INFO x"]
    structured = structured_records(records(spark, values))
    rows = structured.collect()
    typed = {r["kafka_offset"]: r for r in type_fields(
        structured.filter(F.col("reject_reason").isNull())).collect()}
    assert typed[0]["event_time"] == dt.datetime(2005, 6, 3, 15, 42, 50, 123456)
    assert typed[1]["event_time"] == dt.datetime(2005, 6, 3, 15, 42, 50, 500000)
    assert typed[2]["event_time"] is None
    assert [r["reject_reason"] for r in rows if r["kafka_offset"] == 3] == ["date"]


LOCATIONS = [
    ("R02-M1-N0-C:J12-U11", (2, 1, 0, 0, 0, 12, 11), None),
    ("R23-M0-NC-I:J18-U01", (23, 0, 0, 12, 1, 18, 1), None),
    ("R00-M0-L2-U01-A", (0, 0, 1, 2, -1, -1, 1), "A"),
    ("R06-M1-L3-U18-C", (6, 1, 1, 3, -1, -1, 18), "C"),
    ("R06-M1-N3-C", (6, 1, 0, 3, 0, -1, -1), None),
    ("R06-M1-L3-U18-B", (6, 1, 1, 3, -1, -1, 18), "B"),
    ("R06-M1-Nd", (6, 1, 0, 13, -1, -1, -1), None),
    ("R06-MA-N1", (6, -1, 0, 1, -1, -1, -1), None),
    ("R06-M1-N2/junk", (6, 1, 0, 2, -1, -1, -1), None),
    ("R06-M1-S", (6, 1, -1, -1, -1, -1, -1), "S"),
    ("R06-M1-Na", (6, 1, 0, -1, -1, -1, -1), None),
    ("R06-M1-N10", (6, 1, 0, -1, -1, -1, -1), None),
    ("UNKNOWN_LOCATION", (-1, -1, -1, -1, -1, -1, -1), None),
    ("R99999999999-M1", (-1, 1, -1, -1, -1, -1, -1), None),
]


def test_locations(spark):
    df = spark.createDataFrame([(n, "RAS", "KERNEL", "INFO", 0) for n, _, _ in LOCATIONS],
                               "node string, type string, component string, level string, event_id int")
    feats = {r["node"]: r for r in add_features(df, keep=["node"]).collect()}
    parts = {r["node"]: r for r in decompose_locations(df).collect()}
    for node, codes, channel in LOCATIONS:
        r = feats[node]
        assert (r["rack"], r["midplane"], r["node_type"], r["node_no"], r["control_IO"], r["jid"], r["uid"]) == codes
        assert parts[node]["channel"] == channel
    compat = {r["node"]: r for r in add_features(df, keep=["node"], compat=True).collect()}
    assert compat["R23-M0-NC-I:J18-U01"]["control_IO"] == -1
    assert {"R06-M1-S", "R06-M1-Na", "R06-M1-N10", "UNKNOWN_LOCATION"}.isdisjoint(compat)


TEMPLATES = [Template("E7", "cache parity error corrected", 0), Template("E3", "<*> alignment exceptions", 1),
             Template("E12", "generating core.<*>", 2), Template("E5", "link retry (port <*>) after <*> ms", 3),
             Template("E21", "machine check <*>", 4), Template("E2", "machine check interrupt", 5),
             Template("E40", "never seen <*>", 6), Template("E8", "a_b 100%", 7),
             Template("E9", "path C:\\tmp\\<*>", 8), Template("E11", "<*>", 9)]


@pytest.mark.parametrize("content,event_id,compat_id,params", [
    ("machine check interrupt", 21, 2, ["interrupt"]),
    ("generating core.8", 12, 0, ["8"]),
    ("generating coreX8", 11, 0, ["generating coreX8"]),
    ("link retry (port 3) after 46 ms", 5, 0, ["3", "46"]),
    ("axb 100 x", 11, 0, ["axb 100 x"]),
    ("a_b 100%", 8, 8, []),
    ("path C:\\tmp\\x.log", 9, 0, ["x.log"]),
    ("", 11, 0, [""]),
    (" alignment exceptions", 3, 0, [""]),
])
def test_template_matching(spark, content, event_id, compat_id, params):
    df = spark.createDataFrame([(content,)], "content string")
    assert assign_event_ids(df, TEMPLATES).first()["event_id"] == event_id
    assert assign_event_ids_compat(df, TEMPLATES).first()["event_id"] == compat_id
    assert extract_template_params(df, TEMPLATES).first()["params"] == params


def test_prefixed_lines(spark):
    df = spark.createDataFrame([("f", 1, "081109 203615 148  INFO x"), ("f", 2, "991109 203615"),
                                ("f", 3, "081109"), ("f", 4, "not adate x"), ("f", 5, "080231 000000 a"),
                                ("f", 6, "   "), ("f", 7, "700101\t000000\tINFO  y ")],
                               "file_name string, line_no long, line string")
    got = {r["line_no"]: r for r in structure_prefixed_lines(df, "line").collect()}
    assert set(got) == {1, 2, 4, 5, 7}
    assert (got[1]["event_time"], got[1]["content"]) == (dt.datetime(2008, 11, 9, 20, 36, 15), "148 INFO x")
    assert (got[2]["event_time"], got[2]["content"]) == (dt.datetime(1999, 11, 9, 20, 36, 15), "")
    assert got[4]["reject_reason"] == "date" and got[4]["content"] is None
    assert got[5]["reject_reason"] == "date"
    assert got[7]["content"] == "INFO y"


def test_fallback_outcomes(spark):
    def predictor(batch: pd.DataFrame, attempt: int) -> pd.DataFrame:
        out = []
        for i in batch["id"]:
            if i == 1:
                out.append((TRANSIENT if attempt <= 2 else OK, "Alert"))
            elif i == 2:
                out.append((TRANSIENT, None))
            elif i == 3:
                out.append((PERMANENT, None))
            else:
                out.append((OK, None))
        return pd.DataFrame(out, columns=["status", "label"])

    df = spark.createDataFrame([(i,) for i in range(1, 5)], "id long")
    got = {r["id"]: (r["label"], r["calls"]) for r in score_with_fallback(df, predictor, backoff_s=0).collect()}
    assert got == {1: ("Alert", 3), 2: (None, 3), 3: (None, 1), 4: ("Non-alert", 1)}


def test_a_predictor_that_raises_or_answers_short_is_called_again(spark):
    def predictor(batch: pd.DataFrame, attempt: int) -> pd.DataFrame:
        if attempt == 1:
            raise ConnectionError("refused")
        return pd.DataFrame({"status": OK, "label": "Alert"}, index=range(len(batch) - (attempt == 2)))

    df = spark.range(4).coalesce(1)
    got = [tuple(r) for r in score_with_fallback(df, predictor, backoff_s=0).collect()]
    assert got == [(i, "Alert", 3) for i in range(4)]
    assert {r["label"] for r in score_with_fallback(df, predictor, max_calls=1, backoff_s=0).collect()} == {None}


def test_alert_flag_and_counts(spark):
    events = spark.createDataFrame([(1, "Alert", "FATAL", "RAS", "APP"), (2, "Non-alert", "INFO", "RAS", "APP"),
                                    (3, None, "INFO", "RAS", "APP"), (4, "alert", None, "NULL", None)],
                                   "id long, label string, level string, type string, component string")
    assert {r["alert_status"]: r["count"] for r in alert_status_counts(logs_view(events)).collect()} == \
        {"Alert": 1, "Non-Alert": 3}
    assert [tuple(r) for r in count_by(logs_view(events, False), "level").collect()] == [("INFO", 1), (None, 1)]
    assert [tuple(r) for r in count_by(logs_view(events), "level").collect()] == \
        [("INFO", 2), ("FATAL", 1), (None, 1)]
    assert logs_view(events).filter(F.col("is_alert").isNull()).count() == 1


def test_bracket_wildcard_dictionary(spark):
    from rasflow.functions.templates import BRACKET_WILDCARD

    bracket = [Template("E5", "link retry (port [*]) after [*] ms", 0, BRACKET_WILDCARD),
               Template("E6", "literal <*> stays", 1, BRACKET_WILDCARD)]
    df = spark.createDataFrame([("link retry (port 3) after 46 ms",), ("literal <*> stays",), ("literal x stays",)],
                               "content string")
    got = {r["content"]: (r["template_id"], r["params"]) for r in extract_template_params(df, bracket).collect()}
    assert got == {"link retry (port 3) after 46 ms": ("E5", ["3", "46"]), "literal <*> stays": ("E6", []),
                   "literal x stays": (None, None)}
