"""Jobs compared with DuckDB SQL statements of the same results over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from rasflow.plans import dashboards as D
from rasflow.plans import feature_records as R
from rasflow.plans import lines as L
from rasflow.plans import prefixed as X

CASES = [
    ("logs_view", D.logs_view, D.LOGS_VIEW_SQL, False),
    ("alert_distribution", D.alert_distribution, D.ALERT_DISTRIBUTION_SQL, False),
    ("level_distribution", D.level_distribution, D.LEVEL_DISTRIBUTION_SQL, True),
    ("type_distribution", D.type_distribution, D.TYPE_DISTRIBUTION_SQL, True),
    ("component_distribution", D.component_distribution, D.COMPONENT_DISTRIBUTION_SQL, True),
    ("alert_level_breakdown", D.alert_level_breakdown, D.ALERT_LEVEL_BREAKDOWN_SQL, True),
    ("alert_type_breakdown", D.alert_type_breakdown, D.ALERT_TYPE_BREAKDOWN_SQL, True),
    ("alert_component_breakdown", D.alert_component_breakdown, D.ALERT_COMPONENT_BREAKDOWN_SQL, True),
    ("daily_alert_counts", D.daily_alert_counts, D.DAILY_ALERT_COUNTS_SQL, False),
    ("top_alert_nodes", D.top_alert_nodes, D.TOP_ALERT_NODES_SQL, True),
    ("rack_alert_counts", D.rack_alert_counts, D.RACK_ALERT_COUNTS_SQL, False),
    ("duplicate_event_rows", D.duplicate_event_rows, D.DUPLICATE_EVENT_ROWS_SQL, False),
    ("node_alert_sessions", D.node_alert_sessions, D.NODE_ALERT_SESSIONS_SQL, False),
    ("alert_bursts", D.alert_bursts, D.ALERT_BURSTS_SQL, False),
    ("feature_value_profile", R.feature_value_profile, R.FEATURE_VALUE_PROFILE_SQL, False),
    ("validate_feature_records", R.validate_feature_records, R.VALIDATE_FEATURE_RECORDS_SQL, False),
    ("score_feature_records", R.score_feature_records, R.SCORE_FEATURE_RECORDS_SQL, False),
    ("structure_prefixed_logs", X.structure_prefixed_logs, X.STRUCTURE_PREFIXED_LOGS_SQL, False),
    ("prefixed_lines_per_minute", X.prefixed_lines_per_minute, X.PREFIXED_LINES_PER_MINUTE_SQL, False),
    ("dedupe_log_records", L.dedupe_log_records, L.DEDUPE_LOG_RECORDS_SQL, False),
    ("split_rejects", L.split_rejects, L.SPLIT_REJECTS_SQL, False),
    ("structure_logs", L.structure_logs, L.STRUCTURE_LOGS_SQL, False),
    ("reject_reason_counts", L.reject_reason_counts, L.REJECT_REASON_COUNTS_SQL, False),
    ("node_first_last_seen", L.node_first_last_seen, L.NODE_FIRST_LAST_SEEN_SQL, False),
    ("ingestion_lag_stats", L.ingestion_lag_stats, L.INGESTION_LAG_STATS_SQL, False),
    ("late_records", L.late_records, L.LATE_RECORDS_SQL, False),
    ("decompose_locations", L.decompose_locations, L.DECOMPOSE_LOCATIONS_SQL, False),
    ("assign_event_ids", L.assign_event_ids, L.ASSIGN_EVENT_IDS_SQL, False),
    ("encode_ordinals", L.encode_ordinals, L.ENCODE_ORDINALS_SQL, False),
    ("encode_one_hot", L.encode_one_hot, L.ENCODE_ONE_HOT_SQL, False),
    ("build_features", L.build_features, L.BUILD_FEATURES_SQL, False),
    ("score_events", L.score_events, L.SCORE_EVENTS_SQL, False),
    ("template_frequency", L.template_frequency, L.TEMPLATE_FREQUENCY_SQL, False),
    ("hourly_alert_counts", L.hourly_alert_counts, L.HOURLY_ALERT_COUNTS_SQL, False),
    ("unmatched_contents", L.unmatched_contents, L.UNMATCHED_CONTENTS_SQL, False),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def ordered_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sql(spark, root, name, job, sql, ordered):
    df = job(spark, root)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    cols, want = duck(root, sql)
    assert df.columns == cols
    assert sorted(got, key=ordered_key) == sorted(want, key=ordered_key)
    if ordered:
        assert got == want
