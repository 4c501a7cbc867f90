"""Feature and label jobs against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from lapse.plans import features_jobs as jobs
from lapse.plans import features_sql as sql
from tests.frames import assert_frames_match

CASES = [
    ("scan_events", sql.SCAN_EVENTS, ["event_id"]),
    ("event_quality_report", sql.EVENT_QUALITY_REPORT, None),
    ("infer_purchases", sql.INFER_PURCHASES, ["source", "is_purchase"]),
    ("coerce_timestamps", sql.COERCE_TIMESTAMPS, ["raw_ts"]),
    ("ingest_legacy_events", sql.INGEST_LEGACY_EVENTS, None),
    ("repair_epoch_timestamps", sql.REPAIR_EPOCH_TIMESTAMPS, ["raw_value"]),
    ("conform_feature_types", sql.CONFORM_FEATURE_TYPES, None),
    ("repair_feature_snapshots", sql.REPAIR_FEATURE_SNAPSHOTS, None),
    ("last_event_anchor", sql.LAST_EVENT_ANCHOR, ["user_id"]),
    ("nth_from_last_anchor", sql.NTH_FROM_LAST_ANCHOR, ["user_id"]),
    ("history_join", sql.HISTORY_JOIN, ["user_id", "as_of_ts", "event_id"]),
    ("trailing_windows_strict", sql.TRAILING_WINDOWS_STRICT, ["user_id", "as_of_ts"]),
    ("trailing_windows_inclusive", sql.TRAILING_WINDOWS_INCLUSIVE, ["user_id", "as_of_ts"]),
    ("window_activity", sql.WINDOW_ACTIVITY, ["user_id", "as_of_ts", "window_days"]),
    ("global_value_stats", sql.GLOBAL_VALUE_STATS, None),
    ("lifetime_rollup", sql.LIFETIME_ROLLUP, ["user_id"]),
    ("next_purchase", sql.NEXT_PURCHASE, ["request_id"]),
    ("churn_label", sql.CHURN_LABEL, ["request_id"]),
    ("features_at_requests", sql.FEATURES_AT_REQUESTS, ["request_id"]),
]


@pytest.mark.parametrize("name,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf001, name, statement, keys):
    actual = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(statement).df()
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_tol=1e-6)
