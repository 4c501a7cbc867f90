"""Feature-view jobs against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from lapse.plans import views_jobs as jobs
from lapse.plans import views_sql as sql
from tests.frames import assert_frames_match

CASES = [
    ("point_in_time_features", sql.POINT_IN_TIME_FEATURES, ["request_id"]),
    ("latest_feature_snapshot", sql.LATEST_FEATURE_SNAPSHOT, ["user_id"]),
    ("backfill_feature_view", sql.BACKFILL_FEATURE_VIEW, ["user_id", "event_ts"]),
    ("audit_feature_view", sql.AUDIT_FEATURE_VIEW, ["user_id", "event_ts"]),
    ("late_arrival_skew", sql.LATE_ARRIVAL_SKEW, ["request_id"]),
    ("materialize_incremental", sql.MATERIALIZE_INCREMENTAL, ["user_id"]),
]


@pytest.mark.parametrize("name,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf001, name, statement, keys):
    actual = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(statement).df()
    assert_frames_match(actual, expected, keys)
