"""Jobs about returning customers against reference SQL."""

from __future__ import annotations

import pytest

from lapse.plans import behaviour_jobs as jobs
from lapse.plans import behaviour_sql as sql
from tests.frames import assert_frames_match

CASES = [
    ("churn_cohort_retention", sql.CHURN_COHORT_RETENTION, ["cohort_month", "months_since"]),
    ("purchase_interval_profile", sql.PURCHASE_INTERVAL_PROFILE, ["user_id"]),
    ("label_horizon_sweep", sql.LABEL_HORIZON_SWEEP, ["horizon_days"]),
    ("repurchase_curve", sql.REPURCHASE_CURVE, ["day"]),
]


@pytest.mark.parametrize("name,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf001, name, statement, keys):
    assert_frames_match(getattr(jobs, name)(spark, sf001), duck.execute(statement).df(), keys, abs_tol=1e-7)


def test_waits_that_were_cut_off_do_not_count_as_ended(spark):
    waits = spark.createDataFrame([(1, 1), (2, 1), (2, 0), (4, 1), (0, 0)], "length int, ended int")
    rows = jobs.still_waiting(waits).orderBy("day").collect()
    assert [(r["day"], r["at_risk"], r["repurchased"]) for r in rows] == [(1, 4, 1), (2, 3, 1), (3, 1, 0), (4, 1, 1)]
    assert [r["still_waiting"] for r in rows] == pytest.approx([0.75, 0.5, 0.5, 0.0])
