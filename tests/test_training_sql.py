"""Training-set jobs against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from lapse.plans import training_jobs as jobs
from lapse.plans import training_sql as sql
from tests.frames import assert_frames_match

KEYS = ["user_id", "as_of_ts"]
CASES = [
    ("training_set", sql.TRAINING_SET, KEYS),
    ("training_set_summary", sql.TRAINING_SET_SUMMARY, None),
    ("choose_features", sql.CHOOSE_FEATURES, ["position"]),
    ("temporal_split", sql.TEMPORAL_SPLIT, KEYS),
    ("label_distribution", sql.LABEL_DISTRIBUTION, ["split", "label"]),
    ("class_weight", sql.CLASS_WEIGHT, None),
    ("impute_zero", sql.IMPUTE_ZERO, KEYS),
    ("churn_rate_by_recency_bucket", sql.CHURN_RATE_BY_RECENCY_BUCKET, ["recency_bucket"]),
    ("constant_column_audit", sql.CONSTANT_COLUMN_AUDIT, ["column_name", "reason"]),
    ("label_identity_check", sql.LABEL_IDENTITY_CHECK, ["column_name"]),
    ("label_correlation_topk", sql.LABEL_CORRELATION_TOPK, ["rank"]),
    ("feature_profile", sql.FEATURE_PROFILE, ["column_name"]),
    ("near_constant_screen", sql.NEAR_CONSTANT_SCREEN, ["column_name"]),
    ("low_variance_screen", sql.LOW_VARIANCE_SCREEN, ["column_name"]),
    ("coerce_numeric", sql.COERCE_NUMERIC, ["column_name"]),
    ("expanding_time_folds", sql.EXPANDING_TIME_FOLDS, ["fold", "user_id", "as_of_ts"]),
]


@pytest.mark.parametrize("name,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf001, name, statement, keys):
    actual = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(statement).df()
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_tol=1e-7)


SCREEN_CASES = [
    ("threshold_leak_screen", sql.THRESHOLD_LEAK_SCREEN),
    ("correlation_leak_screen", sql.CORRELATION_LEAK_SCREEN),
    ("impute_by_rule", sql.IMPUTE_BY_RULE),
    ("robust_scale", sql.ROBUST_SCALE),
]


@pytest.mark.parametrize("name,statement", SCREEN_CASES, ids=[c[0] for c in SCREEN_CASES])
def test_screen_chain_matches_reference_sql(spark, duck, sf001, name, statement):
    actual = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(statement).df()
    assert_frames_match(actual, expected, ["column_name"], rel=1e-9, abs_tol=1e-7)
