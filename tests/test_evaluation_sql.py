"""Prediction-log evaluation jobs against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from lapse.plans import evaluation_jobs as jobs
from lapse.plans import evaluation_sql as sql
from tests.frames import assert_frames_match

CASES = [
    ("roc_auc", sql.ROC_AUC, ["model_version"]),
    ("roc_auc_by_month", sql.ROC_AUC_BY_MONTH, ["model_version", "month"]),
    ("accuracy", sql.ACCURACY, ["model_version"]),
    ("confusion_matrix", sql.CONFUSION_MATRIX, ["model_version", "label", "predicted"]),
    ("classification_report", sql.CLASSIFICATION_REPORT, ["model_version", "row_name"]),
    ("brier_score", sql.BRIER_SCORE, ["model_version"]),
    ("calibration_curve", sql.CALIBRATION_CURVE, ["model_version", "bin"]),
    ("score_distribution", sql.SCORE_DISTRIBUTION, ["model_version"]),
    ("campaign_lift", sql.CAMPAIGN_LIFT, ["model_version", "decile"]),
    ("calibration_strategy", sql.CALIBRATION_STRATEGY, ["model_version"]),
]


@pytest.mark.parametrize("name,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf001, name, statement, keys):
    actual = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(statement).df()
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_tol=1e-9)
