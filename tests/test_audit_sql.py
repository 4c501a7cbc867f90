"""Feature-table audits against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from lapse.plans import audit_sql as sql
from lapse.plans import features_jobs as jobs
from tests.frames import assert_frames_match

CASES = [
    ("feature_diagnostics", sql.FEATURE_DIAGNOSTICS, ["column_name", "reason"]),
    ("sparsity_checks", sql.SPARSITY_CHECKS, ["column_name", "reason"]),
    ("feature_table_summary", sql.FEATURE_TABLE_SUMMARY, None),
    ("future_feature_check", sql.FUTURE_FEATURE_CHECK, ["table_name"]),
    ("amount_width_bucket", sql.AMOUNT_WIDTH_BUCKET, ["user_id", "as_of_ts"]),
]


@pytest.mark.parametrize("name,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_reference_sql(spark, duck, sf001, name, statement, keys):
    actual = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(statement).df()
    assert_frames_match(actual, expected, keys, rel=1e-9, abs_tol=1e-9)
