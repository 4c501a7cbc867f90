"""Whole feature tables (including the bin labels) against reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from lapse.plans import feature_tables_sql as sql
from lapse.plans import features_jobs as jobs
from tests.frames import assert_frames_match

CASES = [
    ("user_features_penultimate_strict", sql.USER_FEATURES_PENULTIMATE_STRICT),
    ("user_features_last_strict", sql.USER_FEATURES_LAST_STRICT),
    ("user_features_last_inclusive", sql.USER_FEATURES_LAST_INCLUSIVE),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_feature_table_matches_reference_sql(spark, duck, sf001, name, statement):
    actual = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(statement).df()
    assert_frames_match(actual, expected, ["user_id", "as_of_ts"], rel=1e-9, abs_tol=1e-7)
