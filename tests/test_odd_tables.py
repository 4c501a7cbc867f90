"""Key jobs against reference SQL on the small tables with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from lapse.plans import evaluation_jobs, evaluation_sql, feature_tables_sql, features_jobs, features_sql
from lapse.plans import training_jobs, training_sql, views_jobs, views_sql
from tests.conftest import TABLES
from tests.frames import assert_frames_match


@pytest.fixture(scope="module")
def odd_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(f"{root}/odd"):
        pytest.skip("no odd tables")
    return f"{root}/odd"


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


CASES = [
    (features_jobs.scan_events, features_sql.SCAN_EVENTS, ["event_id"]),
    (features_jobs.coerce_timestamps, features_sql.COERCE_TIMESTAMPS, ["raw_ts"]),
    (features_jobs.ingest_legacy_events, features_sql.INGEST_LEGACY_EVENTS, None),
    (features_jobs.trailing_windows_strict, features_sql.TRAILING_WINDOWS_STRICT, ["user_id", "as_of_ts"]),
    (features_jobs.trailing_windows_inclusive, features_sql.TRAILING_WINDOWS_INCLUSIVE, ["user_id", "as_of_ts"]),
    (features_jobs.features_at_requests, features_sql.FEATURES_AT_REQUESTS, ["request_id"]),
    (features_jobs.churn_label, features_sql.CHURN_LABEL, ["request_id"]),
    (features_jobs.user_features_penultimate_strict,
     feature_tables_sql.USER_FEATURES_PENULTIMATE_STRICT, ["user_id", "as_of_ts"]),
    (training_jobs.training_set, training_sql.TRAINING_SET, ["user_id", "as_of_ts"]),
    (views_jobs.point_in_time_features, views_sql.POINT_IN_TIME_FEATURES, ["request_id"]),
    (evaluation_jobs.roc_auc, evaluation_sql.ROC_AUC, ["model_version"]),
]


@pytest.mark.parametrize("job,statement,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd_duck, odd_dir, job, statement, keys):
    assert_frames_match(job(spark, odd_dir), odd_duck.execute(statement).df(), keys, rel=1e-9, abs_tol=1e-6)
