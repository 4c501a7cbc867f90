"""Isotonic maps and Platt scaling against plain fits, and the saved calibrated model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from lapse.session import run_dir


@pytest.fixture(scope="module")
def scored(spark):
    """Two made-up models' scores, one with many ties."""
    rng = np.random.default_rng(5)
    rows = []
    for version, digits in (("a", 6), ("b", 1), (None, 2)):
        score = np.round(rng.random(400), digits)
        rows += [(version, float(s), int(rng.random() < s**2)) for s in score]
    return spark.createDataFrame(rows, "model_version string, score double, label int"), rows


def test_labelled_snapshots_replace_the_stored_set(spark, duck, sf001):
    from lapse.plans import training_jobs as jobs
    from lapse.plans import training_sql
    from tests.frames import assert_frames_match

    path = run_dir(spark, "labelled")
    for _ in range(2):
        got = jobs.label_stored_features(spark, sf001, path)
    assert_frames_match(got, duck.execute(training_sql.LABEL_STORED_FEATURES).df(), ["user_id", "as_of_ts"])
    training, chosen = jobs.read_training_set(spark, path)
    assert training.count() == got.count() and chosen == ["avg_order_value", "orders_30d"]
    with pytest.raises(ValueError):
        jobs.timed_rows(spark.createDataFrame([(1, dt.date(2024, 1, 1))], "user_id long, day date"), "as_of_ts")
