"""Drift between two tables against plain distribution functions."""

from __future__ import annotations

import numpy as np
import pytest

from lapse.operators.quality import feature_drift


def test_distance_and_null_shares(spark, many_ranges):
    rng = np.random.default_rng(3)
    a, b = np.round(rng.normal(size=500), 1), np.round(rng.normal(0.4, 1.2, size=300), 1)
    nullable = lambda x: None if x > 1.5 else float(x)
    train = spark.createDataFrame([(float(x), nullable(x), 1.0, None, 1) for x in a], "x double, y double, apart double, none double, label int")
    scored = spark.createDataFrame([(float(x), nullable(x), 2.0, 5.0) for x in b], "x double, y double, apart double, none double")
    got = {r["feature"]: r for r in feature_drift(train, scored, ["x", "y", "apart", "none"]).collect()}
    gap = lambda a, b: max(abs((a <= x).mean() - (b <= x).mean()) for x in np.concatenate([a, b]))
    assert got["x"]["distance"] == pytest.approx(gap(a, b)) and got["x"]["train_null_share"] == 0
    assert got["y"]["distance"] == pytest.approx(gap(a[a <= 1.5], b[b <= 1.5]))
    assert got["y"]["train_null_share"] == pytest.approx((a > 1.5).mean()) and got["y"]["scored_null_share"] == pytest.approx((b > 1.5).mean())
    assert got["apart"]["distance"] == 1 and got["none"]["distance"] is None and got["none"]["train_null_share"] == 1
    same = feature_drift(train, train.unionByName(train), ["x", "y"]).collect()
    assert [r["distance"] for r in same] == pytest.approx([0, 0])


def test_values_are_counted_together_and_stored_once(spark, monkeypatch):
    rows = spark.range(9).selectExpr("cast(id as double) x")
    stored, plain = [], type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda df, *a, **b: stored.append(df.columns) or plain(df, *a, **b))
    assert feature_drift(rows, rows.where("x < 3"), ["x"]).first()["distance"] == pytest.approx(6 / 9)
    assert len(stored) == 1
