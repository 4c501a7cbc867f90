"""Properties of queries whose exact output is open: approximations, samples, models."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from lapse.operators import splits as sp
from lapse.operators.labels import sample_entities
from lapse.operators.metrics import roc_auc
from lapse.operators.stats import approx_value_quantiles
from lapse.plans import features_jobs, training_jobs


def test_approx_quantiles_are_inputs_within_rank_error(spark, sf001):
    events = features_jobs.events_of(spark, sf001)
    got = approx_value_quantiles(events).collect()
    values = np.array(
        [r["order_value"] for r in events.filter("is_purchase = 1 AND order_value IS NOT NULL").select("order_value").collect()]
    )
    n = len(values)
    for r in got:
        assert r["n_values"] == n
        assert r["value"] in set(values.tolist())
        assert (values <= r["value"]).sum() >= (r["q"] - 0.01) * n
        assert (values >= r["value"]).sum() >= (1 - r["q"] - 0.01) * n


def test_approx_temporal_split_share(spark, sf001):
    out = training_jobs.approx_temporal_split(spark, sf001).collect()
    share = sum(r["split"] == "train" for r in out) / len(out)
    assert abs(share - 0.8) <= 0.01
    cutoffs = {r["cutoff"] for r in out}
    assert len(cutoffs) == 1
    assert cutoffs.pop() in {r["as_of_ts"] for r in out}


def test_sample_is_distinct_reproducible_and_seeded(spark):
    base = dt.datetime(2024, 1, 1)
    keys = spark.createDataFrame([(i % 50, base + dt.timedelta(hours=i)) for i in range(300)], "user_id long, as_of_ts timestamp")
    a = sorted(sample_entities(keys, n=40, seed=42).collect())
    b = sorted(sample_entities(keys.repartition(7), n=40, seed=42).collect())
    c = sorted(sample_entities(keys, n=40, seed=7).collect())
    assert a == b and len(a) == 40 and len(set(a)) == 40 and a != c
    assert sample_entities(keys, n=1000, seed=42).count() == 300


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 400
    signal = rng.normal(size=n)
    noise = rng.normal(size=n)
    label = (signal + 0.3 * rng.normal(size=n) > 0).astype(int)
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), float(s) if i % 17 else None, float(z), int(y))
            for i, (s, z, y) in enumerate(zip(signal, noise, label))]
    return spark.createDataFrame(rows, "user_id long, as_of_ts timestamp, signal double, noise double, label int")


def test_global_positions_ignore_partitioning(spark):
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=(i * 37) % 101)) for i in range(101)]
    df = spark.createDataFrame(rows, "user_id long, as_of_ts timestamp")
    a = {(r["user_id"]): r["position"] for r in sp.global_positions(df, ["as_of_ts", "user_id"]).collect()}
    b = {(r["user_id"]): r["position"] for r in sp.global_positions(df.repartition(9), ["as_of_ts", "user_id"]).collect()}
    expected = {uid: pos for pos, (uid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert a == b == expected


def test_exact_percentiles_match_numpy(spark):
    from lapse.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(21)
    rows = [(int(g), float(np.round(v, 1))) for g, v in zip(rng.integers(0, 3, 3000), rng.normal(50, 20, 3000))]
    rows += [(3, 7.0)] * 5 + [(4, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = exact_percentiles(df, "v", probs, ["g"])
    for g in range(5):
        values = np.array([v for k, v in rows if k == g])
        assert got[(g,)] == pytest.approx(list(np.percentile(values, [p * 100 for p in probs])), rel=1e-12)
    assert exact_percentiles(df.filter("g = 3"), "v", probs)[()] == [7.0] * 6
