"""Small made-up inputs with known answers for column functions and operators."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.functions.binning import quantile_bin_label, recency_bucket, unique_edges
from lapse.functions.columns import unique_column_names
from lapse.functions.time import epoch_to_timestamp, parse_event_time_text
from lapse.operators import metrics as m
from lapse.operators import quality as q
from lapse.operators import selection as sel
from lapse.operators import splits as sp
from lapse.operators.stats import quintile_edges
from lapse.operators.views import point_in_time_features


def test_epoch_units_decided_per_value(spark):
    df = spark.createDataFrame([(1700000000,), (1700000000000,)], "v long")
    got = [r["t"] for r in df.select(epoch_to_timestamp(F.col("v")).alias("t")).collect()]
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20)] * 2


def test_duplicate_names():
    assert unique_column_names(["a", "a", "a"]) == ["a", "a_dup1", "a_dup2"]
    assert unique_column_names(["a", "a", "a_dup1"]) == ["a", "a_dup1", "a_dup1_dup1"]


def test_recency_buckets(spark):
    df = spark.createDataFrame([(7.0,), (7.5,), (180.0,), (None,)], "d double")
    got = [r["b"] for r in df.select(recency_bucket(F.coalesce("d", F.lit(9999.0)), 99999).alias("b")).collect()]
    assert got == ["0-7", "8-30", "61-180", ">180"]


def test_quantile_bins_merge_and_close_right(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 7)], "x double")
    edges = unique_edges(quintile_edges(df, "x"))
    assert edges == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    labels = [r["l"] for r in df.orderBy("x").select(quantile_bin_label(F.col("x"), edges).alias("l")).collect()]
    assert labels[0] == labels[1] and len(set(labels[1:])) == 5
    for value, label in enumerate(labels[1:], start=2):
        low, high = map(float, label.strip("(]").split(", "))
        assert low < value <= high
    constant = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    const_edges = unique_edges(quintile_edges(constant, "x"))
    assert constant.select(quantile_bin_label(F.col("x"), const_edges).alias("l")).first()["l"] is None


# Made-up export times, good and bad, for the parser.
@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-01-05 10:00:00", dt.datetime(2023, 1, 5, 10)),
        ("  2023-01-05T10:00:00Z ", dt.datetime(2023, 1, 5, 10)),
        ("2023-01-05T12:00:00+02:00", dt.datetime(2023, 1, 5, 10)),
        ("2023-01-05 07:00:00-03:00", dt.datetime(2023, 1, 5, 10)),
        ("1672912800", dt.datetime(2023, 1, 5, 10)),
        ("1672912800000", dt.datetime(2023, 1, 5, 10)),
        ("N/A", None),
        ("", None),
        ("null", None),
        ("2023-02-30 10:00:00", None),
        ("2023-01-05", None),
        (None, None),
    ],
)
def test_legacy_time_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_event_time_text(F.col("s")).alias("t")).first()["t"] == expected


def test_point_in_time_ttl_edge(spark):
    t = dt.datetime(2024, 6, 1)
    requests = spark.createDataFrame([(1, 7, t), (2, 8, t), (3, 7, None)], "request_id long, user_id long, as_of_ts timestamp")
    snaps = spark.createDataFrame(
        [
            (7, t - dt.timedelta(days=90), t - dt.timedelta(days=89), 3.0, 10.0, None),
            (8, t - dt.timedelta(days=90, seconds=1), t, 4.0, 11.0, None),
        ],
        "user_id long, event_ts timestamp, created_ts timestamp, orders_30d double, avg_order_value double, "
        "last_order_ts timestamp",
    )
    got = {r["request_id"]: r for r in point_in_time_features(requests, snaps).collect()}
    assert got[1]["orders_30d"] == 3.0 and got[1]["feature_ts"] == t - dt.timedelta(days=90)
    assert got[2]["orders_30d"] is None
    assert got[3]["feature_ts"] is None


def test_point_in_time_prefers_latest_write(spark):
    t = dt.datetime(2024, 6, 1)
    requests = spark.createDataFrame([(1, 7, t)], "request_id long, user_id long, as_of_ts timestamp")
    snaps = spark.createDataFrame(
        [(7, t, t, 1.0, None, None), (7, t, t + dt.timedelta(hours=1), 2.0, None, None),
         (7, t + dt.timedelta(seconds=1), t, 9.0, None, None)],
        "user_id long, event_ts timestamp, created_ts timestamp, orders_30d double, avg_order_value double, "
        "last_order_ts timestamp",
    )
    assert point_in_time_features(requests, snaps).first()["orders_30d"] == 2.0


def test_constant_column_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 1), (1.0, 0)], "c double, label int")
    top = q.label_correlation_topk(df, k=5).collect()
    assert top[0]["column_name"] == "c" and top[0]["corr"] is None
    screen = sel.correlation_leak_screen(df, ["c"]).first()
    assert screen["corr"] is None and screen["dropped"] == 0


def test_exactly_ninety_percent_zeros_is_kept(spark):
    df = spark.createDataFrame([(0.0,)] * 9 + [(5.0,)], "x double")
    assert sel.near_constant_screen(df, ["x"]).first()["dropped"] == 0
    df2 = spark.createDataFrame([(0.0,)] * 10 + [(5.0,)] + [(0.0,)] * 0, "x double")
    assert sel.near_constant_screen(df2, ["x"]).first()["dropped"] == 1


def test_label_copy_is_a_perfect_threshold(spark):
    rows = [(float(y), y) for y in [0, 1, 1, 0, 1, 0, 0, 1]]
    df = spark.createDataFrame(rows, "copy double, label int")
    r = sel.threshold_leak_screen(df, ["copy"]).first()
    assert (r["best_accuracy"], r["cut"], r["direction"], r["leak"]) == (1.0, 0.0, "gt", 1)


def test_threshold_screen_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 40, 200).astype(float)
    y = (rng.random(200) < 0.3 + 0.01 * x).astype(int)
    x[:10] = np.nan
    df = spark.createDataFrame([(None if math.isnan(a) else float(a), int(b)) for a, b in zip(x, y)], "x double, label int")
    got = sel.threshold_leak_screen(df, ["x"]).first()
    vals = x[~np.isnan(x)]
    cuts = sorted(set(np.percentile(vals, list(range(1, 100)))))
    scored = np.where(np.isnan(x), -1.0, x)
    best = None
    for c in cuts:
        for order, rule in ((0, "gt"), (1, "le")):
            pred = scored > c if rule == "gt" else scored <= c
            acc = float(np.mean(pred.astype(int) == y))
            key = (-acc, c, order)
            if best is None or key < best[0]:
                best = (key, acc, c, rule)
    assert got["best_accuracy"] == pytest.approx(best[1])
    assert got["cut"] == pytest.approx(best[2]) and got["direction"] == best[3]


def test_thirteen_rows_five_folds(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(i, base + dt.timedelta(days=i)) for i in range(13)], "user_id long, as_of_ts timestamp")
    folds = sp.expanding_time_folds(df, k=5).groupBy("fold", "role").count().collect()
    sizes = {(r["fold"], r["role"]): r["count"] for r in folds}
    assert [sizes[(i, "train")] for i in range(1, 6)] == [3, 5, 7, 9, 11]
    assert all(sizes[(i, "validation")] == 2 for i in range(1, 6))


def test_auc_and_brier_on_a_formula_score(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], "score double, label int")
    assert m.roc_auc(df, []).first()["auc"] == pytest.approx(0.875)
    assert m.brier_score(df, []).first()["brier"] == pytest.approx(0.13)
    one_class = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, label int")
    assert m.roc_auc(one_class, []).first()["auc"] is None


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(3)
    s = np.round(rng.random(300), 2)
    y = (rng.random(300) < s).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "score double, label int")
    pos, neg = s[y == 1], s[y == 0]
    brute = np.mean([(p > n_) + 0.5 * (p == n_) for p in pos for n_ in neg])
    assert m.roc_auc(df, []).first()["auc"] == pytest.approx(brute)
    monotone = df.withColumn("score", F.exp("score"))
    assert m.roc_auc(monotone, []).first()["auc"] == pytest.approx(brute)


def test_stratified_split_sizes_and_partition_independence(spark):
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), int(i % 7 == 0)) for i in range(700)]
    df = spark.createDataFrame(rows, "user_id long, as_of_ts timestamp, label int")
    a = sp.stratified_split(df)
    counts = {(r["label"], r["part"]): r["count"] for r in a.groupBy("label", "part").count().collect()}
    assert counts[(1, "calib")] == 20 and counts[(0, "calib")] == 120
    b = sp.stratified_split(df.repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())
    with pytest.raises(ValueError):
        sp.stratified_split(spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1)], "user_id long, as_of_ts timestamp, label int"))


def test_temporal_split_cutoff(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(i, base + dt.timedelta(days=i)) for i in range(11)], "user_id long, as_of_ts timestamp")
    out = sp.temporal_split(df).collect()
    assert {r["cutoff"] for r in out} == {base + dt.timedelta(days=8)}
    assert sum(r["split"] == "train" for r in out) == 9


def test_diagnostics_flags(spark):
    df = spark.createDataFrame([(0, None, 1.0), (0, None, 1.0), (0, 2.0, 1.0)], "z long, n double, c double")
    got = {(r["column_name"], r["reason"]) for r in q.feature_diagnostics(df).collect()}
    assert ("z", "high_zero") in got and ("n", "nan_heavy") in got and ("c", "low_unique") in got
    audit = {(r["column_name"], r["reason"]) for r in q.constant_column_audit(df).collect()}
    assert ("z", "constant") in audit and ("c", "constant") in audit and ("n", "constant") not in audit


def test_hot_key_pass_is_bounded(spark):
    from lapse.operators.skew import MIN_ROWS_PER_SALT, hot_key_salts
    from lapse.session import shuffle_partitions

    # Made-up keys: one key holds a third of the rows, the rest are spread.
    n = 3 * MIN_ROWS_PER_SALT * 4
    rows = [(0,)] * (n // 3) + [(1 + i % 997,) for i in range(n - n // 3)]
    df = spark.createDataFrame(rows, "user_id long")
    salts = hot_key_salts(df, "user_id").collect()
    assert [r["user_id"] for r in salts] == [0]
    assert 1 <= salts[0]["n_salts"] <= shuffle_partitions(spark)
    spread = spark.createDataFrame([(i % 997,) for i in range(n)], "user_id long")
    assert hot_key_salts(spread, "user_id") is None
