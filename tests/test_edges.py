"""Hand-built edge cases for anchors, windows, labels and derived columns.

The events are made up for the test. T is 2024-04-01 00:00:00 UTC; with
n = 2 every user's anchor is T (user 3 by the fewer-than-n fallback, user 4
through two purchases tied at T).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapse.functions.time import days_between
from lapse.operators.anchors import history_join, nth_from_last_anchor
from lapse.operators.labels import churn_label, next_purchase
from lapse.operators.skew import hot_key_salts
from lapse.operators.windows import INCLUSIVE, STRICT, trailing_windows

T = dt.datetime(2024, 4, 1)
SCHEMA = "event_id long, user_id long, event_ts timestamp, event_type string, is_purchase int, order_value double"


def _events(spark):
    rows = []
    eid = 0

    def add(user, days, amount, purchase=True):
        nonlocal eid
        eid += 1
        rows.append((eid, user, T + dt.timedelta(days=days), "purchase" if purchase else "view",
                     1 if purchase else 0, amount))

    for d, a in [(-30, 40.0), (-7, 10.0), (-1, 20.0), (0, 30.0), (30, 50.0)]:
        add(1, d, a)
    add(2, -45, 80.0)
    add(2, 0, None, purchase=False)
    add(2, 31, 5.0)
    add(3, 0, None, purchase=False)
    add(4, -2, None)
    add(4, 0, 10.0)
    add(4, 0, 20.0)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def edge(spark):
    events = _events(spark)
    anchors = nth_from_last_anchor(events, 2)
    history = history_join(events, anchors.select("user_id", "as_of_ts"))
    strict = {r["user_id"]: r for r in trailing_windows(history, STRICT).collect()}
    inclusive = {r["user_id"]: r for r in trailing_windows(history, INCLUSIVE).collect()}
    labels = churn_label(next_purchase(events, anchors.select("user_id", "as_of_ts"), ["user_id", "as_of_ts"]))
    labels = {r["user_id"]: r for r in labels.collect()}
    return events, anchors, history, strict, inclusive, labels


def test_every_anchor_is_t(edge):
    _, anchors, *_ = edge
    got = {r["user_id"]: (r["as_of_ts"], r["fewer_than_n"]) for r in anchors.collect()}
    assert got == {1: (T, 0), 2: (T, 0), 3: (T, 1), 4: (T, 0)}


@pytest.mark.parametrize(
    "user,strict7,incl7,n30",
    [(1, (2, 30.0, 15.0), (2, 50.0, 25.0), (3, 3)), (2, (0, 0.0, None), (0, 0.0, 0.0), (0, 0)),
     (3, (0, 0.0, None), (0, 0.0, 0.0), (0, 0)), (4, (1, 0.0, None), (3, 30.0, 15.0), (1, 3))],
)
def test_window_edges(edge, user, strict7, incl7, n30):
    _, _, _, strict, inclusive, _ = edge
    s, i = strict[user], inclusive[user]
    assert (s["num_orders_7d"], s["sum_amount_7d"], s["avg_amount_7d"]) == strict7
    assert (i["num_orders_7d"], i["sum_amount_7d"], i["avg_amount_7d"]) == incl7
    assert (s["num_orders_30d"], i["num_orders_30d"]) == n30


@pytest.mark.parametrize("user,recency,drop,days,label", [(1, 0.0, 0, 30.0, 0), (2, 45.0, 1, 31.0, 1),
                                                         (3, None, 0, None, 1), (4, 0.0, 0, None, 1)])
def test_recency_drop_and_label(spark, edge, user, recency, drop, days, label):
    _, _, _, strict, _, labels = edge
    s = strict[user]
    got_recency = spark.range(1).select(
        days_between(F.lit(s["as_of_ts"]), F.lit(s["last_order_ts"]).cast("timestamp")).alias("r")
    ).first()["r"]
    assert got_recency == recency
    assert int(s["num_orders_30d"] == 0 and s["num_orders_60d"] > 0) == drop
    assert labels[user]["days_to_next"] == days
    assert labels[user]["label"] == label


def test_salted_history_equals_plain(spark, edge):
    events, anchors, history, *_ = edge
    salts = hot_key_salts(events, "user_id", rows_per_salt=1)
    assert salts is not None and salts.count() == 3  # users 1, 2 and 4 have more than one event
    salted = history_join(events, anchors.select("user_id", "as_of_ts"), salts)
    cols = ["user_id", "as_of_ts", "event_id", "event_ts", "is_purchase", "order_value", "delta_days", "event_day"]
    assert sorted(salted.select(*cols).collect()) == sorted(history.select(*cols).collect())
    plain = sorted(trailing_windows(history, STRICT).collect())
    assert sorted(trailing_windows(salted, STRICT).collect()) == plain


def test_nth_anchor_rejects_n_below_one(spark, edge):
    events, *_ = edge
    with pytest.raises(ValueError):
        nth_from_last_anchor(events, 0)


def test_later_events_leave_strict_windows_unchanged(spark, edge):
    events, anchors, _, strict, *_ = edge
    later = spark.createDataFrame([(999, 1, T + dt.timedelta(days=400), "purchase", 1, 7.0)], SCHEMA)
    history = history_join(events.unionByName(later), anchors.select("user_id", "as_of_ts"))
    again = {r["user_id"]: r for r in trailing_windows(history, STRICT).collect()}
    assert again == strict


def test_requests_find_purchases_in_other_ranges(spark, edge, many_ranges):
    events, *_ = edge
    # Made-up requests: several per user, some on purchase days and at purchase instants.
    times = [T - dt.timedelta(days=40), T - dt.timedelta(days=1), T, T + dt.timedelta(hours=1), T + dt.timedelta(days=30)]
    rows = [(i * 10 + j, u, t) for i, u in enumerate([1, 2, 3, 4, 5]) for j, t in enumerate(times)]
    requests = spark.createDataFrame(rows, "request_id long, user_id long, as_of_ts timestamp")
    rows = next_purchase(events, requests, ["request_id"]).collect()
    got = {r["request_id"]: r["next_purchase_ts"] for r in rows}
    assert len(rows) == len(got) == 25
    assert got[2] == T + dt.timedelta(days=30) and got[4] is None and got[3] == T + dt.timedelta(days=30)
    assert got[10] == T + dt.timedelta(days=31) and got[20] is None
    assert got[30] == T - dt.timedelta(days=2) and got[32] is None and got[40] is None


def test_split_request_windows_equal_plain(spark, edge):
    from lapse.operators.request_windows import request_window_features

    events, *_ = edge
    # Made-up requests: several per user, at and around event instants.
    times = [T - dt.timedelta(days=40), T - dt.timedelta(days=1, hours=3), T, T + dt.timedelta(hours=1), T + dt.timedelta(days=31)]
    rows = [(i * 10 + j, u, t) for i, u in enumerate([1, 2, 3, 4, 5]) for j, t in enumerate(times)]
    requests = spark.createDataFrame(rows, "request_id long, user_id long, as_of_ts timestamp")
    plain = request_window_features(events, requests, ["request_id"])
    split = request_window_features(events, requests, ["request_id"], rows_per_salt=1)
    assert sorted(split.collect()) == sorted(plain.collect())
    got = {r["request_id"]: r for r in plain.collect()}
    assert (got[2]["num_orders_7d"], got[2]["sum_amount_30d"], got[2]["n_events_total"]) == (2, 70.0, 4)
    assert got[40]["n_events_total"] == 0 and got[40]["pct_active_60d"] == 0.0


def test_deviation_of_large_close_amounts(spark):
    from lapse.operators.request_windows import request_window_features

    rows = [(str(i), 1, dt.datetime(2024, 3, day, 12), 1, 5_000_000 + i / 100) for i, day in enumerate((1, 5, 9), start=1)]
    events = spark.createDataFrame(rows, "event_id string, user_id long, event_ts timestamp, is_purchase int, order_value double")
    requests = spark.createDataFrame([(1, 1, dt.datetime(2024, 3, 9, 18))], "request_id long, user_id long, as_of_ts timestamp")
    found = request_window_features(events, requests, ["request_id"]).first()
    assert found["num_orders_30d"] == 3
    assert found["std_amount_30d"] == pytest.approx(0.01, rel=1e-6)
