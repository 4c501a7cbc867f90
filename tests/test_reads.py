"""How often jobs read their events, and over how many tasks models are fitted."""

from __future__ import annotations

import datetime as dt

from lapse.operators.features import PENULTIMATE_STRICT, build_user_features
from lapse.operators.view_history import monthly_view_history
from lapse.plans.training_jobs import build_training_set
from lapse.sources.events import arrived_purchases

SCHEMA = "event_id long, user_id long, event_ts timestamp, event_type string, is_purchase int, order_value double"
START = dt.datetime(2024, 1, 1)
# Made-up purchases.
EVENTS = [(k, k % 5, START + dt.timedelta(days=3 * k), "purchase", 1, float(k)) for k in range(40)]


def counted(spark):
    """The events, and a counter of the rows read."""
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(EVENTS, 2).map(read), SCHEMA), reads


def test_view_history_reads_events_for_users_and_purchases_only(spark):
    events, reads = counted(spark)
    assert monthly_view_history(events, START + dt.timedelta(days=120)).count() == 16
    assert reads.value <= 2 * len(EVENTS)


def test_feature_windows_and_percentile_share_one_history(spark):
    events, reads = counted(spark)
    _, stats = build_user_features(events, PENULTIMATE_STRICT)
    assert stats["q90_amount"] is not None
    assert reads.value <= 3 * len(EVENTS)


def test_labels_need_no_second_removal_of_repeated_events(spark, monkeypatch):
    events = spark.createDataFrame([*EVENTS, *EVENTS[-3:]], SCHEMA)
    features = build_user_features(events, PENULTIMATE_STRICT)[0].checkpoint()
    monkeypatch.setattr(type(events), "dropDuplicates", lambda *_: 1 / 0)
    training, _, _ = build_training_set(events, features=features)
    # Each user buys every 15 days, and features are as of the last purchase but one.
    assert {(r["user_id"], r["days_to_next"], r["label"]) for r in training.collect()} == {(k, 15.0, 0) for k in range(5)}


def test_purchases_keep_their_first_arrival(spark):
    late, early = START + dt.timedelta(days=300), START + dt.timedelta(days=299)
    rows = [(*EVENTS[3], late), (*EVENTS[3], early), (*EVENTS[4], None), (9, 9, START, "view", 0, None, early)]
    found = arrived_purchases(spark.createDataFrame(rows, f"{SCHEMA}, ingest_ts timestamp")).collect()
    assert {(r["event_id"], r["ingest_ts"]) for r in found} == {(3, early), (4, None)} and len(found) == 2
