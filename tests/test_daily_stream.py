"""Daily purchase totals of a stream whose rows are not in arrival order."""

from __future__ import annotations

import datetime as dt

from lapse.streaming.daily import add_purchases, close_open_days, late_purchases, read_daily_totals, start_daily_purchases

SCHEMA = "event_id long, user_id long, event_ts timestamp, ingest_ts timestamp, is_purchase int, order_value double"
NOON = dt.datetime(2024, 3, 1, 12)
# Made-up purchases: (event id, user, days until it happened, days until it arrived, amount).
ARRIVALS = [
    (1, 7, 0, 0, 10.0),
    (5, 8, 30, 30, 1.0),  # closes the first day
    (2, 7, 0, 2, 10.0),  # read weeks behind a later arrival, yet it came in time
    (2, 7, 0, 2, 10.0),
    (3, 7, 0, 4, 10.0),  # came after its day had closed
    (4, 7, 0, 1, float("nan")),
    (6, 9, 0, 0, None),
    (7, 9, 90, 31, 2.0),  # dated in the future
]


def frames(spark):
    day = dt.timedelta(days=1)
    for event, user, happened, arrived, amount in ARRIVALS:
        yield spark.createDataFrame([(event, user, NOON + happened * day, NOON + arrived * day, 1, amount)], SCHEMA).coalesce(1)


def totals(spark, table):
    return sorted((r["user_id"], (r["event_day"] - NOON.date()).days, r["n_purchases"], r["amount"]) for r in read_daily_totals(spark, table).collect())


def test_purchases_count_in_whatever_order_they_are_read(spark, tmp_path):
    source, table = str(tmp_path / "events"), str(tmp_path / "daily")
    for row in frames(spark):
        row.write.mode("append").parquet(source)
    start_daily_purchases(spark, source, table, str(tmp_path / "checkpoint")).awaitTermination()
    assert totals(spark, table) == [(7, 0, 3, 20.0), (9, 0, 1, 0.0)]
    close_open_days(spark, table)
    assert totals(spark, table) == [(7, 0, 3, 20.0), (8, 30, 1, 1.0), (9, 0, 1, 0.0), (9, 90, 1, 2.0)]
    assert late_purchases(spark, table) == 1


def test_a_repeated_batch_counts_once(spark, tmp_path):
    table = str(tmp_path / "daily")
    for number, row in enumerate(list(frames(spark))[:3]):
        for _ in range(2):
            add_purchases(row, number, table)
    assert totals(spark, table) == [(7, 0, 2, 20.0)]
