"""Trailing-window purchase aggregates at an anchor, in one pass.

All five windows (7 to 90 days) and the history totals are conditional
aggregates of a single grouped aggregate over the anchor history, so the
events are joined and shuffled once, whatever the number of windows. Two
profiles exist:

* strict: window ``[as_of - w days, as_of)``, the anchor instant excluded;
  empty averages are null.
* inclusive: window ``(as_of - w days, as_of]``; empty averages are 0 and
  the share of active days is capped at 1.

In both, ``n_events_total`` and the purchase times count the whole history
up to and including the anchor instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse import WINDOWS
from lapse.functions.time import days_before, utc_date

STRICT = "strict"
INCLUSIVE = "inclusive"


def window_columns(windows=WINDOWS) -> list[str]:
    cols = []
    for w in windows:
        cols += [f"num_orders_{w}d", f"sum_amount_{w}d", f"avg_amount_{w}d", f"std_amount_{w}d"]
    return cols


def in_window(w: int, profile: str) -> Column:
    ts, as_of = F.col("event_ts"), F.col("as_of_ts")
    purchase = F.col("is_purchase") == 1
    if profile == STRICT:
        return purchase & (ts >= days_before(as_of, w)) & (ts < as_of)
    if profile == INCLUSIVE:
        return purchase & (ts > days_before(as_of, w)) & (ts <= as_of)
    raise ValueError(f"unknown profile {profile!r}")


def window_aggregates(history: DataFrame, keys: list[str], profile: str = STRICT, windows=WINDOWS) -> DataFrame:
    """Per anchor: history totals and per-window purchase statistics.

    ``history`` holds the anchor keys plus ``event_ts``, ``is_purchase`` and
    ``order_value`` of each event at or before the anchor (null event columns
    for anchors without history). Counts include purchases with a null
    amount; sums skip nulls (0 if none); the deviation is the sample one, 0
    with fewer than two amounts.
    """
    purchase = F.col("is_purchase") == 1
    ts, value = F.col("event_ts"), F.col("order_value")
    # A 60-day window touches at most 61 dates, so one bit each fits a long.
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff(utc_date(F.col("as_of_ts")), utc_date(ts)))
    aggs = [
        F.count(ts).alias("n_events_total"),
        F.min(F.when(purchase, ts)).alias("first_order_ts"),
        F.max(F.when(purchase, ts)).alias("last_order_ts"),
        F.coalesce(F.bit_count(F.bit_or(F.when(in_window(60, profile), day_bit))), F.lit(0)).alias("_active_days_60d"),
    ]
    for w in windows:
        m = in_window(w, profile)
        amount = F.when(m, value)
        avg = F.avg(amount)
        aggs += [
            F.count_if(m).alias(f"num_orders_{w}d"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias(f"sum_amount_{w}d"),
            (F.coalesce(avg, F.lit(0.0)) if profile == INCLUSIVE else avg).alias(f"avg_amount_{w}d"),
            F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias(f"std_amount_{w}d"),
        ]
    out = history.groupBy(*keys).agg(*aggs)
    pct = F.col("_active_days_60d") / F.lit(60.0)
    if profile == INCLUSIVE:
        pct = F.least(pct, F.lit(1.0))
    return out.withColumn("pct_active_60d", pct).drop("_active_days_60d")


def trailing_windows(history: DataFrame, profile: str = STRICT, keys=("user_id", "as_of_ts")) -> DataFrame:
    """The window table in its published column order for ``profile``."""
    agg = window_aggregates(history, list(keys), profile)
    head = list(keys) + ["n_events_total"]
    head += ["first_order_ts", "last_order_ts"] if profile == STRICT else ["last_order_ts"]
    return agg.select(*head, "pct_active_60d", *window_columns())


def window_activity(history: DataFrame, windows=WINDOWS, keys=("user_id", "as_of_ts")) -> DataFrame:
    """Per anchor and strict window: distinct UTC purchase days and latest purchase."""
    aggs = []
    for w in windows:
        m = in_window(w, STRICT)
        aggs += [
            F.size(F.collect_set(F.when(m, utc_date(F.col("event_ts"))))).alias(f"days_{w}"),
            F.max(F.when(m, F.col("event_ts"))).alias(f"last_{w}"),
        ]
    wide = history.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(w).alias("window_days"),
                F.col(f"days_{w}").cast("long").alias("active_days"),
                F.col(f"last_{w}").alias("last_purchase_ts"),
            )
            for w in windows
        ]
    )
    return wide.select(*keys, F.inline(rows))


def lifetime_rollup(events: DataFrame) -> DataFrame:
    """Per user: lifetime purchase count, mean of all amounts, latest event.

    The names follow the feature view: ``orders_30d`` is in fact the lifetime
    purchase count, ``avg_order_value`` averages every non-null amount of any
    event kind, and ``last_order_ts`` is the latest event of any kind; the
    view's time column ``event_ts`` equals it.
    """
    agg = events.groupBy("user_id").agg(
        F.count_if(F.col("is_purchase") == 1).alias("orders_30d"),
        F.avg("order_value").alias("avg_order_value"),
        F.max("event_ts").alias("last_order_ts"),
    )
    return agg.select("user_id", F.col("last_order_ts").alias("event_ts"), "orders_30d", "avg_order_value", "last_order_ts")
