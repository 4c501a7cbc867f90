"""Strict window features at many request times per user, without pairing
every request with every event of its user.

A strict window ``[t - w days, t)`` at request time t covers

* the whole UTC days strictly between ``day(t) - w`` and ``day(t)``, and
* two partial days: ``day(t) - w`` from ``t - w`` on, and ``day(t)`` up to t.

Whole days are read from a per-(user, day) aggregate of the events, which has
at most one row per user and calendar day, whatever the event volume. Raw
events are only read on the partial days. The unbounded history totals (all
events at or before t, latest purchase) are the sum of all earlier days plus
the partial request day. So a request costs at most one row per active day
of its user plus the events of a few single days.

The sample deviation is assembled from counts, sums and sums of squares of
the pieces. Amounts are taken as differences from their user's mean there, so
that large amounts lying close together keep their digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.time import days_before, utc_date
from lapse.operators.skew import hot_key_salts, salted_join

COUNT_WINDOWS = (7, 30, 90)
AMOUNT_WINDOW = 30
ACTIVE_WINDOW = 60


def _daily(events: DataFrame) -> DataFrame:
    purchase = F.col("is_purchase") == 1
    value = F.when(purchase, F.col("order_value"))
    return events.groupBy("user_id", "day").agg(
        F.count("*").alias("d_events"),
        F.count_if(purchase).alias("d_purchases"),
        F.sum(value).alias("d_sum"),
        F.sum(F.when(purchase, F.col("diff"))).alias("d_diff"),
        F.sum(F.when(purchase, F.col("diff") * F.col("diff"))).alias("d_diffsq"),
        F.count(value).alias("d_values"),
        F.max(F.when(purchase, F.col("event_ts"))).alias("d_last"),
    )


def _deviation(n: Column, s: Column, ss: Column) -> Column:
    var = (ss - s * s / n) / (n - 1)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0))


def request_window_features(
    events: DataFrame, requests: DataFrame, keys: list[str], rows_per_salt: int | None = None
) -> DataFrame:
    """Per request (``keys`` identify it; needs ``user_id`` and ``as_of_ts``):
    n_events_total, last_order_ts, num_orders_7d/30d/90d, sum/avg/std of the
    30-day amounts and pct_active_60d, all on strict windows.

    Both joins are split for hot keys: the per-day join by request for users
    with very many requests, the boundary-day join by event for very busy
    (user, day) pairs. ``rows_per_salt`` overrides the split size (tests).
    """
    group = list(dict.fromkeys(keys + ["user_id", "as_of_ts"]))
    ev = events.filter(F.col("event_ts").isNotNull()).select(
        "event_id", "user_id", "event_ts", "is_purchase", "order_value", utc_date(F.col("event_ts")).alias("day")
    )
    means = ev.filter(F.col("is_purchase") == 1).groupBy("user_id").agg(F.avg("order_value").alias("mean"))
    ev = ev.join(means, "user_id", "left").withColumn("diff", F.col("order_value") - F.col("mean")).drop("mean")
    daily = _daily(ev)
    req = requests.select(*group).withColumn("r_day", utc_date(F.col("as_of_ts"))).withColumn(
        "_rk", F.xxhash64(*[F.col(c) for c in group])
    )

    # Whole days before the request day (one row per active day of the user).
    full = salted_join(
        daily, req, lambda d, r: F.col("a.day") < F.col("e.r_day"),
        hot_key_salts(req, "user_id", rows_per_salt), salt_by="_rk", how="right",
    )
    gap = F.datediff(F.col("r_day"), F.col("day"))
    inside = {w: gap < w for w in (*COUNT_WINDOWS, ACTIVE_WINDOW)}
    full_agg = full.groupBy(*group).agg(
        F.coalesce(F.sum("d_events"), F.lit(0)).alias("f_events"),
        F.max("d_last").alias("f_last"),
        *[F.coalesce(F.sum(F.when(inside[w], F.col("d_purchases"))), F.lit(0)).alias(f"f_n{w}") for w in COUNT_WINDOWS],
        F.sum(F.when(inside[AMOUNT_WINDOW], F.col("d_sum"))).alias("f_sum"),
        F.sum(F.when(inside[AMOUNT_WINDOW], F.col("d_diff"))).alias("f_diff"),
        F.sum(F.when(inside[AMOUNT_WINDOW], F.col("d_diffsq"))).alias("f_diffsq"),
        F.coalesce(F.sum(F.when(inside[AMOUNT_WINDOW], F.col("d_values"))), F.lit(0)).alias("f_values"),
        F.count_if(inside[ACTIVE_WINDOW] & (F.col("d_purchases") > 0)).alias("f_active"),
    )

    # Partial days: the request day, and the first day of each window.
    edges = sorted({*COUNT_WINDOWS, ACTIVE_WINDOW})
    probes = F.array(
        F.struct(F.col("r_day").alias("b_day"), F.lit(0).alias("w")),
        *[F.struct(F.date_sub(F.col("r_day"), w).alias("b_day"), F.lit(w).alias("w")) for w in edges],
    )
    user_day = F.xxhash64(F.col("user_id"), F.col("day"))
    boundary = req.select(*group, F.inline(probes)).withColumn("_ud", F.xxhash64(F.col("user_id"), F.col("b_day")))
    keyed_events = ev.withColumn("_ud", user_day).withColumnRenamed("user_id", "e_user")
    on_day = salted_join(
        boundary, keyed_events,
        lambda b, e: (F.col("e.day") == F.col("a.b_day")) & (F.col("e.e_user") == F.col("a.user_id")),
        hot_key_salts(keyed_events, "_ud", rows_per_salt), key="_ud", how="left",
    )
    t, ts = F.col("as_of_ts"), F.col("event_ts")
    purchase = F.col("is_purchase") == 1
    today = F.col("w") == 0
    before_t = today & (ts < t)

    def edge_part(w: int) -> Column:
        return (F.col("w") == w) & (ts >= days_before(t, w))

    def in_window(w: int) -> Column:
        return purchase & (before_t | edge_part(w))

    amount = F.when(in_window(AMOUNT_WINDOW), F.col("order_value"))
    diff = F.when(in_window(AMOUNT_WINDOW), F.col("diff"))
    part_agg = on_day.groupBy(*group).agg(
        F.count_if(today & (ts <= t)).alias("p_events"),
        F.max(F.when(today & purchase & (ts <= t), ts)).alias("p_last"),
        *[F.count_if(in_window(w)).alias(f"p_n{w}") for w in COUNT_WINDOWS],
        F.sum(amount).alias("p_sum"),
        F.sum(diff).alias("p_diff"),
        F.sum(diff * diff).alias("p_diffsq"),
        F.count(amount).alias("p_values"),
        F.max(F.when(purchase & before_t, 1).otherwise(0)).alias("p_active_today"),
        F.max(F.when(purchase & edge_part(ACTIVE_WINDOW), 1).otherwise(0)).alias("p_active_edge"),
    )

    out = full_agg.join(part_agg, group)
    n = F.col("f_values") + F.col("p_values")
    s, diffs, squares = (
        F.coalesce(F.col(f"f_{x}"), F.lit(0.0)) + F.coalesce(F.col(f"p_{x}"), F.lit(0.0)) for x in ("sum", "diff", "diffsq")
    )
    return out.select(
        *group,
        (F.col("f_events") + F.col("p_events")).cast("long").alias("n_events_total"),
        F.greatest("f_last", "p_last").alias("last_order_ts"),
        *[(F.col(f"f_n{w}") + F.col(f"p_n{w}")).cast("long").alias(f"num_orders_{w}d") for w in COUNT_WINDOWS],
        F.when(n > 0, s).otherwise(F.lit(0.0)).alias(f"sum_amount_{AMOUNT_WINDOW}d"),
        F.when(n > 0, s / n).alias(f"avg_amount_{AMOUNT_WINDOW}d"),
        _deviation(n, diffs, squares).alias(f"std_amount_{AMOUNT_WINDOW}d"),
        ((F.col("f_active") + F.col("p_active_today") + F.col("p_active_edge")) / F.lit(60.0)).alias("pct_active_60d"),
    )
