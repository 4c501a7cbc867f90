"""The per-user churn feature table: windows, derived columns, presets.

Three presets are built from one set of operators:

* ``penultimate_strict``: anchor at each user's second-to-last event, strict
  windows (39 columns);
* ``last_strict``: anchor at the latest event, strict windows (39 columns);
* ``last_inclusive``: anchor at the latest event, inclusive windows
  (35 columns, different recency and fallback rules).

The plan: de-duplicate events (one shuffle by event id), find anchors (top-n
per user), join each user's history (salted for hot users), store it where it is
read twice, aggregate all windows at once, checkpoint that per-user table, then compute the few global
statistics (percentiles, medians, bin edges) and inline them as literals.
User-level medians and bin edges use the distributed exact selection of
``lapse.operators.quantiles``, so no task holds one value per user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.binning import quantile_bin_label, recency_bucket, unique_edges
from lapse.functions.time import days_between
from lapse.operators.anchors import history_join, last_event_anchor, nth_from_last_anchor
from lapse.operators.skew import hot_key_salts
from lapse.operators.quantiles import exact_percentiles
from lapse.operators.stats import all_amounts_q90, purchase_amount_q90, quintile_edges
from lapse.operators.windows import INCLUSIVE, STRICT, trailing_windows, window_columns
from lapse.sources.events import conform_events, scan_events
from lapse.sources.sinks import write_table
from lapse.session import run_dir, shared_dir

STRICT_COLUMNS = (
    ["user_id", "as_of_ts", "last_order_ts", "first_order_ts", "recency_days", "recency_bucket",
     "n_events_total", "pct_active_60d"]
    + window_columns()
    + ["delta_orders_30_60", "value_slope_7_30", "recent_big_spender", "sudden_drop_flag",
       "freq_ratio_30_60", "value_ratio_7_60", "log_avg_amount_30d", "avg_amount_30d_q",
       "orders_30d", "avg_order_value", "avg_amount_30d_filled"]
)
INCLUSIVE_COLUMNS = (
    ["user_id", "as_of_ts", "last_order_ts", "recency_days", "recency_bucket", "n_events_total", "pct_active_60d"]
    + window_columns()
    + ["delta_orders_30_60", "value_slope_7_30", "recent_big_spender", "sudden_drop_flag",
       "freq_ratio_30_60", "value_ratio_7_60", "log_avg_amount_30d", "avg_amount_30d_q"]
)
# Quality limits (zero fraction, null fraction) per profile.
STRICT_LIMITS = (0.95, 0.6)
INCLUSIVE_LIMITS = (0.9, 0.5)
STRICT_RECENCY_TOP = 99999
INCLUSIVE_RECENCY_TOP = 9999
INCLUSIVE_NO_PURCHASE_DAYS = 999
RATIO_EPSILON = 1e-9


@dataclass(frozen=True)
class Preset:
    name: str
    anchor_rank: int | None  # None: latest event
    profile: str


PENULTIMATE_STRICT = Preset("penultimate_strict", 2, STRICT)
LAST_STRICT = Preset("last_strict", None, STRICT)
LAST_INCLUSIVE = Preset("last_inclusive", None, INCLUSIVE)


def anchors_for(events: DataFrame, anchor_rank: int | None) -> DataFrame:
    if anchor_rank is None:
        return last_event_anchor(events)
    return nth_from_last_anchor(events, anchor_rank).select("user_id", "as_of_ts")


def _ratio(num, den):
    return num / (F.when(den != 0, den) + F.lit(RATIO_EPSILON))


def derive_strict(windows: DataFrame, q90, median_avg_60d, median_filled, edges) -> DataFrame:
    """Strict derived columns from the window table and global statistics."""
    n30, n60 = F.col("num_orders_30d"), F.col("num_orders_60d")
    avg7, avg30, avg60 = F.col("avg_amount_7d"), F.col("avg_amount_30d"), F.col("avg_amount_60d")
    recency = days_between(F.col("as_of_ts"), F.col("last_order_ts"))
    filled = F.coalesce(avg30, avg60, F.lit(median_filled).cast("double"))
    out = windows.withColumns(
        {
            "recency_days": recency,
            "recency_bucket": recency_bucket(F.coalesce(recency, F.lit(9999.0)), STRICT_RECENCY_TOP),
            "delta_orders_30_60": n30 - n60,
            "value_slope_7_30": avg7 - avg30,
            "recent_big_spender": F.coalesce(avg7 >= F.lit(q90).cast("double"), F.lit(False)).cast("int"),
            "sudden_drop_flag": ((n30 == 0) & (n60 > 0)).cast("int"),
            "freq_ratio_30_60": _ratio(n30, n60),
            "value_ratio_7_60": _ratio(avg7, avg60),
            "orders_30d": n30.cast("double"),
            "avg_order_value": F.coalesce(avg60, F.lit(median_avg_60d).cast("double")),
            "avg_amount_30d_filled": filled,
        }
    )
    out = out.withColumns(
        {
            "log_avg_amount_30d": F.log1p(F.col("avg_amount_30d_filled")),
            "avg_amount_30d_q": quantile_bin_label(F.col("avg_amount_30d_filled"), edges),
        }
    )
    return out.select(*STRICT_COLUMNS)


def derive_inclusive(windows: DataFrame, q90, edges) -> DataFrame:
    """Inclusive derived columns (averages are 0, never null, when empty)."""
    n30, n60 = F.col("num_orders_30d"), F.col("num_orders_60d")
    avg7, avg30, avg60 = F.col("avg_amount_7d"), F.col("avg_amount_30d"), F.col("avg_amount_60d")
    recency = F.coalesce(
        F.floor(days_between(F.col("as_of_ts"), F.col("last_order_ts"))).cast("long"),
        F.lit(INCLUSIVE_NO_PURCHASE_DAYS).cast("long"),
    )
    out = windows.withColumns(
        {
            "recency_days": recency,
            "recency_bucket": recency_bucket(recency, INCLUSIVE_RECENCY_TOP),
            "delta_orders_30_60": n30 - n60,
            "value_slope_7_30": avg7 - avg30,
            "recent_big_spender": F.coalesce((avg7 > 0) & (avg7 >= F.lit(q90).cast("double")), F.lit(False)).cast(
                "int"
            ),
            "sudden_drop_flag": ((n30 == 0) & (n60 > 0)).cast("int"),
            "freq_ratio_30_60": _ratio(n30, n60),
            "value_ratio_7_60": _ratio(avg7, avg60),
            "log_avg_amount_30d": F.log1p(avg30),
            "avg_amount_30d_q": quantile_bin_label(avg30, edges),
        }
    )
    return out.select(*INCLUSIVE_COLUMNS)


def build_user_features(raw_events: DataFrame, preset: Preset, rows_per_salt: int | None = None):
    """Events to the feature table of ``preset``; returns (features, stats dict).

    The per-user window table is checkpointed to the shared folder before the
    global statistics are taken, so the join and aggregate run once.
    """
    spark = raw_events.sparkSession
    shared_dir(spark)
    timed = conform_events(raw_events).filter(F.col("event_ts").isNotNull())
    salts = hot_key_salts(timed, "user_id", rows_per_salt)
    events = scan_events(raw_events)
    anchors = anchors_for(events, preset.anchor_rank)
    history = history_join(events, anchors, salts)
    if preset.profile == STRICT:
        # Stored, as both the windows and the 90th percentile read it.
        history = write_table(history.drop("event_id", "delta_days", "event_day"), f"{run_dir(spark, 'history')}/history")
    windows = trailing_windows(history, preset.profile).checkpoint(eager=True)

    if preset.profile == STRICT:
        q90 = purchase_amount_q90(history)
        both = windows.select(
            F.col("avg_amount_60d").alias("avg_60d"),
            F.coalesce(F.col("avg_amount_30d"), F.col("avg_amount_60d")).alias("avg_30d_else_60d"),
        ).unpivot([], ["avg_60d", "avg_30d_else_60d"], "which", "value")
        medians = exact_percentiles(both, "value", [0.5], ["which"])
        median_avg_60d = medians.get(("avg_60d",), [None])[0]
        median_filled = medians.get(("avg_30d_else_60d",), [None])[0]
        filled = F.coalesce(F.col("avg_amount_30d"), F.col("avg_amount_60d"), F.lit(median_filled).cast("double"))
        edges = unique_edges(quintile_edges(windows.select(filled.alias("x")), "x"))
        features = derive_strict(windows, q90, median_avg_60d, median_filled, edges)
        stats = {"q90_amount": q90, "median_avg_60d": median_avg_60d, "median_avg_30d_filled": median_filled}
    else:
        q90 = all_amounts_q90(scan_events(raw_events, drop_null_ts=False))
        edges = unique_edges(quintile_edges(windows, "avg_amount_30d"))
        features = derive_inclusive(windows, q90, edges)
        stats = {"q90_amount": q90}
    stats["bin_edges"] = edges
    return features, stats
