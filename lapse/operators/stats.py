"""Global statistics used to fill and flag features, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.quantiles import exact_percentiles

DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99)
QUINTILE_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def purchase_amount_q90(history: DataFrame) -> float | None:
    """Interpolated 90th percentile of non-null purchase amounts."""
    return all_amounts_q90(history.filter(F.col("is_purchase") == 1))


def all_amounts_q90(events: DataFrame) -> float | None:
    """Interpolated 90th percentile of every non-null amount, any event kind."""
    return exact_percentiles(events, "order_value", [0.9]).get((), [None])[0]


def global_value_stats(history: DataFrame, windows: DataFrame) -> DataFrame:
    """One row: q90 of history purchase amounts and the two user-average medians."""
    q90 = purchase_amount_q90(history)
    both = windows.select(
        F.col("avg_amount_60d").alias("avg_60d"),
        F.coalesce(F.col("avg_amount_30d"), F.col("avg_amount_60d")).alias("avg_30d_else_60d"),
    ).unpivot([], ["avg_60d", "avg_30d_else_60d"], "which", "value")
    medians = exact_percentiles(both, "value", [0.5], ["which"])
    return windows.sparkSession.createDataFrame(
        [(q90, medians.get(("avg_60d",), [None])[0], medians.get(("avg_30d_else_60d",), [None])[0])],
        "q90_amount double, median_avg_60d double, median_avg_30d_filled double",
    )


def quintile_edges(df: DataFrame, column: str) -> list:
    """The 0, 20, ..., 100% interpolated quantiles of ``column`` (driver list)."""
    return exact_percentiles(df, column, QUINTILE_EDGES).get((), [])


def median_of(df: DataFrame, column: str) -> float | None:
    """Interpolated median of a column (None when all null)."""
    return exact_percentiles(df, column, [0.5]).get((), [None])[0]


def approx_value_quantiles(events: DataFrame, rank_error: float = 0.001, probs=DECILES) -> DataFrame:
    """Approximate quantiles of purchase amounts with a bounded rank error.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so its
    memory does not grow with the data; with ``accuracy = 1 / rank_error``
    each returned value is an actual input value whose rank is within
    ``rank_error * n`` of the requested one. The count is exact.
    """
    values = events.filter((F.col("is_purchase") == 1) & F.col("order_value").isNotNull())
    accuracy = int(round(1.0 / rank_error))
    agg = values.agg(
        F.percentile_approx("order_value", list(probs), accuracy).alias("values"),
        F.count("*").alias("n_values"),
    )
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))), "n_values")
