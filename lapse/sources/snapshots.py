"""The feature-view source (per-user snapshot rows) and its declared schema.

The view is keyed by ``user_id``, timed by ``event_ts`` and has a 90-day
time-to-live; its value fields are ``orders_30d`` (double),
``avg_order_value`` (double) and ``last_order_ts`` (timestamp).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from lapse.functions.time import epoch_to_timestamp, parse_event_time_text

VIEW_KEY = "user_id"
VIEW_TIME = "event_ts"
VIEW_TTL_DAYS = 90
VIEW_COLUMNS = ["user_id", "event_ts", "created_ts", "orders_30d", "avg_order_value", "last_order_ts"]


def conform_feature_types(snapshots: DataFrame) -> DataFrame:
    """Cast to the view's types; ``last_order_ts`` keeps its stored form."""
    casts = {"user_id": "long", "orders_30d": "double", "avg_order_value": "double"}
    return snapshots.withColumns({c: F.col(c).cast(t) for c, t in casts.items() if c in snapshots.columns})


def repair_time_column(df: DataFrame, column: str) -> DataFrame:
    """Make ``column`` a timestamp whatever form it is stored in.

    Integers are epochs decided per value (ms above 10^12, else s); text is
    parsed; a timestamp is left as is, so repairing twice changes nothing.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, TimestampType):
        return df
    if isinstance(dtype, NumericType):
        return df.withColumn(column, epoch_to_timestamp(F.col(column)))
    if isinstance(dtype, StringType):
        return df.withColumn(column, parse_event_time_text(F.col(column)))
    return df.withColumn(column, F.col(column).cast("timestamp"))


def repair_feature_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every row kept; epochs turned into timestamps and values cast to the view."""
    return repair_time_column(conform_feature_types(snapshots), "last_order_ts").select(*VIEW_COLUMNS)


def epoch_units(snapshots: DataFrame, column: str = "last_order_ts") -> DataFrame:
    """Each distinct epoch value with its decided unit, timestamp and row count."""
    raw = F.col(column).cast("long")
    return (
        snapshots.filter(F.col(column).isNotNull())
        .groupBy(raw.alias("raw_value"))
        .agg(F.count("*").alias("n_rows"))
        .select(
            "raw_value",
            F.when(F.col("raw_value") > 10**12, "ms").otherwise("s").alias("unit"),
            epoch_to_timestamp(F.col("raw_value")).alias("last_order_ts"),
            "n_rows",
        )
    )
