"""The export of the previous tracking system: text times, no purchase flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import require_columns
from lapse.functions.time import parse_event_time_text

QUARANTINE_NULL_USER = "null user"
QUARANTINE_BAD_TIME = "unparseable time"


def coerce_timestamps(legacy: DataFrame, column: str = "ts") -> DataFrame:
    """Parse each distinct raw time text once and count the rows holding it.

    Grouping first means the parser runs once per distinct text, not per row;
    a null text is its own group and fails to parse.
    """
    return (
        legacy.groupBy(F.col(column).alias("raw_ts"))
        .agg(F.count("*").alias("n_rows"))
        .select("raw_ts", parse_event_time_text(F.col("raw_ts")).alias("event_ts"), "n_rows")
    )


def parse_legacy_events(legacy: DataFrame) -> DataFrame:
    """Distinct raw rows with the parsed time, purchase flag and a reject reason.

    ``reason`` is null for good rows, else ``null user`` or ``unparseable
    time`` (a null user is reported first). A purchase is a non-null,
    non-NaN amount; ``event_type`` plays no part and passes through as is.
    """
    if "event_ts" in legacy.columns and "ts" not in legacy.columns:
        legacy = legacy.withColumnRenamed("event_ts", "ts")
    require_columns(legacy, ["user_id", "ts"], "legacy export")
    cols = [c for c in ("user_id", "ts", "order_value", "event_type") if c in legacy.columns]
    distinct_rows = legacy.select(*cols).dropDuplicates()
    value = F.col("order_value") if "order_value" in cols else F.lit(None).cast("double")
    event_type = F.col("event_type") if "event_type" in cols else F.lit(None).cast("string")
    parsed = parse_event_time_text(F.col("ts"))
    clean_value = F.when(~F.isnan(value), value)
    return distinct_rows.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("ts").alias("raw_ts"),
        parsed.alias("event_ts"),
        event_type.alias("event_type"),
        F.when(clean_value.isNotNull(), 1).otherwise(0).cast("int").alias("is_purchase"),
        clean_value.alias("order_value"),
        F.when(F.col("user_id").isNull(), F.lit(QUARANTINE_NULL_USER))
        .when(parsed.isNull(), F.lit(QUARANTINE_BAD_TIME))
        .alias("reason"),
    )


def accepted_legacy_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        "user_id", "event_ts", "event_type", "is_purchase", "order_value"
    )


def quarantined_legacy_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull())
