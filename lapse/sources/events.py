"""The event log: schema checks, normalisation, de-duplication and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lapse.functions.columns import require_columns

EVENT_COLUMNS = ["event_id", "user_id", "event_ts", "event_type", "is_purchase", "order_value"]


def conform_events(raw: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Bring an event log to the standard column set and types.

    ``ts`` is taken as ``event_ts`` when ``event_ts`` is absent; ``user_id``
    and ``event_ts`` are required. Without an ``is_purchase`` column a
    non-null, non-NaN ``order_value`` marks a purchase; a present flag counts
    only when it is 1 (null and other values are not purchases, whatever
    ``event_type`` says). NaN amounts become null. Columns named in ``others``
    are kept as they are.
    """
    if "event_ts" not in raw.columns and "ts" in raw.columns:
        raw = raw.withColumnRenamed("ts", "event_ts")
    require_columns(raw, ["user_id", "event_ts"], "event log")
    value = F.col("order_value").cast("double") if "order_value" in raw.columns else F.lit(None).cast("double")
    value = F.when(~F.isnan(value), value)
    if "is_purchase" in raw.columns:
        flag = F.when(F.col("is_purchase") == 1, 1).otherwise(0)
    else:
        flag = F.when(value.isNotNull(), 1).otherwise(0)
    return raw.select(
        (F.col("event_id").cast("long") if "event_id" in raw.columns else F.lit(None).cast("long")).alias("event_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("event_ts").cast("timestamp").alias("event_ts"),
        (F.col("event_type").cast("string") if "event_type" in raw.columns else F.lit(None).cast("string")).alias(
            "event_type"
        ),
        flag.cast("int").alias("is_purchase"),
        value.alias("order_value"),
        *others,
    )


def arrived_purchases(raw: DataFrame) -> DataFrame:
    """One row per purchase with a time, and when its first copy arrived (``ingest_ts``)."""
    purchases = conform_events(raw, ("ingest_ts",)).where("is_purchase = 1 and event_ts is not null")
    return purchases.groupBy(*EVENT_COLUMNS).agg(F.min("ingest_ts").alias("ingest_ts"))


def scan_events(raw: DataFrame, drop_null_ts: bool = True, observation: Observation | None = None) -> DataFrame:
    """One clean row per distinct ``event_id`` of a raw event log.

    Redelivered copies are identical in every column, so de-duplicating the
    whole normalised row keeps exactly one row per event id. Grouping on the
    whole row (rather than on the id with ``first`` of the other columns)
    cannot be narrowed by column pruning, so jobs that read these events in
    several branches (anchors and history) share one de-duplication shuffle.
    It is planned as an aggregate with a map-side partial step, so even an
    event with a huge number of copies sends one row per task across the
    shuffle. Rows with a null ``event_ts`` are dropped (and counted in
    ``observation`` as ``null_event_ts``) unless ``drop_null_ts`` is False.
    """
    events = conform_events(raw)
    if observation is not None:
        events = events.observe(
            observation, F.count_if(F.col("event_ts").isNull()).alias("null_event_ts"), F.count("*").alias("rows_in")
        )
    if drop_null_ts:
        events = events.filter(F.col("event_ts").isNotNull())
    return events.dropDuplicates()


def event_quality_report(raw: DataFrame) -> DataFrame:
    """One-row validation report of a raw event log.

    Counts repeats, then per distinct event: missing times and flags, NaN and
    missing purchase amounts, flags that disagree with ``event_type``, rows
    arriving over a day late and events dated after their arrival.
    """
    per_event = raw.groupBy("event_id").agg(
        F.count("*").alias("copies"),
        F.first("event_ts").alias("event_ts"),
        F.first("ingest_ts").alias("ingest_ts"),
        F.first("event_type").alias("event_type"),
        F.first("is_purchase").alias("is_purchase"),
        F.first("order_value").alias("order_value"),
    )
    ts, ing, flag, value = F.col("event_ts"), F.col("ingest_ts"), F.col("is_purchase"), F.col("order_value")
    one_day = F.expr("INTERVAL 1 DAY")
    return per_event.agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count("*").alias("n_events"),
        (F.sum("copies") - F.count("*")).cast("long").alias("n_copies"),
        F.count_if(ts.isNull()).alias("null_event_ts"),
        F.count_if(flag.isNull()).alias("null_flag"),
        F.count_if(F.isnan(value)).alias("nan_value"),
        F.count_if((flag == 1) & (value.isNull() | F.isnan(value))).alias("purchase_no_value"),
        F.count_if((F.coalesce(flag, F.lit(0)) == 1) != (F.col("event_type") == "purchase")).alias(
            "flag_type_mismatch"
        ),
        F.count_if(ing > ts + one_day).alias("late_1d"),
        F.count_if(ts > ing).alias("ahead_of_ingest"),
    )


def purchase_counts(user_events: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """Events by source and inferred purchase class.

    ``user_events`` carries a flag (only 1 is a purchase); ``legacy_events``
    has none, so a non-null, non-NaN amount marks a purchase there.
    """
    def summarise(df: DataFrame, source: str, is_purchase: F.Column) -> DataFrame:
        has_value = F.col("order_value").isNotNull() & ~F.isnan("order_value")
        return df.groupBy(is_purchase.cast("int").alias("is_purchase")).agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_value).alias("n_with_value"),
            F.sum(F.when(has_value, F.col("order_value"))).alias("sum_value"),
        ).select(F.lit(source).alias("source"), "is_purchase", "n_rows", "n_with_value", "sum_value")

    flagged = F.when(F.col("is_purchase") == 1, 1).otherwise(0)
    inferred = F.when(F.col("order_value").isNotNull() & ~F.isnan("order_value"), 1).otherwise(0)
    return summarise(user_events, "user_events", flagged).unionByName(
        summarise(legacy_events, "legacy_events", inferred)
    )
