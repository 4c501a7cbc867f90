"""Jobs from the raw tables to features and labels.

Each job takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``), runs one unit of work, writes what the job is
meant to write into a fresh run folder under the shared folder, and returns
its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapse import WINDOWS
from lapse.functions.binning import width_bucket_index, width_edges
from lapse.functions.columns import numeric_columns
from lapse.operators import anchors as anchor_ops
from lapse.operators import windows as window_ops
from lapse.operators.features import (
    INCLUSIVE_LIMITS,
    LAST_INCLUSIVE,
    LAST_STRICT,
    PENULTIMATE_STRICT,
    STRICT_LIMITS,
    Preset,
    build_user_features,
)
from lapse.operators.labels import churn_label as label_requests
from lapse.operators.labels import next_purchase as next_purchase_op
from lapse.operators.labels import sample_entities as sample_op
from lapse.operators.quality import feature_diagnostics as diagnostics_op
from lapse.operators.quality import future_feature_check as future_op
from lapse.operators.quality import sparsity_checks as sparsity_op
from lapse.operators.request_windows import request_window_features
from lapse.operators.skew import hot_key_salts
from lapse.operators.stats import approx_value_quantiles as approx_quantiles_op
from lapse.operators.stats import global_value_stats as global_stats_op
from lapse.session import run_dir
from lapse.sources import events as event_src
from lapse.sources import legacy as legacy_src
from lapse.sources import snapshots as snapshot_src
from lapse.sources.sinks import read_table, table_version, write_report, write_table

# ---------------------------------------------------------------- sources


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised events: one row per event id, null times dropped."""
    return event_src.scan_events(read_table(spark, data_dir, "user_events"))


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw event log and write it as the events table."""
    out = run_dir(spark, "scan_events")
    seen = Observation("scan_events")
    events = event_src.scan_events(read_table(spark, data_dir, "user_events"), observation=seen)
    stored = write_table(events, f"{out}/events", mode="overwrite")
    metrics = seen.get
    write_report(
        spark.createDataFrame([(int(metrics["rows_in"]), int(metrics["null_event_ts"]))], "rows_in long, dropped_null_event_ts long"),
        f"{out}/dropped",
    )
    return stored


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "event_quality_report")
    report = event_src.event_quality_report(read_table(spark, data_dir, "user_events"))
    stored = write_table(report, f"{out}/report", mode="overwrite")
    write_report(stored, f"{out}/json")
    return stored


def infer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_src.purchase_counts(
        read_table(spark, data_dir, "user_events"), read_table(spark, data_dir, "legacy_events")
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy_src.coerce_timestamps(read_table(spark, data_dir, "legacy_events"))


def ingest_legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and quarantine the legacy export; write normalised events."""
    out = run_dir(spark, "ingest_legacy_events")
    parsed = legacy_src.parse_legacy_events(read_table(spark, data_dir, "legacy_events"))
    parsed = write_table(parsed, f"{out}/parsed", mode="overwrite")
    write_table(legacy_src.quarantined_legacy_events(parsed), f"{out}/quarantine", mode="overwrite")
    counts = parsed.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("n_rows"))
    write_report(counts, f"{out}/dropped_per_reason")
    return write_table(legacy_src.accepted_legacy_events(parsed), f"{out}/events", mode="overwrite")


def repair_epoch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_src.epoch_units(read_table(spark, data_dir, "feature_snapshots"))


def conform_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_src.conform_feature_types(read_table(spark, data_dir, "feature_snapshots")).select(
        *snapshot_src.VIEW_COLUMNS
    )


def repaired_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_src.repair_feature_snapshots(read_table(spark, data_dir, "feature_snapshots"))


def repair_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the feature-view source and write it to a new path."""
    return write_table(
        repaired_snapshots(spark, data_dir), f"{run_dir(spark, 'repair_feature_snapshots')}/snapshots", mode="overwrite"
    )


# ---------------------------------------------------------------- anchors and windows


def last_event_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return anchor_ops.last_event_anchor(events_of(spark, data_dir))


def nth_from_last_anchor(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return anchor_ops.nth_from_last_anchor(events_of(spark, data_dir), n)


def _salts(spark: SparkSession, data_dir: str):
    raw = event_src.conform_events(read_table(spark, data_dir, "user_events"))
    return hot_key_salts(raw.filter(F.col("event_ts").isNotNull()))


def penultimate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    events = events_of(spark, data_dir)
    anchors = anchor_ops.nth_from_last_anchor(events, 2).select("user_id", "as_of_ts")
    return anchor_ops.history_join(events, anchors, _salts(spark, data_dir))


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return penultimate_history(spark, data_dir).select(
        "user_id", "as_of_ts", "event_id", "event_ts", "is_purchase", "order_value", "delta_days", "event_day"
    )


def trailing_windows_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_ops.trailing_windows(penultimate_history(spark, data_dir), window_ops.STRICT)


def trailing_windows_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    events = event_src.scan_events(read_table(spark, data_dir, "user_events"), drop_null_ts=False)
    anchors = anchor_ops.last_event_anchor(events)
    history = anchor_ops.history_join(events, anchors, _salts(spark, data_dir))
    return window_ops.trailing_windows(history, window_ops.INCLUSIVE)


def window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_ops.window_activity(penultimate_history(spark, data_dir))


def global_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    history = penultimate_history(spark, data_dir)
    windows = window_ops.trailing_windows(history, window_ops.STRICT)
    return global_stats_op(history, windows)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles_op(events_of(spark, data_dir))


def lifetime_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime rollup, written as the feature-view source table."""
    rollup = window_ops.lifetime_rollup(events_of(spark, data_dir))
    return write_table(rollup, f"{run_dir(spark, 'lifetime_rollup')}/rollup", mode="overwrite")


# ---------------------------------------------------------------- feature tables


_TABLES: dict = {}


def forget_feature_tables() -> None:
    """Drop the per-session feature tables (they are rebuilt on next use)."""
    _TABLES.clear()


def feature_table(spark: SparkSession, data_dir: str, preset: Preset = PENULTIMATE_STRICT):
    """The feature table of ``preset`` and its global statistics.

    Built once per session and state of the events, and written as a Parquet table
    (in this column order) under the shared folder; audits, summaries,
    training and scoring read that stored table.
    """
    key = (spark.sparkContext.applicationId, data_dir, preset.name, table_version(spark, data_dir, "user_events"))
    if key not in _TABLES:
        features, stats = build_user_features(read_table(spark, data_dir, "user_events"), preset)
        path = f"{run_dir(spark, f'user_features_{preset.name}')}/features"
        _TABLES[key] = (write_table(features, path, mode="overwrite"), stats, path)
    stored, stats, _ = _TABLES[key]
    return stored, stats



def feature_table_summary_of(features: DataFrame, flagged: DataFrame, anchor_rank: int | None, limits) -> DataFrame:
    """One-row metadata: size, users, numeric columns, flagged columns, settings."""
    n_numeric = len([c for c in numeric_columns(features) if c != "user_id"])
    # At most two rows per column of the table: bounded by the schema.
    names = sorted({r["column_name"] for r in flagged.select("column_name").collect()})
    size = features.agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"))
    return size.select(
        "n_rows",
        "n_users",
        F.lit(n_numeric).cast("long").alias("n_numeric"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("flagged"),
        F.array(*[F.lit(w) for w in WINDOWS]).alias("windows"),
        F.lit(float(limits[0])).alias("zero_limit"),
        F.lit(float(limits[1])).alias("null_limit"),
        F.lit(anchor_rank if anchor_rank is not None else 1).cast("int").alias("anchor_rank"),
    )


def _user_features_job(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    """Write the feature table (once per session), its sample, checks and summary."""
    stored, _ = feature_table(spark, data_dir, preset)
    out = run_dir(spark, f"user_features_{preset.name}_reports")
    sample = sample_op(stored.select("user_id", "as_of_ts"))
    write_table(sample, f"{out}/sample", mode="overwrite")
    if preset.profile == window_ops.STRICT:
        flagged = write_table(diagnostics_op(stored, *STRICT_LIMITS), f"{out}/diagnostics", mode="overwrite")
        write_report(feature_table_summary_of(stored, flagged, preset.anchor_rank, STRICT_LIMITS), f"{out}/summary")
    else:
        flagged = write_table(sparsity_op(stored, *INCLUSIVE_LIMITS), f"{out}/sparsity", mode="overwrite")
        write_report(future_op({"inclusive": stored}), f"{out}/future_check")
        write_report(feature_table_summary_of(stored, flagged, preset.anchor_rank, INCLUSIVE_LIMITS), f"{out}/summary")
    return stored


def user_features_penultimate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_features_job(spark, data_dir, PENULTIMATE_STRICT)


def user_features_last_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_features_job(spark, data_dir, LAST_STRICT)


def user_features_last_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_features_job(spark, data_dir, LAST_INCLUSIVE)


def feature_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _ = feature_table(spark, data_dir, PENULTIMATE_STRICT)
    return diagnostics_op(features, *STRICT_LIMITS)


def sparsity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _ = feature_table(spark, data_dir, LAST_INCLUSIVE)
    return sparsity_op(features, *INCLUSIVE_LIMITS)


def future_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    inclusive, _ = feature_table(spark, data_dir, LAST_INCLUSIVE)
    strict, _ = feature_table(spark, data_dir, PENULTIMATE_STRICT)
    return future_op({"inclusive": inclusive, "strict": strict})


def feature_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _ = feature_table(spark, data_dir, PENULTIMATE_STRICT)
    out = run_dir(spark, "feature_table_summary")
    summary = feature_table_summary_of(features, diagnostics_op(features, *STRICT_LIMITS), 2, STRICT_LIMITS)
    stored = write_table(summary, f"{out}/summary", mode="overwrite")
    write_report(stored, f"{out}/json")
    return stored


def sample_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _ = feature_table(spark, data_dir, PENULTIMATE_STRICT)
    sample = sample_op(features.select("user_id", "as_of_ts"), n=1000, seed=42)
    return write_table(sample, f"{run_dir(spark, 'sample_entities')}/sample", mode="overwrite")


def amount_width_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width bins of the filled 30-day average (the equal-frequency fallback)."""
    features, _ = feature_table(spark, data_dir, PENULTIMATE_STRICT)
    features = features.select("user_id", "as_of_ts", "avg_amount_30d_filled").checkpoint(eager=True)
    bounds = features.agg(F.min("avg_amount_30d_filled").alias("lo"), F.max("avg_amount_30d_filled").alias("hi")).first()
    edges = width_edges(bounds["lo"], bounds["hi"])
    bucket = width_bucket_index(F.col("avg_amount_30d_filled"), edges)
    out = features.withColumn("bucket", bucket)
    if edges is None:
        low = high = F.lit(None).cast("double")
    else:
        lows, highs = F.array(*[F.lit(e) for e in edges[:-1]]), F.array(*[F.lit(e) for e in edges[1:]])
        low, high = F.element_at(lows, F.col("bucket")), F.element_at(highs, F.col("bucket"))
    return out.select("user_id", "as_of_ts", "bucket", low.alias("bin_low"), high.alias("bin_high"))


# ---------------------------------------------------------------- requests and labels


def requests_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_rows").filter(F.col("as_of_ts").isNotNull())


def next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    out = next_purchase_op(events_of(spark, data_dir), requests_of(spark, data_dir), ["request_id"])
    return out.select("request_id", "user_id", "as_of_ts", "next_purchase_ts", "days_to_next")


def churn_label(spark: SparkSession, data_dir: str, horizon_days: float = 30) -> DataFrame:
    return label_requests(next_purchase(spark, data_dir), horizon_days).select(
        "request_id", "user_id", "as_of_ts", "days_to_next", "label"
    )


def features_at_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict window features at every request time (several per user allowed)."""
    requests = requests_of(spark, data_dir).select("request_id", "user_id", "as_of_ts")
    out = request_window_features(events_of(spark, data_dir), requests, ["request_id"])
    return out.select(
        "request_id", "user_id", "as_of_ts", "n_events_total", "last_order_ts", "num_orders_7d", "num_orders_30d",
        "num_orders_90d", "sum_amount_30d", "avg_amount_30d", "std_amount_30d", "pct_active_60d",
    )
