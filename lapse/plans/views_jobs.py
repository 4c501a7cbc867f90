"""Jobs over the feature view: point-in-time retrieval and the online table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import views
from lapse.operators.view_history import monthly_view_history, orders_at, orders_known_at
from lapse.plans.features_jobs import events_of
from lapse.session import run_dir, shared_dir
from lapse.sources.events import arrived_purchases
from lapse.sources.online_table import read_online_table, upsert_latest
from lapse.sources.sinks import read_table, write_report, write_table
from lapse.sources.snapshots import repair_feature_snapshots
from lapse.sources.versions import replace_table

# Batches of the incremental materialisation: view rows up to this instant
# (2024-01-01 00:00:00 UTC, epoch microseconds), then the rows after it.
INCREMENTAL_SPLIT_US = 1_704_067_200_000_000


def snapshots_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_feature_snapshots(read_table(spark, data_dir, "feature_snapshots"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "entity_rows").select("request_id", "user_id", "as_of_ts")
    return views.point_in_time_features(requests, snapshots_of(spark, data_dir))


def latest_feature_snapshot(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Materialise the online table (newest row per user) over [start, end]."""
    online = views.latest_feature_snapshot(snapshots_of(spark, data_dir), start, end)
    return write_table(online, f"{run_dir(spark, 'latest_feature_snapshot')}/online", mode="overwrite")


def materialize_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the view in two event-time batches, replaying the last one once
    to show that a rerun changes nothing."""
    table_dir = f"{run_dir(spark, 'materialize_incremental')}/online"
    snaps = snapshots_of(spark, data_dir)
    split = F.timestamp_micros(F.lit(INCREMENTAL_SPLIT_US))
    batches = [(1, snaps.filter(F.col("event_ts") <= split)), (2, snaps.filter(F.col("event_ts") > split))]
    for batch_id, batch in batches:
        upsert_latest(spark, table_dir, batch, batch_id)
    upsert_latest(spark, table_dir, batches[-1][1], batches[-1][0])
    return read_online_table(spark, table_dir)


def backfill_feature_view(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The view's source table at every month start, from raw events.

    Stored at ``path``; a rerun replaces it.
    """
    last = read_table(spark, data_dir, "user_events").agg(F.max("ingest_ts")).first()[0]
    return replace_table(monthly_view_history(events_of(spark, data_dir), last), path or run_dir(spark, "backfill_feature_view"))


def audit_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored snapshot's orders from raw events and flag disagreement.

    The shares of snapshots that agree are written as a report.
    """
    shared_dir(spark)
    values = F.struct("created_ts", F.col("orders_30d").alias("stored_orders"), F.col("last_order_ts").alias("stored_last_order_ts"))
    newest = snapshots_of(spark, data_dir).groupBy("user_id", F.col("event_ts").alias("as_of_ts")).agg(F.max(values).alias("newest"))
    stored = newest.select("user_id", "as_of_ts", "newest.stored_orders", "newest.stored_last_order_ts")
    seconds = lambda c: F.floor(F.unix_micros(c) / 1_000_000)
    agree = (F.col("stored_orders") == F.col("orders"), seconds("stored_last_order_ts").eqNullSafe(seconds("last")))
    audited = orders_at(stored, events_of(spark, data_dir).where("is_purchase = 1")).select(
        "user_id", F.col("as_of_ts").alias("event_ts"), "stored_orders", F.col("orders").alias("actual_orders"), "stored_last_order_ts",
        F.col("last").alias("actual_last_order_ts"), *(F.coalesce(a, F.lit(False)).cast("int").alias(n) for a, n in zip(agree, ("orders_match", "last_order_match"))),
    )
    out = run_dir(spark, "audit_feature_view")
    audited = write_table(audited, f"{out}/audit")
    write_report(audited.agg(F.avg("orders_match").alias("orders_match"), F.avg("last_order_match").alias("last_order_match")), f"{out}/shares")
    return audited


def late_arrival_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features at each request from all purchases, and from those that had arrived by then.

    The share of requests whose order count differs is written as a report.
    """
    purchases = arrived_purchases(read_table(spark, data_dir, "user_events"))
    requests = read_table(spark, data_dir, "entity_rows").where("as_of_ts is not null").select("request_id", "user_id", "as_of_ts")
    found = orders_known_at(requests, purchases)
    pairs = [("orders", "orders_30d", "long"), ("amount", "amount_30d", "double"), ("last", "last_order_ts", "timestamp")]
    columns = [F.col(f"{c}{known}").cast(kind).alias(f"{name}{known}") for c, name, kind in pairs for known in ("", "_known")]
    out = run_dir(spark, "late_arrival_skew")
    skew = write_table(found.select("request_id", "user_id", "as_of_ts", *columns), f"{out}/skew")
    write_report(skew.agg(F.avg((F.col("orders_30d") != F.col("orders_30d_known")).cast("int")).alias("share_that_differs")), f"{out}/share")
    return skew
