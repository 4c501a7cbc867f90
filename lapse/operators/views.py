"""Feature-view retrieval: point-in-time lookups and the newest row per user.

The view source holds per-user snapshot rows timed by ``event_ts`` with a
90-day time-to-live. Point-in-time retrieval sorts requests and snapshots
together by user and time and carries the newest snapshot along, so its cost
is that of a sort, however many requests and snapshots a user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.time import MICROS_PER_DAY
from lapse.operators.ordered import last_known
from lapse.sources.snapshots import VIEW_COLUMNS, VIEW_TTL_DAYS

VALUE_COLUMNS = ["orders_30d", "avg_order_value", "last_order_ts"]


def _newest() -> F.Column:
    """Greatest (event_ts, created_ts), then the row's values, as one struct."""
    return F.max(F.struct("event_ts", "created_ts", *VALUE_COLUMNS))


def point_in_time_features(requests: DataFrame, snapshots: DataFrame, ttl_days: int = VIEW_TTL_DAYS) -> DataFrame:
    """Per request: the newest snapshot with as_of - ttl <= event_ts <= as_of.

    Ties on event_ts go to the greatest created_ts. Requests without a
    candidate, or with a null time, get null features; ``feature_ts`` is the
    chosen snapshot's event_ts.
    """
    columns = ["event_ts", "created_ts", *VALUE_COLUMNS]
    none = F.lit(None)
    # At one instant, snapshots come before requests, which may use them.
    timeline = snapshots.where("user_id is not null and event_ts is not null").select(
        "user_id", F.col("event_ts").alias("_at"), F.lit(0).alias("_asks"), F.col("created_ts").alias("_written"),
        F.struct(*columns).alias("_newest"), none.cast(requests.schema["request_id"].dataType).alias("request_id"),
    ).unionByName(requests.select(
        "user_id", F.col("as_of_ts").alias("_at"), F.lit(1).alias("_asks"), none.cast("timestamp").alias("_written"),
        none.cast(snapshots.select(F.struct(*columns).alias("s")).schema["s"].dataType).alias("_newest"), "request_id",
    ))
    found = last_known(timeline, ["user_id"], ["_at", "_asks", "_written"], "_newest").where("_asks = 1")
    alive = F.unix_micros("_newest.event_ts") >= F.unix_micros("_at") - F.lit(ttl_days * MICROS_PER_DAY)
    kept = lambda c: F.when(alive, F.col(f"_newest.{c}"))
    return found.select(
        "request_id", "user_id", F.col("_at").alias("as_of_ts"), kept("event_ts").alias("feature_ts"), *(kept(c).alias(c) for c in VALUE_COLUMNS)
    )


def latest_feature_snapshot(snapshots: DataFrame, start=None, end=None) -> DataFrame:
    """Per user, the newest snapshot with start <= event_ts <= end.

    A grouped max of a struct: the partial step before the shuffle keeps one
    row per user per task, so very active users add no skew.
    """
    rows = snapshots
    if start is not None:
        rows = rows.filter(F.col("event_ts") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("event_ts") <= F.lit(end))
    best = rows.groupBy("user_id").agg(_newest().alias("b"))
    return best.select("user_id", *[F.col(f"b.{c}").alias(c) for c in VIEW_COLUMNS if c != "user_id"])
