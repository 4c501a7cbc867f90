"""Anchors: the moment per user at which features are computed, and the
history of events up to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.time import days_between, utc_date
from lapse.operators.skew import salted_join


def last_event_anchor(events: DataFrame) -> DataFrame:
    """Per user, the time of the latest event of any kind.

    A plain grouped max: the partial step before the shuffle leaves one row
    per user per task, so a very active user costs nothing extra.
    """
    return events.filter(F.col("event_ts").isNotNull()).groupBy("user_id").agg(F.max("event_ts").alias("as_of_ts"))


def nth_from_last_anchor(events: DataFrame, n: int = 2) -> DataFrame:
    """Per user, the time of the ``n``-th latest event (tied times count apart).

    Users with fewer than ``n`` events get their latest event time and
    ``fewer_than_n = 1``. The rank filter is planned as a window group limit,
    which keeps only the top ``n`` rows per user in each task before the
    shuffle, so at most ``n`` rows per user and task are moved.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    by_time = Window.partitionBy("user_id").orderBy(F.col("event_ts").desc())
    top = (
        events.filter(F.col("event_ts").isNotNull())
        .select("user_id", "event_ts")
        .withColumn("position", F.row_number().over(by_time))
        .filter(F.col("position") <= n)
    )
    return top.groupBy("user_id").agg(
        F.coalesce(F.max(F.when(F.col("position") == n, F.col("event_ts"))), F.max("event_ts")).alias("as_of_ts"),
        (F.max("position") < n).cast("int").alias("fewer_than_n"),
    )


def history_join(
    events: DataFrame, anchors: DataFrame, salts: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Every event of the anchor's user at or before the anchor time.

    ``anchors`` needs ``user_id`` and ``as_of_ts`` (other columns are kept);
    events need ``event_id``, ``user_id``, ``event_ts``, ``is_purchase`` and
    ``order_value``. Adds ``delta_days`` (fractional days before the anchor)
    and ``event_day`` (UTC date).
    """
    ev = events.filter(F.col("event_ts").isNotNull()).select(
        "event_id", "user_id", "event_ts", "is_purchase", "order_value"
    )
    joined = salted_join(anchors, ev, lambda a, e: F.col("e.event_ts") <= F.col("a.as_of_ts"), salts, how=how)
    return joined.withColumns(
        {
            "delta_days": days_between(F.col("as_of_ts"), F.col("event_ts")),
            "event_day": utc_date(F.col("event_ts")),
        }
    )
