"""Joins on a user key that stay balanced when one user owns a large share of rows.

A user-keyed shuffle join sends all of a user's rows to one task. The event
log has accounts (load tests, resellers) with a large share of all events, so
the history joins salt such users: a hot user's events are spread over
``n_salts`` buckets by a hash of the event id, and that user's anchor rows are
copied once per bucket (only hot keys are copied; the rest join as usual). Aggregates after the join run a partial step before
their own shuffle, so each bucket contributes one partial row per anchor.

Which users are hot is measured, not guessed: a user is hot when it holds
more rows than one shuffle partition's fair share (total / partitions). That
bounds the hot list by the partition count, so it is safe to broadcast.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lapse.session import shuffle_partitions

# Below this many rows per task, splitting a user is not worth its overhead.
MIN_ROWS_PER_SALT = 10_000


def hot_key_salts(df: DataFrame, key: str = "user_id", rows_per_salt: int | None = None) -> DataFrame | None:
    """Small table ``(key, n_salts)`` of keys holding more than a task's share.

    ``df`` only needs the key column; pass the raw (not de-duplicated) rows,
    the counts only steer the split. Returns None when no key is hot. The
    result has at most ``total / rows_per_salt`` rows, which is at most the
    number of shuffle partitions by default.
    """
    spark = df.sparkSession
    partitions = shuffle_partitions(spark)
    counts = df.select(key).groupBy(key).count()
    if rows_per_salt is None:
        # One small job gives the total and the largest key; most tables
        # have no key above a task's share, and stop here.
        top = counts.agg(F.sum("count").alias("total"), F.max("count").alias("largest")).first()
        if not top or top["total"] is None:
            return None
        rows_per_salt = max(-(-top["total"] // max(partitions, 1)), MIN_ROWS_PER_SALT)
        if top["largest"] <= rows_per_salt:
            return None
    hot = (
        counts.filter(F.col("count") > rows_per_salt)
        .select(key, F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(partitions)).cast("int").alias("n_salts"))
        .collect()
    )
    if not hot:
        return None
    schema = StructType([df.schema[key], StructField("n_salts", IntegerType(), False)])
    return spark.createDataFrame(hot, schema)


def salted_join(
    anchors: DataFrame,
    events: DataFrame,
    condition: Callable[[DataFrame, DataFrame], Column],
    salts: DataFrame | None,
    key: str = "user_id",
    salt_by: str = "event_id",
    how: str = "inner",
) -> DataFrame:
    """Join ``anchors`` to ``events`` on ``key`` plus a residual ``condition``.

    ``condition(a, e)`` receives the two sides. The result has every anchor
    column and every event column except the key. With ``salts``, hot keys
    are split as described in the module docstring; a left join then yields,
    for a hot anchor, one row per bucket, possibly with null event columns,
    which aggregates must ignore (count a non-null event column, not rows).
    """
    event_cols = [c for c in events.columns if c != key]
    if salts is None:
        a, e = anchors.alias("a"), events.alias("e")
        joined = a.join(e, (F.col(f"a.{key}") == F.col(f"e.{key}")) & condition(a, e), how)
        return joined.select(*_anchor_columns(anchors, key), *[F.col(f"e.{c}") for c in event_cols])
    hot = F.broadcast(salts)
    salted_events = events.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("n_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(F.col(salt_by)), F.col("n_salts"))),
    ).drop("n_salts")
    copied_anchors = anchors.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salts"), F.lit(1)) - 1))
    ).drop("n_salts")
    a, e = copied_anchors.alias("a"), salted_events.alias("e")
    cond = (F.col(f"a.{key}") == F.col(f"e.{key}")) & (F.col("a._salt") == F.col("e._salt")) & condition(a, e)
    joined = a.join(e, cond, how)
    return joined.select(*_anchor_columns(anchors, key), *[F.col(f"e.{c}") for c in event_cols])


def _anchor_columns(anchors: DataFrame, key: str) -> list:
    """Anchor columns, with the key taken from whichever side matched (outer joins)."""
    return [
        F.coalesce(F.col(f"a.{c}"), F.col(f"e.{c}")).alias(c) if c == key else F.col(f"a.{c}")
        for c in anchors.columns
    ]
