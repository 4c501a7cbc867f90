"""Work along an order, with no group held by one task.

Rows are sorted into ranges of (group, order), so that a group with many rows
spans several ranges. Each range is worked through on its own. What a range
leaves behind for the next ones, one row per range and group, is then carried
over: the last known value, or the sums so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.session import shared_dir

RANGE = "_range"


def in_ranges(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with the number of the range of ``order`` that holds them.

    Stored, as a second evaluation could draw the ranges differently.
    """
    shared_dir(rows.sparkSession)
    return rows.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()).checkpoint(eager=True)


def _with_earlier(ranged: DataFrame, groups: list[str], left: dict[str, Column], carried: dict[str, Column]) -> DataFrame:
    """Add to each row what earlier ranges of its group leave behind.

    ``left`` are aggregates over one range of a group, ``carried`` what they
    amount to over all earlier ranges. Groups may be null.
    """
    earlier = Window.partitionBy(*groups).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy(RANGE, *groups).agg(*(c.alias(n) for n, c in left.items()))
    brought = per_range.select(
        F.col(RANGE).alias("_to"), *(F.col(g).alias(f"_to_{k}") for k, g in enumerate(groups)), F.row_number().over(Window.partitionBy(*groups).orderBy(RANGE)).alias("_nth"),
        *(c.over(earlier).alias(n) for n, c in carried.items()),
    ).where("_nth > 1")  # most groups lie in one range and need nothing
    same = F.col(RANGE) == F.col("_to")
    for k, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_to_{k}"))
    return ranged.join(brought, same, "left").drop("_to", "_nth", *(f"_to_{k}" for k in range(len(groups))))


def last_known(rows: DataFrame, groups: list[str], order: list[str], value: str, before: bool = False) -> DataFrame:
    """``rows`` with ``value`` replaced by the last one known in its group.

    That is the row's own value or, where it is null, that of the nearest row
    before it in ``order``; null if there is none. With ``before``, the row's
    own value doesn't count. Rows that are equal in ``order`` follow each other
    in any order.
    """
    ranged = in_ranges(rows, [*groups, *order])
    inside = Window.partitionBy(RANGE, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    last = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value"))))
    joined = _with_earlier(ranged, groups, {"_left": last}, {"_brought": F.last("_left", ignorenulls=True)})
    known = F.coalesce(F.last(value, ignorenulls=True).over(inside), F.col("_brought._value"))
    return joined.withColumn("_known", known).withColumn(value, F.col("_known")).drop("_known", "_brought", RANGE)


def running_totals(rows: DataFrame, groups: list[str], order: list[str], sums: list[str] = (), maxima: list[str] = ()) -> DataFrame:
    """``rows`` with ``<column>_before``, the total of each column over the rows before it in its group.

    The total is a sum, 0 at first, or a maximum, null at first. Rows that are
    equal in ``order`` count in any order, so add them up first where that
    matters.
    """
    ranged = in_ranges(rows, [*groups, *order])
    inside = Window.partitionBy(RANGE, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    how = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    joined = _with_earlier(ranged, groups, {f"_of_{v}": f(v) for v, f in how.items()}, {f"_up_to_{v}": f(f"_of_{v}") for v, f in how.items()})
    zero = lambda c: F.coalesce(c, F.lit(0))
    totals = {f"{v}_before": zero(F.sum(v).over(inside)) + zero(F.col(f"_up_to_{v}")) for v in sums}
    totals |= {f"{v}_before": F.greatest(F.max(v).over(inside), f"_up_to_{v}") for v in maxima}
    return joined.withColumns(totals).drop(RANGE, *(f"_up_to_{v}" for v in how))


def totals_as_of(requests: DataFrame, changes: DataFrame, sums: list[str], maxima: list[str] = ()) -> DataFrame:
    """``requests`` with the totals of all ``changes`` of their user up to their ``as_of_ts``.

    ``changes`` have ``user_id``, ``at`` (microseconds, counted from that
    instant on) and the columns to total. What counts for a limited time is
    added by one change and taken back by another. The cost is that of a sort.
    """
    own = [c for c in requests.columns if c != "user_id"]
    nulls = lambda df, columns: [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in columns]
    totalled = [*sums, *maxima]
    timeline = changes.select("user_id", "at", F.lit(0).alias("_asks"), *totalled, *nulls(requests, own)).unionByName(
        requests.select("user_id", F.unix_micros("as_of_ts").alias("at"), F.lit(1).alias("_asks"), *nulls(changes, totalled), *own)
    )
    found = running_totals(timeline, ["user_id"], ["at", "_asks"], sums, maxima).where("_asks = 1")
    return found.select(*requests.columns, *(F.col(f"{c}_before").alias(c) for c in totalled))
