"""Train/validation splits and folds that do not depend on partitioning.

No split sorts the whole table on one task: the time cutoff is a global
quantile (one aggregate), the stratified hold-out ranks rows by a seeded hash
and only resolves the few rows near each class threshold in a window, and
global positions for folds come from range partitioning plus per-partition
offsets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lapse.operators.quantiles import exact_percentiles
from lapse.session import shared_dir

TRAIN, VALIDATION = "train", "validation"
CALIB, FIT = "calib", "fit"


def temporal_split(df: DataFrame, time_col: str = "as_of_ts", q: float = 0.8) -> DataFrame:
    """``split`` = train when time <= the interpolated ``q``-quantile of time.

    The quantile is taken over epoch microseconds; rows with equal times
    always share a split. ``cutoff`` (microseconds, floored) repeats per row.
    """
    micros = F.unix_micros(F.col(time_col))
    cut = exact_percentiles(df.select(micros.alias("_t")), "_t", [q]).get((), [None])[0]
    return df.withColumns(
        {
            "split": F.when(micros <= F.lit(cut), F.lit(TRAIN)).otherwise(F.lit(VALIDATION)),
            "cutoff": F.timestamp_micros(F.lit(None if cut is None else math.floor(cut)).cast("long")),
        }
    )


def approx_temporal_split(df: DataFrame, time_col: str = "as_of_ts", q: float = 0.8, rank_error: float = 0.001) -> DataFrame:
    """As ``temporal_split`` with an approximate cutoff that is an actual time.

    ``percentile_approx`` keeps a bounded summary per task; its answer's rank
    is within ``rank_error`` of ``q``.
    """
    micros = F.unix_micros(F.col(time_col))
    cut = df.agg(F.percentile_approx(micros, q, int(round(1 / rank_error))).alias("_cut")).first()["_cut"]
    return df.withColumns(
        {
            "split": F.when(micros <= F.lit(cut), F.lit(TRAIN)).otherwise(F.lit(VALIDATION)),
            "cutoff": F.timestamp_micros(F.lit(cut).cast("long")),
        }
    )


def seeded_uniform(seed: int, cols: list[str]):
    """A uniform number in [0, 1) from a seeded hash of the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(2**53)).cast("double") / float(2**53)


def stratified_split(
    df: DataFrame, label: str = "label", fraction: float = 0.2, seed: int = 42, keys=("user_id", "as_of_ts")
) -> DataFrame:
    """Add ``part``: ``calib`` for exactly round(fraction * class size) rows per
    class, chosen by a seeded hash of the keys, else ``fit``.

    Rows are ordered by (hash, keys) within their class; the threshold row is
    found by counting rows below a band around the expected quantile and
    ranking only the rows inside the band. Fails when ``fit`` has one class.
    """
    keys = list(keys)
    u = seeded_uniform(seed, keys)
    scored = df.withColumn("_u", u)
    counts = {r[label]: r["n"] for r in scored.groupBy(label).agg(F.count("*").alias("n")).collect()}
    targets = {c: int(round(n * fraction)) for c, n in counts.items()}
    fit_classes = [c for c, n in counts.items() if n - targets[c] > 0]
    if len(fit_classes) < 2:
        raise ValueError("the fit part would hold a single label class")
    thresholds = {}
    for c, n in counts.items():
        k = targets[c]
        if k == 0:
            continue
        thresholds[c] = _kth_smallest(scored, label, c, n, k, keys)
    cond = F.lit(False)
    fields = ["_u", *keys]
    types = [scored.schema[f].dataType for f in fields]
    for c, t in thresholds.items():
        in_class = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        bound = F.struct(*[F.lit(v).cast(ty).alias(f) for v, ty, f in zip(t, types, fields)])
        cond = cond | (in_class & (F.struct(*fields) <= bound))
    return scored.withColumn("part", F.when(cond, F.lit(CALIB)).otherwise(F.lit(FIT))).drop("_u")


def _kth_smallest(scored: DataFrame, label: str, c, n: int, k: int, keys: list[str]) -> tuple:
    """The (u, keys) of the k-th smallest row of class c, without sorting the class."""
    in_class = scored.filter(F.col(label).isNull() if c is None else (F.col(label) == F.lit(c)))
    p = k / n
    delta = min(1.0, 10.0 / math.sqrt(n))
    while True:
        lo, hi = max(0.0, p - delta), min(1.0 + 1e-9, p + delta)
        row = in_class.agg(
            F.count_if(F.col("_u") < lo).alias("below"), F.count_if((F.col("_u") >= lo) & (F.col("_u") < hi)).alias("band")
        ).first()
        r = k - row["below"]
        if 1 <= r <= row["band"]:
            band = in_class.filter((F.col("_u") >= lo) & (F.col("_u") < hi)).select("_u", *keys)
            order = Window.orderBy("_u", *keys)  # only the band's rows, about 20 * sqrt(n)
            hit = band.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == r).first()
            return tuple(hit[x] for x in ["_u", *keys])
        delta *= 2


def global_positions(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``position`` (0-based) in the total order of ``order_cols``.

    The table is range-partitioned and sorted within partitions, tagged with
    partition ids and in-partition row ids, and checkpointed so the tags are
    stable; per-partition counts (one row each) give the offsets.
    """
    spark = df.sparkSession
    shared_dir(spark)
    tagged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    schema = StructType([StructField("_pid", IntegerType()), StructField("_offset", LongType())])
    offset_df = spark.createDataFrame(offsets, schema)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offset_df), "_pid")
        .withColumn("position", F.col("_offset") + local)
        .drop("_pid", "_mid", "_offset")
    )


def expanding_time_folds(df: DataFrame, k: int = 5, time_col: str = "as_of_ts", tie_col: str = "user_id") -> DataFrame:
    """Expanding-window folds: fold i validates t = n // (k+1) rows starting at
    n - (k+1-i) t and trains on every earlier row."""
    positioned = global_positions(df, [time_col, tie_col])
    n = positioned.count()
    t = n // (k + 1)
    starts = [n - (k + 1 - i) * t for i in range(1, k + 1)]
    folds = F.array(*[F.struct(F.lit(i).alias("fold"), F.lit(s).alias("_start")) for i, s in zip(range(1, k + 1), starts)])
    pos = F.col("position")
    exploded = positioned.select("*", F.inline(folds))
    role = F.when(pos < F.col("_start"), F.lit("train")).when(pos < F.col("_start") + t, F.lit("validation"))
    return exploded.withColumn("role", role).filter(F.col("role").isNotNull()).drop("_start")
