"""Choosing and screening model features.

Screens compute a handful of statistics per feature in one wide aggregate
(or one aggregate over an unpivoted table) and return one row per feature;
only those per-feature rows reach the driver, to decide column lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import numeric_columns
from lapse.operators.quantiles import exact_percentiles
from lapse.operators.quality import pearson
from lapse.session import shared_dir

# Columns that are keys, times or the label and its derivations, never features.
NON_FEATURES = ("user_id", "as_of_ts", "last_order_ts", "first_order_ts", "next_purchase_ts", "days_to_next", "label")
LABEL_CANDIDATES = ("label", "churn", "target")
NON_FEATURE_PREFIXES = ("user_id", "event_timestamp", "event_ts", "last_order_ts", "timestamp")
# Features tried when a saved feature list names none of the table's columns.
DEFAULT_FEATURES = (
    "avg_amount_7d", "avg_amount_30d", "avg_amount_60d", "pct_active_60d", "orders_30d", "avg_order_value",
    "num_orders_60d",
)


def choose_features(df: DataFrame, exclude=NON_FEATURES) -> list[str]:
    """Numeric columns with more than one distinct non-null value, by name.

    Falls back to numeric columns with any non-null value when none varies.
    One aggregate of min, max and non-null count per column decides both.
    """
    cols = sorted(c for c in numeric_columns(df) if c not in exclude)
    if not cols:
        return []
    row = df.agg(
        *[F.min(c).alias(f"a{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"b{i}") for i, c in enumerate(cols)],
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
    ).first()
    varying = [c for i, c in enumerate(cols) if row[f"n{i}"] and row[f"a{i}"] != row[f"b{i}"]]
    if varying:
        return varying
    return [c for i, c in enumerate(cols) if row[f"n{i}"]]


def detect_label(df: DataFrame) -> str:
    for name in LABEL_CANDIDATES:
        if name in df.columns:
            return name
    raise ValueError(f"no label column among {LABEL_CANDIDATES}")


def candidate_features(df: DataFrame) -> tuple[str, list[str]]:
    """The label column and numeric candidates in table order (no ids, times or
    label-derived columns)."""
    label = detect_label(df)
    cands = [
        c for c in numeric_columns(df)
        if c not in (label, "days_to_next") and not c.startswith(NON_FEATURE_PREFIXES)
    ]
    return label, cands


def project_feature_list(df: DataFrame, saved: list[str]) -> list[tuple[str, str]]:
    """Saved names present in the table, else the default list likewise restricted."""
    kept = [c for c in saved if c in df.columns]
    if kept:
        return [(c, "saved") for c in kept]
    return [(c, "default") for c in DEFAULT_FEATURES if c in df.columns]


def _per_feature(stats: DataFrame, features: list[str], fields: dict) -> DataFrame:
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), *[expr(i).alias(name) for name, expr in fields.items()])
          for i, c in enumerate(features)]
    )
    return stats.select(F.inline(rows))


def near_constant_screen(train: DataFrame, features: list[str], zero_limit: float = 0.9, std_limit: float = 1e-6) -> DataFrame:
    """Drop when zeros exceed ``zero_limit``, all values are null, or the sample
    deviation is below ``std_limit`` (an undefined deviation alone keeps it)."""
    stats = train.agg(
        F.count("*").alias("_n"),
        *[F.count_if(F.col(c) == 0).alias(f"z{i}") for i, c in enumerate(features)],
        *[F.count(c).alias(f"c{i}") for i, c in enumerate(features)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)],
    )
    out = _per_feature(stats, features, {
        "zero_frac": lambda i: (F.col(f"z{i}") / F.col("_n")).cast("double"),
        "std": lambda i: F.col(f"s{i}"),
        "_all_null": lambda i: F.col(f"c{i}") == 0,
    })
    dropped = (F.col("zero_frac") > zero_limit) | F.col("_all_null") | F.coalesce(F.col("std") < std_limit, F.lit(False))
    return out.select("column_name", "zero_frac", "std", F.coalesce(dropped, F.lit(False)).cast("int").alias("dropped"))


def low_variance_screen(train_filled: DataFrame, features: list[str], zero_limit: float = 0.995, std_limit: float = 1e-8) -> DataFrame:
    """On zero-filled rows: drop constant columns, zeros at or above ``zero_limit``,
    or sample deviation below ``std_limit``."""
    stats = train_filled.agg(
        F.count("*").alias("_n"),
        *[F.count_if(F.col(c) == 0).alias(f"z{i}") for i, c in enumerate(features)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)],
        *[F.min(c).alias(f"a{i}") for i, c in enumerate(features)],
        *[F.max(c).alias(f"b{i}") for i, c in enumerate(features)],
    )
    out = _per_feature(stats, features, {
        "zero_frac": lambda i: (F.col(f"z{i}") / F.col("_n")).cast("double"),
        "std": lambda i: F.col(f"s{i}"),
        "_constant": lambda i: F.coalesce(F.col(f"a{i}") == F.col(f"b{i}"), F.lit(True)),
    })
    dropped = F.col("_constant") | (F.col("zero_frac") >= zero_limit) | F.coalesce(F.col("std") < std_limit, F.lit(False))
    return out.select("column_name", "zero_frac", "std", F.coalesce(dropped, F.lit(True)).cast("int").alias("dropped"))


PERCENTILE_CUTS = tuple(i / 100 for i in range(1, 100))


def threshold_leak_screen(train: DataFrame, features: list[str], label: str = "label", leak_accuracy: float = 0.999) -> DataFrame:
    """Best single-threshold rule per feature, and whether it is a leak.

    Cuts are the distinct non-null values (at most 10) or the interpolated
    1st..99th percentiles; nulls score as -1. For each cut, ``gt`` predicts 1
    above the cut and ``le`` at or below it. Each distinct value finds the
    first cut that isn't below it once, the labels are summed up per cut, and
    running sums over a feature's cuts give what lies at or below each.
    """
    spark = train.sparkSession
    shared_dir(spark)
    if not features:
        return spark.createDataFrame([], "column_name string, best_accuracy double, cut double, direction string, leak int")
    long = train.select(F.col(label).alias("_y"), *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        ["_y"], features, "column_name", "value"
    )
    hist = long.groupBy("column_name", "value").agg(
        F.count_if(F.col("_y") == 1).alias("n1"), F.count_if(F.col("_y") == 0).alias("n0"), F.count("*").alias("n")
    ).checkpoint(eager=True)
    known = hist.where("value is not null")
    n_distinct = {r["column_name"]: r["count"] for r in known.groupBy("column_name").count().collect()}
    few, many = ([c for c, n in n_distinct.items() if (n > 10) == large] for large in (False, True))
    cuts: dict[str, set[float]] = {c: set() for c in n_distinct}
    for r in known.where(F.col("column_name").isin(few)).select("column_name", "value").collect():  # at most 10 a feature
        cuts[r["column_name"]].add(r["value"])
    if many:
        for (name,), values in exact_percentiles(long.where(F.col("column_name").isin(many)), "value", PERCENTILE_CUTS, ["column_name"]).items():
            cuts[name].update(map(float, values))
    table = spark.createDataFrame([(c, sorted(v)) for c, v in cuts.items()], "column_name string, cuts array<double>")

    # At most 99 cuts a feature, so the table is safe to broadcast.
    filled = hist.withColumn("value", F.coalesce("value", F.lit(-1.0))).join(F.broadcast(table), "column_name")
    below = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    per_cut = filled.groupBy("column_name", below.alias("_at")).agg(*(F.sum(c).alias(c) for c in ("n1", "n0", "n")))
    # Cuts between which no value lies count nothing of their own.
    every = table.select("column_name", F.posexplode("cuts").alias("_at", "cut"))
    joined = per_cut.join(every, ["column_name", "_at"], "full").fillna(0, ["n1", "n0", "n"])
    upto = Window.partitionBy("column_name").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("column_name")
    le1, le0 = F.sum("n1").over(upto), F.sum("n0").over(upto)
    scored = joined.select(
        "column_name", "cut",
        ((F.sum("n1").over(whole) - le1 + le0) / F.sum("n").over(whole)).alias("acc_gt"),
        ((le1 + F.sum("n0").over(whole) - le0) / F.sum("n").over(whole)).alias("acc_le"),
    ).where("cut is not null")
    rules = scored.select(
        "column_name", "cut",
        F.inline(F.array(
            F.struct(F.lit("gt").alias("direction"), F.lit(0).alias("_order"), F.col("acc_gt").alias("accuracy")),
            F.struct(F.lit("le").alias("direction"), F.lit(1).alias("_order"), F.col("acc_le").alias("accuracy")),
        )),
    )
    best = Window.partitionBy("column_name").orderBy(F.col("accuracy").desc(), F.col("cut"), F.col("_order"))
    top = rules.withColumn("_r", F.row_number().over(best)).filter("_r = 1")
    return top.select(
        "column_name", F.col("accuracy").alias("best_accuracy"), "cut", "direction",
        (F.col("accuracy") >= leak_accuracy).cast("int").alias("leak"),
    )


def correlation_leak_screen(train: DataFrame, features: list[str], label: str = "label", limit: float = 0.8) -> DataFrame:
    """Pearson correlation with the label over rows where the feature is present;
    drop when its magnitude exceeds ``limit`` (undefined keeps the feature)."""
    y = F.col(label).cast("double")
    stats = train.agg(*[pearson(F.col(c).cast("double"), F.when(F.col(c).isNotNull(), y)).alias(f"r{i}")
                        for i, c in enumerate(features)])
    out = _per_feature(stats, features, {"corr": lambda i: F.col(f"r{i}")})
    return out.select("column_name", "corr", F.coalesce(F.abs("corr") > limit, F.lit(False)).cast("int").alias("dropped"))


def coerce_numeric(df: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: values that fail to read as double, and whether it is kept."""
    stats = df.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull()).alias(f"f{i}")
                     for i, c in enumerate(features)])
    out = _per_feature(stats, features, {"n_failed": lambda i: F.col(f"f{i}")})
    return out.select("column_name", (F.col("n_failed") == 0).cast("int").alias("kept"), "n_failed")
