"""Data-quality and leakage audits of feature and training tables.

Each audit is one wide aggregate over the table (a handful of counters per
column, all computed in a single pass with map-side partial aggregation),
reshaped into long form with ``inline`` on the executor. Fractions divide by
all rows, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import numeric_columns
from lapse.operators.ordered import running_totals
from lapse.session import shared_dir

HIGH_ZERO = "high_zero"
NAN_HEAVY = "nan_heavy"
LOW_UNIQUE = "low_unique"


def _long_rows(stats: DataFrame, entries: list) -> DataFrame:
    """Explode (column_name, reason, value, flagged) structs and keep flagged ones."""
    if not entries:
        schema = "column_name string, reason string, value double"
        return stats.sparkSession.createDataFrame([], schema)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(reason).alias("reason"),
                value.cast("double").alias("value"),
                flagged.alias("flagged"),
            )
            for name, reason, value, flagged in entries
        ]
    )
    return stats.select(F.inline(rows)).filter("flagged").drop("flagged")


def feature_diagnostics(
    df: DataFrame, zero_limit: float = 0.95, null_limit: float = 0.6, low_unique: bool = True
) -> DataFrame:
    """Flag columns without dropping them.

    ``high_zero``: numeric columns with zero fraction above ``zero_limit``;
    ``nan_heavy``: any column with null fraction above ``null_limit``;
    ``low_unique``: numeric columns with fewer than 2 distinct non-null values
    (value = that count, found as min = max rather than a distinct count).
    """
    numeric = numeric_columns(df)
    aggs = [F.count("*").alias("_n")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"_null{i}"))
        if c in numeric:
            aggs += [F.count_if(col == 0).alias(f"_zero{i}"), F.min(col).alias(f"_min{i}"), F.max(col).alias(f"_max{i}")]
    stats = df.agg(*aggs)
    n = F.col("_n")
    entries = []
    for i, c in enumerate(df.columns):
        if c in numeric:
            zero_frac = F.col(f"_zero{i}") / n
            entries.append((c, HIGH_ZERO, zero_frac, zero_frac > zero_limit))
    for i, c in enumerate(df.columns):
        null_frac = F.col(f"_null{i}") / n
        entries.append((c, NAN_HEAVY, null_frac, null_frac > null_limit))
    if low_unique:
        for i, c in enumerate(df.columns):
            if c in numeric:
                distinct = F.when(F.col(f"_min{i}").isNull(), 0).when(F.col(f"_min{i}") == F.col(f"_max{i}"), 1).otherwise(2)
                entries.append((c, LOW_UNIQUE, distinct, distinct < 2))
    return _long_rows(stats, entries)


def sparsity_checks(df: DataFrame, zero_limit: float = 0.9, null_limit: float = 0.5) -> DataFrame:
    """Columns over ``zero_limit`` zeros (numeric) or ``null_limit`` nulls (any)."""
    return feature_diagnostics(df, zero_limit, null_limit, low_unique=False)


def future_feature_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per named feature table: rows, and rows whose last order lies after the anchor."""
    parts = [
        t.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("last_order_ts") > F.col("as_of_ts")).alias("n_future"),
        )
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constant_column_audit(df: DataFrame, null_limit: float = 0.9) -> DataFrame:
    """Columns with one distinct value counting null as a value, or mostly null.

    ``constant``: all null, or no null and min = max. ``mostly_null``: null
    fraction above ``null_limit``.
    """
    aggs = [F.count("*").alias("_n")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs += [F.count_if(col.isNull()).alias(f"_null{i}"), F.min(col).alias(f"_min{i}"), F.max(col).alias(f"_max{i}")]
    stats = df.agg(*aggs)
    n = F.col("_n")
    rows = []
    for i, c in enumerate(df.columns):
        nulls = F.col(f"_null{i}")
        null_frac = (nulls / n).cast("double")
        constant = (nulls == n) | ((nulls == 0) & (F.col(f"_min{i}") == F.col(f"_max{i}")))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("constant").alias("reason"),
                             null_frac.alias("null_frac"), F.coalesce(constant, F.lit(False)).alias("flagged")))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("mostly_null").alias("reason"),
                             null_frac.alias("null_frac"), F.coalesce(null_frac > null_limit, F.lit(False)).alias("flagged")))
    return stats.select(F.inline(F.array(*rows))).filter("flagged").drop("flagged")


def label_distribution(training: DataFrame, splits: DataFrame, label: str = "label") -> DataFrame:
    """Rows and share per label value, over all rows and per time split."""
    keyed = training.select("user_id", "as_of_ts", label)
    overall = keyed.select(F.lit("all").alias("split"), F.col(label).alias("label"))
    by_split = splits.select("user_id", "as_of_ts", "split").join(keyed, ["user_id", "as_of_ts"]).select(
        "split", F.col(label).alias("label")
    )
    counts = overall.unionByName(by_split).groupBy("split", "label").agg(F.count("*").alias("n_rows"))
    totals = counts.groupBy("split").agg(F.sum("n_rows").alias("_total"))
    return counts.join(F.broadcast(totals), "split").select(
        "split", F.col("label").cast("int").alias("label"), "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def label_identity_check(df: DataFrame, label: str = "label", null_as: float = -999) -> DataFrame:
    """Numeric columns equal to the label on every row (nulls compared as -999)."""
    cols = [c for c in numeric_columns(df) if c != label]
    y = F.coalesce(F.col(label).cast("double"), F.lit(float(null_as)))
    stats = df.agg(
        *[F.coalesce(F.bool_and(F.coalesce(F.col(c).cast("double"), F.lit(float(null_as))) == y), F.lit(True))
          .alias(f"_same{i}") for i, c in enumerate(cols)]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_same{i}").cast("int").alias("identical"))
                     for i, c in enumerate(cols)])
    return stats.select(F.inline(rows))


def pearson(x, y):
    """Pearson correlation as an aggregate; null (not an error) when undefined."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def label_correlation_topk(df: DataFrame, k: int = 20, label: str = "label") -> DataFrame:
    """The ``k`` numeric columns most correlated with the label (nulls as 0)."""
    cols = [c for c in numeric_columns(df) if c != label]
    y = F.coalesce(F.col(label).cast("double"), F.lit(0.0))
    stats = df.agg(*[pearson(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), y).alias(f"_r{i}")
                     for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_r{i}").alias("corr")) for i, c in enumerate(cols)])
    ranked = stats.select(F.inline(rows)).orderBy(F.abs("corr").desc_nulls_last(), F.col("column_name")).limit(k)
    # At most one row per column: a small table, so a single-partition rank is fine.
    order = Window.orderBy(F.abs("corr").desc_nulls_last(), F.col("column_name"))
    return ranked.withColumn("rank", F.row_number().over(order)).select(
        F.col("rank").cast("int"), "column_name", "corr"
    )


def feature_profile(train_rows: DataFrame, features: list[str]) -> DataFrame:
    """Distinct non-null count and null fraction of each feature on training rows.

    The features are unpivoted to (feature, value) pairs and de-duplicated by a
    grouped aggregate, which avoids one expanded copy of the rows per distinct
    count.
    """
    if not features:
        return train_rows.sparkSession.createDataFrame([], "column_name string, n_distinct bigint, null_frac double")
    n = train_rows.count()
    long = train_rows.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        [], features, "column_name", "value"
    )
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("_rows"))
    out = per_value.groupBy("column_name").agg(
        F.count("value").alias("n_distinct"),
        F.sum(F.when(F.col("value").isNull(), F.col("_rows")).otherwise(0)).alias("_nulls"),
    )
    return out.select(
        "column_name", "n_distinct", (F.col("_nulls") / F.lit(float(n)) if n else F.lit(None)).cast("double").alias("null_frac")
    )


def feature_drift(train: DataFrame, scored: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: null shares of both tables, and the distance of its distributions.

    The distance is the largest difference, over all values x, between the two
    tables' shares of values at or below x (values rounded to 6 decimals, nulls
    left out). The values of both tables are counted together, and the shares
    are summed up along sorted ranges. Null if either table has no value.
    """
    sides = ("in_train", "in_scored")
    spark = train.sparkSession

    def values(df: DataFrame, side: str) -> DataFrame:
        long = df.select(*(F.col(c).cast("double").alias(c) for c in features)).unpivot([], features, "feature", "value")
        return long.where("value is not null").select("feature", F.round("value", 6).alias("value"), *(F.lit(int(s == side)).alias(s) for s in sides))

    shared_dir(spark)
    found = [df.agg(F.count(F.lit(1)), *(F.count(F.col(c).cast("double")) for c in features)).first() for df in (train, scored)]
    sizes = spark.createDataFrame(
        [(c, *(r[0] for r in found), *(r[k + 1] for r in found)) for k, c in enumerate(features)],
        "feature string, in_train_all long, in_scored_all long, in_train_known long, in_scored_known long",
    )
    merged = values(train, "in_train").unionByName(values(scored, "in_scored")).groupBy("feature", "value").agg(*(F.sum(s).alias(s) for s in sides))
    along = running_totals(merged, ["feature"], ["value"], list(sides)).join(F.broadcast(sizes.select("feature", *(f"{c}_known" for c in sides))), "feature")
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_known"))
    distance = along.groupBy("feature").agg(F.max(F.abs(share("in_train") - share("in_scored"))).alias("distance"))
    nulls = lambda c: 1 - F.try_divide(F.coalesce(F.col(f"{c}_known"), F.lit(0)), F.col(f"{c}_all"))
    return sizes.join(distance, "feature", "left").select(
        "feature", nulls("in_train").alias("train_null_share"), nulls("in_scored").alias("scored_null_share"), "distance"
    )
