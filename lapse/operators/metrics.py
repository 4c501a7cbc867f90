"""Evaluation of churn scores: ranking, accuracy and calibration metrics.

Every metric takes a table with a 0/1 ``label``, a probability ``score`` and
optional grouping columns, so the same code scores a freshly trained model's
validation rows or a log of deployed models' predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.operators.ordered import running_totals
from lapse.operators.quantiles import exact_percentiles

CUTOFF = 0.5
# Inner edges of the ten uniform calibration bins on [0, 1].
CALIBRATION_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


def scored_rows(df: DataFrame) -> DataFrame:
    """Rows with both a score and a label."""
    return df.filter(F.col("score").isNotNull() & F.col("label").isNotNull())


def predicted(score: Column, cutoff: float = CUTOFF) -> Column:
    """1 when the score reaches the cutoff, else 0."""
    return F.when(score >= F.lit(cutoff), 1).otherwise(0)


def roc_auc(df: DataFrame, groups: list[str]) -> DataFrame:
    """AUC per group by the rank-sum rule, ties counting one half.

    Rows are first reduced to one row per (group, distinct score) with its
    positive and negative counts; the number of negatives below each score then
    gives each positive's number of beaten negatives. That number is summed up
    range by range, so no task holds all scores of a group. Null when a group
    lacks one class.
    """
    per_score = scored_rows(df).groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg")
    )
    with_rank = running_totals(per_score, groups, ["score"], ["n_neg"])
    out = with_rank.groupBy(*groups).agg(
        F.sum("n_pos").alias("positives"),
        F.sum("n_neg").alias("negatives"),
        F.sum(F.col("n_pos") * (F.col("n_neg_before") + F.col("n_neg") * 0.5)).alias("_wins"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return out.select(
        *groups,
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"),
    )


def accuracy(df: DataFrame, groups: list[str], cutoff: float = CUTOFF) -> DataFrame:
    rows = scored_rows(df)
    return rows.groupBy(*groups).agg(
        F.count("*").alias("n_rows"),
        F.avg((predicted(F.col("score"), cutoff) == F.col("label")).cast("double")).alias("accuracy"),
    )


def confusion_matrix(df: DataFrame, groups: list[str], cutoff: float = CUTOFF) -> DataFrame:
    """Four rows per group, (label, predicted) in {0, 1}^2, zero-filled."""
    rows = scored_rows(df).withColumn("predicted", predicted(F.col("score"), cutoff))
    counts = rows.groupBy(*groups).agg(
        *[
            F.count_if((F.col("label") == y) & (F.col("predicted") == p)).alias(f"n_{y}{p}")
            for y in (0, 1)
            for p in (0, 1)
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(y).alias("label"), F.lit(p).alias("predicted"), F.col(f"n_{y}{p}").alias("n_rows"))
            for y in (0, 1)
            for p in (0, 1)
        ]
    )
    return counts.select(*groups, F.inline(cells))


def classification_report(df: DataFrame, groups: list[str], cutoff: float = CUTOFF) -> DataFrame:
    """Precision, recall, F1, support per class, plus macro and weighted means."""
    cm = confusion_matrix(df, groups, cutoff)
    wide = cm.groupBy(*groups).agg(
        *[F.sum(F.when((F.col("label") == y) & (F.col("predicted") == p), F.col("n_rows"))).alias(f"n_{y}{p}")
          for y in (0, 1) for p in (0, 1)]
    )

    def safe(num: Column, den: Column) -> Column:
        return F.when(den != 0, num / den).otherwise(F.lit(0.0))

    def measures(c: int):
        other = 1 - c
        tp, fp, fn = F.col(f"n_{c}{c}"), F.col(f"n_{other}{c}"), F.col(f"n_{c}{other}")
        p = safe(tp.cast("double"), (tp + fp).cast("double"))
        r = safe(tp.cast("double"), (tp + fn).cast("double"))
        f1 = safe(2 * p * r, p + r)
        return p, r, f1, (tp + fn).cast("long")

    p0, r0, f0, s0 = measures(0)
    p1, r1, f1_, s1 = measures(1)
    total = s0 + s1
    w0, w1 = safe(s0.cast("double"), total.cast("double")), safe(s1.cast("double"), total.cast("double"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1_, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, total),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1_ * w1, total),
    )
    return wide.select(*groups, F.inline(rows))


def brier_score(df: DataFrame, groups: list[str]) -> DataFrame:
    rows = scored_rows(df)
    return rows.groupBy(*groups).agg(
        F.count("*").alias("n_rows"), F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier")
    )


def calibration_bin(score: Column) -> Column:
    """Number of inner edges strictly below the score: right-closed bins 0..9."""
    total = F.lit(0)
    for e in CALIBRATION_EDGES:
        total = total + (score > F.lit(e)).cast("int")
    return total


def calibration_curve(df: DataFrame, groups: list[str]) -> DataFrame:
    """Mean label and mean score per non-empty uniform bin."""
    rows = scored_rows(df).withColumn("bin", calibration_bin(F.col("score")))
    return rows.groupBy(*groups, "bin").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.col("label").cast("double")).alias("prob_true"),
        F.avg("score").alias("prob_pred"),
    )


def score_distribution(df: DataFrame, groups: list[str]) -> DataFrame:
    """Minimum, interpolated quartiles and maximum of non-null scores."""
    rows = df.filter(F.col("score").isNotNull())
    names = ["min", "q25", "median", "q75", "max"]
    types = [f"`{g}` {df.schema[g].dataType.simpleString()}" for g in groups]
    found = [(*key, *values) for key, values in exact_percentiles(rows, "score", QUARTILES, groups).items()]
    quartiles = df.sparkSession.createDataFrame(found, ", ".join([*types, *(f"{n} double" for n in names)])).alias("q")
    same = F.lit(True)
    for g in groups:
        same &= F.col(f"n.`{g}`").eqNullSafe(F.col(f"q.`{g}`"))
    sizes = rows.groupBy(*groups).agg(F.count("*").alias("n_rows")).alias("n")
    return sizes.join(quartiles, same).select("n.*", *names)


def campaign_lift(df: DataFrame, groups: list[str], tie_col: str = "score_id") -> DataFrame:
    """Churn found by contacting the highest scores first, per tenth of the rows.

    Equal scores are contacted in the order of ``tie_col``. ``lift`` is the
    tenth's churn rate over that of all rows, ``captured`` the share of churned
    rows in this tenth and those before it; both null without churned rows.
    """
    rows = scored_rows(df).where(~F.isnan("score")).select(*groups, (-F.col("score")).alias("_from_top"), tie_col, "label", F.lit(1).alias("_one"))
    # Stored by the ranking, so that the sizes below count the same rows.
    ranked = running_totals(rows, groups, ["_from_top", tie_col], ["_one"])
    total = Window.partitionBy(*groups)
    sizes = rows.groupBy(*groups).agg(F.count("*").alias("_n"))
    same = F.lit(True)
    for g in groups:
        same &= F.col(f"r.{g}").eqNullSafe(F.col(f"s.{g}"))
    joined = ranked.alias("r").join(sizes.alias("s"), same).select("r.*", "_n")
    # Whole numbers: 10 * place / n, rounded up.
    decile = F.expr("(10 * (_one_before + 1) + _n - 1) div _n").cast("int")
    tenths = joined.groupBy(*groups, decile.alias("decile")).agg(F.count("*").alias("n_rows"), F.count_if(F.col("label") == 1).alias("churned"))
    so_far = total.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)  # ten rows a group
    all_churned, rate = F.sum("churned").over(total), F.col("churned") / F.col("n_rows")
    return tenths.select(
        *groups, "decile", "n_rows", "churned", rate.alias("churn_rate"),
        F.when(all_churned > 0, rate / (all_churned / F.sum("n_rows").over(total))).alias("lift"),
        F.when(all_churned > 0, F.sum("churned").over(so_far) / all_churned).alias("captured"),
    )
