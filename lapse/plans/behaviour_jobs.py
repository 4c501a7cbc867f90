"""Jobs about how customers come back: cohorts, intervals, waiting times, horizons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.functions.time import days_between, utc_date
from lapse.operators.anchors import nth_from_last_anchor
from lapse.operators.ordered import last_known
from lapse.plans.features_jobs import events_of, penultimate_history
from lapse.plans.training_jobs import training_data
from lapse.sources.sinks import read_table

HORIZONS = (7, 14, 30, 60, 90)


def churn_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who first bought in a month, the share that buys again in each later one."""
    month = F.trunc(utc_date(F.col("event_ts")), "month")
    active = events_of(spark, data_dir).where("is_purchase = 1").select("user_id", month.alias("month")).distinct()
    # A user has one row per calendar month here, whatever the number of purchases.
    own = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = own.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_users"))
    # Everyone is active in the first month.
    users = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", users.alias("cohort_users"), "active_users", (F.col("active_users") / users).alias("retention"))


def purchase_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and spread of the days between a user's purchases up to the anchor.

    Each purchase finds the one before it along sorted ranges, so a user with
    very many purchases is worked on by many tasks.
    """
    keys = ["user_id", "as_of_ts"]
    history = penultimate_history(spark, data_dir).where("is_purchase = 1")
    rows = history.select(*keys, "event_id", "event_ts", F.col("event_ts").alias("previous"))
    found = last_known(rows, keys, ["event_ts", "event_id"], "previous", before=True)
    days = days_between(F.col("event_ts"), F.col("previous"))
    measured = found.groupBy(*keys).agg(F.count(days).alias("n"), F.avg(days).alias("mean_interval_days"), F.stddev_samp(days).alias("std"))
    anchors = nth_from_last_anchor(events_of(spark, data_dir), 2).select(*keys)
    return anchors.join(measured, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("long").alias("n_intervals"), "mean_interval_days", F.coalesce("std", F.lit(0.0)).alias("std_interval_days")
    )


def label_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of the training anchors for several horizons."""
    training, _, _ = training_data(spark, data_dir)
    days = F.col("days_to_next")
    counts = training.agg(F.count("*").alias("n_anchors"), *(F.count_if(days.isNull() | (days > h)).alias(f"over_{h}") for h in HORIZONS))
    rows = F.array(*(F.struct(F.lit(h).alias("horizon_days"), F.col(f"over_{h}").alias("churned")) for h in HORIZONS))
    swept = counts.select("n_anchors", F.inline(rows))
    return swept.select("horizon_days", "n_anchors", "churned", (F.col("churned") / F.col("n_anchors")).alias("churn_rate"))


def still_waiting(waits: DataFrame) -> DataFrame:
    """Share of waits not over after each day, from (length in days, ended 0 or 1).

    A wait that was cut off counts as at risk up to its length and never as
    ended (the Kaplan-Meier estimate).
    """
    lengths = waits.where("length > 0").groupBy("length").agg(F.count("*").alias("n"), F.sum("ended").alias("ended"))
    days = lengths.agg(F.max("length").alias("last")).select(F.explode(F.sequence(F.lit(1), F.col("last").cast("int"))).alias("day"))
    # One row per day of the calendar, so plain windows over all of them will do.
    by_day = days.join(lengths, days["day"] == lengths["length"], "left").fillna(0, ["n", "ended"])
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    counted = by_day.select("day", F.sum("n").over(later).alias("at_risk"), F.col("ended").alias("repurchased"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("still_waiting", F.product(1 - F.col("repurchased") / F.col("at_risk")).over(so_far))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers still without a next purchase after each number of days."""
    end = F.lit(read_table(spark, data_dir, "user_events").agg(F.unix_micros(F.max("ingest_ts"))).first()[0]).cast("long")
    bought = events_of(spark, data_dir).where("is_purchase = 1").select("user_id", F.unix_micros("event_ts").alias("at")).where(F.col("at") <= end).distinct()
    # From late to early, the last purchase passed is the next one in time.
    following = last_known(bought.select("user_id", (-F.col("at")).alias("back"), F.col("at").alias("next")), ["user_id"], ["back"], "next", before=True)
    micros = F.coalesce("next", end) + F.col("back")
    length = F.ceil(micros / F.lit(86_400_000_000)).cast("int")
    return still_waiting(following.select(length.alias("length"), F.col("next").isNotNull().cast("int").alias("ended")))
