"""Streaming per-user daily purchase totals, closed three days after each day.

The clock is the arrival time: a purchase counts only if it arrives
(``ingest_ts``) before the end of its UTC event day plus ``close_days``; later
arrivals are stored apart, so that they can be counted. Each batch appends its
purchases by event day, without those stored before, and then writes the
totals of the days that the clock has closed since. A purchase that arrived in
time but is read after its day was written has that day written again, and
readers take each user's newest totals of a day. So neither the order of
reading nor a repeated batch changes the result, and nothing is held in memory
between batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.time import MICROS_PER_DAY, utc_date
from lapse.sources.versions import log_entries
from lapse.streaming.ingest import append_unseen

CLOSE_DAYS = 3
PURCHASE_SCHEMA = "event_id long, user_id long, order_value double, event_day date"
TOTAL_SCHEMA = "user_id long, event_day date, n_purchases long, amount double, batch_id long"
CLOCK_SCHEMA = "batch_id long, clock_us long, close_days int"


def timed_purchases(events: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Purchases with a time, their day, and whether they arrived after it closed.

    A purchase without an arrival time counts as neither.
    """
    day = utc_date(F.col("event_ts"))
    closes = (F.unix_date(day).cast("long") + 1 + close_days) * F.lit(MICROS_PER_DAY)
    return events.filter((F.col("is_purchase") == 1) & F.col("event_ts").isNotNull()).select(
        F.col("event_id").cast("long"), F.col("user_id").cast("long"),
        F.when(~F.isnan("order_value"), F.col("order_value")).cast("double").alias("order_value"),
        day.alias("event_day"), (F.unix_micros("ingest_ts") >= closes).alias("late"),
    )


def _last_closed(clock_us: int, close_days: int) -> dt.date:
    """The last day that is closed when the clock stands at ``clock_us``."""
    return dt.date(1970, 1, 1) + dt.timedelta(days=clock_us // MICROS_PER_DAY - 1 - close_days)


def _write_totals(spark: SparkSession, table_dir: str, batch_id: int, days: Column) -> None:
    """Totals of all stored purchases of ``days``; only their partitions are read."""
    purchases = spark.read.schema(PURCHASE_SCHEMA).parquet(f"{table_dir}/purchases").where(days)
    totals = purchases.groupBy("user_id", "event_day").agg(
        F.count("*").alias("n_purchases"), F.coalesce(F.sum("order_value"), F.lit(0.0)).alias("amount")
    )
    totals.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{table_dir}/totals")


def add_purchases(batch: DataFrame, batch_id: int, table_dir: str, close_days: int = CLOSE_DAYS) -> None:
    """Store a batch's purchases and write the days that are closed by now."""
    spark = batch.sparkSession
    arrived = batch.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
    purchases = timed_purchases(batch, close_days).dropDuplicates(["event_id", "event_day", "late"]).checkpoint(eager=True)
    days = append_unseen(purchases.where("not late").drop("late"), f"{table_dir}/purchases")
    append_unseen(purchases.where("late").drop("late"), f"{table_dir}/late")

    before = log_entries(spark, f"{table_dir}/_clock", CLOCK_SCHEMA).where(F.col("batch_id") < batch_id).agg(F.max("clock_us")).first()[0]
    clock = max((c for c in (before, arrived) if c is not None), default=None)
    if clock is None:
        return _write_totals(spark, table_dir, batch_id, F.lit(False))
    last = _last_closed(clock, close_days)
    due = F.col("event_day").isin([d for d in days if d <= last])
    newly = F.col("event_day") <= F.lit(last)
    if before is not None:
        newly &= F.col("event_day") > F.lit(_last_closed(before, close_days))
    _write_totals(spark, table_dir, batch_id, due | newly)
    # Last, so that a batch that failed before finds the clock as it was.
    spark.createDataFrame([(batch_id, clock, close_days)], CLOCK_SCHEMA).coalesce(1).write.mode("append").json(f"{table_dir}/_clock")


def start_daily_purchases(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1,
    close_days: int = CLOSE_DAYS,
):
    """Start the stream (processing what has arrived, then stopping).

    ``table_dir`` holds its tables; read them with ``read_daily_totals`` and
    ``late_purchases``. A restart resumes from ``checkpoint_dir``.
    """
    schema = spark.read.parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: add_purchases(df, batch_id, table_dir, close_days))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def close_open_days(spark: SparkSession, table_dir: str) -> None:
    """Write the days still open, when the stream has ended for good.

    Should it go on after all, these days are written again as they close.
    """
    newest = log_entries(spark, f"{table_dir}/_clock", CLOCK_SCHEMA).orderBy(F.desc("batch_id")).first()
    if newest:
        _write_totals(spark, table_dir, newest["batch_id"], F.col("event_day") > F.lit(_last_closed(newest["clock_us"], newest["close_days"])))


def read_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """(user_id, event_day, n_purchases, amount) of every day written so far."""
    totals = spark.read.schema(TOTAL_SCHEMA).parquet(f"{table_dir}/totals")
    newest = totals.groupBy("user_id", "event_day").agg(F.max_by(F.struct("n_purchases", "amount"), "batch_id").alias("newest"))
    return newest.select("user_id", "event_day", "newest.*")


def late_purchases(spark: SparkSession, table_dir: str) -> int:
    """Purchases left out because no copy of them arrived before their day closed."""
    late, counted = (spark.read.schema(PURCHASE_SCHEMA).parquet(f"{table_dir}/{name}") for name in ("late", "purchases"))
    return late.join(counted, ["event_day", "event_id"], "left_anti").count()
