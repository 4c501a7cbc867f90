"""Continuous ingest of the event log into the normalised events table.

Files arriving in ``source_dir`` are read as a stream; each micro-batch is
normalised (null times dropped, flag and NaN rules applied), de-duplicated
within itself, and appended without the events already stored. Stored events
are partitioned by UTC event day, and a redelivered copy carries the same
event time as the original, so the anti-join only reads the day partitions
the batch touches (partition pruning on the batch's list of days), not the
whole table. The normalised batch is checkpointed first, so the list of
days and the rows appended come from the same data.

The anti-join also makes each batch idempotent: a batch replayed after a
failure between the append and the checkpoint commit adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lapse.functions.time import utc_date
from lapse.sources.events import EVENT_COLUMNS, scan_events


def append_unseen(events: DataFrame, table_dir: str) -> list:
    """Append the events whose id is not stored yet, and return the days of all.

    ``events`` must have event_id and event_day and give the same rows when
    read again.
    """
    # Only the day partitions these events touch are read (at most one per
    # calendar day, whatever the table's size).
    days = [r["event_day"] for r in events.select("event_day").distinct().collect()]
    new = events
    try:
        stored = events.sparkSession.read.schema(events.schema).parquet(table_dir)
        new = events.join(stored.filter(F.col("event_day").isin(days)).select("event_day", "event_id"), ["event_day", "event_id"], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # Few files a day; Spark splits a busy day over several tasks.
    new.select(*events.columns).hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(table_dir)
    return days


def append_new_events(batch: DataFrame, table_dir: str) -> None:
    """Append the batch's events whose id is not stored yet."""
    events = scan_events(batch).select(*EVENT_COLUMNS).withColumn("event_day", utc_date(F.col("event_ts")))
    append_unseen(events.checkpoint(eager=True), table_dir)


def start_event_ingest(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the ingest stream; returns the StreamingQuery.

    With ``available_now`` the query processes what has arrived and stops;
    restarting with the same checkpoint resumes after the last committed
    batch.
    """
    schema = spark.read.parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda df, _batch_id: append_new_events(df, table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*EVENT_COLUMNS)
