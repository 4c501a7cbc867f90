"""Keeping the online feature table current from a stream of view writes.

Snapshot rows are read as a stream in arrival order; each micro-batch is
repaired to the view's types and upserted into the online table by user
(newest event time, then newest write, wins). Rows may arrive older than
what is stored; the merge keeps the newest either way. The table records
applied batch ids, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lapse.sources.online_table import upsert_latest
from lapse.sources.snapshots import repair_feature_snapshots


def start_online_updates(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 1
):
    """Start the upsert stream (process what has arrived, then stop)."""
    schema = spark.read.parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def apply(batch, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, table_dir, repair_feature_snapshots(batch), batch_id)

    return (
        stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True).start()
    )
