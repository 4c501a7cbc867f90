"""The online feature table: newest view row per user, kept by batch upserts.

Each applied batch writes a new immutable version of the table (a Parquet
folder) and then records ``(batch_id, version)`` in a log folder. A batch is
applied at most once: its id is looked up in the log first, and a batch
re-applied after a crash between the two writes merges to the same rows,
because the merge keeps the newest row per user whatever the order. Readers
use the version named by the latest log entry, so a half-written version is
never read. All I/O goes through Spark, so the folder can live on any
storage the cluster shares.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.views import latest_feature_snapshot
from lapse.sources.snapshots import VIEW_COLUMNS
from lapse.sources.versions import log_entries

LOG_SCHEMA = "batch_id long, version string"


def applied_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    return log_entries(spark, f"{table_dir}/_log", LOG_SCHEMA)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    last = applied_batches(spark, table_dir).orderBy(F.col("batch_id").desc()).limit(1).collect()
    return last[0]["version"] if last else None


def read_online_table(spark: SparkSession, table_dir: str) -> DataFrame:
    version = current_version(spark, table_dir)
    if version is None:
        raise ValueError(f"no batch has been applied to {table_dir}")
    return spark.read.parquet(f"{table_dir}/{version}")


def upsert_latest(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int) -> bool:
    """Merge ``batch`` into the table; False when this batch id was applied before."""
    log = applied_batches(spark, table_dir)
    if log.filter(F.col("batch_id") == batch_id).limit(1).count():
        return False
    version = current_version(spark, table_dir)
    rows = batch.select(*VIEW_COLUMNS)
    if version is not None:
        rows = spark.read.parquet(f"{table_dir}/{version}").select(*VIEW_COLUMNS).unionByName(rows)
    new_version = f"v{batch_id:06d}-{uuid.uuid4().hex[:8]}"
    latest_feature_snapshot(rows).write.parquet(f"{table_dir}/{new_version}")
    spark.createDataFrame([(batch_id, new_version)], LOG_SCHEMA).coalesce(1).write.mode("append").json(
        f"{table_dir}/_log"
    )
    return True
