"""Writing tables and one-row reports.

Jobs write into a fresh run folder (see ``lapse.session.run_dir``), so the
``overwrite`` mode below never replaces a table the job did not make itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.session import run_dir

#: Column that tells the rows of a table apart, whatever they hold.
ROW_KEY = "__row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """What tells one state of a stored table from another: its files, their
    sizes and times. Reads no data columns."""
    files = read_table(spark, data_dir, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    """Write Parquet (Snappy) and return the table read back from storage.

    Reading back cuts the lineage: later steps start from the stored files,
    which survive the loss of any executor.
    """
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique number per row, stored so that each read finds the same."""
    return write_table(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), f"{run_dir(df.sparkSession, name)}/rows")


def write_report(df: DataFrame, path: str) -> None:
    """Write a small report table as JSON lines (one file)."""
    df.coalesce(1).write.mode("errorifexists").json(path)
