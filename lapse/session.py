"""Session helpers: a local session for development and the shared work folder.

Jobs write their tables, reports and fitted models under the folder named by
``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), so
that every executor and a restarted driver can read them back. On a cluster
that setting must be present; only a local session falls back to a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Bytes of long texts that a Python worker gets at once.
BATCH_BYTES = 4 << 20


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "lapse") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session: the ``spark.checkpoint.dir`` setting, else the
    folder set with ``SparkContext.setCheckpointDir``. A local session with
    neither gets a new folder; a cluster session with neither is an error,
    because a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lapse-")
    sc.setCheckpointDir(folder)
    return folder


def hand_over_small_batches(spark: SparkSession) -> None:
    """From now on, give Python workers about ``BATCH_BYTES`` of a table at once.

    By default it is 10,000 rows or 64 MB. Long texts of that size, and what a
    worker makes of them, take several times as much memory on both sides.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/lapse-runs/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
