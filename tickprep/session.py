"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

BROADCAST_ROWS_CONF = "tickprep.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
ARROW_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, in which every timestamp of the feed is read."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest row count that a table may have to be broadcast to every executor."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def bound_arrow_batches(spark: SparkSession) -> None:
    """Let Python functions get long texts in batches of at most 8 MB, unless the session sets its own limit.

    Spark holds a batch several times on its way to a Python worker and back.
    """
    if spark.conf.get(ARROW_BYTES_CONF) == "67108864b":
        spark.conf.set(ARROW_BYTES_CONF, "8m")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` as the cluster sets it.  Only a local session without
    that setting gets a fresh temporary folder of its own; a cluster session without it
    is an error, since a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tickprep-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
