"""Spark session settings and the shared workspace folder.

Jobs that write intermediate or published tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: a shared, fault-tolerant location
that every executor can reach. A session that names none (a laptop or a test)
gets a fresh local folder, set once as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should have.
SESSION_SETTINGS = {
    # All times are UTC; untyped times in JSON are read as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at run time: coalesce small shuffles, split skewed join
    # partitions, switch to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A JSON object that repeats a key keeps the last value instead of being unreadable.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "txnrisk", **extra: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set up once if absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        # One machine: its own temporary folder is shared by every task.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/txnrisk/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def use_job_settings(spark: SparkSession) -> None:
    """Apply the settings that results depend on, whatever the cluster's defaults:
    days, hours and weekdays are UTC, and repeated JSON keys keep the last value."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(key, None) != SESSION_SETTINGS[key]:
            spark.conf.set(key, SESSION_SETTINGS[key])


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read a stored Parquet table by name, in the UTC calendar of the jobs."""
    use_job_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))
