"""Session construction and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps are zone-less, so the
# session zone is pinned; adaptive execution coalesces small shuffles, splits
# skewed join partitions and re-plans joins from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "stemflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    The cluster names it in ``spark.checkpoint.dir``. Where that is unset, a
    local session gets a fresh folder; a cluster's executors could not share
    one, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
        elif not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            root = tempfile.mkdtemp(prefix="stemflow-")
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a new database under the shared folder for one job run.

    Each call gets its own name and location, so runs never share tables.
    """
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = f"{work_root(spark)}/stemflow_tables/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
