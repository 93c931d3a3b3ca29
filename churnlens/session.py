"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps everywhere, adaptive execution
# for runtime re-planning (coalescing, skew-join splitting), no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "churnlens", conf: dict[str, str] | None = None
) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs.

    ``conf`` adds or overrides settings, such as ``spark.driver.memory``
    (which only takes effect when this call starts the JVM).
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All timestamp logic in the library assumes a UTC session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Durable folder shared by all executors for job outputs and lineage cuts.

    ``spark.checkpoint.dir`` names it, and must on a cluster, where other
    folders may be each machine's own.  A local session without one uses the
    catalog's warehouse folder (``spark.sql.warehouse.dir``).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return base or spark.conf.get("spark.sql.warehouse.dir")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under ``shared_root`` for one job run."""
    return os.path.join(shared_root(spark).rstrip("/"), f"churnlens-{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under ``shared_root`` and return a scan of it.

    Used where several passes read the same derived input (model fitting
    then scoring): the lineage is cut at a durable table, so a lost executor
    re-reads files instead of recomputing the whole upstream plan.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
