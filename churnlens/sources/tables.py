"""Reading the stored feed tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reads are lazy; callers select the columns they need so the scan is pruned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import ensure_utc

FEED_TABLES = ("churn_records", "promotions", "invoices")
OPERATIONS_TABLES = (
    "monitor_metrics",
    "incidents",
    "pipeline_errors",
    "dag_runs",
    "sla_history_lines",
    "digests",
    "schema_snapshots",
    "access_log",
    "erasure_requests",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, dir).invoices``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
