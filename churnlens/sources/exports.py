"""Exports: XML promotion feed, Parquet with a run record, serving-table choice."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.ingest import path_exists

XML_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_promotions_xml(df: DataFrame, path: str) -> None:
    """One XML document tree at a new ``path``: root ``promotions``, one ``promotion`` element per row."""
    (
        df.write.option("rootTag", "promotions")
        .option("rowTag", "promotion")
        .option("nullValue", "")
        .option("timestampFormat", XML_TIMESTAMP_FORMAT)
        .xml(path)
    )


def read_promotions_xml(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read the export back with every value as text (empty text as null)."""
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.option("rowTag", "promotion").option("nullValue", "").option("ignoreSurroundingSpaces", "false").schema(schema).xml(path)


def export_with_run_record(df: DataFrame, path: str, generator: str, config: dict[str, str]) -> DataFrame:
    """Write rows as Parquet and a JSON run record next to them, under a new ``path``; returns the record."""
    data_path = f"{path.rstrip('/')}/data"
    df.write.parquet(data_path)
    spark = df.sparkSession
    written = spark.read.parquet(data_path).agg(F.count(F.lit(1)).alias("row_count"))
    record = written.select(
        F.lit(generator).alias("generator"),
        F.lit(json.dumps(config, sort_keys=True)).alias("config"),
        "row_count",
        F.lit(data_path).alias("output_path"),
    )
    record.coalesce(1).write.json(f"{path.rstrip('/')}/run_record")
    return spark.read.schema("generator string, config string, row_count bigint, output_path string").json(f"{path.rstrip('/')}/run_record")


SERVING_TABLES = ("customers", "billing", "promotions")


def _read_any(spark: SparkSession, folder: str, name: str):
    """Parquet preferred over CSV; None when the table is absent."""
    for fmt, path in (("parquet", f"{folder}/{name}.parquet"), ("csv", f"{folder}/{name}.csv")):
        if path_exists(spark, path):
            reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
            return reader.format(fmt).load(path)
    return None


def load_serving_tables(spark: SparkSession, gold_dir: str, raw_dir: str) -> DataFrame:
    """Source choice for reporting: gold when all three tables exist there, else raw."""
    gold = {n: _read_any(spark, gold_dir, n) for n in SERVING_TABLES}
    layer = "gold" if all(v is not None for v in gold.values()) else "raw-fallback"
    chosen = gold if layer == "gold" else {n: _read_any(spark, raw_dir, n) for n in SERVING_TABLES}
    rows = None
    for name in SERVING_TABLES:
        df = chosen[name]
        if df is None:
            part = spark.createDataFrame([(name, 0, None)], "table_name string, row_count bigint, snapshot_ts timestamp")
        else:
            part = df.select(F.col("_metadata.file_modification_time").alias("_t")).agg(
                F.count(F.lit(1)).alias("row_count"), F.max("_t").alias("snapshot_ts")
            ).select(F.lit(name).alias("table_name"), "row_count", "snapshot_ts")
        rows = part if rows is None else rows.unionByName(part)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp")
    return rows.select("table_name", F.lit(layer).alias("source_layer"), "row_count", F.coalesce("snapshot_ts", epoch).alias("snapshot_ts"))
