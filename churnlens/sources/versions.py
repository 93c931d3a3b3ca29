"""Stored tables that change by adding folders: earlier data is never overwritten or removed.

Each write is the next version folder of its table and counts once it is
complete, so readers see all of it or nothing.  Which old versions to keep is
up to whoever owns the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _files(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, in order."""
    place, fs = _files(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(place) or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file, folder or glob) matches something on its file system."""
    return bool(list_paths(spark, path))


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file of a few lines, such as a table's layout."""
    place, fs = _files(spark, path)
    stream = fs.create(place, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    place, fs = _files(spark, path)
    stream = fs.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def next_version(spark: SparkSession, root: str) -> str:
    """Folder for a new version under ``root``, past those that a failed run left incomplete."""
    taken = [int(path.rpartition("=")[2]) for path in list_paths(spark, f"{root.rstrip('/')}/v=*")]
    return _version_path(root, max(taken, default=0) + 1)


def commit_version(spark: SparkSession, path: str) -> None:
    """Make a version of several tables count, by the one file that readers look for."""
    mark, fs = _files(spark, f"{path}/_SUCCESS")
    fs.create(mark, False).close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version under ``root``, or None."""
    complete = list_paths(spark, f"{root.rstrip('/')}/v=*/_SUCCESS")
    return complete[-1].removesuffix("/_SUCCESS") if complete else None


def write_partitions(df: DataFrame, table_root: str, key: str, fmt: str = "parquet") -> str:
    """Add the partitions of ``df`` by ``key``, and return their folder; one that the table has already is replaced for its readers.

    Rows of a partition go together, but a large one is split over several tasks and files.
    """
    version = next_version(df.sparkSession, table_root)
    df.hint("rebalance", key).write.partitionBy(key).format(fmt).save(version)
    return version


def read_partitions(spark: SparkSession, table_root: str, key: str, schema: str | StructType, fmt: str = "parquet") -> DataFrame:
    """The newest complete copy of every partition; without any, an empty table of ``schema``."""
    root, newest = table_root.rstrip("/"), {}
    complete = {path.removesuffix("/_SUCCESS") for path in list_paths(spark, f"{root}/v=*/_SUCCESS")}
    for path in list_paths(spark, f"{root}/v=*/{key}=*"):
        version, _, partition = path.rpartition("/")
        if version in complete:
            newest[partition] = path
    if not newest:
        return spark.createDataFrame([], schema)
    rows = spark.read.format(fmt).schema(schema).option("basePath", root).load(list(newest.values()))
    return rows.drop("v")
