"""Keyed tables in buckets: a load rewrites only the buckets that its keys fall in.

A table keeps one row per key.  Rows are dealt to a fixed number of buckets by
a hash of the key; each bucket is a folder of its own.  A merge writes the
buckets it touches as part of a new version, whose layout names the folder of
every bucket.  The version counts once its layout is complete, so readers see all
of a merge or nothing, and no stored file is changed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.common import latest_per_key
from churnlens.session import materialize
from churnlens.sources.versions import commit_version, current_version, list_paths, next_version, read_small_file, write_small_file

BUCKETS = 16


class KeyedTable:
    """The table under ``root`` with one row per ``keys``: the greatest by ``order``.

    ``buckets`` counts when the table is first written, and should leave each bucket small enough to rewrite
    (about a gigabyte).  Rows are dealt by the first of the keys.  ``tally`` turns rows into counts that add up: columns to group by,
    then numbers.  Their totals over the table are kept along with it, at the cost of the touched buckets only.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], buckets: int = BUCKETS, tally: Callable[[DataFrame], DataFrame] | None = None
    ):
        self.spark, self.root, self.keys, self.order, self.tally = spark, root.rstrip("/"), list(keys), list(order), tally
        version = current_version(spark, self.root)
        self.layout = json.loads(read_small_file(spark, f"{version}/_layout")) if version else {"buckets": buckets, "folders": {}}

    def _bucket(self):
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.layout["buckets"])).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall in."""
        return [row[0] for row in rows.select(self._bucket()).distinct().collect()]

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The rows of some buckets, or of all; None if there are none."""
        wanted = self.layout["folders"] if buckets is None else [str(b) for b in buckets if str(b) in self.layout["folders"]]
        folders = [f"{self.root}/{self.layout['folders'][b]}" for b in wanted]
        return self.spark.read.parquet(*folders) if folders else None

    def totals(self) -> DataFrame | None:
        """The sums of ``tally`` over the whole table."""
        return self.spark.read.parquet(f"{self.root}/{self.layout['totals']}") if "totals" in self.layout else None

    def _new_totals(self, before: DataFrame | None, after: DataFrame) -> DataFrame:
        counts = self.tally(after)
        numbers = [f.name for f in counts.schema if f.dataType.typeName() in ("long", "double", "decimal")]
        names = [c for c in counts.columns if c not in numbers]
        if before is not None:
            counts = counts.unionByName(self.tally(before).withColumns({c: -F.col(c) for c in numbers}))
        if (known := self.totals()) is not None:
            counts = counts.unionByName(known)
        return counts.groupBy(*names).agg(*[F.sum(c).cast(counts.schema[c].dataType).alias(c) for c in numbers])

    def merge(self, updates: DataFrame) -> KeyedTable:
        """Merge ``updates`` and return the table as it is then.

        Merging the same rows again, or older ones, changes no row; rows merged in several batches give the same
        table as one batch.
        """
        rows, before = latest_per_key(updates, self.keys, self.order), None
        if self.layout["folders"]:
            rows = materialize(rows, "updates")
            before = self.read(self.touched(rows))
            if before is not None:
                rows = latest_per_key(before.unionByName(rows.select(*before.columns)), self.keys, self.order)
        version = next_version(self.spark, self.root)
        name = version.rpartition("/")[2]
        rows.withColumn("key_bucket", self._bucket()).hint("rebalance", "key_bucket").write.partitionBy("key_bucket").parquet(f"{version}/rows")
        written = [path.rpartition("=")[2] for path in list_paths(self.spark, f"{version}/rows/key_bucket=*")]
        if not written and not self.layout["folders"]:
            # An empty table still has its columns.
            written, folder = ["none"], "rows-none"
            rows.limit(0).write.parquet(f"{version}/{folder}")
            folders = {"none": f"{name}/{folder}"}
        else:
            folders = {bucket: f"{name}/rows/key_bucket={bucket}" for bucket in written}
        layout = {**self.layout, "folders": {**self.layout["folders"], **folders}}
        if self.tally and "none" not in written:
            after = self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders.values()]) if folders else rows
            self._new_totals(before, after).coalesce(1).write.parquet(f"{version}/totals")
            layout["totals"] = f"{name}/totals"
        write_small_file(self.spark, f"{version}/_layout", json.dumps(layout))
        commit_version(self.spark, version)
        return KeyedTable(self.spark, self.root, self.keys, self.order, tally=self.tally)
