"""Small relational helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], alike: bool = False) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (later columns break ties).

    Expressed as ``max(struct(order..., row))`` so Spark aggregates partially
    before the shuffle; a key holding a large share of the rows is reduced on
    the map side instead of being sorted inside one task, as a window would.
    Rows still tied on every column are identical, so the pick is stable.

    Spark sorts the rows by key for this, and sorts by the first eight bytes
    much faster than by what follows.  Where keys begin alike, as numbered ids
    do, ``alike`` puts a hash before them.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*order, *[c for c in payload if c not in order])).alias("_best")
    first = [F.xxhash64(*keys).alias("_hash")] if alike else []
    return df.groupBy(*first, *keys).agg(best).select(*[c if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def dense_index(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``_index``: 0-based position of each row in ``order`` (a unique key).

    Rows are range-partitioned on the order (so no single task holds them
    all), numbered within each partition, and shifted by the row counts of
    the partitions before it: a table of one row per partition.  The
    partitioned rows are stored first: range boundaries are sampled, so a
    second pass over the same plan could draw them elsewhere.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "order")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_pn"))
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_pn").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    out = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return out.withColumn("_index", (F.col("_off") + F.col("_local")).cast("bigint")).drop("_part", "_off", "_local")
