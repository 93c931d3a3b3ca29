"""Synthetic promotion dimension derived from a customer table, with planted defects.

Randomness is hashed from (seed, row index, purpose), so draws are
reproducible, independent of partitioning, and computed on the executors.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.common import dense_index

PROMOTION_CHANNELS = ["email", "sales", "partner", "web"]


def uniform(seed: int, index: Column, purpose: str) -> Column:
    """Uniform draw in [0, 1) from md5(seed:purpose:index) (52 bits)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), index.cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(16**13)


def normal(seed: int, index: Column, purpose: str) -> Column:
    """Standard normal draw by the Box-Muller transform."""
    u1 = 1.0 - uniform(seed, index, purpose + ":u1")
    u2 = uniform(seed, index, purpose + ":u2")
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def augment_promotions(
    churn_records: DataFrame,
    seed: int = 42,
    row_count: int = 1000,
    cap: float = 50.0,
    null_every_n: int = 23,
    duplicate_rows: int = 1,
    as_of: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Promotions drawn with replacement from the distinct trimmed customer ids."""
    spark = churn_records.sparkSession
    ids = churn_records.select(F.trim("customer_id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    indexed = dense_index(ids, ["customer_id"])
    n_ids = indexed.agg(F.count(F.lit(1)).alias("n"))
    draws = spark.range(1, row_count + 1).withColumnRenamed("id", "i").crossJoin(n_ids).where(F.col("i") <= F.col("n"))
    draws = draws.withColumn("_index", F.floor(uniform(seed, F.col("i"), "pick") * F.col("n")).cast("bigint"))
    picked = draws.join(indexed, "_index")

    i = F.col("i")
    tenure = F.round(F.greatest(F.lit(0.0), 14.0 + 8.0 * normal(seed, i, "tenure")), 2)
    picked = picked.withColumn("tenure_months", tenure)
    u = uniform(seed, i, "percent")
    t = F.col("tenure_months")
    dtype = F.when(t < 6, "Deep Discount").when(t < 18, "Seasonal").otherwise("Loyalty")
    pct = F.when(t < 6, 40.0 + u * (cap - 40.0)).when(t < 18, 15.0 + u * 15.0).otherwise(5.0 + u * 5.0)
    pct = F.when(i % null_every_n == 0, F.lit(None).cast("double")).otherwise(F.round(pct, 2))
    start = F.date_sub(F.lit(as_of), F.round(t * 30.0).cast("int"))
    text = (
        F.when(i % 4 == 0, F.date_format(start, "dd/MM/yyyy"))
        .when(i % 9 == 0, F.date_format(start, "yyyy/MM/dd"))
        .otherwise(F.date_format(start, "yyyy-MM-dd"))
    )
    channels = F.array(*[F.lit(c) for c in PROMOTION_CHANNELS])
    channel = F.element_at(channels, (F.floor(uniform(seed, i, "channel") * len(PROMOTION_CHANNELS)) + 1).cast("int"))
    rows = picked.select(
        "i",
        F.concat(F.lit("PR-"), F.when(i < 1_000_000, F.lpad(i.cast("string"), 6, "0")).otherwise(i.cast("string"))).alias("promotion_id"),
        "customer_id",
        "tenure_months",
        dtype.alias("discount_type"),
        pct.alias("discount_percent"),
        text.alias("promotion_start_date"),
        channel.alias("promotion_channel"),
        F.lit("synthetic_generator").alias("source_system"),
    )
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    dupes = rows.crossJoin(total).where((F.col("_total") > 3) & (F.col("i") <= duplicate_rows)).drop("_total")
    return rows.unionByName(dupes).drop("i")
