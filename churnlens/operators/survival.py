"""Survival analysis: Kaplan-Meier curves, milestones and empirical steps.

Curves are computed from counts per (group, distinct duration), never from
per-customer rows, so the window that accumulates survival runs over at most
the number of distinct durations of a group, whatever the number of customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import materialize
from churnlens.operators.features import discount_band

UNBOUNDED = Window.unboundedPreceding

SURVIVAL_COHORTS = ("high_discount_gt20", "low_discount_lt5")
MILESTONE_MONTHS = (3, 6, 12)


def kaplan_meier(df: DataFrame, group: Column, duration: Column, event: Column, group_name: str = "cohort_label") -> DataFrame:
    """Kaplan-Meier product-limit estimate per group.

    One row per group at time 0 and at every distinct duration (censored ones
    included): n = rows with duration >= t, d = events at t, and survival the
    running product of (1 - d / n).  Null or negative durations count as 0.
    """
    obs = df.select(
        group.alias("g"),
        F.greatest(F.coalesce(duration.cast("double"), F.lit(0.0)), F.lit(0.0)).alias("t"),
        F.coalesce(event.cast("int"), F.lit(0)).alias("e"),
    )
    per_time = obs.groupBy("g", "t").agg(F.count(F.lit(1)).alias("n_t"), F.sum("e").alias("d_t"))
    origin = per_time.select("g").distinct().select("g", F.lit(0.0).alias("t"), F.lit(0).cast("bigint").alias("n_t"), F.lit(0).cast("bigint").alias("d_t"))
    per_time = per_time.unionByName(origin).groupBy("g", "t").agg(F.sum("n_t").alias("n_t"), F.sum("d_t").alias("d_t"))

    by_group = Window.partitionBy("g")
    at_risk = F.sum("n_t").over(by_group.orderBy(F.col("t").desc()).rowsBetween(UNBOUNDED, 0))
    curve = per_time.withColumn("n_at_risk", at_risk)
    factor = 1.0 - F.col("d_t") / F.col("n_at_risk")
    curve = curve.withColumn("survival_probability", F.product(factor).over(by_group.orderBy("t").rowsBetween(UNBOUNDED, 0)))
    curve = curve.withColumn("sample_size", F.sum("n_t").over(by_group)).withColumn("event_count", F.sum("d_t").over(by_group))
    return curve.select(
        F.col("g").alias(group_name),
        F.col("t").alias("timeline_month"),
        F.least(F.greatest("survival_probability", F.lit(0.0)), F.lit(1.0)).alias("survival_probability"),
        F.col("sample_size").cast("bigint").alias("sample_size"),
        F.col("event_count").cast("bigint").alias("event_count"),
    )


def kaplan_meier_curves(features: DataFrame, cohorts: Sequence[str] = SURVIVAL_COHORTS) -> DataFrame:
    """Curves for the high- and low-discount cohorts; other customers are dropped."""
    labelled = features.withColumn("_band", discount_band(F.col("max_discount_percent"))).where(F.col("_band").isin(*cohorts))
    return kaplan_meier(labelled, F.col("_band"), F.col("customer_tenure_months"), F.col("is_churned"))


def tier_kaplan_meier(features: DataFrame) -> DataFrame:
    """Curves per product tier (null tier labelled unknown); nobody is dropped."""
    return kaplan_meier(
        features,
        F.coalesce(F.col("product_tier"), F.lit("unknown")),
        F.col("customer_tenure_months"),
        F.col("is_churned"),
        group_name="product_tier",
    )


def signup_cohort_kaplan_meier(features: DataFrame) -> DataFrame:
    """Curves per signup month (null signup labelled unknown): true retention by cohort."""
    return kaplan_meier(
        features,
        F.coalesce(F.date_format("signup_ts", "yyyy-MM"), F.lit("unknown")),
        F.col("customer_tenure_months"),
        F.col("is_churned"),
        group_name="signup_month",
    )


def survival_milestones(curves: DataFrame, months: Sequence[int] = MILESTONE_MONTHS, group_name: str = "cohort_label") -> DataFrame:
    """Survival at the last curve point at or before each milestone (0 if none)."""
    t = F.col("timeline_month")
    aggs = [F.max("sample_size").alias("sample_size"), F.max("event_count").alias("event_count")]
    for m in months:
        at = F.max_by("survival_probability", F.when(t <= m, t))
        aggs.append(F.coalesce(at, F.lit(0.0)).alias(f"survival_{m}m"))
    return curves.groupBy(group_name).agg(*aggs)


def empirical_survival_steps(features: DataFrame, partitions: int | None = None) -> DataFrame:
    """1 - running share of churn events in (duration, customer_id) order.

    The global running sum is computed without a single-partition window:
    rows are range-partitioned on the sort key (which splits even a heavily
    repeated duration across tasks), each partition accumulates locally, and a
    per-partition event total (one row per partition) supplies the offsets.
    The partitioned rows are stored first, as sampled range boundaries may
    differ from one pass to the next.
    """
    spark = features.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = features.select(
        "customer_id",
        F.coalesce(F.col("customer_tenure_months"), F.lit(0.0)).alias("duration_months"),
        "is_churned",
        F.col("is_churned").cast("int").alias("_e"),
    )
    ranged = rows.repartitionByRange(n_parts, "duration_months", "customer_id").withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "survival-order")
    part_totals = ranged.groupBy("_part").agg(F.sum("_e").alias("_pe"), F.count(F.lit(1)).alias("_pn"))
    # One row per partition: a bounded, broadcastable table of offsets.
    offsets = part_totals.select(
        "_part",
        F.coalesce(F.sum("_pe").over(Window.orderBy("_part").rowsBetween(UNBOUNDED, -1)), F.lit(0)).alias("_offset"),
        F.sum("_pn").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    local = Window.partitionBy("_part").orderBy("duration_months", "customer_id").rowsBetween(UNBOUNDED, 0)
    running = ranged.withColumn("_run", F.sum("_e").over(local))
    out = running.join(F.broadcast(offsets), "_part")
    step = 1.0 - (F.col("_offset") + F.col("_run")) / F.col("_total")
    return out.select("customer_id", "duration_months", "is_churned", step.alias("survival_step"))
