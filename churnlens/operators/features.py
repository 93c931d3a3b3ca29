"""Gold layer: customer features, lifetime value, risk buckets, diagnostics, drift."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import parsing as P
from churnlens.operators.lifecycle import billing_rollup, promotion_rollup, state_transition

DEFAULT_AS_OF = dt.datetime(2024, 12, 31)


@dataclass(frozen=True)
class TierEconomics:
    """Gross margin rate and acquisition cost by product tier (others: default)."""

    enterprise: tuple[float, float] = (0.72, 2500.0)
    pro: tuple[float, float] = (0.68, 1200.0)
    default: tuple[float, float] = (0.62, 600.0)


# Discount intensity: mean discount over this many points, clamped to [0, 1].
INTENSITY_SCALE = 50.0


def _tier_value(tier: Column, econ: TierEconomics, idx: int) -> Column:
    return (
        F.when(tier == "enterprise", F.lit(econ.enterprise[idx]))
        .when(tier == "pro", F.lit(econ.pro[idx]))
        .otherwise(F.lit(econ.default[idx]))
    )


def customer_features(
    customer_snapshot: DataFrame,
    resolved_promotions: DataFrame,
    current_billing: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    economics: TierEconomics = TierEconomics(),
) -> DataFrame:
    """Per-customer feature table behind lifetime value, survival and churn scores."""
    promos = promotion_rollup(resolved_promotions)
    bills = billing_rollup(current_billing)
    base = customer_snapshot.join(promos, "customer_id", "left").join(bills, "customer_id", "left")

    avg_discount = F.coalesce(F.col("sum_discount_pct").cast("double") / F.col("known_discounts"), F.lit(0.0))
    intensity = F.least(F.greatest(avg_discount / INTENSITY_SCALE, F.lit(0.0)), F.lit(1.0))
    end = F.coalesce(F.col("churn_ts"), F.lit(as_of).cast("timestamp"))
    tenure = F.when(F.col("signup_ts").isNull(), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.coalesce(P.calendar_months(end, F.col("signup_ts")), F.lit(0.0)))
    )
    rate = _tier_value(F.col("product_tier"), economics, 0)
    cac = _tier_value(F.col("product_tier"), economics, 1)
    invoice_total = F.coalesce(F.col("sum_invoice_amount").cast("double"), F.lit(0.0))
    avg_invoice = F.coalesce(F.col("sum_invoice_amount").cast("double") / F.col("known_amounts"), F.lit(0.0))
    return base.select(
        "customer_id",
        "product_tier",
        "signup_ts",
        "churn_ts",
        "is_churned",
        tenure.alias("customer_tenure_months"),
        "monthly_recurring_revenue",
        F.coalesce(F.col("max_discount_pct").cast("double"), F.lit(0.0)).alias("max_discount_percent"),
        avg_discount.alias("avg_discount_percent"),
        intensity.alias("discount_intensity_index"),
        F.coalesce(F.col("n_invoices"), F.lit(0)).cast("bigint").alias("invoice_count"),
        invoice_total.alias("invoice_total_amount"),
        avg_invoice.alias("avg_invoice_amount"),
        state_transition(F.col("is_churned"), F.col("churn_ts"), F.col("latest_promotion_ts")).alias("state_transition"),
        rate.alias("gross_margin_rate"),
        cac.alias("acquisition_cost"),
        (F.col("monthly_recurring_revenue").cast("double") * rate * (1 - intensity)).alias("contributed_margin_monthly"),
    )


def point_in_time_inputs(
    conformed_customers: DataFrame,
    conformed_promotions: DataFrame,
    conformed_billing: DataFrame,
    as_of: dt.datetime,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Conformed loads restricted to what was knowable at ``as_of``.

    Only rows loaded by ``as_of`` count; promotions must have started and
    invoices be dated by then.  A churn dated after ``as_of`` was not yet
    known, so that customer counts as active.  Returns (customer snapshot,
    resolved promotions, current billing) ready for ``customer_features``.
    """
    from churnlens.operators import conform as C

    cutoff = F.lit(as_of).cast("timestamp")
    loaded = F.col("ingested_at_utc") <= cutoff
    snapshot = C.latest_customer_snapshot(conformed_customers.where(loaded))
    late_churn = F.coalesce(F.col("churn_ts") > cutoff, F.lit(False))
    snapshot = snapshot.withColumn("is_churned", F.when(late_churn, F.lit(False)).otherwise(F.col("is_churned"))).withColumn(
        "churn_ts", F.when(late_churn, F.lit(None).cast("timestamp")).otherwise(F.col("churn_ts"))
    )
    promos = C.dedupe_promotions(conformed_promotions.where(loaded)).where(F.col("promotion_start_ts") <= cutoff)
    bills = C.billing_upsert(conformed_billing.where(loaded)).where(F.col("invoice_ts") <= cutoff)
    return snapshot, promos, bills


def risk_bucket(p: Column) -> Column:
    """Bounds close on the right: 0.33 is low, 0.66 medium."""
    return F.when(p <= 0.33, F.lit("low")).when(p <= 0.66, F.lit("medium")).otherwise(F.lit("high"))


def risk_buckets(scores: DataFrame) -> DataFrame:
    return scores.select("customer_id", "churn_probability", risk_bucket(F.col("churn_probability")).alias("risk_bucket"))


def customer_ltv(features: DataFrame, scores: DataFrame | None = None, horizon: float = 36.0) -> DataFrame:
    """Lifetime value over a capped tenure horizon; the churn score is carried only."""
    if scores is None:
        base = features.withColumn("churn_probability", F.lit(None).cast("double"))
    else:
        base = features.join(scores.select("customer_id", "churn_probability"), "customer_id", "left")
    t = F.least(F.greatest(F.coalesce(F.col("customer_tenure_months"), F.lit(1.0)), F.lit(1.0)), F.lit(float(horizon)))
    mrr = F.col("monthly_recurring_revenue").cast("double")
    margin_ltv = F.col("contributed_margin_monthly") * F.col("capped_tenure_months")
    return base.withColumn("capped_tenure_months", t).select(
        "customer_id",
        "product_tier",
        "is_churned",
        "state_transition",
        "monthly_recurring_revenue",
        "discount_intensity_index",
        "contributed_margin_monthly",
        "acquisition_cost",
        "churn_probability",
        "capped_tenure_months",
        (mrr * F.col("capped_tenure_months")).alias("gross_revenue_ltv"),
        (mrr * F.col("capped_tenure_months") * (1 - F.col("discount_intensity_index"))).alias("discounted_revenue_ltv"),
        margin_ltv.alias("contributed_margin_ltv"),
        (margin_ltv - F.col("acquisition_cost")).alias("ltv_net_value"),
    )


def score_diagnostics(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Population, mean probability, high-risk share and directional accuracy proxy."""
    churn = features.select("customer_id", F.col("is_churned").alias("_churned"))
    joined = scores.join(churn, "customer_id", "left")
    p = F.col("churn_probability")
    correct = F.when(F.coalesce(F.col("_churned"), F.lit(False)), p).otherwise(1 - p)
    return joined.agg(
        F.count(F.lit(1)).alias("scored_population"),
        F.avg(p).alias("mean_churn_probability"),
        F.avg(F.when(F.col("risk_bucket") == "high", 1.0).otherwise(0.0)).alias("high_risk_share"),
        F.avg(correct).alias("directional_accuracy_proxy"),
    )


def discount_band(max_discount: Column) -> Column:
    """Survival cohorts by maximum discount: > 20 high, < 5 low, else other."""
    return (
        F.when(max_discount > 20, F.lit("high_discount_gt20"))
        .when(max_discount < 5, F.lit("low_discount_lt5"))
        .otherwise(F.lit("other"))
    )


# Expected customer mix across discount bands, in the order reported.
BAND_BASELINE = [("high_discount_gt20", 0.30), ("low_discount_lt5", 0.30), ("other", 0.40)]


def band_drift(features: DataFrame, tolerance: float = 0.20, baseline=BAND_BASELINE) -> DataFrame:
    """Customer share per discount band against a fixed baseline."""
    spark = features.sparkSession
    counts = features.groupBy(discount_band(F.col("max_discount_percent")).alias("discount_band")).agg(F.count(F.lit(1)).alias("n"))
    total = features.agg(F.count(F.lit(1)).alias("total"))
    base = spark.createDataFrame(baseline, "discount_band string, baseline_share double")
    joined = base.join(counts, "discount_band", "left").crossJoin(total)
    share = F.when(F.col("total") > 0, F.coalesce(F.col("n"), F.lit(0)) / F.col("total")).otherwise(F.lit(0.0))
    out = joined.select("discount_band", "baseline_share", share.alias("current_share"))
    out = out.withColumn("drift_abs", F.abs(F.col("current_share") - F.col("baseline_share")))
    within = F.round(F.col("drift_abs"), 6) <= F.round(F.lit(tolerance), 6)
    return out.withColumn("drift_status", F.when(within, "within_baseline").otherwise("out_of_baseline"))
