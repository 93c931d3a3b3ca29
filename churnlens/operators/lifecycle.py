"""Silver analytics: discount cohorts, lifecycle states and layer reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import parsing as P


def promotion_rollup(resolved_promotions: DataFrame) -> DataFrame:
    """Per customer: latest start, and max / sum / count of known discounts.

    One rollup feeds both lifecycle states and customer features, and it is
    aggregated before any join so invoices and promotions never fan out.
    """
    return resolved_promotions.groupBy("customer_id").agg(
        F.max("promotion_start_ts").alias("latest_promotion_ts"),
        F.max("discount_percent").alias("max_discount_pct"),
        F.sum("discount_percent").alias("sum_discount_pct"),
        F.count("discount_percent").alias("known_discounts"),
    )


def billing_rollup(current_billing: DataFrame) -> DataFrame:
    """Per customer: invoice count, amount sum and count of known amounts; a stored roll-up stays as it is."""
    if "n_invoices" in current_billing.columns:
        return current_billing
    return current_billing.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("invoice_amount").alias("sum_invoice_amount"),
        F.count("invoice_amount").alias("known_amounts"),
    )


def state_transition(is_churned: Column, churn_ts: Column, latest_promotion_ts: Column) -> Column:
    """Lifecycle state, first match wins."""
    return (
        F.when(is_churned & (latest_promotion_ts <= churn_ts), F.lit("discounted_to_churn"))
        .when(is_churned, F.lit("active_to_churn"))
        .when(latest_promotion_ts.isNotNull(), F.lit("active_with_discount"))
        .otherwise(F.lit("active_without_discount"))
    )


def discount_cohort(percent: Column) -> Column:
    return (
        F.when(percent >= 35, F.lit("deep_discount"))
        .when(percent >= 15, F.lit("seasonal_discount"))
        .when(percent.isNotNull(), F.lit("loyalty_discount"))
        .otherwise(F.lit("unknown_discount"))
    )


def tenure_cohort(months: Column) -> Column:
    return F.when(months < 6, F.lit("early_lifecycle")).when(months < 18, F.lit("mid_lifecycle")).otherwise(F.lit("late_lifecycle"))


def discount_cohorts(resolved_promotions: DataFrame, customer_snapshot: DataFrame) -> DataFrame:
    """Each resolved promotion with its discount cohort and lifecycle cohort."""
    signup = customer_snapshot.select("customer_id", "signup_ts")
    joined = resolved_promotions.join(signup, "customer_id", "left")
    months = P.calendar_months(F.col("promotion_start_ts"), F.col("signup_ts"))
    return joined.select(
        "customer_id",
        "promotion_surrogate_key",
        "discount_type",
        "discount_percent",
        "promotion_start_ts",
        months.alias("customer_tenure_months"),
        discount_cohort(F.col("discount_percent")).alias("discount_cohort"),
        tenure_cohort(months).alias("tenure_cohort"),
    )


def lifecycle_states(customer_snapshot: DataFrame, resolved_promotions: DataFrame, current_billing: DataFrame) -> DataFrame:
    """One lifecycle state per customer from churn, promotion timing and billing."""
    promos = promotion_rollup(resolved_promotions)
    bills = billing_rollup(current_billing)
    base = customer_snapshot.join(promos, "customer_id", "left").join(bills, "customer_id", "left")
    return base.select(
        "customer_id",
        "signup_ts",
        "churn_ts",
        "monthly_recurring_revenue",
        "latest_promotion_ts",
        F.col("max_discount_pct").alias("latest_discount_percent"),
        F.col("n_invoices").alias("invoice_count"),
        F.col("sum_invoice_amount").cast("decimal(28,2)").alias("invoice_amount_total"),
        state_transition(F.col("is_churned"), F.col("churn_ts"), F.col("latest_promotion_ts")).alias("state_transition"),
    )


def reconcile_layers(churn_records: DataFrame, conformed_customers: DataFrame) -> DataFrame:
    """Counts and revenue sums of the raw and conformed customer layers."""
    raw = churn_records.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.sum(P.strict_amount("monthly_recurring_revenue")).alias("raw_mrr"),
    )
    silver = conformed_customers.agg(
        F.count(F.lit(1)).alias("silver_count"),
        F.sum("monthly_recurring_revenue").cast("decimal(38,2)").alias("silver_mrr"),
    )
    both = raw.crossJoin(silver)

    def ratio(new: Column, old: Column) -> Column:
        return F.when(old.isNull() | (old == 0), F.lit(0.0)).otherwise(F.abs(new - old) / old)

    return both.select(
        F.lit("customers").alias("entity_name"),
        "raw_count",
        "silver_count",
        ratio(F.col("silver_count").cast("double"), F.col("raw_count").cast("double")).alias("count_delta_ratio"),
        F.col("raw_mrr").cast("double").alias("raw_mrr"),
        "silver_mrr",
        ratio(F.col("silver_mrr").cast("double"), F.col("raw_mrr")).alias("mrr_delta_ratio"),
    )
