"""Silver layer: conforming the raw feeds and resolving repeated records.

Conforming is a projection per row (no shuffle).  Resolving repeated loads,
replays and re-sent records keeps the latest version per key with a partial
aggregation, which is safe when one key holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import parsing as P
from churnlens.operators.common import latest_per_key


def clean_amounts_strict(raw_texts: DataFrame, col: str = "raw_text") -> DataFrame:
    """Distinct non-null money texts with their strict-rule value and rejection flag."""
    texts = raw_texts.select(F.col(col).alias("raw_text")).where(F.col("raw_text").isNotNull()).distinct()
    return texts.select(
        "raw_text",
        P.strict_amount("raw_text").alias("amount"),
        P.strict_amount_rejected("raw_text").alias("rejected"),
    )


def clean_amounts_lenient(raw_texts: DataFrame, col: str = "raw_text") -> DataFrame:
    """Distinct money texts (null included) with their lenient-rule value and flag."""
    texts = raw_texts.select(F.col(col).alias("raw_text")).distinct()
    return texts.select(
        "raw_text",
        P.lenient_amount("raw_text").alias("amount"),
        P.lenient_amount_rejected("raw_text").alias("rejected"),
    )


def clean_mixed_dates(raw_texts: DataFrame, col: str = "raw_text") -> DataFrame:
    """Distinct non-null date texts with the parsed start and the layout that matched."""
    texts = raw_texts.select(F.col(col).alias("raw_text")).where(F.col("raw_text").isNotNull()).distinct()
    return texts.select(
        "raw_text",
        P.mixed_date("raw_text").alias("start_ts"),
        P.mixed_date_format("raw_text").alias("matched_format"),
    )


def conform_customers(churn_records: DataFrame) -> DataFrame:
    """One conformed row per bronze customer row; no deduplication."""
    return churn_records.select(
        F.trim("customer_id").alias("customer_id"),
        F.trim("subscription_id").alias("subscription_id"),
        P.iso_timestamp("signup_date").alias("signup_ts"),
        P.iso_timestamp("churn_date").alias("churn_ts"),
        F.upper(F.trim("region")).alias("region"),
        F.lower(F.trim("product_tier")).alias("product_tier"),
        P.to_money(P.strict_amount("monthly_recurring_revenue")).alias("monthly_recurring_revenue"),
        # The raw churn date decides churn: empty text counts as churned.
        F.col("churn_date").isNotNull().alias("is_churned"),
        "ingestion_run_id",
        "ingested_at_utc",
    )


def latest_customer_snapshot(conformed_customers: DataFrame) -> DataFrame:
    """Customer dimension: the most recently loaded conformed row per customer."""
    rows = conformed_customers.where(F.col("customer_id").isNotNull())
    return latest_per_key(rows, ["customer_id"], ["ingested_at_utc", "ingestion_run_id"])


def conform_billing(invoices: DataFrame) -> DataFrame:
    """One conformed row per bronze invoice row, replays included."""
    return invoices.select(
        F.trim("customer_id").alias("customer_id"),
        F.trim("invoice_id").alias("invoice_id"),
        P.iso_timestamp("invoice_date").alias("invoice_ts"),
        P.to_money(P.strict_amount("invoice_amount")).alias("invoice_amount"),
        F.upper(F.trim("currency")).alias("currency"),
        F.lower("payment_status").alias("payment_status"),
        "synced_at",
        "ingestion_run_id",
        "ingested_at_utc",
    )


def billing_upsert(conformed_billing: DataFrame) -> DataFrame:
    """Current billing: the latest synced version of each invoice."""
    rows = conformed_billing.where(F.col("invoice_id").isNotNull())
    return latest_per_key(rows, ["invoice_id"], ["synced_at", "ingested_at_utc"], alike=True)


def billing_upsert_columns(conformed_billing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``billing_upsert`` carrying only the invoice key and ``columns``.

    The pick aggregate holds whole rows, which Catalyst cannot prune, so a
    job that needs a few columns narrows the rows before the pick; the scan
    and the shuffle then carry only those.  The kept columns are widened to
    the leading run of the row that ends at the last one asked for: the pick
    then equals the full-row pick restricted to them, ties included.
    """
    names = conformed_billing.columns
    last = max(names.index(c) for c in columns)
    order = ("synced_at", "ingested_at_utc")
    keep = [c for i, c in enumerate(names) if i <= last or c in order]
    picked = billing_upsert(conformed_billing.select(*keep))
    return picked.select(*[c for c in keep if c == "invoice_id" or c in columns])


def conform_promotions(promotions: DataFrame) -> DataFrame:
    """One conformed row per bronze promotion row, with its identity key."""
    start = P.mixed_date("promotion_start_date")
    customer = F.trim("customer_id")
    dtype = F.trim("discount_type")
    percent = P.nan_to_null("discount_percent").try_cast("decimal(5,2)")
    identity = F.md5(F.concat_ws("||", customer, dtype, F.date_format(start, "yyyy-MM-dd HH:mm:ss")))
    return promotions.select(
        F.trim("promotion_id").alias("promotion_id"),
        customer.alias("customer_id"),
        dtype.alias("discount_type"),
        percent.alias("discount_percent"),
        start.alias("promotion_start_ts"),
        F.lower(F.trim("promotion_channel")).alias("promotion_channel"),
        "ingested_at_utc",
        identity.alias("promotion_identity_key"),
        F.coalesce(percent > 15, F.lit(False)).alias("is_heavy_promotion"),
    )


def dedupe_promotions(conformed_promotions: DataFrame) -> DataFrame:
    """One promotion per (customer, identity key) with a stable surrogate key."""
    rows = conformed_promotions.drop("is_heavy_promotion")
    best = latest_per_key(rows, ["customer_id", "promotion_identity_key"], ["ingested_at_utc", "promotion_id"], alike=True)
    return best.select(
        "promotion_id",
        "customer_id",
        "discount_type",
        "discount_percent",
        "promotion_start_ts",
        "promotion_channel",
        "ingested_at_utc",
        "promotion_identity_key",
        F.md5(F.concat_ws("||", "customer_id", "promotion_identity_key")).alias("promotion_surrogate_key"),
    )
