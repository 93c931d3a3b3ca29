"""Building the silver and gold layers from the three bronze feeds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import conform as C
from churnlens.operators import features as G
from churnlens.sources.tables import Tables


@dataclass
class Bronze:
    churn_records: DataFrame
    promotions: DataFrame
    invoices: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Bronze":
        t = Tables(spark, folder)
        return cls(t.churn_records, t.promotions, t.invoices)


@dataclass
class Silver:
    """Conformed feeds and their resolved (one row per key) versions."""

    customers: DataFrame
    customer_snapshot: DataFrame
    billing: DataFrame
    billing_current: DataFrame
    promotions: DataFrame
    promotions_resolved: DataFrame
    billing_for_rollup: DataFrame  # what per-customer billing roll-ups read of the current invoices, or those roll-ups

    @classmethod
    def build(cls, bronze: Bronze) -> "Silver":
        return cls.resolve(C.conform_customers(bronze.churn_records), C.conform_billing(bronze.invoices), C.conform_promotions(bronze.promotions))

    @classmethod
    def resolve(cls, customers: DataFrame, billing: DataFrame, promotions: DataFrame) -> "Silver":
        """From feeds that are already conformed."""
        return cls(
            customers=customers,
            customer_snapshot=C.latest_customer_snapshot(customers),
            billing=billing,
            billing_current=C.billing_upsert(billing),
            promotions=promotions,
            promotions_resolved=C.dedupe_promotions(promotions),
            billing_for_rollup=C.billing_upsert_columns(billing, ["customer_id", "invoice_amount"]),
        )


def load_silver(spark: SparkSession, folder: str) -> Silver:
    return Silver.build(Bronze.load(spark, folder))


def features_from_silver(silver: Silver, as_of: dt.datetime = G.DEFAULT_AS_OF) -> DataFrame:
    return G.customer_features(silver.customer_snapshot, silver.promotions_resolved, silver.billing_for_rollup, as_of)


def load_features(spark: SparkSession, folder: str, as_of: dt.datetime = G.DEFAULT_AS_OF) -> DataFrame:
    return features_from_silver(load_silver(spark, folder), as_of)
