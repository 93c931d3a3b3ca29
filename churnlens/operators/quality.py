"""Data-quality checks: each returns offending rows or counts as a DataFrame.

Checks on one table are fused into a single aggregate pass (``count_if`` per
rule) instead of one scan per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import parsing as P
from churnlens.operators.survival import SURVIVAL_COHORTS


class SchemaDriftError(ValueError):
    """Raised when a checked table lacks columns the check needs."""


def check_not_null(models: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Null counts of required columns, one row per (model, column), zeros included."""
    parts = []
    for name, (df, cols) in models.items():
        wide = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = wide.unpivot(["row_count"], list(cols), "column_name", "null_count")
        parts.append(long.select(F.lit(name).alias("model_name"), "column_name", "row_count", "null_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_count") == 0)


def check_unique(models: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-null key values seen more than once per model, with their counts."""
    parts = []
    for name, (df, key) in models.items():
        counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        parts.append(counts.where(F.col("occurrences") > 1).select(F.lit(name).alias("model_name"), "key_value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_range(df: DataFrame, rule: str, id_col: str, value_col: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows outside inclusive bounds (a missing bound is open); nulls pass."""
    v = F.col(value_col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (v < lo)
    if hi is not None:
        bad = bad | (v > hi)
    return df.where(F.coalesce(bad, F.lit(False))).select(F.lit(rule).alias("rule"), F.col(id_col).alias("row_id"), v.cast("double").alias("value"))


def check_range_rules(conformed_customers: DataFrame, conformed_billing: DataFrame, ltv: DataFrame) -> DataFrame:
    """The declared range rules: MRR and invoice amounts non-negative, net LTV bounded."""
    return (
        check_range(conformed_customers, "mrr_non_negative", "customer_id", "monthly_recurring_revenue", lo=0)
        .unionByName(check_range(conformed_billing, "invoice_amount_non_negative", "invoice_id", "invoice_amount", lo=0))
        .unionByName(check_range(ltv, "ltv_net_bounds", "customer_id", "ltv_net_value", lo=-100_000, hi=10_000_000))
    )


def check_promotion_before_churn(resolved_promotions: DataFrame, customer_snapshot: DataFrame) -> DataFrame:
    """Resolved promotions that start after their customer churned (equal times pass)."""
    churn = customer_snapshot.select("customer_id", "churn_ts").where(F.col("churn_ts").isNotNull())
    joined = resolved_promotions.join(churn, "customer_id")
    return joined.where(F.col("promotion_start_ts") > F.col("churn_ts")).select(
        "promotion_surrogate_key", "customer_id", "promotion_start_ts", "churn_ts"
    )


INVOICE_MATH_COLUMNS = ("invoice_subtotal", "discount_amount", "invoice_total")


def invoice_math_violation() -> Column:
    sub, disc, tot = (F.col(c) for c in INVOICE_MATH_COLUMNS)
    mismatch = F.round(sub - disc, 2) != F.round(tot, 2)
    return sub.isNull() | disc.isNull() | tot.isNull() | F.coalesce(mismatch, F.lit(True))


def require_columns(df: DataFrame, cols: Sequence[str], what: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise SchemaDriftError(f"schema drift in {what}: missing columns {', '.join(missing)}")


def check_invoice_math(invoices: DataFrame) -> DataFrame:
    """Invoices whose subtotal minus discount differs from the total at 2 places."""
    require_columns(invoices, INVOICE_MATH_COLUMNS, "invoices")
    return invoices.where(invoice_math_violation()).select("invoice_id", "synced_at", *INVOICE_MATH_COLUMNS)


def check_score_coverage(features: DataFrame, scores: DataFrame, minimum: float = 0.90) -> DataFrame:
    """Share of customers with a churn score, failing below ``minimum``."""
    scored_ids = scores.select("customer_id").distinct().withColumn("_scored", F.lit(True))
    joined = features.select("customer_id").join(scored_ids, "customer_id", "left")
    agg = joined.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_scored").isNotNull()).alias("scored"))
    share = F.when(F.col("customers") > 0, F.col("scored") / F.col("customers")).otherwise(F.lit(1.0))
    return agg.select(
        "customers", "scored", (F.col("customers") - F.col("scored")).alias("unscored"), share.alias("coverage_share")
    ).withColumn("passed", F.col("coverage_share") >= minimum)


def check_required_cohorts(curves: DataFrame, required: Sequence[str] = SURVIVAL_COHORTS) -> DataFrame:
    """Required cohort labels with no curve rows."""
    spark = curves.sparkSession
    wanted = spark.createDataFrame([(r,) for r in required], "missing_cohort string")
    present = curves.select(F.col("cohort_label").alias("missing_cohort")).distinct()
    return wanted.join(present, "missing_cohort", "left_anti")


def check_tolerances(reconciliation: DataFrame, drift: DataFrame, max_ratio: float = 0.02) -> DataFrame:
    """Reconciliation gaps above ``max_ratio`` and bands out of their baseline."""
    worst = F.greatest("count_delta_ratio", "mrr_delta_ratio")
    rec = reconciliation.where(worst > max_ratio).select(
        F.lit("reconciliation").alias("check_name"), F.col("entity_name").alias("subject"), worst.alias("value")
    )
    dri = drift.where(F.col("drift_status") == "out_of_baseline").select(
        F.lit("drift").alias("check_name"), F.col("discount_band").alias("subject"), F.col("drift_abs").alias("value")
    )
    return rec.unionByName(dri)


def broken_rules(churn_records: DataFrame, promotions: DataFrame, invoices: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The bronze feeds with a column ``broken_rule``: the integrity rule that the row breaks, or null."""
    customers = churn_records.withColumn("broken_rule", F.when(P.strict_amount("monthly_recurring_revenue").isNull(), "unreadable_revenue"))
    churn = F.min(P.iso_timestamp("churn_date")).alias("_churn")
    first_churn = churn_records.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(churn)
    late = P.mixed_date("promotion_start_date") > F.col("_churn")
    offers = promotions.join(first_churn, "customer_id", "left").withColumn("broken_rule", F.when(late, "starts_after_churn"))
    unreadable = F.when(P.strict_amount("invoice_amount").isNull(), "unreadable_amount")
    bills = invoices.withColumn("broken_rule", unreadable.when(invoice_math_violation(), "total_differs"))
    return customers, offers.select(*promotions.columns, "broken_rule"), bills


CHECKPOINT_SCHEMA = "suite string, evaluated_expectations int, failed_expectations int, success boolean, skipped boolean"


def quality_checkpoint(churn_records: DataFrame | None, promotions: DataFrame | None, invoices: DataFrame | None, allow_missing: bool = False) -> DataFrame:
    """Integrity checkpoint on bronze data: three suites and an overall verdict."""
    if churn_records is None or promotions is None or invoices is None:
        if not allow_missing:
            raise FileNotFoundError("quality checkpoint input is missing")
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([("checkpoint", 0, 0, True, True)], CHECKPOINT_SCHEMA)
    require_columns(invoices, INVOICE_MATH_COLUMNS, "invoices")

    mrr = P.strict_amount("monthly_recurring_revenue")
    customers = churn_records.agg(
        F.count_if(mrr.isNull()).alias("e1"),
        F.count_if(mrr < 0).alias("e2"),
    ).select(F.lit("customers_mrr").alias("suite"), F.array("e1", "e2").alias("violations"))

    churned = churn_records.select("customer_id", P.iso_timestamp("churn_date").alias("_churn")).where(F.col("_churn").isNotNull())
    # The earliest churn date per id decides whether any pairing is violated.
    first_churn = churned.groupBy("customer_id").agg(F.min("_churn").alias("_churn"))
    starts = promotions.select("customer_id", P.mixed_date("promotion_start_date").alias("_start"))
    ordering = starts.join(first_churn, "customer_id").agg(F.count_if(F.col("_start") > F.col("_churn")).alias("e1")).select(
        F.lit("promotion_churn_ordering").alias("suite"), F.array("e1").alias("violations")
    )

    amount = P.strict_amount("invoice_amount")
    billing = invoices.agg(
        F.count_if(amount.isNull()).alias("e1"),
        F.count_if(amount < 0).alias("e2"),
        F.count_if(invoice_math_violation()).alias("e3"),
    ).select(F.lit("billing_invoice_math").alias("suite"), F.array("e1", "e2", "e3").alias("violations"))

    suites = customers.unionByName(ordering).unionByName(billing)
    suites = suites.select(
        "suite",
        F.size("violations").alias("evaluated_expectations"),
        F.size(F.filter("violations", lambda v: v > 0)).alias("failed_expectations"),
    ).withColumn("success", F.col("failed_expectations") == 0).withColumn("skipped", F.lit(False))
    total = suites.agg(
        F.lit("checkpoint").alias("suite"),
        F.sum("evaluated_expectations").cast("int").alias("evaluated_expectations"),
        F.sum("failed_expectations").cast("int").alias("failed_expectations"),
        F.bool_and("success").alias("success"),
        F.lit(False).alias("skipped"),
    )
    return suites.unionByName(total)


def completeness(df: DataFrame, required: Sequence[str], table_name: str) -> DataFrame:
    """Mean non-null share over the required columns present (0 if none or empty), and the row count."""
    shares = [F.avg(F.col(c).isNotNull().cast("double")) for c in required if c in df.columns]
    mean = sum(shares[1:], shares[0]) / len(shares) if shares else F.lit(0.0)
    figures = df.agg(F.coalesce(mean, F.lit(0.0)).alias("completeness"), F.count(F.lit(1)).alias("row_count"))
    return figures.select(F.lit(table_name).alias("table_name"), "completeness", "row_count")


def table_completeness(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Completeness and row count per table, in one pass over each."""
    return reduce(DataFrame.unionByName, [completeness(df, cols, name) for name, (df, cols) in tables.items()])


def column_completeness(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Completeness per table plus an ``overall`` row holding the minimum."""
    out = table_completeness(tables).drop("row_count")
    return out.unionByName(out.agg(F.lit("overall").alias("table_name"), F.min("completeness").alias("completeness")))


# Narrative digest contract: text keys and list-of-text keys, in checking order.
DIGEST_KEYS = (("summary_date", "str"), ("headline", "str"), ("insights", "list"), ("actions", "list"), ("provenance", "str"))


def strip_code_fence(text: Column) -> Column:
    """Trim; if fenced with three backticks, drop the first line and a final fence line."""
    t = F.btrim(text, F.lit(" \t\r\n"))
    fenced = t.startswith("```")
    body = F.regexp_replace(F.regexp_replace(t, r"^```[^\n]*(\n|$)", ""), r"(^|\n)```\s*$", "")
    return F.when(fenced, body).otherwise(t)


def json_contract_errors(v: Column, contract=DIGEST_KEYS) -> Column:
    """Array of contract errors for one parsed JSON text, null if it isn't JSON (empty when valid).

    ``contract`` lists (key, kind) pairs, kind ``str`` or ``list`` (of text).
    Types are read from the parsed variant, so a number is never mistaken
    for text.
    """
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    errors = []
    item_checks = []
    for key, kind in contract:
        field = F.try_variant_get(v, f"$.{key}", "variant")
        ftype = F.schema_of_variant(field)
        if kind == "str":
            ok = ftype == "STRING"
        else:
            ok = ftype.startswith("ARRAY")
            items = F.try_variant_get(v, f"$.{key}", "array<variant>")
            bad_item = F.exists(items, lambda x: F.coalesce(F.schema_of_variant(x) != "STRING", F.lit(True)))
            item_checks.append(F.when(ok & bad_item, F.lit(f"type:{key}:item:str")))
        missing = ~is_obj | field.isNull()
        errors.append(F.when(missing, F.lit(f"missing:{key}")).when(~F.coalesce(ok, F.lit(False)), F.lit(f"type:{key}:{kind}")))
    checks = F.array_compact(F.array(*errors, *item_checks))
    return F.when(v.isNull(), F.array(F.lit("invalid_json"))).otherwise(checks)


def json_contract_audit(df: DataFrame, col: str, contract=DIGEST_KEYS, keys: Sequence[str] = ()) -> DataFrame:
    """Validate a column of JSON documents: ``keys``, ``contract_valid`` and ``errors``."""
    parsed = df.select(*keys, P.whole_json(strip_code_fence(F.col(col))).alias("_json"))
    return parsed.select(*keys, json_contract_errors(F.col("_json"), contract).alias("errors")).select(*keys, (F.size("errors") == 0).alias("contract_valid"), "errors")


def digest_contract_audit(digests: DataFrame) -> DataFrame:
    """Every digest document validated against its JSON contract."""
    return json_contract_audit(digests, "payload", DIGEST_KEYS, ["digest_id", "generated_at"])
