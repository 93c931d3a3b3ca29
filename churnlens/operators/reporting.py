"""Dashboard reporting: bundle preparation, filters, KPIs, cohorts and flows.

The dashboard's own conventions hold here: a month is whole days / 30 and
promotions are not deduplicated.  Every KPI accepts grouping columns, so the
single dashboard figure and per-segment figures come from one aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import parsing as P
from churnlens.operators.common import latest_per_key

REPORT_AS_OF = dt.datetime(2024, 12, 31)

# The first columns of the raw feeds, up to the last one that reports read.
CUSTOMER_COLUMNS = ("customer_id", "subscription_id", "signup_date", "churn_date", "region", "product_tier", "monthly_recurring_revenue")
INVOICE_COLUMNS = ("customer_id", "invoice_id", "invoice_date", "invoice_amount")


@dataclass
class ReportingBundle:
    """Customers, invoices and promotions parsed with the dashboard's rules."""

    customers: DataFrame
    invoices: DataFrame
    promotions: DataFrame
    source_layer: str = "raw-fallback"


def conform_for_reporting(churn_records: DataFrame, invoices: DataFrame, promotions: DataFrame) -> ReportingBundle:
    """Latest raw customer and invoice rows, every promotion row, parsed for reporting.

    Of rows that arrived at the same time the greatest counts.  The latest are picked from the first columns only, up to
    the last one that reports read, which gives the same rows' values.
    """
    churn_records = churn_records.select(*CUSTOMER_COLUMNS, "ingestion_run_id", "ingested_at_utc")
    invoices = invoices.select(*INVOICE_COLUMNS, "synced_at", "ingested_at_utc")
    cust_raw = latest_per_key(
        churn_records.withColumn("customer_id", F.trim("customer_id")).where(F.col("customer_id").isNotNull()),
        ["customer_id"],
        ["ingested_at_utc", "ingestion_run_id"],
    )
    signup = P.iso_timestamp("signup_date")
    churn = P.iso_timestamp("churn_date")
    region = F.when(F.col("region").isNull() | (F.col("region") == "NaN"), F.lit("Unknown")).otherwise(F.col("region"))
    customers = cust_raw.select(
        "customer_id",
        signup.alias("signup_date"),
        churn.alias("churn_date"),
        region.alias("region"),
        F.coalesce(F.initcap("product_tier"), F.lit("Unknown")).alias("product_tier"),
        P.lenient_amount("monthly_recurring_revenue").alias("monthly_recurring_revenue"),
        P.lenient_amount_rejected("monthly_recurring_revenue").alias("amount_rejected"),
        churn.isNotNull().alias("churned"),
    )
    inv_raw = latest_per_key(
        invoices.withColumn("invoice_id", F.trim("invoice_id")).where(F.col("invoice_id").isNotNull()),
        ["invoice_id"],
        ["synced_at", "ingested_at_utc"],
        alike=True,
    )
    inv = inv_raw.select(
        "invoice_id",
        F.trim("customer_id").alias("customer_id"),
        P.iso_timestamp("invoice_date").alias("invoice_date"),
        P.lenient_amount("invoice_amount").alias("invoice_amount"),
        P.lenient_amount_rejected("invoice_amount").alias("amount_rejected"),
    )
    promos = promotions.select(
        F.trim("promotion_id").alias("promotion_id"),
        F.trim("customer_id").alias("customer_id"),
        P.mixed_date("promotion_start_date").alias("start_date"),
        P.nan_to_null("discount_percent").alias("discount_percent"),
    )
    return ReportingBundle(customers, inv, promos)


def bundle_from_gold(customers: DataFrame, billing: DataFrame, promotions: DataFrame) -> ReportingBundle:
    """The same bundle from the published tables: revenue, dates and ids are already clean there."""
    people = customers.select(
        "customer_id",
        F.col("signup_ts").alias("signup_date"),
        F.col("churn_ts").alias("churn_date"),
        F.coalesce("region", F.lit("Unknown")).alias("region"),
        F.coalesce(F.initcap("product_tier"), F.lit("Unknown")).alias("product_tier"),
        F.coalesce(F.col("monthly_recurring_revenue").cast("double"), F.lit(0.0)).alias("monthly_recurring_revenue"),
        F.col("monthly_recurring_revenue").isNull().alias("amount_rejected"),
        F.col("churn_ts").isNotNull().alias("churned"),
    )
    bills = billing.select(
        "invoice_id",
        "customer_id",
        F.col("invoice_ts").alias("invoice_date"),
        F.coalesce(F.col("invoice_amount").cast("double"), F.lit(0.0)).alias("invoice_amount"),
        F.col("invoice_amount").isNull().alias("amount_rejected"),
    )
    offers = promotions.select("promotion_id", "customer_id", F.col("promotion_start_ts").alias("start_date"), F.col("discount_percent").cast("double").alias("discount_percent"))
    return ReportingBundle(people, bills, offers, "gold")


def required_columns(bundle: ReportingBundle) -> dict[str, tuple[DataFrame, list[str]]]:
    """The columns without which a row is of little use to reports, per table."""
    return {
        "customers": (bundle.customers, ["customer_id", "signup_date", "product_tier"]),
        "billing": (bundle.invoices, ["customer_id", "invoice_date", "invoice_amount"]),
        "promotions": (bundle.promotions, ["customer_id", "start_date", "discount_percent"]),
    }


def filter_population(
    bundle: ReportingBundle,
    region: str = "All",
    tier: str = "All",
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> ReportingBundle:
    """Dashboard filters; invoices and promotions must belong to kept customers."""
    c = bundle.customers
    if region != "All":
        c = c.where(F.col("region") == region)
    if tier != "All":
        c = c.where(F.col("product_tier") == tier)
    inv, pro = bundle.invoices, bundle.promotions
    if start is not None or end is not None:
        start = start or end
        end = end or start
        lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp")
        hi_excl = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp")
        c = c.where(F.coalesce(F.col("signup_date") < hi_excl, F.lit(True)) & F.coalesce(F.col("churn_date") >= lo, F.lit(True)))
        inv = inv.where((F.col("invoice_date") >= lo) & (F.col("invoice_date") < hi_excl))
        pro = pro.where((F.col("start_date") >= lo) & (F.col("start_date") < hi_excl))
    kept = c.select("customer_id")
    inv = inv.join(kept, "customer_id", "left_semi")
    pro = pro.join(kept, "customer_id", "left_semi")
    return ReportingBundle(c, inv, pro, bundle.source_layer)


def population_rows(bundle: ReportingBundle) -> DataFrame:
    """Kept items as rows: (entity, entity_id, customer_id)."""
    c = bundle.customers.select(F.lit("customer").alias("entity"), F.col("customer_id").alias("entity_id"), "customer_id")
    i = bundle.invoices.select(F.lit("invoice").alias("entity"), F.col("invoice_id").alias("entity_id"), "customer_id")
    p = bundle.promotions.select(F.lit("promotion").alias("entity"), F.col("promotion_id").alias("entity_id"), "customer_id")
    return c.unionByName(i).unionByName(p)


# KPI constants of the dashboard.
EXPANSION_RATE = 0.08
LTV_MONTHS = 18.0
CAC_FLOOR = 350.0
CAC_SHARE = 0.65


def kpi_table(customers: DataFrame, promotions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline KPIs, globally or per ``by`` segment of the customers.

    Promotions of a segment are those of its customers; globally every
    promotion counts.
    """
    by = list(by)
    mrr = F.col("monthly_recurring_revenue")
    cust = customers.groupBy(*by).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(F.col("churned").cast("double")).alias("_churn"),
        F.sum(mrr).alias("_mrr_sum"),
        F.avg(mrr).alias("_mrr_mean"),
        F.sum(F.when(F.col("churned"), mrr)).alias("_lost"),
    )
    promos = promotions
    if by:
        promos = promotions.join(customers.select("customer_id", *by), "customer_id")
    dp = F.col("discount_percent")
    pro = promos.groupBy(*by).agg(
        F.avg(F.when(dp.isNotNull(), F.least(F.greatest(dp, F.lit(0.0)), F.lit(100.0)))).alias("_clip"),
        F.avg(dp).alias("_mean_dp"),
    )
    if by:
        base = cust.join(pro, by, "left")
    else:
        base = cust.crossJoin(pro)
    M, m = F.col("_mrr_sum"), F.col("_mrr_mean")
    expansion = F.coalesce(F.col("_clip") / 100.0 * M * EXPANSION_RATE, F.lit(0.0))
    nrr = F.when(M > 0, (M + expansion - F.coalesce(F.col("_lost"), F.lit(0.0))) / M).otherwise(F.lit(1.0))
    ltv_cac = F.coalesce(LTV_MONTHS * m / F.greatest(F.lit(CAC_FLOOR), CAC_SHARE * m), F.lit(0.0))
    base = base.withColumn("nrr", nrr)
    eff = F.when(F.col("_mean_dp") > 0, 100.0 * (F.col("nrr") - 1) / F.col("_mean_dp")).otherwise(F.lit(0.0))
    return base.select(
        *by,
        "customer_count",
        F.coalesce(F.col("_churn"), F.lit(0.0)).alias("churn_rate"),
        "nrr",
        ltv_cac.alias("ltv_cac"),
        eff.alias("discount_efficiency"),
    )


def leadership_columns(kpis: DataFrame) -> DataFrame:
    margin_risk = F.greatest(F.lit(0.0), 0.25 - F.col("discount_efficiency") / 10.0)
    readiness = F.least(F.greatest(F.col("nrr") - F.col("churn_rate"), F.lit(0.0)), F.lit(1.0))
    return kpis.withColumn("margin_risk", margin_risk).withColumn("expansion_readiness", readiness)


def kpi_summary(bundle: ReportingBundle, by: Sequence[str] = ()) -> DataFrame:
    return kpi_table(bundle.customers, bundle.promotions, by)


def leadership_indicators(bundle: ReportingBundle, by: Sequence[str] = ("region", "product_tier")) -> DataFrame:
    out = leadership_columns(kpi_table(bundle.customers, bundle.promotions, by))
    return out.select(*by, "nrr", "churn_rate", "discount_efficiency", "margin_risk", "expansion_readiness")


def tenure_months_30(customers: DataFrame, as_of: dt.datetime) -> Column:
    end = F.coalesce(F.col("churn_date"), F.lit(as_of).cast("timestamp"))
    return P.whole_days(end, F.col("signup_date")) / 30.0


def cohort_tenure_matrix(customers: DataFrame, as_of: dt.datetime = REPORT_AS_OF, max_bucket: int = 24) -> DataFrame:
    """Share of each signup-month cohort whose tenure ends in each 30-day bucket."""
    rows = customers.where(F.col("signup_date").isNotNull()).select(
        F.date_format("signup_date", "yyyy-MM").alias("cohort_month"),
        F.least(F.floor(F.greatest(tenure_months_30(customers, as_of), F.lit(0.0))), F.lit(max_bucket)).cast("int").alias("tenure_bucket"),
    )
    cells = rows.groupBy("cohort_month", "tenure_bucket").agg(F.count(F.lit(1)).alias("n"))
    sizes = cells.groupBy("cohort_month").agg(F.sum("n").alias("size"))
    # Both sides are small: cohorts are calendar months, buckets at most max_bucket + 1.
    buckets = cells.select("tenure_bucket").distinct()
    grid = sizes.crossJoin(buckets).join(cells, ["cohort_month", "tenure_bucket"], "left")
    share = F.bround(F.coalesce(F.col("n"), F.lit(0)) / F.col("size"), 3)
    return grid.select("cohort_month", "tenure_bucket", share.alias("share"))


def tier_survival_grid(customers: DataFrame, as_of: dt.datetime = REPORT_AS_OF, months: int = 24) -> DataFrame:
    """Dashboard survival by tier for months 1..``months`` (simple at-risk formula)."""
    spark = customers.sparkSession
    dur = F.greatest(tenure_months_30(customers, as_of), F.lit(1.0))
    per = customers.where(F.col("signup_date").isNotNull()).groupBy(
        "product_tier", dur.alias("d"), F.col("churned").alias("c")
    ).agg(F.count(F.lit(1)).alias("n"))
    tiers = customers.select("product_tier").distinct()
    ks = spark.range(1, months + 1).select(F.col("id").cast("int").alias("tenure_month"))
    grid = tiers.crossJoin(F.broadcast(ks))
    joined = grid.join(per, "product_tier", "left")
    k = F.col("tenure_month")
    agg = joined.groupBy("product_tier", "tenure_month").agg(
        F.sum(F.when(F.col("d") >= k, F.col("n")).otherwise(0)).alias("at_risk"),
        F.sum(F.when(F.col("c") & (F.col("d") <= k), F.col("n")).otherwise(0)).alias("churned"),
    )
    surv = F.when(F.col("at_risk") == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1.0 - F.col("churned") / F.col("at_risk")))
    return agg.select("product_tier", "tenure_month", surv.alias("survival_probability"))


WON_RATE = 0.78


def journey_flows(customers: DataFrame) -> DataFrame:
    """Four flow edges: leads, qualified, won, then retained or churned."""
    agg = customers.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("churned")).alias("a"))
    won = F.floor(F.col("n") * WON_RATE).cast("bigint")
    def edge(src: str, dst: str, value: Column) -> Column:
        return F.struct(F.lit(src).alias("source"), F.lit(dst).alias("target"), value.cast("bigint").alias("value"))

    edges = F.array(
        edge("Leads", "Qualified", F.col("n")),
        edge("Qualified", "Won", won),
        edge("Won", "Retained", F.col("a")),
        edge("Won", "Churned", F.greatest(F.lit(0).cast("bigint"), won - F.col("a"))),
    )
    return agg.select(F.inline(edges))


# What-if grid: discounts 0..40 step 5, elasticities 0..2 step 0.5.
SCENARIO_DISCOUNTS = [float(d) for d in range(0, 41, 5)]
SCENARIO_ELASTICITIES = [0.0, 0.5, 1.0, 1.5, 2.0]
NRR_FLOOR = 0.7
DEEP_DISCOUNT_PENALTY = 0.25
DEEP_DISCOUNT_START = 0.20


def scenario_nrr(nrr: Column, discount_percent: Column, elasticity: Column) -> Column:
    f = discount_percent / 100.0
    lift = 1 + f * elasticity - DEEP_DISCOUNT_PENALTY * F.greatest(F.lit(0.0), f - DEEP_DISCOUNT_START)
    return F.greatest(F.lit(NRR_FLOOR), nrr * lift)


def discount_scenarios(segments: DataFrame, discounts=SCENARIO_DISCOUNTS, elasticities=SCENARIO_ELASTICITIES) -> DataFrame:
    """NRR of every segment under every (discount, elasticity) policy."""
    spark = segments.sparkSession
    grid = spark.createDataFrame([(d, e) for d in discounts for e in elasticities], "discount_percent double, elasticity double")
    # The grid has len(discounts) x len(elasticities) rows: a fixed, tiny broadcast.
    joined = segments.select("region", "product_tier", F.col("nrr").alias("base_nrr")).crossJoin(F.broadcast(grid))
    s = scenario_nrr(F.col("base_nrr"), F.col("discount_percent"), F.col("elasticity"))
    return joined.select(
        "region",
        "product_tier",
        "discount_percent",
        "elasticity",
        "base_nrr",
        s.alias("scenario_nrr"),
        ((s - F.col("base_nrr")) * 100.0).alias("delta_points"),
    )


def daily_digest(bundle: ReportingBundle, health: DataFrame, summary_date: dt.date) -> DataFrame:
    """Figures and headline of the daily executive digest."""
    c = bundle.customers.agg(F.coalesce(F.avg(F.col("churned").cast("double")), F.lit(0.0)).alias("churn_rate"))
    i = bundle.invoices.agg(F.count(F.lit(1)).alias("invoice_count"), F.countDistinct("customer_id").alias("active_customers"))
    out = c.crossJoin(i).crossJoin(health)
    headline = F.format_string(
        "%d healthy layers, %d degraded, churn rate %.1f%%", F.col("healthy_layers"), F.col("degraded_layers"), F.col("churn_rate") * 100
    )
    return out.select(
        F.lit(summary_date).alias("summary_date"),
        "churn_rate",
        "invoice_count",
        "active_customers",
        "healthy_layers",
        "degraded_layers",
        "critical_incidents",
        headline.alias("headline"),
    )


def digest_document(figures: DataFrame, pipeline: str, generated_at: dt.datetime) -> DataFrame:
    """The digest as a document for readers, one for each row of ``daily_digest``: what was found and what to do about it.

    Laid out like the stored digests; the payload keeps the contract that ``quality.digest_contract_audit`` checks.
    """
    insights = [
        F.format_string("%.1f%% of all customers have left.", F.col("churn_rate") * 100),
        F.format_string("%d customers were invoiced, %d invoices in all.", "active_customers", "invoice_count"),
        F.format_string("%d layers are healthy and %d are not.", "healthy_layers", "degraded_layers"),
    ]
    actions = [
        F.when(F.col("critical_incidents") > 0, F.format_string("Work through the %d critical incidents first.", "critical_incidents")),
        F.when(F.col("degraded_layers") > 0, F.lit("Check figures from degraded layers before passing them on.")),
        F.when(F.col("invoice_count") == 0, F.lit("Find out why there are no invoices.")),
    ]
    payload = F.to_json(
        F.struct(
            F.col("summary_date").cast("string").alias("summary_date"),
            "headline",
            F.array(*insights).alias("insights"),
            F.array_compact(F.array(*actions)).alias("actions"),
            F.lit("computed from customers, invoices, monitors and incidents").alias("provenance"),
        )
    )
    return figures.select(F.lit(pipeline).alias("pipeline"), F.lit(generated_at).cast("timestamp").alias("generated_at"), payload.alias("payload")).select(
        F.substring(F.sha2(F.concat_ws("\n", "pipeline", F.col("generated_at").cast("string"), "payload"), 256), 1, 16).alias("digest_id"), "*"
    )


def dashboard_figures(kept: ReportingBundle) -> DataFrame:
    """Counts and KPIs of one filtered population (one segment: the whole kept set)."""
    counts = (
        kept.customers.agg(F.count(F.lit(1)).alias("customers"))
        .crossJoin(kept.invoices.agg(F.count(F.lit(1)).alias("invoices")))
        .crossJoin(kept.promotions.agg(F.count(F.lit(1)).alias("promotions")))
    )
    kpis = leadership_columns(kpi_table(kept.customers, kept.promotions))
    return counts.crossJoin(kpis).select(
        "customers", "invoices", "promotions", "churn_rate", "nrr", "ltv_cac", "discount_efficiency", "margin_risk", "expansion_readiness"
    )
