"""Named jobs over a folder of stored feed tables.

Each job takes ``(spark, folder)``, reads the tables it needs from the folder
and returns the result as a lazy DataFrame.  These are the entry points a
scheduler or notebook calls; the operators they compose live in
``churnlens.operators``.
"""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import augment
from churnlens.operators import churn_model as CM
from churnlens.operators import conform as C
from churnlens.operators import features as G
from churnlens.operators import identity as I
from churnlens.operators import insights as X
from churnlens.operators import lifecycle as S
from churnlens.operators import monitoring as M
from churnlens.operators import quality as Q
from churnlens.operators import reporting as B
from churnlens.operators import sla as L
from churnlens.operators import survival as K
from churnlens.plans import publish
from churnlens.plans.layers import Bronze, features_from_silver, load_features, load_silver
from churnlens.session import materialize, shared_dir
from churnlens.sources import exports, ingest
from churnlens.sources.tables import FEED_TABLES, OPERATIONS_TABLES, Tables, table_path
from churnlens.sources.versions import path_exists

# --- amounts and dates -----------------------------------------------------


def _money_texts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return t.churn_records.select(F.col("monthly_recurring_revenue").alias("raw_text")).unionByName(
        t.invoices.select(F.col("invoice_amount").alias("raw_text"))
    )


def clean_amounts_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-rule value of every distinct customer MRR and invoice amount text."""
    return C.clean_amounts_strict(_money_texts(spark, folder))


def clean_amounts_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient-rule value of every distinct money text, null included."""
    return C.clean_amounts_lenient(_money_texts(spark, folder))


def clean_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed start and matched layout of every distinct promotion start text."""
    return C.clean_mixed_dates(Tables(spark, folder).promotions.select(F.col("promotion_start_date").alias("raw_text")))


# --- silver -----------------------------------------------------------------


def conform_customers(spark: SparkSession, folder: str) -> DataFrame:
    return C.conform_customers(Tables(spark, folder).churn_records)


def latest_customer_snapshot(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge the loaded customers into the silver customer table at ``table_root`` and return it."""
    rows = conform_customers(spark, folder).where(F.col("customer_id").isNotNull())
    return publish.upsert_latest(spark, table_root or shared_dir(spark, "customers"), rows, ["customer_id"], ["ingested_at_utc", "ingestion_run_id"])


def conform_billing(spark: SparkSession, folder: str) -> DataFrame:
    return C.conform_billing(Tables(spark, folder).invoices)


def billing_upsert(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge the synced invoices into the silver billing table at ``table_root`` and return it."""
    rows = conform_billing(spark, folder).where(F.col("invoice_id").isNotNull())
    return publish.upsert_latest(spark, table_root or shared_dir(spark, "billing"), rows, ["invoice_id"], ["synced_at", "ingested_at_utc"])


def conform_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return C.conform_promotions(Tables(spark, folder).promotions)


def dedupe_promotions(spark: SparkSession, folder: str) -> DataFrame:
    return load_silver(spark, folder).promotions_resolved


def discount_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    silver = load_silver(spark, folder)
    return S.discount_cohorts(silver.promotions_resolved, silver.customer_snapshot)


def lifecycle_states(spark: SparkSession, folder: str) -> DataFrame:
    silver = load_silver(spark, folder)
    return S.lifecycle_states(silver.customer_snapshot, silver.promotions_resolved, silver.billing_for_rollup)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    raw = Tables(spark, folder).churn_records
    return S.reconcile_layers(raw, C.conform_customers(raw))


# --- gold -------------------------------------------------------------------


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    return load_features(spark, folder)


POINT_IN_TIME_AS_OF = dt.datetime(2024, 6, 30)


def point_in_time_features(spark: SparkSession, folder: str, as_of: dt.datetime = POINT_IN_TIME_AS_OF) -> DataFrame:
    """Features as knowable on ``as_of``: later loads, invoices, promotions and churn ignored."""
    silver = load_silver(spark, folder)
    snapshot, promos, bills = G.point_in_time_inputs(silver.customers, silver.promotions, silver.billing, as_of)
    return G.customer_features(snapshot, promos, bills, as_of)


def kaplan_meier_curves(spark: SparkSession, folder: str) -> DataFrame:
    return K.kaplan_meier_curves(load_features(spark, folder))


def survival_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return K.survival_milestones(K.kaplan_meier_curves(load_features(spark, folder)))


def discount_survival_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Do heavily discounted customers churn sooner?  Raw feeds to cohort milestones."""
    return survival_milestones(spark, folder)


def tier_kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    return K.tier_kaplan_meier(load_features(spark, folder))


def signup_cohort_kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier retention per signup month, the survival counterpart of the cohort matrix."""
    return K.signup_cohort_kaplan_meier(load_features(spark, folder))


def empirical_survival_steps(spark: SparkSession, folder: str) -> DataFrame:
    return K.empirical_survival_steps(load_features(spark, folder))


def band_drift(spark: SparkSession, folder: str) -> DataFrame:
    return G.band_drift(load_features(spark, folder))


# --- churn model ------------------------------------------------------------


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest churn scores for every customer (trained and scored in sample)."""
    return CM.churn_scores(load_features(spark, folder))


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and Brier score of the churn model on customers held out from training."""
    return CM.holdout_evaluation(load_features(spark, folder))


BACKTEST_DATES = tuple(dt.datetime(*day) for day in ((2023, 12, 31), (2024, 3, 31), (2024, 6, 30), (2024, 9, 30)))


def churn_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Was churn within 60 days foreseeable at the ends of past quarters?"""
    silver = load_silver(spark, folder)
    return CM.churn_backtest(silver.customers, silver.promotions, silver.billing, BACKTEST_DATES)


# --- insights and governance ---------------------------------------------------


def cac_payback(spark: SparkSession, folder: str) -> DataFrame:
    return X.cac_payback(load_features(spark, folder))


def discount_tier_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return X.discount_tier_outcomes(load_features(spark, folder))


def churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return X.churn_drivers(load_features(spark, folder))


ACCESS_AUDIT_SINCE = dt.datetime(2024, 10, 1)


def access_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    return X.access_log_audit(Tables(spark, folder).access_log, ACCESS_AUDIT_SINCE)


RETENTION_AS_OF = dt.datetime(2025, 1, 15)


def apply_retention(spark: SparkSession, folder: str, out_dir: str | None = None, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Write the customers, promotions and invoices that the retention policy keeps to ``out_dir``; returns the customers.

    The source tables are never modified.  What is removed is counted beside them, per table and reason.
    """
    t, out_dir = Tables(spark, folder), (out_dir or shared_dir(spark, "retained")).rstrip("/")
    erased = X.erased_customers(t.erasure_requests, as_of)
    for name in FEED_TABLES:
        X.apply_retention(getattr(t, name), erased, as_of).write.parquet(f"{out_dir}/{name}.parquet")
    retention_removals(spark, folder, as_of).coalesce(1).write.json(f"{out_dir}/removals")
    return Tables(spark, out_dir).churn_records


def hard_churn(spark: SparkSession, folder: str) -> DataFrame:
    billing = C.conform_billing(Tables(spark, folder).invoices)
    return X.hard_churn(C.billing_upsert_columns(billing, ["customer_id", "invoice_ts"]))


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    billing = C.conform_billing(Tables(spark, folder).invoices)
    return X.mrr_movements(C.billing_upsert_columns(billing, ["customer_id", "invoice_ts", "invoice_amount"]))


def key_reconciliation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Compare the customer keys of billing and the customer dimension; those not shared are listed in ``out_dir``."""
    silver = load_silver(spark, folder)
    X.orphan_keys(silver.billing, silver.customer_snapshot).write.parquet(out_dir or shared_dir(spark, "orphan-keys"))
    return X.key_reconciliation(silver.billing, silver.customer_snapshot)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The customer keys that billing and the customer dimension do not share."""
    silver = load_silver(spark, folder)
    return X.orphan_keys(silver.billing, silver.customer_snapshot)


def retention_removals(spark: SparkSession, folder: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Rows that the retention policy removes, per table and reason."""
    t = Tables(spark, folder)
    erased = X.erased_customers(t.erasure_requests, as_of)
    counts = [
        X.retention_removals(getattr(t, name), erased, as_of).select(F.lit(name).alias("table_name"), "reason", F.col("count").alias("removed_rows"))
        for name in FEED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def remediate_incidents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Work through the open incidents; resolutions and escalations are added to the tables under ``out_dir``.

    Incidents resolved there by an earlier run are done with, and one is escalated there only once.
    """
    out_dir, incidents = (out_dir or shared_dir(spark, "incidents")).rstrip("/"), Tables(spark, folder).incidents

    def unless_stored(rows: DataFrame, name: str) -> DataFrame:
        path = f"{out_dir}/{name}"
        return rows.join(spark.read.parquet(path).select("id"), "id", "left_anti") if path_exists(spark, path) else rows

    worked = materialize(M.remediate_incidents(unless_stored(incidents, "resolved")), "incidents")
    note = F.concat(F.lit("Closed without action: "), F.lower("type"), F.lit(" incident of low severity."))
    escalated = materialize(unless_stored(worked.where("outcome = 'escalated'"), "escalations"), "escalations")
    worked.where("outcome = 'auto_resolved'").select("id", F.col("new_status").alias("status"), note.alias("note")).write.mode("append").parquet(f"{out_dir}/resolved")
    escalated.write.mode("append").parquet(f"{out_dir}/escalations")
    return worked


def monitor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and freshness alerts over the whole monitor history."""
    return M.monitor_alerts(Tables(spark, folder).monitor_metrics)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each customer over time, from which the dimension can be restored as of any moment."""
    return I.customer_history(conform_customers(spark, folder))


def resolve_customer_identity(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Which customer each id in invoices and promotions means; both feeds are written re-keyed to ``out_dir``."""
    t, out_dir, found = Tables(spark, folder), out_dir or shared_dir(spark, "rekeyed"), []
    known = conform_customers(spark, folder).select("customer_id")
    for name in ("invoices", "promotions"):
        feed = getattr(t, name)
        resolved = materialize(I.resolve_customer_ids(feed, known), "identity")
        I.rekey(feed, resolved).write.parquet(table_path(out_dir, name))
        found.append(resolved.select(F.lit(name).alias("source_table"), *resolved.columns))
    return reduce(DataFrame.unionByName, found)


def masked_dev_copy(spark: SparkSession, folder: str, out_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Write the raw feeds with masked ids to ``out_dir`` for development; returns the masked customer feed.

    The same ``secret`` gives the same pseudonyms.  Without one a random secret is used and forgotten, so that nobody can
    repeat the masking.
    """
    t, out_dir, secret = Tables(spark, folder), out_dir or shared_dir(spark, "masked"), secret or secrets.token_hex(32)
    for name in FEED_TABLES:
        I.mask_feed(getattr(t, name), secret).write.parquet(table_path(out_dir, name))
    copy = Tables(spark, out_dir)

    def ids(tables: Tables) -> DataFrame:
        texts = reduce(DataFrame.unionByName, [getattr(tables, name).select(F.trim("customer_id").alias("id")) for name in FEED_TABLES])
        return texts.where("id <> ''").distinct()

    if not ids(copy).join(ids(t), "id", "left_semi").isEmpty():
        raise publish.PublishError(f"real customer ids are left in {out_dir}")
    return copy.churn_records


def run_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return X.run_success_rate(Tables(spark, folder).dag_runs)


def repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    return X.repeat_offenders(Tables(spark, folder).incidents)


def approx_distinct_invoicing_customers(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_invoicing_customers(C.conform_billing(Tables(spark, folder).invoices))


def discount_usage_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the discount-usage alert (the streaming form is in ``churnlens.streaming``)."""
    return X.discount_usage(Tables(spark, folder).invoices)


# --- data quality --------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    silver = load_silver(spark, folder)
    return Q.check_not_null(
        {
            "conform_customers": (silver.customers, ["customer_id", "signup_ts", "product_tier", "monthly_recurring_revenue"]),
            "conform_billing": (silver.billing, ["customer_id", "invoice_id", "invoice_ts", "invoice_amount"]),
            "conform_promotions": (silver.promotions, ["promotion_id", "customer_id", "promotion_start_ts", "discount_percent"]),
        }
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    silver = load_silver(spark, folder)
    return Q.check_unique(
        {
            "conform_customers": (silver.customers, "customer_id"),
            "dedupe_promotions": (silver.promotions_resolved, "promotion_surrogate_key"),
            "customer_features": (features_from_silver(silver), "customer_id"),
        }
    )


def check_promotion_before_churn(spark: SparkSession, folder: str) -> DataFrame:
    silver = load_silver(spark, folder)
    return Q.check_promotion_before_churn(silver.promotions_resolved, silver.customer_snapshot)


def check_invoice_math(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_invoice_math(Tables(spark, folder).invoices)


def check_required_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_required_cohorts(K.kaplan_meier_curves(load_features(spark, folder)))


def check_tolerances(spark: SparkSession, folder: str) -> DataFrame:
    raw = Tables(spark, folder).churn_records
    silver = load_silver(spark, folder)
    recon = S.reconcile_layers(raw, silver.customers)
    return Q.check_tolerances(recon, G.band_drift(features_from_silver(silver)))


def quality_checkpoint(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the integrity checkpoint on bronze, write its result as JSON and return it."""
    b, out_dir = Bronze.load(spark, folder), out_dir or shared_dir(spark, "checkpoint")
    Q.quality_checkpoint(b.churn_records, b.promotions, b.invoices).coalesce(1).write.json(out_dir)
    return spark.read.schema(Q.CHECKPOINT_SCHEMA).json(out_dir)


def digest_contract_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.digest_contract_audit(Tables(spark, folder).digests)


# --- reporting ----------------------------------------------------------------


def reporting_bundle(spark: SparkSession, folder: str):
    return publish.reporting_source(spark, folder)[0]


def conform_for_reporting(spark: SparkSession, folder: str) -> DataFrame:
    return reporting_bundle(spark, folder).customers


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return Q.column_completeness(B.required_columns(reporting_bundle(spark, folder)))


DASHBOARD_FILTER = {"region": "EU", "tier": "Pro", "start": dt.date(2024, 1, 1), "end": dt.date(2024, 3, 31)}


def filter_population(spark: SparkSession, folder: str) -> DataFrame:
    return B.population_rows(B.filter_population(reporting_bundle(spark, folder), **DASHBOARD_FILTER))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return B.kpi_summary(reporting_bundle(spark, folder))


def leadership_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return B.leadership_indicators(reporting_bundle(spark, folder))


def cohort_tenure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return B.cohort_tenure_matrix(reporting_bundle(spark, folder).customers)


def tier_survival_grid(spark: SparkSession, folder: str) -> DataFrame:
    return B.tier_survival_grid(reporting_bundle(spark, folder).customers)


def journey_flows(spark: SparkSession, folder: str) -> DataFrame:
    return B.journey_flows(reporting_bundle(spark, folder).customers)


def discount_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return B.discount_scenarios(B.leadership_indicators(reporting_bundle(spark, folder)))


def _layer_health(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.layer_health(t.monitor_metrics, t.incidents)


DIGEST_DATE = dt.date(2024, 12, 31)


def daily_digest_figures(spark: SparkSession, folder: str) -> DataFrame:
    return B.daily_digest(reporting_bundle(spark, folder), M.health_summary(_layer_health(spark, folder)), DIGEST_DATE)


def daily_digest_document(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the day's digest as a document with findings and actions, add it to the digests at ``out_dir`` and return it."""
    out_dir, written_at = out_dir or shared_dir(spark, "digests"), dt.datetime.combine(DIGEST_DATE, dt.time(6))
    document = materialize(B.digest_document(daily_digest_figures(spark, folder), "daily_digest", written_at), "digest")
    document.write.mode("append").parquet(out_dir)
    return document


def dashboard_request(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of one filtered dashboard view (see ``serve_dashboard`` for every panel)."""
    return B.dashboard_figures(B.filter_population(reporting_bundle(spark, folder), **DASHBOARD_FILTER))


def serve_dashboard(
    spark: SparkSession, folder: str, region="EU", tier="Pro", start=dt.date(2024, 1, 1), end=dt.date(2024, 3, 31), gold_root: str | None = None
) -> dict:
    """Every panel of one dashboard request, tagged with source layer and snapshot time.

    Served from the tables published under ``gold_root`` if all are there, else from the raw feeds.
    """
    bundle, snapshot = publish.reporting_source(spark, folder, gold_root)
    kept = B.filter_population(bundle, region, tier, start, end)
    return {
        "figures": B.dashboard_figures(kept).crossJoin(snapshot).withColumn("source_layer", F.lit(bundle.source_layer)),
        "cohort_tenure_matrix": B.cohort_tenure_matrix(kept.customers),
        "tier_survival_grid": B.tier_survival_grid(kept.customers),
        "journey_flows": B.journey_flows(kept.customers),
    }


def dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The panels of one dashboard request as one long table, with their source and the time of its newest data."""
    served = serve_dashboard(spark, folder, **DASHBOARD_FILTER)

    def panel(name: str, rows: DataFrame, row: str, column: str, value: str) -> DataFrame:
        labels = [F.lit(name).alias("panel"), F.col(row).cast("string").alias("row_label"), F.col(column).cast("string").alias("column_label")]
        return rows.select(*labels, F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value"))

    panels = [
        panel("cohort_matrix", served["cohort_tenure_matrix"], "cohort_month", "tenure_bucket", "share"),
        panel("survival_grid", served["tier_survival_grid"], "product_tier", "tenure_month", "survival_probability"),
        panel("flows", served["journey_flows"], "source", "target", "value"),
    ]
    return reduce(DataFrame.unionByName, panels).crossJoin(F.broadcast(served["figures"].select("source_layer", "snapshot_ts")))


# --- monitoring -----------------------------------------------------------------


def volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    silver = load_silver(spark, folder)
    b = Bronze.load(spark, folder)
    feats = features_from_silver(silver)
    return M.volume_monitor(
        {
            "bronze_churn": b.churn_records,
            "silver_customers": silver.customer_snapshot,
            "bronze_billing": b.invoices,
            "silver_billing": silver.billing_current,
            "gold_customer_ltv": G.customer_ltv(feats),
            "gold_survival_cohort_summary": K.survival_milestones(K.kaplan_meier_curves(feats)),
        }
    )


FRESHNESS_AS_OF = dt.datetime(2025, 1, 15, 12, 0)


def freshness_monitor(spark: SparkSession, folder: str) -> DataFrame:
    silver = load_silver(spark, folder)
    b = Bronze.load(spark, folder)
    return M.freshness_monitor(
        {
            "bronze_churn": b.churn_records,
            "bronze_billing": b.invoices,
            "silver_customers": silver.customer_snapshot,
            "silver_billing": silver.billing_current,
        },
        FRESHNESS_AS_OF,
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return M.schema_drift(Tables(spark, folder).schema_snapshots)


THRESHOLD_AS_OF = dt.datetime(2025, 1, 1)


def learn_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return M.learn_thresholds(Tables(spark, folder).monitor_metrics, THRESHOLD_AS_OF)


def zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return M.zscore_anomalies(Tables(spark, folder).monitor_metrics)


def layer_health(spark: SparkSession, folder: str) -> DataFrame:
    return _layer_health(spark, folder)


def health_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.health_summary(_layer_health(spark, folder))


def layer_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return M.layer_incidents(Tables(spark, folder).incidents, "gold", "OPEN", 100)


def incident_triage(spark: SparkSession, folder: str) -> DataFrame:
    return M.incident_triage(Tables(spark, folder).incidents)


ROUTING_AS_OF = dt.datetime(2025, 1, 1)


def incident_routing(spark: SparkSession, folder: str) -> DataFrame:
    return M.incident_routing(Tables(spark, folder).incidents, ROUTING_AS_OF)


def error_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return M.error_rollup(Tables(spark, folder).pipeline_errors)


# --- service levels ---------------------------------------------------------------

SLA_AS_OF = dt.datetime(2025, 1, 15, 12, 0)
SLA_HISTORY_AS_OF = dt.datetime(2025, 1, 1)


def sla_items_full(spark: SparkSession, folder: str, as_of: dt.datetime = SLA_AS_OF, gold_root: str | None = None) -> DataFrame:
    """Service-level items of every pipeline, judged by what reports are served from: tables under ``gold_root``, or the raw feeds."""
    facts = publish.reporting_facts(spark, folder, gold_root)
    audit = Q.json_contract_audit(L.latest_digests(Tables(spark, folder).digests), "payload", keys=["pipeline", "generated_at"])
    status = audit.select("pipeline", F.col("generated_at").alias("digest_at"), F.col("contract_valid").alias("digest_valid"))
    return L.sla_items_full(facts, status, as_of)


def sla_items(spark: SparkSession, folder: str) -> DataFrame:
    return sla_items_full(spark, folder).select(*L.SLA_ITEM_COLUMNS)


def published_sla_items(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the tables that reporting reads and judge the service levels of what was published, with targets and actual values."""
    root = root or shared_dir(spark, "serving")
    publish.publish_serving_tables(spark, folder, root)
    return sla_items_full(spark, folder, gold_root=root)


def sla_score(spark: SparkSession, folder: str) -> DataFrame:
    return L.sla_score(sla_items_full(spark, folder))


def sla_alerts(spark: SparkSession, folder: str) -> DataFrame:
    items = materialize(sla_items_full(spark, folder), "sla-items")
    return L.sla_alerts(items, L.sla_score(items))


def _stored_history(spark: SparkSession, folder: str) -> DataFrame:
    return L.sla_history_log(Tables(spark, folder).sla_history_lines)


def sla_history_log(spark: SparkSession, folder: str, log_dir: str | None = None, as_of: dt.datetime = SLA_AS_OF) -> DataFrame:
    """The stored history as rows; the items of the report at ``as_of`` are appended to the log at ``log_dir``."""
    items = materialize(sla_items_full(spark, folder, as_of), "sla-items")
    L.append_history(items, L.sla_score(items), log_dir or shared_dir(spark, "sla-history"), as_of.strftime("%Y-%m-%dT%H:%M:%S+00:00"))
    return _stored_history(spark, folder)


def sla_runs(spark: SparkSession, folder: str) -> DataFrame:
    return L.sla_runs(_stored_history(spark, folder))


def sla_run_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return L.sla_run_deltas(sla_runs(spark, folder), SLA_HISTORY_AS_OF)


def sla_audit_bundle(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The compliance record of each pipeline; the JSON documents are written to ``out_dir``."""
    items, runs = materialize(sla_items_full(spark, folder), "sla-items"), sla_runs(spark, folder)
    records = materialize(L.sla_audit_bundle(items, L.sla_score(items), runs, L.sla_run_deltas(runs, SLA_HISTORY_AS_OF)), "sla-records")
    records.select("record_json").write.text(out_dir or shared_dir(spark, "sla-audit"))
    return records


def sla_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return L.sla_status_counts(_stored_history(spark, folder))


def sla_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    return L.sla_trend_series(sla_runs(spark, folder))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the feed and operations tables stored in ``folder``."""
    return L.file_manifest(spark, folder, [f"{n}.parquet" for n in (*FEED_TABLES, *OPERATIONS_TABLES)])


# --- publishing, exports and generated inputs ----------------------------------


def silver_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the silver models under the session's shared folder."""
    return publish.silver_publish(spark, folder)


def daily_gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish silver, then the tested gold models."""
    return publish.daily_gold_build(spark, folder)


def gated_gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside rows that break an integrity rule, then build and publish gold from the rest."""
    return publish.gated_gold_build(spark, folder)


def serve_gold_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables that reporting reads and answer the dashboard's headline request from them."""
    return publish.serve_gold_dashboard(spark, folder)


def quality_gate_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the checkpoint result and report its verdict row (gating is ``publish.quality_gate_run``)."""
    return publish.quality_gate_run(spark, folder, fail=False)


def sla_report_run(spark: SparkSession, folder: str) -> DataFrame:
    return publish.sla_report_run(spark, folder)


def export_promotions_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Export the promotion feed as XML and read it back as text."""
    promos = Tables(spark, folder).promotions
    path = shared_dir(spark, "promotions-xml")
    exports.export_promotions_xml(promos, path)
    return exports.read_promotions_xml(spark, path, promos.columns)


EXPORT_CONFIG = {"source": "promotions", "format": "parquet", "purpose": "downstream testing"}


def export_with_run_record(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_with_run_record(Tables(spark, folder).promotions, shared_dir(spark, "export"), "promotion_feed_export", EXPORT_CONFIG)


def augment_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic promotions drawn from the customer feed's ids (seed 42, 1000 rows)."""
    return augment.augment_promotions(Tables(spark, folder).churn_records)


def bronze_load_ledger(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rows per bronze run and table; appends the ledger as CSV and run records as JSON under ``out_dir``."""
    b = Bronze.load(spark, folder)
    ledger = ingest.bronze_load_ledger(b.churn_records, b.promotions, b.invoices)
    ingest.ingest_audit_log(ledger, out_dir or shared_dir(spark, "load-ledger"), {"churn": "parquet", "promotions": "parquet", "billing": "parquet"})
    return ledger
