"""Publishing jobs: silver and gold layers, the quality gate and the SLA report.

A model is published by writing it whole to a fresh versioned folder and
then pointing the model's catalog view at that folder, so readers see the old
version or the new one and never a half-written table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import churn_model as M
from churnlens.operators import features as G
from churnlens.operators import lifecycle as S
from churnlens.operators import quality as Q
from churnlens.operators import reporting as B
from churnlens.operators import sla as L
from churnlens.operators import survival as K
from churnlens.plans.layers import Bronze, Silver, features_from_silver, load_silver
from churnlens.session import materialize, shared_dir, shared_root
from churnlens.sources.ingest import path_exists
from churnlens.sources.keyed import BUCKETS, KeyedTable
from churnlens.sources.tables import Tables, table_path
from churnlens.sources.versions import commit_version, current_version, next_version


class PublishError(RuntimeError):
    """Raised when a declared test fails; the model is not published."""


class QualityGateError(RuntimeError):
    """Raised after writing the checkpoint result when a suite failed."""


class SlaBreachError(RuntimeError):
    """Raised in strict mode after writing the report when an item failed."""


def forest_store(spark: SparkSession) -> str:
    """Where the churn models of all builds are kept, so that builds of the same data share one."""
    return f"{shared_root(spark).rstrip('/')}/churnlens-forests"


def publish_model(df: DataFrame, root: str, layer: str, name: str, build_id: str) -> DataFrame:
    """Write ``df`` whole under ``root/layer/name/build=<id>`` and swap the view to it."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{layer}/{name}/build={build_id}"
    df.write.mode("errorifexists").parquet(path)
    published = spark.read.parquet(path)
    published.createOrReplaceTempView(f"{layer}_{name}")
    return published


def publish_layers(
    silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame], root: str, build_id: str | None = None
) -> DataFrame:
    """Publish cleaned models under ``silver`` and analytical models under ``gold``.

    Each model is written whole to a new build folder and its view swapped
    to it; returns one row per model with its layer and row count.
    """
    build_id = build_id or uuid.uuid4().hex[:12]
    rows = []
    for layer, models in (("silver", silver), ("gold", gold)):
        for name, df in models.items():
            out = publish_model(df, root, layer, name, build_id)
            rows.append(out.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model_name"), F.lit(layer).alias("layer"), "row_count"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def _report(models: Mapping[str, DataFrame], **labels: str) -> DataFrame:
    """One row per model with its row count, after constant columns ``labels``."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("model_name", F.lit(name)) for name, df in models.items()]
    fixed = [F.lit(value).alias(name) for name, value in labels.items()]
    return reduce(DataFrame.unionByName, counts).select("model_name", *fixed, "row_count")


def publish_silver(bronze: Bronze, root: str, build_id: str | None = None) -> tuple[Silver, dict[str, DataFrame]]:
    """Publish the conformed feeds, then the models made from them; returns both as published."""
    build_id = build_id or uuid.uuid4().hex[:12]

    def publish(models: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {name: publish_model(df, root, "silver", name, build_id) for name, df in models.items()}

    conformed = Silver.build(bronze)
    models = publish({"conform_customers": conformed.customers, "conform_billing": conformed.billing, "conform_promotions": conformed.promotions})
    silver = Silver.resolve(*models.values())
    models |= publish({"dedupe_promotions": silver.promotions_resolved})
    # Lifecycle states and features both read these, so the latest loads are picked only once.
    silver = replace(
        silver,
        promotions_resolved=models["dedupe_promotions"],
        customer_snapshot=materialize(silver.customer_snapshot, "customer-snapshot"),
        billing_for_rollup=materialize(S.billing_rollup(silver.billing_for_rollup), "billing-rollup"),
    )
    return silver, models | publish(
        {
            "discount_cohorts": S.discount_cohorts(silver.promotions_resolved, silver.customer_snapshot),
            "lifecycle_states": S.lifecycle_states(silver.customer_snapshot, silver.promotions_resolved, silver.billing_for_rollup),
            "reconcile_layers": S.reconcile_layers(bronze.churn_records, silver.customers),
        }
    )


def silver_publish(spark: SparkSession, folder: str, root: str | None = None, build_id: str | None = None) -> DataFrame:
    """Publish the conformed models as the silver layer; one report row per model."""
    _, models = publish_silver(Bronze.load(spark, folder), root or shared_dir(spark, "layers"), build_id)
    return _report(models, layer="silver")


# Declared tests of the gold models: columns that are never null, in every model that has them, ...
NEVER_NULL = (
    "customer_id", "customer_tenure_months", "discount_intensity_index", "churn_probability", "risk_bucket", "cohort_label",
    "survival_probability", "survival_12m", "scored_population", "directional_accuracy_proxy", "discount_band", "drift_status",
)
# ... those that are null only where the customer's revenue is unknown, ...
NEEDS_REVENUE = ("contributed_margin_monthly", "ltv_net_value")
# ... and unique keys.
UNIQUE = {"customer_features": "customer_id", "churn_scores": "customer_id", "customer_ltv": "customer_id", "survival_milestones": "cohort_label", "band_drift": "discount_band"}


def run_declared_tests(name: str, df: DataFrame, revenue_known: bool = False) -> None:
    """Fail when a declared column has nulls or a unique key repeats; ``revenue_known`` allows no unknown revenue."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in NEVER_NULL if c in df.columns]
    excused = F.lit(False) if revenue_known else F.col("monthly_recurring_revenue").isNull()
    aggs += [F.count_if(F.col(c).isNull() & ~excused).alias(c) for c in NEEDS_REVENUE if c in df.columns]
    if key := UNIQUE.get(name):
        aggs.append((F.count(F.col(key)) - F.countDistinct(key)).alias("repeated keys"))
    bad = {k: v for k, v in df.agg(*aggs).first().asDict().items() if v}
    if bad:
        raise PublishError(f"declared tests failed for {name}: {bad}")


def publish_gold(
    silver: Silver,
    root: str,
    as_of: dt.datetime = G.DEFAULT_AS_OF,
    built_at: dt.datetime = dt.datetime(2024, 12, 31, 6, 0),
    revenue_known: bool = False,
) -> dict[str, DataFrame]:
    """Build the gold models as the next version of ``root/gold``: all of them are published, or none.

    Each model is computed once, into the new version's folder, and tested as
    written.  Only when all have passed does the version count and do the
    views change to it.
    """
    spark = silver.customers.sparkSession
    version, stamp, models = next_version(spark, f"{root.rstrip('/')}/gold"), F.lit(built_at).cast("timestamp"), {}

    def build(name: str, df: DataFrame) -> DataFrame:
        df.withColumn("model_built_at", stamp).write.parquet(f"{version}/{name}")
        models[name] = spark.read.parquet(f"{version}/{name}")
        run_declared_tests(name, models[name], revenue_known)
        return models[name].drop("model_built_at")

    feats = build("customer_features", features_from_silver(silver, as_of))
    scores = build("churn_scores", M.churn_scores(feats, run_at=built_at, store=forest_store(spark)))
    build("customer_ltv", G.customer_ltv(feats, scores))
    curves = build("kaplan_meier_curves", K.kaplan_meier_curves(feats))
    build("survival_milestones", K.survival_milestones(curves))
    build("score_diagnostics", G.score_diagnostics(scores, feats))
    build("band_drift", G.band_drift(feats))
    commit_version(spark, version)
    for name, df in models.items():
        df.createOrReplaceTempView(f"gold_{name}")
    return models


def daily_gold_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish silver, then the tested gold models built from it; one report row per gold model."""
    root = root or shared_dir(spark, "layers")
    silver, _ = publish_silver(Bronze.load(spark, folder), root)
    return _report(publish_gold(silver, root))


def gated_gold_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Set aside bronze rows that break an integrity rule, then build and publish gold from the rest.

    The rows set aside are kept under ``root/quarantine`` with the rule each
    breaks.  If the checkpoint still fails on the others, or a declared test
    fails, nothing is published and earlier gold tables stay as they are.
    """
    root = (root or shared_dir(spark, "layers")).rstrip("/")
    bronze, run = Bronze.load(spark, folder), uuid.uuid4().hex[:12]
    names = ("churn_records", "promotions", "invoices")
    kept, set_aside = [], {}
    for name, rows in zip(names, Q.broken_rules(bronze.churn_records, bronze.promotions, bronze.invoices)):
        path = f"{root}/quarantine/{name}/run={run}"
        rows.where(F.col("broken_rule").isNotNull()).write.parquet(path)
        set_aside[name] = spark.read.parquet(path)
        kept.append(rows.where(F.col("broken_rule").isNull()).drop("broken_rule"))
    result = f"{root}/checkpoint/run={run}"
    Q.quality_checkpoint(*kept).coalesce(1).write.json(result)
    if not spark.read.schema(Q.CHECKPOINT_SCHEMA).json(result).where("suite = 'checkpoint'").first()["success"]:
        raise QualityGateError(f"quality checkpoint failed after quarantine; result written to {result}")
    silver, _ = publish_silver(Bronze(*kept), root)
    built = _report(publish_gold(silver, root, revenue_known=True), layer="gold")
    return _report(set_aside, layer="quarantine").unionByName(built).select("layer", F.col("model_name").alias("name"), "row_count")


SERVED = ("customers", "billing", "promotions")


def publish_serving_tables(spark: SparkSession, folder: str, root: str) -> None:
    """Publish the three tables that reporting reads as the next version of ``root``, all or none.

    With them goes what service levels are judged by: their rows, completeness and newest time.
    """
    silver, version = load_silver(spark, folder), next_version(spark, root)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{version}/{name}")
        return spark.read.parquet(f"{version}/{name}")

    # Features are made from the tables as written, so the latest loads are picked only once.
    billing, promotions = write("billing", silver.billing_current), write("promotions", silver.promotions_resolved)
    snapshot = materialize(silver.customer_snapshot, "customer-snapshot")
    feats = materialize(G.customer_features(snapshot, promotions, billing), "features")
    profile = snapshot.select("customer_id", "region", "signup_ts", "churn_ts")
    write("customers", G.customer_ltv(feats, M.churn_scores(feats, store=forest_store(spark))).join(profile, "customer_id"))
    _facts(*_read_served(spark, version)).write.parquet(f"{version}/facts")
    commit_version(spark, version)


def _newest(times: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, times).agg(F.max("t").alias("snapshot_ts"))


def _read_served(spark: SparkSession, version: str) -> tuple[B.ReportingBundle, DataFrame]:
    """What reports are made from in a published version, and when it was written."""
    tables = [spark.read.parquet(f"{version}/{name}") for name in SERVED]
    return B.bundle_from_gold(*tables), _newest([t.select(F.col("_metadata.file_modification_time").alias("t")) for t in tables])


def _facts(bundle: B.ReportingBundle, snapshot: DataFrame) -> DataFrame:
    return L.data_facts(Q.table_completeness(B.required_columns(bundle)), snapshot, bundle.source_layer)


def _served_version(spark: SparkSession, gold_root: str | None) -> str | None:
    """The newest published version under ``gold_root``, if it has all tables that reports read."""
    version = current_version(spark, gold_root) if gold_root else None
    return version if version and all(path_exists(spark, f"{version}/{name}/_SUCCESS") for name in SERVED) else None


def reporting_facts(spark: SparkSession, folder: str, gold_root: str | None = None) -> DataFrame:
    """One row on what reports are made from: ``rows``, ``completeness``, ``snapshot_ts`` and ``source_layer``.

    For published tables it was recorded when they were published; the raw feeds are counted.
    """
    version = _served_version(spark, gold_root)
    if version and path_exists(spark, f"{version}/facts/_SUCCESS"):
        return spark.read.parquet(f"{version}/facts")
    return _facts(*reporting_source(spark, folder, gold_root))


def reporting_source(spark: SparkSession, folder: str, gold_root: str | None = None) -> tuple[B.ReportingBundle, DataFrame]:
    """What reports are made from, and one row with the time of its data (``snapshot_ts``).

    Gold, if ``gold_root`` has a published version with all three tables; else the raw feeds in ``folder``.
    """
    if version := _served_version(spark, gold_root):
        return _read_served(spark, version)
    raw = Bronze.load(spark, folder)
    feeds = (raw.churn_records, raw.invoices, raw.promotions)
    return B.conform_for_reporting(*feeds), _newest([t.select(F.col("ingested_at_utc").alias("t")) for t in feeds])


def serve_gold_dashboard(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the serving tables, then answer the unfiltered dashboard request from them."""
    root = root or shared_dir(spark, "serving")
    publish_serving_tables(spark, folder, root)
    bundle, snapshot = reporting_source(spark, folder, root)
    answer = B.dashboard_figures(bundle).drop("margin_risk", "expansion_readiness").crossJoin(snapshot)
    figures = [c for c in answer.columns if c != "snapshot_ts"]
    return answer.select(F.lit(bundle.source_layer).alias("source_layer"), "snapshot_ts", *figures)


def quality_gate_run(
    spark: SparkSession, folder: str, out_dir: str | None = None, allow_missing: bool = False, fail: bool = True
) -> DataFrame:
    """Run the checkpoint, write its result as JSON to a new folder under ``out_dir``, and fail when any suite failed.

    With ``fail=False`` the checkpoint row is returned instead of raising, for
    callers that report the verdict rather than gate on it.
    """
    result_dir = f"{(out_dir or shared_dir(spark, 'quality')).rstrip('/')}/run={uuid.uuid4().hex[:12]}"
    present = all(path_exists(spark, table_path(folder, n)) for n in ("churn_records", "promotions", "invoices"))
    if present:
        b = Bronze.load(spark, folder)
        result = Q.quality_checkpoint(b.churn_records, b.promotions, b.invoices)
    else:
        result = Q.quality_checkpoint(None, None, None, allow_missing=allow_missing)
    result.coalesce(1).write.json(result_dir)
    written = spark.read.schema(Q.CHECKPOINT_SCHEMA).json(result_dir)
    verdict = written.where(F.col("suite") == "checkpoint")
    if fail and not verdict.first()["success"]:
        raise QualityGateError(f"quality checkpoint failed; result written to {result_dir}")
    return verdict


def sla_report_run(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    as_of: dt.datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Evaluate, score, append history, write bundle, alerts and manifest; fail on breach if strict.

    All reports under ``out_dir`` share its history; each has a folder of its own, named by its time.
    """
    from churnlens.plans import jobs as J

    as_of = as_of or J.SLA_AS_OF
    out_dir = (out_dir or shared_dir(spark, "sla")).rstrip("/")
    report = f"{out_dir}/report={as_of:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"
    items = materialize(J.sla_items_full(spark, folder, as_of), "sla-items")
    scores = L.sla_score(items)
    earlier = L.sla_history_log(Tables(spark, folder).sla_history_lines)
    L.append_history(items, scores, f"{out_dir}/history", as_of.strftime("%Y-%m-%dT%H:%M:%S+00:00"))
    # What this report log adds comes after the stored history.
    last = earlier.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("last"))
    added = L.read_history(spark, f"{out_dir}/history").crossJoin(last).withColumn("seq", F.col("last") + F.col("seq")).drop("last")
    runs = materialize(L.sla_runs(earlier.unionByName(added)), "sla-runs")
    bundle = L.sla_audit_bundle(items, scores, runs, L.sla_run_deltas(runs, as_of))
    bundle.select("pipeline", "record_json").write.json(f"{report}/audit_bundle")
    L.sla_alerts(items, scores).write.json(f"{report}/alerts")
    # Listed before the manifest is written, as it doesn't list itself.
    materialize(L.file_manifest(spark, report), "sla-manifest").write.json(f"{report}/manifest")
    if strict and scores.where(F.col("alert_count") > 0).limit(1).count() > 0:
        raise SlaBreachError(f"SLA breach; report written to {report}")
    return scores


def upsert_latest(spark: SparkSession, table_root: str, updates: DataFrame, keys: list[str], order: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``table_root``, where the latest row per key wins, and return it.

    Only the buckets that the updates' keys fall in are rewritten (see ``churnlens.sources.keyed``).
    """
    return KeyedTable(spark, table_root, keys, order, buckets).merge(updates).read().select(*updates.columns)
