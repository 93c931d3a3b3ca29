"""Inputs at the edge: large tables, wide files, unknown values, text after JSON, a single month."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.functions import parsing as P
from churnlens.operators import insights as X
from churnlens.operators import monitoring as M
from churnlens.operators import reporting as B
from churnlens.operators.augment import augment_promotions
from churnlens.operators.common import dense_index
from churnlens.operators.survival import empirical_survival_steps
from churnlens.plans import jobs, publish
from churnlens.sources import exports

NOW = dt.datetime(2025, 1, 15, 12)


def test_running_order_of_many_rows_from_several_files(spark, tmp_path):
    rows = spark.range(200_000).select(
        F.concat(F.lit("C"), F.lpad(F.xxhash64("id").cast("string"), 21, "0")).alias("customer_id"),
        F.round(F.rand(3) * 40, 1).alias("customer_tenure_months"),
        (F.rand(4) < 0.3).alias("is_churned"),
        F.repeat(F.lit("x"), 30).alias("payload"),
    )
    rows.repartition(9).write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    want = stored.drop("payload").toPandas().sort_values(["customer_tenure_months", "customer_id"], ignore_index=True)
    want["step"] = 1 - want["is_churned"].cumsum() / len(want)
    got = empirical_survival_steps(stored).toPandas().set_index("customer_id")["survival_step"]
    assert (got[want["customer_id"]].to_numpy() - want["step"].to_numpy()).__abs__().max() < 1e-9
    places = dense_index(stored, ["customer_id"]).toPandas().sort_values("customer_id")
    assert places["_index"].tolist() == list(range(200_000))


def test_unknown_discounts_do_not_count_as_none(spark):
    day = dt.datetime(2024, 5, 1)
    customers = spark.createDataFrame([("K", day, None, "EU", "Pro", 400.0, False)], "customer_id string, signup_date timestamp, churn_date timestamp, region string, product_tier string, monthly_recurring_revenue double, churned boolean")
    promotions = spark.createDataFrame([("K", 50.0), ("K", None)], "customer_id string, discount_percent double")
    assert round(B.kpi_table(customers, promotions).first()["nrr"], 6) == 1.04
    assert round(B.kpi_table(customers, promotions, ["region"]).first()["nrr"], 6) == 1.04


def test_promotion_ids_past_a_million(spark):
    ids = spark.range(1_000_003).select(F.col("id").cast("string").alias("customer_id"))
    promotions = augment_promotions(ids, row_count=1_000_002, duplicate_rows=0)
    assert promotions.agg(F.count_distinct("promotion_id")).first()[0] == 1_000_002


def test_xml_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([("P1", " a b "), ("P2", None)], "promotion_id string, customer_id string")
    exports.export_promotions_xml(rows, f"{tmp_path}/x")
    assert sorted(map(tuple, exports.read_promotions_xml(spark, f"{tmp_path}/x", rows.columns).collect())) == [("P1", " a b "), ("P2", None)]


def test_one_month_of_invoices_and_huge_amounts(spark):
    rows = spark.createDataFrame([("A", dt.datetime(2024, 3, 5), 10.0), ("B", dt.datetime(2024, 3, 9), 5.0)], "customer_id string, invoice_ts timestamp, invoice_amount double")
    assert X.mrr_movements(rows).collect() == []
    assert spark.createDataFrame([(1e30,), (2.345,)], "v double").select(P.to_money("v").cast("string")).collect() == [(None,), ("2.35",)]


def test_second_report_shows_changes(spark, sf0001, tmp_path):
    publish.sla_report_run(spark, sf0001, f"{tmp_path}/r", dt.datetime(2025, 1, 15, 12))
    publish.sla_report_run(spark, sf0001, f"{tmp_path}/r", dt.datetime(2025, 1, 16, 12))
    record = spark.read.json(f"{tmp_path}/r/report=20250116*/audit_bundle").select(F.from_json("record_json", "score_delta double, last_runs array<string>").alias("r")).select("r.*").first()
    assert record["score_delta"] is not None and len(record["last_runs"]) == 10
    assert record["last_runs"][-2:] == ["2025-01-15T12:00:00+00:00", "2025-01-16T12:00:00+00:00"]


def test_incidents_are_worked_through(spark, sf0001, tmp_path):
    got = jobs.remediate_incidents(spark, sf0001, str(tmp_path))
    counts = {r["outcome"]: r["n"] for r in got.groupBy("outcome").agg(F.count("*").alias("n")).collect()}
    triage = {r["outcome"]: r["incident_count"] for r in jobs.incident_triage(spark, sf0001).collect()}
    assert all(triage[k] == counts.get(k, 0) for k in ("auto_resolved", "escalated", "recommended", "unsupported"))
    assert spark.read.parquet(f"{tmp_path}/resolved").count() == counts.get("auto_resolved", 0)


def test_alerts_from_made_up_points(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, "w.bronze.churn.row_count", start + dt.timedelta(hours=8 * i), 100.0) for i in range(12)]
    rows += [(20, "w.bronze.churn.row_count", start + dt.timedelta(hours=96), 79.0), (21, "w.gold.other.freshness_minutes", start, 421.0), (22, "w.gold.other.freshness_minutes", start + dt.timedelta(hours=1), 420.0)]
    got = M.monitor_alerts(spark.createDataFrame(rows, "seq long, monitor_key string, observed_at timestamp, value double")).collect()
    assert sorted((r["severity"], r["expected"], round(r["deviation"], 6), r["escalate_after_minutes"]) for r in got) == [("high", 100.0, 0.21, 30), ("low", 180.0, 241.0, 120)]


def test_removed_and_orphan_rows_add_up(spark, sf0001):
    removed = jobs.retention_removals(spark, sf0001)
    assert removed.count() == 6
    feed = spark.read.parquet(f"{sf0001}/churn_records.parquet").count()
    gone = removed.where("table_name = 'churn_records'").agg(F.sum("removed_rows")).first()[0]
    assert gone + jobs.apply_retention(spark, sf0001).count() == feed
    sides = {r["side"]: r["count"] for r in jobs.orphan_keys(spark, sf0001).groupBy("side").count().collect()}
    totals = jobs.key_reconciliation(spark, sf0001).first()
    assert (sides.get("billing", 0), sides.get("customers", 0)) == (totals["source_orphans"], totals["target_orphans"])


def test_dashboard_panels(spark, sf001):
    panels = jobs.dashboard_panels(spark, sf001).toPandas()
    assert not panels.duplicated(["panel", "row_label", "column_label"]).any() and set(panels["source_layer"]) == {"raw-fallback"}
    lead = panels[(panels["row_label"] == "Leads") & (panels["column_label"] == "Qualified")]["value"].tolist()
    assert lead == [jobs.dashboard_request(spark, sf001).first()["customers"]]
    assert panels["snapshot_ts"].nunique() == 1 and set(panels["panel"]) == {"cohort_matrix", "survival_grid", "flows"}
