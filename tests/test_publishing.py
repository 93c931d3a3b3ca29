"""Publishing whole versions, the gate before it, and reporting from what was published."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators import churn_model as CM
from churnlens.operators import features as G
from churnlens.operators import quality as Q
from churnlens.plans import jobs, publish
from churnlens.plans.layers import Bronze, features_from_silver, load_silver

FEW_TREES = CM.ForestParams(num_trees=5, max_depth=4)


@pytest.fixture
def quick_forest(monkeypatch):
    """The same build with fewer trees."""
    full = CM.churn_scores
    monkeypatch.setattr(CM, "churn_scores", lambda *args, **kwargs: full(*args, params=FEW_TREES, **kwargs))


def test_rows_that_break_a_rule(spark):
    customers = spark.createDataFrame([("A", "10", "2024-02-01"), ("A", "n/a", "2024-01-01"), (None, "5", "2024-01-01")], "customer_id string, monthly_recurring_revenue string, churn_date string")
    offers = spark.createDataFrame([("A", "2024-01-15"), ("A", "2024-01-01"), ("B", "2024-05-01"), (None, "2024-05-01"), ("A", None)], "customer_id string, promotion_start_date string")
    bills = spark.createDataFrame([("7", 7.0, 0.0, 7.0), ("?", 7.0, 0.0, 7.0), ("7", 7.0, 1.0, 7.0), ("7", 7.0, None, 7.0)], "invoice_amount string, invoice_subtotal double, discount_amount double, invoice_total double")
    found = [[r.broken_rule for r in df.collect()] for df in Q.broken_rules(customers, offers, bills)]
    assert found[0] == [None, "unreadable_revenue", None]
    assert sorted(found[1], key=str) == [None, None, None, None, "starts_after_churn"]
    assert found[2] == [None, "unreadable_amount", "total_differs", "total_differs"]


def test_gated_build_publishes_all_or_nothing(spark, sf0001, tmp_path, quick_forest, monkeypatch):
    root = f"{tmp_path}/layers"
    rows = {(r.layer, r.name): r.row_count for r in publish.gated_gold_build(spark, sf0001, root).collect()}
    assert {k for layer, k in rows if layer == "quarantine"} == {"churn_records", "promotions", "invoices"}
    assert len(rows) == 10 and rows["gold", "customer_ltv"] == rows["gold", "customer_features"] > 0
    first = publish.current_version(spark, f"{root}/gold")

    # A test that fails on the last model leaves the earlier version in place, and the next build goes on.
    monkeypatch.setattr(publish, "UNIQUE", {"band_drift": "drift_status"})
    silver = load_silver(spark, sf0001)
    with pytest.raises(publish.PublishError):
        publish.publish_gold(silver, root)
    assert publish.current_version(spark, f"{root}/gold") == first
    monkeypatch.setattr(publish, "UNIQUE", {})
    publish.publish_gold(silver, root)
    assert publish.current_version(spark, f"{root}/gold").endswith("v=00000003")


def small_feeds(spark, folder):
    """Store feeds in which each record but those without a key was loaded twice, and changed."""
    loads = [(f"run-{day}", dt.datetime(2024, 5, day), day) for day in (1, 2)]
    customers = [(c, "S", "2024-01-01", churn, "EU", "Pro", f"{10 * day}", run, at) for c, churn in (("A", None), ("B", "2024-04-01"), (None, None)) for run, at, day in loads]
    offers = [(f"P{day}", c, 1.0, "Loyalty", 5.0 * day, "2024-02-01", "sales", "crm", run, at) for c in ("A", None) for run, at, day in loads]
    bills = [("A", i, "2024-03-01", f"{day}", "USD", "paid", 1.0 * day, 0.0, 1.0 * day, at, run, at) for i in ("I1", "I2", None) for run, at, day in loads]
    load = "ingestion_run_id string, ingested_at_utc timestamp"
    tables = {
        "churn_records": (customers, f"customer_id string, subscription_id string, signup_date string, churn_date string, region string, product_tier string, monthly_recurring_revenue string, {load}"),
        "promotions": (offers, f"promotion_id string, customer_id string, tenure_months double, discount_type string, discount_percent double, promotion_start_date string, promotion_channel string, source_system string, {load}"),
        "invoices": (bills, f"customer_id string, invoice_id string, invoice_date string, invoice_amount string, currency string, payment_status string, invoice_subtotal double, discount_amount double, invoice_total double, synced_at timestamp, {load}"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def picks(df):
    """Whether ``df`` has yet to pick the latest loads, rather than reading them as stored."""
    return "Aggregate" in df._jdf.queryExecution().optimizedPlan().toString()


FIGURES = ("customer_id", "monthly_recurring_revenue", "max_discount_percent", "invoice_count", "invoice_total_amount")
EXPECTED = [("A", 20, 10.0, 2, 4.0), ("B", 20, 0.0, 0, 0.0)]


def test_latest_loads_are_picked_once_for_all_models(spark, tmp_path):
    silver, _ = publish.publish_silver(Bronze.load(spark, small_feeds(spark, tmp_path)), f"{tmp_path}/layers")
    assert not any(map(picks, (silver.customer_snapshot, silver.promotions_resolved, silver.billing_for_rollup)))
    assert sorted(map(tuple, features_from_silver(silver).select(*FIGURES).collect())) == EXPECTED


def test_served_features_are_made_from_the_written_tables(spark, tmp_path, quick_forest, monkeypatch):
    made, full = [], G.customer_features
    monkeypatch.setattr(G, "customer_features", lambda *tables: made.append(tables) or full(*tables))
    publish.publish_serving_tables(spark, small_feeds(spark, tmp_path), f"{tmp_path}/serving")
    assert not any(map(picks, made[0][:3]))
    assert sorted(map(tuple, full(*made[0]).select(*FIGURES).collect())) == EXPECTED


def test_gate_stops_the_build(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(Q, "broken_rules", lambda *feeds: tuple(f.selectExpr("*", "cast(null as string) as broken_rule") for f in feeds))
    with pytest.raises(publish.QualityGateError):
        publish.gated_gold_build(spark, sf0001, f"{tmp_path}/layers")
    assert publish.current_version(spark, f"{tmp_path}/layers/gold") is None


def test_reports_are_served_from_gold_once_it_is_there(spark, sf0001, tmp_path, quick_forest):
    root = f"{tmp_path}/serving"
    assert jobs.serve_dashboard(spark, sf0001, gold_root=root)["figures"].first().source_layer == "raw-fallback"
    row = publish.serve_gold_dashboard(spark, sf0001, root).first()
    silver = load_silver(spark, sf0001)
    people = silver.customer_snapshot.toPandas()
    revenue = people["monthly_recurring_revenue"].astype(float).fillna(0)
    assert (row.source_layer, row.customers, row.invoices) == ("gold", len(people), silver.billing_current.count())
    assert row.churn_rate == pytest.approx(people["churn_ts"].notna().mean())
    assert row.ltv_cac == pytest.approx(18 * revenue.mean() / max(350, 0.65 * revenue.mean()))
    assert jobs.serve_dashboard(spark, sf0001, gold_root=root)["figures"].first().source_layer == "gold"

    # Service levels are judged by what was recorded on publishing: none of the published tables is read.
    items = jobs.sla_items_full(spark, sf0001, gold_root=root)
    assert {path.split("/")[-2] for path in items.inputFiles() if root in path} == {"facts"}
    found = {r.layer: r for r in items.where("pipeline = 'daily_digest'").collect()} or {r.layer: r for r in items.collect()}
    assert found["Bronze"].actual.startswith(f"{row.customers + row.invoices + row.promotions} rows") and "source_layer=gold" in found["Gold"].evidence
    assert all(r.target for r in found.values())


def test_builds_of_the_same_data_share_a_forest(spark, tmp_path, monkeypatch):
    fits, fit = [], CM.fit_forest
    monkeypatch.setattr(CM, "fit_forest", lambda *args: fits.append(args) or fit(*args))
    state = F.when(F.col("id") % 3 == 0, "active_to_churn").otherwise("active")
    figures = [(F.col("id") * k % 17).cast("double").alias(c) for k, c in enumerate(CM.MODEL_FEATURES, 1)]
    features = spark.range(200).select(F.col("id").cast("string").alias("customer_id"), state.alias("state_transition"), *figures)

    def scores(df, params=FEW_TREES):
        return {r.customer_id: r.churn_probability for r in CM.churn_scores(df, params=params, store=f"{tmp_path}/forests").collect()}

    first = scores(features)
    assert scores(features.orderBy(F.desc("customer_id"))) == first and len(fits) == 1
    scores(features.where("customer_id <> '7'"))
    scores(features, CM.ForestParams(num_trees=4, max_depth=4))
    assert len(fits) == 3


def test_backtest_never_looks_ahead(spark, sf001):
    silver, dates = load_silver(spark, sf001), (dt.datetime(2024, 3, 31), dt.datetime(2024, 6, 30))
    row = CM.churn_backtest(silver.customers, silver.promotions, silver.billing, dates, params=FEW_TREES).first()
    assert 0 <= row.auc <= 1 and 0 < row.churners < row.active_customers
    # Loads after the date and its 60 days change neither the populations nor the scores.
    until = "ingested_at_utc <= timestamp'2024-06-30'"
    early = CM.churn_backtest(silver.customers.where(until), silver.promotions.where(until), silver.billing.where(until), dates, params=FEW_TREES).first()
    assert (early.train_customers, early.active_customers) == (row.train_customers, row.active_customers)
