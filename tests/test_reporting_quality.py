import datetime as dt
import json

import pytest

from churnlens.operators import monitoring as M
from churnlens.operators import quality as Q
from churnlens.operators import reporting as B


def _bundle(spark, customers, promotions, invoices=()):
    c = spark.createDataFrame(
        customers,
        "customer_id string, signup_date timestamp, churn_date timestamp, region string, product_tier string, monthly_recurring_revenue double, amount_rejected boolean, churned boolean",
    )
    p = spark.createDataFrame(promotions, "promotion_id string, customer_id string, start_date timestamp, discount_percent double")
    i = spark.createDataFrame(list(invoices), "invoice_id string, customer_id string, invoice_date timestamp, invoice_amount double, amount_rejected boolean")
    return B.ReportingBundle(c, i, p)


def test_kpi_hand_example(spark):
    d = dt.datetime(2024, 1, 1)
    bundle = _bundle(
        spark,
        [("A", d, None, "EU", "Pro", 100.0, False, False), ("B", d, d, "EU", "Pro", 200.0, False, True)],
        [("P1", "A", d, 5.0), ("P2", "B", d, 10.0)],
    )
    k = B.kpi_summary(bundle).first()
    assert k.churn_rate == 0.5
    assert round(k.nrr, 6) == 0.339333 and round(k.ltv_cac, 6) == 7.714286 and round(k.discount_efficiency, 6) == -8.808889
    empty = B.kpi_summary(_bundle(spark, [], [])).first()
    assert (empty.customer_count, empty.nrr, empty.churn_rate, empty.ltv_cac, empty.discount_efficiency) == (0, 1.0, 0.0, 0.0, 0.0)
    flows = {(r.source, r.target): r.value for r in B.journey_flows(_bundle(spark, [], []).customers).collect()}
    assert set(flows.values()) == {0}


def test_scenarios_rise_with_discount(spark):
    seg = spark.createDataFrame([("EU", "Pro", 1.05)], "region string, product_tier string, nrr double")
    rows = {(r.discount_percent, r.elasticity): r.scenario_nrr for r in B.discount_scenarios(seg, [5.0, 10.0], [0.8]).collect()}
    assert round(rows[(5.0, 0.8)], 3) == 1.092 and round(rows[(10.0, 0.8)], 3) == 1.134


def test_filter_population(spark):
    c1, c2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 5, 1)
    bundle = _bundle(
        spark,
        [("A", c1, None, "EU", "Pro", 10.0, False, False), ("B", c2, None, "EU", "Pro", 10.0, False, False)],
        [("P1", "A", c1, 5.0), ("P2", "B", c2, 5.0)],
        [("I1", "A", c1, 10.0, False), ("I2", "B", c2, 10.0, False)],
    )
    kept = B.filter_population(bundle, "EU", "Pro", dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    assert [r.entity_id for r in B.population_rows(kept).collect()] == ["A", "I1", "P1"]


def _raw(spark, mrr, churn, promo_start, subtotal, disc, total, amount):
    t = dt.datetime(2024, 1, 1)
    cust = spark.createDataFrame(
        [("C1", "S", "2023-01-01", churn, "EU", "pro", mrr, "r", t)],
        "customer_id string, subscription_id string, signup_date string, churn_date string, region string, product_tier string, monthly_recurring_revenue string, ingestion_run_id string, ingested_at_utc timestamp",
    )
    promo = spark.createDataFrame([("P1", "C1", promo_start)], "promotion_id string, customer_id string, promotion_start_date string")
    inv = spark.createDataFrame([("I1", amount, subtotal, disc, total)], "invoice_id string, invoice_amount string, invoice_subtotal double, discount_amount double, invoice_total double")
    return cust, promo, inv


def test_quality_checkpoint(spark):
    ok = Q.quality_checkpoint(*_raw(spark, "72.50", "2023-11-20", "2023-08-09", 90.0, 17.5, 72.5, "72.50"))
    assert ok.where("suite = 'checkpoint'").first().success is True
    bad = {r.suite: r for r in Q.quality_checkpoint(*_raw(spark, "-8", None, "2023-08-09", 31.0, 4.0, 27.0, "27")).collect()}
    assert bad["customers_mrr"].success is False and bad["checkpoint"].success is False
    skipped = Q.quality_checkpoint(None, None, None, allow_missing=True).first()
    assert skipped.success and skipped.skipped
    with pytest.raises(FileNotFoundError):
        Q.quality_checkpoint(None, None, None)
    _, _, inv = _raw(spark, "1", None, None, 1.0, 0.0, 1.0, "1")
    with pytest.raises(Q.SchemaDriftError):
        Q.check_invoice_math(inv.drop("invoice_total"))


def test_digest_contract(spark):
    # Made-up digest payloads for the test.
    docs = [
        ("d1", '{"headline": "x"}'),
        ("d2", '```json\n{"summary_date": "2024-01-01", "headline": "h", "insights": ["a"], "actions": [], "provenance": "p"}\n```'),
        ("d3", 'Here it is: {"headline": "x"}'),
        ("d4", '[{"headline": "x"}]'),
        ("d5", '{"summary_date": 3, "headline": null, "insights": "no", "actions": [1, "b"], "provenance": "p"}'),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), p) for i, p in docs], "digest_id string, generated_at timestamp, payload string")
    got = {r.digest_id: (r.contract_valid, r.errors) for r in Q.digest_contract_audit(df).collect()}
    assert got["d1"] == (False, ["missing:summary_date", "missing:insights", "missing:actions", "missing:provenance"])
    assert got["d2"] == (True, [])
    assert got["d3"] == (False, ["invalid_json"])
    assert got["d4"][1] == ["missing:summary_date", "missing:headline", "missing:insights", "missing:actions", "missing:provenance"]
    assert got["d5"][1] == ["type:summary_date:str", "type:headline:str", "type:insights:list", "type:actions:item:str"]


def test_zscore_and_health(spark):
    values = [4.0, 6.0, 5.0, 3.0, 5.0, 31.0]
    metrics = spark.createDataFrame(
        [(i, "ws1.gold.t.m", dt.datetime(2024, 1, 1, i), v, "ok") for i, v in enumerate(values)],
        "seq bigint, monitor_key string, observed_at timestamp, value double, status string",
    )
    assert [r.position for r in M.zscore_anomalies(metrics, 2.0).collect()] == [5]
    health = spark.createDataFrame(
        [("a", 0, 0, "healthy"), ("b", 0, 0, "degraded"), ("c", 1, 1, "critical")], "layer_id string, open_incidents bigint, critical_incidents bigint, status string"
    )
    s = M.health_summary(health).first()
    assert (s.healthy_layers, s.degraded_layers, s.critical_incidents) == (1, 2, 1)
    empty = M.health_summary(health.where("false")).first()
    assert (empty.healthy_layers, empty.degraded_layers, empty.critical_incidents) == (0, 0, 0)
