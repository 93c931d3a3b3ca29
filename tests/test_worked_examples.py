"""Small inputs whose results are worked out by hand."""

import datetime as dt
import hashlib
import json
from decimal import Decimal

import pytest

from churnlens.operators import churn_model as CM
from churnlens.operators import features as G
from churnlens.operators import insights as X
from churnlens.operators import lifecycle as S
from churnlens.operators import monitoring as M
from churnlens.operators import quality as Q
from churnlens.operators import reporting as B
from churnlens.plans import jobs, publish
from churnlens.plans.layers import load_features
from churnlens.sources import exports

NOW = dt.datetime(2025, 1, 15, 12)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_layers_reconcile_with_their_gaps(spark):
    raw = spark.createDataFrame([("1.5k",), ("abc",), (None,), ("10",)], "monthly_recurring_revenue string")
    clean = spark.createDataFrame([(Decimal("1500.00"),)], "monthly_recurring_revenue decimal(18,2)")
    row = S.reconcile_layers(raw, clean).first()
    assert (row.raw_count, row.silver_count, row.count_delta_ratio) == (4, 1, 0.75)
    assert (row.raw_mrr, row.silver_mrr) == (1510.0, Decimal("1500.00")) and row.mrr_delta_ratio == pytest.approx(10 / 1510)
    empty = S.reconcile_layers(raw.limit(0), clean.limit(0)).first()
    assert (empty.raw_count, empty.count_delta_ratio, empty.raw_mrr, empty.mrr_delta_ratio) == (0, 0.0, None, 0.0)


def test_scores_are_diagnosed_and_covered(spark):
    scores = spark.createDataFrame([("A", 0.9, "high"), ("B", 0.2, "low"), ("X", 0.5, "medium")], "customer_id string, churn_probability double, risk_bucket string")
    people = spark.createDataFrame([("A", True), ("B", False), ("C", False)], "customer_id string, is_churned boolean")
    assert tuple(G.score_diagnostics(scores, people).first()) == pytest.approx((3, 1.6 / 3, 1 / 3, 2.2 / 3))
    assert tuple(G.score_diagnostics(scores.limit(0), people).first()) == (0, None, None, None)
    assert tuple(Q.check_score_coverage(people, scores).first()) == (3, 2, 1, pytest.approx(2 / 3), False)
    assert Q.check_score_coverage(people, scores, minimum=2 / 3).first().passed
    assert tuple(Q.check_score_coverage(people.limit(0), scores).first()) == (0, 0, 0, 1.0, True)


def test_nulls_and_ranges(spark):
    df = spark.createDataFrame([("a", -1.0), ("b", 0.0), (None, 5.0), ("d", 5.5), ("d", 5.5), ("e", None)], "id string, v double")
    assert _rows(Q.check_not_null({"m": (df, ["id", "v"]), "none": (df.limit(0), ["v"])})) == [("m", "id", 6, 1, False), ("m", "v", 6, 1, False), ("none", "v", 0, 0, True)]
    assert _rows(Q.check_range(df, "r", "id", "v", 0, 5)) == [("r", "a", -1.0), ("r", "d", 5.5), ("r", "d", 5.5)]


def test_volumes_against_inclusive_bounds(spark):
    tables = {"five": spark.range(5), "six": spark.range(6), "none": spark.range(0)}
    got = M.volume_monitor(tables, [("five", 5, 5), ("six", 1, 5), ("none", 0, 1), ("absent", 1, 2)])
    assert {r.monitored_table: (r.row_count, r.status) for r in got.collect()} == {"five": (5, "ok"), "six": (6, "alert"), "none": (0, "ok"), "absent": (0, "alert")}


def test_channels_ranked_by_margin_per_cost(spark):
    day = dt.datetime(2024, 1, 2)
    offers = [("A", day, "P2", "email"), ("A", day, "P1", "web"), ("B", None, "P3", "web"), ("D", day, "P4", "web"), (None, day, "P5", "web")]
    offers = spark.createDataFrame(offers, "customer_id string, promotion_start_ts timestamp, promotion_id string, promotion_channel string")
    values = spark.createDataFrame([("A", 100.0, 50.0), ("B", 30.0, 10.0), ("C", 5.0, 0.0), ("D", 20.0, 10.0)], "customer_id string, contributed_margin_ltv double, acquisition_cost double")
    got = {r.channel: (r.customers, r.ltv_cac, r.channel_rank) for r in X.channel_ltv_cac(values, offers).collect()}
    assert got == {"unknown": (1, 3.0, 1), "web": (2, 2.0, 2), "none": (1, None, 3)}


def test_outcomes_by_discount_tier(spark):
    rows = [(15.0, dt.datetime(2024, 1, 3), True, 5.0, 10.0), (20.0, dt.datetime(2024, 1, 9), False, 7.0, None), (0.0, None, True, 6.0, 4.0)]
    people = spark.createDataFrame(rows, "max_discount_percent double, signup_ts timestamp, is_churned boolean, customer_tenure_months double, contributed_margin_monthly double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in X.discount_tier_outcomes(people).collect()}
    seasonal, none = (2, 0.5, 10.0, 0.5, pytest.approx(1.0)), (1, 1.0, 4.0, 0.0, None)
    assert got == {
        ("seasonal_discount", "2024-01", False): seasonal, ("seasonal_discount", None, True): seasonal,
        ("no_discount", None, False): none, ("no_discount", None, True): none,
        (None, None, True): (3, pytest.approx(2 / 3), 7.0, pytest.approx(1 / 3), pytest.approx(5 / (650 / 3 * 2) ** 0.5)),
    }


def test_most_margin_at_risk_first(spark):
    rows = [("C", False, 0.5, 10.0), ("B", False, 0.5, 10.0), ("A", False, 0.1, 20.0), ("D", True, 0.9, 90.0), ("E", False, None, 90.0), ("F", False, 0.9, None)]
    values = spark.createDataFrame(rows, "customer_id string, is_churned boolean, churn_probability double, contributed_margin_monthly double")
    assert [(r.risk_rank, r.customer_id, r.risk_value) for r in X.at_risk_customers(values, 2).orderBy("risk_rank").collect()] == [(1, "B", 5.0), (2, "C", 5.0)]
    assert X.at_risk_customers(values).count() == 3


def test_daily_digest(spark):
    people = spark.createDataFrame([("A", True), ("B", False), ("C", False), ("D", False)], "customer_id string, churned boolean")
    bills = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", "B"), ("4", None)], "invoice_id string, customer_id string")
    health = spark.createDataFrame([(2, 1, 3)], "healthy_layers long, degraded_layers long, critical_incidents long")
    row = B.daily_digest(B.ReportingBundle(people, bills, bills), health, dt.date(2024, 12, 31)).first()
    assert tuple(row)[:-1] == (dt.date(2024, 12, 31), 0.25, 4, 2, 2, 1, 3) and "25.0%" in row.headline


def test_model_is_judged_on_customers_it_never_saw(spark, sf0001):
    scored = spark.createDataFrame([(1.0, 0.8), (1.0, 0.5), (0.0, 0.5), (0.0, 0.2)], "label double, churn_probability double")
    assert CM.area_under_roc(scored, 2, 4) == pytest.approx(3.5 / 4)  # one of four pairs is tied
    assert CM.area_under_roc(scored, 0, 4) is None
    features = load_features(spark, sf0001)
    held = [hashlib.md5(r.customer_id.encode()).hexdigest()[0] in "0123" for r in features.select("customer_id").collect()]
    row = CM.holdout_evaluation(features, CM.ForestParams(num_trees=5, max_depth=4)).first()
    assert (row.holdout_size, row.train_size) == (sum(held), len(held) - sum(held))
    assert 0 <= row.auc <= 1 and 0 <= row.brier <= 1


def test_export_keeps_rows_and_says_what_it_wrote(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a long, b string")
    row = exports.export_with_run_record(df, f"{tmp_path}/out", "maker", {"b": "2", "a": "1"}).first()
    assert (row.generator, json.loads(row.config), row.row_count) == ("maker", {"a": "1", "b": "2"}, 3)
    assert _rows(spark.read.parquet(row.output_path)) == _rows(df)


def test_gold_is_served_only_when_complete(spark, tmp_path):
    gold, raw = f"{tmp_path}/gold", f"{tmp_path}/raw"
    for n, name in enumerate(exports.SERVING_TABLES, 1):
        spark.range(n).write.parquet(f"{raw}/{name}.parquet")
        assert {r.source_layer for r in exports.load_serving_tables(spark, gold, raw).collect()} == {"raw-fallback"}
        spark.range(10 * n).write.option("header", "true").csv(f"{gold}/{name}.csv")
    got = exports.load_serving_tables(spark, gold, raw).collect()
    assert {(r.table_name, r.source_layer, r.row_count) for r in got} == {("customers", "gold", 10), ("billing", "gold", 20), ("promotions", "gold", 30)}


def test_gate_writes_its_verdict_before_it_stops(spark, sf0001, tmp_path):
    row = publish.quality_gate_run(spark, sf0001, f"{tmp_path}/a", fail=False).first()
    assert not row.success and row.failed_expectations > 0
    with pytest.raises(publish.QualityGateError):
        publish.quality_gate_run(spark, sf0001, f"{tmp_path}/b")
    written = spark.read.schema(Q.CHECKPOINT_SCHEMA).json(f"{tmp_path}/b/run=*").where("suite = 'checkpoint'").first()
    assert tuple(written) == tuple(row)
    assert publish.quality_gate_run(spark, f"{tmp_path}/nowhere", f"{tmp_path}/c", allow_missing=True).first().skipped


def test_silver_report_counts_what_was_published(spark, sf0001):
    counts = {r.model_name: r.row_count for r in jobs.silver_publish(spark, sf0001).collect()}
    feeds = {name: spark.read.parquet(f"{sf0001}/{name}.parquet").count() for name in ("churn_records", "invoices", "promotions")}
    assert (counts["conform_customers"], counts["conform_billing"], counts["conform_promotions"]) == tuple(feeds.values())
    assert counts["dedupe_promotions"] <= feeds["promotions"] and counts["reconcile_layers"] == 1


def test_retention_counts_from_the_time_of_day(spark):
    rows = [("A", NOW - dt.timedelta(days=366, hours=1)), ("B", NOW - dt.timedelta(days=366)), ("C", NOW)]  # 2024 was a leap year
    table = spark.createDataFrame(rows, "customer_id string, ingested_at_utc timestamp")
    erased = spark.createDataFrame([("C",)], "_erased_id string")
    assert [r.customer_id for r in X.apply_retention(table, erased, NOW).collect()] == ["B"]
    assert _rows(X.retention_removals(table, erased, NOW)) == [("erased", 1), ("expired", 1)]
