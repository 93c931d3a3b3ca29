import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from churnlens.operators import features as G
from churnlens.operators import survival as K


def _features(spark, rows):
    """Minimal feature rows: (customer_id, tenure, churned, max_discount)."""
    return spark.createDataFrame(rows, "customer_id string, customer_tenure_months double, is_churned boolean, max_discount_percent double")


def test_kaplan_meier_hand_example(spark):
    df = _features(spark, [("a", 1.0, True, 30.0), ("b", 2.0, False, 30.0), ("c", 2.0, True, 30.0), ("d", 4.0, True, 30.0)])
    curve = {r.timeline_month: r.survival_probability for r in K.kaplan_meier_curves(df).collect()}
    assert curve == {0.0: 1.0, 1.0: 0.75, 2.0: 0.5, 4.0: 0.0}
    m = K.survival_milestones(K.kaplan_meier_curves(df)).first()
    assert (m.sample_size, m.event_count, m.survival_3m, m.survival_6m, m.survival_12m) == (4, 3, 0.5, 0.0, 0.0)


def test_kaplan_meier_cohorts_and_edges(spark):
    df = _features(spark, [
        ("a", None, True, 0.0), ("b", -3.0, False, 4.99), ("c", 5.0, True, 5.0), ("d", 7.0, False, 20.0), ("e", 7.0, True, 20.01),
    ])
    rows = K.kaplan_meier_curves(df).collect()
    labels = {(r.cohort_label, r.timeline_month): r.survival_probability for r in rows}
    # Null and negative durations count as 0; an event at 0 lowers the origin.
    assert labels[("low_discount_lt5", 0.0)] == 0.5
    assert set(k[0] for k in labels) == {"low_discount_lt5", "high_discount_gt20"}
    assert K.kaplan_meier_curves(_features(spark, [("x", 3.0, True, 10.0)])).count() == 0


def test_kaplan_meier_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"c{i}", float(rnd.randint(0, 30)) / 2, rnd.random() < 0.4, 30.0) for i in range(300)]
    got = {r.timeline_month: r.survival_probability for r in K.kaplan_meier_curves(_features(spark, rows)).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "t", "e", "d"])
    s, expected = 1.0, {}
    for t in sorted(set(pdf.t) | {0.0}):
        n = (pdf.t >= t).sum()
        d = ((pdf.t == t) & pdf.e).sum()
        s *= 1 - d / n
        expected[t] = s
    assert got.keys() == expected.keys()
    assert all(abs(got[t] - expected[t]) < 1e-12 for t in got)
    values = [got[t] for t in sorted(got)]
    assert all(a >= b for a, b in zip(values, values[1:]))


def test_empirical_steps_match_brute_force(spark):
    import random

    rnd = random.Random(3)
    # Many customers share duration 0: a heavily repeated sort key.
    rows = [(f"c{i:04d}", 0.0 if i % 3 == 0 else float(rnd.randint(0, 40)), rnd.random() < 0.5, 0.0) for i in range(500)]
    df = _features(spark, rows).repartition(5)
    got = {r.customer_id: r.survival_step for r in K.empirical_survival_steps(df, partitions=7).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    events, expected = 0, {}
    for cid, _, e, _ in ordered:
        events += int(e)
        expected[cid] = 1 - events / len(rows)
    assert got == expected


def test_features_and_ltv_hand_example(spark):
    snap = spark.createDataFrame(
        [("C1", "pro", dt.datetime(2023, 1, 15), dt.datetime(2024, 1, 15), True, 1000.0)],
        "customer_id string, product_tier string, signup_ts timestamp, churn_ts timestamp, is_churned boolean, mrr double",
    ).selectExpr("*", "cast(mrr as decimal(18,2)) monthly_recurring_revenue").drop("mrr")
    promos = spark.createDataFrame(
        [("C1", dt.datetime(2023, 3, 1), 10.0), ("C1", dt.datetime(2023, 6, 1), 20.0)], "customer_id string, promotion_start_ts timestamp, dp double"
    ).selectExpr("customer_id", "promotion_start_ts", "cast(dp as decimal(5,2)) discount_percent")
    bills = spark.createDataFrame([], "customer_id string, invoice_amount decimal(18,2)")
    f = G.customer_features(snap, promos, bills).first()
    assert abs(f.discount_intensity_index - 0.3) < 1e-12
    assert abs(f.contributed_margin_monthly - 476.0) < 1e-9
    assert f.customer_tenure_months == 12.0 and f.invoice_count == 0 and f.invoice_total_amount == 0.0
    assert f.state_transition == "discounted_to_churn"
    ltv = G.customer_ltv(G.customer_features(snap, promos, bills)).first()
    assert (round(ltv.gross_revenue_ltv, 6), round(ltv.discounted_revenue_ltv, 6)) == (12000.0, 8400.0)
    assert (round(ltv.contributed_margin_ltv, 6), round(ltv.ltv_net_value, 6)) == (5712.0, 4512.0)


def test_risk_buckets_and_band_drift(spark):
    scores = spark.createDataFrame([("a", 0.33), ("b", 0.66), ("c", 0.661)], "customer_id string, churn_probability double")
    assert [r.risk_bucket for r in G.risk_buckets(scores).orderBy("customer_id").collect()] == ["low", "medium", "high"]
    feats = spark.createDataFrame([(5.0,), (20.0,), (25.0,), (1.0,)], "max_discount_percent double")
    drift = {r.discount_band: r for r in G.band_drift(feats).collect()}
    assert drift["other"].current_share == 0.5 and drift["other"].drift_status == "within_baseline"
    empty = G.band_drift(feats.where(F.lit(False))).collect()
    assert len(empty) == 3 and all(r.current_share == 0.0 for r in empty)


def test_churn_scores_edge_inputs(spark):
    from churnlens.operators import churn_model as CM

    cols = "customer_id string, state_transition string, customer_tenure_months double, monthly_recurring_revenue double, discount_intensity_index double, contributed_margin_monthly double, invoice_count bigint, avg_invoice_amount double, max_discount_percent double"
    empty = spark.createDataFrame([], cols)
    assert CM.churn_scores(empty).count() == 0
    one_class = spark.createDataFrame([(f"c{i}", "active_to_churn", float(i), 1.0, 0.1, 1.0, 1, 1.0, 10.0) for i in range(5)], cols)
    scores = {r.churn_probability for r in CM.churn_scores(one_class).collect()}
    assert scores == {1.0}


def test_required_cohorts_and_tolerances(spark):
    from churnlens.operators import quality as Q

    curves = spark.createDataFrame([("high_discount_gt20", 0.0, 1.0)], "cohort_label string, timeline_month double, survival_probability double")
    assert [r.missing_cohort for r in Q.check_required_cohorts(curves).collect()] == ["low_discount_lt5"]
    recon = spark.createDataFrame([("customers", 0.01, 0.03)], "entity_name string, count_delta_ratio double, mrr_delta_ratio double")
    drift = spark.createDataFrame([("other", 0.25, "out_of_baseline"), ("x", 0.1, "within_baseline")], "discount_band string, drift_abs double, drift_status string")
    got = sorted(map(tuple, Q.check_tolerances(recon, drift).collect()))
    assert got == [("drift", "other", 0.25), ("reconciliation", "customers", 0.03)]
