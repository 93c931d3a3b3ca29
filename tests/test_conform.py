import datetime as dt

from churnlens.operators import conform as C
from churnlens.operators import lifecycle as S

T0 = dt.datetime(2024, 1, 1, 6)
T1 = dt.datetime(2024, 2, 1, 6)

CUSTOMER_COLS = (
    "customer_id string, subscription_id string, signup_date string, churn_date string, region string, "
    "product_tier string, monthly_recurring_revenue string, ingestion_run_id string, ingested_at_utc timestamp"
)


def _customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_COLS)


def test_conform_customers_rules(spark):
    raw = _customers(spark, [
        (" CUST-1 ", "S1", "2023-01-15", "", " eu ", " PRO ", "1.5K", "r1", T0),
        ("CUST-2", None, "2023-02-30", None, None, None, "-5.00", "r1", T0),
    ])
    rows = {r.customer_id: r for r in C.conform_customers(raw).collect()}
    a, b = rows["CUST-1"], rows["CUST-2"]
    assert (a.region, a.product_tier, float(a.monthly_recurring_revenue)) == ("EU", "pro", 1500.0)
    assert a.is_churned is True and a.churn_ts is None  # empty churn text counts as churned
    assert b.signup_ts is None and b.monthly_recurring_revenue is None and b.is_churned is False


def test_latest_snapshot_laws(spark):
    raw = _customers(spark, [
        ("CUST-1", "S1", "2023-01-15", None, "EU", "pro", "100", "r1", T0),
        ("CUST-1", "S1", "2023-01-15", "2023-06-01", "EU", "pro", "100", "r2", T1),
        ("CUST-1", "S1", "2023-01-15", None, "EU", "pro", "999", "r0", T1),  # tie on time: greatest run id wins
        ("cust-1", "S9", "2023-01-15", None, "EU", "pro", "5", "r1", T0),  # case makes another customer
        (None, "S3", "2023-01-15", None, "EU", "pro", "5", "r1", T0),
    ])
    conformed = C.conform_customers(raw)
    snap = C.latest_customer_snapshot(conformed)
    got = {r.customer_id: r.ingestion_run_id for r in snap.collect()}
    assert got == {"CUST-1": "r2", "cust-1": "r1"}
    again = C.latest_customer_snapshot(snap)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snap.collect()))


def test_billing_upsert_order_independent(spark):
    cols = (
        "customer_id string, invoice_id string, invoice_date string, invoice_amount string, currency string, payment_status string, "
        "invoice_subtotal double, discount_amount double, invoice_total double, synced_at timestamp, ingestion_run_id string, ingested_at_utc timestamp"
    )
    rows = [
        ("C1", "INV-1", "2024-01-01", "10", "usd", "pending", 10.0, 0.0, 10.0, T0, "r1", T0),
        ("C1", "INV-1", "2024-01-01", "10", "usd", "paid", 10.0, 0.0, 10.0, T1, "r2", T1),
        ("C1", "INV-1", "2024-01-01", "10", "usd", "paid", 10.0, 0.0, 10.0, T1, "r2", T1),
    ]
    a = C.billing_upsert(C.conform_billing(spark.createDataFrame(rows, cols))).collect()
    b = C.billing_upsert(C.conform_billing(spark.createDataFrame(rows[::-1], cols).repartition(3))).collect()
    assert [r.payment_status for r in a] == ["paid"] == [r.payment_status for r in b]
    assert a[0].currency == "USD"


def test_dedupe_promotions(spark):
    cols = (
        "promotion_id string, customer_id string, tenure_months double, discount_type string, discount_percent double, "
        "promotion_start_date string, promotion_channel string, source_system string, ingestion_run_id string, ingested_at_utc timestamp"
    )
    rows = [
        ("PR-1", "C1", 1.0, "Seasonal", 15.0, "2024-01-05", "Email ", "x", "r1", T0),
        ("PR-2", "C1", 1.0, "Seasonal", 20.0, "05/01/2024", "web", "x", "r1", T0),  # same identity, greater id wins
        ("PR-3", "C1", 1.0, "SEASONAL", 20.0, "2024-01-05", "web", "x", "r1", T0),
        ("PR-4", "C1", 1.0, "Loyalty", float("nan"), "TBD", "web", "x", "r1", T0),
        ("PR-5", "C1", 1.0, "Loyalty", 5.0, "", "web", "x", "r2", T1),  # undated of the same type collapse
    ]
    conformed = C.conform_promotions(spark.createDataFrame(rows, cols))
    heavy = {r.promotion_id: r.is_heavy_promotion for r in conformed.collect()}
    assert heavy == {"PR-1": False, "PR-2": True, "PR-3": True, "PR-4": False, "PR-5": False}
    resolved = C.dedupe_promotions(conformed)
    assert sorted(r.promotion_id for r in resolved.collect()) == ["PR-2", "PR-3", "PR-5"]
    again = C.dedupe_promotions(resolved.drop("promotion_surrogate_key").withColumn("is_heavy_promotion", resolved.discount_percent > 15))
    assert sorted(r.promotion_surrogate_key for r in again.collect()) == sorted(r.promotion_surrogate_key for r in resolved.collect())
    import hashlib

    r2 = [r for r in resolved.collect() if r.promotion_id == "PR-2"][0]
    assert r2.promotion_identity_key == hashlib.md5(b"C1||Seasonal||2024-01-05 00:00:00").hexdigest()


def test_lifecycle_states(spark):
    snap = spark.createDataFrame(
        [
            ("C1", dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), 10.0, True),
            ("C2", dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), 10.0, True),
            ("C3", dt.datetime(2023, 1, 1), None, 10.0, False),
            ("C4", dt.datetime(2023, 1, 1), None, 10.0, False),
        ],
        "customer_id string, signup_ts timestamp, churn_ts timestamp, mrr double, is_churned boolean",
    ).selectExpr("customer_id", "signup_ts", "churn_ts", "cast(mrr as decimal(18,2)) monthly_recurring_revenue", "is_churned")
    promos = spark.createDataFrame(
        [("C1", dt.datetime(2023, 6, 1), 10.0), ("C2", dt.datetime(2023, 6, 1), 30.0), ("C2", dt.datetime(2024, 6, 1), 5.0), ("C3", dt.datetime(2023, 6, 1), 5.0)],
        "customer_id string, promotion_start_ts timestamp, dp double",
    ).selectExpr("customer_id", "promotion_start_ts", "cast(dp as decimal(5,2)) discount_percent")
    bills = spark.createDataFrame([("C1", 5.0)], "customer_id string, a double").selectExpr("customer_id", "cast(a as decimal(18,2)) invoice_amount")
    got = {r.customer_id: r for r in S.lifecycle_states(snap, promos, bills).collect()}
    assert got["C1"].state_transition == "discounted_to_churn"
    assert got["C2"].state_transition == "active_to_churn"  # a post-churn promotion hides the earlier one
    assert float(got["C2"].latest_discount_percent) == 30.0  # the maximum, not the latest
    assert got["C3"].state_transition == "active_with_discount"
    assert got["C4"].state_transition == "active_without_discount" and got["C4"].invoice_count is None


def test_narrowed_billing_upsert_matches_full_pick(spark, data_root):
    import os

    from churnlens.sources.tables import Tables

    # The odd tables repeat invoices with ties on the version order.
    for folder in (os.path.join(data_root, "odd"), os.path.join(data_root, "sf0.01")):
        billing = C.conform_billing(Tables(spark, folder).invoices)
        full = C.billing_upsert(billing)
        for cols in (["customer_id", "invoice_ts"], ["customer_id", "invoice_amount"], ["payment_status"]):
            narrow = C.billing_upsert_columns(billing, cols)
            assert narrow.columns == [c for c in billing.columns if c == "invoice_id" or c in cols]
            expected = full.select(*narrow.columns)
            assert narrow.exceptAll(expected).count() == 0 and expected.exceptAll(narrow).count() == 0
