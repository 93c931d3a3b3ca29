"""Versions of customers, ids across feeds and masked copies."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.operators import identity as I
from churnlens.operators.conform import latest_customer_snapshot
from churnlens.plans import jobs
from churnlens.plans.layers import load_silver
from churnlens.sources.tables import Tables


def _day(n):
    return dt.datetime(2024, 1, n)


def test_versions_begin_where_a_value_changes(spark):
    schema = "customer_id string, region string, product_tier string, monthly_recurring_revenue decimal(18,2), churn_ts timestamp, is_churned boolean, ingestion_run_id string, ingested_at_utc timestamp"
    rows = [
        ("A", "EU", "pro", None, None, False, "r1", _day(1)),
        ("A", "EU", "pro", None, None, False, "r2", _day(2)),  # no change, with a null among the values
        ("A", "NA", "pro", None, None, False, "r3", _day(3)),
        ("A", "EU", "pro", None, None, False, "r4", _day(4)),  # the old values return
        ("A", None, "pro", None, None, False, "r4", _day(4)),  # same load: null is lowest
        ("B", None, None, None, None, None, "r1", _day(2)),
        (None, "EU", "pro", None, None, False, "r1", _day(1)),
    ]
    loads = spark.createDataFrame(rows, schema)
    history = I.customer_history(loads.unionByName(loads))
    got = [(r.customer_id, r.version, r.region, r.valid_from, r.valid_to) for r in history.orderBy("customer_id", "version").collect()]
    assert got == [
        ("A", 1, "EU", _day(1), _day(3)),
        ("A", 2, "NA", _day(3), _day(4)),
        ("A", 3, "EU", _day(4), None),
        ("B", 1, None, _day(2), None),
    ]
    then = {r.customer_id: r.region for r in I.customers_as_of(history, _day(3)).collect()}
    assert then == {"A": "NA", "B": None}


def test_last_versions_are_the_current_customers(spark, sf0001):
    customers = load_silver(spark, sf0001).customers
    last = I.customer_history(customers).where("valid_to is null").select("customer_id", "product_tier", "is_churned")
    current = latest_customer_snapshot(customers).select(*last.columns)
    assert sorted(map(str, last.collect())) == sorted(map(str, current.collect()))


def test_ids_are_resolved(spark):
    known = spark.createDataFrame([("C-1",), ("C-2",), ("c-2",), ("C-3",), ("C-3",), (None,)], "customer_id string")
    feed = spark.createDataFrame([("C-1",), (" C-1 ",), ("c-1",), ("C-2",), ("c-2",), ("C-3",), ("c-3 ",), ("X",), ("",), (None,), (None,)], "customer_id string")
    resolved = I.resolve_customer_ids(feed, known)
    got = {r.raw_customer_id: (r.customer_id, r.match, r.row_count) for r in resolved.collect()}
    assert got == {
        "C-1": ("C-1", "exact", 1), " C-1 ": ("C-1", "exact", 1), "c-1": ("C-1", "case", 1),
        "C-2": ("C-2", "exact", 1), "c-2": ("c-2", "exact", 1), "C-3": ("C-3", "exact", 1), "c-3 ": ("C-3", "case", 1),
        "X": (None, "none", 1), "": (None, "none", 1), None: (None, "missing", 2),
    }
    both = spark.createDataFrame([("AB",), ("aB",)], "customer_id string")
    assert I.resolve_customer_ids(spark.createDataFrame([("ab",)], "customer_id string"), both).first().match == "ambiguous"
    rows = I.rekey(feed, resolved)
    assert rows.count() == 11 and rows.where("raw_customer_id is null").count() == 2
    assert {r.customer_id for r in rows.where("trim(raw_customer_id) = 'C-1'").collect()} == {"C-1"}


def test_pseudonym_is_the_standard_keyed_hash(spark):
    import hashlib
    import hmac

    got = spark.range(1).select(I.pseudonym(F.lit("Ä-1"), "sésame", "customer_id").alias("p")).first().p
    assert got == "masked-" + hmac.new("sésame".encode(), "customer_id:Ä-1".encode(), hashlib.sha256).hexdigest()


def test_masked_copy_joins_like_the_original(spark, sf0001, tmp_path):
    feed = spark.createDataFrame([(" C-1 ", "S"), ("C-1", None), ("c-1", "C-1"), ("  ", ""), (None, "S")], "customer_id string, subscription_id string")
    a, b, c, blank, null = I.mask_feed(feed, "made up for this test").collect()
    assert a.customer_id == f" {b.customer_id} " and c.customer_id != b.customer_id != c.subscription_id
    assert (blank.customer_id, blank.subscription_id, null.customer_id, b.subscription_id) == ("  ", "", None, None)

    def joined(t):
        keys = [df.groupBy(F.trim("customer_id").alias("k")).count() for df in (t.churn_records, t.promotions, t.invoices)]
        return sorted(map(tuple, keys[0].join(keys[1].toDF("k", "p"), "k").join(keys[2].toDF("k", "i"), "k").drop("k").collect()))

    jobs.masked_dev_copy(spark, sf0001, f"{tmp_path}/copy", "made up for this test")
    assert joined(Tables(spark, f"{tmp_path}/copy")) == joined(Tables(spark, sf0001))
