import datetime as dt
import tempfile

from pyspark.sql import functions as F

from churnlens.operators import conform as C
from churnlens.plans.publish import upsert_latest
from churnlens.sources.keyed import KeyedTable

COLS = (
    "customer_id string, invoice_id string, invoice_date string, invoice_amount string, currency string, payment_status string, "
    "invoice_subtotal double, discount_amount double, invoice_total double, synced_at timestamp, ingestion_run_id string, ingested_at_utc timestamp"
)


def _rows(spark, rows):
    return C.conform_billing(spark.createDataFrame(rows, COLS)).where("invoice_id is not null")


def _t(h):
    return dt.datetime(2024, 1, 1, h)


def test_billing_merge_laws(spark):
    a = ("C1", "INV-1", "2024-01-01", "10", "USD", "pending", 10.0, 0.0, 10.0, _t(1), "r1", _t(6))
    b = ("C1", "INV-1", "2024-01-01", "10", "USD", "paid", 10.0, 0.0, 10.0, _t(3), "r2", _t(7))
    c = ("C2", "INV-2", "2024-01-02", "5", "USD", "paid", 5.0, 0.0, 5.0, _t(2), "r1", _t(6))
    keys, order = ["invoice_id"], ["synced_at", "ingested_at_utc"]

    one = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    upsert_latest(spark, one, _rows(spark, [a, b, c]), keys, order)
    whole = sorted(map(tuple, upsert_latest(spark, one, _rows(spark, [a, c]), keys, order).collect()))  # older rows again

    many = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    upsert_latest(spark, many, _rows(spark, [b]), keys, order)
    upsert_latest(spark, many, _rows(spark, [c]), keys, order)
    split = sorted(map(tuple, upsert_latest(spark, many, _rows(spark, [a]), keys, order).collect()))
    assert whole == split
    assert {r[1]: r[5] for r in whole} == {"INV-1": "paid", "INV-2": "paid"}


def test_small_loads_rewrite_only_their_buckets(spark, tmp_path):
    rows = [(f"K{i}", 0, i) for i in range(200)]
    schema, root = "k string, at int, v int", str(tmp_path / "table")
    upsert_latest(spark, root, spark.createDataFrame(rows, schema), ["k"], ["at"], buckets=8)
    before = KeyedTable(spark, root, ["k"], ["at"])
    late, new = ("K7", -1, 700), ("K7", 1, 7000)
    after = before.merge(spark.createDataFrame([late, new], schema))
    changed = {b for b, folder in after.layout["folders"].items() if folder != before.layout["folders"][b]}
    assert changed == {str(b) for b in before.touched(spark.createDataFrame([new], schema))} and len(changed) == 1
    assert sorted(map(tuple, after.read().collect())) == sorted([r for r in rows if r[0] != "K7"] + [new])
    # The version read before is still whole.
    assert sorted(map(tuple, before.read().collect())) == sorted(rows)


def test_totals_follow_merges(spark, tmp_path):
    def tally(rows):
        return rows.groupBy("v").agg(F.count("*").alias("n"))

    schema, batches = "k string, at int, v int", [[], [("a", 1, 1), ("b", 1, 1)], [("a", 2, 2), ("b", 0, 9)], [], [("c", 1, 2)]]
    for rows in batches:
        table = KeyedTable(spark, str(tmp_path), ["k"], ["at"], buckets=4, tally=tally).merge(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, table.totals().where("n <> 0").collect())) == [(1, 1), (2, 2)]
    assert table.read().count() == 3


def test_an_unfinished_merge_is_not_seen(spark, tmp_path):
    schema, root = "k string, at int, v int", str(tmp_path)
    upsert_latest(spark, root, spark.createDataFrame([("a", 1, 1)], schema), ["k"], ["at"])
    spark.createDataFrame([("a", 2, 2)], schema).write.parquet(f"{root}/v=00000002/rows")  # a merge that failed before its layout was written
    assert [tuple(r) for r in KeyedTable(spark, root, ["k"], ["at"]).read().collect()] == [("a", 1, 1)]
    assert upsert_latest(spark, root, spark.createDataFrame([("b", 1, 1)], schema), ["k"], ["at"]).count() == 2
