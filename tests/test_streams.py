"""Streams keep late rows and give the same tables after restarts."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.streaming import jobs as streaming

START = dt.datetime(2024, 1, 1)


def _invoices(spark, rows):
    """Made-up invoices: id, minutes after the start at which it was synced, and discount."""
    full = [("C", i, "2024-01-05", "1", "USD", "paid", 1.0, d, 1.0, START + dt.timedelta(minutes=m), "r", START) for i, m, d in rows]
    return spark.createDataFrame(full, streaming.INVOICE_STREAM_SCHEMA)


def test_billing_sync_drops_replays_and_nothing_else(spark, tmp_path):
    batches = [
        [("A", 600, 0.0), ("A", 600, 0.0), ("A", 630, 0.0), ("A", 661, 0.0), ("A", 700, 0.0), (None, 600, 0.0), (None, 601, 0.0)],
        [("A", 715, 0.0), ("A", 730, 0.0), ("A", 100, 0.0), ("B", 5, 0.0), ("A", 599, 0.0)],  # some days late
        [("A", 160, 0.0), ("A", 161, 0.0), ("B", 64, 0.0), ("B", 66, 0.0)],
    ]
    for n, rows in enumerate(batches):
        _invoices(spark, rows).write.parquet(f"{tmp_path}/in/part={n}")
        for _ in range(2):  # the second run finds nothing new
            streaming.incremental_billing_sync(spark, f"{tmp_path}/in/*", f"{tmp_path}/bronze", f"{tmp_path}/ckpt", f"{tmp_path}/times")
    kept = streaming.read_billing_bronze(spark, f"{tmp_path}/bronze").collect()
    minutes = sorted((r.invoice_id or "", (r.synced_at - START).total_seconds() / 60) for r in kept)
    assert minutes == [("", 600), ("", 601), ("A", 100), ("A", 161), ("A", 599), ("A", 600), ("A", 661), ("A", 730), ("B", 5), ("B", 66)]


def test_discount_usage_counts_latest_versions(spark, tmp_path):
    for n, rows in enumerate([[("A", 60, 0.0), ("B", 10, 0.0)], [("A ", 90, 5.0), ("B", 5, 9.0), (None, 1, 9.0)]]):
        _invoices(spark, rows).write.parquet(f"{tmp_path}/in/part={n}")
        usage = streaming.discount_usage_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/table", f"{tmp_path}/ckpt").collect()
        assert [tuple(r) for r in usage] == [("2024-01", 2, n, n == 0)]


def test_billing_sync_repeats_a_failed_batch(spark, tmp_path):
    """A batch whose checkpoint was lost after its rows were stored is read again from the start, with the same result."""
    _invoices(spark, [("A", 0, 0.0), ("A", 30, 0.0), ("A", 90, 0.0), ("B", 7, 0.0)]).write.parquet(f"{tmp_path}/in/part=0")
    for attempt in range(2):
        streaming.incremental_billing_sync(spark, f"{tmp_path}/in/*", f"{tmp_path}/bronze", f"{tmp_path}/ckpt{attempt}", f"{tmp_path}/times")
        kept = streaming.read_billing_bronze(spark, f"{tmp_path}/bronze").collect()
        assert sorted((r.invoice_id, (r.synced_at - START).total_seconds() / 60) for r in kept) == [("A", 0), ("A", 90), ("B", 7)]


def test_discount_usage_moves_an_invoice_between_months(spark, tmp_path):
    """A corrected date takes an invoice out of its old month, which vanishes once it is empty."""
    for n, day in enumerate(["2024-01-05", "2024-02-05"]):
        _invoices(spark, [("A", n, 1.0)]).withColumn("invoice_date", F.lit(day)).write.parquet(f"{tmp_path}/in/part={n}")
        usage = streaming.discount_usage_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/table", f"{tmp_path}/ckpt").collect()
        assert [tuple(r) for r in usage] == [(day[:7], 1, 1, False)]
