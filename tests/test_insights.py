import datetime as dt

from churnlens.operators import augment, insights


def test_augment_promotions_laws(spark):
    ids = spark.createDataFrame([(f" C{i:03d} ", "r", dt.datetime(2024, 1, 1)) for i in range(120)] + [(None, "r", dt.datetime(2024, 1, 1))],
                                "customer_id string, ingestion_run_id string, ingested_at_utc timestamp")
    out = augment.augment_promotions(ids, seed=7, row_count=1000, null_every_n=10, duplicate_rows=2)
    rows = out.collect()
    assert len(rows) == 122
    assert sum(r.discount_percent is None for r in rows) >= 10
    assert all(r.discount_type == "Deep Discount" for r in rows if r.tenure_months < 6)
    assert all(40 <= r.discount_percent <= 50 for r in rows if r.discount_type == "Deep Discount" and r.discount_percent is not None)
    assert {r.customer_id for r in rows} <= {f"C{i:03d}" for i in range(120)}
    again = augment.augment_promotions(ids, seed=7, row_count=1000, null_every_n=10, duplicate_rows=2).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert augment.augment_promotions(ids, row_count=3, duplicate_rows=1).count() == 3


def test_retention(spark):
    as_of = dt.datetime(2025, 1, 15)
    table = spark.createDataFrame(
        [("A", dt.datetime(2024, 6, 1)), ("B ", dt.datetime(2024, 6, 1)), ("C", dt.datetime(2023, 12, 1)), (None, dt.datetime(2024, 6, 1)), ("D", dt.datetime(2024, 6, 1))],
        "customer_id string, ingested_at_utc timestamp",
    )
    requests = spark.createDataFrame(
        [("B", dt.datetime(2024, 11, 1), "completed"), ("D", dt.datetime(2025, 1, 1), "received"), ("A", dt.datetime(2024, 1, 1), "rejected ")],
        "customer_id string, requested_at timestamp, status string",
    )
    erased = insights.erased_customers(requests, as_of)
    kept = sorted((r.customer_id or "") for r in insights.apply_retention(table, erased, as_of).collect())
    assert kept == ["", "A", "D"]
    removed = {r.reason: r["count"] for r in insights.retention_removals(table, erased, as_of).collect()}
    assert removed == {"expired": 1, "erased": 1}


def test_run_success_and_recovery(spark):
    t = lambda d, h, m=0: dt.datetime(2024, 7, d, h, m)
    runs = spark.createDataFrame(
        [
            ("p", "r1", t(1, 6), t(1, 6, 30), "failed"),
            ("p", "r2", t(1, 6, 40), t(1, 6, 33), "success"),
            ("p", "r2", t(1, 6, 40), t(1, 6, 33), "success"),
            ("p", "r3", t(2, 6), t(2, 6, 30), "upstream_failed"),
            ("p", "r4", t(3, 6), None, "running"),
        ],
        "dag_id string, run_id string, start_date timestamp, end_date timestamp, state string",
    )
    got = {r.run_day: r for r in insights.run_success_rate(runs).collect()}
    d1, d2 = got[dt.date(2024, 7, 1)], got[dt.date(2024, 7, 2)]
    assert (d1.finished, d1.succeeded, d1.max_recovery_minutes, d1.recovery_ok) == (2, 1, 3.0, True)
    assert (d2.finished, d2.max_recovery_minutes, d2.recovery_ok, d2.rolling_rate) == (1, None, False, 1 / 3)
    assert dt.date(2024, 7, 3) not in got


def test_repeat_offenders(spark):
    day = lambda d: dt.datetime(2024, 7, d, 12)
    inc = spark.createDataFrame(
        [(1, "i1", "m1", day(1)), (2, "i2", "m1", day(3)), (3, "i3", "m1", day(7)), (4, "i3", "m1", day(7)), (5, "i4", "m2", day(1)), (6, "i5", "m2", day(9)), (7, None, "m2", day(2))],
        "seq bigint, id string, monitor_key string, created_at timestamp",
    )
    got = {r.monitor_key: r for r in insights.repeat_offenders(inc).collect()}
    assert list(got) == ["m1"]
    assert (got["m1"].first_flagged_day, got["m1"].max_days_in_window, got["m1"].incident_days) == (dt.date(2024, 7, 7), 3, 3)
