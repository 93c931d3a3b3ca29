import datetime as dt

from pyspark.sql import functions as F

from churnlens.functions import parsing as P


def _eval(spark, values, exprs):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [tuple(r) for r in df.select(*[e(F.col("s")) for e in exprs]).collect()]


def test_strict_amounts(spark):
    values = ["1.5K", "2 Mio", "100", None, " 1,250.00 ", "-5", "$5", "3 million", "2MN", "NaN", "n/a", "", "0.2 mio", "7m"]
    got = _eval(spark, values, [P.strict_amount, P.strict_amount_rejected])
    assert got == [
        (1500.0, False), (2_000_000.0, False), (100.0, False), (None, None), (1250.0, False), (None, True), (None, True),
        (3_000_000.0, False), (None, True), (None, True), (None, True), (None, False), (200_000.0, False), (7_000_000.0, False),
    ]


def test_lenient_amounts(spark):
    values = ["-5", "3 million", "2MN", None, "1,250.00", "0.2 Mio", "1.5k", "", "$99", "NaN", "1e3", "+4.5"]
    got = _eval(spark, values, [P.lenient_amount, P.lenient_amount_rejected])
    assert got == [
        (-5.0, False), (None, True), (2_000_000.0, False), (0.0, False), (1250.0, False), (200_000.0, False),
        (1500.0, False), (None, True), (None, True), (None, True), (1000.0, False), (4.5, False),
    ]


def test_mixed_dates(spark):
    values = ["2024-02-29", "05/06/2024", "2024/06/05", "2024-6-5", "2024-02-30", "next quarter", "", " 2024-01-01"]
    got = _eval(spark, values, [P.mixed_date, P.mixed_date_format])
    d = dt.datetime
    assert got == [
        (d(2024, 2, 29), "yyyy-MM-dd"), (d(2024, 6, 5), "dd/MM/yyyy"), (d(2024, 6, 5), "yyyy/MM/dd"),
        (None, None), (None, None), (None, None), (None, None), (None, None),
    ]


def test_iso_timestamps(spark):
    values = ["2024-01-01", "2024-01-01T10:00:00Z", "2024-01-01 10:00:00", "2024-01-01T02:00:00+02:00", "0000-00-00", "2024", "", "junk"]
    got = [r[0] for r in _eval(spark, values, [P.iso_timestamp])]
    d = dt.datetime
    assert got == [d(2024, 1, 1), d(2024, 1, 1, 10), d(2024, 1, 1, 10), d(2024, 1, 1), None, None, None, None]


def test_calendar_months_and_hash(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15), dt.datetime(2023, 1, 15)), (dt.datetime(2024, 3, 31), dt.datetime(2024, 2, 29))], "a timestamp, b timestamp")
    got = [r[0] for r in df.select(P.calendar_months("a", "b")).collect()]
    assert got == [12.0, 1.0]
    h = spark.range(1).select(P.hash_bucket("score", F.lit("CUST-1"))).first()[0]
    import hashlib

    assert h == int(hashlib.md5(b"score:CUST-1").hexdigest()[:8], 16)


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert df.agg(P.pearson("x", "y")).first()[0] is None
