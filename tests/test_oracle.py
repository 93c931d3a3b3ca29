"""Each query with reference SQL agrees with it on the sf0.01 tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from churnlens.oracle import oracle_queries
from churnlens.plans import jobs
from churnlens.sources.tables import FEED_TABLES, OPERATIONS_TABLES

SQL = oracle_queries()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*FEED_TABLES, *OPERATIONS_TABLES):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, sf001, name):
    _compare(spark, duck, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same on the small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    _compare(spark, _duck(odd), odd, name)


def _compare(spark, duck, sf001, name):
    cur = duck.execute(SQL[name])
    expected_cols = [d[0] for d in cur.description]
    expected_rows = cur.fetchall()
    got_df = getattr(jobs, name)(spark, sf001)
    assert expected_cols == got_df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, mismatches[:3]
