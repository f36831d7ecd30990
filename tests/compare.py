"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import collections
import datetime
import decimal
import os

import duckdb

FEED_TABLES = ("gl_lines", "gateway_actions", "txn_log", "cms_postings", "gl_arrivals", "txn_arrivals", "cms_arrivals")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(v, 4).normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str):
    """Return a short description of the differences, or None when the results agree."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_df = spark_df.select(*cols)
    got = as_multiset(tuple(r) for r in got_df.collect())
    want = as_multiset(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return f"rows spark={sum(got.values())} sql={sum(want.values())}; only spark {extra}; only sql {missing}"
