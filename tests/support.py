"""Helpers to compare Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from civicledger.plans.expected import expected_sql

TABLES = ("roster_batches", "claim_batches", "deputy_history", "api_responses", "api_next_pages")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df_rows, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df_rows)


def duck_rows(root: str, sql: str):
    con = duck(root)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def assert_same_rows(spark_df, root: str, sql: str | None = None, name: str | None = None):
    """The Spark result and the expected-result SQL hold the same multiset of rows."""
    if sql is None:
        sql = expected_sql(name)
    cols, expected = duck_rows(root, sql)
    got_cols = spark_df.columns
    assert sorted(c.lower() for c in got_cols) == sorted(c.lower() for c in cols), (got_cols, cols)
    got = [r.asDict() for r in spark_df.collect()]
    g, e = rows_of(got, got_cols), rows_of(expected, got_cols)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
