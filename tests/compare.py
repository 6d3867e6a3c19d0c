"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str):
    """A DuckDB connection with one view per table of ``data_dir``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_tuple"):
        return round(float(v), digits) + 0.0
    return v


def _rows(rows, digits):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, digits: int = 6):
    """The Spark result and the SQL result hold the same multiset of rows."""
    got = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    expected = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    g, e = _rows(got, digits), _rows(expected, digits)
    if g != e:
        missing = list((e - g).elements())[:10]
        extra = list((g - e).elements())[:10]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}")
    return len(got)
