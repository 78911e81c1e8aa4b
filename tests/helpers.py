"""Row comparison between Spark results and DuckDB or Python references."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("movies", "ratings", "tags", "rating_updates")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, list):
        return tuple(map(norm, v))
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(got: Counter, want: Counter) -> None:
    only_got = list((got - want).elements())[:5]
    only_want = list((want - got).elements())[:5]
    assert not only_got and not only_want, f"extra {only_got}; missing {only_want}"
