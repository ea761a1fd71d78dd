"""Row comparison between Spark results and DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = [
    "store_transactions", "sale_feed_rows", "feed_files", "product_catalog", "customer_master_prior", "feed_manifests", "resent_feed_rows",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def diff(spark_rows, duck) -> str:
    a, b = multiset(spark_rows), multiset(duck)
    if a == b:
        return ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return f"spark {sum(a.values())} rows, duckdb {sum(b.values())}; only spark: {only_a}; only duckdb: {only_b}"
