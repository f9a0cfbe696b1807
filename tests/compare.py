"""Compare a Spark result with rows produced by DuckDB, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

import duckdb

TABLES = ["roles", "users", "user_roles", "account_requests", "categories", "brands", "products",
          "product_variants", "inventory", "shop_orders", "order_items", "cart_docs", "discounts", "payments",
          "addresses", "staged_imports"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, json_col=False):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        return norm(json.loads(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return decimal.Decimal(v).normalize() if isinstance(v, decimal.Decimal) else decimal.Decimal(v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df, columns, json_cols=()):
    return [tuple(norm(r[c], c in json_cols) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns, json_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i], c in json_cols) for i, c in zip(idx, columns)) for row in rel.fetchall()]


def assert_same(df, con, sql, json_cols=()):
    columns = df.columns
    got = Counter(spark_rows(df, columns, json_cols))
    want = Counter(duck_rows(con, sql, columns, json_cols))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
