"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "products",
    "sellers",
    "geolocation",
    "product_category_name_translation",
)


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEEDS:
        p = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("o", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_equal(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    na = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    if len(na) != len(nb):
        return False, f"row counts differ: {len(na)} vs {len(nb)}"
    for x, y in zip(na, nb):
        if x != y:
            return False, f"first difference: {x} vs {y}"
    return True, ""


def assert_matches(df, root: str, sql: str, float_cols_rel: float = 1e-9):
    cols, expected = duck(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(got, expected)
    assert ok, msg
