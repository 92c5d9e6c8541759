"""Hand-worked mart results on a small set of edge cases, in both read modes."""

import datetime as dt
from decimal import Decimal

import pytest

from martsync.operators import marts as M
from martsync.plans import marts as plans
from martsync.session import new_run_dir
from martsync.specs import SPECS


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def _rows(spark, table, rows):
    s = SPECS[table]
    return spark.createDataFrame([tuple(r.get(n) for n in s.names) for r in rows], s.feed_schema())


@pytest.fixture()
def tables(spark):
    t0 = dt.datetime(2024, 4, 1)
    orders = [
        ("o1", "c1", "delivered", "2024-03-01 10:00:00"),
        ("o2", "c2", "delivered", "2024-03-01 23:59:59"),
        ("o3", "c3", "delivered", "2024-03-02 00:00:00"),
        ("o4", "c1", "canceled", "2024-03-02 09:00:00"),
        ("o5", "c9", "delivered", None),
        ("o6", "c1", "delivered", "2024-03-03 08:00:00"),
    ]
    items = [
        ("o1", 1, "p1", "s1", "100.00", "10.00"),
        ("o1", 2, "p2", "s2", "50.00", None),
        ("o2", 1, "p1", "s1", "30.00", "5.00"),
        ("o3", 1, "p3", "s2", "20.00", "2.00"),
        ("o4", 1, "p1", "s1", "999.00", "9.00"),
        ("o5", 1, "p9", "s9", "7.00", "1.00"),
    ]
    def dec(v):
        return Decimal(v) if v is not None else None

    return {
        "shop_orders": _rows(spark, "shop_orders", [
            {"order_id": o, "customer_id": c, "order_status": st,
             "order_purchase_timestamp": _ts(p), "updated_at": t0, "batch_id": 1}
            for o, c, st, p in orders]),
        "order_items": _rows(spark, "order_items", [
            {"order_id": o, "order_item_id": n, "product_id": p, "seller_id": s,
             "price": dec(pr), "freight_value": dec(fr), "updated_at": t0, "batch_id": 1}
            for o, n, p, s, pr, fr in items]),
        "customers": _rows(spark, "customers", [
            {"customer_id": c, "customer_unique_id": u, "customer_state": st,
             "updated_at": t0, "batch_id": 1}
            for c, u, st in [("c1", "u1", "SP"), ("c2", "u1", "SP"), ("c3", "u3", None)]]),
        "products": _rows(spark, "products", [
            {"product_id": p, "product_category_name": c, "updated_at": t0, "batch_id": 1}
            for p, c in [("p1", "cat_a"), ("p2", "cat_b"), ("p3", None)]]),
        "product_category_name_translation": _rows(spark, "product_category_name_translation", [
            {"product_category_name": "cat_a", "product_category_name_english": "alpha",
             "updated_at": t0, "batch_id": 1}]),
    }


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def test_daily_mart_in_order(tables):
    got = [tuple(r) for r in M.daily_sales(tables).collect()]
    assert got == [
        (_d("2024-03-02"), 1, Decimal("20.00"), Decimal("2.00"), Decimal("22.00"), 20.0),
        (_d("2024-03-01"), 2, Decimal("180.00"), Decimal("15.00"), Decimal("145.00"), 60.0),
        (None, 1, Decimal("7.00"), Decimal("1.00"), Decimal("8.00"), 7.0),
    ]


def test_category_mart_in_order(tables):
    got = [tuple(r) for r in M.category_sales(tables).collect()]
    assert got == [
        ("alpha", 2, Decimal("130.00"), 65.0),
        ("cat_b", 1, Decimal("50.00"), 50.0),
        ("unknown", 2, Decimal("27.00"), 13.5),
    ]


def test_state_mart_counts_people_not_customer_ids(tables):
    got = [tuple(r) for r in M.state_sales(tables).collect()]
    assert got == [("SP", 1, 2, Decimal("180.00")), (None, 1, 1, Decimal("20.00"))]


def test_seller_mart(tables):
    got = [tuple(r) for r in M.seller_sales(tables).collect()]
    assert got == [
        ("s1", 2, Decimal("130.00"), 65.0),
        ("s2", 2, Decimal("70.00"), 35.0),
        ("s9", 1, Decimal("7.00"), 7.0),
    ]


def test_raw_and_latest_modes_differ_after_updates(spark, tables):
    later = dt.datetime(2024, 5, 1)
    o = tables["shop_orders"]
    newer = (
        o.where("order_id in ('o1', 'o3')")
        .selectExpr("order_id", "customer_id",
                    "CASE WHEN order_id = 'o3' THEN 'canceled' ELSE order_status END AS order_status",
                    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date",
                    f"TIMESTAMP_NTZ'{later}' AS updated_at", "CAST(2 AS BIGINT) AS batch_id")
    )
    raw = dict(tables, shop_orders=o.unionByName(newer))
    got_raw = {r.order_date: tuple(r)[1:] for r in M.daily_sales(raw).collect()}
    assert got_raw[_d("2024-03-01")] == (2, Decimal("330.00"), Decimal("25.00"), Decimal("255.00"), 66.0)
    assert _d("2024-03-02") in got_raw
    got_cur = {r.order_date: tuple(r)[1:] for r in M.daily_sales(M.current_tables(raw)).collect()}
    assert got_cur[_d("2024-03-01")] == (2, Decimal("180.00"), Decimal("15.00"), Decimal("145.00"), 60.0)
    assert _d("2024-03-02") not in got_cur


def test_lookup_of_a_day_without_sales_gives_no_row(tables):
    assert M.daily_sales_lookup(M.daily_sales(tables), "2024-03-05").count() == 0
    row = M.daily_sales_lookup(M.daily_sales(tables), "2024-03-01").first()
    assert tuple(row) == (_d("2024-03-01"), 2, Decimal("145.00"))


def test_top_k_keeps_order_and_caps(tables):
    got = [r.category_name for r in M.top_k(M.category_sales(tables), 2).collect()]
    assert got == ["alpha", "cat_b"]


@pytest.fixture()
def feeds(spark, tables):
    """The tables as a feed folder, with a later version of one item that costs 10.00 more."""
    item = tables["order_items"].where("order_id = 'o1' and order_item_id = 1")
    newer = item.selectExpr(*[
        {"price": "cast(price + 10 as decimal(10,2)) price", "batch_id": "batch_id + 1 batch_id",
         "updated_at": "updated_at + interval 1 hour updated_at"}.get(c, c) for c in item.columns])
    root = new_run_dir(spark, "made-up-feeds")
    for name, rows in {**tables, "order_items": tables["order_items"].unionByName(newer)}.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def test_state_marts_over_all_and_current_rows(spark, feeds):
    every = {tuple(r) for r in plans.sales_by_customer_state(spark, feeds).collect()}
    assert every == {("SP", 1, 2, Decimal("290.00")), (None, 1, 1, Decimal("20.00"))}
    current = {tuple(r) for r in plans.sales_by_state_latest(spark, feeds).collect()}
    assert current == {("SP", 1, 2, Decimal("190.00")), (None, 1, 1, Decimal("20.00"))}


def test_totals_are_those_of_the_delivered_items(spark, feeds):
    # 110 + 50 + 30 + 20 + 7; the order of 7.00 has no known customer, so no state.
    total = Decimal("217.00")
    assert tuple(plans.mart_totals_check(spark, feeds).first()) == (total, total, total, Decimal("210.00"), True, Decimal("7.00"))


def test_registered_views_hold_the_marts(spark, feeds):
    found = {r.view_name: r.row_count for r in plans.register_mart_views(spark, feeds).collect()}
    assert sorted(found.values()) == [2, 3, 3]
    assert all(spark.table(name).count() == n for name, n in found.items())
