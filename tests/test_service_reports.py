"""Status history, sync delays, seller scorecards and product pairs on rows made up for the test."""

import datetime as dt

from martsync.operators.history import status_periods, sync_delays
from martsync.operators.marts import bought_together, seller_scorecard
from martsync.specs import SPECS


def at(second):
    return dt.datetime(2025, 1, 1) + dt.timedelta(seconds=second)


def test_status_periods(spark):
    orders = spark.createDataFrame([
        ("a", "created", at(5), 1), ("a", "created", at(5), 1), ("a", "created", at(8), 1),
        ("a", None, None, 2), ("a", None, at(25), 3), ("a", "created", at(35), 4),
        ("a", "shipped", at(35), 5), ("b", None, at(1), 1),
    ], "order_id string, order_status string, updated_at timestamp_ntz, batch_id long")
    assert {tuple(r) for r in status_periods(orders).collect()} == {
        ("a", "created", at(5), at(20)), ("a", None, at(20), at(35)), ("a", "shipped", at(35), None), ("b", None, at(1), None),
    }


def test_sync_delays(spark):
    rows = [(f"s{n}", at(9), 1) for n in range(19)] + [("late", at(5), 4), ("late", at(5), 6), ("late", at(5), 4)]
    rows += [("snapshot", at(-5), 0), ("snapshot", at(-5), 7), ("unstamped", None, 3)]
    sellers = spark.createDataFrame(rows, "seller_id string, updated_at timestamp_ntz, batch_id long")
    assert [tuple(r) for r in sync_delays(sellers, SPECS["sellers"]).collect()] == [
        ("sellers", dt.date(2025, 1, 1), 20, 19, 1.0, 35.0)
    ]
    assert sync_delays(sellers.limit(0), SPECS["sellers"]).count() == 0


def test_seller_scorecard(spark):
    tables = {
        "shop_orders": spark.createDataFrame([
            ("1", "delivered", at(9), at(5)), ("2", "delivered", None, at(5)), ("3", "canceled", None, None), ("4", None, at(9), at(5)),
        ], "order_id string, order_status string, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"),
        "order_items": spark.createDataFrame(
            [("1", "x"), ("1", "x"), ("1", None), ("2", "x"), ("3", "x"), ("4", "y"), ("gone", "y")], "order_id string, seller_id string"),
        "order_reviews": spark.createDataFrame([("1", 5), ("1", 2), ("2", None), ("3", 1)], "order_id string, review_score short"),
    }
    got = {r.seller_id: tuple(r)[1:] for r in seller_scorecard(tables).collect()}
    assert got == {"x": (3, 1, 2, 1, 3, 8 / 3), None: (1, 0, 1, 1, 2, 3.5), "y": (1, 0, 0, 0, 0, None)}


def test_bought_together(spark):
    tables = {
        "shop_orders": spark.createDataFrame(
            [("1", "delivered"), ("2", "delivered"), ("3", "delivered"), ("4", "canceled"), ("5", "delivered")], "order_id string, order_status string"),
        "order_items": spark.createDataFrame(
            [("1", "b"), ("1", "a"), ("1", "a"), ("2", "a"), ("3", "b"), ("3", "a"), ("3", None), ("4", "a"), ("4", "c"), ("5", None)],
            "order_id string, product_id string"),
    }
    assert [tuple(r) for r in bought_together(tables).collect()] == [("a", "b", 2, 3, 2, 1.0)]
