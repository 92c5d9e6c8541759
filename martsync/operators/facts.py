"""Sold items with the places and the category that held when they were bought.

A customer or seller who moves gets a new version, and marts over current rows then count
all their past sales in the new place. Here each sale keeps the version of its own time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsync.functions.time import effective_version, to_date
from martsync.operators.marts import filter_status, join_order_items
from martsync.operators.versions import with_key
from martsync.specs import SPECS

_BOUGHT = "order_purchase_timestamp"


def held_values(rows: DataFrame, table: str, column: str) -> DataFrame:
    """The periods in which each key had its value of ``column``: key, column, since and until.

    A key's first version also counts before its stamp, so its since is NULL; the newest has
    no until. Of versions with one stamp, the last delivered holds.
    """
    s = SPECS[table]
    stamped = with_key(rows, s.key).select(*s.key, effective_version(s.version, s.poll).alias("since"), F.struct(s.poll, column).alias("version"))
    versions = stamped.groupBy(*s.key, "since").agg(F.max("version").alias("version"))
    key = Window.partitionBy(*s.key).orderBy("since")
    return versions.select(
        *s.key,
        F.col(f"version.{column}").alias(column),
        F.when(F.row_number().over(key) > 1, F.col("since")).alias("since"),
        F.lead("since").over(key).alias("until"),
    )


def join_held(sales: DataFrame, rows: DataFrame, table: str, column: str) -> DataFrame:
    """Adds the value of ``column`` that held at purchase; NULL if the key or the time is unknown."""
    (key,) = SPECS[table].key
    held = held_values(rows, table, column).withColumnRenamed(key, "_key")
    bought = F.col(_BOUGHT)
    then = bought.isNotNull() & (F.col("since").isNull() | (F.col("since") <= bought)) & (F.col("until").isNull() | (bought < F.col("until")))
    return sales.join(held, (F.col(key) == F.col("_key")) & then, "left").drop("_key", "since", "until")


def sales_facts(current: Mapping[str, DataFrame], versions: Mapping[str, DataFrame]) -> DataFrame:
    """One row per item of a delivered order, placed as of its purchase.

    ``current`` has the newest orders and items, ``versions`` every stored version of
    customers, sellers and products. A key's periods don't overlap, so no item is doubled,
    and unknown references keep theirs.
    """
    orders = filter_status(current["shop_orders"]).select("order_id", "customer_id", _BOUGHT)
    placed = join_held(orders, versions["customers"], "customers", "customer_state")
    sales = join_order_items(placed, current["order_items"].select("order_id", "order_item_id", "product_id", "seller_id", "price"))
    sales = join_held(sales, versions["sellers"], "sellers", "seller_state")
    sales = join_held(sales, versions["products"], "products", "product_category_name")
    return sales.select(
        "order_id", "order_item_id", to_date(_BOUGHT).alias("order_date"), "customer_state", "seller_state", "product_category_name", "price"
    )
