"""Everything stored about one order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The tables with rows of an order, and the column that tells an order's rows apart.
ORDER_TABLES = {"shop_orders": None, "order_items": "order_item_id", "order_payments": "payment_sequential", "order_reviews": "review_id"}


def order_records(tables: Mapping[str, DataFrame], order_id: str) -> DataFrame:
    """Every stored row of the order, all versions and repeats, in common columns.

    ``amount`` is an item's price or a payment's value. The order is compared on the bare
    column, so sorted files and their Bloom filters let the scans skip nearly all rows.
    """
    def told(rows: DataFrame, column: str | None, kind: str):
        return (F.col(column) if column in rows.columns else F.lit(None)).cast(kind)

    found = []
    for name, line in ORDER_TABLES.items():
        rows = tables[name].where(F.col("order_id") == F.lit(order_id))
        amount = {"order_items": "price", "order_payments": "payment_value"}.get(name)
        found.append(rows.select(
            F.lit(name).alias("table_name"), told(rows, line, "string").alias("line"), told(rows, "order_status", "string").alias("order_status"),
            told(rows, amount, "decimal(10,2)").alias("amount"), told(rows, "review_score", "short").alias("review_score"), "updated_at", "batch_id",
        ))
    return reduce(DataFrame.unionByName, found)
