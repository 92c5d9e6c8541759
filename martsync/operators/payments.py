"""Whether customers paid what they were billed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def payment_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight; gap is what was paid too much.

    Items and payments are stacked and added up once per order, so they never multiply each
    other. A missing amount counts as 0. Orders that only items or payments know have no status.
    """
    nothing = F.lit(0).cast("decimal(10,2)")
    price, freight, value = (F.coalesce(c, nothing) for c in ("price", "freight_value", "payment_value"))
    billed = tables["order_items"].select("order_id", (price + freight).alias("billed"), nothing.alias("paid"))
    paid = tables["order_payments"].select("order_id", (nothing + nothing).alias("billed"), value.alias("paid"))
    orders = billed.unionByName(paid).groupBy("order_id").agg(F.sum("billed").alias("billed"), F.sum("paid").alias("paid"))
    gaps = orders.where("billed <> paid").withColumn("gap", (F.col("paid") - F.col("billed")).cast("decimal(22,2)"))
    return gaps.join(tables["shop_orders"].select("order_id", "order_status"), "order_id", "left").select("order_id", "order_status", "billed", "paid", "gap")
