"""What the daily sales mart showed on any past day.

Rows are only ever added to the copy, so the current version of an order or item on a
past day is the newest of those delivered by then. Each version counts from its day until
the next one's. Where a version enters or leaves the mart its amounts are added or taken
away, and running totals over these changes give the mart of every day at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsync.functions.time import effective_version, poll_time, to_date
from martsync.operators.marts import DELIVERED, gross_amount
from martsync.specs import SPECS


def periods(rows: DataFrame, table: str, used: list[str]) -> DataFrame:
    """The days from which and before which each key's current row had its values: key, ``used``, since and until."""
    s = SPECS[table]
    current = F.struct(effective_version(s.version, s.poll).alias("version"), F.col(s.poll).alias("poll"), *used)
    days = rows.groupBy(*s.key, to_date(poll_time(s.poll)).alias("since")).agg(F.max(current).alias("best"))
    key = Window.partitionBy(*s.key).orderBy("since")
    known = days.withColumn("best", F.max("best").over(key)).withColumn("values", F.struct(*[F.col(f"best.{c}") for c in used]))
    changed = known.withColumn("earlier", F.lag("values").over(key)).where(F.col("earlier").isNull() | (~F.col("earlier").eqNullSafe(F.col("values"))))
    return changed.select(*s.key, "values.*", "since", F.lead("since").over(key).alias("until"))


def changes(rows: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    """Adds ``amounts`` on the day of since and takes them away on that of until."""
    open_ended = F.col("until").isNull()
    rows = rows.where(open_ended | (F.col("since") < F.col("until")))
    came = rows.select("order_date", F.col("since").alias("report_date"), *[a.alias(n) for n, a in amounts.items()])
    went = rows.where(~open_ended).select("order_date", F.col("until").alias("report_date"), *[(-a).alias(n) for n, a in amounts.items()])
    return came.unionByName(went)


def daily_sales_as_reported(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each day's sales whenever the mart showed other figures for it than the day before.

    ``tables`` has every stored version of shop_orders and order_items. What was reported
    on some day is each order_date's last row up to that day. A date that drops out of
    the mart has 0 orders and no revenue.
    """
    orders = periods(tables["shop_orders"], "shop_orders", ["order_status", "order_purchase_timestamp"]).where(F.col("order_status") == DELIVERED)
    orders = orders.select("order_id", to_date("order_purchase_timestamp").alias("order_date"), F.col("since").alias("from"), F.col("until").alias("to"))
    items = periods(tables["order_items"], "order_items", ["price", "freight_value"])
    # An order counts from the day of its first item on; items never leave it.
    first = items.groupBy("order_id").agg(F.min("since").alias("first_item"))
    counted = orders.join(first, "order_id").select("order_date", F.greatest("from", "first_item").alias("since"), F.col("to").alias("until"))
    sold = orders.join(items, "order_id").select("order_date", "price", gross_amount().alias("gross"), F.greatest("from", "since").alias("since"), F.least("to", "until").alias("until"))

    amounts = {"price": F.col("price"), "gross": F.col("gross"), "prices": F.col("price").isNotNull().cast("int"), "grosses": F.col("gross").isNotNull().cast("int")}
    moved = changes(counted, {"orders": F.lit(1)}).unionByName(changes(sold, amounts), allowMissingColumns=True)
    by_day = moved.groupBy("order_date", "report_date").agg(*[F.sum(c).alias(c) for c in ("orders", *amounts)])
    date = Window.partitionBy("order_date").orderBy("report_date")
    total = {c: F.sum(c).over(date) for c in ("orders", *amounts)}
    mart = by_day.select(
        "order_date",
        "report_date",
        F.coalesce(total["orders"], F.lit(0)).cast("long").alias("total_orders"),
        F.when(total["prices"] > 0, total["price"]).cast("decimal(20,2)").alias("total_product_revenue"),
        F.when(total["grosses"] > 0, total["gross"]).cast("decimal(21,2)").alias("total_gross_revenue"),
    )
    figures = F.struct("total_orders", "total_product_revenue", "total_gross_revenue")
    before = F.lag(figures).over(date)
    shown = mart.withColumn("same", F.when(before.isNull(), F.col("total_orders") == 0).otherwise(before.eqNullSafe(figures)))
    return shown.where(~F.col("same")).drop("same")
