"""How many different people bought within a period, and how many came back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsync.functions.time import to_date
from martsync.operators.marts import filter_status

#: Summaries have 2^16 registers: their estimates are off by about 0.4 percent.
PRECISION = 16


def buyer_summaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """A sketch of the people who bought, per customer state and purchase day: state, purchase_date and buyers.

    Sketches of any days and states can be combined; a person in several counts once.
    Delivered orders with items, a known customer and a purchase time count.
    """
    orders = filter_status(tables["shop_orders"]).where(F.col("order_purchase_timestamp").isNotNull())
    bought = orders.select("order_id", "customer_id", to_date("order_purchase_timestamp").alias("purchase_date"))
    bought = bought.join(tables["order_items"].select("order_id"), "order_id", "left_semi")
    people = tables["customers"].select("customer_id", F.col("customer_state").alias("state"), "customer_unique_id")
    return bought.join(people, "customer_id").groupBy("state", "purchase_date").agg(F.hll_sketch_agg("customer_unique_id", PRECISION).alias("buyers"))


def active_customers(summaries: DataFrame, days: int = 30) -> DataFrame:
    """People who bought in the ``days`` days that end with each day, per state, from ``buyer_summaries``."""
    reached = F.explode(F.sequence("purchase_date", F.date_add("purchase_date", days - 1)))
    return summaries.select("state", reached.alias("active_date"), "buyers").groupBy("state", "active_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("active_customers")
    )


def cohort_retention(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per month of first purchase, the people who bought in it and in each later month.

    Delivered orders with a purchase time and a known person count. A person is reduced to
    the months they bought in before anything is compared, however many orders they placed.
    """
    orders = filter_status(tables["shop_orders"]).where(F.col("order_purchase_timestamp").isNotNull())
    bought = orders.select("customer_id", F.trunc(to_date("order_purchase_timestamp"), "month").alias("month"))
    people = tables["customers"].where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    months = bought.join(people, "customer_id").select("customer_unique_id", "month").distinct()
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_customers"))
    joined = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", joined).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention")
    )
