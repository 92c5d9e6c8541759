"""Mart jobs over the landing copies, as shipped (raw) and over current rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.functions.time import wall_clock
from martsync.operators import delivery_risk, facts, geo, payments, people, reported
from martsync.operators import marts as M
from martsync.session import new_run_dir, stored
from martsync.sources.feeds import read_feeds

LOOKUP_DAY = "2025-11-28"
RISK_SINCE = dt.datetime(2026, 1, 1)

_ORDERS_ITEMS = ("shop_orders", "order_items")
_CATEGORY = ("shop_orders", "order_items", "products", "product_category_name_translation")
_STATE = ("shop_orders", "order_items", "customers")

# What each mart over current rows reads beside keys and stamps.
_DAILY_USED = {"shop_orders": ("order_status", "order_purchase_timestamp"), "order_items": ("price", "freight_value")}
_CATEGORY_USED = {
    "shop_orders": ("order_status",),
    "order_items": ("product_id", "price"),
    "products": ("product_category_name",),
    "product_category_name_translation": ("product_category_name_english",),
}
_STATE_USED = {
    "shop_orders": ("order_status", "customer_id"),
    "order_items": ("price",),
    "customers": ("customer_unique_id", "customer_state"),
}
_SELLER_USED = {"shop_orders": ("order_status",), "order_items": ("seller_id", "price")}
_PAYMENTS_USED = {
    "shop_orders": ("order_status",),
    "order_payments": ("payment_type", "payment_installments", "payment_value"),
}
_DELIVERY_USED = {
    "shop_orders": ("order_status", "customer_id", "order_purchase_timestamp",
                    "order_delivered_customer_date", "order_estimated_delivery_date"),
    "customers": ("customer_state",),
}
_TOTALS_USED = {
    **_CATEGORY_USED,
    **_STATE_USED,
    "shop_orders": ("order_status", "customer_id", "order_purchase_timestamp"),
    "order_items": ("product_id", "seller_id", "price", "freight_value"),
}
_SCORECARD_USED = {
    "shop_orders": ("order_status", "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_items": ("seller_id",),
    "order_reviews": ("review_score",),
}
_LANES_USED = {
    "shop_orders": ("order_status", "customer_id"),
    "order_items": ("seller_id", "freight_value"),
    "customers": ("customer_state", "customer_zip_code_prefix"),
    "sellers": ("seller_state", "seller_zip_code_prefix"),
    "geolocation": (),
}
_BUYERS_USED = {
    "shop_orders": ("order_status", "customer_id", "order_purchase_timestamp"),
    "order_items": (),
    "customers": ("customer_unique_id", "customer_state"),
}
_COHORTS_USED = {"shop_orders": ("order_status", "customer_id", "order_purchase_timestamp"), "customers": ("customer_unique_id",)}
_GAPS_USED = {"shop_orders": ("order_status",), "order_items": ("price", "freight_value"), "order_payments": ("payment_value",)}
_RISK_USED = {
    "shop_orders": ("order_status", "customer_id", "order_purchase_timestamp", "order_approved_at",
                    "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_items": ("seller_id", "shipping_limit_date", "price", "freight_value"),
    "customers": ("customer_state",),
    "sellers": ("seller_state",),
}
_FACTS_USED = {"shop_orders": ("order_status", "customer_id", "order_purchase_timestamp"), "order_items": ("product_id", "seller_id", "price")}
_BASKETS_USED = {"shop_orders": ("order_status",), "order_items": ("product_id",)}


def _raw(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return read_feeds(spark, root, names)


def _current(spark: SparkSession, root: str, used: dict[str, tuple[str, ...]]) -> dict[str, DataFrame]:
    return M.current_tables(read_feeds(spark, root, tuple(used)), used)


def daily_sales_performance(spark: SparkSession, root: str) -> DataFrame:
    """The shipped daily mart: every stored version of delivered orders counts."""
    return M.daily_sales(_raw(spark, root, _ORDERS_ITEMS))


def top_product_categories(spark: SparkSession, root: str) -> DataFrame:
    """The shipped category mart over every stored version."""
    return M.category_sales(_raw(spark, root, _CATEGORY))


def sales_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """The shipped customer-state mart over every stored version."""
    return M.state_sales(_raw(spark, root, _STATE))


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The seller mart over every stored version."""
    return M.seller_sales(_raw(spark, root, _ORDERS_ITEMS))


def _as_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def daily_sales_latest(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart over the newest version of each order and item."""
    return _as_view(M.daily_sales(_current(spark, root, _DAILY_USED)), "view_daily_sales_latest")


def top_categories_latest(spark: SparkSession, root: str) -> DataFrame:
    """The category mart over current orders, items, products and names."""
    return _as_view(M.category_sales(_current(spark, root, _CATEGORY_USED)), "view_top_categories_latest")


def sales_by_state_latest(spark: SparkSession, root: str) -> DataFrame:
    """The customer-state mart using each customer's newest state."""
    return _as_view(M.state_sales(_current(spark, root, _STATE_USED)), "view_sales_by_state_latest")


def top_sellers_latest(spark: SparkSession, root: str) -> DataFrame:
    """The seller mart over current items, so corrected prices replace old ones."""
    return _as_view(M.seller_sales(_current(spark, root, _SELLER_USED)), "view_top_sellers_latest")


def payments_by_type_latest(spark: SparkSession, root: str) -> DataFrame:
    """Payment mix of delivered orders over current orders and payments."""
    return M.payment_mix(_current(spark, root, _PAYMENTS_USED))


def delivery_times_by_state_latest(spark: SparkSession, root: str) -> DataFrame:
    """Delivery time and lateness of delivered orders per customer state, over current rows."""
    return M.delivery_times(_current(spark, root, _DELIVERY_USED))


def seller_scorecard_latest(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled and late orders and the mean review score per seller, over current rows."""
    return M.seller_scorecard(_current(spark, root, _SCORECARD_USED))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share delivered orders, over current rows."""
    return M.bought_together(_current(spark, root, _BASKETS_USED))


def approx_unique_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """The current customer-state mart with a sketch count of unique people."""
    return M.state_sales_approx(_current(spark, root, _STATE_USED))


def daily_sales_lookup(spark: SparkSession, root: str, day: str = LOOKUP_DAY) -> DataFrame:
    """An analyst's look-up of one day of the shipped daily mart."""
    return M.daily_sales_lookup(daily_sales_performance(spark, root), day)


def top_five_categories(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the most revenue in the shipped category mart."""
    return M.top_k(top_product_categories(spark, root), 5).select(
        "category_name", "total_orders_sold", "total_revenue"
    )


def register_mart_views(spark: SparkSession, root: str) -> DataFrame:
    """Registers the shipped marts as SQL views, twice, and counts their rows."""
    tables = read_feeds(spark, root, ("shop_orders", "order_items", "products",
                                      "product_category_name_translation", "customers"))
    M.register_views(spark, tables)
    names = M.register_views(spark, tables)
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("view_name"), "row_count"
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def double_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how much product revenue the shipped daily mart over-counts."""
    raw = daily_sales_performance(spark, root).select(
        F.col("order_date").alias("raw_date"),
        F.col("total_product_revenue").alias("raw_revenue"),
        F.col("total_orders").alias("raw_n"),
    )
    cur = M.daily_sales(_current(spark, root, _DAILY_USED)).select(
        F.col("order_date").alias("cur_date"),
        F.col("total_product_revenue").alias("latest_revenue"),
        F.col("total_orders").alias("cur_n"),
    )
    j = raw.join(cur, raw["raw_date"].eqNullSafe(cur["cur_date"]), "full")
    zero = F.lit(0).cast("decimal(20,2)")
    return j.select(
        F.coalesce("raw_date", "cur_date").alias("order_date"),
        "raw_revenue",
        "latest_revenue",
        (F.coalesce("raw_revenue", zero) - F.coalesce("latest_revenue", zero)).alias("gap"),
        F.coalesce("raw_n", F.lit(0)).cast("long").alias("raw_orders"),
        F.coalesce("cur_n", F.lit(0)).cast("long").alias("latest_orders"),
    )


def mart_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Checks that the current-row marts add up to the same revenue."""
    cur = _current(spark, root, _TOTALS_USED)
    parts = [
        ("daily", M.daily_sales(cur), "total_product_revenue"),
        ("category", M.category_sales(cur), "total_revenue"),
        ("seller", M.seller_sales(cur), "total_revenue"),
        ("state", M.state_sales(cur), "total_revenue"),
    ]
    # One row per mart, then one conditional aggregate: no join is needed to
    # put the four totals side by side.
    totals = None
    for name, df, col in parts:
        t = df.agg(F.sum(col).cast("decimal(20,2)").alias("v")).select(F.lit(name).alias("mart"), "v")
        totals = t if totals is None else totals.unionByName(t)
    pick = {n: F.max(F.when(F.col("mart") == n, F.col("v"))) for n, _, _ in parts}
    row = totals.agg(*[pick[n].alias(f"{n}_total") for n in pick])
    d, c, s, st = (F.col(f"{n}_total") for n in ("daily", "category", "seller", "state"))
    return row.select(
        d.alias("daily_total"),
        c.alias("category_total"),
        s.alias("seller_total"),
        st.alias("state_total"),
        (d.eqNullSafe(c) & d.eqNullSafe(s)).alias("agree"),
        (d - st).alias("state_gap"),
    )


def shipping_lanes_latest(spark: SparkSession, root: str) -> DataFrame:
    """Items, mean distance and mean freight from each seller state to each customer state."""
    return geo.shipping_lanes(_current(spark, root, _LANES_USED))


def active_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """People active in the 30 days up to each day, per state, from one stored summary per state and purchase day."""
    summaries = stored(spark, people.buyer_summaries(_current(spark, root, _BUYERS_USED)), "buyers-by-day")
    return people.active_customers(summaries)


def daily_sales_as_reported(spark: SparkSession, root: str) -> DataFrame:
    """Every change in what the current daily mart showed for a day, with the day it first showed it."""
    return reported.daily_sales_as_reported(_raw(spark, root, _ORDERS_ITEMS))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first purchase, the share of people who buy again in each later month."""
    return people.cohort_retention(_current(spark, root, _COHORTS_USED))


def order_payment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments differ from what was billed: unpaid, refundable or paid twice."""
    return payments.payment_gaps(_current(spark, root, _GAPS_USED))


def sales_facts_as_of_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Writes the sales fact table, each item placed as of its purchase, and reads it back."""
    versions = _raw(spark, root, ("customers", "sellers", "products"))
    return stored(spark, facts.sales_facts(_current(spark, root, _FACTS_USED), versions), "sales-facts")


def late_delivery_risk(spark: SparkSession, root: str, since: dt.datetime = RISK_SINCE) -> DataFrame:
    """The probability to arrive late of every order bought from ``since`` on, learned from earlier ones.

    The trained model is saved in the run's folder, from where new orders can be scored.
    """
    tables = _current(spark, root, _RISK_USED)
    known = stored(spark, delivery_risk.known_at_approval(tables), "orders-at-approval")
    model = delivery_risk.learn_lateness(known, tables["shop_orders"], since)
    if model is not None:
        model.save(new_run_dir(spark, "lateness-model"))
    return delivery_risk.late_risk(model, known.where(F.col("order_purchase_timestamp") >= wall_clock(since)))
