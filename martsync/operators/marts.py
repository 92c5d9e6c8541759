"""Sales marts over the landing copies of orders, items, products and customers.

Each mart keeps delivered orders only (``order_status = 'delivered'`` exactly;
case and spaces count, NULL is dropped), joins them to their items and
aggregates. ``tables`` maps table names to DataFrames; pass raw landing tables
for the marts as the shipped views compute them, or latest versions (see
``current_tables``) for marts over current rows.

Money stays exact: sums of ``decimal(10,2)`` are ``decimal(20,2)``, sums of
price plus freight ``decimal(21,2)``. Mean prices are a sum over a count as a
double, never a rounded decimal average.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.functions.time import to_date
from martsync.operators.versions import read_latest_spec
from martsync.specs import SPECS

DELIVERED = "delivered"

VIEW_NAMES = {
    "daily_sales_performance": "view_daily_sales_performance",
    "top_product_categories": "view_top_product_categories",
    "sales_by_customer_state": "view_sales_by_customer_state",
    "top_sellers": "view_top_sellers",
}


def current_tables(
    tables: Mapping[str, DataFrame], used: Mapping[str, tuple[str, ...]] | None = None
) -> dict[str, DataFrame]:
    """Each keyed table reduced to its newest version per key.

    ``used`` names the columns needed beside key and stamps; the others are
    neither read nor sorted nor shuffled.
    """
    return {n: read_latest_spec(df, SPECS[n], used[n] if used else None) for n, df in tables.items()}


def filter_status(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status equals ``status`` exactly; NULL never matches."""
    return orders.where(F.col("order_status") == F.lit(status))


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item of a kept order; orders without items vanish."""
    return orders.join(items, "order_id", "inner")


def join_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join: orders of unknown customers vanish."""
    return df.join(customers, "customer_id", "inner")


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left join: items of unknown products stay, with a NULL category."""
    return df.join(products, "product_id", "left")


def join_translation(df: DataFrame, names: DataFrame) -> DataFrame:
    """Left join on the (nullable) category name; exact match."""
    return df.join(names, "product_category_name", "left")


def mean_price(price: str = "price") -> Column:
    """Sum of price over the count of non-NULL prices, as a double."""
    return F.try_divide(F.sum(price).cast("double"), F.count(price))


def gross_amount() -> Column:
    """price + freight_value; NULL when either is NULL."""
    return F.col("price") + F.col("freight_value")


def _delivered_items(
    tables: Mapping[str, DataFrame], item_cols: list[str], order_cols: tuple[str, ...] = ()
) -> DataFrame:
    orders = filter_status(tables["shop_orders"]).select("order_id", *order_cols)
    items = tables["order_items"].select("order_id", *item_cols)
    return join_order_items(orders, items)


def daily_parts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per purchase date the sums and counts behind ``daily_sales``.

    Parts of different orders add up, so a change to some orders moves the mart by
    the difference of their parts.
    """
    df = _delivered_items(tables, ["price", "freight_value"], ("order_purchase_timestamp",))
    amounts = {"price": F.col("price"), "freight": F.col("freight_value"), "gross": gross_amount()}
    return df.groupBy(to_date("order_purchase_timestamp").alias("order_date")).agg(
        F.count_distinct("order_id").alias("orders"),
        *[F.sum(a).alias(n) for n, a in amounts.items()],
        *[F.count(a).alias(f"{n}_count") for n, a in amounts.items()],
    )


def from_parts(parts: DataFrame) -> DataFrame:
    """The daily mart from its parts, newest day first; the NULL date (orders without a purchase time) last."""
    return parts.select(
        "order_date",
        F.col("orders").alias("total_orders"),
        F.col("price").alias("total_product_revenue"),
        F.col("freight").alias("total_freight_cost"),
        F.col("gross").alias("total_gross_revenue"),
        F.try_divide(F.col("price").cast("double"), "price_count").alias("avg_order_value"),
    ).orderBy(F.col("order_date").desc_nulls_last())


def daily_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, product revenue, freight and gross revenue per purchase date.

    ``avg_order_value`` is the mean item price, as the shipped view defines it.
    """
    return from_parts(daily_parts(tables))


def category_name() -> Column:
    """English name, else the original name, else 'unknown'; '' is a value."""
    return F.coalesce(
        F.col("product_category_name_english"),
        F.col("product_category_name"),
        F.lit("unknown"),
    )


def category_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, revenue and mean item price per product category."""
    df = _delivered_items(tables, ["product_id", "price"])
    products = tables["products"].select("product_id", "product_category_name")
    names = tables["product_category_name_translation"].select(
        "product_category_name", "product_category_name_english"
    )
    df = join_translation(join_products(df, products), names)
    return (
        df.groupBy(category_name().alias("category_name"))
        .agg(
            F.count_distinct("order_id").alias("total_orders_sold"),
            F.sum("price").alias("total_revenue"),
            mean_price().alias("avg_item_price"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "category_name")
    )


def state_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unique people, orders and revenue per customer state as stored."""
    df = _delivered_items(tables, ["price"], ("customer_id",))
    customers = tables["customers"].select(
        "customer_id", "customer_unique_id", "customer_state"
    )
    df = join_customers(df, customers)
    return (
        df.groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count_distinct("customer_unique_id").alias("total_unique_customers"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "state")
    )


def state_sales_approx(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """``state_sales`` with an estimated count of unique people per state.

    The estimate is a HyperLogLog++ sketch merged map-side, so no task holds
    the distinct people of a state; orders and revenue stay exact.
    """
    df = _delivered_items(tables, ["price"], ("customer_id",))
    customers = tables["customers"].select(
        "customer_id", "customer_unique_id", "customer_state"
    )
    df = join_customers(df, customers)
    return (
        df.groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.approx_count_distinct("customer_unique_id", rsd)
            .cast("double")
            .alias("approx_unique_customers"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "state")
    )


def seller_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, revenue and mean item price per seller id of the items."""
    df = _delivered_items(tables, ["seller_id", "price"])
    return (
        df.groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders_sold"),
            F.sum("price").alias("total_revenue"),
            mean_price().alias("avg_item_price"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "seller_id")
    )


MARTS = {
    "daily_sales_performance": daily_sales,
    "top_product_categories": category_sales,
    "sales_by_customer_state": state_sales,
    "top_sellers": seller_sales,
}


def payment_mix(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, payments, money paid and mean installments per payment type.

    Every payment row of a delivered order counts, so an order paid with a
    voucher and a card appears under both types; NULL is a type of its own.
    """
    orders = filter_status(tables["shop_orders"]).select("order_id")
    pays = tables["order_payments"].select(
        "order_id", "payment_type", "payment_installments", "payment_value"
    )
    return (
        orders.join(pays, "order_id", "inner")
        .groupBy("payment_type")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count(F.lit(1)).alias("total_payments"),
            F.sum("payment_value").alias("total_paid"),
            F.try_divide(
                F.sum("payment_installments").cast("double"), F.count("payment_installments")
            ).alias("avg_installments"),
        )
        .orderBy(F.col("total_paid").desc_nulls_last(), "payment_type")
    )


def delivery_times(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered orders per customer state: how long delivery took, how many were late.

    Days are exact microsecond differences between purchase and delivery to
    the customer, summed as integers and divided once; an order lacking either
    date counts in ``total_orders`` only. Late means delivered after the
    estimated date.
    """
    orders = filter_status(tables["shop_orders"]).select(
        "order_id", "customer_id", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )
    customers = tables["customers"].select("customer_id", "customer_state")
    took = F.timestamp_diff(
        "MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return (
        join_customers(orders, customers)
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count(took).alias("timed_orders"),
            (F.try_divide(F.sum(took).cast("double"), F.count(took)) / F.lit(86_400_000_000.0)).alias(
                "avg_delivery_days"
            ),
            F.count(F.when(late, F.lit(1))).alias("late_orders"),
        )
        .orderBy(F.col("total_orders").desc(), "state")
    )


def seller_scorecard(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, cancellations, late deliveries and review scores per seller id of the items.

    An order and its reviews count once per seller, however many of its items
    the seller sold. Late means delivered after the estimated date.
    """
    status = F.col("order_status")
    late = (status == DELIVERED) & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    orders = tables["shop_orders"].select(
        "order_id", (status == "canceled").alias("canceled"), (status == DELIVERED).alias("delivered"), late.alias("late")
    )
    scores = tables["order_reviews"].groupBy("order_id").agg(
        F.count("review_score").alias("scored"), F.sum("review_score").alias("score")
    )
    sold = tables["order_items"].select("order_id", "seller_id").distinct()
    scored = F.coalesce(F.sum("scored"), F.lit(0))
    return (
        join_order_items(orders, sold)
        .join(scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if("canceled").alias("canceled_orders"),
            F.count_if("delivered").alias("delivered_orders"),
            F.count_if("late").alias("late_orders"),
            scored.alias("scored_reviews"),
            F.try_divide(F.sum("score").cast("double"), scored).alias("avg_review_score"),
        )
    )


def bought_together(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of products in the same delivered orders, and how much more often than by chance.

    A product counts once per order. ``lift`` is 1 where two products meet as
    often as independent ones would. An order has few items, so pairing them
    within it stays small.
    """
    baskets = _delivered_items(tables, ["product_id"]).where(F.col("product_id").isNotNull()).distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        first.join(second, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    every = baskets.agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * every / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def daily_sales_lookup(mart: DataFrame, day: str) -> DataFrame:
    """The daily mart's orders and gross revenue for one date given as text."""
    return mart.where(F.col("order_date") == F.lit(day).cast("date")).select(
        "order_date", "total_orders", "total_gross_revenue"
    )


def top_k(mart: DataFrame, k: int, by: str = "total_revenue") -> DataFrame:
    """The ``k`` rows with the largest ``by``; NULL ranks last."""
    return mart.orderBy(F.col(by).desc_nulls_last()).limit(k)


def register_views(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    marts: tuple[str, ...] = (
        "daily_sales_performance",
        "top_product_categories",
        "sales_by_customer_state",
    ),
    prefix: str = "",
) -> list[str]:
    """Registers marts as temporary SQL views; registering again replaces them.

    The views are plans, not stored copies: they read their tables each time they
    are queried. Spark keeps the list of a table's files, so call ``refresh_views``
    when rows have landed, as a sync can do after each cycle (``on_commit``).
    """
    names = []
    for m in marts:
        name = prefix + VIEW_NAMES.get(m, f"view_{m}")
        MARTS[m](tables).createOrReplaceTempView(name)
        names.append(name)
    return names


def refresh_views(spark: SparkSession, names: list[str]) -> None:
    """Lets registered views see files that were added since."""
    for name in names:
        spark.catalog.refreshTable(name)
