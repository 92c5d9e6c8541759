"""Syncs by update time, deletions, repairs, value checks and reports over made-up rows."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martsync.operators import people
from martsync.operators.checks import look_back_recovery
from martsync.operators.conform import touch_on_update
from martsync.operators.lookup import order_records
from martsync.operators.marts import current_tables, daily_sales, refresh_views, register_views
from martsync.plans import sync as plans
from martsync.session import new_run_dir
from martsync.sources.feeds import read_feed, read_feeds
from martsync.specs import SPECS
from martsync.streaming import repair
from martsync.streaming.backfill import backfill
from martsync.streaming.deletes import remove_deleted
from martsync.streaming.live import DailySalesMart, live_daily_sales
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import RetryPolicy, SyncError, SyncOptions, sync_table

OPTIONS = SyncOptions(every="0 seconds", retry=RetryPolicy(attempts=1))
NOON = dt.datetime(2026, 3, 1, 12)


def new_store(spark, label):
    return LandingStore(spark, new_run_dir(spark, label))


def customer(number, minute, poll, city="x"):
    """A made-up customer stamped some minutes after noon."""
    return (f"c{number}", None, None, city, None, NOON + dt.timedelta(minutes=minute) if minute is not None else None, poll)


def test_recovered_rows_are_those_counted_without_landing(spark, sf0001):
    found = {tuple(r) for r in plans.look_back_recovery(spark, sf0001).collect()}
    want = set()
    for name, feed in read_feeds(spark, sf0001).items():
        want |= {tuple(r) for r in look_back_recovery(feed, name, dt.timedelta(minutes=30)).collect()}
    assert found == want and want


def test_an_empty_source_empties_the_table(spark, sf0001):
    store = new_store(spark, "empty-backfill")
    orders = read_feed(spark, sf0001, "shop_orders")
    sync_table(spark, store, "shop_orders", orders, OPTIONS)
    assert backfill(store, "shop_orders", orders.limit(0)).count() == 0
    assert store.progress("shop_orders")[2] is None


def test_deleted_orders_leave_with_their_rows_once(spark):
    copy = {
        "orders": spark.createDataFrame([("a",), ("b",), ("c",)], "order_id string"),
        "items": spark.createDataFrame([("a", 1), ("a", 2), ("c", 1), ("unknown", 1), (None, 1)], "order_id string, line int"),
        "reviews": spark.createDataFrame([("c", "r")], "order_id string, review string"),
    }
    source = copy["orders"].where("order_id = 'c'")
    out = new_run_dir(spark, "deleted")
    assert {tuple(r) for r in remove_deleted(copy, "orders", "order_id", source, out).collect()} == {("a", 2, 0), ("b", 0, 0)}
    left = {t: spark.read.parquet(f"{out}/{t}") for t in copy}
    assert {t: df.count() for t, df in left.items()} == {"orders": 1, "items": 3, "reviews": 1}
    assert remove_deleted(left, "orders", "order_id", source, new_run_dir(spark, "deleted")).count() == 0


@pytest.fixture(scope="module")
def reviewed(spark):
    """Reviews of which some lack an id, an order or both; two are the same."""
    made_up = [("r1", "o1", 5), (None, "o2", 4), (None, "o2", 4), ("r3", None, 3), (None, None, 1)]
    rows = [(r, o, score, None, "made up", None, None, None, 7) for r, o, score in made_up]
    return spark.createDataFrame(rows, SPECS["order_reviews"].feed_schema())


def name_review(rows):
    return rows.withColumn("review_id", F.coalesce("review_id", F.concat(F.lit("new-"), "order_id")))


def test_repaired_rows_land_once_with_their_poll(spark, reviewed, monkeypatch):
    store = new_store(spark, "repairs")
    assert sync_table(spark, store, "order_reviews", reviewed, OPTIONS).count() == 1

    def lost(*_):
        raise OSError("made-up crash before the commit")

    with monkeypatch.context() as patch, pytest.raises(SyncError):
        patch.setattr(store, "write_log", lost)
        repair.reland(store, "order_reviews", name_review, RetryPolicy(attempts=1))
    # A poll takes the number of the cycle that failed; what the repair had written doesn't count.
    later = reviewed.where("review_id = 'r1'").withColumn("batch_id", F.lit(8).cast("long"))
    sync_table(spark, store, "order_reviews", reviewed.unionByName(later), OPTIONS)
    assert repair.open_entries(store, "order_reviews").count() == 4
    for _ in range(2):
        landed = repair.reland(store, "order_reviews", name_review)
        assert sorted((r.review_id, r.batch_id) for r in landed.collect()) == [("new-o2", 7), ("new-o2", 7), ("r1", 7), ("r1", 8)]
        assert landed.where("updated_at is null").count() == 0
        assert {r.reject_reason for r in repair.open_entries(store, "order_reviews").collect()} == {"order_id", "review_id"}
        assert (repair.open_entries(store, "order_reviews").count(), repair.closed_entries(store, "order_reviews").count()) == (2, 2)


def test_summaries_of_days_count_each_person_once(spark):
    days = [dt.datetime(2026, 1, 1) + dt.timedelta(days=n) for n in range(40)]
    sales = [(f"{day}-{n}", f"p{(day * 300 + n) % 5000}", days[day]) for day in range(40) for n in range(1000)]
    orders = spark.createDataFrame(sales, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz").withColumn("order_status", F.lit("delivered"))
    customers = orders.select("customer_id", F.lit("SP").alias("customer_state"), F.col("customer_id").alias("customer_unique_id")).distinct()
    summaries = people.buyer_summaries({"shop_orders": orders, "order_items": orders.select("order_id"), "customers": customers})
    found = {r.active_date: r.active_customers for r in people.active_customers(summaries).collect()}
    assert len(found) == 69
    for date, estimate in found.items():
        bought = {p for _, p, at in sales if 0 <= (date - at.date()).days < 30}
        assert estimate == pytest.approx(len(bought), rel=0.02)


def test_looking_up_an_order_skips_other_rows(spark):
    orders = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("order_id"), F.lit("x").alias("order_status"), F.lit(NOON).cast("timestamp_ntz").alias("updated_at"), F.lit(1).cast("long").alias("batch_id"))
    store = new_store(spark, "look-up")
    landed = sync_table(spark, store, "shop_orders", orders, OPTIONS)
    wanted = orders.where("batch_id = 1").first()["order_id"]
    nothing = {t: store.landing(t) for t in ("order_items", "order_payments", "order_reviews")}
    found = order_records({"shop_orders": landed, **nothing}, wanted)
    assert [tuple(r)[:3] for r in found.collect()] == [("shop_orders", None, "x")]
    plan = landed.where(F.col("order_id") == wanted)
    plan.collect()
    scans = [plan._jdf.queryExecution().executedPlan().collectLeaves().apply(0)]
    read = sum(s.metrics().apply("numOutputRows").value() for s in scans)
    assert 1 <= read <= 100_000


def test_live_mart_moves_by_what_changed(spark, sf0001):
    store = new_store(spark, "live")
    feeds = read_feeds(spark, sf0001, ("shop_orders", "order_items"))
    for upto in (0, 1_500_000, 3_000_000, 9_000_000):
        # Items run ahead of their orders by some polls.
        shown = {t: df.where(F.col("batch_id") <= upto + (500_000 if t == "order_items" else 0)) for t, df in feeds.items()}
        served = live_daily_sales(spark, store, shown, OPTIONS)
        assert served.collect() == daily_sales(current_tables(shown)).collect()
    assert DailySalesMart(store).reached()["v"] >= 3


def test_registered_views_show_rows_added_since(spark, sf0001):
    root = new_run_dir(spark, "viewed")
    feeds = read_feeds(spark, sf0001, ("shop_orders", "order_items"))
    for name, df in feeds.items():
        df.write.parquet(f"{root}/{name}.parquet")
    names = register_views(spark, read_feeds(spark, root, tuple(feeds)), ("daily_sales_performance",), prefix="added_")
    total = "select sum(total_product_revenue) from added_view_daily_sales_performance"
    before = spark.sql(total).first()[0]
    feeds["order_items"].withColumn("price", F.lit(Decimal("1.00"))).write.mode("append").parquet(f"{root}/order_items.parquet")
    refresh_views(spark, names)
    assert spark.sql(total).first()[0] > before
