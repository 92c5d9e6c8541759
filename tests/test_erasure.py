"""Erased people leave no trace in any stored file, and sales stay as they are."""

from pyspark.sql import functions as F

from martsync.operators.marts import daily_sales
from martsync.session import new_run_dir
from martsync.sources.feeds import read_feeds
from martsync.streaming import upkeep
from martsync.streaming.erase import erase_people
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import SyncOptions, sync_table, sync_tables

OPTIONS = SyncOptions(every="0 seconds")


def files_with(spark, root, column, values):
    found = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(root)
    return found.where(F.col(column).isin(values)).count()


def test_erasure_reaches_every_file_and_later_deliveries(spark, sf0001):
    store = LandingStore(spark, new_run_dir(spark, "erasure"))
    feeds = read_feeds(spark, sf0001, ("customers", "shop_orders", "order_reviews", "order_items"))
    commented = feeds["order_reviews"].where("review_comment_message IS NOT NULL").select("order_id")
    people = feeds["customers"].join(feeds["shop_orders"].join(commented, "order_id").select("customer_id"), "customer_id")
    asked = [r[0] for r in people.where("customer_unique_id IS NOT NULL").select("customer_unique_id").distinct().orderBy("customer_unique_id").limit(3).collect()]
    sync_tables(spark, store, feeds, OPTIONS)
    upkeep.compact_small_files(store, "customers")
    sales = daily_sales({t: store.landing(t) for t in ("shop_orders", "order_items")}).collect()
    rows = store.landing("customers").count()
    reviews = store.landing("order_reviews")
    comments = reviews.where("review_comment_message IS NOT NULL").count()

    requests = spark.createDataFrame([(a,) for a in asked], "customer_unique_id string")
    erase_people(store, requests)
    assert files_with(spark, f"{store.root}/landing/customers", "customer_unique_id", asked) == 0
    assert store.landing("customers").count() == rows
    assert 0 < store.landing("order_reviews").where("review_comment_message IS NOT NULL").count() < comments
    assert daily_sales({t: store.landing(t) for t in ("shop_orders", "order_items")}).collect() == sales

    after = sorted(map(repr, store.landing("customers").collect()))
    folders = store.last_rewrite("customers", 0)
    erase_people(store, requests)
    assert sorted(map(repr, store.landing("customers").collect())) == after
    assert store.last_rewrite("customers", 0) == folders

    top = feeds["customers"].agg(F.max("batch_id")).first()[0]
    again = feeds["customers"].where(F.col("customer_unique_id").isin(asked)).withColumn("batch_id", F.lit(top + 1).cast("long"))
    landed = sync_table(spark, store, "customers", feeds["customers"].unionByName(again), OPTIONS)
    assert landed.count() == rows + again.count()
    assert landed.where(F.col("customer_unique_id").isin(asked)).count() == 0
