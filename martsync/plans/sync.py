"""Sync jobs: stream each feed into a fresh landing store and report on it.

Every job works in a new folder under the session's checkpoint directory,
drains the feed it reads, and returns what landed, read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsync.functions.time import poll_time
from martsync.operators.conform import REASON
from martsync.operators.lookup import ORDER_TABLES, order_records
from martsync.session import new_run_dir
from martsync.sources.feeds import read_feed, read_feeds
from martsync.specs import SPECS, TABLE_NAMES
from martsync.streaming import update_time
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import PolledSource, SyncOptions, sync_table, sync_tables

DRAIN = "0 seconds"


def _store(spark: SparkSession, label: str) -> LandingStore:
    return LandingStore(spark, new_run_dir(spark, label))


def _options(**kw) -> SyncOptions:
    kw.setdefault("every", DRAIN)
    return SyncOptions(**kw)


def sync_one(spark: SparkSession, root: str, table: str, **options) -> DataFrame:
    """Streams one feed into a new landing table and returns that table."""
    store = _store(spark, f"sync-{table}")
    return sync_table(spark, store, table, read_feed(spark, root, table), _options(**options))


def _sync_job(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return sync_one(spark, root, table)

    job.__name__ = f"sync_{table}"
    job.__doc__ = f"Near-real-time copy of the {table} feed into its landing table."
    return job


sync_shop_orders = _sync_job("shop_orders")
sync_order_items = _sync_job("order_items")
sync_order_payments = _sync_job("order_payments")
sync_order_reviews = _sync_job("order_reviews")
sync_customers = _sync_job("customers")
sync_products = _sync_job("products")
sync_sellers = _sync_job("sellers")
sync_geolocation = _sync_job("geolocation")
sync_category_translation = _sync_job("product_category_name_translation")


def sync_all(spark: SparkSession, root: str, label: str, **options) -> LandingStore:
    """Streams all nine feeds side by side into one new store."""
    store = _store(spark, label)
    sync_tables(spark, store, read_feeds(spark, root), _options(**options))
    return store


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _table_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in TABLE_NAMES], "table_name string")


def sync_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Final state of each of the nine syncs run side by side."""
    store = sync_all(spark, root, "sync-all")
    landed = _union(
        [store.landing(t).agg(F.count(F.lit(1)).alias("rows_landed")).select(
            F.lit(t).alias("table_name"), "rows_landed") for t in TABLE_NAMES]
    )
    logs = store.logs(TABLE_NAMES).groupBy("table_name").agg(
        F.sum("rows_rejected").alias("rows_rejected"),
        F.max("watermark").alias("watermark"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return landed.join(logs, "table_name", "left").select(
        "table_name",
        "rows_landed",
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
        "watermark",
        "last_batch_id",
    )


def first_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Lands the initial snapshot (poll 0) of all nine feeds and reports it."""
    store = sync_all(spark, root, "first-load", until_batch=0)
    logs = store.logs(TABLE_NAMES).where(F.col("batch_id") == 0)
    return _table_names(spark).join(logs, "table_name", "left").select(
        "table_name",
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce("rows_landed", F.lit(0)).cast("long").alias("rows_landed"),
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
        "watermark",
    )


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows against landed and quarantined rows, per table."""
    from martsync.operators.checks import reconcile_counts, table_row_counts

    store = sync_all(spark, root, "reconcile")
    source = table_row_counts(read_feeds(spark, root))
    landing = table_row_counts({t: store.landing(t) for t in TABLE_NAMES})
    rejected = table_row_counts({t: store.quarantine(t) for t in TABLE_NAMES})
    return reconcile_counts(source, landing, rejected)


def sync_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """The high-water mark of each table after each poll, from the sync log."""
    store = sync_all(spark, root, "watermarks")
    return store.logs(TABLE_NAMES).select(
        "table_name", "batch_id", F.col("rows_read").alias("rows_delivered"), "watermark"
    )


def sync_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Throughput and error counts of every poll, from the sync log."""
    store = sync_all(spark, root, "metrics")
    return store.logs(TABLE_NAMES).select(
        "table_name", "batch_id", "rows_read", "rows_landed", "rows_rejected",
        "min_updated_at", "max_updated_at", "null_stamped",
    )


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per table, poll and reason, from the quarantine."""
    store = sync_all(spark, root, "quarantine")
    return _union(
        [
            store.quarantine(t)
            .groupBy(F.col("batch_id"), F.col(REASON).alias("reason"))
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
            .select(F.lit(t).alias("table_name"), "batch_id", "reason", "rejected_rows")
            for t in TABLE_NAMES
        ]
    )


def landing_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each landed poll traced to its poll time and stamp range."""
    store = sync_all(spark, root, "lineage")
    return store.logs(TABLE_NAMES).where(F.col("rows_landed") > 0).select(
        "table_name",
        "batch_id",
        poll_time("batch_id").alias("polled_at"),
        "rows_landed",
        F.col("landed_min_updated_at").alias("min_updated_at"),
        F.col("landed_max_updated_at").alias("max_updated_at"),
        "late_rows",
    )


def sync_by_update_time(spark: SparkSession, root: str) -> DataFrame:
    """Keeps all nine copies current by update time; reports what each table's polls landed and missed."""
    store, feeds = _store(spark, "update-time"), read_feeds(spark, root)
    update_time.sync_by_update_time(spark, store, feeds, _options())
    return _union([update_time.sync_report(store, t, df) for t, df in feeds.items()])


def look_back_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Lands all tables by update time; reports per poll the late rows recovered by looking back, and those missed."""
    store, feeds = _store(spark, "look-back"), read_feeds(spark, root)
    update_time.sync_by_update_time(spark, store, feeds, _options())
    return _union([update_time.recovery_report(store, t, df) for t, df in feeds.items()])


def look_up_order(spark: SparkSession, root: str, order_id: str | None = None) -> DataFrame:
    """Everything the copy holds about one order; about the one that sorts last if none is given."""
    store, feeds = _store(spark, "look-up"), read_feeds(spark, root, ORDER_TABLES)
    sync_tables(spark, store, feeds, _options())
    wanted = order_id or feeds["shop_orders"].agg(F.max("order_id")).first()[0]
    return order_records({t: store.landing(t) for t in feeds}, wanted)
