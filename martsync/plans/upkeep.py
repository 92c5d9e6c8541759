"""Upkeep jobs over a freshly synced landing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.operators.versions import read_latest_spec
from martsync.plans.sync import _options, _store, _union
from martsync.sources.feeds import read_feed, read_feeds
from martsync.specs import KEYED_TABLES, SPECS
from martsync.streaming import upkeep
from martsync.streaming.sync import sync_table, sync_tables

RESUME_STOP_BATCH = 2099520  # the poll of 2025-09-01 00:00:00
RATE_LIMIT_ROWS = 100_000


def resume_after_stop(spark: SparkSession, root: str, stop_batch: int = RESUME_STOP_BATCH) -> DataFrame:
    """Syncs orders up to ``stop_batch``, stops, then resumes over the whole feed."""
    store = _store(spark, "resume")
    feed = read_feed(spark, root, "shop_orders")
    sync_table(spark, store, "shop_orders", feed, _options(until_batch=stop_batch))
    return sync_table(spark, store, "shop_orders", feed, _options())


def rate_limited_sync(spark: SparkSession, root: str, cap: int = RATE_LIMIT_ROWS) -> DataFrame:
    """The geolocation sync with at most ``cap`` delivered rows per trigger."""
    store = _store(spark, "rate-limited")
    feed = read_feed(spark, root, "geolocation")
    return sync_table(spark, store, "geolocation", feed, _options(max_rows_per_trigger=cap))


def compact_small_files(spark: SparkSession, root: str) -> DataFrame:
    """Syncs orders, then merges its small per-cycle files into sorted ones."""
    store = _store(spark, "compact")
    sync_table(spark, store, "shop_orders", read_feed(spark, root, "shop_orders"), _options())
    return upkeep.compact_small_files(store, "shop_orders")


def compact_latest_all(spark: SparkSession, root: str) -> DataFrame:
    """Syncs the eight keyed tables and rewrites each to its newest versions."""
    store = _store(spark, "compact-latest")
    sync_tables(spark, store, read_feeds(spark, root, KEYED_TABLES), _options())
    # The log has counted the rows of all eight tables: eight rows reach the driver.
    landed = store.logs(KEYED_TABLES).groupBy("table_name").agg(F.sum("rows_landed").alias("n"))
    counts = dict.fromkeys(KEYED_TABLES, 0) | {r["table_name"]: r["n"] for r in landed.collect()}
    rewritten = upkeep.compact_latest_tables(store, KEYED_TABLES)
    return _union([
        rewritten[t].agg(F.count(F.lit(1)).alias("rows_after")).select(
            F.lit(t).alias("table_name"), F.lit(counts[t]).cast("long").alias("rows_before"), "rows_after"
        )
        for t in KEYED_TABLES
    ])


def deduplicate_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Syncs geolocation, then collapses identical rows on request."""
    store = _store(spark, "dedup-geo")
    sync_table(spark, store, "geolocation", read_feed(spark, root, "geolocation"), _options())
    return upkeep.deduplicate(store, "geolocation")


def evolve_landing_schema(spark: SparkSession, root: str) -> DataFrame:
    """Syncs orders, then widens its landing table by ``order_channel``."""
    store = _store(spark, "evolve")
    sync_table(spark, store, "shop_orders", read_feed(spark, root, "shop_orders"), _options())
    upkeep.evolve_schema(store, "shop_orders", "order_channel", "string")
    return store.landing("shop_orders")


def backfill_resync(spark: SparkSession, root: str) -> DataFrame:
    """Resets the orders copy and reloads it from a full snapshot of the source."""
    from martsync.streaming.backfill import backfill

    store = _store(spark, "backfill")
    feed = read_feed(spark, root, "shop_orders")
    sync_table(spark, store, "shop_orders", feed, _options())
    snapshot = read_latest_spec(feed, SPECS["shop_orders"])
    return backfill(store, "shop_orders", snapshot)
