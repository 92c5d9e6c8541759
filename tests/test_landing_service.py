"""What a long-running landing store goes through: backfills between polls,
rewrites beside a running sync, crashes, and sessions in other time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martsync.functions.time import local_now, poll_time
from martsync.operators.checks import look_back_recovery
from martsync.plans.audits import touch_on_update
from martsync.session import new_run_dir
from martsync.sources.feeds import read_feed
from martsync.specs import SPECS
from martsync.streaming import upkeep
from martsync.streaming.backfill import backfill
from martsync.streaming.extract import incremental_extract, look_back_extract
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import RetryPolicy, SyncOptions, sync_table

OPTIONS = SyncOptions(every="0 seconds", retry=RetryPolicy(attempts=1))
SPLIT = 1_000_000


@pytest.fixture(scope="module")
def orders(spark, sf0001):
    return read_feed(spark, sf0001, "shop_orders")


def new_store(spark, label):
    return LandingStore(spark, new_run_dir(spark, label))


def test_a_failed_backfill_changes_nothing(spark, orders, monkeypatch):
    store = new_store(spark, "failed-backfill")
    early = orders.where(F.col("batch_id") <= SPLIT)
    before = sync_table(spark, store, "shop_orders", early, OPTIONS).count()
    mark = store.progress("shop_orders")

    def lost(*_):
        raise OSError("made-up crash before the commit")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="failed after"):
        patch.setattr(store, "write_log", lost)
        backfill(store, "shop_orders", early.limit(50), RetryPolicy(attempts=1))
    assert store.landing("shop_orders").count() == before
    assert store.progress("shop_orders") == mark
    assert sync_table(spark, store, "shop_orders", orders, OPTIONS).count() == orders.count()


def test_backfill_keeps_rejects_and_moves_the_mark(spark, orders):
    store = new_store(spark, "backfill-rejects")
    sync_table(spark, store, "shop_orders", orders, OPTIONS)
    _, last, _ = store.progress("shop_orders")
    low = orders.where("updated_at is not null").orderBy("updated_at").limit(20)
    keyless = low.limit(3).withColumn("order_id", F.lit(None).cast("string"))
    got = backfill(store, "shop_orders", low.unionByName(keyless))
    assert got.count() == 20
    assert store.quarantine("shop_orders").count() == 3
    _, poll, mark = store.progress("shop_orders")
    assert poll == last + 1
    assert mark == low.agg(F.max("updated_at")).first()[0]


def test_a_cycle_committed_while_a_rewrite_starts_counts_once(spark, orders, monkeypatch):
    store = new_store(spark, "rewrite-race")
    sync_table(spark, store, "shop_orders", orders.where(F.col("batch_id") <= SPLIT), OPTIONS)
    progress = store.progress
    other = LandingStore(spark, store.root)

    def overtaken(table):
        known = progress(table)
        sync_table(spark, other, table, orders, OPTIONS)
        return known

    with monkeypatch.context() as patch:
        patch.setattr(store, "progress", overtaken)
        upkeep.compact_small_files(store, "shop_orders")
    assert store.landing("shop_orders").count() == orders.count()


def test_rewrites_work_again_after_a_crash(spark, orders, monkeypatch):
    store = new_store(spark, "rewrite-crash")
    sync_table(spark, store, "shop_orders", orders, OPTIONS)

    def lost(*_):
        raise OSError("made-up crash before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "commit_rewrite", lost)
        upkeep.compact_small_files(store, "shop_orders")
    assert upkeep.compact_small_files(store, "shop_orders").count() == orders.count()


def test_results_do_not_move_with_the_session_zone(spark, orders, sf0001):
    def results():
        store = new_store(spark, "zones")
        early = orders.where(F.col("batch_id") <= SPLIT)
        sync_table(spark, store, "shop_orders", early, OPTIONS)
        sync_table(spark, store, "shop_orders", orders, OPTIONS)
        one = spark.range(1)
        noon = dt.datetime(2026, 8, 14, 5, tzinfo=dt.timezone.utc)
        return (
            store.progress("shop_orders"),
            sorted(r[0] for r in incremental_extract(orders, "updated_at", dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)).select("order_id").collect()),
            one.select(poll_time(F.lit(6)).cast("string"), local_now("Asia/Jakarta", noon).cast("string")).first(),
            one.select(local_now("Asia/Jakarta") - local_now("UTC")).first()[0],
            touch_on_update(spark, sf0001).groupBy("order_status").agg(F.max("updated_at").cast("string").alias("t")).where("order_status = 'canceled'").first()["t"],
        )

    utc = results()
    assert tuple(utc[2]) == ("2025-01-01 00:01:00", "2026-08-14 12:00:00")
    assert utc[3] == dt.timedelta(hours=7)
    assert utc[4] == "2026-08-14 10:00:00"
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        assert results() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_look_back_knows_rows_landed_without_fractions(spark):
    spec = SPECS["shop_orders"]
    bought = dt.datetime(2026, 1, 1, 8, 0, 0, 123456)
    stamp = dt.datetime(2026, 1, 1, 9)

    def made_up(order, poll, updated):
        return tuple({"order_id": order, "order_purchase_timestamp": bought, "updated_at": updated, "batch_id": poll}.get(n) for n in spec.names)

    first = spark.createDataFrame([made_up("a", 1, stamp)], spec.feed_schema())
    store = new_store(spark, "fractions")
    landed = sync_table(spark, store, "shop_orders", first, OPTIONS)
    late = dt.datetime(2026, 1, 1, 8, 50)
    source = spark.createDataFrame([made_up("a", 1, stamp), made_up("b", 2, late)], spec.feed_schema())
    got = look_back_extract(source, landed, "updated_at", stamp, look_back=dt.timedelta(minutes=30))
    assert [r.order_id for r in got.collect()] == ["b"]
    missed = made_up("c", 2, dt.datetime(2026, 1, 1, 8, 30))
    feed = source.unionByName(spark.createDataFrame([missed, made_up("a", 2, stamp), made_up("b", 3, late)], spec.feed_schema()))
    found = look_back_recovery(feed, "shop_orders", dt.timedelta(minutes=30)).collect()
    assert [tuple(r) for r in found] == [("shop_orders", 2, stamp, 1, 1)]
