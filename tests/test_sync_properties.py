"""Properties of the sync: any split into cycles, replays, crashes and retries
land the same rows exactly once."""

import os

import pytest
from pyspark.sql import functions as F

from martsync.operators.conform import FieldMappingError, translate_field_names
from martsync.operators.versions import read_latest_spec
from martsync.session import new_run_dir
from martsync.sources.feeds import read_feed
from martsync.specs import SPECS
from martsync.streaming import upkeep
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import PolledSource, RetryPolicy, SyncError, SyncOptions, sync_table
from martsync.streaming.upsert import Upsert, upsert_table

FAST = dict(every="0 seconds", retry=RetryPolicy(attempts=3, first_wait=0.01))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def orders(spark, sf0001):
    return read_feed(spark, sf0001, "shop_orders")


@pytest.fixture(scope="module")
def expected(spark, orders):
    store = LandingStore(spark, new_run_dir(spark, "expected"))
    return _rows(sync_table(spark, store, "shop_orders", orders, SyncOptions(**FAST)))


def test_any_cap_lands_the_same_rows(spark, orders, expected):
    store = LandingStore(spark, new_run_dir(spark, "capped"))
    cap = 60
    got = sync_table(spark, store, "shop_orders", orders,
                     SyncOptions(max_rows_per_trigger=cap, **FAST))
    assert _rows(got) == expected
    per_cycle = store.log("shop_orders").groupBy("cycle").agg(
        F.sum("rows_read").alias("n"), F.count(F.lit(1)).alias("polls")).collect()
    assert len(per_cycle) > 2
    assert all(r.n <= cap or r.polls == 1 for r in per_cycle)


def test_rerun_and_replay_add_nothing(spark, orders, expected):
    store = LandingStore(spark, new_run_dir(spark, "rerun"))
    sync_table(spark, store, "shop_orders", orders, SyncOptions(**FAST))
    again = sync_table(spark, store, "shop_orders", orders.unionByName(orders), SyncOptions(**FAST))
    assert _rows(again) == expected


def test_crash_before_commit_then_restart(spark, orders, expected):
    store = LandingStore(spark, new_run_dir(spark, "crash"))

    def crash(table, cycle, attempt, stage):
        if cycle >= 0 and stage == "before_commit":
            raise OSError("made-up crash after the data write")

    with pytest.raises(SyncError):
        sync_table(spark, store, "shop_orders", orders,
                   SyncOptions(max_rows_per_trigger=200, fault=crash,
                               every="0 seconds", retry=RetryPolicy(attempts=1)))
    partial = store.landing("shop_orders").count()
    assert partial < len(expected)
    got = sync_table(spark, store, "shop_orders", orders, SyncOptions(**FAST))
    assert _rows(got) == expected


def test_exhausted_retries_stop_and_land_nothing(spark, orders):
    store = LandingStore(spark, new_run_dir(spark, "exhaust"))

    def always(table, cycle, attempt, stage):
        if stage == "before_write":
            raise OSError("made-up write failure")

    with pytest.raises(SyncError):
        sync_table(spark, store, "shop_orders", orders, SyncOptions(fault=always, **FAST))
    assert store.landing("shop_orders").count() == 0
    outcomes = [r.outcome for r in store.attempts("shop_orders").orderBy("attempt").collect()]
    assert outcomes == ["retrying", "retrying", "failed"]


def test_compaction_keeps_latest_reads(spark, orders):
    store = LandingStore(spark, new_run_dir(spark, "compact"))
    landed = sync_table(spark, store, "shop_orders", orders, SyncOptions(**FAST))
    before = _rows(read_latest_spec(landed, SPECS["shop_orders"]))
    after = upkeep.compact_latest(store, "shop_orders")
    assert _rows(after) == before
    assert _rows(read_latest_spec(after, SPECS["shop_orders"])) == before


def test_sync_after_compaction_neither_loses_nor_doubles(spark, orders, expected):
    store = LandingStore(spark, new_run_dir(spark, "compact-then-sync"))
    first = orders.where("batch_id <= 1000000")
    sync_table(spark, store, "shop_orders", first, SyncOptions(**FAST))
    upkeep.compact_small_files(store, "shop_orders")
    got = sync_table(spark, store, "shop_orders", orders, SyncOptions(**FAST))
    assert _rows(got) == expected


def test_compaction_spreads_a_hot_key_over_files(spark, orders):
    # A third of the rows are made to share one order id, as a hot key would.
    hot = orders.withColumn(
        "order_id",
        F.when(F.abs(F.hash("order_id")) % 3 == 0, F.lit("hot-order")).otherwise(F.col("order_id")),
    )
    store = LandingStore(spark, new_run_dir(spark, "hot-key"))
    landed = _rows(sync_table(spark, store, "shop_orders", hot, SyncOptions(**FAST)))
    n_hot = sum(1 for r in landed if r[0] == "hot-order")
    assert n_hot > 20
    after = upkeep.compact_small_files(store, "shop_orders", rows_per_file=max(1, len(landed) // 6))
    assert _rows(after) == landed
    files = after.where(F.col("order_id") == "hot-order").select(F.input_file_name()).distinct().count()
    assert files > 1


def test_widened_schema_keeps_rows_and_fills_later_batches(spark, orders):
    store = LandingStore(spark, new_run_dir(spark, "evolve"))
    early = orders.where("batch_id <= 1000000")
    sync_table(spark, store, "shop_orders", early, SyncOptions(**FAST))
    n = store.landing("shop_orders").count()
    upkeep.evolve_schema(store, "shop_orders", "order_channel", "string")
    later = orders.withColumn("order_channel", F.when(F.col("batch_id") % 2 == 0, F.lit("web")))
    wide = sync_table(spark, store, "shop_orders", later, SyncOptions(**FAST))
    assert wide.columns[-1] == "order_channel"
    old = wide.where("batch_id <= 1000000")
    assert old.count() == n and old.where("order_channel IS NOT NULL").count() == 0
    new = wide.where("batch_id > 1000000")
    assert new.where("order_channel = 'web'").count() == new.where("batch_id % 2 = 0").count()


def test_ambiguous_or_missing_fields_fail_the_batch(spark, orders):
    with pytest.raises(FieldMappingError):
        translate_field_names(orders.withColumn("OrderId", F.col("order_id")), SPECS["shop_orders"])
    with pytest.raises(FieldMappingError):
        translate_field_names(orders.drop("order_id"), SPECS["shop_orders"])


def test_rejects_are_quarantined_with_reason(spark, sf001):
    store = LandingStore(spark, new_run_dir(spark, "reviews"))
    feed = read_feed(spark, sf001, "order_reviews")
    landed = sync_table(spark, store, "order_reviews", feed, SyncOptions(**FAST))
    q = store.quarantine("order_reviews")
    assert landed.count() + q.count() == feed.count()
    reasons = {r.reject_reason for r in q.select("reject_reason").distinct().collect()}
    assert reasons <= {"review_id", "order_id"}
    assert landed.where("review_id IS NULL OR order_id IS NULL").count() == 0


def test_upsert_over_many_batches_equals_latest_read(spark, orders):
    store = LandingStore(spark, new_run_dir(spark, "upsert-batches"))
    options = SyncOptions(**FAST | {"max_rows_per_trigger": 150})
    got = upsert_table(spark, store, "shop_orders", orders, options, buckets=4)
    assert _rows(got) == _rows(read_latest_spec(orders, SPECS["shop_orders"]))
    again = Upsert(spark, store, "shop_orders", PolledSource(orders), options, buckets=7)
    batches, last, buckets = again.progress()
    assert batches > 2 and buckets == 4 and last == orders.agg(F.max("batch_id")).first()[0]


@pytest.mark.parametrize("lost", ["before the batch is noted", "before its partitions are replaced"])
def test_upsert_resumes_after_a_crash(spark, orders, monkeypatch, lost):
    store = LandingStore(spark, new_run_dir(spark, "upsert-crash"))
    early = PolledSource(orders.where("batch_id <= 1000000"))
    assert Upsert(spark, store, "shop_orders", early, buckets=4).run_once()
    stopped = Upsert(spark, store, "shop_orders", PolledSource(orders), buckets=4)
    stopped.repaired = True

    def crash(*_args, **_kw):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        if lost == "before the batch is noted":
            patch.setattr(spark, "createDataFrame", crash)
        else:
            patch.setattr(stopped, "_replace", crash)
        stopped.run_once()
    got = upsert_table(spark, store, "shop_orders", orders, SyncOptions(**FAST))
    assert _rows(got) == _rows(read_latest_spec(orders, SPECS["shop_orders"]))


def test_cycle_landing_nothing_after_a_rewrite(spark, orders):
    store = LandingStore(spark, new_run_dir(spark, "empty-cycle"))
    sync_table(spark, store, "shop_orders", orders, SyncOptions(**FAST))
    upkeep.compact_small_files(store, "shop_orders")
    before = _rows(store.landing("shop_orders"))
    top = orders.agg(F.max("batch_id")).first()[0]
    # Made-up rows without an order id: the whole cycle goes to quarantine.
    keyless = orders.limit(3).withColumn("order_id", F.lit(None).cast("string")).withColumn(
        "batch_id", F.lit(top + 1).cast("long"))
    got = sync_table(spark, store, "shop_orders", orders.unionByName(keyless), SyncOptions(**FAST))
    assert _rows(got) == before
    assert store.quarantine("shop_orders").count() >= 3


def test_a_backlog_is_counted_once(orders):
    source = PolledSource(orders)
    whole = PolledSource(orders).next_bound(-1, None, None)
    bounds = [source.next_bound(-1, 150, None)]
    counted = source.counts
    while (bound := source.next_bound(bounds[-1], 150, whole - 1)) is not None and source.counts is counted:
        assert bound > bounds[-1]
        bounds.append(bound)
    assert len(bounds) > 2
    assert source.next_bound(bounds[-1], 150, None) == whole
    assert source.next_bound(whole, 150, None) is None and source.counts is None
