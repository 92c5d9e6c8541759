from martsync.operators.checks import look_back_recovery
from martsync.sources.feeds import read_feed
from martsync.streaming import upkeep
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import SyncOptions, sync_table


def test_a_rewrite_deals_millions_of_rows_to_several_tasks(spark, sf0001, tmp_path, monkeypatch):
    store = LandingStore(spark, str(tmp_path))
    sync_table(spark, store, "shop_orders", read_feed(spark, sf0001, "shop_orders"), SyncOptions(every="0 seconds"))
    monkeypatch.setattr(upkeep, "_row_estimate", lambda *_: 4_000_000)
    upkeep.compact_latest(store, "shop_orders")
    assert len(list(tmp_path.glob("landing/shop_orders/rewritten/folder=*/*.parquet"))) == 4
