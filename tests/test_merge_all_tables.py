"""The merge of all keyed tables to their newest versions."""

from collections import Counter

from martsync.plans.upkeep import compact_latest_all
from martsync.sources.feeds import read_feed
from martsync.specs import KEYED_TABLES, SPECS
from martsync.streaming.store import LandingStore


def test_landed_rows_are_counted_without_reading_the_tables(spark, tmp_path, monkeypatch):
    """One order comes twice and once more with a later stamp; a review without an id is refused; the other tables are empty."""
    row = lambda table, **values: tuple(values.get(n) for n in SPECS[table].feed_schema().names)
    order = dict(order_id="a", customer_id="c", order_status="new", batch_id=0)
    rows = {"shop_orders": [order, order, order | {"batch_id": 3}], "order_reviews": [dict(order_id="a", batch_id=0)]}
    for table in KEYED_TABLES:
        found = [row(table, **values) for values in rows.get(table, [])]
        spark.createDataFrame(found, SPECS[table].feed_schema()).write.parquet(f"{tmp_path}/{table}.parquet")
    assert read_feed(spark, str(tmp_path), "shop_orders").count() == 3
    reads, landing = Counter(), LandingStore.landing
    monkeypatch.setattr(LandingStore, "landing", lambda self, table, *a, **kw: reads.update([table]) or landing(self, table, *a, **kw))
    merged = {r.table_name: (r.rows_before, r.rows_after) for r in compact_latest_all(spark, str(tmp_path)).collect()}
    assert merged == dict.fromkeys(KEYED_TABLES, (0, 0)) | {"shop_orders": (3, 1)}
    assert reads["shop_orders"] == 2  # to rewrite the table, and to return it
