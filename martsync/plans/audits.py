"""Check and current-state jobs over the feeds' append-only copies."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.functions.time import local_now
from martsync.operators import checks, history
from martsync.operators.conform import touch_on_update as _touch
from martsync.operators.versions import read_latest_spec
from martsync.sources.feeds import read_feed, read_feeds
from martsync.specs import KEYED_TABLES, SPECS
from martsync.streaming.extract import incremental_extract as _extract

EXTRACT_AFTER = _dt.datetime(2025, 6, 1)
EXTRACT_UPTO = _dt.datetime(2025, 6, 2)
UPDATE_AT = _dt.datetime(2026, 8, 14, 3, tzinfo=_dt.timezone.utc)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every table, repeats, versions and NULLs included."""
    return checks.table_row_counts(read_feeds(spark, root))


def reconcile_latest_counts(spark: SparkSession, root: str) -> DataFrame:
    """How far updates and repeats inflate each keyed table's copy."""
    return checks.latest_vs_landed(read_feeds(spark, root, KEYED_TABLES))


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by more than one row of a keyed copy."""
    return checks.duplicate_keys(read_feeds(spark, root, KEYED_TABLES))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References of current rows that point at no current row."""
    return checks.orphan_references(read_feeds(spark, root, KEYED_TABLES))


def late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Polls that delivered rows a strict greater-than-mark extract would miss."""
    frames = [checks.late_rows(df, n) for n, df in read_feeds(spark, root).items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def sync_delay_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How long changes of each table took to arrive, per day, against the promised ten seconds."""
    frames = [history.sync_delays(df, SPECS[n]) for n, df in read_feeds(spark, root).items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each order had each status."""
    return history.status_periods(read_feed(spark, root, "shop_orders"))


def touch_on_update(spark: SparkSession, root: str, instant: _dt.datetime = UPDATE_AT, zone: str = "Asia/Jakarta") -> DataFrame:
    """Current orders after one update cancels the unavailable ones and stamps every order it matches."""
    closed = F.col("order_status").isin("unavailable", "canceled")
    return _touch(latest_shop_orders(spark, root), closed, {"order_status": F.lit("canceled")}, local_now(zone, instant))


def incremental_extract(
    spark: SparkSession,
    root: str,
    after: _dt.datetime = EXTRACT_AFTER,
    upto: _dt.datetime = EXTRACT_UPTO,
) -> DataFrame:
    """The orders changed in one window of source stamps, as one poll pulls them."""
    return _extract(read_feed(spark, root, "shop_orders"), "updated_at", after, upto)


def _latest(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        s = SPECS[table]
        df = read_latest_spec(read_feed(spark, root, s), s)
        return df.select(*[F.col(c.name).cast(c.landing_type if c.unsigned else c.feed_type)
                           for c in s.all_columns])

    job.__name__ = f"latest_{table}"
    job.__doc__ = f"The newest version of every {table} key, values as delivered."
    return job


latest_shop_orders = _latest("shop_orders")
latest_order_items = _latest("order_items")
latest_order_payments = _latest("order_payments")
latest_order_reviews = _latest("order_reviews")
latest_customers = _latest("customers")
latest_products = _latest("products")
latest_sellers = _latest("sellers")
latest_category_translation = _latest("product_category_name_translation")
