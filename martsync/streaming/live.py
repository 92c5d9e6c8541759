"""The daily sales mart, kept fresh while orders and items stream in.

One stream lands both tables and then moves the mart by what the landed rows changed:
the parts that their orders had in it are taken away, and those they have now are added.
An item that lands before its order is counted once the order lands, since that changes
the order. The mart's parts, a row for each day, are stored after every cycle::

    marts/daily_sales/parts/v=<n>/     the mart after refresh n
    marts/daily_sales/reached/v=<n>/   the last cycle of each table in it; written last
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martsync.operators.marts import current_tables, daily_parts, from_parts
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import PolledSource, SyncOptions, TableSync, write_partition

TABLES = ("shop_orders", "order_items")
#: What the mart reads beside keys and stamps.
USED = {"shop_orders": ("order_status", "order_purchase_timestamp"), "order_items": ("price", "freight_value")}
REACHED = "shop_orders long, order_items long, v long"


class DailySalesMart:
    """The stored parts of the daily mart over the current rows of a store."""

    def __init__(self, store: LandingStore):
        self.store = store
        self.path = f"{store.root}/marts/daily_sales"

    def reached(self) -> dict[str, int | None]:
        """The newest version, and the last cycle of each table that it holds."""
        row = self.store.read(f"{self.path}/reached", StructType.fromDDL(REACHED)).orderBy(F.desc("v")).first()
        return row.asDict() if row else {**dict.fromkeys(TABLES), "v": None}

    def _parts(self, upto: Mapping[str, int | None], orders: DataFrame | None) -> DataFrame:
        """The parts of some orders, or of all, as of the given cycles."""
        tables = {t: self.store.landing(t, upto=-1 if upto[t] is None else upto[t]) for t in TABLES}
        if orders is not None:
            tables = {t: df.join(orders, "order_id", "left_semi") for t, df in tables.items()}
        return daily_parts(current_tables(tables, USED))

    def refresh(self) -> None:
        """Brings the mart up to date with all committed cycles."""
        before = self.reached()
        now = {t: self.store.progress(t)[0] for t in TABLES}
        if before["v"] is not None and all(before[t] == now[t] for t in TABLES):
            return
        if before["v"] is None:
            parts, version = self._parts(now, None), 0
        else:
            version = before["v"] + 1
            landed = [self.store.landed_since(t, before[t], now[t]).select("order_id") for t in TABLES]
            touched = reduce(DataFrame.unionByName, landed).distinct()
            known = self.store.spark.read.parquet(f"{self.path}/parts/v={before['v']}")
            amounts = [c for c in known.columns if c != "order_date"]
            gone = self._parts(before, touched).select("order_date", *[(-F.col(c)).alias(c) for c in amounts])
            moved = known.unionByName(gone).unionByName(self._parts(now, touched)).groupBy("order_date").agg(*[F.sum(c).alias(c) for c in amounts])
            # A sum over no amounts is NULL, not 0.
            exact = {c: F.when(F.col(f"{c}_count") > 0, F.col(c)) if f"{c}_count" in amounts else F.col(c) for c in amounts}
            parts = moved.where("orders > 0").select("order_date", *[v.cast(known.schema[c].dataType).alias(c) for c, v in exact.items()])
        parts.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/parts/v={version}")
        reached = self.store.spark.range(1).select(*[F.lit(now[t]).cast("long").alias(t) for t in TABLES], F.lit(version).cast("long").alias("v"))
        write_partition(reached, f"{self.path}/reached", by="v")

    def read(self) -> DataFrame:
        """The mart as of the last refresh."""
        return from_parts(self.store.spark.read.parquet(f"{self.path}/parts/v={self.reached()['v']}"))


class LiveDailySales(TableSync):
    """A stream whose every batch lands new polls of both tables, then refreshes the mart."""

    def __init__(self, spark: SparkSession, store: LandingStore, sources: Mapping[str, DataFrame], options: SyncOptions | None = None):
        super().__init__(spark, store, "daily_sales", None, options)
        self.syncs = [TableSync(spark, store, t, PolledSource(df), options) for t, df in sources.items()]
        self.mart = DailySalesMart(store)

    def run_once(self) -> bool:
        """Runs one cycle of each table; False when neither had anything new."""
        landed = [s.run_once() for s in self.syncs]
        self.mart.refresh()
        return any(landed)


def live_daily_sales(spark: SparkSession, store: LandingStore, sources: Mapping[str, DataFrame], options: SyncOptions | None = None) -> DataFrame:
    """Lands both tables until they are drained; returns the mart, which was served after every cycle."""
    live = LiveDailySales(spark, store, sources, options)
    live.start()
    live.wait()
    return live.mart.read()
