"""Streaming upsert: a table of current rows, merged with each polled batch.

The table is plain Parquet, partitioned by a hash of the key, so a batch costs the
partitions that it touches. Each batch first saves its merged rows, then notes its last
poll, then overwrites the touched partitions with the saved rows::

    current/<table>/rows/bucket=<b>/   the current rows
    current/<table>/saved/<0 or 1>/    merged rows of the last two batches
    current/<table>/progress/          the last poll of each merged batch

A stream that starts again overwrites the partitions of the last noted batch once more.
That repairs a crash half-way and otherwise changes nothing. While partitions are being
overwritten, another session may find some of them missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martsync.operators.versions import read_latest
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import PolledSource, SyncOptions, TableSync, write_partition

BUCKETS = 256
PROGRESS = "batches long, last_poll long, buckets int"


class Upsert(TableSync):
    """A stream whose every batch replaces rows by newer ones with the same key.

    ``buckets`` is the number of partitions of a new table; an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, store: LandingStore, table: str, source: PolledSource,
                 options: SyncOptions | None = None, buckets: int = BUCKETS):
        super().__init__(spark, store, table, source, options)
        self.spec = store.spec(table)
        self.path = f"{store.root}/current/{table}"
        self.buckets = buckets
        self.repaired = False

    def progress(self) -> tuple[int, int, int]:
        """The number of merged batches, the last poll in them, and the table's partitions."""
        noted = self.store.read(f"{self.path}/progress", StructType.fromDDL(PROGRESS))
        last = noted.agg(F.max(F.struct(*noted.columns)).alias("last")).first()["last"]
        return tuple(last) if last else (0, -1, self.buckets)

    def _partitions(self, folder: str) -> DataFrame:
        return self.store.read(f"{self.path}/{folder}", self.spec.feed_schema().add("bucket", "integer"))

    def _replace(self, batch: int) -> None:
        write_partition(self._partitions(f"saved/{batch % 2}"), f"{self.path}/rows", by="bucket")

    def run_once(self) -> bool:
        """Merges the next polls; False when there are none."""
        batches, after, buckets = self.progress()
        if batches and not self.repaired:
            self._replace(batches)
        self.repaired = True
        last = self.source.next_bound(after, self.options.max_rows_per_trigger, self.options.until_batch)
        if last is None:
            return False
        s = self.spec
        bucket = F.pmod(F.xxhash64(*s.key), F.lit(buckets)).cast("int")
        rows = self.source.window(after, last).select(*s.feed_schema().fieldNames(), bucket.alias("bucket"))
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        known = self._partitions("rows").where(F.col("bucket").isin(touched))
        merged = read_latest(known.unionByName(rows), s.key, s.version, s.poll).repartition("bucket")
        saved = merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket")
        saved.parquet(f"{self.path}/saved/{(batches + 1) % 2}")
        noted = self.spark.createDataFrame([(batches + 1, last, buckets)], PROGRESS)
        noted.coalesce(1).write.mode("append").parquet(f"{self.path}/progress")
        self._replace(batches + 1)
        self.cycles += 1
        return True

    def read(self) -> DataFrame:
        """The current rows."""
        return self._partitions("rows").drop("bucket")


def upsert_table(spark: SparkSession, store: LandingStore, table: str, source: DataFrame,
                 options: SyncOptions | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merges one feed into its table of current rows until it is drained; returns that table."""
    upsert = Upsert(spark, store, table, PolledSource(source), options, buckets)
    upsert.start()
    upsert.wait()
    return upsert.read()
