"""The landing store: append-only landing tables, quarantine and sync log, as plain
Parquet folders under one root.

Layout per table::

    landing/<table>/cycles/cycle=<c>/        rows landed by one sync cycle
    landing/<table>/rewritten/folder=<f>/    the table rewritten, as compaction does
    quarantine/<table>/cycle=<c>/            rejected rows, whole, with a reason
    log/<table>/cycle=<c>/                   one row per poll of the cycle
    attempts/<table>/cycle=<c>/attempt=<n>/  outcome of each write attempt
    erased/<table>/                          keys whose personal data must stay blank
    added_columns/<table>/                   an empty file with the columns added to the table
    checkpoints/<name>/                      Structured Streaming progress

A cycle's data is written with dynamic partition overwrite, so writing the
same cycle again replaces it. The log row is written last and commits the
cycle: readers see only committed cycles, so a failed or repeated attempt is
never visible and never doubles a batch. Cycles of a table are numbered 0, 1,
2, ... whoever writes them: polls, change files or a backfill. A rewrite adds
a row to the log of the last cycle it holds, which points readers to its folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsync.operators.personal import PERSONAL
from martsync.specs import SPECS, ColumnSpec, TableSpec

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_landed", T.LongType()),
        T.StructField("min_updated_at", T.TimestampNTZType()),
        T.StructField("max_updated_at", T.TimestampNTZType()),
        T.StructField("null_stamped", T.LongType()),
        T.StructField("landed_min_updated_at", T.TimestampNTZType()),
        T.StructField("landed_max_updated_at", T.TimestampNTZType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("watermark", T.TimestampNTZType()),
        T.StructField("cycle_lo", T.LongType()),
        T.StructField("cycle_hi", T.LongType()),
        T.StructField("source_epoch", T.LongType()),
        T.StructField("resets", T.BooleanType()),
        T.StructField("rewritten_to", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("cycle", T.LongType()),
    ]
)

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("wait_seconds", T.DoubleType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("cycle", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


class LandingStore:
    """Landing tables and their bookkeeping under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths
    def cycles_path(self, table: str) -> str:
        return f"{self.root}/landing/{table}/cycles"

    def rewrites_path(self, table: str) -> str:
        return f"{self.root}/landing/{table}/rewritten"

    def rewritten_path(self, table: str, folder: str) -> str:
        return f"{self.rewrites_path(table)}/folder={folder}"

    def erased_path(self, table: str) -> str:
        return f"{self.root}/erased/{table}"

    def quarantine_path(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    def log_path(self, table: str) -> str:
        return f"{self.root}/log/{table}"

    def attempts_path(self, table: str) -> str:
        return f"{self.root}/attempts/{table}"

    def added_columns_path(self, table: str) -> str:
        return f"{self.root}/added_columns/{table}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def read(self, path: str, schema: T.StructType) -> DataFrame:
        """The table at ``path``; empty until something is written there."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # schema
    def spec(self, table: str) -> TableSpec:
        """The table's spec, widened by every column added since it was created."""
        path = self.added_columns_path(table)
        if not path_exists(self.spark, path):
            return SPECS[table]
        added = self.spark.read.option("mergeSchema", "true").parquet(path).schema
        return SPECS[table].with_columns(*[ColumnSpec(c.name, c.dataType, c.dataType) for c in added])

    def add_column(self, table: str, name: str, type_ddl: str) -> TableSpec:
        """Widens the table in place: old files read the new column as NULL."""
        current = self.spec(table)
        if name in current.names:
            return current
        added = T.StructType([T.StructField(c.name, c.landing_type) for c in current.extra]).add(name, T.DataType.fromDDL(type_ddl))
        self.spark.createDataFrame([], added).write.mode("append").parquet(self.added_columns_path(table))
        return self.spec(table)

    # log
    def log(self, table: str) -> DataFrame:
        """Committed poll records of a table."""
        return self.read(self.log_path(table), LOG_SCHEMA).where("rewritten_to IS NULL").drop("rewritten_to")

    def logs(self, tables) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b), [self.log(t) for t in tables])

    def progress(self, table: str) -> tuple[int | None, int | None, object]:
        """(last committed cycle, the largest poll landed, the current watermark)."""
        row = self.log(table).agg(
            F.max("cycle").alias("c"),
            F.max("cycle_hi").alias("hi"),
            F.max(F.struct("cycle", "watermark"))["watermark"].alias("w"),
        ).first()
        return row["c"], row["hi"], row["w"]

    def next_cycle(self, table: str) -> int:
        """The number of the cycle that follows the last committed one."""
        committed, _, _ = self.progress(table)
        return 0 if committed is None else committed + 1

    def write_log(self, table: str, rows: DataFrame) -> None:
        """Commits a cycle: its poll records, written as one small file."""
        names = [c for c in LOG_SCHEMA.fieldNames() if c != "rewritten_to"]
        rows.select(*names).coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("cycle").parquet(self.log_path(table))

    def record_attempt(
        self, table: str, cycle: int, attempt: int, outcome: str, error: str | None, wait: float
    ) -> None:
        import datetime as _dt

        df = self.spark.createDataFrame(
            [(table, outcome, error, wait, _dt.datetime.now(_dt.timezone.utc), cycle, attempt)],
            ATTEMPT_SCHEMA,
        )
        df.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "cycle", "attempt"
        ).parquet(self.attempts_path(table))

    # rewrites
    def commit_rewrite(self, table: str, cycle: int, folder: str) -> None:
        """From now on ``folder`` is read in place of the cycles up to ``cycle``."""
        row = self.spark.range(1).select(
            F.lit(table).alias("table_name"), F.lit(folder).alias("rewritten_to"),
            F.current_timestamp().alias("committed_at"), F.lit(cycle).cast("long").alias("cycle"),
        )
        row.coalesce(1).write.mode("append").partitionBy("cycle").parquet(self.log_path(table))

    def last_rewrite(self, table: str, since: int, upto: int | None = None) -> tuple[int, str] | None:
        """The last cycle and the folder of the newest rewrite that ends between two cycles."""
        found = self.read(self.log_path(table), LOG_SCHEMA).where(F.col("rewritten_to").isNotNull() & (F.col("cycle") >= since))
        if upto is not None:
            found = found.where(F.col("cycle") <= upto)
        row = found.orderBy(F.desc("cycle"), F.desc("committed_at")).select("cycle", "rewritten_to").first()
        return tuple(row) if row else None

    # reads
    def landing(self, table: str, spec: TableSpec | None = None, upto: int | None = None) -> DataFrame:
        """The landing table as readers see it, or as it was after cycle ``upto``.

        The latest rewrite plus the committed cycles after it, in landing types.
        A backfill starts the table anew: what was landed before it is not read.
        """
        s = spec or self.spec(table)
        schema = s.landing_schema()
        log = self.log(table)
        if upto is not None:
            log = log.where(F.col("cycle") <= upto)
        start = log.where("resets").agg(F.max("cycle").alias("c")).first()["c"] or 0
        after, folder = self.last_rewrite(table, start, upto) or (start - 1, None)
        parts = [self.read(self.rewritten_path(table, folder), schema)] if folder else []
        # Cycles are read by the folder names the log gives, so neither older
        # cycles nor what a failed attempt left behind is ever listed.
        if paths := self._landed_paths(table, log.where(F.col("cycle") > after)):
            parts.append(self.spark.read.schema(schema).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(lambda a, b: a.unionByName(b), parts).select(*s.names)

    def _landed_paths(self, table: str, log: DataFrame) -> list[str]:
        landed = log.groupBy("cycle").agg(F.sum("rows_landed").alias("n")).where("n > 0")
        return [f"{self.cycles_path(table)}/cycle={r['cycle']}" for r in landed.select("cycle").collect()]

    def landed_since(self, table: str, after: int | None, upto: int | None) -> DataFrame:
        """The rows landed by the cycles after ``after`` up to ``upto``, and by no other."""
        schema = self.spec(table).landing_schema()
        new = self.log(table).where((F.col("cycle") > F.lit(-1 if after is None else after)) & (F.col("cycle") <= F.lit(-1 if upto is None else upto)))
        paths = self._landed_paths(table, new)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def quarantine(self, table: str) -> DataFrame:
        """Committed rejected rows of a table, whole, with their reason."""
        from martsync.operators.conform import REASON

        s = self.spec(table)
        schema = s.feed_schema().add(T.StructField(REASON, T.StringType())).add(
            T.StructField("cycle", T.LongType())
        )
        rejecting = self.log(table).where("rows_rejected > 0").select("cycle").distinct()
        return self.read(self.quarantine_path(table), schema).join(rejecting, "cycle", "left_semi").drop("cycle")

    def erased(self, table: str) -> DataFrame:
        """The keys of a table whose personal data must stay blank, each once."""
        return self.read(self.erased_path(table), T.StructType().add(PERSONAL[table][0], T.StringType())).distinct()

    def attempts(self, table: str) -> DataFrame:
        return self.read(self.attempts_path(table), ATTEMPT_SCHEMA)
