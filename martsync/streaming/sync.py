"""Incremental sync of one change feed into its landing table.

A Structured Streaming query is the sync's clock: each trigger (every 10
seconds in service, back to back when draining a backlog) runs one sync
cycle inside ``foreachBatch``:

1. plan the cycle: the next whole polls after the last committed one, up to
   a cap on delivered rows (a single poll above the cap is taken alone);
2. extract those polls from the source, with the bound pushed to the scan;
3. conform them, split off rejects with their reason;
4. write the landing rows and the quarantine for the cycle (dynamic
   partition overwrite: a retry or a replay replaces, never adds);
5. commit: append one sync-log row per poll with its counts and watermark.

A write that fails is retried with growing waits. Progress lives in the sync
log, so a restarted query resumes after the last committed cycle and re-reads
nothing it committed. Table data never passes through the driver; the driver
only receives the cycle bounds.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from martsync.functions.running import running_max
from martsync.functions.time import wall_clock
from martsync.operators.checks import batch_metrics
from martsync.operators.conform import REASON, conform_types, translate_field_names, with_reject_reason
from martsync.operators.personal import PERSONAL, blanked
from martsync.specs import TableSpec
from martsync.streaming.store import LandingStore, path_exists

DEFAULT_MAX_ROWS_PER_TRIGGER = 1_000_000


class SyncError(RuntimeError):
    """A cycle that could not be landed after its last attempt."""


@dataclasses.dataclass(frozen=True)
class RetryPolicy:
    """Bounded retries of a cycle's writes with exponentially growing waits."""

    attempts: int = 5
    first_wait: float = 1.0
    factor: float = 2.0

    def wait(self, attempt: int) -> float:
        return self.first_wait * self.factor ** (attempt - 1)


# A fault hook is called as hook(table, cycle, attempt, stage) at the stages
# "before_write" and "before_commit"; raising there fails the attempt.
FaultHook = Callable[[str, int, int, str], None]


@dataclasses.dataclass
class Cycle:
    """One write to a table: polls above ``lo`` up to ``hi``.

    ``epoch`` is the micro-batch of a file stream that it holds. A cycle that
    ``resets`` replaces all that was landed before it. One that ``may_be_empty``
    commits without rows too, with a log row for its last poll.
    """

    table: str
    cycle: int
    lo: int
    hi: int
    epoch: int | None = None
    resets: bool = False
    may_be_empty: bool = False


class PolledSource:
    """A source table polled by poll number (``batch_id``).

    ``df`` is any DataFrame with the feed's columns: a Parquet feed, a
    database table read over JDBC, or a union of both.
    """

    def __init__(self, df: DataFrame, poll: str = "batch_id"):
        self.df = df
        self.poll = poll
        self.counts: DataFrame | None = None

    def next_bound(self, after: int, cap: int | None, until: int | None) -> int | None:
        """The last poll of the next cycle, or None when nothing is new.

        Polls are taken whole and in order; the cycle holds as many as fit in
        ``cap`` rows, or the first one alone when it is larger. A backlog is counted
        once; the source is looked at again when its cycles have used it up.
        """
        p = F.col(self.poll)
        if cap is None:
            new = self.df.where(p > F.lit(after))
            return (new if until is None else new.where(p <= F.lit(until))).agg(F.max(self.poll).alias("hi")).first()["hi"]
        bound = None if self.counts is None else self._last_fitting(after, cap, until)
        if bound is None:
            if self.counts is not None:
                self.counts.unpersist()
            self.counts = self.df.where(p > F.lit(after)).groupBy(self.poll).agg(F.count(F.lit(1)).alias("n")).persist()
            bound = self._last_fitting(after, cap, until)
        if bound is None:
            self.counts.unpersist()
            self.counts = None
        return bound

    def _last_fitting(self, after: int, cap: int, until: int | None) -> int | None:
        p = F.col(self.poll)
        rem = self.counts.where(p > F.lit(after))
        if until is not None:
            rem = rem.where(p <= F.lit(until))
        # At most ``cap`` polls fit in ``cap`` rows, so only the first ``cap``
        # polls are ranked: a bounded set, whatever the backlog.
        first = rem.orderBy(self.poll).limit(cap)
        w = Window.orderBy(self.poll).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = first.withColumn("upto", F.sum("n").over(w))
        row = ranked.agg(
            F.max(F.when(F.col("upto") <= F.lit(cap), F.col(self.poll))).alias("fit"),
            F.min(self.poll).alias("first"),
        ).first()
        return row["fit"] if row["fit"] is not None else row["first"]

    def window(self, lo: int, hi: int) -> DataFrame:
        p = F.col(self.poll)
        return self.df.where((p > F.lit(lo)) & (p <= F.lit(hi)))


def _metrics_with_watermark(tagged: DataFrame, spec: TableSpec, previous) -> DataFrame:
    m = batch_metrics(tagged, spec.name)
    m = running_max(m, ["table_name"], "batch_id", "max_updated_at", "watermark")
    if previous is not None:
        m = m.withColumn(
            "watermark",
            F.greatest(F.col("watermark"), wall_clock(previous)),
        )
    return m


def _no_metrics(spark: SparkSession, spec: TableSpec, poll: int, previous) -> DataFrame:
    """What a poll without rows records: no counts, no stamps and the mark it started from."""
    counts = [F.lit(0).cast("long").alias(c) for c in ("rows_read", "rows_rejected", "rows_landed", "null_stamped", "late_rows")]
    stamps = [F.lit(None).cast("timestamp_ntz").alias(c) for c in ("min_updated_at", "max_updated_at", "landed_min_updated_at", "landed_max_updated_at")]
    mark = F.lit(None).cast("timestamp_ntz") if previous is None else wall_clock(previous)
    return spark.range(1).select(F.lit(spec.name).alias("table_name"), F.lit(poll).cast("long").alias("batch_id"), *counts, *stamps, mark.alias("watermark"))


def land_cycle(
    store: LandingStore,
    spec: TableSpec,
    rows: DataFrame,
    cycle: Cycle,
    previous_watermark,
    retry: RetryPolicy = RetryPolicy(),
    fault: FaultHook | None = None,
    sort_output: bool = True,
    conform: Callable[[DataFrame, TableSpec], DataFrame] = conform_types,
) -> DataFrame:
    """Conforms, lands, quarantines and commits one cycle's delivered rows.

    Returns the committed log rows. The rows of the cycle are cached for the
    three writes and released afterwards; a lost cache block is recomputed
    from the source.
    """
    tagged = with_reject_reason(translate_field_names(rows, spec), spec)
    if spec.name in PERSONAL and path_exists(store.spark, store.erased_path(spec.name)):
        tagged = blanked(tagged, spec.name, store.erased(spec.name))
    tagged.persist()
    try:
        ok = conform(tagged.where(F.col(REASON).isNull()), spec)
        if sort_output and spec.sort_key:
            ok = ok.sortWithinPartitions(*spec.sort_key)
        rejected = tagged.where(F.col(REASON).isNotNull())
        now = _dt.datetime.now(_dt.timezone.utc)
        if cycle.may_be_empty and tagged.isEmpty():
            metrics = _no_metrics(store.spark, spec, cycle.hi, previous_watermark)
        else:
            metrics = _metrics_with_watermark(tagged, spec, previous_watermark)
        log = metrics.select(
            "*",
            F.lit(cycle.lo).cast("long").alias("cycle_lo"),
            F.lit(cycle.hi).cast("long").alias("cycle_hi"),
            F.lit(cycle.epoch).cast("long").alias("source_epoch"),
            F.lit(cycle.resets).alias("resets"),
            F.lit(now).alias("committed_at"),
            F.lit(cycle.cycle).cast("long").alias("cycle"),
        )
        attempt = 0
        while True:
            attempt += 1
            try:
                if fault:
                    fault(spec.name, cycle.cycle, attempt, "before_write")
                write_partition(ok.withColumn("cycle", F.lit(cycle.cycle).cast("long")),
                                 store.cycles_path(spec.name), find=spec.sort_key[0] if spec.sort_key else None)
                write_partition(rejected.withColumn("cycle", F.lit(cycle.cycle).cast("long")),
                                 store.quarantine_path(spec.name))
                if fault:
                    fault(spec.name, cycle.cycle, attempt, "before_commit")
                store.write_log(spec.name, log)
                store.record_attempt(spec.name, cycle.cycle, attempt, "committed", None, 0.0)
                return store.log(spec.name).where(F.col("cycle") == F.lit(cycle.cycle))
            except Exception as e:  # a failed attempt is retried, then reported
                last = attempt >= retry.attempts
                wait = 0.0 if last else retry.wait(attempt)
                store.record_attempt(
                    spec.name, cycle.cycle, attempt, "failed" if last else "retrying",
                    f"{type(e).__name__}: {e}", wait,
                )
                if last:
                    raise SyncError(
                        f"{spec.name}: cycle {cycle.cycle} failed after {attempt} attempts"
                    ) from e
                time.sleep(wait)
    finally:
        tagged.unpersist()


def write_partition(df: DataFrame, path: str, by: str = "cycle", find: str | None = None) -> None:
    """Writes a cycle's rows below ``path``, in place of what an earlier attempt left there.

    A Bloom filter over column ``find`` lets a look-up of one value skip the files and
    row groups that don't hold it.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if find:
        writer = writer.option(f"parquet.bloom.filter.enabled#{find}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.partitionBy(by).parquet(path)


@dataclasses.dataclass
class SyncOptions:
    max_rows_per_trigger: int | None = DEFAULT_MAX_ROWS_PER_TRIGGER
    until_batch: int | None = None
    every: str = "10 seconds"
    drain: bool = True
    retry: RetryPolicy = dataclasses.field(default_factory=RetryPolicy)
    fault: FaultHook | None = None
    on_commit: Callable[[str, DataFrame], None] | None = None


class TableSync:
    """The sync of one feed into one landing table, driven by a stream."""

    def __init__(
        self,
        spark: SparkSession,
        store: LandingStore,
        table: str,
        source: PolledSource,
        options: SyncOptions | None = None,
    ):
        self.spark = spark
        self.store = store
        self.table = table
        self.source = source
        self.options = options or SyncOptions()
        self.drained = threading.Event()
        self.cycles = 0
        self.query = None

    def run_once(self) -> bool:
        """Runs one cycle; False when the source had nothing new."""
        spec = self.store.spec(self.table)
        committed, hi, watermark = self.store.progress(self.table)
        after = hi if hi is not None else -1
        bound = self.source.next_bound(
            after, self.options.max_rows_per_trigger, self.options.until_batch
        )
        if bound is None:
            return False
        cyc = Cycle(self.table, 0 if committed is None else committed + 1, after, bound)
        log = land_cycle(
            self.store, spec, self.source.window(after, bound), cyc, watermark,
            self.options.retry, self.options.fault,
        )
        self.cycles += 1
        if self.options.on_commit:
            self.options.on_commit(self.table, log)
        return True

    def _each(self, _batch: DataFrame, _epoch: int) -> None:
        if self.drained.is_set():
            return
        if not self.run_once() and self.options.drain:
            self.drained.set()

    def start(self):
        """Starts the streaming query; it polls until stopped or drained."""
        clock = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        self.query = (
            clock.writeStream.foreachBatch(self._each)
            .option("checkpointLocation", self.store.checkpoint_path(self.table))
            .trigger(processingTime=self.options.every)
            .queryName(f"sync_{self.table}_{id(self)}")
            .start()
        )
        return self.query

    def wait(self, timeout: float | None = None) -> None:
        """Waits until the source is drained, then stops the query."""
        deadline = None if timeout is None else time.monotonic() + timeout
        q = self.query
        try:
            while not self.drained.is_set():
                if deadline is not None and time.monotonic() > deadline:
                    raise TimeoutError(f"sync of {self.table} did not drain in time")
                try:
                    if q.awaitTermination(0.05):
                        break
                except StreamingQueryException as e:
                    raise SyncError(f"sync of {self.table} stopped: {e}") from e
        finally:
            q.stop()
        if q.exception() is not None:
            raise SyncError(f"sync of {self.table} stopped: {q.exception()}")


def sync_table(
    spark: SparkSession,
    store: LandingStore,
    table: str,
    source: DataFrame | PolledSource,
    options: SyncOptions | None = None,
) -> DataFrame:
    """Syncs one feed until drained; returns its landing table."""
    src = source if isinstance(source, PolledSource) else PolledSource(source)
    s = TableSync(spark, store, table, src, options)
    s.start()
    s.wait()
    return store.landing(table)


def sync_tables(
    spark: SparkSession,
    store: LandingStore,
    sources: dict[str, DataFrame | PolledSource],
    options: SyncOptions | None = None,
    kind: type[TableSync] = TableSync,
) -> dict[str, TableSync]:
    """Runs one streaming query per table side by side, each with its own
    progress, and waits for all of them; a failure in one does not stop the
    others from finishing."""
    syncs = {
        t: kind(
            spark, store, t, s if isinstance(s, PolledSource) else PolledSource(s), options
        )
        for t, s in sources.items()
    }
    for s in syncs.values():
        s.start()
    errors = {}
    for t, s in syncs.items():
        try:
            s.wait()
        except Exception as e:  # reported after every other table has finished
            errors[t] = e
    if errors:
        raise SyncError(f"tables failed: {sorted(errors)}") from next(iter(errors.values()))
    return syncs
