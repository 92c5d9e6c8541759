"""Backfill: reload a landing table from a full snapshot of its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.specs import TableSpec
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import Cycle, RetryPolicy, land_cycle


def _as_read(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Landing types; the values stay as the snapshot read them."""
    return rows.select(*[F.col(c.name).cast(c.landing_type).alias(c.name) for c in spec.all_columns])


def backfill(store: LandingStore, table: str, snapshot: DataFrame, retry: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Replaces the table and its mark by ``snapshot``, landed as one new poll.

    The new poll number follows the largest one landed so far, and the new
    mark is the largest stamp loaded; later polls resume after both. Rows that
    may not land go to quarantine. The log entry written last swaps table, mark
    and poll at once: until then, and for good if the load fails, readers see
    the old table. An empty snapshot leaves an empty table without a mark.
    """
    spec = store.spec(table)
    _, hi, _ = store.progress(table)
    source_max = snapshot.agg(F.max(spec.poll).alias("m")).first()["m"]
    last = max(x for x in (hi, source_max, -1) if x is not None)
    rows = snapshot.withColumn(spec.poll, F.lit(last + 1).cast("long"))
    cycle = Cycle(table, store.next_cycle(table), last, last + 1, resets=True, may_be_empty=True)
    land_cycle(store, spec, rows, cycle, None, retry, conform=_as_read)
    return store.landing(table, spec)
