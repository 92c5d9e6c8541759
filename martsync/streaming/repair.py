"""Bring quarantined rows back into landing once they have been repaired.

A repair is a cycle of its own that carries no new poll. The entries it closes are kept
whole beside the quarantine, which itself never changes::

    repaired/<table>/cycle=<c>/   quarantine entries as they were before their repair
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsync.operators.conform import REASON, reject_reason
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import Cycle, RetryPolicy, land_cycle, write_partition


def closed_entries(store: LandingStore, table: str) -> DataFrame:
    """Quarantine entries whose repaired rows have landed."""
    schema = T.StructType([*store.quarantine(table).schema, T.StructField("cycle", T.LongType())])
    # Only a repair spans no polls. What a failed one left under a number taken since doesn't count.
    repairs = store.log(table).where("cycle_lo = cycle_hi").select("cycle").distinct()
    return store.read(f"{store.root}/repaired/{table}", schema).join(repairs, "cycle", "left_semi").drop("cycle")


def open_entries(store: LandingStore, table: str) -> DataFrame:
    """Quarantine entries that still wait for a repair. Of equal ones, as many as weren't closed."""
    return store.quarantine(table).exceptAll(closed_entries(store, table))


def reland(store: LandingStore, table: str, repair: Callable[[DataFrame], DataFrame], retry: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Applies ``repair`` to the open entries and lands those that may land now.

    ``repair`` changes columns of the rows and keeps all others. Rows land under their
    original poll, conformed like any others, and their entries are closed with the same
    commit: a run that stops halfway changes nothing, and another adds nothing. Returns
    the landing table.
    """
    spec = store.spec(table)
    entry = F.struct(*[F.col(c) for c in store.quarantine(table).columns]).alias("_entry")
    repaired = repair(open_entries(store, table).select("*", entry)).where(reject_reason(spec).isNull()).persist()
    try:
        if not repaired.isEmpty():
            _, poll, mark = store.progress(table)
            cycle = Cycle(table, store.next_cycle(table), poll, poll)
            write_partition(repaired.select("_entry.*", F.lit(cycle.cycle).cast("long").alias("cycle")), f"{store.root}/repaired/{table}")
            land_cycle(store, spec, repaired.drop("_entry", REASON), cycle, mark, retry)
    finally:
        repaired.unpersist()
    return store.landing(table)
