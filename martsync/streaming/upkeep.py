"""Rewrites of landing tables: compaction, newest-version merge, dedup, backfill.

A rewrite reads the table as readers see it, writes the result to a new
folder, then adds a row to the sync log that points to it and names the last cycle
it covers. Readers switch to the new folder at that commit and never see a
half-written table; cycles a running sync commits after the covered one stay
visible on top of it, so no batch is lost or doubled.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.operators.versions import collapse_identical, read_latest_spec
from martsync.streaming.store import LandingStore

DEFAULT_ROWS_PER_FILE = 1_000_000  # one task sorts and writes a file, at about 100 bytes a row


def _row_estimate(store: LandingStore, table: str) -> int:
    """Landed rows per the sync log: sizes the rewrite without scanning data."""
    v = store.log(table).agg(F.sum("rows_landed").alias("n")).first()["n"]
    return int(v or 0)


def rewrite(
    store: LandingStore,
    table: str,
    transform=None,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Rewrites ``table`` into fewer, larger files ordered by its sort key.

    ``transform`` maps the current table to the rows to keep (all of them by
    default). Range partitioning on the sort key gives files that cover
    disjoint key ranges, so Parquet statistics can skip most of them.
    """
    spec = store.spec(table)
    committed, _, _ = store.progress(table)
    if committed is None:
        return store.landing(table, spec)
    # The same cycle bounds what is read and what the rewrite covers, so one
    # committed meanwhile is neither lost nor read twice.
    current = store.landing(table, spec, upto=committed)
    rows = transform(current) if transform else current
    n_files = max(1, math.ceil(_row_estimate(store, table) / rows_per_file))
    key = list(spec.sort_key) or spec.names[:1]
    # Ranges also split on version and poll, so the versions of one hot key
    # spread over several files instead of one task taking them all.
    order = key + [c for c in (spec.version, spec.poll) if c in rows.columns and c not in key]
    folder = uuid.uuid4().hex  # a new one for each attempt: an earlier crash may have left files
    (
        rows.repartitionByRange(n_files, *order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .parquet(store.rewritten_path(table, folder))
    )
    store.commit_rewrite(table, committed, folder)
    return store.landing(table, spec)


def compact_small_files(store: LandingStore, table: str, **kw) -> DataFrame:
    """Merges the small per-cycle files, keeping every row and version."""
    return rewrite(store, table, **kw)


def compact_latest(store: LandingStore, table: str, **kw) -> DataFrame:
    """Keeps only the newest version of each key (keyless tables are left alone)."""
    spec = store.spec(table)
    if not spec.keyed:
        return store.landing(table, spec)
    return rewrite(store, table, lambda df: read_latest_spec(df, spec), **kw)


def compact_latest_tables(
    store: LandingStore, tables: list[str] | tuple[str, ...], workers: int = 8, **kw
) -> dict[str, DataFrame]:
    """Runs :func:`compact_latest` for several tables as concurrent Spark jobs.

    Each table is its own set of jobs on its own folders, so small tables fill
    executors that one large table's rewrite leaves idle. A failure in any
    table is raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
        futures = {t: pool.submit(compact_latest, store, t, **kw) for t in tables}
        return {t: f.result() for t, f in futures.items()}


def deduplicate(store: LandingStore, table: str, **kw) -> DataFrame:
    """Collapses rows equal in every column but ``batch_id``; run on request only."""
    spec = store.spec(table)
    return rewrite(store, table, lambda df: collapse_identical(df, spec.poll), **kw)


def evolve_schema(store: LandingStore, table: str, column: str, type_ddl: str = "string"):
    """Adds a nullable column at the end; existing files read it as NULL."""
    return store.add_column(table, column, type_ddl)
