"""The extract step of one poll: rows stamped after the stored mark."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.functions.time import wall_clock, whole_seconds


def incremental_extract(
    df: DataFrame,
    column: str,
    after: _dt.datetime | None,
    upto: _dt.datetime | None = None,
) -> DataFrame:
    """Rows with ``after < column <= upto``; the lower bound is strict.

    A NULL stamp never qualifies. A None bound is open. The comparison is on
    the bare column, so it reaches the source (Parquet row-group statistics or
    a database's WHERE clause).
    """
    cond = F.col(column).isNotNull()
    if after is not None:
        cond = cond & (F.col(column) > wall_clock(after))
    if upto is not None:
        cond = cond & (F.col(column) <= wall_clock(upto))
    return df.where(cond)


def look_back_extract(
    df: DataFrame,
    landed: DataFrame,
    column: str,
    after: _dt.datetime | None,
    upto: _dt.datetime | None = None,
    look_back: _dt.timedelta = _dt.timedelta(seconds=10),
    match: list[str] | None = None,
) -> DataFrame:
    """A poll that also recovers rows committed late with a stamp at or below the mark.

    Re-reads the rows stamped in ``(after - look_back, upto]`` and drops those
    the landing copy already holds, matched on ``match`` (every column of
    ``df`` but the poll stamp ``batch_id`` by default, NULL matching NULL).
    Values are compared as they land: in landing types, timestamps cut to whole
    seconds.
    Both sides are bounded to the look-back window before the anti-join, so
    its cost follows the window, not the table.
    """
    lo = after - look_back if after is not None else None
    cols = match or [c for c in df.columns if c != "batch_id"]
    fresh = incremental_extract(df, column, lo, upto)
    seen = incremental_extract(landed.select(*cols), column, lo, upto).distinct()
    seen = seen.select(*[F.col(c).alias(f"__seen_{c}") for c in cols])
    types = dict(landed.dtypes)
    as_landed = {c: whole_seconds(c) if types[c] == "timestamp_ntz" else F.col(c).cast(types[c]) for c in cols}
    cond = [v.eqNullSafe(F.col(f"__seen_{c}")) for c, v in as_landed.items()]
    return fresh.join(seen, cond, "left_anti")
