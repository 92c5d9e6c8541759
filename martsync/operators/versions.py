"""Latest-version reads over append-only copies, and the upkeep built on them.

A landing table keeps every delivered version of a key. The current row of a
key is the one with the largest version stamp (a NULL stamp counting as the
time of the poll that delivered the row), then the largest batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsync.functions.time import effective_version
from martsync.specs import TableSpec

_RANK = "__version_rank"


def version_order(
    version: str = "updated_at", poll: str = "batch_id", others: list[str] | None = None
) -> list[Column]:
    """Newest first: the effective stamp, then the poll.

    ``others`` break remaining ties by value (each column descending, NULL
    last), so the same rows always give the same choice.
    """
    order = [effective_version(version, poll).desc(), F.col(poll).desc()]
    return order + [F.col(c).desc_nulls_last() for c in others or []]


def with_key(df: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows whose key parts are all present; a NULL key part names no row."""
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def read_latest(
    df: DataFrame,
    key: tuple[str, ...] | list[str],
    version: str = "updated_at",
    poll: str = "batch_id",
) -> DataFrame:
    """One row per key: its newest version, columns unchanged.

    ``row_number() = 1`` lets Catalyst insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task keeps one row per key and a hot key
    cannot overload a single reducer.
    """
    others = [c for c in df.columns if c not in (*key, version, poll)]
    w = Window.partitionBy(*key).orderBy(*version_order(version, poll, others))
    return (
        with_key(df, key)
        .withColumn(_RANK, F.row_number().over(w))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def read_latest_spec(df: DataFrame, s: TableSpec, used: tuple[str, ...] | None = None) -> DataFrame:
    """Latest versions of a keyed table; a keyless table is returned as is.

    With ``used``, only these columns, the key and the stamps of a keyed table.
    """
    if not s.keyed:
        return df
    if used is not None:
        df = df.select(*dict.fromkeys((*s.key, *used, s.version, s.poll)))
    return read_latest(df, s.key, s.version, s.poll)


def soft_delete(
    df: DataFrame,
    key: tuple[str, ...] | list[str],
    flag: str = "is_deleted",
    version: str = "updated_at",
    poll: str = "batch_id",
) -> DataFrame:
    """Current rows of keys whose newest version is not flagged as deleted.

    The flag is read from the newest version only, so a later undelete shows
    the key again. A NULL flag means not deleted.
    """
    latest = read_latest(df, key, version, poll)
    return latest.where(~F.coalesce(F.col(flag), F.lit(False)))


def collapse_identical(df: DataFrame, poll: str = "batch_id") -> DataFrame:
    """Rows equal in every column but ``poll`` become one, keeping the smallest poll.

    NULL equals NULL in the grouping, and no column is normalised: rows that
    differ anywhere all stay. Partial aggregation collapses copies before the
    shuffle.
    """
    cols = [c for c in df.columns if c != poll]
    return df.groupBy(*cols).agg(F.min(poll).alias(poll)).select(*df.columns)


def key_text(key: tuple[str, ...] | list[str]) -> Column:
    """The key's parts as text joined by '|'."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in key])
