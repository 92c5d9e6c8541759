"""Source tables and sinks over JDBC.

A full snapshot (the first load, and each backfill) is read in parallel
slices, a poll reads only rows stamped in one window above the mark, and an
append writes landing rows to an external database in batched inserts.

Slices are either ranges of a numeric, date or timestamp column, or
hash buckets of the key. Ranges are cheap but follow the data: if a third of
the rows share one stamp (a bulk load), that third lands in one slice. Hash
buckets of a primary key are even by construction, so they are the default
for keyed tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.operators.conform import translate_field_names
from martsync.specs import SPECS, TableSpec
from martsync.streaming.extract import look_back_extract


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None, fetch_size: int):
    r = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size)).option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def hash_predicates(key: tuple[str, ...] | list[str], slices: int) -> list[str]:
    """One WHERE clause per slice, splitting rows by a hash of the key.

    The clauses use PostgreSQL's ``hashtext``; every row falls in exactly one
    slice, and a primary key spreads evenly.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    text = " || '|' || ".join(f"coalesce({c}::text, '')" for c in key)
    return [f"mod(abs(hashtext({text})::bigint), {slices}) = {i}" for i in range(slices)]


def range_options(column: str, lower, upper, slices: int) -> dict[str, str]:
    """Options that split a read into ``slices`` ranges of ``column``.

    Bounds only set the stride: rows outside them still land in the first or
    last slice, so no row is lost when the table grows during the read.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    return {
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(slices),
    }


def _as_feed(df: DataFrame, s: TableSpec, poll_id: int) -> DataFrame:
    """Source rows stamped with the poll that read them, in feed column order."""
    return translate_field_names(df.withColumn(s.poll, F.lit(poll_id).cast("long")), s)


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str | TableSpec,
    poll_id: int,
    source_table: str | None = None,
    slices: int = 64,
    range_column: str | None = None,
    bounds: tuple | None = None,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Every row of one source table, read in ``slices`` parallel queries.

    Keyed tables are split by hash of the key unless ``range_column`` and its
    ``bounds`` are given; the keyless geolocation table needs a range column.
    Rows carry ``poll_id`` as their poll, as a change feed delivers them.
    """
    s = SPECS[table] if isinstance(table, str) else table
    source = source_table or s.name
    r = _reader(spark, url, properties, fetch_size)
    if range_column is not None:
        if bounds is None:
            raise ValueError("a range split needs the column's bounds")
        df = r.options(**range_options(range_column, bounds[0], bounds[1], slices)).option(
            "dbtable", source
        ).load()
    elif s.key:
        props = {"url": url, "fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
        df = spark.read.jdbc(url, source, predicates=hash_predicates(s.key, slices), properties=props)
    else:
        raise ValueError(f"{s.name} has no key; give a range column and bounds")
    return _as_feed(df, s, poll_id)


def jdbc_poll(
    spark: SparkSession,
    url: str,
    table: str | TableSpec,
    poll_id: int,
    after,
    upto,
    source_table: str | None = None,
    stamp: str = "updated_at",
    slices: int = 8,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10000,
    landed: DataFrame | None = None,
    look_back: _dt.timedelta | None = None,
) -> DataFrame:
    """Rows stamped in ``(after, upto]``: one poll above the stored mark.

    The window is closed above so the next poll, starting at ``upto``, never
    takes a row twice; ``after`` of None reads from the beginning. The filter
    is pushed into each slice's query, so the database sends only new rows.

    With ``landed`` and ``look_back``, the poll also re-reads the rows stamped
    up to ``look_back`` below the mark and keeps those the landing copy lacks:
    rows committed after an earlier poll had already passed their stamp.
    """
    s = SPECS[table] if isinstance(table, str) else table
    if landed is not None and look_back is not None and after is not None:
        lo = after - look_back
        window = (F.col(stamp) <= F.lit(upto)) & (F.col(stamp) > F.lit(lo))
    else:
        window = F.col(stamp) <= F.lit(upto)
        if after is not None:
            window = window & (F.col(stamp) > F.lit(after))
    if s.key:
        df = jdbc_snapshot(
            spark, url, s, poll_id, source_table, slices=slices,
            properties=properties, fetch_size=fetch_size,
        )
    else:
        df = jdbc_snapshot(
            spark, url, s, poll_id, source_table, slices=slices, range_column=stamp,
            bounds=(after if after is not None else upto, upto),
            properties=properties, fetch_size=fetch_size,
        )
    df = df.where(window)
    if landed is not None and look_back is not None and after is not None:
        return look_back_extract(df, landed, stamp, after, upto, look_back)
    return df


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10000,
    connections: int = 32,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append ``df`` to ``table`` in batched inserts.

    ``connections`` caps the writers the database sees at once; Spark
    coalesces the input to that many tasks only when it has more.
    """
    w = (
        df.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(connections))
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
