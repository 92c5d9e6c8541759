"""Change feeds stored as Parquet: one table of delivered row versions each.

A feed is read with its declared schema (never inferred), so a scan reads only
the columns and row groups a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsync.specs import SPECS, TableSpec


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, table: str | TableSpec) -> DataFrame:
    """All delivered rows of one feed, every version and repeat."""
    s = SPECS[table] if isinstance(table, str) else table
    return spark.read.schema(s.feed_schema()).parquet(feed_path(root, s.name))


def read_feeds(
    spark: SparkSession, root: str, names: tuple[str, ...] | list[str] | None = None
) -> dict[str, DataFrame]:
    """Feeds by table name; all nine when ``names`` is None."""
    return {n: read_feed(spark, root, n) for n in (names or tuple(SPECS))}
