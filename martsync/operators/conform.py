"""Conform delivered records to a landing table's declared schema.

The steps mirror what a record sink does between the source and landing:
match record fields to columns by name, drop unknown fields, fill missing
nullable columns, cast to landing types, stamp rows lacking ``updated_at``
with their poll time, and send rows that break a landing rule to quarantine
with a reason instead of landing them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsync.functions.time import poll_time, whole_seconds
from martsync.specs import UINT32_MAX, TableSpec

REASON = "reject_reason"


class FieldMappingError(ValueError):
    """A batch whose fields cannot be matched to the landing columns."""


def normalise_name(name: str) -> str:
    """A field name compared without case or underscores."""
    return name.replace("_", "").lower()


def translate_field_names(df: DataFrame, s: TableSpec) -> DataFrame:
    """Renames record fields to landing columns, ignoring case and underscores.

    Fields that match no column are dropped. A column without a field is
    filled with NULL when it is nullable; a missing required column, or two
    fields matching one column, fail the batch.
    """
    by_norm: dict[str, list[str]] = {}
    for f in df.columns:
        by_norm.setdefault(normalise_name(f), []).append(f)
    out: list[Column] = []
    for c in s.all_columns:
        found = by_norm.get(normalise_name(c.name), [])
        if len(found) > 1:
            raise FieldMappingError(
                f"{s.name}: fields {sorted(found)} all match column {c.name}"
            )
        if found:
            out.append(F.col(f"`{found[0]}`").alias(c.name))
        elif c.required:
            raise FieldMappingError(f"{s.name}: required column {c.name} is missing")
        else:
            out.append(F.lit(None).cast(c.feed_type).alias(c.name))
    return df.select(*out)


def reject_reason(s: TableSpec) -> Column:
    """Why a feed row may not land, or NULL when it may.

    The reason is the first required column, in feed order, that is NULL; an
    unsigned key outside 0 to 4294967295 gives ``<column>:range``.
    """
    reason: Column | None = None
    checks: list[tuple[Column, str]] = []
    for c in s.all_columns:
        if c.required:
            checks.append((F.col(c.name).isNull(), c.name))
        if c.unsigned:
            v = F.col(c.name).cast("long")
            checks.append(((v < 0) | (v > UINT32_MAX), f"{c.name}:range"))
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(
            reason if reason is not None else F.lit(None).cast("string")
        )
    return reason if reason is not None else F.lit(None).cast("string")


def conform_types(df: DataFrame, s: TableSpec) -> DataFrame:
    """Landing types, whole-second timestamps and stamped ``updated_at``.

    Text is kept exactly as delivered. A NULL ``updated_at`` becomes the time
    of the poll that delivered the row.
    """
    out = []
    for c in s.all_columns:
        v = F.col(c.name)
        if isinstance(c.landing_type, T.TimestampNTZType):
            v = whole_seconds(v)
        elif c.landing_type != c.feed_type:
            v = v.try_cast(c.landing_type)
        if c.name == s.version:
            v = F.coalesce(v, poll_time(F.col(s.poll)))
        out.append(v.cast(c.landing_type).alias(c.name))
    return df.select(*out)


def with_reject_reason(df: DataFrame, s: TableSpec) -> DataFrame:
    """The feed rows with a reason column (NULL for rows that land)."""
    return df.withColumn(REASON, reject_reason(s))


def insert_rows(
    spark: SparkSession,
    s: TableSpec,
    rows: list[Mapping[str, Any]],
    now: _dt.datetime,
    batch_id: int,
) -> DataFrame:
    """Rows inserted with a partial column list, in feed types.

    Columns not given are NULL; ``updated_at`` takes ``now`` (the insert time)
    and ``batch_id`` the poll that delivers them.
    """
    schema = s.feed_schema()
    full = []
    for r in rows:
        unknown = set(r) - set(s.names)
        if unknown:
            raise FieldMappingError(f"{s.name}: unknown columns {sorted(unknown)}")
        row = {n: r.get(n) for n in s.names}
        row[s.version] = row[s.version] or now
        row[s.poll] = batch_id
        full.append(tuple(row[n] for n in s.names))
    return spark.createDataFrame(full, schema)


def touch_on_update(
    df: DataFrame, where: Column, values: Mapping[str, Column], now: Column
) -> DataFrame:
    """Applies an update to the rows matching ``where`` and stamps them with ``now``.

    Every matched row gets a new ``updated_at`` even when no value changes, as
    an update trigger does; rows not matched keep theirs.
    """
    changes = {k: F.when(where, v).otherwise(F.col(k)) for k, v in values.items()}
    changes["updated_at"] = F.when(where, now).otherwise(F.col("updated_at"))
    return df.withColumns(changes)
