"""Checks of the landing copy against its source and against its own rules.

The source forbids repeated keys and declares no foreign keys; an append-only
copy gains repeated keys on every update and may hold references that point
at nothing. These checks count what the copy holds, compare it with the
source, and audit polls that a strict greater-than-mark extract would miss.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsync.functions.running import running_max
from martsync.functions.time import poll_time, whole_seconds
from martsync.operators.conform import REASON
from martsync.operators.versions import key_text, read_latest_spec, with_key
from martsync.specs import SPECS, TableSpec

COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)

# Each foreign reference of the model: (name, child table, column, target table, target key).
REFERENCES = (
    ("order_items.order_id", "order_items", "order_id", "shop_orders", "order_id"),
    ("order_items.product_id", "order_items", "product_id", "products", "product_id"),
    ("order_items.seller_id", "order_items", "seller_id", "sellers", "seller_id"),
    ("shop_orders.customer_id", "shop_orders", "customer_id", "customers", "customer_id"),
    ("order_payments.order_id", "order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews.order_id", "order_reviews", "order_id", "shop_orders", "order_id"),
    (
        "products.product_category_name",
        "products",
        "product_category_name",
        "product_category_name_translation",
        "product_category_name",
    ),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def agg_count(df: DataFrame) -> DataFrame:
    """All rows of a table, repeats, versions and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row of table name and row count per table, empty tables included."""
    return _union(
        [agg_count(df).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    )


def reconcile_counts(source: DataFrame, landing: DataFrame, rejected: DataFrame) -> DataFrame:
    """Source rows, landed rows and quarantined rows per table, with a verdict.

    ``status`` is 'match' when source and landing agree; ``accounted`` is true
    when every source row either landed or was quarantined.
    """
    s = source.select("table_name", F.col("row_count").alias("source_rows"))
    l_ = landing.select("table_name", F.col("row_count").alias("landed_rows"))
    r = rejected.select("table_name", F.col("row_count").alias("rejected_rows"))
    j = s.join(l_, "table_name", "full").join(r, "table_name", "full")
    src = F.coalesce("source_rows", F.lit(0))
    land = F.coalesce("landed_rows", F.lit(0))
    rej = F.coalesce("rejected_rows", F.lit(0))
    return j.select(
        "table_name",
        src.alias("source_rows"),
        land.alias("landed_rows"),
        rej.alias("rejected_rows"),
        F.when(src == land, "match").otherwise("mismatch").alias("status"),
        (src == land + rej).alias("accounted"),
    )


def check_primary_key(df: DataFrame, key: tuple[str, ...], table: str) -> DataFrame:
    """Key values held by more than one row, with copies and distinct versions.

    ``versions`` counts distinct ``updated_at`` values with NULL as one value.
    """
    return (
        with_key(df, key)
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (
                F.count_distinct("updated_at")
                + F.max(F.col("updated_at").isNull().cast("int"))
            ).alias("versions"),
        )
        .where(F.col("copies") > 1)
        .select(
            F.lit(table).alias("table_name"),
            key_text(key).alias("key_value"),
            "copies",
            F.col("versions").cast("long").alias("versions"),
        )
    )


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``check_primary_key`` over every keyed table."""
    return _union(
        [check_primary_key(df, SPECS[n].key, n) for n, df in tables.items() if SPECS[n].keyed]
    )


def latest_vs_landed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per keyed table: rows with a key, distinct keys, surplus and exact repeats.

    One pass: rows are first grouped by all their columns (so exact copies
    collapse map-side), then by key.
    """
    out = []
    for n, df in tables.items():
        s = SPECS[n]
        if not s.keyed:
            continue
        keyed = with_key(df, s.key)
        copies = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = copies.groupBy(*s.key).agg(
            F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeats")
        )
        landed = F.coalesce(F.sum("rows"), F.lit(0)).cast("long")
        current = F.count(F.lit(1)).cast("long")
        out.append(
            per_key.agg(
                landed.alias("landed_rows"),
                current.alias("current_rows"),
                (landed - current).alias("surplus_rows"),
                F.coalesce(F.sum("repeats"), F.lit(0)).cast("long").alias("exact_repeats"),
            ).select(F.lit(n).alias("table_name"), "*")
        )
    return _union(out)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: latest child rows, NULL references and dangling ones.

    Child rows are reduced to their latest versions first. The target side is
    its distinct keys, so the left join never multiplies child rows.
    """
    columns = {n: tuple(c for _, child, c, _, _ in REFERENCES if child == n) for n in tables}
    latest = {n: read_latest_spec(df, SPECS[n], columns[n]) for n, df in tables.items() if columns[n]}
    out = []
    for ref, child, col, target, tkey in REFERENCES:
        keys = with_key(tables[target], (tkey,)).select(F.col(tkey).alias("__ref")).distinct().withColumn("__hit", F.lit(True))
        c = latest[child].select(F.col(col).alias("__ref"))
        j = c.join(keys, "__ref", "left")
        out.append(
            j.agg(
                F.count(F.lit(1)).alias("child_rows"),
                F.count_if(F.col("__ref").isNull()).alias("null_refs"),
                F.count_if(F.col("__ref").isNotNull() & F.col("__hit").isNull()).alias(
                    "orphan_rows"
                ),
            ).select(F.lit(ref).alias("reference"), "child_rows", "null_refs", "orphan_rows")
        )
    return _union(out)


def poll_marks(df: DataFrame, s: TableSpec) -> DataFrame:
    """Each poll that follows a stamped one, with the largest stamp before it."""
    marks = df.groupBy(s.poll).agg(F.max(s.version).alias("max_updated_at"))
    marks = marks.select(F.lit(s.name).alias("table_name"), "*")
    marks = running_max(marks, ["table_name"], s.poll, "max_updated_at", "prior_mark", inclusive=False)
    return marks.where(F.col("prior_mark").isNotNull()).select("table_name", s.poll, "prior_mark")


def _late_stamps(rows: DataFrame, marks: DataFrame, s: TableSpec) -> DataFrame:
    """Stamps at or below their poll's prior mark, with the number of rows that have them.

    Rows are counted per poll and stamp first, so a snapshot of any size joins as
    a few counts.
    """
    stamps = rows.groupBy(s.poll, s.version).agg(F.count(F.lit(1)).alias("n"))
    late = stamps.join(marks, s.poll).where(F.col(s.version) <= F.col("prior_mark"))
    return late.withColumnRenamed(s.poll, "batch_id")


def late_rows(df: DataFrame, table: str) -> DataFrame:
    """Polls holding rows stamped at or below the mark of all earlier polls.

    A strict ``updated_at > mark`` extract would have missed those rows.
    """
    s = SPECS[table]
    return (
        _late_stamps(df, poll_marks(df, s), s)
        .groupBy("table_name", "batch_id", "prior_mark")
        .agg(F.sum("n").alias("late_rows"), F.min(s.version).alias("oldest_late"))
    )


def look_back_recovery(df: DataFrame, table: str, look_back: _dt.timedelta) -> DataFrame:
    """Per poll, the late rows that re-reading ``look_back`` below the mark recovers, and the rest.

    A row delivered several times counts once, at its first poll. Rows are
    compared as they land: timestamps other than the version cut to whole seconds.
    """
    s = SPECS[table]
    as_landed = [
        whole_seconds(name).alias(name) if kind == "timestamp_ntz" and name != s.version else F.col(name)
        for name, kind in df.dtypes if name != s.poll
    ]
    first = df.select(*as_landed, s.poll).groupBy(*[c for c in df.columns if c != s.poll]).agg(F.min(s.poll).alias(s.poll))
    within = F.col(s.version) > F.col("prior_mark") - F.lit(look_back)
    return (
        _late_stamps(first, poll_marks(df, s), s)
        .groupBy("table_name", "batch_id", "prior_mark")
        .agg(F.sum(F.when(within, F.col("n")).otherwise(0)).alias("recovered_rows"),
             F.sum(F.when(within, 0).otherwise(F.col("n"))).alias("missed_rows"))
    )


def batch_metrics(tagged: DataFrame, table: str) -> DataFrame:
    """Per poll of a feed slice: what was read, rejected and landed.

    ``tagged`` holds the rows as delivered plus their reject reason. Stamps
    are taken before NULLs are stamped. ``landed_*`` and ``late_rows`` cover
    the landed rows only; a landed row is late when its poll follows the
    snapshot and its stamp is NULL or at least one poll interval before the
    poll time.
    """
    s = SPECS[table]
    ok = F.col(REASON).isNull()
    v = F.col(s.version)
    pt = poll_time(s.poll)
    late = ok & (F.col(s.poll) > 0) & (v.isNull() | (v <= pt - F.make_dt_interval(secs=F.lit(10))))
    return tagged.groupBy(s.poll).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~ok).alias("rows_rejected"),
        F.count_if(ok).alias("rows_landed"),
        F.min(v).alias("min_updated_at"),
        F.max(v).alias("max_updated_at"),
        F.count_if(v.isNull()).alias("null_stamped"),
        F.min(F.when(ok, v)).alias("landed_min_updated_at"),
        F.max(F.when(ok, v)).alias("landed_max_updated_at"),
        F.count_if(late).alias("late_rows"),
    ).select(F.lit(table).alias("table_name"), F.col(s.poll).alias("batch_id"), *[
        c for c in (
            "rows_read", "rows_rejected", "rows_landed", "min_updated_at", "max_updated_at",
            "null_stamped", "landed_min_updated_at", "landed_max_updated_at", "late_rows",
        )
    ])
