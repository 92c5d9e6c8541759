"""Erasure requests: blank a person's data in every stored version of the copy.

Rows stay, with their keys, stamps and amounts, so orders and revenue don't move. The keys
of erased rows are recorded, and the sync blanks what is delivered for them later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsync.operators.conform import REASON
from martsync.operators.personal import PERSONAL, blanked, to_blank
from martsync.session import stored
from martsync.streaming.store import LandingStore
from martsync.streaming.sync import write_partition
from martsync.streaming.upkeep import rewrite


def _record(store: LandingStore, table: str, keys: DataFrame) -> None:
    key, _ = PERSONAL[table]
    new = keys.where(F.col(key).isNotNull()).distinct().join(store.erased(table), key, "left_anti")
    new.write.mode("append").parquet(store.erased_path(table))


def _blank_folders(store: LandingStore, table: str, path: str, schema: T.StructType, by: str) -> None:
    """Overwrites the partitions of ``path`` that still hold personal values of erased keys."""
    rows = store.read(path, T.StructType([*schema.fields, T.StructField(by, T.StringType())]))
    erased = store.erased(table)
    found = to_blank(rows, table, erased).select(by).distinct()
    write_partition(stored(store.spark, blanked(rows.join(found, by, "left_semi"), table, erased), f"blanked-{table}"), path, by=by)


def erase_people(store: LandingStore, requests: DataFrame) -> None:
    """Blanks the data of the people whose customer_unique_id is in ``requests``.

    A customer_id is affected if any stored version of it names such a person, and a review
    if any version of its order names an affected customer_id. Readers first get a rewritten
    table; then older files, quarantine included, are overwritten, so no file keeps the
    values. A run that stops half-way is completed by the next one, and one more changes
    nothing. Run it while no sync is writing: a cycle under way would not know the new keys.
    """
    asked = requests.select("customer_unique_id").distinct()
    _record(store, "customers", store.landing("customers").join(asked, "customer_unique_id", "left_semi").select("customer_id"))
    orders = store.landing("shop_orders").join(store.erased("customers"), "customer_id", "left_semi")
    _record(store, "order_reviews", orders.select("order_id"))
    for table in PERSONAL:
        erased, spec = store.erased(table), store.spec(table)
        if not to_blank(store.landing(table), table, erased).isEmpty():
            rewrite(store, table, lambda rows, table=table, erased=erased: blanked(rows, table, erased))
        _blank_folders(store, table, store.cycles_path(table), spec.landing_schema(), "cycle")
        _blank_folders(store, table, store.rewrites_path(table), spec.landing_schema(), "folder")
        _blank_folders(store, table, store.quarantine_path(table), spec.feed_schema().add(REASON, T.StringType()), "cycle")
