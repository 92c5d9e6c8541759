"""Take rows that were deleted at the source out of the copy, which never sees deletes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remove_deleted(copy: Mapping[str, DataFrame], parent: str, key: str, source_keys: DataFrame, out: str) -> DataFrame:
    """Removes the keys of ``parent`` that the source no longer has, from it and all other tables.

    ``copy`` holds current rows by table name; each table has the column ``key``.
    Rows of the other tables whose key ``parent`` never had stay: nothing says that they
    were deleted. Writes each table to ``<out>/<table>`` without the deleted rows, and
    last, to ``<out>/deleted``, one row per deleted key with the number of rows removed
    from each other table as ``<table>_removed``. Returns that record. Until it exists the
    run counts as unfinished and can be repeated; a run over the tables written removes
    nothing.
    """
    spark = source_keys.sparkSession
    gone = copy[parent].select(key).join(source_keys.select(key), key, "left_anti").distinct()
    gone.write.mode("overwrite").parquet(f"{out}/keys")
    gone = spark.read.parquet(f"{out}/keys")
    children = [name for name in copy if name != parent]
    # Rows of all tables are counted in one pass over the deleted keys.
    counted = gone.select(key, F.lit(parent).alias("_table"))
    for name in children:
        counted = counted.unionByName(copy[name].select(key).join(gone, key, "left_semi").select(key, F.lit(name).alias("_table")))
    record = counted.groupBy(key).agg(*[F.count_if(F.col("_table") == name).alias(f"{name}_removed") for name in children])
    for name, rows in copy.items():
        rows.join(gone, key, "left_anti").write.mode("overwrite").parquet(f"{out}/{name}")
    record.write.mode("overwrite").parquet(f"{out}/deleted")
    return spark.read.parquet(f"{out}/deleted")
