"""Which columns identify a person or hold what they wrote, and how to blank them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per table, the key by which an erased person's rows are found and the columns to blank.
PERSONAL = {
    "customers": ("customer_id", ("customer_unique_id", "customer_zip_code_prefix", "customer_city")),
    "order_reviews": ("order_id", ("review_comment_title", "review_comment_message")),
}


def blanked(rows: DataFrame, table: str, erased: DataFrame) -> DataFrame:
    """``rows`` with the personal columns of the keys in ``erased`` (each once) set to NULL."""
    key, personal = PERSONAL[table]
    marked = rows.join(erased.select(F.col(key).alias("_erased")), F.col(key) == F.col("_erased"), "left")
    kept = F.col("_erased").isNull()
    return marked.select(*[F.when(kept, F.col(c)).alias(c) if c in personal else F.col(c) for c in rows.columns])


def to_blank(rows: DataFrame, table: str, erased: DataFrame) -> DataFrame:
    """The rows of erased keys that still hold personal values."""
    key, personal = PERSONAL[table]
    return rows.where(F.coalesce(*[F.col(c).cast("string") for c in personal]).isNotNull()).join(erased, key, "left_semi")
