"""Labelled documents for training, and the split that keeps some for measuring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, sample: int, *columns: Column) -> DataFrame:
    """``columns`` and the label of at most ``sample`` labelled documents that are not held out.

    The choice follows a hash of the id, so it is the same on every run. An id with
    contradicting labels is left out.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other")).filter("label = _other")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.select("doc_id", F.col("label").cast("int").alias("label"), *columns).dropDuplicates(["doc_id"])
