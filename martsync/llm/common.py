"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.session import new_run_dir

BLANKS = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]+"


def saved(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared working folder and read it back.

    Later steps start from the table, so a lost executor costs no earlier work,
    and Spark knows the table's real size when it chooses a join.
    """
    path = new_run_dir(spark, f"llm-{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The words of a text between runs of separators; none for null or an empty text."""
    words = F.split(F.coalesce(text, F.lit("")), separators)
    return bind(
        words,
        lambda w: F.slice(
            w,
            F.when(F.get(w, F.lit(0)) == "", 2).otherwise(1),
            F.greatest(
                F.lit(0),
                F.size(w)
                - F.when(F.get(w, F.lit(0)) == "", 1).otherwise(0)
                - F.when((F.size(w) > 1) & (F.element_at(w, -1) == ""), 1).otherwise(0),
            ),
        ),
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    for upper in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        text = F.replace(text, F.lit(upper), F.lit(upper.lower()))
    return text


def text_key(text: Column) -> Column:
    """A 64-bit hash that tells apart rows which share a document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def set_apart(docs: DataFrame) -> tuple[DataFrame, Column, Column]:
    """``docs`` under column names that meet no others in a join, with its id and text columns.

    ``toDF(*docs.columns)`` gives the names back.
    """
    names = [f"_column_{n}" for n in range(len(docs.columns))]
    apart = docs.toDF(*names)
    return apart, apart[names[docs.columns.index("doc_id")]], apart[names[docs.columns.index("text")]]
