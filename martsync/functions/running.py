"""Running aggregates over a long ordered sequence without a global window.

A window ordered over a whole table runs in one task. These helpers split the
order into fixed-width buckets: a running value inside each bucket (one task
per bucket) plus the carried-in value of all earlier buckets, taken from a
per-bucket summary whose size is the number of buckets, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame,
    partition: list[str],
    order: str,
    value: str,
    out: str,
    inclusive: bool = True,
    bucket_width: int = 8640,
) -> DataFrame:
    """Adds ``out``: the max of ``value`` over rows with a smaller ``order``
    (and the row itself when ``inclusive``), within each ``partition`` group.

    ``order`` must be unique within a group (one row per poll, for example).
    NULL values are ignored; ``out`` is NULL while no value has been seen.
    """
    bucket = "__bucket"
    b = df.withColumn(bucket, F.floor(F.col(order) / F.lit(bucket_width)))
    frame_end = Window.currentRow if inclusive else -1
    w_in = (
        Window.partitionBy(*partition, bucket)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    b = b.withColumn("__in_bucket", F.max(value).over(w_in))
    per_bucket = b.groupBy(*partition, bucket).agg(F.max(value).alias("__bucket_max"))
    w_prev = (
        Window.partitionBy(*partition)
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = per_bucket.withColumn("__carried", F.max("__bucket_max").over(w_prev)).drop(
        "__bucket_max"
    )
    return (
        b.join(carried, [*partition, bucket], "left")
        .withColumn(out, F.greatest("__carried", "__in_bucket"))
        .drop(bucket, "__in_bucket", "__carried")
    )
