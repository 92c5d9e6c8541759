"""Reports on how rows changed over time and how fast the sync fetched them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsync.functions.time import effective_version, poll_time, to_date
from martsync.operators.versions import collapse_identical
from martsync.specs import SPECS, TableSpec


def status_periods(orders: DataFrame) -> DataFrame:
    """Each order's statuses with the time from which and to which they held.

    Neighbouring versions with one status, NULL included, make one period; the
    last period is open. Of versions with the same time the latest poll's counts.
    """
    s = SPECS["shop_orders"]
    by_time = Window.partitionBy("order_id").orderBy("valid_from")
    versions = (
        orders.groupBy("order_id", effective_version(s.version, s.poll).alias("valid_from"))
        .agg(F.max(F.struct(s.poll, "order_status"))["order_status"].alias("order_status"))
        .withColumn("before", F.lag(F.struct("order_status")).over(by_time))
    )
    goes_on = F.col("before").isNotNull() & F.col("before.order_status").eqNullSafe(F.col("order_status"))
    return versions.where(~goes_on).select(
        "order_id", "order_status", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to")
    )


def sync_delays(df: DataFrame, s: TableSpec, promised: int = 10) -> DataFrame:
    """Per day, the seconds from a row's stamp to the poll that first delivered it.

    Leaves out the initial snapshot and rows without a stamp. Rows are counted
    per day and delay first, so the 95th percentile is exact and no task holds a
    day's rows.
    """
    polled = poll_time(s.poll)
    delay = F.timestamp_diff("MICROSECOND", F.col(s.version), polled) / F.lit(1_000_000.0)
    counts = (
        collapse_identical(df.where(F.col(s.version).isNotNull()), s.poll)
        .where(F.col(s.poll) > 0)
        .groupBy(to_date(polled).alias("poll_date"), delay.alias("delay"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    day = Window.partitionBy("poll_date")
    ranked = counts.withColumn("upto", F.sum("n").over(day.orderBy("delay"))).withColumn("all", F.sum("n").over(day))
    return ranked.groupBy("poll_date").agg(
        F.sum("n").alias("new_rows"),
        F.sum(F.when(F.col("delay") < promised, F.col("n")).otherwise(0)).alias("on_time_rows"),
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * 95, F.col("delay"))).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    ).select(F.lit(s.name).alias("table_name"), "*")
