"""A look-back poll recovers rows committed after the mark passed their stamp,
and never takes again a row the landing copy holds."""

import datetime as dt

from pyspark.sql import types as T

from martsync.streaming.extract import incremental_extract, look_back_extract

SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])


def _t(s):
    return dt.datetime(2026, 1, 1, 0, 0, s)


def test_look_back_takes_late_rows_once(spark):
    # Made-up rows: "c" was committed after the poll that set the mark to 12 s,
    # though its stamp is 11 s; "e" repeats a landed row with a NULL status.
    landed = spark.createDataFrame([
        ("a", "created", _t(10), 1), ("b", "shipped", _t(12), 1), ("e", None, _t(9), 1),
    ], SCHEMA)
    source = spark.createDataFrame([
        ("a", "created", _t(10), 1), ("b", "shipped", _t(12), 1), ("e", None, _t(9), 1),
        ("c", "created", _t(11), 2), ("d", "created", _t(15), 2), ("old", "created", _t(1), 2),
        ("n", "created", None, 2),
    ], SCHEMA)
    mark = _t(12)
    strict = {r.order_id for r in incremental_extract(source, "updated_at", mark).collect()}
    assert strict == {"d"}
    got = sorted(r.order_id for r in look_back_extract(
        source, landed, "updated_at", mark, look_back=dt.timedelta(seconds=5)).collect())
    assert got == ["c", "d"]


def test_look_back_keeps_repeated_new_rows(spark):
    landed = spark.createDataFrame([], SCHEMA)
    source = spark.createDataFrame([("x", "created", _t(20), 3), ("x", "created", _t(20), 3)], SCHEMA)
    got = look_back_extract(source, landed, "updated_at", _t(12)).count()
    assert got == 2


def test_look_back_from_the_start_reads_everything_stamped(spark):
    landed = spark.createDataFrame([("a", "created", _t(10), 1)], SCHEMA)
    source = spark.createDataFrame([("a", "created", _t(10), 1), ("b", "created", _t(3), 1)], SCHEMA)
    got = [r.order_id for r in look_back_extract(source, landed, "updated_at", None).collect()]
    assert got == ["b"]
