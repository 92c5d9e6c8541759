"""Whole seconds, cut and rounded."""

import datetime as dt

import pytest

from martsync.functions.time import local_now, whole_seconds


@pytest.mark.parametrize(
    "stamp, cut, rounded",
    [
        ("2026-03-01 10:00:00.499999", "2026-03-01 10:00:00", "2026-03-01 10:00:00"),
        ("2026-03-01 10:00:00.5", "2026-03-01 10:00:00", "2026-03-01 10:00:01"),
        ("2025-12-31 23:59:59.9", "2025-12-31 23:59:59", "2026-01-01 00:00:00"),
        (None, None, None),
    ],
)
def test_whole_seconds(spark, stamp, cut, rounded):
    row = spark.createDataFrame([(stamp,)], "s string").selectExpr("CAST(s AS timestamp_ntz) AS t")
    found = row.select(whole_seconds("t").cast("string"), whole_seconds("t", rounded=True).cast("string")).first()
    assert tuple(found) == (cut, rounded)
    assert row.select(whole_seconds("t", rounded=True).alias("t")).schema == row.schema


def test_local_now_is_rounded_like_a_stored_stamp(spark):
    instant = dt.datetime(2026, 8, 14, 3, 0, 0, 700_000, tzinfo=dt.timezone.utc)
    assert spark.range(1).select(local_now("Asia/Jakarta", instant)).first()[0] == dt.datetime(2026, 8, 14, 10, 0, 1)
