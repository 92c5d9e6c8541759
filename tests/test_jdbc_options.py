"""Slicing of JDBC reads: every row falls in exactly one slice."""

import pytest

from martsync.sources.jdbc import hash_predicates, range_options


def test_hash_predicates_cover_every_bucket_once():
    preds = hash_predicates(("order_id", "order_item_id"), 4)
    assert len(preds) == 4
    assert [p.rsplit("= ", 1)[1] for p in preds] == ["0", "1", "2", "3"]
    assert all("order_id::text" in p and "order_item_id::text" in p for p in preds)
    assert all("mod(abs(hashtext(" in p and ", 4)" in p for p in preds)


def test_range_options_name_the_split():
    opts = range_options("updated_at", "2018-01-01 00:00:00", "2018-02-01 00:00:00", 16)
    assert opts == {
        "partitionColumn": "updated_at",
        "lowerBound": "2018-01-01 00:00:00",
        "upperBound": "2018-02-01 00:00:00",
        "numPartitions": "16",
    }


@pytest.mark.parametrize("fn", [lambda: hash_predicates(("k",), 0), lambda: range_options("c", 0, 1, 0)])
def test_zero_slices_refused(fn):
    with pytest.raises(ValueError):
        fn()


def test_keyless_snapshot_needs_a_range(spark):
    from martsync.sources.jdbc import jdbc_snapshot

    with pytest.raises(ValueError, match="no key"):
        jdbc_snapshot(spark, "jdbc:postgresql://db.invalid/shop", "geolocation", poll_id=0)
    with pytest.raises(ValueError, match="bounds"):
        jdbc_snapshot(spark, "jdbc:postgresql://db.invalid/shop", "geolocation", poll_id=0,
                      range_column="updated_at")
