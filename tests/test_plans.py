"""The physical plans are the ones wanted at scale: filters reach the scan,
latest reads trim before the shuffle, and nothing runs row-at-a-time Python
or pairs every row with every other."""

import datetime as dt

from martsync.operators.versions import read_latest_spec
from martsync.plans import marts
from martsync.sources.feeds import read_feed
from martsync.specs import SPECS
from martsync.streaming.extract import incremental_extract


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_bounds_reach_the_parquet_scan(spark, sf001):
    df = incremental_extract(read_feed(spark, sf001, "shop_orders"), "updated_at",
                             dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 2))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in plan


def test_latest_read_trims_before_the_shuffle(spark, sf001):
    df = read_latest_spec(read_feed(spark, sf001, "shop_orders"), SPECS["shop_orders"])
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_marts_have_no_python_or_cartesian_steps(spark, sf001):
    for job in (marts.daily_sales_latest, marts.top_categories_latest,
                marts.sales_by_state_latest, marts.top_sellers_latest,
                marts.mart_totals_check, marts.double_count_audit,
                marts.payments_by_type_latest, marts.delivery_times_by_state_latest,
                marts.approx_unique_customers_by_state):
        plan = _plan(job(spark, sf001))
        for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_mart_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(marts.daily_sales_performance(spark, sf001))
    assert "ReadSchema: struct<order_id:string,order_status:string,order_purchase_timestamp:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan


def test_current_row_marts_read_only_keys_stamps_and_used_columns(spark, sf001):
    plan = _plan(marts.daily_sales_latest(spark, sf001))
    used = {"shop_orders": ("order_status", "order_purchase_timestamp"), "order_items": ("price", "freight_value")}
    for table, columns in used.items():
        s = SPECS[table]
        assert all(f"{c}#" in plan for c in columns)
        others = {*s.names} - {*s.key, s.version, s.poll, *columns}
        assert others and not [c for c in others if f"{c}#" in plan]
