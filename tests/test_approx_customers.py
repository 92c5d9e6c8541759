"""The approximate per-state customer count stays within 5% of the exact one,
while orders and revenue stay exact."""

import os

import pytest

from martsync.plans import marts
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_customers_close_to_exact(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = {r.state: r for r in marts.sales_by_state_latest(spark, root).collect()}
    approx = {r.state: r for r in marts.approx_unique_customers_by_state(spark, root).collect()}
    assert set(approx) == set(exact)
    assert approx
    for state, a in approx.items():
        e = exact[state]
        assert a.total_orders == e.total_orders
        assert a.total_revenue == e.total_revenue
        assert abs(a.approx_unique_customers - e.total_unique_customers) <= 0.05 * e.total_unique_customers


def test_approx_columns(spark):
    df = marts.approx_unique_customers_by_state(spark, os.path.join(data_root(), "sf0.001"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("state", "string"),
        ("approx_unique_customers", "double"),
        ("total_orders", "bigint"),
        ("total_revenue", "decimal(20,2)"),
    ]
