"""Approximate distinct counts stay within 5% of the exact counts in every row."""

from pyspark.sql import functions as F

from ordermart.plans import dashboard as D
from ordermart.plans import reports as R


def test_approx_monthly_buyers_within_five_percent(tables):
    exact = {
        r[0]: r[1]
        for r in tables.orders.where(F.col("status") == "completed")
        .groupBy(F.date_format("order_date", "yyyy-MM"))
        .agg(F.count_distinct("customer_id"))
        .collect()
    }
    approx = {r.month: r.buyers_approx for r in R.approx_monthly_buyers(tables).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_slice_cube_matches_cube_keys_and_revenue(tables):
    exact = {(r.region, r.segment, r.fiscal_quarter): r for r in D.slice_cube(tables).collect()}
    approx = {(r.region, r.segment, r.fiscal_quarter): r for r in D.approx_slice_cube(tables).collect()}
    assert set(approx) == set(exact)
    for key, row in approx.items():
        e = exact[key]
        assert row.revenue == e.revenue
        assert abs(row.orders_approx - e.orders) <= 0.05 * e.orders
        assert abs(row.buyers_approx - e.buyers) <= 0.05 * e.buyers
