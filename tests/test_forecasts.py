"""Forecasts against what came true, and groups of buyers against a plain search."""

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.functions.sqltext import LINE_REVENUE
from ordermart.plans import customers, forecasts
from ordermart.sources.tables import RetailTables, load_tables
from tests.conftest import data_root
from tests.fixtures import edge_tables

CUTOFF = dt.date(2024, 3, 31)
FORECASTS = [forecasts.sales_forecast, forecasts.customer_spend_forecast]
SALES = f"""
SELECT o.customer_id, o.order_date AS d, CAST(timezone('UTC', o.loaded_at) AS DATE) AS l, lower(trim(p.category)) AS category,
       strftime(o.order_date, '%Y-%m') AS month, CAST({LINE_REVENUE.replace("unit_price", "i.unit_price")} AS DOUBLE) AS v
FROM '{{0}}/store_orders.parquet' o JOIN '{{0}}/order_items.parquet' i USING (order_id) LEFT JOIN '{{0}}/products.parquet' p USING (product_id)
WHERE o.status = 'completed'
"""


@pytest.fixture(scope="module")
def large():
    return str(data_root() / "sf0.1")


def test_revenue_forecast_beats_last_year(spark, large):
    found = {(r.category, r.month): r.revenue_forecast for r in forecasts.sales_forecast(load_tables(spark, large), CUTOFF).collect()}
    sales = duckdb.sql(SALES.format(large))
    came = dict(((c, m), v) for c, m, v in sales.aggregate("category, month, sum(v)").fetchall())
    known = dict(((c, m), v) for c, m, v in sales.filter(f"d <= '{CUTOFF}' AND l <= '{CUTOFF}'").aggregate("category, month, sum(v)").fetchall())
    months = [f"{2024 + m // 12}-{m % 12 + 1:02}" for m in range(3, 15)]
    assert set(found) == {(c, m) for c, _ in known if c for m in months} and min(found.values()) >= 0
    year_before = {(c, m): known.get((c, f"{int(m[:4]) - 1}{m[4:]}"), 0) for c, m in found}
    error = lambda guess: sum(abs((guess[key] or 0) - (came.get(key) or 0)) for key in found)
    assert error(found) <= 0.85 * error(year_before)


def test_spend_forecast_finds_the_best_customers(spark, large):
    found = {r.customer_id: r.spend_forecast for r in forecasts.customer_spend_forecast(load_tables(spark, large), CUTOFF).collect()}
    sales = duckdb.sql(SALES.format(large))
    known = dict(sales.filter(f"d <= '{CUTOFF}' AND l <= '{CUTOFF}'").aggregate("customer_id, sum(v)").fetchall())
    spent = dict(sales.filter(f"d > '{CUTOFF}' AND d <= DATE '{CUTOFF}' + 365").aggregate("customer_id, sum(v)").fetchall())
    assert known.keys() <= found.keys() and min(found.values()) >= 0
    best = lambda guess: sum(spent.get(c) or 0 for c in sorted(found, key=lambda c: -(guess.get(c) or 0))[: len(found) // 10])
    assert best(found) >= 1.08 * best(known)
    assert abs(sum(found.values()) / sum(spent.get(c) or 0 for c in found) - 1) < 0.15


@pytest.mark.parametrize("forecast", FORECASTS, ids=lambda f: f.__name__)
def test_later_orders_change_no_forecast(forecast, tables, spark):
    past = RetailTables(
        customers=tables.customers,
        products=tables.products,
        orders=tables.orders.where((F.col("order_date") <= F.lit(CUTOFF)) & (F.col("loaded_at") < F.lit(dt.datetime(2024, 4, 1)))),
        order_items=tables.order_items,
    )
    assert sorted(forecast(tables, CUTOFF).collect()) == sorted(forecast(past, CUTOFF).collect())
    assert forecast(edge_tables(spark, orders=[], items=[])).count() == 0


def _plain_search(x: np.ndarray, k: int) -> float:
    """The least sum of squared distances that 30 random starts find."""
    draw, best = np.random.default_rng(1), np.inf
    for _ in range(30):
        centres = x[draw.choice(len(x), k, replace=False)]
        for _ in range(100):
            nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([x[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
        best = min(best, ((x - centres[nearest]) ** 2).sum())
    return best


def test_groups_of_buyers_are_as_close_as_a_search_finds(tables):
    rows = customers.customer_clusters(tables).collect()
    assert len(rows) == customers.buyer_measures(tables).count()
    x = np.log1p(np.maximum(np.array([[r.recency_days, r.frequency, float(r.monetary)] for r in rows]), 0))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    part = np.array([r.cluster for r in rows])
    assert set(part) == {1, 2, 3}
    assert sum(((x[part == i] - x[part == i].mean(axis=0)) ** 2).sum() for i in (1, 2, 3)) <= 1.01 * _plain_search(x, 3)
    means = [np.mean([float(r.monetary) for r in rows if r.cluster == i]) for i in (1, 2, 3)]
    assert means == sorted(means, reverse=True)
    groups = {(r.recency_days, r.frequency, r.monetary): r.cluster for r in rows}
    assert all(groups[r.recency_days, r.frequency, r.monetary] == r.cluster for r in rows)


def test_few_buyers_are_groups_of_their_own(spark):
    """Orders made up for the test: buyers 1 and 2 bought alike, buyer 3 later."""
    loaded = dt.datetime(2024, 2, 1)
    orders = [(i, i, dt.date(2024, 1, 1 + (i == 3)), "completed", loaded) for i in (1, 2, 3)]
    found = {r.customer_id: r.cluster for r in customers.customer_clusters(edge_tables(spark, orders=orders, items=[])).collect()}
    assert found[1] == found[2] != found[3] and set(found.values()) == {1, 2}
    assert customers.customer_clusters(edge_tables(spark, orders=[], items=[])).count() == 0
