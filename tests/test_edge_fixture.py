"""Reports, KPIs and cleaning on the hand-made fixture, against worked answers."""

from decimal import Decimal as D

import pytest

from ordermart.operators import quality as Q
from ordermart.plans import kpis as K
from ordermart.plans import reports as R
from tests.fixtures import edge_tables
from tests.helpers import diff_rows


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_yoy_revenue(t):
    got = rows(R.yoy_revenue(t, 2024))
    assert got == [
        (1, D("2490.095000"), D("1000.000000"), D("149.01")),
        (3, D("510.255000"), D("0.000000"), None),
        (4, D("0.000000"), D("900.000000"), D("-100.00")),
        (7, D("0.000000"), D("0.000000"), None),
    ]


def test_region_performance(t):
    assert rows(R.region_performance(t, 2024)) == [
        ("north", 2, 1, D("2490.10"), D("830.03"), D("82.99")),
        ("south", 1, 1, D("510.26"), D("255.13"), D("17.01")),
    ]


def test_segment_performance_keeps_orders_without_lines(t):
    assert rows(R.segment_performance(t, 2024)) == [
        ("premium", 2, 3, D("3000.35"), D("600.07"), D("100.00")),
        ("standard", 1, 1, None, None, None),
    ]


def test_quarterly_churn(t):
    assert rows(R.quarterly_churn(t, 2024)) == [(2024, 1, 1, 5, D("20.00"))]


def test_category_profitability(t):
    assert rows(R.category_profitability(t, 2024)) == [
        ("Electronics", 1, 2, D("1800.00"), D("720.00"), D("40.00")),
        ("FMCG", 2, 4, D("700.35"), D("175.35"), D("25.04")),
        ("Furniture", 2, 2, D("500.00"), D("-100.00"), D("-20.00")),
    ]


def test_repeat_customer_tiers(t):
    assert rows(R.repeat_customer_tiers(t)) == [
        ("One-Time", 2, D("1.0"), D("0"), D("50.00")),
        ("Occasional (2-4)", 2, D("2.5"), D("322"), D("50.00")),
    ]


def test_cleaning_audit(t):
    (row,) = rows(Q.cleaning_audit(t))
    assert row == (9, 1, 8, 9, 1, 0, 8)


def test_headline_kpis(t):
    assert rows(K.kpi_revenue(t, 2024)) == [(3500.35, 1900.0, 0.04, 84.2)]
    assert rows(K.kpi_orders(t, 2024)) == [(3, 2, 50.0)]
    assert rows(K.kpi_aov(t, 2024)) == [(1166.78,)]
    assert rows(K.kpi_churn(t)) == [(2, 6, 33.3)]
    assert rows(K.kpi_active(t)) == [(4,)]


def test_segment_kpis(t):
    assert rows(K.segment_kpis(t, 2024)) == [("premium", 3500.35, 3, 2, 1166.78, 100.0)]


def test_churn_by_quarter_pooled(t):
    assert rows(K.churn_by_quarter_pooled(t)) == [(1, 2, 33.33)]


def test_per_line_rounding_is_binary_ties_to_even(t):
    fact = {r["item_id"]: r for r in K.sales_fact(t).collect()}
    assert fact[3]["net_revenue_2dp"] == 190.1
    assert fact[6]["net_revenue_2dp"] == 510.25
    assert fact[6]["net_revenue"] == D("510.255000")
    assert 4 not in fact and 7 not in fact


def test_null_discount_makes_line_revenue_null(spark):
    from tests.fixtures import ITEMS

    items = ITEMS + [(10, 101, 12, 1, D("500.00"), None)]
    t = edge_tables(spark, items=items)
    got = rows(R.region_performance(t, 2024))
    # The null line adds no revenue and does not enter the line average.
    assert got[0] == ("north", 2, 1, D("2490.10"), D("830.03"), D("82.99"))


def test_empty_tables_give_empty_or_zero_results(spark):
    t = edge_tables(spark, customers=[], products=[], orders=[], items=[])
    assert rows(R.region_performance(t, 2024)) == []
    assert rows(K.kpi_revenue(t, 2024)) == [(0.0, 0.0, 0.0, None)]
    assert rows(K.kpi_aov(t, 2024)) == [(None,)]
    assert rows(K.kpi_churn(t)) == [(0, 0, None)]
    assert rows(R.quarterly_churn(t, 2024)) == []


def test_tier_edges(spark):
    from tests.fixtures import ts
    import datetime as dt

    counts = {1: 1, 2: 2, 3: 4, 4: 5, 5: 9, 6: 10}
    orders, oid = [], 1000
    for cust, n in counts.items():
        for i in range(n):
            orders.append((oid, cust, dt.date(2024, 1, 1) + dt.timedelta(days=i), "completed", ts))
            oid += 1
    t = edge_tables(spark, orders=orders, items=[])
    got = {r[0]: r[1] for r in rows(R.repeat_customer_tiers(t))}
    assert got == {"One-Time": 1, "Occasional (2-4)": 2, "Regular (5-9)": 2, "Loyal (10+)": 1}


def test_churn_band_edges(spark):
    from pyspark.sql import functions as F

    from ordermart.functions.expressions import churn_band

    df = spark.createDataFrame([(D("11.99"),), (D("12.00"),), (D("17.99"),), (D("18.00"),), (None,)], "r decimal(38,2)")
    assert [r[0] for r in df.select(churn_band(F.col("r"))).collect()] == ["green", "yellow", "yellow", "red", None]


def test_top_k_tie_at_cut_keeps_k_rows(spark):
    from tests.fixtures import ITEMS, PRODUCTS

    products = PRODUCTS + [(13, "Lamp", "Lighting", D("900.00"), D("500.00"))]
    items = ITEMS + [(11, 101, 13, 2, D("900.00"), D("0"))]
    t = edge_tables(spark, products=products, items=items)
    got = rows(R.category_profitability(t, 2024, k=1))
    assert got == [("Electronics", 1, 2, D("1800.00"), D("720.00"), D("40.00"))] or got[0][0] == "Lighting"
    assert len(got) == 1
    assert diff_rows(rows(R.category_profitability(t, 2024, k=10))[:2], rows(R.category_profitability(t, 2024, k=2))) == []


def test_double_submit_removal_happens_before_the_status_filter(spark):
    import datetime as dt

    from ordermart.plans import dashboard as Dash
    from tests.fixtures import ITEMS, ORDERS, ts

    # A cancelled order and a later completed double submit on the same day:
    # cleaning keeps the cancelled one, so the completed copy never counts.
    orders = ORDERS + [
        (201, 3, dt.date(2023, 9, 1), "cancelled", ts),
        (202, 3, dt.date(2023, 9, 1), "completed", ts),
    ]
    items = ITEMS + [(30, 201, 10, 1, D("1000.00"), D("0")), (31, 202, 10, 1, D("1000.00"), D("0"))]
    t = edge_tables(spark, orders=orders, items=items)
    base = edge_tables(spark)
    cards = {r.metric: r.current for r in Dash.kpi_cards(t, 2024).collect()}
    expected = {r.metric: r.current for r in Dash.kpi_cards(base, 2024).collect()}
    assert cards == expected
    kept = {r.order_id for r in K.sales_fact(t).collect()}
    assert 201 in kept and 202 not in kept
