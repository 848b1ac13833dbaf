"""Plan checks and invariants on the stored sf0.01 tables."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators import quality as Q
from ordermart.plans import dashboard as D
from ordermart.plans import kpis as K
from ordermart.plans import reports as R
from tests.helpers import diff_rows

PURE = {
    "monthly_revenue_view": lambda t: R.monthly_revenue_view(t),
    "region_performance": lambda t: R.region_performance(t),
    "segment_performance": lambda t: R.segment_performance(t),
    "category_profitability": lambda t: R.category_profitability(t),
    "product_sales": lambda t: R.product_sales(t),
    "top_customers": lambda t: R.top_customers(t),
    "kpi_revenue": lambda t: K.kpi_revenue(t),
    "segment_kpis": lambda t: K.segment_kpis(t),
    "kpi_cards": lambda t: D.kpi_cards(t),
    "slice_cube": lambda t: D.slice_cube(t),
    "segment_drilldown": lambda t: D.segment_drilldown(t),
    "check_unique": lambda t: Q.check_unique(t),
    "check_foreign_keys": lambda t: Q.check_foreign_keys(t),
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_blocks(df, table: str) -> list[str]:
    """The formatted-explain sections of the Parquet scans of one table."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


@pytest.mark.parametrize("name", sorted(PURE))
def test_no_python_or_cartesian_operators(name, tables):
    plan = plan_of(PURE[name](tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize(
    "build",
    [
        lambda t: R.region_performance(t, 2024),
        lambda t: K.kpi_revenue(t, 2024),
        lambda t: D.kpi_cards(t, 2024),
        lambda t: D.slice_cube(t, 2024),
    ],
)
def test_year_filter_reaches_orders_scan(build, tables):
    scans = scan_blocks(build(tables), "store_orders")
    assert scans
    assert all("GreaterThanOrEqual(order_date" in s and "LessThan(order_date" in s for s in scans)


def test_columns_are_pruned_at_the_scan(tables):
    plan = plan_of(R.region_performance(tables, 2024))
    items = [line for line in plan.split("\n") if "FileScan" in line and "order_items" in line]
    assert items and all("item_id" not in s and "product_id" not in s for s in items)
    customers = [line for line in plan.split("\n") if "FileScan" in line and "customers" in line]
    assert customers and all("email" not in s and "name" not in s for s in customers)


@pytest.mark.parametrize("name", ["region_performance", "segment_kpis", "slice_cube", "kpi_cards", "product_sales"])
def test_results_do_not_depend_on_partitioning(name, spark, tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = PURE[name](tables).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = PURE[name](tables.__class__(*(df.repartition(5) for df in (tables.customers, tables.products, tables.orders, tables.order_items)))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff_rows(a, b, rel=0.0) == []


def test_cube_total_row_equals_cards_and_unsliced_panels(tables):
    cube = {(r[0], r[1], r[2]): r for r in D.slice_cube(tables).collect()}
    total = cube[("all", "all", "all")]
    cards = {r["metric"]: r for r in D.kpi_cards(tables).collect()}
    assert total["revenue"] == cards["revenue"]["current"]
    assert Decimal(total["orders"]) == cards["orders"]["current"]
    quarters = sum(r["orders"] for k, r in cube.items() if k[0] == "all" and k[1] == "all" and k[2] != "all")
    assert quarters == total["orders"]
    lakhs = sum(r["revenue_lakhs"] for r in D.category_sales(tables).collect())
    assert abs(lakhs * 100000 - total["revenue"]) <= Decimal("0.005") * 100000 * 20


def test_a_sliced_panel_equals_the_cube_row(tables):
    s = D.Slice(region="metro", segment="regular", fiscal_quarter=2)
    cube = {(r[0], r[1], r[2]): r for r in D.slice_cube(tables).collect()}
    row = cube[("metro", "regular", "2")]
    cards = {r["metric"]: r for r in D.kpi_cards(tables, 2024, s).collect()}
    assert cards["revenue"]["current"] == row["revenue"]
    assert cards["orders"]["current"] == Decimal(row["orders"])


def test_unknown_slice_value_gives_no_rows_not_totals(tables):
    s = D.Slice(region="atlantis")
    assert D.segment_mix(tables, 2024, s).count() == 0
    assert D.region_sales(tables, 2024, s).count() == 0
    cards = {r["metric"]: r for r in D.kpi_cards(tables, 2024, s).collect()}
    assert cards["revenue"]["current"] == 0 and cards["active_customers"]["current"] == 0
    trend = D.fiscal_trend(tables, 2024, s).collect()
    assert len(trend) == 12 and all(r["rev_current_k"] == 0 for r in trend)
    q = D.fiscal_churn(tables, 2024, D.Slice(fiscal_quarter="9")).collect()
    assert [r["base"] for r in q] == [0, 0, 0, 0] and all(r["churn_pct"] is None for r in q)


def test_shares_add_to_one_hundred(tables):
    for df, col in [
        (R.region_performance(tables), "revenue_share_pct"),
        (K.segment_kpis(tables), "rev_share"),
        (D.segment_mix(tables), "share_pct"),
        (R.repeat_customer_tiers(tables), "pct_of_base"),
    ]:
        total = sum(float(r[col]) for r in df.collect() if r[col] is not None)
        assert abs(total - 100) < 0.05 * df.count(), (col, total)


def test_region_and_monthly_revenue_agree(tables):
    region_total = R.region_performance(tables, 2024).agg(F.sum("net_revenue")).first()[0]
    view = R.monthly_revenue_view(tables).where("fiscal_year = 2024").agg(F.sum("net_revenue")).first()[0]
    assert abs(region_total - view) <= Decimal("0.01") * 20


def test_cleaning_twice_changes_nothing(tables):
    from ordermart.operators.joins import dedup_orders, valid_price_lines

    once = dedup_orders(tables.orders)
    assert once.exceptAll(dedup_orders(once)).count() == 0
    lines = valid_price_lines(tables.order_items)
    assert lines.count() == valid_price_lines(lines).count()


def test_quarter_slice_zeroes_other_months_and_quarters(tables):
    s = D.Slice(fiscal_quarter=2)
    trend = {r.fiscal_month: r for r in D.fiscal_trend(tables, 2024, s).collect()}
    assert all(trend[m].rev_current_k == 0 and trend[m].rev_prior_k == 0 for m in trend if m not in (4, 5, 6))
    assert all(trend[m].rev_current_k > 0 for m in (4, 5, 6))
    assert [trend[m].month for m in (4, 5, 6)] == [7, 8, 9]
    churn = {r.fiscal_quarter: r for r in D.fiscal_churn(tables, 2024, s).collect()}
    assert all(churn[q].churned == 0 for q in (1, 3, 4))
    full = {r.fiscal_quarter: r.churned for r in D.fiscal_churn(tables, 2024).collect()}
    assert churn[2].churned == full[2]
    cards = {r.metric: r for r in D.kpi_cards(tables, 2024, s).collect()}
    base = D.fiscal_churn(tables, 2024).first().base
    expected = (Decimal(full[2]) * 100 / base).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert cards["churn_rate"].current == expected
