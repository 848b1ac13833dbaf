"""Baskets, customer histories, forecasts and master data, on the stored tables and on rows made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermart.plans import baskets, customers, jobs, masterdata, revenue
from ordermart.sources.storage import work_path
from ordermart.sources.tables import RetailTables
from tests.fixtures import edge_tables
from tests.helpers import diff_rows

LOADED = dt.datetime(2024, 6, 1, 12)


def test_pairs_of_large_baskets_match_a_count(spark):
    """Baskets of up to 90 products in blocks of 7; product 1 is in every one of them."""
    held = {i: sorted({1, *range(i % 5, 2 * i, 1 + i % 7)}) for i in range(1, 46)} | {100: [5], 101: [1, 2]}
    orders = [(i, 1, dt.date(2024, 1, 1), "completed" if i < 101 else "Completed", LOADED) for i in held]
    items = [(0, i, p, 1, D("1.00"), D("0")) for i, products in held.items() for p in products * 2]
    found = baskets.products_bought_together(edge_tables(spark, orders=orders, items=items), block=7).collect()
    del held[101]
    together = Counter(pair for products in held.values() for pair in combinations(products, 2))
    alone = Counter(p for products in held.values() for p in products)
    expected = [(a, b, n, alone[a], alone[b], n * len(held) / (alone[a] * alone[b])) for (a, b), n in together.items()]
    assert diff_rows(found, expected) == []


def test_repurchase_gaps_and_lifetimes_by_hand(spark):
    """Product 10: gaps of 4, 6 and 10 days by two buyers, and one who never came back; product 20: one buyer."""
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    bought = [(1, 0, 10), (1, 4, 10), (1, 4, 10), (1, 10, 10), (2, 1, 10), (2, 11, 10), (3, 5, 10), (3, 5, 20)]
    orders = [(n, customer, day(at), "completed", LOADED) for n, (customer, at, _) in enumerate(bought)]
    items = [(n, n, product, 1, D("1.00"), D("0")) for n, (*_, product) in enumerate(bought)]
    # Of three customers, one leaves in month 0 and one in month 2; one is still there after month 1.
    people = [
        (i, "n", None, None, "s", dt.date(2024, month, 20), True, churned)
        for i, (month, churned) in enumerate([(1, dt.date(2024, 1, 31)), (2, dt.date(2024, 4, 1)), (3, None), (3, dt.date(2024, 3, 1))])
    ]
    t = edge_tables(spark, orders=orders, items=items, customers=people)
    assert sorted(tuple(r) for r in baskets.product_repurchase(t).collect()) == [(10, 3, 2, D("66.67"), 6.0), (20, 1, 0, D("0.00"), None)]
    found = customers.customer_lifetime_curve(t, dt.date(2024, 4, 30)).orderBy("month_no").collect()
    assert [tuple(r)[1:4] for r in found] == [(0, 3, 1), (1, 2, 0), (2, 1, 1)]
    assert [r.survival for r in found] == pytest.approx([2 / 3, 2 / 3, 0])


@pytest.fixture(scope="module")
def busy(spark):
    """Customer 7 places most of 600 orders, many on one day; one in five is cancelled."""
    orders = [
        (n * 37 % 601, 7 if n % 3 else n % 20, dt.date(2023, 11, 1) + dt.timedelta(days=n * n % 90), "cancelled" if n % 5 == 0 else "completed", LOADED)
        for n in range(1, 601)
    ]
    items = [(n, o[0], 10, n % 4 + 1, D("2.50"), D("10.00") if n % 2 else None) for n, o in enumerate(orders * 2)]
    return orders, items, edge_tables(spark, orders=orders, items=items)


def test_history_of_a_busy_customer(busy):
    orders, items, tables = busy
    value = defaultdict(D)
    for _, order, _, quantity, price, discount in items:
        value[order] += quantity * price * (1 - discount / 100) if discount is not None else 0
    expected, state = [], {}
    for order, customer, day, status, _ in sorted(orders, key=lambda o: (o[2], o[0])):
        number, last, total = state.get(customer, (0, None, D(0)))
        total += value[order] if status == "completed" else 0
        state[customer] = number + 1, day, total
        expected.append((order, customer, day, status, number + 1, (day - last).days if last else None, value[order], total))
    assert diff_rows(customers.customer_order_history(tables).collect(), expected) == []


def test_history_of_one_customer_opens_few_files(spark, sf001, tables):
    path = work_path(spark, "test_history")
    written = jobs.customer_order_history(spark, sf001, path)
    rows = customers.read_customer_history(spark, path, 1000)
    assert written.count() == tables.orders.count()
    assert rows.count() == tables.orders.where("customer_id = 1000").count() > 0
    opened = rows.select(F.input_file_name()).distinct().count()
    assert opened * 20 < len(written.inputFiles())


def test_scores_give_equal_values_equal_scores(busy):
    found = {r.customer_id: r for r in customers.customer_value_scores(busy[2]).collect()}
    for measure, sign, score in (("recency_days", 1, "recency_score"), ("frequency", -1, "frequency_score"), ("monetary", -1, "monetary_score")):
        for row in found.values():
            better = sum(sign * other[measure] < sign * row[measure] for other in found.values())
            assert row[score] == 5 - 5 * better // len(found)


def test_buyers_of_a_rolling_year(spark):
    """Customers who come back after 2, 12, 13 and 30 months."""
    months = {1: [0, 2, 3], 2: [0, 12], 3: [0, 13, 15], 4: [5, 35]}
    day = lambda at: dt.date(2020 + at // 12, at % 12 + 1, 28)
    orders = [(10 * c + i, c, day(at), "completed", LOADED) for c, ats in months.items() for i, at in enumerate(ats)]
    items = [(o[0], o[0], 10, 1, D("1.00"), D("0")) for o in orders]
    found = sorted(revenue.rolling_year_measures(edge_tables(spark, orders=orders, items=items)).collect())
    assert [r.month for r in found] == [f"{day(at):%Y-%m}" for at in range(36)]
    assert [r.buyers_12m for r in found] == [sum(any(at - 12 < m <= at for m in ats) for ats in months.values()) for at in range(36)]
    assert [r.orders_12m for r in found] == [sum(at - 12 < m <= at for ats in months.values() for m in ats) for at in range(36)]


def test_no_orders(spark):
    empty = edge_tables(spark, orders=[], items=[])
    for query in (baskets.products_bought_together, customers.customer_order_history, customers.customer_value_scores, revenue.rolling_year_measures, revenue.revenue_revisions):
        assert query(empty).count() == 0
    assert [(r.lines, r.amount) for r in revenue.revenue_reconciliation(empty).collect()] == [(0, 0)] * 7
    assert all(0 <= r.churn_probability <= 1 for r in customers.churn_forecast(empty).collect())
    assert customers.churn_forecast(edge_tables(spark, customers=[], orders=[], items=[])).count() == 0


def test_reconciliation_adds_up(tables):
    rows = sorted(revenue.revenue_reconciliation(tables).collect())
    assert (sum(r.lines for r in rows[:6]), sum(r.amount for r in rows[:6])) == (rows[6].lines, rows[6].amount)


def test_forecast_ranks_churners_and_ignores_the_future(spark, tables):
    cutoff = dt.date(2024, 3, 31)
    known = lambda day: F.when(F.col(day) <= F.lit(cutoff), F.col(day))
    past = RetailTables(
        customers=tables.customers.where(F.col("registration_dt") <= F.lit(cutoff)).withColumns({"churn_dt": known("churn_dt"), "is_active": F.lit(None).cast("boolean")}),
        products=tables.products,
        orders=tables.orders.where((F.col("order_date") <= F.lit(cutoff)) & (F.col("loaded_at") < F.lit(dt.datetime(2024, 4, 1)))),
        order_items=tables.order_items,
    )
    found = {r.customer_id: r.churn_probability for r in customers.churn_forecast(tables, cutoff).collect()}
    assert found == {r.customer_id: r.churn_probability for r in customers.churn_forecast(past, cutoff).collect()}
    left = {r.customer_id for r in tables.customers.where(F.col("churn_dt") <= F.lit(cutoff + dt.timedelta(days=365))).collect()}
    gone, here = ([p for c, p in found.items() if (c in left) == side] for side in (True, False))
    right = sum((g > h) + (g == h) / 2 for g in gone for h in here)
    assert right >= 0.7 * len(gone) * len(here) > 0


MASTER_DATA = [
    ("merge_duplicate_customers", masterdata.merge_duplicate_customers, masterdata.MERGE_DUPLICATE_CUSTOMERS_SQL),
    ("conform_labels", masterdata.conform_labels, masterdata.CONFORM_LABELS_SQL),
    ("derive_active_flag", masterdata.derive_active_flag, masterdata.DERIVE_ACTIVE_FLAG_SQL),
]


@pytest.mark.parametrize("name,job,sql", MASTER_DATA, ids=[c[0] for c in MASTER_DATA])
def test_master_data_jobs_change_nothing_the_second_time(name, job, sql, spark, sf001, duck):
    once, twice = work_path(spark, name), work_path(spark, name)
    assert diff_rows(job(spark, sf001, once).collect(), duck.sql(sql).fetchall()) == []
    again = job(spark, once, twice)
    if name == "derive_active_flag":
        assert again.count() == 0
    elif name == "conform_labels":
        assert again.where("stored_value <> standard_value").count() == 0
    else:
        assert again.where("customer_id <> merged_id OR accounts > 1").count() == 0
    for table in ("customers", "products", "store_orders"):
        before = spark.read.parquet(f"{sf001}/{table}.parquet")
        if table == "customers" or (name, table) in {("conform_labels", "products"), ("conform_labels", "store_orders"), ("merge_duplicate_customers", "store_orders")}:
            first, second = (spark.read.parquet(f"{root}/{table}.parquet") for root in (once, twice))
            assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
            if name != "merge_duplicate_customers" or table != "customers":
                changed = {"conform_labels": ("region", "segment", "category", "status"), "derive_active_flag": ("is_active",)}.get(name, ("customer_id",))
                assert first.drop(*changed).exceptAll(before.drop(*changed)).count() == 0 and first.count() == before.count()
