"""The sales fact kept current by loads: counts, contents, reruns and late orders."""

import datetime as dt
from pathlib import Path

from ordermart.operators.joins import sales_fact
from ordermart.plans import fact_load as L
from ordermart.sources.tables import load_tables
from tests.helpers import diff_rows


def _files(out):
    return {p: p.stat().st_mtime_ns for p in Path(out).rglob("*.parquet")}


def test_loads_follow_late_orders(spark, sf001, tmp_path):
    """Orders made up for the test: the second load replaces one order and empties its month, the third adds nothing."""
    source, out = str(tmp_path / "tables"), str(tmp_path / "fact")
    at = lambda year, month: dt.datetime(year, month, 5, tzinfo=dt.timezone.utc)
    customer = load_tables(spark, sf001).customers.limit(1)
    (customer_id,) = customer.select("customer_id").first()
    orders = [
        (20, customer_id, dt.date(2023, 1, 9), "completed", at(2023, 1)),
        (21, customer_id, dt.date(2023, 2, 9), "completed", at(2023, 3)),
        (10, customer_id, dt.date(2023, 1, 9), "returned", at(2023, 4)),  # has no lines, yet replaces 20
        (22, customer_id, dt.date(2023, 4, 9), None, at(2023, 4)),
        (30, customer_id, dt.date(2023, 2, 9), "completed", at(2024, 12)),  # a double of 21
    ]
    lines = [(i, order, 1, 2, "3.00", "0.00") for i, order in enumerate([20, 20, 21, 22, 22, 22, 30])]
    frames = {
        "customers": customer,
        "products": spark.sql("SELECT 1L product_id, 'p' name, 'c' category, 3.00 unit_price, 1.00 cost_price"),
        "store_orders": spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, status string, loaded_at timestamp"),
        "order_items": spark.createDataFrame(lines, "item_id long, order_id long, product_id long, quantity int, unit_price string, discount_pct string"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{source}/{name}.parquet")
    found = [tuple(r) for r in L.incremental_fact_load(spark, source, out).collect()]
    assert found == [("2023-Q1", 2, 3, 0, 3), ("2023-Q2", 2, 3, 2, 4), ("2024-Q4", 1, 0, 0, 4)]
    assert sorted(r.order_id for r in L.read_fact(spark, out).collect()) == [21, 22, 22, 22]
    first = L.finished_loads(spark, out)[:1]
    assert sorted(r.order_id for r in L.read_fact(spark, out, first).collect()) == [20, 20, 21]
    assert [m.month for m in L.finished_loads(spark, out)[1].months] == ["2023-01", "2023-04"]


def test_late_orders_do_not_rewrite_their_month(spark, sf001, tmp_path):
    """Each load writes the rows that it adds and no others, though late orders change old months in most loads."""
    out = str(tmp_path)
    found = L.incremental_fact_load(spark, sf001, out).collect()
    rows = {r.load_quarter: spark.read.option("recursiveFileLookup", True).parquet(f"{out}/*/{r.load_quarter}/order_month=*").count() for r in found}
    assert rows == {r.load_quarter: r.rows_added for r in found}


def test_loads_build_the_whole_fact_once(spark, sf001, tables, duck, tmp_path):
    out = str(tmp_path)
    found = L.incremental_fact_load(spark, sf001, out)
    expected = duck.sql(L.INCREMENTAL_FACT_LOAD_SQL)
    assert found.columns == list(expected.columns)
    assert diff_rows(found.collect(), expected.fetchall()) == []
    assert diff_rows(L.read_fact(spark, out).collect(), sales_fact(tables).collect()) == []
    written = _files(out)
    assert L.incremental_fact_load(spark, sf001, out).collect() == found.collect()
    assert _files(out) == written
