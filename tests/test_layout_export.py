"""Layouts and exports round-trip their rows exactly; a year reads only its files."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ordermart.sources import layout as L
from tests.fixtures import CUSTOMERS, edge_tables


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_orders_by_year_round_trip_and_pruning(spark, tmp_path):
    t = edge_tables(spark)
    path = str(tmp_path / "orders")
    L.write_orders_by_year(t.orders, path)
    back = spark.read.parquet(path)
    assert same_multiset(back.select(*t.orders.columns), t.orders)
    one_year = back.where(F.col("order_year") == 2024)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "= 2024)]" in plan
    files = {r[0] for r in one_year.select(F.input_file_name()).distinct().collect()}
    assert files and all("order_year=2024" in f for f in files)


def test_customers_by_region_segment_keep_null_empty_and_case(spark, tmp_path):
    # Made-up spellings: null, empty, case and trailing-space variants.
    extra = [
        (20, "N1", "n1@example.com", None, "premium", dt.date(2023, 1, 1), True, None),
        (21, "N2", "n2@example.com", "", "premium", dt.date(2023, 1, 1), True, None),
        (22, "N3", "n3@example.com", "North", "premium", dt.date(2023, 1, 1), True, None),
        (23, "N4", "n4@example.com", "north ", "Premium", dt.date(2023, 1, 1), True, None),
        (24, "Zoë", "n5@example.com", "süd/ost", "basic", dt.date(2023, 1, 1), True, None),
    ]
    t = edge_tables(spark, customers=CUSTOMERS + extra)
    path = str(tmp_path / "customers")
    L.write_customers_by_region_segment(t.customers, path)
    back = L.read_customers_layout(spark, path)
    assert same_multiset(back.select(*t.customers.columns), t.customers)
    raw = spark.read.parquet(path)
    north = raw.where(L.customer_partition_filter("north"))
    assert {r["customer_id"] for r in north.collect()} == {1, 2}
    assert {r["customer_id"] for r in raw.where(L.customer_partition_filter(None)).collect()} == {20}
    assert {r["customer_id"] for r in raw.where(L.customer_partition_filter("")).collect()} == {21}


def test_bucketed_lines_round_trip(spark, tmp_path):
    t = edge_tables(spark)
    L.write_lines_bucketed(t.order_items, str(tmp_path / "items"), "test_items_bucketed", buckets=4)
    back = spark.table("test_items_bucketed")
    assert same_multiset(back, t.order_items)
    assert len(list((tmp_path / "items").glob("*.parquet"))) <= 4
    per_order = back.groupBy("order_id").count()
    plan = per_order._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan


def test_export_formats_round_trip(spark, tmp_path):
    # Made-up report rows with tricky text: null vs empty, outer spaces, non-ASCII.
    schema = "region string, total_orders bigint, net_revenue decimal(38,2), share double"
    rows = [
        (None, 1, D("10.05"), 0.1),
        ("", 2, D("-3.10"), None),
        ("  metro ", 3, D("12345678901234.99"), 33.33),
        ("Zoë, \"quoted\"", 4, None, 1e-7),
    ]
    df = spark.createDataFrame(rows, schema)
    for fmt in L.FORMATS:
        path = str(tmp_path / fmt)
        L.export_report(df, path, fmt)
        back = L.read_report(spark, path, fmt, df.schema)
        assert same_multiset(back, df), fmt
