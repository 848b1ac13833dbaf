"""Data-quality checks and the quarantining ingestion on planted faults."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordermart.operators import quality as Q
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, edge_tables, ts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def faulty(spark):
    # Made-up faults planted for the test: a repeated line (exact copy), a
    # key shared by two different lines, an orphan order, an orphan product,
    # a case/space variant email, an overlong name and a bad status.
    customers = CUSTOMERS + [
        (7, "G" * 101, " ASHA@example.com", None, "premium", dt.date(2023, 1, 1), None, None),
    ]
    orders = ORDERS + [(109, 99, dt.date(2024, 5, 1), "pending", ts), (110, 7, dt.date(2024, 5, 2), None, ts)]
    items = ITEMS + [
        ITEMS[0],
        (20, 100, 10, 1, D("1.00"), D("0")),
        (20, 100, 11, 1, D("2.00"), D("0")),
        (21, 555, 10, 1, D("5.00"), D("0")),
        (22, 101, 77, 1, D("5.00"), D("150")),
    ]
    return edge_tables(spark, customers=customers, orders=orders, items=items)


def test_check_unique(faulty):
    assert rows(Q.check_unique(faulty)) == [("order_items", 1, 2, True), ("order_items", 20, 2, False)]


def test_duplicate_emails_ignore_case_and_outer_space(faulty):
    got = [tuple(r) for r in Q.duplicate_emails(faulty.customers).collect()]
    assert got == [("asha@example.com", 2, [1, 7])]


def test_check_foreign_keys(faulty):
    assert rows(Q.check_foreign_keys(faulty)) == [
        ("order_items.order_id", 555, 1),
        ("order_items.product_id", 77, 1),
        ("store_orders.customer_id", 99, 1),
    ]


def test_check_columns(faulty):
    got = {(r[0], r[1], r[2]): r[3] for r in Q.check_columns(faulty).collect()}
    assert got[("customers", "name", "max_length")] == 1
    assert got[("customers", "region", "not_null")] == 1
    assert got[("store_orders", "status", "in_set")] == 1
    assert got[("order_items", "discount_pct", "range")] == 1
    assert got[("order_items", "unit_price", "not_null")] == 0
    assert len(got) == len(Q.schema_rules())


def test_null_profile_lists_only_columns_with_nulls(faulty):
    got = rows(Q.null_profile(faulty.customers, "customers"))
    assert got == [("customers", "churn_dt", 5), ("customers", "is_active", 1), ("customers", "region", 1)]


def test_orders_without_lines(faulty):
    assert [r[0] for r in rows(Q.orders_without_lines(faulty))] == [106, 108, 109, 110]


def test_invalid_prices_skip_nulls(spark):
    items = ITEMS + [(30, 101, 10, 1, None, D("0")), (31, 101, 10, 1, D("-1.00"), D("0"))]
    t = edge_tables(spark, items=items)
    assert sorted(r["item_id"] for r in Q.invalid_prices(t.order_items).collect()) == [7, 31]
    (audit,) = Q.cleaning_audit(t).collect()
    assert (audit["invalid_price_lines"], audit["null_price_lines"], audit["lines_after"]) == (2, 1, 8)


def test_dedup_keeps_lowest_order_id_whatever_status(spark):
    orders = [(5, 1, dt.date(2024, 1, 1), "cancelled", ts), (3, 1, dt.date(2024, 1, 1), None, ts), (4, 1, dt.date(2024, 1, 2), "completed", ts)]
    t = edge_tables(spark, orders=orders)
    assert rows(Q.cleaned_orders(t).select("order_id", "status")) == [(3, None), (4, "completed")]


def test_apply_defaults_fills_only_nulls_and_is_idempotent(spark):
    orders = ORDERS + [(120, 1, dt.date(2024, 1, 3), None, ts), (121, 1, dt.date(2024, 1, 4), " Completed", ts)]
    t = edge_tables(spark, orders=orders)
    once = Q.apply_defaults(t.orders, "store_orders")
    twice = Q.apply_defaults(once, "store_orders")
    statuses = {r["order_id"]: r["status"] for r in twice.collect()}
    assert statuses[120] == "completed" and statuses[121] == " Completed"
    assert rows(once) == rows(twice)
    counts = {(r[0], r[1]): r[2] for r in Q.default_fill_counts(t).collect()}
    assert counts == {("customers", "is_active"): 0, ("store_orders", "status"): 1, ("order_items", "discount_pct"): 0}


def test_ingest_quarantines_and_cascades(spark, faulty, tmp_path):
    from ordermart.sources.ingest import ingest_tables, read_ingested

    src = tmp_path / "src"
    for name, df in faulty.as_dict().items():
        df.write.parquet(str(src / f"{name}.parquet"))
    out = str(tmp_path / "out")
    summary = {r[0]: (r[1], r[2], r[3]) for r in ingest_tables(spark, str(src), out).collect()}
    for read, loaded, quarantined in summary.values():
        assert read == loaded + quarantined
    quarantine = {
        name: {r["_key"]: sorted(r["rules"]) for r in read_ingested(spark, out, name, "quarantined")
               .withColumn("_key", F.col({"customers": "customer_id", "store_orders": "order_id", "order_items": "item_id", "products": "product_id"}[name])).collect()}
        for name in ("customers", "store_orders", "order_items", "products")
    }
    assert quarantine["customers"] == {7: ["max_length:name", "not_null:region"]}
    # Order 110 belongs to the quarantined customer 7, so it cascades; 109 names no customer.
    assert quarantine["store_orders"] == {109: ["missing_customer"], 110: ["missing_customer"]}
    assert quarantine["order_items"][1] == ["duplicate_key"]
    assert quarantine["order_items"][20] == ["key_conflict"]
    assert quarantine["order_items"][21] == ["missing_order"]
    assert quarantine["order_items"][22] == ["missing_product"]
    assert summary["order_items"] == (14, 9, 5)
    loaded_items = read_ingested(spark, out, "order_items")
    assert loaded_items.where("item_id = 1").count() == 1
    # A rerun replaces the output instead of appending.
    again = {r[0]: r[2] for r in ingest_tables(spark, str(src), out).collect()}
    assert again["order_items"] == 9
    assert read_ingested(spark, out, "order_items").count() == 9


def test_shared_exact_email_quarantines_all_holders(spark, tmp_path):
    from ordermart.sources.ingest import ingest_tables, read_ingested

    customers = CUSTOMERS + [(8, "Hal", "ben@example.com", "west", "basic", dt.date(2023, 1, 1), True, None)]
    t = edge_tables(spark, customers=customers)
    src = tmp_path / "src"
    for name, df in t.as_dict().items():
        df.write.parquet(str(src / f"{name}.parquet"))
    out = str(tmp_path / "out")
    ingest_tables(spark, str(src), out).collect()
    q = {r["customer_id"]: list(r["rules"]) for r in read_ingested(spark, out, "customers", "quarantined").collect()}
    assert q == {2: ["shared_email"], 8: ["shared_email"]}
    # Orders of customer 2 cascade into quarantine.
    qo = {r["order_id"] for r in read_ingested(spark, out, "store_orders", "quarantined").collect()}
    assert qo == {103, 107}


def test_ingest_reruns_share_one_folder(spark, tmp_path):
    from ordermart.plans.jobs import ingest_retail_tables
    from ordermart.sources.ingest import read_ingested
    from ordermart.sources.storage import result_path

    for name, df in edge_tables(spark).as_dict().items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    first = rows(ingest_retail_tables(spark, str(tmp_path)))
    assert rows(ingest_retail_tables(spark, str(tmp_path))) == first
    folder = result_path(spark, "ingest", str(tmp_path))
    assert read_ingested(spark, folder, "products").count() == {r[0]: r[2] for r in first}["products"]
