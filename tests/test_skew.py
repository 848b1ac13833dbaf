"""Results stay whole and exact when one key holds a third of the rows.

The tables are made up for the test: one account places a third of all
orders and one product is on a third of all lines. With broadcasts switched
off the joins are sort-merge joins that adaptive execution must split; the
results must equal those of the default plan.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.plans import dashboard as D
from ordermart.plans import kpis as K
from ordermart.plans import reports as R
from ordermart.sources.tables import conform, RetailTables
from tests.helpers import diff_rows

N_ORDERS = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    ids = spark.range(N_ORDERS).withColumnRenamed("id", "order_id")
    orders = ids.select(
        "order_id",
        F.when(F.col("order_id") % 3 == 0, F.lit(1000)).otherwise(F.col("order_id") % 5000 + 1).alias("customer_id"),
        F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("order_id") % 700).cast("int")).alias("order_date"),
        F.when(F.col("order_id") % 11 == 0, "cancelled").otherwise("completed").alias("status"),
        F.lit(dt.datetime(2025, 1, 1)).alias("loaded_at"),
    )
    lines = ids.select("order_id", F.explode(F.sequence(F.lit(1), (F.col("order_id") % 3 + 1).cast("int"))).alias("n"))
    items = lines.select(
        (F.col("order_id") * 10 + F.col("n")).alias("item_id"),
        "order_id",
        F.when((F.col("order_id") + F.col("n")) % 3 == 0, F.lit(7)).otherwise((F.col("order_id") * 7 + F.col("n")) % 400 + 1).alias("product_id"),
        (F.col("n") % 3 + 1).cast("int").alias("quantity"),
        (F.lit(10) + (F.col("order_id") % 90)).cast("decimal(10,2)").alias("unit_price"),
        (F.col("n") * 5 % 20).cast("decimal(5,2)").alias("discount_pct"),
    )
    customers = spark.range(1, 5001).union(spark.range(1000, 1001)).distinct().select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("name"),
        F.concat(F.lit("c"), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        F.when(F.col("id") == 1000, F.lit(None)).otherwise(F.element_at(F.array(F.lit("metro"), F.lit("coastal")), (F.col("id") % 2 + 1).cast("int"))).alias("region"),
        F.element_at(F.array(F.lit("elite"), F.lit("value"), F.lit("regular")), (F.col("id") % 3 + 1).cast("int")).alias("segment"),
        F.lit(dt.date(2022, 1, 1)).alias("registration_dt"),
        F.lit(True).alias("is_active"),
        F.lit(None).cast("date").alias("churn_dt"),
    )
    products = spark.range(1, 401).select(
        F.col("id").alias("product_id"),
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("name"),
        F.element_at(F.array(F.lit("A"), F.lit("B"), F.lit("C")), (F.col("id") % 3 + 1).cast("int")).alias("category"),
        F.lit(50).cast("decimal(10,2)").alias("unit_price"),
        F.lit(30).cast("decimal(10,2)").alias("cost_price"),
    )
    return RetailTables(
        customers=conform(customers, "customers"),
        products=conform(products, "products"),
        orders=conform(orders, "store_orders"),
        order_items=conform(items, "order_items"),
    )


QUERIES = {
    "region_performance": lambda t: R.region_performance(t, 2024),
    "top_customers": lambda t: R.top_customers(t, 10),
    "product_sales": lambda t: R.product_sales(t, 2024),
    "category_profitability": lambda t: R.category_profitability(t, 2024),
    "kpi_revenue": lambda t: K.kpi_revenue(t, 2024),
    "segment_kpis": lambda t: K.segment_kpis(t, 2024),
    "slice_cube": lambda t: D.slice_cube(t, 2024),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_skewed_keys_give_the_same_result_under_sort_merge_joins(name, spark, skewed):
    expected = QUERIES[name](skewed).collect()
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "65536")
        got = QUERIES[name](skewed).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert diff_rows(got, expected, rel=0.0) == []


def test_hot_account_is_counted_whole(skewed):
    top = R.top_customers(skewed, 1).first()
    completed = skewed.orders.where("customer_id = 1000 AND status = 'completed'").count()
    assert top["customer_id"] == 1000 and top["orders"] == completed
