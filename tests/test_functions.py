"""Column functions: one projection per group of built-ins, on rows the test builds."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ordermart.functions import display as X
from ordermart.functions import expressions as E
from ordermart.operators import joins as J
from ordermart.operators import measures as M
from tests.fixtures import edge_tables


def test_date_parts_and_fiscal_parts(spark):
    days = [dt.date(2023, 3, 31), dt.date(2023, 4, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "order_date date")
    got = E.fiscal_parts(E.calendar_parts(df)).collect()
    assert [(r.year, r.month, r.quarter, r.month_label) for r in got][:2] == [(2023, 3, 1, "2023-03"), (2023, 4, 2, "2023-04")]
    assert [(r.fiscal_year, r.fiscal_quarter, r.fiscal_month) for r in got] == [
        (2023, 4, 12), (2024, 1, 1), (2024, 3, 9), (2024, 4, 10), (2024, 4, 11)
    ]
    months = spark.range(1, 13).select(E.calendar_month_of_fiscal(F.col("id")).alias("m")).collect()
    assert [r.m for r in months] == [4, 5, 6, 7, 8, 9, 10, 11, 12, 1, 2, 3]


def test_date_arithmetic_math_and_conditionals(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 3, 1), D("2.345"), 0)], "a date, b date, x decimal(10,3), z int")
    r = df.select(
        F.datediff("b", "a").alias("days"),
        F.date_add("a", 10).alias("plus"),
        E.round_half_up("x", 2).alias("half_up"),
        E.round_half_up(-F.col("x"), 2).alias("neg"),
        F.rint(F.lit(2.5)).alias("even"),
        E.ratio(F.lit(1), "z").alias("by_zero"),
        F.nullif("z", F.lit(0)).alias("nullif"),
        F.col("z").between(0, 1).alias("between"),
    ).first()
    assert (r.days, r.plus) == (60, dt.date(2024, 1, 11))
    assert (r.half_up, r.neg, r.even) == (D("2.35"), D("-2.35"), 2.0)
    assert (r.by_zero, r.nullif, r.between) == (None, None, True)


def test_percent_and_growth_keep_exact_digits(spark):
    df = spark.createDataFrame([(D("1"), D("8"), D("0"))], "a decimal(38,6), b decimal(38,6), z decimal(38,6)")
    r = df.select(
        E.percent("a", "b", 1).alias("p"), E.growth_pct("a", "b").alias("g"), E.growth_pct("a", "z").alias("gz")
    ).first()
    assert (r.p, r.g, r.gz) == (D("12.5"), D("-87.50"), None)


def test_display_text(spark):
    df = spark.createDataFrame(
        [(D("4820000.00"), D("3847"), D("1253.50"), D("14.25"), D("-0.04"), D("12.35"))],
        "rev decimal(38,2), n decimal(38,2), aov decimal(38,2), churn decimal(38,2), ch decimal(38,2), up decimal(38,2)",
    )
    r = df.select(
        X.lakhs_text(F.col("rev")).alias("rev"),
        X.thousands_text(F.col("n")).alias("n"),
        X.rupees_text(F.col("aov")).alias("aov"),
        X.percent_text(F.col("churn")).alias("churn"),
        X.signed_change_text(F.col("ch")).alias("flat"),
        X.signed_change_text(F.col("up"), " pts").alias("up"),
        X.signed_change_text(F.lit(None).cast("decimal(38,2)")).alias("none"),
        F.initcap(F.lit("middle  east")).alias("label"),
    ).first()
    assert (r.rev, r.n, r.aov, r.churn) == ("₹48.20L", "3,847", "₹1,254", "14.3%")
    assert (r.flat, r.up, r.none, r.label) == ("+0.0%", "+12.4 pts", None, "Middle  East")


def test_line_profit_and_outer_join(spark):
    t = edge_tables(spark)
    lines = J.product_lines(t).withColumnRenamed("cost_price", "cost_price")
    got = {r.item_id: r for r in E.line_profit(lines).collect()}
    assert got[2].gross_profit == D("720.000000") and got[2].undiscounted_profit == D("800.000000")
    outer = J.customer_lines_outer(t)
    no_orders = {r.customer_id for r in outer.where("order_id IS NULL").collect()}
    assert no_orders == {4, 6}
    assert outer.where("order_id = 106").count() == 1
    measures = M.sales_measures(J.customer_lines(t), ["region"]).collect()
    assert {r.region: r.orders for r in measures} == {"north": 5, "south": 1}
    counts = {r.region: r["count"] for r in M.value_counts(t.customers, ["region"]).collect()}
    assert counts == {"north": 2, "south": 2, "east": 1, "west": 1}


def test_period_compare(spark):
    df = spark.createDataFrame([("a", 2024, D("10")), ("a", 2023, D("5")), ("b", 2023, D("4")), ("c", 2024, D("1"))], "k string, y int, v decimal(10,2)")
    got = {r.k: (r.current, r.prior, r.growth_pct) for r in M.period_compare(df, ["k"], "v", "y", 2024, 2023).collect()}
    assert got == {"a": (D("10.00"), D("5.00"), D("100.00")), "b": (D("0.00"), D("4.00"), D("-100.00")), "c": (D("1.00"), D("0.00"), None)}


def test_small_building_blocks(spark):
    from ordermart.operators import filters as Fl
    from ordermart.sources.tables import tables_from_frames

    t = edge_tables(spark)
    priced = {r.item_id: r.list_price for r in J.price_lookup(t.order_items, t.products).collect()}
    assert priced[5] == D("500.00") and len(priced) == 9
    ordered = [r.order_id for r in M.sort_report(t.orders, ["order_date"], descending=True).collect()]
    assert ordered[0] == 108 and ordered[-1] == 107
    flags = {r.customer_id: r.active for r in t.customers.select("customer_id", E.active_flag().alias("active")).collect()}
    assert flags == {1: True, 2: False, 3: True, 4: False, 5: True, 6: True}
    assert {r.customer_id for r in Fl.churned_customers(t.customers).collect()} == {2, 4}
    assert {r.customer_id for r in Fl.active_customers(t.customers).collect()} == {1, 3, 5, 6}
    renamed = t.customers.withColumnRenamed("registration_dt", "reg_date")
    bundle = tables_from_frames({"customers": renamed, "products": t.products, "store_orders": t.orders, "order_items": t.order_items})
    assert bundle.customers.columns == t.customers.columns
    assert bundle.customers.where("registration_dt IS NULL").count() == 0
