"""The SQL-style reports over the raw tables.

These follow the report family's rules: only orders whose status is exactly
``completed``, calendar years, no cleaning (double submits and repeated lines
count as stored), exact decimal revenue summed first and rounded once, and an
``avg_order_value`` that averages order *lines*, not orders.

Each report is a lazy DataFrame. Lines are reduced to one row per order and
orders to one row per customer (and period) before the join to customers, so
the joins see few rows and a heavy account is already combined. The
``*_SQL`` constants restate each report in DuckDB SQL over the stored tables;
the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.functions.sqltext import (
    LINE_GROSS_PROFIT,
    LINE_REVENUE,
    line_revenue,
    round_dec,
    round_ratio,
)
from ordermart.operators.filters import completed_orders, in_years
from ordermart.operators.joins import customer_period_totals, line_totals
from ordermart.operators.measures import customer_orders, share_of_total, top_k
from ordermart.sources.tables import RetailTables

DEFAULT_YEAR = 2024


def _completed_in(t: RetailTables, first_year: int, last_year: int | None = None) -> DataFrame:
    return in_years(completed_orders(t.orders), "order_date", first_year, last_year)


# ------------------------------------------------------------ monthly view


def monthly_revenue_view(t: RetailTables) -> DataFrame:
    """Revenue, orders and buyers of completed orders per month, region, segment.

    All years, raw rows. ``fiscal_year`` is the calendar year of the order,
    ``avg_order_value`` the mean revenue of lines with a revenue. Unrounded.
    """
    d = F.col("order_date")
    orders = completed_orders(t.orders).select(
        "order_id",
        "customer_id",
        E.month_label(d).alias("month"),
        F.year(d).alias("fiscal_year"),
        F.month(d).alias("month_num"),
    )
    per_customer = customer_period_totals(
        orders, line_totals(t), ["month", "fiscal_year", "month_num"]
    )
    joined = per_customer.join(
        t.customers.select("customer_id", "region", "segment"), "customer_id"
    )
    return joined.groupBy("month", "fiscal_year", "month_num", "region", "segment").agg(
        F.sum("orders").alias("total_orders"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("revenue_sum").cast(E.MONEY).alias("net_revenue"),
        E.ratio(F.sum("revenue_sum"), F.sum("revenue_lines"))
        .cast("double")
        .alias("avg_order_value"),
    )


MONTHLY_REVENUE_VIEW_SQL = f"""
SELECT strftime(o.order_date, '%Y-%m') AS month,
       CAST(year(o.order_date) AS INTEGER) AS fiscal_year,
       CAST(month(o.order_date) AS INTEGER) AS month_num,
       c.region, c.segment,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS unique_customers,
       CAST(sum(i.rev) AS DECIMAL(38,6)) AS net_revenue,
       CAST(sum(i.rev) AS DOUBLE) / count(i.rev) AS avg_order_value
FROM store_orders o
JOIN customers c ON c.customer_id = o.customer_id
JOIN (SELECT order_id, {LINE_REVENUE} AS rev FROM order_items) i ON i.order_id = o.order_id
WHERE o.status = 'completed'
GROUP BY ALL
"""


# ------------------------------------------------------------ YoY by month


def yoy_revenue(t: RetailTables, year: int = DEFAULT_YEAR, view: DataFrame | None = None) -> DataFrame:
    """Month-by-month revenue of ``year`` against the year before.

    Reads the monthly view over all years with no year filter, so every
    month number seen in any year appears: a month seen only in other years
    gives 0, 0 and a null growth.
    """
    v = view if view is not None else monthly_revenue_view(t)
    cur = F.coalesce(
        F.sum(F.when(F.col("fiscal_year") == year, F.col("net_revenue"))), F.lit(0)
    ).cast(E.MONEY)
    pri = F.coalesce(
        F.sum(F.when(F.col("fiscal_year") == year - 1, F.col("net_revenue"))), F.lit(0)
    ).cast(E.MONEY)
    return (
        v.groupBy("month_num")
        .agg(cur.alias("rev_current"), pri.alias("rev_prior"))
        .withColumn("yoy_growth_pct", E.growth_pct("rev_current", "rev_prior"))
        .orderBy("month_num")
    )


YOY_REVENUE_SQL_TEMPLATE = """
WITH v AS ({view})
SELECT month_num,
       CAST(coalesce(sum(CASE WHEN fiscal_year = {y} THEN net_revenue END), 0) AS DECIMAL(38,6)) AS rev_current,
       CAST(coalesce(sum(CASE WHEN fiscal_year = {py} THEN net_revenue END), 0) AS DECIMAL(38,6)) AS rev_prior,
       {growth} AS yoy_growth_pct
FROM v GROUP BY month_num ORDER BY month_num
"""


def _yoy_sql(year: int) -> str:
    cur = f"coalesce(sum(CASE WHEN fiscal_year = {year} THEN net_revenue END), 0)"
    pri = f"coalesce(sum(CASE WHEN fiscal_year = {year - 1} THEN net_revenue END), 0)"
    return YOY_REVENUE_SQL_TEMPLATE.format(
        view=MONTHLY_REVENUE_VIEW_SQL, y=year, py=year - 1,
        growth=round_ratio(f"({cur} - {pri})", pri, 2),
    )


YOY_REVENUE_SQL = _yoy_sql(DEFAULT_YEAR)


# ------------------------------------------------------------ by region


def region_performance(t: RetailTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Orders, buyers, revenue, line average and share per region for ``year``."""
    orders = _completed_in(t, year).select("order_id", "customer_id")
    per_customer = customer_period_totals(orders, line_totals(t))
    grouped = (
        per_customer.join(t.customers.select("customer_id", "region"), "customer_id")
        .groupBy("region")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("revenue_sum").alias("_revenue"),
            F.sum("revenue_lines").alias("_lines"),
        )
    )
    return (
        share_of_total(grouped, "_revenue", "revenue_share_pct")
        .select(
            "region",
            "total_orders",
            "total_customers",
            E.round_half_up("_revenue", 2).alias("net_revenue"),
            E.round_half_up(E.ratio("_revenue", "_lines"), 2).alias("avg_order_value"),
            "revenue_share_pct",
        )
        .orderBy(F.col("net_revenue").desc_nulls_last(), F.col("region").asc_nulls_last())
    )


def _region_sql(year: int) -> str:
    return f"""
WITH l AS (
  SELECT c.region, o.order_id, o.customer_id, {LINE_REVENUE} AS rev
  FROM store_orders o
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN order_items i ON i.order_id = o.order_id
  WHERE o.status = 'completed' AND year(o.order_date) = {year}
), g AS (
  SELECT region, count(DISTINCT order_id) AS total_orders,
         count(DISTINCT customer_id) AS total_customers,
         sum(rev) AS s, count(rev) AS n
  FROM l GROUP BY region
)
SELECT region, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_customers AS BIGINT) AS total_customers,
       {round_dec('s')} AS net_revenue,
       {round_ratio('s', 'n', 2, 1)} AS avg_order_value,
       {round_ratio('s', 'sum(s) OVER ()', 2)} AS revenue_share_pct
FROM g ORDER BY net_revenue DESC NULLS LAST
"""


REGION_PERFORMANCE_SQL = _region_sql(DEFAULT_YEAR)


# ------------------------------------------------------------ by segment


def segment_performance(t: RetailTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Buyers, orders, revenue, line average and share per segment for ``year``.

    Customers left-join their completed orders and those left-join lines; the
    year condition on the order date then keeps only customers with an order
    in the year, while orders without lines still count (with no revenue).
    """
    orders = _completed_in(t, year).select("order_id", "customer_id")
    per_customer = customer_period_totals(orders, line_totals(t), keep_orders_without_lines=True)
    grouped = (
        per_customer.join(t.customers.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("orders").alias("total_orders"),
            F.sum("revenue_sum").alias("_revenue"),
            F.sum("revenue_lines").alias("_lines"),
        )
    )
    return (
        share_of_total(grouped, "_revenue", "revenue_share_pct")
        .select(
            "segment",
            "total_customers",
            "total_orders",
            E.round_half_up("_revenue", 2).alias("net_revenue"),
            E.round_half_up(E.ratio("_revenue", "_lines"), 2).alias("avg_order_value"),
            "revenue_share_pct",
        )
        .orderBy(F.col("net_revenue").desc_nulls_last(), F.col("segment").asc_nulls_last())
    )


def _segment_sql(year: int) -> str:
    return f"""
WITH l AS (
  SELECT c.segment, c.customer_id, o.order_id, {LINE_REVENUE} AS rev
  FROM customers c
  LEFT JOIN store_orders o ON o.customer_id = c.customer_id AND o.status = 'completed'
  LEFT JOIN order_items i ON i.order_id = o.order_id
  WHERE year(o.order_date) = {year}
), g AS (
  SELECT segment, count(DISTINCT customer_id) AS total_customers,
         count(DISTINCT order_id) AS total_orders, sum(rev) AS s, count(rev) AS n
  FROM l GROUP BY segment
)
SELECT segment, CAST(total_customers AS BIGINT) AS total_customers,
       CAST(total_orders AS BIGINT) AS total_orders,
       {round_dec('s')} AS net_revenue,
       {round_ratio('s', 'n', 2, 1)} AS avg_order_value,
       {round_ratio('s', 'sum(s) OVER ()', 2)} AS revenue_share_pct
FROM g ORDER BY net_revenue DESC NULLS LAST
"""


SEGMENT_PERFORMANCE_SQL = _segment_sql(DEFAULT_YEAR)


# ------------------------------------------------------------ churn


def quarterly_churn(t: RetailTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Churners per calendar quarter of ``year`` over the registered base.

    The base counts every customer registered in or before ``year``, earlier
    churners included. One pass over customers computes the base and the four
    quarter counts together; quarters without churners are absent.
    """
    c = t.customers
    churn = F.col("churn_dt")
    in_year = E.in_calendar_years(churn, year, year)
    counts = c.agg(
        F.count_if(F.col("registration_dt") < F.lit(dt.date(year + 1, 1, 1))).alias("base"),
        *[
            F.count_if(in_year & (F.quarter(churn) == q)).alias(f"q{q}")
            for q in range(1, 5)
        ],
    )
    rows = counts.select(
        "base",
        F.explode(
            F.array(*[F.struct(F.lit(q).alias("q"), F.col(f"q{q}").alias("n")) for q in range(1, 5)])
        ).alias("qn"),
    )
    return (
        rows.where(F.col("qn.n") > 0)
        .select(
            F.lit(year).cast("int").alias("churn_year"),
            F.col("qn.q").cast("int").alias("churn_quarter"),
            F.col("qn.n").alias("churned_customers"),
            F.col("base").alias("total_base"),
            E.percent(F.col("qn.n"), F.col("base")).alias("churn_rate_pct"),
        )
        .orderBy("churn_quarter")
    )


def _quarterly_churn_sql(year: int) -> str:
    return f"""
WITH q AS (
  SELECT CAST(quarter(churn_dt) AS INTEGER) AS churn_quarter, count(*) AS n
  FROM customers WHERE year(churn_dt) = {year} GROUP BY 1
), b AS (SELECT count(*) AS base FROM customers WHERE year(registration_dt) <= {year})
SELECT {year} AS churn_year, churn_quarter, CAST(n AS BIGINT) AS churned_customers,
       CAST(base AS BIGINT) AS total_base, {round_ratio('n', 'base', 2)} AS churn_rate_pct
FROM q, b ORDER BY churn_quarter
"""


QUARTERLY_CHURN_SQL = _quarterly_churn_sql(DEFAULT_YEAR)


def registered_base(t: RetailTables) -> DataFrame:
    """Per year: customers registered by its end and customers churned in it.

    Years run from the first registration year to the last year of any
    registration or churn date, with no gaps. Customers are reduced to counts
    per year in one pass; the year list and running total then work on that
    small table (one row per year).
    """
    c = t.customers
    events = c.select(
        F.explode(
            F.array(
                F.struct(F.year("registration_dt").alias("year"), F.lit(1).alias("reg"), F.lit(0).alias("churn")),
                F.struct(F.year("churn_dt").alias("year"), F.lit(0).alias("reg"), F.lit(1).alias("churn")),
            )
        ).alias("e")
    ).where(F.col("e.year").isNotNull())
    per_year = events.groupBy(F.col("e.year").alias("year")).agg(
        F.sum("e.reg").cast("long").alias("registered"),
        F.sum("e.churn").cast("long").alias("churned_in_year"),
    )
    span = per_year.agg(
        F.min(F.when(F.col("registered") > 0, F.col("year"))).alias("lo"),
        F.max("year").alias("hi"),
    ).where(F.col("lo").isNotNull())
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        years.join(per_year, "year", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            F.sum(F.coalesce("registered", F.lit(0))).over(running).cast("long").alias("registered_by_year_end"),
            F.coalesce("churned_in_year", F.lit(0)).cast("long").alias("churned_in_year"),
        )
        .withColumn("churn_rate_pct", E.percent("churned_in_year", "registered_by_year_end"))
        .orderBy("year")
    )


REGISTERED_BASE_SQL = f"""
WITH span AS (
  SELECT min(year(registration_dt)) AS lo,
         greatest(max(year(registration_dt)), coalesce(max(year(churn_dt)), max(year(registration_dt)))) AS hi
  FROM customers
), y AS (SELECT CAST(unnest(range(lo, hi + 1)) AS BIGINT) AS year FROM span WHERE lo IS NOT NULL),
b AS (
  SELECT y.year,
         (SELECT count(*) FROM customers WHERE year(registration_dt) <= y.year) AS reg,
         (SELECT count(*) FROM customers WHERE year(churn_dt) = y.year) AS ch
  FROM y
)
SELECT CAST(year AS INTEGER) AS year, CAST(reg AS BIGINT) AS registered_by_year_end,
       CAST(ch AS BIGINT) AS churned_in_year, {round_ratio('ch', 'reg', 2)} AS churn_rate_pct
FROM b ORDER BY year
"""


# ------------------------------------------------------------ categories


def category_profitability(t: RetailTables, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """Orders, units, revenue, gross profit and margin per category; top k.

    Gross profit applies the discount to the cost as well; the margin ignores
    the discount, so it is not profit over revenue.
    """
    orders = _completed_in(t, year).select("order_id")
    lines = t.order_items.join(orders, "order_id").join(
        t.products.select("product_id", "category", "cost_price"), "product_id"
    )
    grouped = lines.groupBy("category").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum(E.net_revenue()).alias("_revenue"),
        F.sum(E.gross_profit()).alias("_profit"),
        F.sum(E.undiscounted_profit()).alias("_margin_num"),
        F.sum(E.undiscounted_sales()).alias("_margin_den"),
    )
    report = grouped.select(
        "category",
        "total_orders",
        "units_sold",
        E.round_half_up("_revenue", 2).alias("net_revenue"),
        E.round_half_up("_profit", 2).alias("gross_profit"),
        E.percent("_margin_num", "_margin_den").alias("margin_pct"),
    )
    return top_k(report, "net_revenue", k, tie_break=["category"])


def _category_sql(year: int, k: int) -> str:
    return f"""
WITH l AS (
  SELECT p.category, i.order_id, i.quantity, i.unit_price, i.discount_pct, p.cost_price
  FROM order_items i
  JOIN store_orders o ON o.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id
  WHERE o.status = 'completed' AND year(o.order_date) = {year}
), g AS (
  SELECT category, count(DISTINCT order_id) AS total_orders, sum(quantity) AS units,
         sum({LINE_REVENUE}) AS rev, sum({LINE_GROSS_PROFIT}) AS gp,
         sum(CAST(quantity AS DECIMAL(12,0)) * (unit_price - cost_price)) AS mn,
         sum(CAST(quantity AS DECIMAL(12,0)) * unit_price) AS md
  FROM l GROUP BY category
)
SELECT category, CAST(total_orders AS BIGINT) AS total_orders, CAST(units AS BIGINT) AS units_sold,
       {round_dec('rev')} AS net_revenue, {round_dec('gp')} AS gross_profit,
       {round_ratio('mn', 'md', 2)} AS margin_pct
FROM g ORDER BY net_revenue DESC NULLS LAST LIMIT {k}
"""


CATEGORY_PROFITABILITY_SQL = _category_sql(DEFAULT_YEAR, 10)


# ------------------------------------------------------------ repeat buyers


def customer_order_summary(t: RetailTables) -> DataFrame:
    """Per buyer: completed orders, first and last order day and the days between."""
    return customer_orders(completed_orders(t.orders)).select(
        "customer_id", "order_count", "first_order", "last_order", "active_days"
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS order_count,
       min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(datediff('day', min(order_date), max(order_date)) AS INTEGER) AS active_days
FROM store_orders WHERE status = 'completed' GROUP BY customer_id
"""


def repeat_customer_tiers(t: RetailTables) -> DataFrame:
    """Buyers grouped into order-count tiers with averages and share of buyers.

    The tiers are order-count bands (1, 2-4, 5-9, 10+), not sign-up cohorts.
    """
    per_customer = customer_orders(completed_orders(t.orders))
    grouped = (
        per_customer.withColumn("customer_type", E.frequency_tier("order_count"))
        .groupBy("customer_type")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("order_count").alias("_orders"),
            F.sum("active_days").alias("_days"),
        )
    )
    return (
        share_of_total(grouped, "customers", "pct_of_base")
        .select(
            "customer_type",
            "customers",
            E.round_half_up(E.ratio("_orders", "customers"), 1).alias("avg_orders"),
            E.round_half_up(E.ratio("_days", "customers"), 0).alias("avg_active_days"),
            "pct_of_base",
        )
        .orderBy("avg_orders", "customer_type")
    )


REPEAT_CUSTOMER_TIERS_SQL = f"""
WITH c AS (
  SELECT customer_id, count(*) AS n,
         datediff('day', min(order_date), max(order_date)) AS days
  FROM store_orders WHERE status = 'completed' GROUP BY customer_id
), t AS (
  SELECT CASE WHEN n = 1 THEN 'One-Time' WHEN n BETWEEN 2 AND 4 THEN 'Occasional (2-4)'
              WHEN n BETWEEN 5 AND 9 THEN 'Regular (5-9)' ELSE 'Loyal (10+)' END AS customer_type,
         n, days FROM c
), g AS (
  SELECT customer_type, count(*) AS customers, sum(n) AS orders, sum(days) AS days FROM t GROUP BY 1
)
SELECT customer_type, CAST(customers AS BIGINT) AS customers,
       {round_ratio('orders', 'customers', 1, 1)} AS avg_orders,
       {round_ratio('days', 'customers', 0, 1)} AS avg_active_days,
       {round_ratio('customers', 'sum(customers) OVER ()', 2)} AS pct_of_base
FROM g ORDER BY avg_orders
"""


# ------------------------------------------------------------ region YoY


def region_yoy_growth(t: RetailTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Revenue and orders per region in ``year`` against the year before."""
    orders = _completed_in(t, year - 1, year).select(
        "order_id", "customer_id", F.year("order_date").alias("order_year")
    )
    per_customer = customer_period_totals(orders, line_totals(t), ["order_year"])
    cur = F.col("order_year") == year
    pri = F.col("order_year") == year - 1
    grouped = (
        per_customer.join(t.customers.select("customer_id", "region"), "customer_id")
        .groupBy("region")
        .agg(
            F.coalesce(F.sum(F.when(cur, F.col("revenue_sum"))), F.lit(0)).alias("_cur"),
            F.coalesce(F.sum(F.when(pri, F.col("revenue_sum"))), F.lit(0)).alias("_pri"),
            F.coalesce(F.sum(F.when(cur, F.col("orders"))), F.lit(0)).cast("long").alias("orders_current"),
            F.coalesce(F.sum(F.when(pri, F.col("orders"))), F.lit(0)).cast("long").alias("orders_prior"),
        )
    )
    return grouped.select(
        "region",
        E.round_half_up("_cur", 2).alias("rev_current"),
        E.round_half_up("_pri", 2).alias("rev_prior"),
        "orders_current",
        "orders_prior",
        E.growth_pct("_cur", "_pri").alias("growth_pct"),
    )


def _region_yoy_sql(year: int) -> str:
    cur = f"coalesce(sum(CASE WHEN y = {year} THEN rev END), 0)"
    pri = f"coalesce(sum(CASE WHEN y = {year - 1} THEN rev END), 0)"
    return f"""
WITH l AS (
  SELECT c.region, o.order_id, year(o.order_date) AS y, {LINE_REVENUE} AS rev
  FROM store_orders o
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN order_items i ON i.order_id = o.order_id
  WHERE o.status = 'completed' AND year(o.order_date) IN ({year}, {year - 1})
)
SELECT region, {round_dec(cur)} AS rev_current, {round_dec(pri)} AS rev_prior,
       CAST(count(DISTINCT CASE WHEN y = {year} THEN order_id END) AS BIGINT) AS orders_current,
       CAST(count(DISTINCT CASE WHEN y = {year - 1} THEN order_id END) AS BIGINT) AS orders_prior,
       {round_ratio(f'({cur} - {pri})', pri, 2)} AS growth_pct
FROM l GROUP BY region
"""


REGION_YOY_GROWTH_SQL = _region_yoy_sql(DEFAULT_YEAR)


# ------------------------------------------------------------ products


def product_sales(t: RetailTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Units, orders, buyers, revenue and gross profit per product for ``year``.

    Lines are reduced to one row per (product, order) and then per product
    before the product join, so orders are a plain count and only buyers need
    a distinct count. Because the cost is constant per product, the
    discounted gross profit is
    sum(q x p x (1 - d)) - cost x sum(q x (1 - d)) over the lines with a
    revenue, which is exact in decimals and lets the join see one row per
    product instead of every line of a best-seller.
    """
    orders = _completed_in(t, year).select("order_id", "customer_id")
    rev = E.net_revenue()
    qd = F.when(
        rev.isNotNull(), F.col("quantity").cast("decimal(12,0)") * E.discount_factor()
    )
    per_product_order = (
        t.order_items.join(orders, "order_id")
        .groupBy("product_id", "order_id", "customer_id")
        .agg(F.sum("quantity").alias("_units"), F.sum(rev).alias("_revenue"), F.sum(qd).alias("_qd"))
    )
    per_product = per_product_order.groupBy("product_id").agg(
        F.sum("_units").cast("long").alias("units_sold"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("_revenue").alias("_revenue"),
        F.sum("_qd").alias("_qd"),
    )
    joined = per_product.join(
        t.products.select("product_id", "name", "category", "cost_price"), "product_id"
    )
    return joined.select(
        "product_id",
        "name",
        "category",
        "units_sold",
        "orders",
        "buyers",
        E.round_half_up("_revenue", 2).alias("net_revenue"),
        E.round_half_up(
            (F.col("_revenue") - F.col("cost_price") * F.col("_qd")).cast(E.MONEY), 2
        ).alias("gross_profit"),
    )


def _product_sales_sql(year: int) -> str:
    return f"""
SELECT p.product_id, p.name, p.category, CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS buyers,
       {round_dec(f"sum({line_revenue('i')})")} AS net_revenue,
       {round_dec('sum(CAST(i.quantity AS DECIMAL(12,0)) * (i.unit_price - p.cost_price) * (1 - i.discount_pct * 0.01))')} AS gross_profit
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
WHERE o.status = 'completed' AND year(o.order_date) = {year}
GROUP BY p.product_id, p.name, p.category
"""


PRODUCT_SALES_SQL = _product_sales_sql(DEFAULT_YEAR)


def top_products(t: RetailTables, year: int = DEFAULT_YEAR, k: int = 20) -> DataFrame:
    """The k products with the most revenue in ``year``."""
    return top_k(product_sales(t, year), "net_revenue", k, tie_break=["product_id"]).select(
        "product_id", "name", "category", "units_sold", "net_revenue"
    )


TOP_PRODUCTS_SQL = f"""
SELECT product_id, name, category, units_sold, net_revenue
FROM ({PRODUCT_SALES_SQL}) ORDER BY net_revenue DESC NULLS LAST LIMIT 20
"""


# ------------------------------------------------------------ customers


def top_customers(t: RetailTables, k: int = 100) -> DataFrame:
    """The k customers with the most revenue from completed orders, all years."""
    per_customer = customer_period_totals(
        completed_orders(t.orders).select("order_id", "customer_id"), line_totals(t)
    )
    joined = per_customer.join(
        t.customers.select("customer_id", "name", "region", "segment"), "customer_id"
    ).select(
        "customer_id",
        "name",
        "region",
        "segment",
        "orders",
        E.round_half_up("revenue_sum", 2).alias("net_revenue"),
    )
    return top_k(joined, "net_revenue", k, tie_break=["customer_id"])


TOP_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.name, c.region, c.segment,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       {round_dec(f"sum({line_revenue('i')})")} AS net_revenue
FROM store_orders o
JOIN customers c ON c.customer_id = o.customer_id
JOIN order_items i ON i.order_id = o.order_id
WHERE o.status = 'completed'
GROUP BY c.customer_id, c.name, c.region, c.segment
ORDER BY net_revenue DESC NULLS LAST LIMIT 100
"""


def customers_by_region_segment(t: RetailTables) -> DataFrame:
    """Customers, and those with a churn date, per stored region and segment."""
    return t.customers.groupBy("region", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count("churn_dt").alias("churned")
    )


CUSTOMERS_BY_REGION_SEGMENT_SQL = """
SELECT region, segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(churn_dt) AS BIGINT) AS churned
FROM customers GROUP BY region, segment
"""


# ------------------------------------------------------------ months x categories


def monthly_category_revenue(t: RetailTables) -> DataFrame:
    """Revenue and units per calendar month and category, completed orders.

    Lines are reduced to one row per (month, product) before the product
    join, so the join to products sees at most one row per product a month.
    """
    orders = completed_orders(t.orders).select("order_id", E.month_label("order_date").alias("month"))
    per_product = (
        t.order_items.join(orders, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum("quantity").alias("_units"), F.sum(E.net_revenue()).alias("_revenue"))
    )
    return (
        per_product.join(t.products.select("product_id", "category"), "product_id")
        .groupBy("month", "category")
        .agg(F.sum("_units").cast("long").alias("units_sold"), F.sum("_revenue").alias("_revenue"))
        .select("month", "category", "units_sold", E.round_half_up("_revenue", 2).alias("net_revenue"))
    )


MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT strftime(o.order_date, '%Y-%m') AS month, p.category,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       {round_dec(f"sum({line_revenue('i')})")} AS net_revenue
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
WHERE o.status = 'completed'
GROUP BY 1, 2
"""


def approx_monthly_buyers(t: RetailTables, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month of completed orders.

    HyperLogLog++ with a 1% relative standard error keeps every month well
    inside 5% of the exact count while each task ships a fixed-size sketch
    instead of customer ids.
    """
    return (
        completed_orders(t.orders)
        .groupBy(E.month_label("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", relative_error).cast("double").alias("buyers_approx"))
    )


# ------------------------------------------------------------ status, discounts, cohorts


def order_status_rates(t: RetailTables) -> DataFrame:
    """Orders per calendar month by status, with cancellation and return rates.

    Statuses are counted as stored: exactly ``completed``, ``cancelled`` or
    ``returned``, and everything else (null, pending, case or space
    variants) as ``other``. Rates are percent of all orders of the month.
    """
    status = F.col("status")
    g = t.orders.groupBy(E.month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == "completed").alias("completed"),
        F.count_if(status == "cancelled").alias("cancelled"),
        F.count_if(status == "returned").alias("returned"),
    )
    return g.select(
        "month",
        "orders",
        "completed",
        "cancelled",
        "returned",
        (F.col("orders") - F.col("completed") - F.col("cancelled") - F.col("returned")).alias("other"),
        E.percent("cancelled", "orders").alias("cancel_rate_pct"),
        E.percent("returned", "orders").alias("return_rate_pct"),
    )


ORDER_STATUS_RATES_SQL = f"""
WITH g AS (
  SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
         count(*) FILTER (WHERE status = 'completed') AS completed,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         count(*) FILTER (WHERE status = 'returned') AS returned
  FROM store_orders GROUP BY 1
)
SELECT month, CAST(orders AS BIGINT) AS orders, CAST(completed AS BIGINT) AS completed,
       CAST(cancelled AS BIGINT) AS cancelled, CAST(returned AS BIGINT) AS returned,
       CAST(orders - completed - cancelled - returned AS BIGINT) AS other,
       {round_ratio('cancelled', 'orders', 2)} AS cancel_rate_pct,
       {round_ratio('returned', 'orders', 2)} AS return_rate_pct
FROM g
"""


def discount_impact(t: RetailTables) -> DataFrame:
    """Revenue given away by line discounts per category and calendar year.

    Completed orders, raw lines (repeats count). ``gross_sales`` is quantity x
    the line's price, ``net_revenue`` the same after the discount, over lines
    whose revenue is known; ``discount_given`` is their difference and
    ``discount_pct_of_sales`` its percent of gross sales. Lines are reduced
    to one row per (product, year) before the product join.
    """
    orders = completed_orders(t.orders).select("order_id", F.year("order_date").alias("year"))
    rev = E.net_revenue()
    gross = F.when(rev.isNotNull(), E.undiscounted_sales())
    per_product = (
        t.order_items.join(orders, "order_id")
        .groupBy("product_id", "year")
        .agg(
            F.sum(gross).alias("_gross"),
            F.sum(rev).alias("_net"),
            F.count_if(F.col("discount_pct") > 0).alias("_discounted"),
        )
    )
    g = (
        per_product.join(t.products.select("product_id", "category"), "product_id")
        .groupBy("category", "year")
        .agg(F.sum("_gross").alias("_gross"), F.sum("_net").alias("_net"), F.sum("_discounted").cast("long").alias("discounted_lines"))
    )
    return g.select(
        "category",
        F.col("year").cast("int").alias("year"),
        E.round_half_up("_gross", 2).alias("gross_sales"),
        E.round_half_up("_net", 2).alias("net_revenue"),
        E.round_half_up(F.col("_gross") - F.col("_net"), 2).alias("discount_given"),
        E.percent(F.col("_gross") - F.col("_net"), "_gross").alias("discount_pct_of_sales"),
        "discounted_lines",
    )


DISCOUNT_IMPACT_SQL = f"""
WITH l AS (
  SELECT p.category, year(o.order_date) AS year, i.discount_pct,
         {line_revenue('i')} AS rev,
         CAST(i.quantity AS DECIMAL(12,0)) * i.unit_price AS gross
  FROM order_items i
  JOIN store_orders o ON o.order_id = i.order_id
  JOIN products p ON p.product_id = i.product_id
  WHERE o.status = 'completed'
), g AS (
  SELECT category, year, sum(CASE WHEN rev IS NOT NULL THEN gross END) AS gs, sum(rev) AS nr,
         count(*) FILTER (WHERE discount_pct > 0) AS dl
  FROM l GROUP BY 1, 2
)
SELECT category, CAST(year AS INTEGER) AS year, {round_dec('gs')} AS gross_sales, {round_dec('nr')} AS net_revenue,
       {round_dec('gs - nr')} AS discount_given, {round_ratio('gs - nr', 'gs', 2)} AS discount_pct_of_sales,
       CAST(dl AS BIGINT) AS discounted_lines
FROM g
"""


def customer_cohort_retention(t: RetailTables) -> DataFrame:
    """Sign-up cohorts: the share of each registration month still buying later.

    ``cohort`` is the 'yyyy-MM' of registration; ``months_since`` counts
    calendar months from it to a month with a completed order (negative when
    the order predates the registration, as stored dates allow). ``buyers``
    is the cohort's customers with a completed order in that month,
    ``cohort_size`` all customers registered in the cohort month. Orders are
    reduced to one row per customer and month before the join to customers.
    """
    months = completed_orders(t.orders).select(
        "customer_id", F.trunc("order_date", "month").alias("_month")
    ).distinct()
    customers = t.customers.where(F.col("registration_dt").isNotNull()).select(
        "customer_id", F.trunc("registration_dt", "month").alias("_cohort")
    )
    sizes = customers.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (
        (F.year("_month") - F.year("_cohort")) * 12 + F.month("_month") - F.month("_cohort")
    ).cast("int")
    active = (
        months.join(customers, "customer_id")
        .groupBy("_cohort", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    return active.join(sizes, "_cohort").select(
        E.month_label("_cohort").alias("cohort"),
        "months_since",
        "cohort_size",
        "buyers",
        E.percent("buyers", "cohort_size").alias("retention_pct"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS mon FROM store_orders WHERE status = 'completed'),
c AS (SELECT customer_id, date_trunc('month', registration_dt) AS coh FROM customers WHERE registration_dt IS NOT NULL),
s AS (SELECT coh, count(*) AS n FROM c GROUP BY coh),
a AS (SELECT c.coh, CAST((year(m.mon) - year(c.coh)) * 12 + month(m.mon) - month(c.coh) AS INTEGER) AS months_since,
             count(*) AS buyers
      FROM m JOIN c ON c.customer_id = m.customer_id GROUP BY 1, 2)
SELECT strftime(a.coh, '%Y-%m') AS cohort, a.months_since, CAST(s.n AS BIGINT) AS cohort_size,
       CAST(a.buyers AS BIGINT) AS buyers, {round_ratio('a.buyers', 's.n', 2)} AS retention_pct
FROM a JOIN s ON s.coh = a.coh
"""


# Arrival delay bands in days after the order day: (label, lowest, highest).
DELAY_BANDS = (
    ("before order day", None, -1),
    ("0-1 days", 0, 1),
    ("2-7 days", 2, 7),
    ("8-30 days", 8, 30),
    ("31-200 days", 31, 200),
    ("201-700 days", 201, 700),
    ("over 700 days", 701, None),
)


def late_arrivals(t: RetailTables) -> DataFrame:
    """Orders per arrival-delay band: days from the order day to the day it arrived.

    The delay is the UTC calendar day of ``loaded_at`` minus ``order_date``,
    both as day numbers since the epoch, so it does not depend on the
    session time zone. Sizes the lateness a stream over arriving orders must
    absorb; every band is listed, empty ones with 0 orders.
    """
    arrival_day = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int")
    delay = arrival_day - F.unix_date("order_date")
    band = None
    for i, (label, lo, hi) in enumerate(DELAY_BANDS, start=1):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delay >= lo)
        if hi is not None:
            cond = cond & (delay <= hi)
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    counts = t.orders.groupBy(band.alias("band_order")).agg(
        F.count(F.lit(1)).alias("orders"), F.max(delay).alias("max_delay_days")
    )
    axis = t.spark.range(1).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("band_order"), F.lit(label).alias("delay_band"))
                    for i, (label, _, _) in enumerate(DELAY_BANDS, start=1)
                ]
            )
        ).alias("b")
    ).select("b.*")
    total = F.sum("orders").over(Window.partitionBy())
    joined = axis.join(counts, "band_order", "left").select(
        "band_order", "delay_band", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "max_delay_days"
    )
    return joined.select(
        "band_order", "delay_band", "orders", E.percent("orders", total).alias("pct_of_orders"), "max_delay_days"
    ).orderBy("band_order")


def _late_arrivals_sql() -> str:
    cases = []
    for i, (label, lo, hi) in enumerate(DELAY_BANDS, start=1):
        conds = []
        if lo is not None:
            conds.append(f"d >= {lo}")
        if hi is not None:
            conds.append(f"d <= {hi}")
        cases.append(f"WHEN {' AND '.join(conds)} THEN {i}")
    axis = " UNION ALL ".join(f"SELECT {i} AS band_order, '{label}' AS delay_band" for i, (label, _, _) in enumerate(DELAY_BANDS, start=1))
    return f"""
WITH o AS (SELECT datediff('day', order_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS d FROM store_orders),
g AS (SELECT CASE {' '.join(cases)} END AS band_order, count(*) AS n, max(d) AS mx FROM o GROUP BY 1),
a AS ({axis}),
j AS (SELECT a.band_order, a.delay_band, coalesce(g.n, 0) AS n, g.mx FROM a LEFT JOIN g ON g.band_order = a.band_order)
SELECT CAST(band_order AS INTEGER) AS band_order, delay_band, CAST(n AS BIGINT) AS orders,
       {round_ratio('n', 'sum(n) OVER ()', 2)} AS pct_of_orders, CAST(mx AS INTEGER) AS max_delay_days
FROM j ORDER BY band_order
"""


LATE_ARRIVALS_SQL = _late_arrivals_sql()


def order_status_by_region(t: RetailTables) -> DataFrame:
    """Cancellation and return rates per stored region and calendar year.

    Orders are joined to their customer's region (orders of unknown
    customers drop out; a null region is a group). Status counts are reduced
    to one row per customer and year before the join, so a heavy account
    meets the customer table as a few rows.
    """
    status = F.col("status")
    per_customer = t.orders.groupBy("customer_id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(status == "cancelled").alias("_cancelled"),
        F.count_if(status == "returned").alias("_returned"),
    )
    g = (
        per_customer.join(t.customers.select("customer_id", "region"), "customer_id")
        .groupBy("region", "year")
        .agg(
            F.sum("_orders").cast("long").alias("orders"),
            F.sum("_cancelled").cast("long").alias("cancelled"),
            F.sum("_returned").cast("long").alias("returned"),
        )
    )
    return g.select(
        "region",
        F.col("year").cast("int").alias("year"),
        "orders",
        "cancelled",
        "returned",
        E.percent("cancelled", "orders").alias("cancel_rate_pct"),
        E.percent("returned", "orders").alias("return_rate_pct"),
    )


ORDER_STATUS_BY_REGION_SQL = f"""
WITH g AS (
  SELECT c.region, year(o.order_date) AS year, count(*) AS orders,
         count(*) FILTER (WHERE o.status = 'cancelled') AS cancelled,
         count(*) FILTER (WHERE o.status = 'returned') AS returned
  FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY 1, 2
)
SELECT region, CAST(year AS INTEGER) AS year, CAST(orders AS BIGINT) AS orders,
       CAST(cancelled AS BIGINT) AS cancelled, CAST(returned AS BIGINT) AS returned,
       {round_ratio('cancelled', 'orders', 2)} AS cancel_rate_pct,
       {round_ratio('returned', 'orders', 2)} AS return_rate_pct
FROM g
"""
