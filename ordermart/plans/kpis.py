"""The analysis KPIs and chart series, over the cleaned sales fact.

This family follows the analysis rules, which differ from the SQL reports on
purpose: double submits are removed and lines need a positive price, no
status filter applies, line revenue is the per-line rounded double
``net_revenue_2dp``, and the average order value is a mean of per-order
totals. Years are calendar years of the order date.

A year parameter becomes a date range on the orders before the joins, so the
filter reaches the Parquet scan of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.functions.sqltext import round_ratio
from ordermart.operators.joins import order_fact, order_fact_from_lines, sales_fact
from ordermart.operators.measures import top_k
from ordermart.sources.tables import RetailTables

DEFAULT_YEAR = 2024


def fact_for_years(
    t: RetailTables, first_year: int, last_year: int | None = None, fact: DataFrame | None = None
) -> DataFrame:
    """The sales fact restricted to calendar years first_year..last_year.

    ``fact`` is an already built (for instance written) sales fact; without
    it the fact is built from the tables with the year range applied to the
    orders before the joins.
    """
    years = E.in_calendar_years("order_date", first_year, last_year or first_year)
    if fact is not None:
        return fact.where(years)
    return sales_fact(t, orders_filter=years)


def orders_for_years(
    t: RetailTables,
    first_year: int,
    last_year: int | None = None,
    fact: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """The order-level sales fact for calendar years first_year..last_year.

    Taken from an already built order-level fact (``orders``), aggregated
    from an already built line-level one (``fact``), or built from the
    tables with lines reduced per order before the customer join.
    """
    years = E.in_calendar_years("order_date", first_year, last_year or first_year)
    if orders is not None:
        return orders.where(years)
    if fact is not None:
        return order_fact_from_lines(fact.where(years))
    return order_fact(t, orders_filter=years)


# Sales fact in SQL: double submits removed, positive prices, inner joins.
SALES_FACT_SQL = f"""
WITH kept AS (
  SELECT * FROM store_orders o
  WHERE o.order_id = (SELECT min(o2.order_id) FROM store_orders o2
                      WHERE o2.customer_id = o.customer_id AND o2.order_date = o.order_date)
)
SELECT i.item_id, i.order_id, k.customer_id, i.product_id, k.order_date, k.status,
       c.region, c.segment, p.category, i.quantity, i.unit_price, p.unit_price AS list_price,
       i.discount_pct,
       CAST(CAST(i.quantity AS DECIMAL(12,0)) * i.unit_price * (1 - i.discount_pct * 0.01) AS DECIMAL(38,6)) AS net_revenue,
       round_even(CAST(i.quantity AS DOUBLE) * CAST(i.unit_price AS DOUBLE) * (1.0 - CAST(i.discount_pct AS DOUBLE) / 100.0) * 100.0, 0) / 100.0 AS net_revenue_2dp,
       CAST(CAST(i.quantity AS DECIMAL(12,0)) * (i.unit_price - p.cost_price) * (1 - i.discount_pct * 0.01) AS DECIMAL(38,6)) AS gross_profit,
       CAST(year(k.order_date) AS INTEGER) AS year, CAST(month(k.order_date) AS INTEGER) AS month,
       CAST(quarter(k.order_date) AS INTEGER) AS quarter,
       CAST(year(k.order_date) + CASE WHEN month(k.order_date) >= 4 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       CAST((month(k.order_date) + 8) % 12 // 3 + 1 AS INTEGER) AS fiscal_quarter
FROM order_items i
JOIN kept k ON k.order_id = i.order_id
JOIN products p ON p.product_id = i.product_id
JOIN customers c ON c.customer_id = k.customer_id
WHERE i.unit_price > 0
"""


def line_revenue_2dp() -> "F.Column":
    """The per-line 2-place revenue as an exact decimal, for exact sums.

    Each line value has two decimals by construction, so the decimal sum is
    the exact total of the line values and does not depend on the order in
    which partitions are added, unlike a sum of doubles.
    """
    return F.col("net_revenue_2dp").cast("decimal(20,2)")


def _sum2(cond=None):
    v = line_revenue_2dp()
    return F.sum(v if cond is None else F.when(cond, v))


def order_totals(t: RetailTables, fact: DataFrame | None = None) -> DataFrame:
    """Revenue per order of the sales fact: the first level of the order AOV."""
    orders = order_fact_from_lines(fact) if fact is not None else order_fact(t)
    return orders.select(
        "order_id", "customer_id", "order_date", "lines", E.to_double("revenue_2dp").alias("order_revenue")
    )


_REV2 = "CAST(net_revenue_2dp AS DECIMAL(20,2))"

ORDER_TOTALS_SQL = f"""
SELECT order_id, customer_id, order_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum({_REV2}) AS DOUBLE) AS order_revenue
FROM ({SALES_FACT_SQL}) GROUP BY order_id, customer_id, order_date
"""


def kpi_revenue(
    t: RetailTables, year: int = DEFAULT_YEAR, fact: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Revenue of ``year`` and the year before, in rupees and lakhs, with growth."""
    o = orders_for_years(t, year - 1, year, fact, orders)
    rev = F.col("revenue_2dp")
    totals = o.agg(
        F.coalesce(F.sum(F.when(F.col("year") == year, rev)), F.lit(0)).alias("_cur"),
        F.coalesce(F.sum(F.when(F.col("year") == year - 1, rev)), F.lit(0)).alias("_pri"),
    )
    return totals.select(
        E.to_double("_cur").alias("revenue"),
        E.to_double("_pri").alias("prior_revenue"),
        E.round_half_up(E.ratio("_cur", F.lit(100000)), 2).cast("double").alias("revenue_lakhs"),
        E.growth_pct("_cur", "_pri", 1).cast("double").alias("yoy_pct"),
    )


def _kpi_revenue_sql(year: int) -> str:
    cur = f"coalesce(sum(CASE WHEN year = {year} THEN {_REV2} END), 0)"
    pri = f"coalesce(sum(CASE WHEN year = {year - 1} THEN {_REV2} END), 0)"
    return f"""
WITH f AS ({SALES_FACT_SQL})
SELECT CAST({cur} AS DOUBLE) AS revenue, CAST({pri} AS DOUBLE) AS prior_revenue,
       CAST({round_ratio(cur, '100000', 2, 1)} AS DOUBLE) AS revenue_lakhs,
       CAST({round_ratio(f'({cur} - {pri})', pri, 1)} AS DOUBLE) AS yoy_pct
FROM f
"""


KPI_REVENUE_SQL = _kpi_revenue_sql(DEFAULT_YEAR)


def kpi_orders(
    t: RetailTables, year: int = DEFAULT_YEAR, fact: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Orders with at least one valid line in ``year`` and the year before."""
    per_order = orders_for_years(t, year - 1, year, fact, orders)
    counts = per_order.agg(
        F.count_if(F.col("year") == year).alias("orders"),
        F.count_if(F.col("year") == year - 1).alias("prior_orders"),
    )
    return counts.select(
        "orders",
        "prior_orders",
        E.growth_pct("orders", "prior_orders", 1).cast("double").alias("yoy_pct"),
    )


def _kpi_orders_sql(year: int) -> str:
    cur = f"count(DISTINCT CASE WHEN year = {year} THEN order_id END)"
    pri = f"count(DISTINCT CASE WHEN year = {year - 1} THEN order_id END)"
    return f"""
WITH f AS ({SALES_FACT_SQL})
SELECT CAST({cur} AS BIGINT) AS orders, CAST({pri} AS BIGINT) AS prior_orders,
       CAST({round_ratio(f'({cur} - {pri})', pri, 1)} AS DOUBLE) AS yoy_pct
FROM f
"""


KPI_ORDERS_SQL = _kpi_orders_sql(DEFAULT_YEAR)


def kpi_aov(
    t: RetailTables, year: int = DEFAULT_YEAR, fact: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Mean of the per-order revenue totals of ``year``: an order average.

    The mean of the order totals is their exact sum over the order count.
    """
    totals = orders_for_years(t, year, fact=fact, orders=orders)
    return totals.agg(
        E.round_half_up(E.ratio(F.sum("revenue_2dp"), F.count("revenue_2dp")), 2).cast("double").alias("aov")
    )


def _kpi_aov_sql(year: int) -> str:
    return f"""
WITH f AS ({SALES_FACT_SQL}),
o AS (SELECT order_id, sum({_REV2}) AS total FROM f WHERE year = {year} GROUP BY order_id)
SELECT CAST({round_ratio('sum(total)', 'count(total)', 2, 1)} AS DOUBLE) AS aov FROM o
"""


KPI_AOV_SQL = _kpi_aov_sql(DEFAULT_YEAR)


def kpi_churn(t: RetailTables) -> DataFrame:
    """Share of all customers flagged inactive; a null flag is not churned."""
    counts = t.customers.agg(
        F.count_if(F.col("is_active") == F.lit(False)).alias("churned"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        "churned",
        "total",
        E.percent("churned", "total", 1).cast("double").alias("churn_rate_pct"),
    )


KPI_CHURN_SQL = f"""
WITH s AS (SELECT count(*) FILTER (WHERE is_active = false) AS churned, count(*) AS total FROM customers)
SELECT CAST(churned AS BIGINT) AS churned, CAST(total AS BIGINT) AS total,
       CAST({round_ratio('churned', 'total', 1)} AS DOUBLE) AS churn_rate_pct
FROM s
"""


def kpi_active(t: RetailTables) -> DataFrame:
    """Customers flagged active; a null flag is not active."""
    return t.customers.agg(F.count_if(F.col("is_active") == F.lit(True)).alias("active_customers"))


KPI_ACTIVE_SQL = """
SELECT CAST(count(*) FILTER (WHERE is_active = true) AS BIGINT) AS active_customers FROM customers
"""


def _segment_totals(
    t: RetailTables, year: int, fact: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Per segment: exact revenue, orders and buyers of ``year``.

    Lines are first reduced to one row per order (an order has one buyer and
    one segment), so orders are a plain count and only buyers need a
    distinct count.
    """
    per_order = orders_for_years(t, year, fact=fact, orders=orders).where(F.col("segment").isNotNull())
    return per_order.groupBy("segment").agg(
        F.sum("revenue_2dp").alias("_revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def segment_kpis(
    t: RetailTables, year: int = DEFAULT_YEAR, fact: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Revenue, orders, buyers, order average and share per segment for ``year``."""
    g = _segment_totals(t, year, fact, orders)
    total = F.sum("_revenue").over(Window.partitionBy())
    return g.select(
        "segment",
        E.round_half_up("_revenue", 2).cast("double").alias("revenue"),
        "orders",
        "customers",
        E.round_half_up(E.ratio("_revenue", "orders"), 2).cast("double").alias("aov"),
        E.percent("_revenue", total).cast("double").alias("rev_share"),
    )


def _segment_kpis_sql(year: int) -> str:
    return f"""
WITH f AS ({SALES_FACT_SQL}),
g AS (SELECT segment, sum({_REV2}) AS r, count(DISTINCT order_id) AS orders,
             count(DISTINCT customer_id) AS customers
      FROM f WHERE year = {year} AND segment IS NOT NULL GROUP BY segment)
SELECT segment, CAST(round(r, 2) AS DOUBLE) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(customers AS BIGINT) AS customers,
       CAST({round_ratio('r', 'orders', 2, 1)} AS DOUBLE) AS aov,
       CAST({round_ratio('r', 'sum(r) OVER ()', 2)} AS DOUBLE) AS rev_share
FROM g
"""


SEGMENT_KPIS_SQL = _segment_kpis_sql(DEFAULT_YEAR)


def monthly_trend(
    t: RetailTables, year: int = DEFAULT_YEAR, fact: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Monthly revenue of ``year`` and the year before, in thousands."""
    o = orders_for_years(t, year - 1, year, fact, orders)
    return (
        o.groupBy("year", "month")
        .agg(F.sum("revenue_2dp").alias("_revenue"))
        .select(
            "year",
            "month",
            E.to_double("_revenue").alias("revenue"),
            E.to_double(E.ratio("_revenue", F.lit(1000))).alias("revenue_k"),
        )
        .orderBy("year", "month")
    )


def _monthly_trend_sql(year: int) -> str:
    return f"""
WITH f AS ({SALES_FACT_SQL})
SELECT year, month, CAST(sum({_REV2}) AS DOUBLE) AS revenue, CAST(sum({_REV2}) AS DOUBLE) / 1000.0 AS revenue_k
FROM f WHERE year IN ({year - 1}, {year}) GROUP BY year, month ORDER BY year, month
"""


MONTHLY_TREND_SQL = _monthly_trend_sql(DEFAULT_YEAR)


def segment_revenue_rank(
    t: RetailTables, year: int = DEFAULT_YEAR, fact: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Segments of ``year`` by revenue in lakhs, smallest first."""
    return (
        _segment_totals(t, year, fact, orders)
        .select("segment", E.to_double(E.ratio("_revenue", F.lit(100000))).alias("revenue_lakhs"))
        .orderBy("revenue_lakhs", "segment")
    )


def _segment_rank_sql(year: int) -> str:
    return f"""
WITH f AS ({SALES_FACT_SQL})
SELECT segment, CAST(sum({_REV2}) AS DOUBLE) / 100000.0 AS revenue_lakhs
FROM f WHERE year = {year} AND segment IS NOT NULL GROUP BY segment ORDER BY revenue_lakhs
"""


SEGMENT_REVENUE_RANK_SQL = _segment_rank_sql(DEFAULT_YEAR)


def churn_by_quarter_pooled(t: RetailTables) -> DataFrame:
    """Churners per calendar quarter, all years pooled, over all customers.

    One pass over customers counts every customer and the churners of each
    quarter; the four quarter counts are then unpivoted.
    """
    churn = F.col("churn_dt")
    counts = t.customers.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(churn.isNotNull() & (F.quarter(churn) == q)).alias(f"q{q}") for q in range(1, 5)],
    )
    rows = counts.select(
        "total",
        F.explode(
            F.array(*[F.struct(F.lit(q).alias("q"), F.col(f"q{q}").alias("n")) for q in range(1, 5)])
        ).alias("qn"),
    )
    return (
        rows.where(F.col("qn.n") > 0)
        .select(
            F.col("qn.q").cast("int").alias("quarter"),
            F.col("qn.n").alias("churned"),
            E.percent(F.col("qn.n"), F.col("total")).cast("double").alias("churn_rate_pct"),
        )
        .orderBy("quarter")
    )


CHURN_BY_QUARTER_POOLED_SQL = f"""
WITH q AS (SELECT CAST(quarter(churn_dt) AS INTEGER) AS quarter, count(*) AS n
           FROM customers WHERE churn_dt IS NOT NULL GROUP BY 1),
b AS (SELECT count(*) AS total FROM customers)
SELECT quarter, CAST(n AS BIGINT) AS churned, CAST({round_ratio('n', 'total', 2)} AS DOUBLE) AS churn_rate_pct
FROM q, b ORDER BY quarter
"""


def top_categories(
    t: RetailTables, year: int = DEFAULT_YEAR, k: int = 5, fact: DataFrame | None = None
) -> DataFrame:
    """The k categories with the most revenue in ``year``, in lakhs."""
    g = (
        fact_for_years(t, year, fact=fact)
        .groupBy("category")
        .agg(E.to_double(E.ratio(_sum2(), F.lit(100000))).alias("revenue_lakhs"))
    )
    return top_k(g, "revenue_lakhs", k, tie_break=["category"])


def _top_categories_sql(year: int, k: int) -> str:
    return f"""
WITH f AS ({SALES_FACT_SQL})
SELECT category, CAST(sum({_REV2}) AS DOUBLE) / 100000.0 AS revenue_lakhs
FROM f WHERE year = {year} GROUP BY category ORDER BY revenue_lakhs DESC LIMIT {k}
"""


TOP_CATEGORIES_SQL = _top_categories_sql(DEFAULT_YEAR, 5)

# Names of the headline KPIs, in card order.
HEADLINE_KPIS = ("revenue", "orders", "aov", "churn_rate", "active_customers")


def _kpi_row(df: DataFrame, kpi: str, value, prior=None, yoy=None) -> DataFrame:
    none = F.lit(None).cast("double")
    return df.select(
        F.lit(kpi).alias("kpi"),
        F.col(value).cast("double").alias("value"),
        (F.col(prior).cast("double") if prior else none).alias("prior_value"),
        (F.col(yoy).cast("double") if yoy else none).alias("yoy_pct"),
    )


def headline_kpis(
    t: RetailTables, year: int = DEFAULT_YEAR, fact: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """The five headline KPIs of ``year`` as rows: kpi, value, prior_value, yoy_pct."""
    rows = [
        _kpi_row(kpi_revenue(t, year, fact, orders), "revenue", "revenue", "prior_revenue", "yoy_pct"),
        _kpi_row(kpi_orders(t, year, fact, orders), "orders", "orders", "prior_orders", "yoy_pct"),
        _kpi_row(kpi_aov(t, year, fact, orders), "aov", "aov"),
        _kpi_row(kpi_churn(t), "churn_rate", "churn_rate_pct"),
        _kpi_row(kpi_active(t), "active_customers", "active_customers"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
