"""Joins of the retail model, and the pre-aggregations that make them cheap.

Join strategy is left to the planner: customers and products are broadcast
only when their measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(checked again at run time by adaptive execution); otherwise Spark sort-merge
joins them and splits skewed partitions. The helpers below aggregate lines to
one row per order, and orders to one row per customer, *before* joining the
wide or skewed sides, so the joins see far fewer rows and a hot key (a guest
account, a best-selling product) never meets the join as millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.operators.filters import completed_orders
from ordermart.sources.tables import RetailTables


def order_line_totals(items: DataFrame) -> DataFrame:
    """One row per order_id present in the lines.

    ``line_rows`` counts line rows (exact repeats included), ``revenue_sum``
    sums exact line revenue skipping nulls (null when all are null) and
    ``revenue_lines`` counts lines whose revenue is not null, so a line
    average is ``revenue_sum / revenue_lines``. Partial aggregation happens
    before the shuffle, so a hot order costs no more than a cold one.
    """
    rev = E.net_revenue()
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum(rev).alias("revenue_sum"),
        F.count(rev).alias("revenue_lines"),
    )


def customer_lines(t: RetailTables, orders: DataFrame | None = None) -> DataFrame:
    """Orders inner-joined to customers and lines, one row per line.

    ``orders`` defaults to the completed orders. Row-level form, for callers
    that need line detail; the reports use the pre-aggregated forms.
    """
    o = orders if orders is not None else completed_orders(t.orders)
    return (
        o.join(t.customers.select("customer_id", "region", "segment"), "customer_id")
        .join(t.order_items.drop("item_id"), "order_id")
        .withColumn("revenue", E.net_revenue())
    )


def customer_lines_outer(t: RetailTables, status: str = "completed") -> DataFrame:
    """Customers left-joined to their orders of ``status``, then to the lines.

    The status is a condition of the first join, so customers without such
    orders keep one row with null order columns; orders without lines keep
    one row with null line columns. Row-level form; the segment report uses
    the pre-aggregated equivalent.
    """
    orders = t.orders.where(F.col("status") == F.lit(status)).select("order_id", "customer_id", "order_date", "status")
    return (
        t.customers.select("customer_id", "region", "segment")
        .join(orders, "customer_id", "left")
        .join(t.order_items.drop("item_id"), "order_id", "left")
        .withColumn("revenue", E.net_revenue())
    )


def product_lines(t: RetailTables, orders: DataFrame | None = None) -> DataFrame:
    """Lines inner-joined to (completed) orders and to products.

    The product's price is renamed ``list_price``; revenue uses the line's
    own ``unit_price``.
    """
    o = orders if orders is not None else completed_orders(t.orders)
    products = t.products.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        F.col("unit_price").alias("list_price"),
        "cost_price",
    )
    return (
        t.order_items.join(o.select("order_id", "customer_id", "order_date"), "order_id")
        .join(products, "product_id")
    )


def price_lookup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Copies each product's list price onto its lines as ``list_price``."""
    return items.join(
        products.select("product_id", F.col("unit_price").alias("list_price")),
        "product_id",
        "left",
    )


def line_totals(t: RetailTables) -> DataFrame:
    """``order_line_totals`` of the tables' lines: as written before, if they were."""
    return order_line_totals(t.order_items) if t.line_totals is None else t.line_totals


def customer_period_totals(
    orders: DataFrame, totals: DataFrame, period_cols: list[str] | None = None,
    keep_orders_without_lines: bool = False,
) -> DataFrame:
    """Per (customer_id, *period_cols): orders, revenue sum and line counts.

    ``totals`` holds the lines reduced to one row per order (``line_totals``). It
    is joined to the orders, and the result reduced to one row per customer and period. Distinct orders become a
    plain count (every order belongs to one customer and one period), so no
    distinct aggregation is needed later, and the join to customers sees at
    most one row per customer and period.

    With ``keep_orders_without_lines`` the join to lines is a left join, so
    orders without lines count in ``orders`` but add no revenue.
    """
    period_cols = period_cols or []
    how = "left" if keep_orders_without_lines else "inner"
    joined = orders.join(totals, "order_id", how)
    return joined.groupBy("customer_id", *period_cols).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue_sum").alias("revenue_sum"),
        F.sum("revenue_lines").alias("revenue_lines"),
        F.sum("line_rows").alias("line_rows"),
    )


def dedup_orders(orders: DataFrame) -> DataFrame:
    """Keeps the lowest order_id of every (customer_id, order_date).

    Written as an aggregation of ``min(struct(order_id, ...))`` rather than a
    window, so partial aggregation collapses a day with many orders from one
    account before the shuffle and no single task holds a hot group.
    """
    rest = [c for c in orders.columns if c not in ("order_id", "customer_id", "order_date")]
    kept = orders.groupBy("customer_id", "order_date").agg(
        F.min(F.struct("order_id", *rest)).alias("_kept")
    )
    return kept.select(
        F.col("_kept.order_id").alias("order_id"),
        "customer_id",
        "order_date",
        *[F.col(f"_kept.{c}").alias(c) for c in rest],
    )


def valid_price_lines(items: DataFrame) -> DataFrame:
    """Lines with a sale price above 0; null prices are dropped too."""
    return items.where(F.col("unit_price") > 0)


def sales_fact(t: RetailTables, orders_filter=None, cleaned: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaned, denormalised sales fact: one row per valid order line.

    Cleaning keeps the lowest order_id per customer and day and lines with a
    positive price; lines then inner-join their order, product and customer.
    No status filter is applied. ``orders_filter`` (a Column on the orders)
    restricts the order dates before the joins, so a year filter reaches the
    orders scan. With ``cleaned`` the orders and lines of ``t`` are taken as
    already cleaned (for instance the written output of the cleaning step).
    ``keep`` names further columns of the orders to append. Orders meet their
    customers before the lines, so that lines are not shuffled for them.
    """
    orders = t.orders
    if orders_filter is not None:
        orders = orders.where(orders_filter)
    orders = orders.select("order_id", "customer_id", "order_date", "status", *keep)
    kept = orders if cleaned else dedup_orders(orders)
    products = t.products.select(
        "product_id", "category", F.col("unit_price").alias("list_price"), "cost_price"
    )
    customers = t.customers.select("customer_id", "region", "segment")
    fact = (
        valid_price_lines(t.order_items)
        .join(products, "product_id")
        .join(kept.join(customers, "customer_id"), "order_id")
    )
    d = F.col("order_date")
    return fact.select(
        "item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "status",
        "region",
        "segment",
        "category",
        "quantity",
        "unit_price",
        "list_price",
        "discount_pct",
        E.net_revenue().alias("net_revenue"),
        E.net_revenue_2dp().alias("net_revenue_2dp"),
        E.gross_profit().alias("gross_profit"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        E.fiscal_year(d).alias("fiscal_year"),
        E.fiscal_quarter(d).alias("fiscal_quarter"),
        *keep,
    )


def order_fact(t: RetailTables, orders_filter=None, by_category: bool = False) -> DataFrame:
    """The cleaned sales fact reduced to one row per order.

    Same cleaning and joins as ``sales_fact`` (lowest order_id per customer
    and day, positive prices, existing product and customer), but lines are
    reduced to one row per order *before* the customer join: products are
    only an existence check (a semi join), and the lines of an order share
    its customer. ``lines`` counts the order's fact rows; ``net_revenue`` and
    ``revenue_2dp`` are exact decimal sums of the exact and the per-line
    rounded revenue. Use it for every measure that needs no product detail.
    With ``by_category`` there is one row per order and product category, which
    ``orders_of_categories`` adds up to the rows per order.
    """
    orders = t.orders
    if orders_filter is not None:
        orders = orders.where(orders_filter)
    kept = dedup_orders(orders.select("order_id", "customer_id", "order_date", "status"))
    category = ["category"] if by_category else []
    products = t.products.select("product_id", *category)
    lines = valid_price_lines(t.order_items).join(products, "product_id", "inner" if by_category else "left_semi")
    per_order = (
        lines.join(kept, "order_id")
        .groupBy("order_id", "customer_id", "order_date", "status", *category)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(E.net_revenue()).cast(E.MONEY).alias("net_revenue"),
            F.sum(E.net_revenue_2dp().cast("decimal(20,2)")).alias("revenue_2dp"),
        )
    )
    d = F.col("order_date")
    return per_order.join(t.customers.select("customer_id", "region", "segment"), "customer_id").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "region",
        "segment",
        *category,
        "lines",
        "net_revenue",
        "revenue_2dp",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        E.fiscal_year(d).alias("fiscal_year"),
        E.fiscal_quarter(d).alias("fiscal_quarter"),
    )


ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "region", "segment", "year", "month", "fiscal_year", "fiscal_quarter",
]


def orders_of_categories(parts: DataFrame) -> DataFrame:
    """``order_fact`` from its rows per order and category."""
    return parts.groupBy(*ORDER_COLUMNS).agg(
        F.sum("lines").alias("lines"),
        F.sum("net_revenue").cast(E.MONEY).alias("net_revenue"),
        F.sum("revenue_2dp").cast("decimal(30,2)").alias("revenue_2dp"),
    )


def order_fact_from_lines(fact: DataFrame) -> DataFrame:
    """``order_fact`` computed from an already built line-level sales fact."""
    return fact.groupBy(*ORDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_revenue").cast(E.MONEY).alias("net_revenue"),
        F.sum(F.col("net_revenue_2dp").cast("decimal(20,2)")).alias("revenue_2dp"),
    )
