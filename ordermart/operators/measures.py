"""Grouped measures, shares, sorting and top-k.

Every aggregation here maps to Spark's partial (map-side) plus final hash
aggregate, so skewed groups are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E


def sales_measures(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, units, line average and distinct orders and buyers per group.

    ``lines`` needs order_id, customer_id, quantity and revenue. The average
    is per line: sum of revenue over the count of non-null revenues.
    """
    grouped = lines.groupBy(*by) if by else lines.groupBy()
    return grouped.agg(
        F.sum("revenue").alias("net_revenue"),
        F.sum("quantity").alias("units"),
        E.ratio(F.sum("revenue"), F.count("revenue")).alias("avg_line_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def period_compare(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    period: str,
    current,
    prior,
) -> DataFrame:
    """Sums of ``value`` for two periods side by side, with growth percent.

    Each sum is 0 when the period has no rows; growth is null when the prior
    sum is 0.
    """
    cur = F.coalesce(F.sum(F.when(F.col(period) == current, F.col(value))), F.lit(0))
    pri = F.coalesce(F.sum(F.when(F.col(period) == prior, F.col(value))), F.lit(0))
    return (
        df.groupBy(*by)
        .agg(cur.alias("current"), pri.alias("prior"))
        .withColumn("growth_pct", E.growth_pct("current", "prior"))
    )


def value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows per value of ``by``."""
    return df.groupBy(*by).count()


def share_of_total(df: DataFrame, value: str, name: str = "share_pct", places: int = 2) -> DataFrame:
    """Adds each row's percent of the column total.

    For grouped results whose row count is bounded by the number of groups
    (regions, segments, tiers): the empty window moves them to one task,
    which is fine for a handful of rows and avoids re-computing the groups.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn(name, E.percent(F.col(value), total, places))


def sort_report(df: DataFrame, by: Sequence[str | Column], descending: bool = False) -> DataFrame:
    """Global sort by the given keys, descending with nulls last on request."""
    cols = [F.col(c) if isinstance(c, str) else c for c in by]
    if descending:
        cols = [c.desc_nulls_last() for c in cols]
    return df.orderBy(*cols)


def top_k(df: DataFrame, value: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``value`` (nulls last), largest first.

    Planned as a ``TakeOrderedAndProject``: each task keeps its own top k and
    only those reach the final merge.
    """
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def customer_orders(orders: DataFrame) -> DataFrame:
    """Per customer: order_count, first_order, last_order and active_days."""
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .withColumn("active_days", F.datediff("last_order", "first_order"))
    )


def merge_single_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Combine one-row results with different columns into one row.

    A union (missing columns read null) and one global aggregation, instead
    of joining the single rows to each other.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])
