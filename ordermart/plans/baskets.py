"""Which products are bought in the same order, and which ones customers come back for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.functions.sqltext import round_ratio
from ordermart.operators.filters import completed_orders
from ordermart.sources.storage import cut_lineage
from ordermart.sources.tables import RetailTables

# Baskets with more products are compared block by block, in many tasks.
BLOCK = 500


def baskets(t: RetailTables) -> DataFrame:
    """Sorted distinct products of every completed order that has lines: order_id, products."""
    lines = t.order_items.select("order_id", "product_id").join(completed_orders(t.orders).select("order_id"), "order_id")
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def product_pairs(sold: DataFrame, block: int = BLOCK) -> DataFrame:
    """product_a, product_b (the greater one) and the number of baskets holding both.

    Pairs are made inside each basket and counted in the same task before any
    of them is shuffled, so that a best-seller costs no more than its baskets.
    """
    size = F.size("products")
    several = sold.where(size > block).select(
        "order_id", "products", F.posexplode(F.sequence(F.lit(1), size, F.lit(block))).alias("i", "start")
    )
    several = several.select(
        "order_id",
        F.slice("products", F.col("start"), F.lit(block)).alias("left"),
        F.explode(F.transform(F.sequence("start", size, F.lit(block)), lambda at: F.slice("products", at, F.lit(block)))).alias("right"),
    )
    # The blocks of a large basket leave the task that holds it.
    several = several.repartition(F.xxhash64("order_id", F.col("left")[0], F.col("right")[0])).select("left", "right")
    single = sold.where((size > 1) & (size <= block)).select(F.col("products").alias("left"), F.col("products").alias("right"))
    first = single.unionByName(several).select(F.explode("left").alias("product_a"), "right")
    pairs = first.select("product_a", F.explode(F.filter("right", lambda other: other > F.col("product_a"))).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together"))


def products_bought_together(t: RetailTables, block: int = BLOCK) -> DataFrame:
    """Every pair of products that share a basket, and how much more often they do than by chance.

    Returns product_a, product_b, baskets_together, baskets_a, baskets_b and lift:
    1 if the two are bought together as often as independent products would be.
    """
    sold = cut_lineage(baskets(t))
    counts = cut_lineage(sold.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n")))
    total = sold.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (
        product_pairs(sold, block)
        .join(counts.toDF("product_a", "baskets_a"), "product_a")
        .join(counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets_together",
            "baskets_a",
            "baskets_b",
            (F.col("baskets_together") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, i.product_id AS p FROM order_items i JOIN store_orders o USING (order_id)
           WHERE o.status = 'completed'),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
g AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, together AS baskets_together, a.n AS baskets_a, c.n AS baskets_b,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM g JOIN n a ON a.p = product_a JOIN n c ON c.p = product_b
"""


def product_repurchase(t: RetailTables) -> DataFrame:
    """How many buyers of each product come back for it, and after how many days.

    Returns product_id, buyers, repeat_buyers (with two purchase days or more),
    repeat_pct and median_gap_days (from one purchase day of a customer to the
    next; null without any). Each buyer's days are a set, so an account with very
    many orders holds no more of them than the calendar does, and a product's gaps
    are counted by length before the median is taken.
    """
    orders = completed_orders(t.orders).select("order_id", "customer_id", "order_date")
    bought = t.order_items.select("order_id", "product_id").join(orders, "order_id")
    days = bought.groupBy("product_id", "customer_id").agg(F.array_sort(F.collect_set("order_date")).alias("days"))
    gaps = F.transform(F.slice("days", 2, F.size("days")), lambda day, i: F.date_diff(day, F.col("days")[i]))
    each = days.select("product_id", F.posexplode_outer(gaps).alias("at", "gap"))
    by_length = each.groupBy("product_id", "gap").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("buyers"),
        F.count_if(F.col("at") == 0).alias("repeat_buyers"),
    )
    return by_length.groupBy("product_id").agg(
        F.sum("buyers").alias("buyers"),
        F.sum("repeat_buyers").alias("repeat_buyers"),
        E.percent(F.sum("repeat_buyers"), F.sum("buyers")).cast("decimal(38,2)").alias("repeat_pct"),
        F.percentile("gap", F.lit(0.5), F.col("n")).alias("median_gap_days"),
    )


PRODUCT_REPURCHASE_SQL = f"""
WITH d AS (SELECT DISTINCT i.product_id, o.customer_id, o.order_date
           FROM order_items i JOIN store_orders o USING (order_id) WHERE o.status = 'completed'),
b AS (SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS repeat_buyers
      FROM (SELECT product_id, customer_id, count(*) AS n FROM d GROUP BY ALL) GROUP BY 1),
g AS (SELECT product_id, median(gap) AS gap
      FROM (SELECT product_id, order_date - lag(order_date) OVER (PARTITION BY product_id, customer_id ORDER BY order_date) AS gap
            FROM d) GROUP BY 1)
SELECT product_id, buyers, repeat_buyers, {round_ratio('repeat_buyers', 'buyers', 2, 100)} AS repeat_pct,
       CAST(gap AS DOUBLE) AS median_gap_days
FROM b JOIN g USING (product_id)
"""
