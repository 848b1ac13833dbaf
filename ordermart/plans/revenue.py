"""Revenue over rolling periods, as it became known, and between two reports' rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.functions.sqltext import LINE_REVENUE, LINE_REVENUE_2DP, round_ratio
from ordermart.operators.filters import completed_orders, in_years
from ordermart.operators.joins import dedup_orders, order_line_totals, valid_price_lines
from ordermart.plans.kpis import SALES_FACT_SQL
from ordermart.sources.storage import cut_lineage
from ordermart.sources.tables import RetailTables

DEFAULT_YEAR = 2024


# ------------------------------------------------------------ rolling year


def rolling_year_measures(t: RetailTables) -> DataFrame:
    """Per month: revenue, revenue of the fiscal year to date, and revenue, orders and buyers of the last twelve months.

    Completed orders with lines and a known customer; months without any are
    listed too. A buyer's month counts for itself and the eleven after it, or
    until the buyer's next month takes over. So each buyer enters and leaves the
    running count at most once per month bought in, and no window of orders is
    ever repeated.
    """
    d = F.col("order_date")
    orders = completed_orders(t.orders).select("order_id", "customer_id", (F.year(d) * 12 + F.month(d) - 1).alias("at"))
    sold = orders.join(order_line_totals(t.order_items).select("order_id", "revenue_sum"), "order_id")
    bought = sold.groupBy("customer_id", "at").agg(F.sum("revenue_sum").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    bought = cut_lineage(bought.join(t.customers.select("customer_id"), "customer_id", "left_semi"))

    next_month = F.lead("at").over(Window.partitionBy("customer_id").orderBy("at"))
    enters = F.struct("at", F.lit(1).alias("buyers"))
    leaves = F.struct(F.least(F.col("at") + 12, next_month).alias("at"), F.lit(-1).alias("buyers"))
    moves = bought.select(F.array(enters, leaves).alias("moves")).select(F.inline("moves")).groupBy("at").agg(F.sum("buyers").alias("buyers"))
    months = bought.groupBy("at").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    span = months.agg(F.min("at").alias("low"), F.max("at").alias("high")).where("low IS NOT NULL")
    every = span.select(F.explode(F.sequence("low", "high")).alias("at"))

    # From here on there is one row per month.
    so_far = Window.partitionBy(F.lit(0)).orderBy("at")
    year = so_far.rowsBetween(-11, 0)
    fiscal = Window.partitionBy(F.floor((F.col("at") - 3) / 12)).orderBy("at")
    label = F.date_format(F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
    return every.join(months, "at", "left").join(moves, "at", "left").select(
        label.alias("month"),
        E.money("revenue").alias("net_revenue"),
        E.money(F.sum("revenue").over(fiscal)).alias("revenue_fytd"),
        E.money(F.sum("revenue").over(year)).alias("revenue_12m"),
        F.coalesce(F.sum("orders").over(year), F.lit(0)).alias("orders_12m"),
        F.coalesce(F.sum("buyers").over(so_far), F.lit(0)).alias("buyers_12m"),
    )


ROLLING_YEAR_MEASURES_SQL = f"""
WITH s AS (SELECT date_trunc('month', o.order_date) AS m, o.order_id, o.customer_id, {LINE_REVENUE} AS v
           FROM store_orders o JOIN customers c USING (customer_id) JOIN order_items i USING (order_id)
           WHERE o.status = 'completed'),
a AS (SELECT unnest(generate_series((SELECT min(m) FROM s), (SELECT max(m) FROM s), INTERVAL 1 MONTH)) AS m)
SELECT strftime(a.m, '%Y-%m') AS month,
       CAST(coalesce(sum(v) FILTER (s.m = a.m), 0) AS DECIMAL(38,6)) AS net_revenue,
       CAST(coalesce(sum(v) FILTER (year(s.m - INTERVAL 3 MONTH) = year(a.m - INTERVAL 3 MONTH)), 0) AS DECIMAL(38,6)) AS revenue_fytd,
       CAST(coalesce(sum(v), 0) AS DECIMAL(38,6)) AS revenue_12m,
       count(DISTINCT order_id) AS orders_12m, count(DISTINCT customer_id) AS buyers_12m
FROM a LEFT JOIN s ON s.m <= a.m AND s.m > a.m - INTERVAL 12 MONTH
GROUP BY a.m
"""


# ------------------------------------------------------------ late arrivals


def revenue_revisions(t: RetailTables) -> DataFrame:
    """How each month's revenue of completed orders grew from one month of arrival (UTC) to the next.

    Returns month, loaded_month, orders_added, revenue_added, revenue_known (all
    that had arrived by then) and known_pct (of the revenue known today).
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    orders = completed_orders(t.orders).select(
        "order_id", E.month_label("order_date").alias("month"), E.month_label(arrived).alias("loaded_month")
    )
    added = (
        orders.join(order_line_totals(t.order_items).select("order_id", "revenue_sum"), "order_id")
        .groupBy("month", "loaded_month")
        .agg(F.count(F.lit(1)).alias("orders_added"), E.money(F.sum("revenue_sum")).alias("revenue_added"))
    )
    month = Window.partitionBy("month")
    known = F.sum("revenue_added").over(month.orderBy("loaded_month")).cast(E.MONEY)
    return added.select("*", known.alias("revenue_known"), F.sum("revenue_added").over(month).alias("total")).select(
        *added.columns, "revenue_known", E.percent("revenue_known", "total").alias("known_pct")
    )


REVENUE_REVISIONS_SQL = f"""
WITH g AS (SELECT strftime(o.order_date, '%Y-%m') AS month, strftime(timezone('UTC', o.loaded_at), '%Y-%m') AS loaded_month,
                  count(DISTINCT o.order_id) AS orders_added, CAST(coalesce(sum({LINE_REVENUE}), 0) AS DECIMAL(38,6)) AS revenue_added
           FROM store_orders o JOIN order_items i USING (order_id) WHERE o.status = 'completed' GROUP BY 1, 2),
k AS (SELECT *, CAST(sum(revenue_added) OVER (PARTITION BY month ORDER BY loaded_month) AS DECIMAL(38,6)) AS revenue_known,
             sum(revenue_added) OVER (PARTITION BY month) AS total FROM g)
SELECT month, loaded_month, orders_added, revenue_added, revenue_known, {round_ratio('revenue_known', 'total')} AS known_pct FROM k
"""


# ------------------------------------------------------------ reconciliation

BRIDGE = (
    "report_revenue", "other_statuses", "double_submits", "invalid_prices", "unknown_products", "line_rounding", "kpi_revenue",
)


def revenue_reconciliation(t: RetailTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """From the SQL reports' revenue of a year to that of the KPIs, rule by rule: step_no, step, lines, amount.

    Starts with the lines of completed orders and adds those of all others. Then
    lines leave at the first rule that fits. Steps 1 to 6 add up to step 7. Lines
    are summed up per order before they meet the orders.
    """
    price, revenue = F.col("unit_price"), E.money(E.net_revenue())
    known = t.products.select("product_id", F.lit(True).alias("known")).dropDuplicates(["product_id"])
    fate = F.when(price.isNull() | (price <= 0), "invalid").when(F.col("known").isNull(), "unknown").otherwise("stays")
    lines = t.order_items.join(known, "product_id", "left").select("order_id", fate.alias("fate"), revenue.alias("revenue"), E.net_revenue_2dp().cast("decimal(20,2)").alias("rounded"))
    fates = ("invalid", "unknown", "stays")
    is_ = lambda name: F.col("fate") == name
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(is_("stays"), F.col("rounded"))).alias("rounded"),
        *[F.count_if(is_(f)).alias(f"{f}_lines") for f in fates],
        *[F.sum(F.when(is_(f), F.col("revenue"))).alias(f"{f}_revenue") for f in fates],
    )
    orders = in_years(t.orders, "order_date", year, year).select("order_id", "customer_id", "order_date", "status")
    first = orders.groupBy("customer_id", "order_date").agg(F.min("order_id").alias("first"))
    orders = orders.join(first, ["customer_id", "order_date"]).join(t.customers.select("customer_id"), "customer_id", "left_semi")
    done = F.coalesce(F.col("status") == "completed", F.lit(False))
    again = F.col("order_id") > F.col("first")
    total = lambda rows, column: F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0))
    parts = {
        "report_revenue": (done, "lines", "revenue", 1),
        "other_statuses": (~done, "lines", "revenue", 1),
        "double_submits": (again, "lines", "revenue", -1),
        "invalid_prices": (~again, "invalid_lines", "invalid_revenue", -1),
        "unknown_products": (~again, "unknown_lines", "unknown_revenue", -1),
        "kpi_revenue": (~again, "stays_lines", "rounded", 1),
    }
    sums = orders.join(per_order, "order_id").agg(
        *[
            F.struct((total(rows, n) * sign).cast("long").alias("lines"), (total(rows, v) * sign).cast(E.MONEY).alias("amount")).alias(step)
            for step, (rows, n, v, sign) in parts.items()
        ]
    )
    before = sum((F.col(f"{step}.amount") for step in BRIDGE[1:5]), F.col(f"{BRIDGE[0]}.amount"))
    rounding = F.struct(F.lit(0).cast("long").alias("lines"), (F.col("kpi_revenue.amount") - before).cast(E.MONEY).alias("amount"))
    return sums.withColumn("line_rounding", rounding).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("step_no"), F.lit(step).alias("step"), F.col(f"{step}.lines").alias("lines"), F.col(f"{step}.amount").alias("amount"))
                    for i, step in enumerate(BRIDGE, start=1)
                ]
            )
        )
    )


def _reconciliation_sql(year: int) -> str:
    return f"""
WITH o AS (SELECT *, order_id > min(order_id) OVER (PARTITION BY customer_id, order_date) AS again FROM store_orders),
l AS (SELECT CASE WHEN again THEN 3 WHEN unit_price IS NULL OR unit_price <= 0 THEN 4
                  WHEN product_id NOT IN (SELECT product_id FROM products) THEN 5 ELSE 7 END AS leaves,
             CASE WHEN status = 'completed' THEN 1 ELSE 2 END AS comes,
             CAST(coalesce({LINE_REVENUE}, 0) AS DECIMAL(38,6)) AS v, CAST({LINE_REVENUE_2DP} AS DECIMAL(38,6)) AS r
      FROM o JOIN order_items i USING (order_id)
      WHERE year(order_date) = {year} AND customer_id IN (SELECT customer_id FROM customers)),
s AS (SELECT * FROM (VALUES (1, 'report_revenue'), (2, 'other_statuses'), (3, 'double_submits'), (4, 'invalid_prices'),
                            (5, 'unknown_products'), (6, 'line_rounding'), (7, 'kpi_revenue')) AS s(step_no, step)),
g AS (SELECT comes AS step_no, count(*) AS n, sum(v) AS a FROM l GROUP BY 1
      UNION ALL SELECT leaves, -count(*), -sum(v) FROM l WHERE leaves < 7 GROUP BY 1
      UNION ALL SELECT 7, count(*), coalesce(sum(r), 0) FROM l WHERE leaves = 7
      UNION ALL SELECT 6, 0, coalesce(sum(r) - sum(v), 0) FROM l WHERE leaves = 7)
SELECT CAST(s.step_no AS INTEGER) AS step_no, step, CAST(coalesce(n, 0) AS BIGINT) AS lines, CAST(coalesce(a, 0) AS DECIMAL(38,6)) AS amount
FROM s LEFT JOIN g USING (step_no)
"""


REVENUE_RECONCILIATION_SQL = _reconciliation_sql(DEFAULT_YEAR)


# ------------------------------------------------------------ change drivers


def _share(amount: str, part: str, whole: str) -> str:
    """amount x part / whole as a whole number and a rest to be divided by ``whole``; no step needs over 38 digits."""
    rest = f"({amount} % {whole}) * {part}"
    return f"struct(({amount} div {whole}) * {part} + ({rest}) div {whole} AS units, ({rest}) % {whole} AS rest)"


def _rounded(units: str, rest: str, whole: str) -> F.Column:
    """units + rest / whole millionths, rounded to 2 places from the exact value."""
    left = f"pmod({rest} * sign({whole})::int, abs({whole}))"
    below = f"({rest} * sign({whole})::int - {left}) div abs({whole})"
    # Whatever lies between two millionths rounds as their middle does.
    halves = F.expr(f"2 * ({units} + {below}) + if({left} > 0, 1, 0)").cast("decimal(30,0)")
    return F.round(halves * F.lit(Decimal("0.0000005")), 2).cast("decimal(38,2)")


def revenue_change_drivers(t: RetailTables, fiscal_year: int = DEFAULT_YEAR) -> DataFrame:
    """Why each product's revenue differs from the fiscal year before: volume, price, discount and range effects.

    Cleaned sales of completed orders. Volume: more or fewer units at last year's
    revenue per unit. Price: the change of the average price before discounts.
    Discount: what is left. A product sold in one of the years only is all range
    effect. Exact, the effects add up to the change. Lines are summed up per
    product before they meet the products.
    """
    date = F.col("order_date")
    orders = t.orders.where(E.in_fiscal_years(date, fiscal_year - 1, fiscal_year)).select("order_id", "customer_id", "order_date", "status")
    orders = completed_orders(dedup_orders(orders)).join(t.customers.select("customer_id"), "customer_id", "left_semi")
    current = (E.fiscal_year(date) == fiscal_year).alias("current")
    lines = valid_price_lines(t.order_items).select("order_id", "product_id", "quantity", E.undiscounted_sales().alias("gross"), E.net_revenue().alias("revenue"))
    # Whole numbers: units, and amounts in millionths and hundredths.
    whole = lambda column, times: (F.sum(column).cast("decimal(31,6)") * F.lit(Decimal(times))).cast("decimal(38,0)")
    sums = lambda year, n: [
        F.coalesce(total, F.lit(0)).cast("decimal(38,0)").alias(f"{name}{n}")
        for name, total in {
            "u": F.sum(F.when(year, F.col("quantity"))),
            "g": whole(F.when(year, F.col("gross")), 100),
            "r": whole(F.when(year, F.col("revenue")), 1_000_000),
        }.items()
    ]
    sold = lines.where("revenue IS NOT NULL").join(orders.select("order_id", current), "order_id")
    per_product = sold.groupBy("product_id").agg(*sums(~F.col("current"), 0), *sums(F.col("current"), 1))
    parts = per_product.select(
        "*",
        F.expr("u0 <> 0 AND u1 <> 0 AND g0 <> 0 AND g1 <> 0").alias("both"),
        F.expr(f"if(u0 <> 0 AND g0 <> 0, {_share('r0', 'u1', 'u0')}, NULL)").alias("p"),
        F.expr(f"if(u0 <> 0 AND g0 <> 0, {_share('r0', 'g1', 'g0')}, NULL)").alias("q"),
    ).join(t.products.select("product_id", "category"), "product_id")
    none = F.lit(0).cast("decimal(38,2)")
    effect = lambda *value: F.when(F.col("both"), _rounded(*value)).otherwise(none)
    amount = lambda column: (F.col(column).cast("decimal(31,0)") * F.lit(Decimal("0.000001"))).cast(E.MONEY)
    return parts.select(
        "product_id",
        "category",
        amount("r0").alias("revenue_prior"),
        amount("r1").alias("revenue_current"),
        effect("p.units - r0", "p.rest", "u0").alias("volume_effect"),
        effect("q.units - p.units", "(q.rest * u0 - p.rest * g0)", "(g0 * u0)").alias("price_effect"),
        effect("r1 - q.units", "(-q.rest)", "g0").alias("discount_effect"),
        F.when(F.col("both"), none).otherwise(F.round(amount("r1") - amount("r0"), 2).cast("decimal(38,2)")).alias("range_effect"),
    )


def _change_drivers_sql(fiscal_year: int) -> str:
    year = lambda value, n: f"CAST(coalesce(sum({value}) FILTER (fiscal_year = {fiscal_year - 1 + n}), 0) AS HUGEINT)"
    sums = ", ".join(
        f"{year('quantity', n)} AS u{n}, {year('CAST(quantity * unit_price * 100 AS HUGEINT)', n)} AS g{n}, "
        f"{year('CAST(net_revenue * 1000000 AS HUGEINT)', n)} AS r{n}"
        for n in (0, 1)
    )
    both = "u0 <> 0 AND u1 <> 0 AND g0 <> 0 AND g1 <> 0"
    effect = lambda num, den, when: (
        f"CAST(CASE WHEN {when} THEN sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den}) * 10000) // (2 * abs({den}) * 10000)) ELSE 0 END"
        " AS DECIMAL(38,2)) / 100"
    )
    cents = lambda *value: f"CAST({effect(*value)} AS DECIMAL(38,2))"
    return f"""
WITH s AS (SELECT product_id, category, {sums} FROM ({SALES_FACT_SQL})
           WHERE status = 'completed' AND net_revenue IS NOT NULL AND fiscal_year BETWEEN {fiscal_year - 1} AND {fiscal_year} GROUP BY ALL)
SELECT product_id, category, CAST(r0 / 1000000 AS DECIMAL(38,6)) AS revenue_prior, CAST(r1 / 1000000 AS DECIMAL(38,6)) AS revenue_current,
       {cents('((u1 - u0) * r0)', 'u0', both)} AS volume_effect,
       {cents('((g1 * u0 - g0 * u1) * r0)', '(u0 * g0)', both)} AS price_effect,
       {cents('(r1 * g0 - g1 * r0)', 'g0', both)} AS discount_effect,
       {cents('(r1 - r0)', '1', f'NOT ({both})')} AS range_effect
FROM s
"""


REVENUE_CHANGE_DRIVERS_SQL = _change_drivers_sql(DEFAULT_YEAR)
