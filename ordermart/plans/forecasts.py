"""Forecasts of revenue per product category and of spending per customer.

Both use only what was known on a cutoff day: orders that were dated and loaded
(in UTC) by then. How the future follows from the past is learnt from the last
year before that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.operators.filters import completed_orders
from ordermart.plans.customers import orders_with_revenue
from ordermart.sources.storage import cut_lineage
from ordermart.sources.tables import RetailTables

DEFAULT_CUTOFF = dt.date(2024, 3, 31)
YEAR = dt.timedelta(days=365)


def known_on(day: dt.date) -> Column:
    """Whether an order was dated and loaded (in UTC) on or before ``day``."""
    on = F.lit(day).cast("date")
    return (F.col("order_date") <= on) & (F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)) <= F.unix_date(on))


# ------------------------------------------------------------ revenue per category


def sales_forecast(t: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Revenue of each product category in the twelve months after ``cutoff``, a month's last day: category, month, revenue_forecast.

    A category's last year is carried on with the growth of all categories from
    the year before, and spread over the months as the revenue of all categories
    was in the years so far. One category's months vary too much by chance to
    show a season or a trend of their own. The last year is first raised by the
    share of revenue that arrives late, as seen in the year before. Lines are
    summed up per order and category, then per month, so the forecast itself
    works on a row per category and month.
    """
    category = F.regexp_replace(F.lower("category"), r"^\s+|\s+$", "").alias("category")
    lines = t.order_items.select("order_id", "product_id", E.net_revenue().alias("revenue")).join(t.products.select("product_id", category), "product_id")
    parts = lines.groupBy("order_id", "category").agg(F.sum("revenue").alias("revenue"))
    last = cutoff.year * 12 + cutoff.month - 1
    at = F.year("order_date") * 12 + F.month("order_date") - 1
    orders = completed_orders(t.orders).where(known_on(cutoff)).select(
        "order_id", at.alias("at"), known_on(dt.date(cutoff.year - 1, cutoff.month, 28 if cutoff.month == 2 else cutoff.day)).alias("early")
    )
    months = cut_lineage(
        parts.join(orders, "order_id").groupBy("category", "at").agg(
            E.money(F.sum("revenue")).alias("revenue"), E.money(F.sum(F.when(F.col("early"), F.col("revenue")))).alias("early")
        )
    ).withColumn("ago", F.floor((F.lit(last) - F.col("at")) / 12))

    years = months.groupBy("ago").agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("early").cast("double").alias("early"), F.count_distinct("at").alias("months"))
    per_year = {row.ago: row for row in years.where("ago < 2").collect()}
    growth = late = 1.0
    if len(per_year) == 2 and min(per_year[0].revenue, per_year[1].early) > 0:
        before = per_year[1]
        late = before.revenue / before.early
        # A first year that began midway says nothing about growth.
        growth = per_year[0].revenue * late / before.revenue if before.months == 12 else 1.0
    of_year = months.groupBy("ago", (F.col("at") % 12).alias("of_year")).agg(F.sum("revenue").cast("double").alias("sold"))
    seasons = (
        of_year.join(years.where("revenue > 0"), "ago")
        .groupBy("of_year")
        .agg(F.avg((F.col("sold") * F.col("months") / F.col("revenue")).cast("decimal(20,12)")).cast("double").alias("season"))
    )
    level = F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("revenue"))), F.lit(0)).cast("double") / 12
    ahead = months.groupBy("category").agg(level.alias("level")).withColumn("at", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12))))
    first_day = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    forecast = F.col("level") * F.coalesce("season", F.lit(1.0)) * F.lit(growth * late)
    return ahead.withColumn("of_year", F.col("at") % 12).join(seasons, "of_year", "left").select(
        "category", E.month_label(first_day).alias("month"), F.greatest(forecast, F.lit(0.0)).alias("revenue_forecast")
    )


# ------------------------------------------------------------ spending per customer

# So many average orders are added to a customer's own before their order value is taken.
USUAL_ORDERS = 50


def customer_spend_forecast(t: RetailTables, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """What each customer with a completed order will spend in the 365 days after ``cutoff``: customer_id, spend_forecast.

    A customer's pace is the number of their orders, each counting half as much
    for every year since. Those at a similar pace a year before the cutoff show
    how many orders follow from it. An order's value is the average of the
    customer's own orders and of ``USUAL_ORDERS`` average ones, as a single
    large order seldom repeats. All of it comes from one row per customer.
    """
    a_year_ago = cutoff - YEAR
    halved = lambda day: F.pow(F.lit(0.5), F.datediff(F.lit(day).cast("date"), "order_date") / 365).cast("decimal(20,12)")
    orders = completed_orders(t.orders).where(known_on(cutoff)).select("order_id", "customer_id", "order_date", "loaded_at")
    customers = cut_lineage(
        orders_with_revenue(t, orders).groupBy("customer_id").agg(
            F.sum(halved(cutoff)).cast("double").alias("pace"),
            F.sum(F.when(known_on(a_year_ago), halved(a_year_ago))).cast("double").alias("pace_then"),
            F.count_if(F.col("order_date") > F.lit(a_year_ago).cast("date")).alias("orders_since"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_revenue").alias("spent"),
        )
    )
    band = lambda pace: F.floor(F.log2(pace)).alias("band")
    # One row for each doubling of the pace.
    followed = customers.where("pace_then > 0").groupBy(band("pace_then")).agg(
        F.sum("orders_since").alias("orders_since"), F.sum(F.col("pace_then").cast("decimal(30,12)")).cast("double").alias("pace_then")
    )
    bands = {row.band: (row.orders_since, row.pace_then) for row in followed.orderBy("band").collect()}
    overall = sum(n for n, _ in bands.values()) / sum(pace for _, pace in bands.values()) if bands else 1.0
    rate = F.lit(overall)
    for number, (orders_since, pace) in bands.items():
        rate = F.when(band("pace") == number, F.lit(orders_since / pace)).otherwise(rate)
    usual = customers.agg((F.sum("spent").cast("double") / F.sum("orders")).alias("value")).first().value or 0.0
    value = (F.col("spent").cast("double") + F.lit(USUAL_ORDERS * usual)) / (F.col("orders") + USUAL_ORDERS)
    return customers.select("customer_id", F.greatest(F.col("pace") * rate * value, F.lit(0.0)).alias("spend_forecast"))
