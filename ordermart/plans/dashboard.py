"""Dashboard panel datasets for a fiscal year (April-March) and a slice.

Sales rows are the cleaned sales fact's lines whose status is exactly
``completed``, with the exact decimal revenue. A slice filters region and
segment by their stored values and the fiscal quarter by number; ``'all'``
means no filter and a value that matches nothing yields panels over no rows,
never the unsliced numbers. Every slicer applies to every panel.

Fiscal-year filters become date ranges on the orders before the joins, so
they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.operators.filters import completed_orders
from ordermart.operators.joins import order_fact, order_fact_from_lines, sales_fact
from ordermart.sources.tables import RetailTables

ALL = "all"
DEFAULT_FY = 2024
START_MONTH = 4


@dataclass(frozen=True)
class Slice:
    """A dashboard slice; each member is a stored value or ``'all'``."""

    region: str = ALL
    segment: str = ALL
    fiscal_quarter: str | int = ALL

    def quarter(self) -> int | None:
        """The chosen fiscal quarter, None for all, 0 for an unknown value."""
        if str(self.fiscal_quarter) == ALL:
            return None
        text = str(self.fiscal_quarter).strip()
        return int(text) if text in ("1", "2", "3", "4") else 0


DEFAULT_SLICE = Slice()


def _member(col: str, value: str) -> Column | None:
    if value == ALL:
        return None
    return F.col(col) == F.lit(value)


def apply_slice(df: DataFrame, s: Slice, quarter_col: str | None = "fiscal_quarter") -> DataFrame:
    """Filter rows by the slice's region, segment and (when given) fiscal quarter."""
    for cond in (_member("region", s.region), _member("segment", s.segment)):
        if cond is not None:
            df = df.where(cond)
    q = s.quarter()
    if quarter_col is not None and q is not None:
        df = df.where(F.col(quarter_col) == F.lit(q))
    return df


def slice_customers(t: RetailTables, s: Slice) -> DataFrame:
    """Customers in the slice's region and segment; none for an unknown quarter."""
    customers = apply_slice(t.customers, s, quarter_col=None)
    if s.quarter() == 0:
        customers = customers.where(F.lit(False))
    return customers


def _add_months(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def period_bounds(fy: int, s: Slice) -> tuple[dt.date, dt.date]:
    """[first day, day after last day) of the fiscal year or its chosen quarter."""
    lo, hi = E.fiscal_year_bounds(fy, START_MONTH)
    q = s.quarter()
    if q:
        lo = _add_months(lo, 3 * (q - 1))
        hi = _add_months(lo, 3)
    return lo, hi


def sales_rows(
    t: RetailTables, first_fy: int, last_fy: int | None = None, sales: DataFrame | None = None
) -> DataFrame:
    """Completed sales-fact lines of fiscal years first_fy..last_fy.

    ``sales`` is an already built (for instance written) sales fact or set of
    sales rows; without it the fact is built from the tables with the date
    range applied to the orders before the joins.
    """
    years = E.in_fiscal_years("order_date", first_fy, last_fy or first_fy, START_MONTH)
    if sales is not None:
        return completed_orders(sales.where(years))
    return completed_orders(sales_fact(t, orders_filter=years))


def order_sales(
    t: RetailTables,
    first_fy: int,
    last_fy: int | None = None,
    sales: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Completed sales of fiscal years first_fy..last_fy, one row per order.

    ``orders`` is an already built order-level fact and ``sales`` an already
    built line-level one; from the tables, lines are reduced per order
    before the customer join.
    """
    years = E.in_fiscal_years("order_date", first_fy, last_fy or first_fy, START_MONTH)
    if orders is not None:
        return completed_orders(orders.where(years))
    if sales is not None:
        return order_fact_from_lines(completed_orders(sales.where(years)))
    return completed_orders(order_fact(t, orders_filter=years))


def _metric(name: str, current: Column, prior: Column) -> Column:
    """One KPI-card row as a struct of metric, current and prior (exact decimals)."""
    return F.struct(
        F.lit(name).alias("metric"),
        current.cast("decimal(38,12)").alias("current"),
        prior.cast("decimal(38,12)").alias("prior"),
    )


def _in_range(col: str, lo: dt.date, hi: dt.date) -> Column:
    return (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))


# ------------------------------------------------------------ KPI cards


def kpi_cards(
    t: RetailTables,
    fy: int = DEFAULT_FY,
    s: Slice = DEFAULT_SLICE,
    sales: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Revenue, orders, AOV, churn rate and active customers against the prior year.

    ``change`` is percent for all but the churn rate, which changes in
    points; it is null when the prior value is 0. ``direction`` follows the
    sign of the rounded change.
    """
    per_order = apply_slice(order_sales(t, fy - 1, fy, sales, orders), s)
    cur = F.col("fiscal_year") == fy
    pri = F.col("fiscal_year") == fy - 1
    money = per_order.agg(
        F.coalesce(F.sum(F.when(cur, F.col("net_revenue"))), F.lit(0)).cast(E.MONEY).alias("rev_c"),
        F.coalesce(F.sum(F.when(pri, F.col("net_revenue"))), F.lit(0)).cast(E.MONEY).alias("rev_p"),
        F.count_if(cur).alias("ord_c"),
        F.count_if(pri).alias("ord_p"),
    )
    sales_metrics = money.select(
        F.explode(
            F.array(
                _metric("revenue", F.col("rev_c"), F.col("rev_p")),
                _metric("orders", F.col("ord_c"), F.col("ord_p")),
                _metric("aov", E.ratio("rev_c", "ord_c"), E.ratio("rev_p", "ord_p")),
            )
        ).alias("m")
    ).select("m.*")

    lo_c, hi_c = period_bounds(fy, s)
    lo_p, hi_p = period_bounds(fy - 1, s)
    _, fy_end_c = E.fiscal_year_bounds(fy, START_MONTH)
    _, fy_end_p = E.fiscal_year_bounds(fy - 1, START_MONTH)
    reg, churn = F.col("registration_dt"), F.col("churn_dt")
    people = slice_customers(t, s).agg(
        F.count_if(_in_range("churn_dt", lo_c, hi_c)).alias("ch_c"),
        F.count_if(_in_range("churn_dt", lo_p, hi_p)).alias("ch_p"),
        F.count_if(reg < F.lit(fy_end_c)).alias("base_c"),
        F.count_if(reg < F.lit(fy_end_p)).alias("base_p"),
        F.count_if((reg < F.lit(hi_c)) & (churn.isNull() | (churn >= F.lit(hi_c)))).alias("act_c"),
        F.count_if((reg < F.lit(hi_p)) & (churn.isNull() | (churn >= F.lit(hi_p)))).alias("act_p"),
    )
    people_metrics = people.select(
        F.explode(
            F.array(
                _metric(
                    "churn_rate",
                    E.ratio(F.col("ch_c") * 100, "base_c"),
                    E.ratio(F.col("ch_p") * 100, "base_p"),
                ),
                _metric("active_customers", F.col("act_c"), F.col("act_p")),
            )
        ).alias("m")
    ).select("m.*")

    rows = sales_metrics.unionByName(people_metrics)
    change = (
        F.when(F.col("prior").isNull() | (F.col("prior") == 0), F.lit(None))
        .when(F.col("metric") == "churn_rate", E.round_half_up(F.col("current") - F.col("prior"), 2))
        .otherwise(E.growth_pct("current", "prior"))
    ).cast("decimal(38,2)")
    return rows.select(
        "metric",
        E.round_half_up("current", 2).alias("current"),
        E.round_half_up("prior", 2).alias("prior"),
        change.alias("change"),
    ).withColumn(
        "direction",
        F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").when(F.col("change") == 0, "flat"),
    )


# ------------------------------------------------------------ trend


def fiscal_trend(
    t: RetailTables,
    fy: int = DEFAULT_FY,
    s: Slice = DEFAULT_SLICE,
    sales: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Twelve fiscal months (April first) of revenue in thousands, FY against FY-1.

    Months without sales rows, including those outside a chosen quarter,
    read 0. The twelve-row month axis is a fixed dimension, joined to the
    monthly sums.
    """
    sliced = apply_slice(order_sales(t, fy - 1, fy, sales, orders), s)
    fm = E.fiscal_month("order_date", START_MONTH)
    monthly = sliced.groupBy(fm.alias("fiscal_month")).agg(
        F.sum(F.when(F.col("fiscal_year") == fy, F.col("net_revenue"))).alias("_cur"),
        F.sum(F.when(F.col("fiscal_year") == fy - 1, F.col("net_revenue"))).alias("_pri"),
    )
    axis = t.spark.range(1, 13).select(F.col("id").cast("int").alias("fiscal_month"))
    k = F.lit(1000)
    return (
        axis.join(monthly, "fiscal_month", "left")
        .select(
            "fiscal_month",
            E.calendar_month_of_fiscal("fiscal_month", START_MONTH).cast("int").alias("month"),
            E.round_half_up(E.ratio(F.coalesce("_cur", F.lit(0)), k), 2).alias("rev_current_k"),
            E.round_half_up(E.ratio(F.coalesce("_pri", F.lit(0)), k), 2).alias("rev_prior_k"),
        )
        .orderBy("fiscal_month")
    )


# ------------------------------------------------------------ mixes


def _fy_sales(t: RetailTables, fy: int, s: Slice, sales: DataFrame | None = None) -> DataFrame:
    """Line-level completed sales of ``fy`` in the slice (for product detail)."""
    return apply_slice(sales_rows(t, fy, sales=sales), s)


def _fy_orders(
    t: RetailTables, fy: int, s: Slice, sales: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Order-level completed sales of ``fy`` in the slice."""
    return apply_slice(order_sales(t, fy, sales=sales, orders=orders), s)


def segment_mix(
    t: RetailTables,
    fy: int = DEFAULT_FY,
    s: Slice = DEFAULT_SLICE,
    sales: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Each segment's percent of the slice's revenue in ``fy``."""
    g = _fy_orders(t, fy, s, sales, orders).groupBy("segment").agg(F.sum("net_revenue").alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy())
    return g.select("segment", E.percent("_rev", total).alias("share_pct"))


def region_sales(
    t: RetailTables,
    fy: int = DEFAULT_FY,
    s: Slice = DEFAULT_SLICE,
    sales: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Revenue in lakhs per region with positive revenue, with a display label."""
    g = _fy_orders(t, fy, s, sales, orders).groupBy("region").agg(F.sum("net_revenue").alias("_rev"))
    return g.where(F.col("_rev") > 0).select(
        "region",
        F.initcap("region").alias("label"),
        E.round_half_up(E.ratio("_rev", F.lit(100000)), 2).alias("revenue_lakhs"),
    )


def category_sales(
    t: RetailTables,
    fy: int = DEFAULT_FY,
    s: Slice = DEFAULT_SLICE,
    sales: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Revenue in lakhs per stored category, largest first."""
    g = _fy_sales(t, fy, s, sales).groupBy("category").agg(F.sum("net_revenue").alias("_rev"))
    return g.select(
        "category", E.round_half_up(E.ratio("_rev", F.lit(100000)), 2).alias("revenue_lakhs")
    ).orderBy(F.col("revenue_lakhs").desc_nulls_last(), F.col("category").asc_nulls_last())


# ------------------------------------------------------------ churn


def fiscal_churn(t: RetailTables, fy: int = DEFAULT_FY, s: Slice = DEFAULT_SLICE) -> DataFrame:
    """Churn percent per fiscal quarter of ``fy`` within the slice.

    The base is the slice's customers registered by the fiscal year's end;
    quarters outside a chosen quarter read 0 churners.
    """
    _, fy_end = E.fiscal_year_bounds(fy, START_MONTH)
    chosen = s.quarter()
    quarters = []
    for q in range(1, 5):
        lo, hi = period_bounds(fy, Slice(fiscal_quarter=q))
        cond = _in_range("churn_dt", lo, hi)
        if chosen is not None and chosen != q:
            cond = F.lit(False)
        quarters.append(F.count_if(cond).alias(f"q{q}"))
    counts = slice_customers(t, s).agg(
        F.count_if(F.col("registration_dt") < F.lit(fy_end)).alias("base"), *quarters
    )
    rows = counts.select(
        "base",
        F.explode(
            F.array(*[F.struct(F.lit(q).alias("q"), F.col(f"q{q}").alias("n")) for q in range(1, 5)])
        ).alias("qn"),
    )
    return rows.select(
        F.col("qn.q").cast("int").alias("fiscal_quarter"),
        F.col("qn.n").alias("churned"),
        F.col("base"),
        E.percent(F.col("qn.n"), F.col("base")).alias("churn_pct"),
    ).orderBy("fiscal_quarter")


# ------------------------------------------------------------ drill-down


def segment_drilldown(
    t: RetailTables,
    fy: int = DEFAULT_FY,
    s: Slice = DEFAULT_SLICE,
    sales: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Per segment: registered customers, revenue, AOV, orders, churn and share.

    Customers and sales are aggregated apart (one row per segment each) and
    then joined, so no line meets a customer row. The share is taken after
    slicing, so a single-segment slice shows 100.
    """
    _, fy_end = E.fiscal_year_bounds(fy, START_MONTH)
    lo, hi = period_bounds(fy, s)
    people = (
        slice_customers(t, s)
        .where(F.col("registration_dt") < F.lit(fy_end))
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(_in_range("churn_dt", lo, hi)).alias("_churned"),
        )
    )
    by_segment = (
        _fy_orders(t, fy, s, sales, orders)
        .groupBy(F.col("segment").alias("_seg"))
        .agg(F.sum("net_revenue").alias("_rev"), F.count(F.lit(1)).alias("_orders"))
    )
    joined = people.join(by_segment, people["segment"].eqNullSafe(by_segment["_seg"]), "left")
    rev = F.coalesce(F.col("_rev"), F.lit(0)).cast(E.MONEY)
    order_count = F.coalesce(F.col("_orders"), F.lit(0)).cast("long")
    total = F.sum(rev).over(Window.partitionBy())
    churn_pct = E.percent("_churned", "customers")
    return joined.select(
        "segment",
        "customers",
        E.round_half_up(rev, 2).alias("revenue"),
        order_count.alias("orders"),
        E.round_half_up(E.ratio(rev, order_count), 2).alias("aov"),
        churn_pct.alias("churn_pct"),
        E.churn_band(churn_pct).alias("churn_band"),
        E.percent(rev, total).alias("share_pct"),
    )


# ------------------------------------------------------------ cube


def _buyer_quarters(
    t: RetailTables, fy: int, sales: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Completed sales of ``fy``, one row per customer and fiscal quarter."""
    return (
        order_sales(t, fy, sales=sales, orders=orders)
        .groupBy("region", "segment", "fiscal_quarter", "customer_id")
        .agg(F.sum("net_revenue").alias("_rev"), F.count(F.lit(1)).alias("_orders"))
    )


def _cube_labels(g: DataFrame) -> list[Column]:
    return [
        F.when(F.col("_g_region") == 1, F.lit(ALL)).otherwise(F.col("region")).alias("region"),
        F.when(F.col("_g_segment") == 1, F.lit(ALL)).otherwise(F.col("segment")).alias("segment"),
        F.when(F.col("_g_quarter") == 1, F.lit(ALL))
        .otherwise(F.col("fiscal_quarter").cast("string"))
        .alias("fiscal_quarter"),
    ]


def slice_cube(
    t: RetailTables, fy: int = DEFAULT_FY, sales: DataFrame | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Revenue, orders and buyers for every region x segment x quarter subset.

    Orders are first reduced to one row per customer and quarter, so the cube's
    expansion works on these. An order lies in one of them, so ``orders`` adds
    up; buyers are a distinct count inside each combination.
    """
    g = (
        _buyer_quarters(t, fy, sales, orders)
        .cube("region", "segment", "fiscal_quarter")
        .agg(
            F.grouping("region").alias("_g_region"),
            F.grouping("segment").alias("_g_segment"),
            F.grouping("fiscal_quarter").alias("_g_quarter"),
            F.sum("_rev").alias("_rev"),
            F.sum("_orders").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    return g.select(*_cube_labels(g), E.round_half_up("_rev", 2).alias("revenue"), "orders", "buyers")


def approx_slice_cube(
    t: RetailTables,
    fy: int = DEFAULT_FY,
    relative_error: float = 0.01,
    sales: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """``slice_cube`` with HyperLogLog++ estimates of buyers.

    The cube works on one row per customer and quarter with its order count, so
    the orders of a combination are a plain sum, exact and cheaper than any
    sketch. Buyers repeat across quarters, so each combination's estimate comes
    from its own HyperLogLog++ sketch; a 1% relative standard error keeps
    every estimate well inside 5% of the exact count.
    """
    g = (
        _buyer_quarters(t, fy, sales, orders)
        .cube("region", "segment", "fiscal_quarter")
        .agg(
            F.grouping("region").alias("_g_region"),
            F.grouping("segment").alias("_g_segment"),
            F.grouping("fiscal_quarter").alias("_g_quarter"),
            F.sum("_rev").alias("_rev"),
            F.sum("_orders").cast("double").alias("orders_approx"),
            F.approx_count_distinct("customer_id", relative_error).cast("double").alias("buyers_approx"),
        )
    )
    return g.select(
        *_cube_labels(g), E.round_half_up("_rev", 2).alias("revenue"), "orders_approx", "buyers_approx"
    )


# ------------------------------------------------------------ display text


def kpi_display_strings(
    t: RetailTables,
    fy: int = DEFAULT_FY,
    s: Slice = DEFAULT_SLICE,
    sales: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """The KPI cards as the dashboard prints them.

    Revenue in lakhs with a rupee sign, counts with thousands separators, the
    AOV in whole rupees, the churn rate with one decimal, and a signed change
    in percent (points for churn). Values are rounded half away from zero
    before formatting.
    """
    from ordermart.functions.display import card_change_text, card_value_text

    cards = kpi_cards(t, fy, s, sales, orders)
    return cards.select(
        "metric",
        card_value_text(F.col("metric"), F.col("current")).alias("value_text"),
        card_change_text(F.col("metric"), F.col("change")).alias("change_text"),
    )


# ------------------------------------------------------------ SQL restatements
# DuckDB restatements for fiscal year 2024 and no slice, used by the tests.


def _sales_sql(first_fy: int, last_fy: int) -> str:
    from ordermart.plans.kpis import SALES_FACT_SQL

    return f"SELECT * FROM ({SALES_FACT_SQL}) WHERE status = 'completed' AND fiscal_year BETWEEN {first_fy} AND {last_fy}"


def _kpi_cards_sql(fy: int) -> str:
    from ordermart.functions.sqltext import round_dec, round_ratio

    lo_c, hi_c = E.fiscal_year_bounds(fy, START_MONTH)
    lo_p, hi_p = E.fiscal_year_bounds(fy - 1, START_MONTH)

    def change(num: str, den: str) -> str:
        return round_ratio(num, den, 2)

    rows = [
        ("revenue", round_dec("rc"), round_dec("rp"), change("(rc - rp)", "rp")),
        ("orders", round_dec("oc"), round_dec("op"), change("(oc - op)", "op")),
        (
            "aov",
            round_ratio("rc", "oc", 2, 1),
            round_ratio("rp", "op", 2, 1),
            f"CASE WHEN rp = 0 OR op = 0 THEN NULL ELSE {change('(rc * op - rp * oc)', '(rp * oc)')} END",
        ),
        (
            "churn_rate",
            round_ratio("chc", "bc", 2),
            round_ratio("chp", "bp", 2),
            f"CASE WHEN bp = 0 OR chp = 0 OR bc = 0 THEN NULL ELSE {round_ratio('(chc * bp - chp * bc)', '(bc * bp)', 2)} END",
        ),
        ("active_customers", round_dec("ac"), round_dec("ap"), change("(ac - ap)", "ap")),
    ]
    selects = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, {c} AS current, {p} AS prior, {ch} AS change FROM m, c" for m, c, p, ch in rows
    )
    return f"""
WITH s AS ({_sales_sql(fy - 1, fy)}),
m AS (SELECT coalesce(sum(net_revenue) FILTER (WHERE fiscal_year = {fy}), 0) AS rc,
             coalesce(sum(net_revenue) FILTER (WHERE fiscal_year = {fy - 1}), 0) AS rp,
             count(DISTINCT order_id) FILTER (WHERE fiscal_year = {fy}) AS oc,
             count(DISTINCT order_id) FILTER (WHERE fiscal_year = {fy - 1}) AS op FROM s),
c AS (SELECT count(*) FILTER (WHERE churn_dt >= DATE '{lo_c}' AND churn_dt < DATE '{hi_c}') AS chc,
             count(*) FILTER (WHERE churn_dt >= DATE '{lo_p}' AND churn_dt < DATE '{hi_p}') AS chp,
             count(*) FILTER (WHERE registration_dt < DATE '{hi_c}') AS bc,
             count(*) FILTER (WHERE registration_dt < DATE '{hi_p}') AS bp,
             count(*) FILTER (WHERE registration_dt < DATE '{hi_c}' AND (churn_dt IS NULL OR churn_dt >= DATE '{hi_c}')) AS ac,
             count(*) FILTER (WHERE registration_dt < DATE '{hi_p}' AND (churn_dt IS NULL OR churn_dt >= DATE '{hi_p}')) AS ap
      FROM customers),
r AS ({selects})
SELECT metric, current, prior, change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' WHEN change = 0 THEN 'flat' END AS direction
FROM r
"""


KPI_CARDS_SQL = _kpi_cards_sql(DEFAULT_FY)


def _fiscal_trend_sql(fy: int) -> str:
    from ordermart.functions.sqltext import round_ratio

    return f"""
WITH s AS ({_sales_sql(fy - 1, fy)}),
m AS (SELECT (month(order_date) + 8) % 12 + 1 AS fm,
             sum(net_revenue) FILTER (WHERE fiscal_year = {fy}) AS c,
             sum(net_revenue) FILTER (WHERE fiscal_year = {fy - 1}) AS p FROM s GROUP BY 1),
a AS (SELECT unnest(range(1, 13)) AS fm)
SELECT CAST(a.fm AS INTEGER) AS fiscal_month, CAST((a.fm + 2) % 12 + 1 AS INTEGER) AS month,
       {round_ratio('coalesce(c, 0)', '1000', 2, 1)} AS rev_current_k,
       {round_ratio('coalesce(p, 0)', '1000', 2, 1)} AS rev_prior_k
FROM a LEFT JOIN m ON m.fm = a.fm ORDER BY 1
"""


FISCAL_TREND_SQL = _fiscal_trend_sql(DEFAULT_FY)


def _mix_sql(fy: int) -> str:
    from ordermart.functions.sqltext import round_ratio

    return f"""
WITH g AS (SELECT segment, sum(net_revenue) AS r FROM ({_sales_sql(fy, fy)}) GROUP BY segment)
SELECT segment, {round_ratio('r', 'sum(r) OVER ()', 2)} AS share_pct FROM g
"""


SEGMENT_MIX_SQL = _mix_sql(DEFAULT_FY)


def _region_sales_sql(fy: int) -> str:
    from ordermart.functions.sqltext import round_ratio

    label = (
        "CASE WHEN region IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(region), ' '),"
        " lambda x: upper(x[1]) || x[2:]), ' ') END"
    )
    return f"""
WITH g AS (SELECT region, sum(net_revenue) AS r FROM ({_sales_sql(fy, fy)}) GROUP BY region)
SELECT region, {label} AS label, {round_ratio('r', '100000', 2, 1)} AS revenue_lakhs FROM g WHERE r > 0
"""


REGION_SALES_SQL = _region_sales_sql(DEFAULT_FY)


def _fiscal_churn_sql(fy: int) -> str:
    from ordermart.functions.sqltext import round_ratio

    _, end = E.fiscal_year_bounds(fy, START_MONTH)
    quarters = []
    for q in range(1, 5):
        lo, hi = period_bounds(fy, Slice(fiscal_quarter=q))
        quarters.append(
            f"SELECT {q} AS fiscal_quarter, count(*) FILTER (WHERE churn_dt >= DATE '{lo}' AND churn_dt < DATE '{hi}') AS churned,"
            f" count(*) FILTER (WHERE registration_dt < DATE '{end}') AS base FROM customers"
        )
    return f"""
WITH q AS ({' UNION ALL '.join(quarters)})
SELECT CAST(fiscal_quarter AS INTEGER) AS fiscal_quarter, CAST(churned AS BIGINT) AS churned,
       CAST(base AS BIGINT) AS base, {round_ratio('churned', 'base', 2)} AS churn_pct
FROM q ORDER BY 1
"""


FISCAL_CHURN_SQL = _fiscal_churn_sql(DEFAULT_FY)


def _category_sales_sql(fy: int) -> str:
    from ordermart.functions.sqltext import round_ratio

    return f"""
WITH g AS (SELECT category, sum(net_revenue) AS r FROM ({_sales_sql(fy, fy)}) GROUP BY category)
SELECT category, {round_ratio('r', '100000', 2, 1)} AS revenue_lakhs FROM g ORDER BY revenue_lakhs DESC
"""


CATEGORY_SALES_SQL = _category_sales_sql(DEFAULT_FY)


def _drilldown_sql(fy: int) -> str:
    from ordermart.functions.sqltext import round_dec, round_ratio

    lo, hi = E.fiscal_year_bounds(fy, START_MONTH)
    pct = round_ratio("ch", "n", 2)
    return f"""
WITH p AS (SELECT segment, count(*) AS n,
                  count(*) FILTER (WHERE churn_dt >= DATE '{lo}' AND churn_dt < DATE '{hi}') AS ch
           FROM customers WHERE registration_dt < DATE '{hi}' GROUP BY segment),
s AS (SELECT segment, sum(net_revenue) AS r, count(DISTINCT order_id) AS o FROM ({_sales_sql(fy, fy)}) GROUP BY segment),
j AS (SELECT p.segment, p.n, p.ch, coalesce(s.r, 0) AS r, coalesce(s.o, 0) AS o
      FROM p LEFT JOIN s ON p.segment IS NOT DISTINCT FROM s.segment)
SELECT segment, CAST(n AS BIGINT) AS customers, {round_dec('r')} AS revenue, CAST(o AS BIGINT) AS orders,
       {round_ratio('r', 'o', 2, 1)} AS aov, {pct} AS churn_pct,
       CASE WHEN {pct} < 12 THEN 'green' WHEN {pct} < 18 THEN 'yellow' WHEN {pct} IS NOT NULL THEN 'red' END AS churn_band,
       {round_ratio('r', 'sum(r) OVER ()', 2)} AS share_pct
FROM j
"""


SEGMENT_DRILLDOWN_SQL = _drilldown_sql(DEFAULT_FY)


def _slice_cube_sql(fy: int) -> str:
    from ordermart.functions.sqltext import round_dec

    return f"""
SELECT CASE WHEN grouping(region) = 1 THEN 'all' ELSE region END AS region,
       CASE WHEN grouping(segment) = 1 THEN 'all' ELSE segment END AS segment,
       CASE WHEN grouping(fiscal_quarter) = 1 THEN 'all' ELSE CAST(fiscal_quarter AS VARCHAR) END AS fiscal_quarter,
       {round_dec('sum(net_revenue)')} AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
FROM ({_sales_sql(fy, fy)})
GROUP BY CUBE (region, segment, fiscal_quarter)
"""


SLICE_CUBE_SQL = _slice_cube_sql(DEFAULT_FY)


def _display_sql(fy: int) -> str:
    lakhs = "CAST(CAST(round(current / 100000, 2) AS DECIMAL(38,2)) AS VARCHAR)"
    whole = "format('{:,}', CAST(round(current, 0) AS BIGINT))"
    rounded = "CAST(round(change, 1) AS DECIMAL(38,1))"
    return f"""
WITH k AS ({_kpi_cards_sql(fy)})
SELECT metric,
       CASE metric WHEN 'revenue' THEN '₹' || {lakhs} || 'L'
                   WHEN 'aov' THEN '₹' || {whole}
                   WHEN 'churn_rate' THEN CAST(CAST(round(current, 1) AS DECIMAL(38,1)) AS VARCHAR) || '%'
                   ELSE {whole} END AS value_text,
       CASE WHEN change IS NULL THEN NULL
            ELSE (CASE WHEN {rounded} < 0 THEN '-' ELSE '+' END) || CAST(abs({rounded}) AS VARCHAR)
                 || (CASE WHEN metric = 'churn_rate' THEN ' pts' ELSE '%' END) END AS change_text
FROM k
"""


KPI_DISPLAY_STRINGS_SQL = _display_sql(DEFAULT_FY)
