"""Column expressions shared by the reports, KPIs and dashboard datasets.

Money is exact ``decimal`` arithmetic unless a function says otherwise. All
expressions are built-in Spark functions, so they run inside whole-stage
generated code with no Python on the executors.

Two revenue definitions coexist on purpose:

* ``net_revenue``: the SQL reports' exact decimal line revenue, summed first
  and rounded once at the end.
* ``net_revenue_2dp``: the analysis KPIs' line revenue, computed in binary
  floating point and rounded per line to 2 places with ties to even.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: str | Column) -> Column:
    """An exact amount; null counts as 0."""
    return F.coalesce(_c(col), F.lit(0)).cast(MONEY)


def discount_factor(discount: str | Column = "discount_pct") -> Column:
    """1 - discount / 100 as an exact decimal; null when the discount is null."""
    return F.lit(Decimal("1")) - _c(discount) * F.lit(Decimal("0.01"))


def net_revenue(
    quantity: str | Column = "quantity",
    price: str | Column = "unit_price",
    discount: str | Column = "discount_pct",
) -> Column:
    """Quantity x price x (1 - discount / 100), exact, null when a factor is null."""
    q = _c(quantity).cast("decimal(12,0)")
    return (q * _c(price) * discount_factor(discount)).cast(MONEY)


def net_revenue_2dp(
    quantity: str | Column = "quantity",
    price: str | Column = "unit_price",
    discount: str | Column = "discount_pct",
) -> Column:
    """The same product in double precision, rounded per line to 2 places.

    Evaluated left to right as quantity x price x (1 - discount / 100), then
    scaled by 100, rounded to the nearest integer with ties to even (``rint``)
    and scaled back.
    """
    value = (
        _c(quantity).cast("double")
        * _c(price).cast("double")
        * (F.lit(1.0) - _c(discount).cast("double") / F.lit(100.0))
    )
    return F.rint(value * F.lit(100.0)) / F.lit(100.0)


def gross_profit(
    quantity: str | Column = "quantity",
    price: str | Column = "unit_price",
    cost: str | Column = "cost_price",
    discount: str | Column = "discount_pct",
) -> Column:
    """Quantity x (price - cost) x (1 - discount / 100), exact.

    The discount applies to the cost as well as the price.
    """
    q = _c(quantity).cast("decimal(12,0)")
    return (q * (_c(price) - _c(cost)) * discount_factor(discount)).cast(MONEY)


def undiscounted_profit(
    quantity: str | Column = "quantity",
    price: str | Column = "unit_price",
    cost: str | Column = "cost_price",
) -> Column:
    """Quantity x (price - cost), the numerator of the undiscounted margin."""
    return (_c(quantity).cast("decimal(12,0)") * (_c(price) - _c(cost))).cast(MONEY)


def undiscounted_sales(
    quantity: str | Column = "quantity", price: str | Column = "unit_price"
) -> Column:
    """Quantity x price, the denominator of the undiscounted margin."""
    return (_c(quantity).cast("decimal(12,0)") * _c(price)).cast(MONEY)


# ---------------------------------------------------------------- ratios


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Null-safe exact division: null when the denominator is 0 or null.

    Both sides are cast to decimal(26,6), which leaves Spark room to keep
    12 fractional digits in the quotient, so a later rounding to 0-2 places
    sees the exact digits.
    """
    return F.try_divide(
        _c(numerator).cast("decimal(26,6)"), _c(denominator).cast("decimal(26,6)")
    )


def round_half_up(col: str | Column, places: int) -> Column:
    """Round an exact decimal half away from zero, typed decimal(38, places)."""
    return F.round(_c(col), places).cast(f"decimal(38,{places})")


def percent(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """round(part x 100 / whole, places), null when whole is 0."""
    return round_half_up(ratio(_c(part).cast(MONEY) * F.lit(100), whole), places)


def growth_pct(current: str | Column, prior: str | Column, places: int = 2) -> Column:
    """round((current - prior) x 100 / prior, places), null when prior is 0."""
    diff = (_c(current).cast(MONEY) - _c(prior).cast(MONEY)) * F.lit(100)
    return round_half_up(ratio(diff, prior), places)


def to_double(col: str | Column) -> Column:
    return _c(col).cast("double")


def round_double(col: str | Column, places: int) -> Column:
    """Round a double half away from zero (of its shortest decimal form)."""
    return F.round(_c(col).cast("double"), places)


# ---------------------------------------------------------------- calendars


def in_calendar_years(date: str | Column, first_year: int, last_year: int) -> Column:
    """first_year <= year(date) <= last_year, written as a date range.

    A range on the raw column is pushed into the Parquet scan as a filter,
    while ``year(date) = y`` is not.
    """
    d = _c(date)
    return (d >= F.lit(dt.date(first_year, 1, 1))) & (
        d < F.lit(dt.date(last_year + 1, 1, 1))
    )


def fiscal_year_bounds(fiscal_year: int, start_month: int = 4) -> tuple[dt.date, dt.date]:
    """First day and the day after the last day of a fiscal year.

    A fiscal year is named by the calendar year in which it ends.
    """
    if start_month == 1:
        return dt.date(fiscal_year, 1, 1), dt.date(fiscal_year + 1, 1, 1)
    return dt.date(fiscal_year - 1, start_month, 1), dt.date(fiscal_year, start_month, 1)


def in_fiscal_years(
    date: str | Column, first_fy: int, last_fy: int, start_month: int = 4
) -> Column:
    lo, _ = fiscal_year_bounds(first_fy, start_month)
    _, hi = fiscal_year_bounds(last_fy, start_month)
    d = _c(date)
    return (d >= F.lit(lo)) & (d < F.lit(hi))


def month_label(date: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_c(date), "yyyy-MM")


def fiscal_month(date: str | Column, start_month: int = 4) -> Column:
    """Month of the fiscal year, 1 for the start month."""
    return ((F.month(_c(date)) - F.lit(start_month) + F.lit(12)) % F.lit(12)) + F.lit(1)


def fiscal_year(date: str | Column, start_month: int = 4) -> Column:
    """Fiscal year named by the calendar year in which it ends."""
    d = _c(date)
    if start_month == 1:
        return F.year(d)
    return F.year(d) + F.when(F.month(d) >= F.lit(start_month), 1).otherwise(0)


def fiscal_quarter(date: str | Column, start_month: int = 4) -> Column:
    """Quarter of the fiscal year; the first three months are quarter 1."""
    return ((fiscal_month(date, start_month) - F.lit(1)) / F.lit(3)).cast("int") + F.lit(1)


def calendar_month_of_fiscal(fiscal_month_col: str | Column, start_month: int = 4) -> Column:
    """Calendar month number of a fiscal month number."""
    return ((_c(fiscal_month_col) - F.lit(1) + F.lit(start_month - 1)) % F.lit(12)) + F.lit(1)


# ---------------------------------------------------------------- tiers, bands

# Order-count tiers of repeat buyers: 1, 2-4, 5-9, 10 or more orders.
TIER_ONE_TIME = "One-Time"
TIER_OCCASIONAL = "Occasional (2-4)"
TIER_REGULAR = "Regular (5-9)"
TIER_LOYAL = "Loyal (10+)"


def frequency_tier(order_count: str | Column) -> Column:
    n = _c(order_count)
    return (
        F.when(n == 1, TIER_ONE_TIME)
        .when(n.between(2, 4), TIER_OCCASIONAL)
        .when(n.between(5, 9), TIER_REGULAR)
        .otherwise(TIER_LOYAL)
    )


# Churn colour bands of the segment table: below 12 green, below 18 yellow.
CHURN_GREEN_BELOW = 12
CHURN_YELLOW_BELOW = 18


def churn_band(rate: str | Column) -> Column:
    r = _c(rate)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r < CHURN_GREEN_BELOW, "green")
        .when(r < CHURN_YELLOW_BELOW, "yellow")
        .otherwise("red")
    )


def active_flag(churn_dt: str | Column = "churn_dt") -> Column:
    """A customer is active when it has no churn date."""
    return _c(churn_dt).isNull()


# ---------------------------------------------------------------- column bundles


def line_profit(lines):
    """Adds gross_profit (discounted, on cost too), undiscounted_profit and undiscounted_sales.

    ``lines`` needs quantity, unit_price (the line's sale price), cost_price
    and discount_pct.
    """
    return lines.withColumns(
        {
            "gross_profit": gross_profit(),
            "undiscounted_profit": undiscounted_profit(),
            "undiscounted_sales": undiscounted_sales(),
        }
    )


def calendar_parts(df, date: str = "order_date"):
    """Adds year, month, quarter and the 'yyyy-MM' month label of ``date``."""
    d = F.col(date)
    return df.withColumns(
        {"year": F.year(d), "month": F.month(d), "quarter": F.quarter(d), "month_label": month_label(d)}
    )


def fiscal_parts(df, date: str = "order_date", start_month: int = 4):
    """Adds fiscal_year (named by its end), fiscal_quarter and fiscal_month of ``date``."""
    return df.withColumns(
        {
            "fiscal_year": fiscal_year(date, start_month),
            "fiscal_quarter": fiscal_quarter(date, start_month),
            "fiscal_month": fiscal_month(date, start_month),
        }
    )
