"""Display text for dashboard values: rupees, lakhs, separators, signed change.

Numbers are rounded half away from zero as decimals before formatting, since
``format_number`` itself rounds half to even; a decimal of fixed scale cast
to text keeps exactly its digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.expressions import ratio, round_half_up

RUPEE = "₹"


def lakhs_text(amount: Column, places: int = 2) -> Column:
    """'₹' + amount / 100,000 with ``places`` decimals + 'L', e.g. ₹48.20L."""
    lakhs = round_half_up(ratio(amount, F.lit(100000)), places)
    return F.concat(F.lit(RUPEE), lakhs.cast("string"), F.lit("L"))


def thousands_text(value: Column) -> Column:
    """A whole number with commas every three digits, e.g. 3,847."""
    return F.format_number(round_half_up(value, 0), 0)


def rupees_text(value: Column) -> Column:
    """'₹' + whole rupees with commas, e.g. ₹1,253."""
    return F.concat(F.lit(RUPEE), thousands_text(value))


def percent_text(value: Column, places: int = 1) -> Column:
    """A percent with ``places`` decimals, e.g. 14.2%."""
    return F.concat(round_half_up(value, places).cast("string"), F.lit("%"))


def signed_change_text(change: Column, unit: Column | str = "%", places: int = 1) -> Column:
    """'+' or '-' and the absolute change with ``places`` decimals, then the unit.

    A change that rounds to zero reads '+'; a null change gives null.
    """
    rounded = round_half_up(change, places)
    sign = F.when(rounded < F.lit(Decimal(0)), F.lit("-")).otherwise(F.lit("+"))
    unit_col = F.lit(unit) if isinstance(unit, str) else unit
    text = F.concat(sign, F.abs(rounded).cast("string"), unit_col)
    return F.when(change.isNull(), F.lit(None).cast("string")).otherwise(text)


def card_value_text(metric: Column, current: Column) -> Column:
    """The card's main figure by metric name."""
    return (
        F.when(metric == "revenue", lakhs_text(current))
        .when(metric.isin("orders", "active_customers"), thousands_text(current))
        .when(metric == "aov", rupees_text(current))
        .when(metric == "churn_rate", percent_text(current, 1))
    )


def card_change_text(metric: Column, change: Column) -> Column:
    """The card's change line: percent, or points for the churn rate."""
    unit = F.when(metric == "churn_rate", F.lit(" pts")).otherwise(F.lit("%"))
    return signed_change_text(change, unit)
