"""Row filters. Each is a plain ``where`` that Catalyst pushes toward the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.expressions import in_calendar_years

COMPLETED = "completed"


def completed_orders(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Orders whose status is exactly ``status``; case and spaces matter, null is out."""
    return orders.where(F.col("status") == F.lit(status))


def in_years(df: DataFrame, date: str, first_year: int, last_year: int | None = None) -> DataFrame:
    """Rows whose ``date`` lies in calendar years first_year..last_year."""
    return df.where(in_calendar_years(date, first_year, last_year or first_year))


def churned_customers(customers: DataFrame) -> DataFrame:
    """Customers with a churn date, whatever their active flag says."""
    return customers.where(F.col("churn_dt").isNotNull())


def active_customers(customers: DataFrame) -> DataFrame:
    """Customers flagged active; a null flag is not active."""
    return customers.where(F.col("is_active") == F.lit(True))
