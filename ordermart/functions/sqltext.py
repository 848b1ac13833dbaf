"""SQL text for restating query results in an independent engine (DuckDB).

The SQL restatement beside each query states what the query returns over the
stored tables. DuckDB turns decimal division into a double and rounds doubles
differently from Spark, so these snippets keep results exact: money stays
decimal, and a rounded ratio is computed on scaled 128-bit integers, half away
from zero.
"""

from __future__ import annotations


def line_revenue(alias: str = "") -> str:
    """Exact line revenue quantity x unit_price x (1 - discount_pct / 100) in SQL."""
    p = f"{alias}." if alias else ""
    return f"(CAST({p}quantity AS DECIMAL(12,0)) * {p}unit_price * (1 - {p}discount_pct * 0.01))"


LINE_REVENUE = line_revenue()
# Discounted gross profit: quantity x (unit_price - cost_price) x (1 - discount_pct / 100).
LINE_GROSS_PROFIT = (
    "(CAST(quantity AS DECIMAL(12,0)) * (unit_price - cost_price) * (1 - discount_pct * 0.01))"
)
# Per-line revenue in double precision, rounded to 2 places with ties to even.
LINE_REVENUE_2DP = (
    "(round_even(CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE)"
    " * (1.0 - CAST(discount_pct AS DOUBLE) / 100.0) * 100.0, 0) / 100.0)"
)


def _scaled(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"


def round_ratio(num: str, den: str, places: int = 2, times: int = 100) -> str:
    """round(num x times / den, places) half away from zero; null when den is 0."""
    a, b = _scaled(num), _scaled(den)
    scale = 10**places
    n = (
        f"(sign({a}) * sign({b}) * ((2 * abs({a}) * {times * scale} + abs({b}))"
        f" // (2 * abs({b}))))"
    )
    return (
        f"(CASE WHEN {b} = 0 OR {b} IS NULL THEN NULL"
        f" ELSE CAST(CAST({n} AS DOUBLE) / {scale} AS DECIMAL(38,{places})) END)"
    )


def round_dec(expr: str, places: int = 2) -> str:
    """Round a decimal half away from zero, typed DECIMAL(38, places)."""
    return f"CAST(round({expr}, {places}) AS DECIMAL(38,{places}))"


def round_ratio_double(num: str, den: str, places: int, times: int = 100) -> str:
    """The exact rounded ratio as a double."""
    return f"CAST({round_ratio(num, den, places, times)} AS DOUBLE)"
