"""Deterministic, hash-driven sampling operators for stand-in retail data.

Each draw is a uniform value u in [0, 1) computed from the text
'seed:salt:key' alone: the first 8 hex digits of its MD5, read as an unsigned
integer and divided by 2^32. A row's draw therefore depends only on the seed,
the salt and its key, never on partitioning, task order or retries, and any
engine with MD5 reproduces it. All operators are column expressions or
equi-joins; none uses a cross join or a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_32 = float(2**32)

# Stand-in value sets and weights of the retail sample data.
REGION_VALUES = ("north", "south", "east", "west")
REGION_WEIGHTS = (0.29, 0.24, 0.20, 0.27)
ORDER_COUNTS = (1, 2, 3, 4, 5, 6, 8, 10)
ORDER_COUNT_WEIGHTS = (0.20, 0.22, 0.18, 0.16, 0.10, 0.07, 0.04, 0.03)
SAMPLE_START = dt.date(2022, 4, 1)


def unit_hash(key: str | Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """u(salt, key) in [0, 1) from MD5 of 'seed:salt:key'."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), k.cast("string"))
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return word.cast("double") / F.lit(TWO_POW_32)


def weighted_choice(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """The first value whose running weight total exceeds u; the last otherwise.

    Running totals are summed as exact decimals, then compared as doubles.
    """
    running = Decimal(0)
    expr = None
    for v, w in zip(values[:-1], weights[:-1]):
        running += Decimal(str(w))
        cond = u < F.lit(float(running))
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def assign_weighted(
    df: DataFrame,
    key: str,
    values: Sequence = REGION_VALUES,
    weights: Sequence[float] = REGION_WEIGHTS,
    salt: str = "region",
    seed: int = DEFAULT_SEED,
    name: str = "value",
) -> DataFrame:
    """Adds ``name``: a value drawn by weight from the row's key."""
    return df.withColumn(name, weighted_choice(unit_hash(key, salt, seed), values, weights))


def assign_uniform_days(
    df: DataFrame,
    key: str,
    low: int = 0,
    high: int = 730,
    start: dt.date = SAMPLE_START,
    salt: str = "order_day",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Adds ``day_offset`` in [low, high) and ``sim_date`` = start + day_offset."""
    offset = (F.lit(low) + F.floor(unit_hash(key, salt, seed) * F.lit(high - low))).cast("int")
    return df.withColumn("day_offset", offset).withColumn(
        "sim_date", F.date_add(F.lit(start), F.col("day_offset"))
    )


def assign_uniform(
    df: DataFrame, key: str, low: float, high: float, salt: str, seed: int = DEFAULT_SEED, name: str = "value"
) -> DataFrame:
    """Adds ``name`` = low + u x (high - low), a double in [low, high)."""
    return df.withColumn(name, F.lit(float(low)) + unit_hash(key, salt, seed) * F.lit(float(high - low)))


def flag_sample(
    df: DataFrame,
    key: str,
    p: float = 0.142,
    start: dt.date = SAMPLE_START,
    first_day: int = 180,
    span_days: int = 520,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flags a fraction p of rows and gives flagged rows a stand-in churn date."""
    flagged = unit_hash(key, "churn", seed) < F.lit(p)
    day = F.lit(first_day) + F.floor(unit_hash(key, "churn_day", seed) * F.lit(span_days)).cast("int")
    return df.withColumn("flagged", flagged).withColumn(
        "churn_dt_sim", F.when(F.col("flagged"), F.date_add(F.lit(start), day))
    )


def fan_out(
    df: DataFrame,
    key: str,
    counts: Sequence[int] = ORDER_COUNTS,
    weights: Sequence[float] = ORDER_COUNT_WEIGHTS,
    salt: str = "n_orders",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Expands each row into n child rows, seq = 1..n, n drawn by weight."""
    n = weighted_choice(unit_hash(key, salt, seed), counts, weights)
    return df.withColumn("_n", n).where(F.col("_n") >= 1).select(
        *df.columns, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("seq")
    ).withColumn("seq", F.col("seq").cast("int"))


def number_pool(pool: DataFrame, key: str) -> DataFrame:
    """Dense positions 0..P-1 of the pool members in key order."""
    from ordermart.operators.ids import assign_ids

    return assign_ids(pool.select(key), [key], name="_pos1").select(
        key, (F.col("_pos1") - 1).alias("_pos")
    )


def sample_per_key(
    df: DataFrame,
    key: str,
    pool: DataFrame,
    pool_key: str,
    k: Column,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """For each row, k distinct pool members, or the whole pool where it has fewer.

    Line j draws a hashed position inside the j-th of k equal parts of the
    pool, and all lines of a row are shifted by one hashed start, modulo the
    pool size. Positions are therefore distinct and even for any k. They
    equi-join the numbered pool, whose size enters as a scalar subquery.
    """
    numbered = number_pool(pool, pool_key)
    size = pool.select(F.count(F.lit(1))).scalar()
    lines = df.withColumn("_k", F.least(k.cast("long"), size)).where("_k >= 1").select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k"))).alias("_line")
    )
    low = F.floor((F.col("_line") - 1) * size / F.col("_k"))
    high = F.floor(F.col("_line") * size / F.col("_k"))
    draw = unit_hash(F.concat_ws(":", F.col(key), F.col("_line")), "pick", seed)
    start = F.floor(unit_hash(key, "pick:start", seed) * size)
    position = F.pmod(start + low + F.floor(draw * (high - low)), size).cast("long")
    return lines.withColumn("_pos", position).join(numbered, "_pos").select(
        *df.columns, F.col("_line").cast("int").alias("line_no"), F.col(pool_key)
    )


def sample_order_lines(orders: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stand-in order lines: 1 to 4 distinct products per order."""
    k = (F.lit(1) + F.floor(unit_hash("order_id", "n_lines", seed) * F.lit(4))).cast("int")
    lines = sample_per_key(orders.select("order_id"), "order_id", products, "product_id", k, seed=seed)
    return lines.select("order_id", "line_no", "product_id")


__all__ = [
    "assign_uniform",
    "assign_uniform_days",
    "assign_weighted",
    "fan_out",
    "flag_sample",
    "sample_order_lines",
    "sample_per_key",
    "unit_hash",
    "weighted_choice",
]
