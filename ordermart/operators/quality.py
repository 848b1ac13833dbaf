"""Data-quality checks and cleaning rules, as distributed aggregations.

The source schema states primary keys, required columns, text limits, a
status value set, a discount range and foreign keys, but nothing enforces
them on the stored rows. These operators report or remove the breaks. All of
them aggregate with partial (map-side) aggregation first, so a hot key or a
large group of copies is combined before the shuffle and never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import dedup_orders, valid_price_lines
from ordermart.operators.measures import merge_single_rows
from ordermart.sources.storage import work_path
from ordermart.sources.tables import RetailTables

# ------------------------------------------------------------ source schema rules

# Required (NOT NULL) columns per table, beyond the primary keys.
REQUIRED_COLUMNS = {
    "customers": ("name", "email", "region", "segment", "registration_dt"),
    "products": ("name", "category", "unit_price", "cost_price"),
    "store_orders": ("customer_id", "order_date"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price"),
}

# Character limits of text columns (VARCHAR lengths).
MAX_LENGTHS = {
    "customers": (("name", 100), ("email", 150), ("region", 20), ("segment", 20)),
    "products": (("name", 150), ("category", 50)),
    "store_orders": (("status", 20),),
}

# The order status value set.
STATUS_VALUES = ("completed", "cancelled", "returned")

# Percent range of the line discount.
DISCOUNT_RANGE = (0, 100)

# Primary key of each table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "store_orders": "order_id",
    "order_items": "item_id",
}

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("store_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "store_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)

# Column defaults of the source schema, applied only on request.
COLUMN_DEFAULTS = {
    "customers": (("is_active", True),),
    "store_orders": (("status", "completed"),),
    "order_items": (("discount_pct", "0.00"),),
}


@dataclass(frozen=True)
class Rule:
    """One column rule: a name and a Column that is true on a violating row."""

    table: str
    column: str
    rule: str
    violated: Column


def schema_rules() -> list[Rule]:
    """Every not_null, max_length, in_set and range rule of the source schema."""
    rules: list[Rule] = []
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            rules.append(Rule(table, c, "not_null", F.col(c).isNull()))
    for table, limits in MAX_LENGTHS.items():
        for c, n in limits:
            rules.append(Rule(table, c, "max_length", F.coalesce(F.char_length(c) > n, F.lit(False))))
    status = F.col("status")
    rules.append(
        Rule("store_orders", "status", "in_set", status.isNotNull() & ~status.isin(*STATUS_VALUES))
    )
    lo, hi = DISCOUNT_RANGE
    d = F.col("discount_pct")
    rules.append(Rule("order_items", "discount_pct", "range", d.isNotNull() & ((d < lo) | (d > hi))))
    return rules


def _unpivot_counts(counts: DataFrame, labels: list[tuple[str, ...]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with columns c0..cN into one row per label."""
    structs = [
        F.struct(*[F.lit(v).alias(n) for v, n in zip(label, names)], F.col(f"c{i}").alias("n"))
        for i, label in enumerate(labels)
    ]
    return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# ------------------------------------------------------------ counts and profiles


def table_counts(t: RetailTables) -> DataFrame:
    """Stored rows per table, exact repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in t.as_dict().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count per column of one table, listing only columns with nulls.

    One aggregation computes every column's count in a single scan.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = _unpivot_counts(counts, [(table_name, c) for c in df.columns], ("table_name", "column_name"))
    return rows.where(F.col("n") > 0).select("table_name", "column_name", F.col("n").alias("null_count"))


def null_profile_all(t: RetailTables) -> DataFrame:
    """``null_profile`` over the four tables."""
    parts = [null_profile(df, name) for name, df in t.as_dict().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_columns(t: RetailTables) -> DataFrame:
    """Violations per (table, column, rule), zero counts included."""
    frames = t.as_dict()
    by_table: dict[str, list[Rule]] = {}
    for r in schema_rules():
        by_table.setdefault(r.table, []).append(r)
    out = None
    for table, rules in by_table.items():
        counts = frames[table].agg(*[F.count_if(r.violated).alias(f"c{i}") for i, r in enumerate(rules)])
        rows = _unpivot_counts(
            counts, [(r.table, r.column, r.rule) for r in rules], ("table_name", "column_name", "rule")
        ).select("table_name", "column_name", "rule", F.col("n").alias("violations"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ------------------------------------------------------------ keys


def check_unique(t: RetailTables) -> DataFrame:
    """Primary-key values stored more than once, and whether the copies are equal.

    Keys are counted first with a hash aggregation of the key alone, and the
    repeated ones written. Their size is then known, so as long as they are few,
    their rows are picked without a shuffle of the table. Only these are
    compared as whole rows: the copies are identical exactly when the
    smallest and largest row of the key are equal (null-safe).
    """
    work = work_path(t.spark, "check_unique")
    out = None
    for table, key in PRIMARY_KEYS.items():
        df = t.as_dict()[table]
        repeated = (
            df.groupBy(F.col(key).alias("_k"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        repeated.write.parquet(f"{work}/{table}")
        repeated = t.spark.read.parquet(f"{work}/{table}")
        rows = df.join(repeated, df[key].eqNullSafe(repeated["_k"]), "left_semi")
        row = F.struct(*[F.col(c) for c in df.columns])
        compared = rows.groupBy(F.col(key).alias("_k2")).agg(
            F.min(row).alias("_lo"), F.max(row).alias("_hi")
        )
        g = repeated.join(compared, repeated["_k"].eqNullSafe(compared["_k2"])).select(
            F.lit(table).alias("table_name"),
            F.col("_k").cast("long").alias("key_value"),
            "occurrences",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        )
        out = g if out is None else out.unionByName(g)
    return out


def email_key(email: str | Column = "email") -> Column:
    """The email with outer white space removed and letters lower-cased."""
    e = F.col(email) if isinstance(email, str) else email
    return F.lower(F.regexp_replace(e, r"^\s+|\s+$", ""))


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Email addresses shared by two or more customer rows, ignoring case and outer spaces.

    Addresses are counted first, and ids are listed for the shared ones only.
    """
    keyed = customers.where(F.col("email").isNotNull()).select(
        email_key().alias("email_key"), "customer_id"
    )
    shared = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= 2)
    ids = (
        keyed.join(shared.select("email_key"), "email_key", "left_semi")
        .groupBy("email_key")
        .agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    )
    return shared.join(ids, "email_key").select("email_key", "customers", "customer_ids")


def check_foreign_keys(t: RetailTables) -> DataFrame:
    """References to missing customers, orders and products, with citing rows.

    Child references are counted per value first (map-side), and only those
    counts meet the parent keys in a left anti join.
    """
    frames = t.as_dict()
    out = None
    for child, col, parent, key in FOREIGN_KEYS:
        refs = frames[child].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        parents = frames[parent].select(F.col(key).alias(col)).where(F.col(col).isNotNull())
        missing = refs.join(parents, col, "left_anti").select(
            F.lit(f"{child}.{col}").alias("relation"), F.col(col).cast("long").alias("missing_value"), "rows"
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def orders_without_lines(t: RetailTables) -> DataFrame:
    """Orders whose order_id appears on no line, whatever their status."""
    return t.orders.join(t.order_items.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "status"
    )


# ------------------------------------------------------------ cleaning


def invalid_prices(items: DataFrame) -> DataFrame:
    """Lines with a sale price of zero or below; null prices are not listed."""
    return items.where(F.col("unit_price") <= 0)


def cleaning_audit(t: RetailTables, orders: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """How many rows each KPI cleaning rule removes, in one row.

    ``orders`` and ``lines`` are the cleaned ones where a job has written them, so
    that they are only counted here.

    Double submits are orders sharing (customer_id, order_date) with a lower
    order_id; lines need a positive price, and a null price is dropped but
    not counted as invalid.
    """
    count = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
    prices = t.order_items.agg(
        F.count(F.lit(1)).alias("lines_before"),
        F.count_if(F.col("unit_price") <= 0).alias("invalid_price_lines"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price_lines"),
    )
    one = merge_single_rows(
        [
            count(t.orders, "orders_before"),
            count(cleaned_orders(t) if orders is None else orders, "orders_after"),
            count(cleaned_lines(t) if lines is None else lines, "lines_after"),
            prices,
        ]
    )
    return one.select(
        "orders_before",
        (F.col("orders_before") - F.col("orders_after")).alias("duplicate_orders_removed"),
        "orders_after",
        "lines_before",
        "invalid_price_lines",
        "null_price_lines",
        "lines_after",
    )


def cleaned_orders(t: RetailTables) -> DataFrame:
    """Orders without double submits (lowest order_id per customer and day)."""
    return dedup_orders(t.orders)


def cleaned_lines(t: RetailTables) -> DataFrame:
    """Lines with a positive sale price."""
    return valid_price_lines(t.order_items)


def apply_defaults(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Fill the schema's column defaults into nulls of ``table``; other values stay."""
    defaults = dict(COLUMN_DEFAULTS.get(table, ()))
    chosen = list(columns) if columns is not None else list(defaults)
    fills = {}
    for c in chosen:
        dtype = df.schema[c].dataType
        fills[c] = F.coalesce(F.col(c), F.lit(defaults[c]).cast(dtype))
    return df.withColumns(fills) if fills else df


def default_fill_counts(t: RetailTables) -> DataFrame:
    """Per defaulted column: how many nulls a fill replaces."""
    frames = t.as_dict()
    out = None
    for table, cols in COLUMN_DEFAULTS.items():
        names = [c for c, _ in cols]
        counts = frames[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(names)])
        rows = _unpivot_counts(counts, [(table, c) for c in names], ("table_name", "column_name")).select(
            "table_name", "column_name", F.col("n").alias("rows_filled")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


# ------------------------------------------------------------ SQL restatements
# DuckDB restatements over the stored tables, used by the tests.


def _table_columns() -> dict[str, list[str]]:
    from ordermart.sources.tables import TABLE_SCHEMAS

    return {t: [f.name for f in s.fields] for t, s in TABLE_SCHEMAS.items()}


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in PRIMARY_KEYS
)

NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, cols in _table_columns().items()
    for c in cols
) + ") WHERE null_count > 0"

DEDUP_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, status, loaded_at FROM store_orders
QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id) = 1
"""

INVALID_PRICES_SQL = "SELECT * FROM order_items WHERE unit_price <= 0"


def _check_columns_sql() -> str:
    parts = []
    for t, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{t}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {t}")
    for t, limits in MAX_LENGTHS.items():
        for c, n in limits:
            parts.append(f"SELECT '{t}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}")
    values = ", ".join(f"'{v}'" for v in STATUS_VALUES)
    parts.append(
        f"SELECT 'store_orders', 'status', 'in_set', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ({values})) FROM store_orders"
    )
    lo, hi = DISCOUNT_RANGE
    parts.append(
        f"SELECT 'order_items', 'discount_pct', 'range', count(*) FILTER (WHERE discount_pct < {lo} OR discount_pct > {hi}) FROM order_items"
    )
    body = " UNION ALL ".join(parts)
    return (
        "SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, CAST(col3 AS BIGINT) AS violations FROM ("
        + body
        + ") AS r(col0, col1, col2, col3)"
    )


CHECK_COLUMNS_SQL = _check_columns_sql()

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences,"
    f" count(DISTINCT row({', '.join(_table_columns()[t])})) = 1 AS identical"
    f" FROM {t} GROUP BY {k} HAVING count(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

DUPLICATE_EMAILS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key,
       CAST(count(*) AS BIGINT) AS customers, list(customer_id ORDER BY customer_id) AS customer_ids
FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{col}' AS relation, CAST(x.{col} AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows"
    f" FROM {child} x WHERE x.{col} IS NOT NULL"
    f" AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = x.{col}) GROUP BY x.{col}"
    for child, col, parent, key in FOREIGN_KEYS
)

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, customer_id, order_date, status FROM store_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""

ASSIGN_IDS_SQL = """
SELECT order_id, CAST(row_number() OVER (ORDER BY order_date, order_id) AS BIGINT) AS seq FROM store_orders
"""

CLEANING_AUDIT_SQL = """
WITH o AS (SELECT count(*) AS n, count(DISTINCT (customer_id, order_date)) AS kept FROM store_orders),
l AS (SELECT count(*) AS n, count(*) FILTER (WHERE unit_price <= 0) AS bad,
             count(*) FILTER (WHERE unit_price IS NULL) AS nul FROM order_items)
SELECT CAST(o.n AS BIGINT) AS orders_before, CAST(o.n - o.kept AS BIGINT) AS duplicate_orders_removed,
       CAST(o.kept AS BIGINT) AS orders_after, CAST(l.n AS BIGINT) AS lines_before,
       CAST(l.bad AS BIGINT) AS invalid_price_lines, CAST(l.nul AS BIGINT) AS null_price_lines,
       CAST(l.n - l.bad - l.nul AS BIGINT) AS lines_after
FROM o, l
"""

APPLY_DEFAULTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS rows_filled FROM {t}"
    for t, cols in COLUMN_DEFAULTS.items()
    for c, _ in cols
)


def _u_sql(salt: str, key: str, seed: int = 42) -> str:
    """The hashed uniform draw in DuckDB SQL."""
    return (
        f"(CAST(('0x' || substr(md5('{seed}:{salt}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT)"
        f" / 4294967296.0)"
    )


ASSIGN_WEIGHTED_SQL = f"""
SELECT customer_id,
       CASE WHEN u < 0.29 THEN 'north' WHEN u < 0.53 THEN 'south' WHEN u < 0.73 THEN 'east' ELSE 'west' END AS value
FROM (SELECT customer_id, {_u_sql('region', 'customer_id')} AS u FROM customers)
"""

ASSIGN_UNIFORM_SQL = f"""
SELECT order_id, CAST(floor(u * 730) AS INTEGER) AS day_offset,
       DATE '2022-04-01' + CAST(floor(u * 730) AS INTEGER) AS sim_date
FROM (SELECT order_id, {_u_sql('order_day', 'order_id')} AS u FROM store_orders)
"""

FLAG_SAMPLE_SQL = f"""
SELECT customer_id, u1 < 0.142 AS flagged,
       CASE WHEN u1 < 0.142 THEN DATE '2022-04-01' + CAST(180 + floor(u2 * 520) AS INTEGER) END AS churn_dt_sim
FROM (SELECT customer_id, {_u_sql('churn', 'customer_id')} AS u1, {_u_sql('churn_day', 'customer_id')} AS u2 FROM customers)
"""

FAN_OUT_SQL = f"""
WITH n AS (
  SELECT customer_id,
         CASE WHEN u < 0.20 THEN 1 WHEN u < 0.42 THEN 2 WHEN u < 0.60 THEN 3 WHEN u < 0.76 THEN 4
              WHEN u < 0.86 THEN 5 WHEN u < 0.93 THEN 6 WHEN u < 0.97 THEN 8 ELSE 10 END AS n
  FROM (SELECT customer_id, {_u_sql('n_orders', 'customer_id')} AS u FROM customers)
)
SELECT customer_id, CAST(unnest(range(1, n + 1)) AS INTEGER) AS seq FROM n
"""
