"""Jobs that correct the master data: one record per person, one spelling per label, true active flags.

Each job reads the stored tables below a folder, writes corrected ones as
``<out>/<table>.parquet`` and returns a report of what it found. A job run on
its own output changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.operators.quality import email_key
from ordermart.sources.storage import work_path
from ordermart.sources.tables import read_table


def _write(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.parquet(path)


def _replace(frame: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``frame`` with the values of ``column`` replaced as ``changes`` (old, new) says; others, and nulls, stay.

    ``changes`` holds only values that change, so that frequent ones seldom meet it.
    """
    old, new = changes.columns
    changes = changes.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    value = {column: F.coalesce("_new", column).alias(column)}
    return frame.join(changes, F.col(column) == F.col("_old"), "left").select(*[value.get(c, c) for c in frame.columns])


def merge_duplicate_customers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merges accounts that share an email address into the one with the smallest id, and moves their orders to it.

    Addresses are compared without outer white space, in lower case; accounts
    without one stay as they are. Writes customers and store_orders. Returns, for
    each account: customer_id, merged_id, accounts (of that person) and orders
    (of all these accounts).
    """
    root = out or work_path(spark, "merge_duplicate_customers")
    customers, orders = read_table(spark, path, "customers"), read_table(spark, path, "store_orders")
    ids = customers.select("customer_id", email_key().alias("email"))
    people = ids.where("email <> ''").groupBy("email").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    shared = people.where("first < last").select("email", "first")
    merged = _write(ids.join(shared, "email", "left").select("customer_id", F.coalesce("first", "customer_id").alias("merged_id")), f"{root}/merged_ids")

    moved = merged.where("customer_id <> merged_id")
    _write(customers.join(moved, "customer_id", "left_anti").select(customers.columns), f"{root}/customers.parquet")
    orders = _write(_replace(orders, "customer_id", moved), f"{root}/store_orders.parquet")

    accounts = merged.groupBy("merged_id").agg(F.count(F.lit(1)).alias("accounts"))
    placed = orders.groupBy(F.col("customer_id").alias("merged_id")).agg(F.count(F.lit(1)).alias("orders"))
    return merged.join(accounts, "merged_id").join(placed, "merged_id", "left").select(
        "customer_id", "merged_id", "accounts", F.coalesce("orders", F.lit(0)).alias("orders")
    )


MERGE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH k AS (SELECT customer_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS e FROM customers),
m AS (SELECT customer_id, CASE WHEN e IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY e) END AS merged_id FROM k),
o AS (SELECT merged_id, count(*) AS n FROM m JOIN store_orders USING (customer_id) GROUP BY merged_id)
SELECT customer_id, merged_id, count(*) OVER (PARTITION BY merged_id) AS accounts, coalesce(n, 0) AS orders
FROM m LEFT JOIN o USING (merged_id)
"""

# Columns whose values name a group in reports.
LABELS = {"customers": ("region", "segment"), "products": ("category",), "store_orders": ("status",)}


def _trimmed(column: str | Column) -> Column:
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def label_spellings(frame: DataFrame, column: str) -> DataFrame:
    """Each stored value of a column with the standard spelling and its number of rows.

    Values that differ only in case or outer white space belong together; the
    spelling that most of their rows have is the standard, or the first in code
    point order if several are equally frequent.
    """
    stored = frame.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value")).agg(F.count(F.lit(1)).alias("rows"))
    spelling = _trimmed("stored_value")
    counted = stored.groupBy(F.lower(spelling).alias("label"), spelling.alias("spelling")).agg(F.sum("rows").alias("n"))
    standard = counted.groupBy("label").agg(F.min(F.struct((-F.col("n")).alias("rank"), "spelling"))["spelling"].alias("standard_value"))
    return stored.withColumn("label", F.lower(spelling)).join(standard, "label").select("stored_value", "standard_value", "rows")


def conform_labels(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Brings regions, segments, categories and order statuses to one spelling per value.

    Writes customers, products and store_orders with standard labels. Returns
    each stored value: table_name, column_name, stored_value, standard_value, rows.
    """
    root = out or work_path(spark, "conform_labels")
    found = None
    for table, columns in LABELS.items():
        frame = read_table(spark, path, table)
        for column in columns:
            spellings = _write(label_spellings(frame, column), f"{root}/spellings/{table}.{column}")
            frame = _replace(frame, column, spellings.where("stored_value <> standard_value").drop("rows"))
            listed = spellings.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
            found = listed if found is None else found.unionByName(listed)
        _write(frame, f"{root}/{table}.parquet")
    return found


def _spellings_sql(table: str, column: str) -> str:
    return rf"""
SELECT '{table}' AS table_name, '{column}' AS column_name, stored_value, first_value(t) OVER (PARTITION BY lower(t) ORDER BY n DESC, t) AS standard_value, rows
FROM (SELECT *, sum(rows) OVER (PARTITION BY t) AS n
      FROM (SELECT {column} AS stored_value, regexp_replace({column}, '^\s+|\s+$', '', 'g') AS t, count(*) AS rows
            FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL))"""


CONFORM_LABELS_SQL = " UNION ALL ".join(_spellings_sql(table, column) for table, columns in LABELS.items() for column in columns)


def derive_active_flag(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Sets each customer's active flag from the churn date: active exactly when there is none.

    Writes customers. Returns those whose stored flag was missing or wrong:
    customer_id, is_active (as stored), churn_dt and derived_active.
    """
    root = out or work_path(spark, "derive_active_flag")
    customers = read_table(spark, path, "customers")
    _write(customers.withColumn("is_active", E.active_flag()), f"{root}/customers.parquet")
    return customers.where(~F.col("is_active").eqNullSafe(E.active_flag())).select(
        "customer_id", "is_active", "churn_dt", E.active_flag().alias("derived_active")
    )


DERIVE_ACTIVE_FLAG_SQL = """
SELECT customer_id, is_active, churn_dt, churn_dt IS NULL AS derived_active
FROM customers WHERE is_active IS DISTINCT FROM (churn_dt IS NULL)
"""
