"""The written sales fact, kept current load by load.

Orders arrive in loads, one per calendar quarter. A load writes the fact rows
that it adds, by order month, and the ids of the orders that it removes, both in
new folders below its own name, and then one row that says which months it
changed. The fact is what the finished loads added without what they removed. So
a load that was broken off has changed nothing and is simply run again, and what
an earlier load wrote is never written again, however many late orders arrive.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.operators.joins import sales_fact
from ordermart.sources.storage import work_path
from ordermart.sources.tables import RetailTables, load_tables

COUNTS = "load_quarter string, orders_loaded long, rows_added long, rows_removed long, fact_rows long"
LOADS = f"{COUNTS}, months array<struct<month: string, fact_rows: long, rows_added: long>>"


def finished_loads(spark: SparkSession, out: str) -> list[Row]:
    """The rows of all finished loads below ``out``, oldest first."""
    try:
        return spark.read.schema(LOADS).parquet(f"{out}/finished/*").orderBy("load_quarter").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_fact(spark: SparkSession, out: str, loads: list[Row] | None = None, months: set[str] | None = None) -> DataFrame | None:
    """The fact after the given loads (all finished ones), or only some of its order months; None without rows."""
    loads = loads or finished_loads(spark, out)
    left = {m.month: m.fact_rows for load in loads for m in load.months}
    folders = [
        f"{out}/added/{load.load_quarter}/order_month={m.month}"
        for load in loads
        for m in load.months
        if m.rows_added and left[m.month] and (months is None or m.month in months)
    ]
    if not folders:
        return None
    added = spark.read.parquet(*folders)
    removed = [f"{out}/removed/{load.load_quarter}" for load in loads if load.rows_removed]
    return added.join(spark.read.parquet(*removed).select("order_id"), "order_id", "left_anti").select(added.columns) if removed else added


def _load_quarter() -> F.Column:
    """The quarter (UTC) in which an order arrived, such as 2024-Q1."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    return F.concat(F.year(day), F.lit("-Q"), F.quarter(day)).alias("load_quarter")


def prepare_loads(t: RetailTables, quarters: list[str]) -> tuple[DataFrame, DataFrame]:
    """What the loads of these quarters change: the orders that enter the fact, and their fact rows.

    An order enters with its load if no order of its customer and day had a lower
    order_id by then; the one that it replaces, if any, is ``before``. The lines
    are read and joined once for all the loads, which then read only their own.
    """
    spark = t.orders.sparkSession
    run = work_path(spark, "fact_load_rows")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.partitionBy("load_quarter").parquet(f"{run}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{run}/{name}")

    earlier = Window.partitionBy("customer_id", "order_date").orderBy("load_quarter").rowsBetween(Window.unboundedPreceding, -1)
    entering = (
        t.orders.where("loaded_at IS NOT NULL")
        .groupBy("customer_id", "order_date", _load_quarter())
        .agg(F.min(F.struct("order_id", "status")).alias("now"))
        .withColumn("before", F.min("now.order_id").over(earlier))
        .where("before IS NULL OR now.order_id < before")
        .where(F.col("load_quarter").isin(quarters))
    )
    entering = written(entering.select("customer_id", "order_date", "now.*", "before", "load_quarter"), "orders")
    return entering, written(sales_fact(replace(t, orders=entering), cleaned=True, keep=["load_quarter"]), "fact")


def add_load(out: str, quarter: str, orders_loaded: int, entering: DataFrame, rows: DataFrame, loads: list[Row]) -> Row:
    """Brings the fact below ``out`` up to date with the orders that arrived in ``quarter``.

    ``entering`` and ``rows`` are what ``prepare_loads`` found. Only order months
    that gain or lose rows get new files.
    """
    spark = rows.sparkSession
    month, own = E.month_label("order_date").alias("order_month"), F.col("load_quarter") == quarter
    added = rows.where(own).drop("load_quarter").select("*", month)
    added.write.mode("overwrite").partitionBy("order_month").parquet(f"{out}/added/{quarter}")
    replaced = entering.where(own & F.col("before").isNotNull()).select(F.col("before").alias("order_id"), month)
    replaced.write.mode("overwrite").parquet(f"{out}/removed/{quarter}")
    replaced = spark.read.schema(replaced.schema).parquet(f"{out}/removed/{quarter}")

    # One row per order month from here on.
    count = F.count(F.lit(1)).alias("n")
    written = spark.read.schema(added.schema).parquet(f"{out}/added/{quarter}")
    gains = {r.order_month: r.n for r in written.groupBy("order_month").agg(count).collect()}
    losing = {r.order_month for r in replaced.select("order_month").distinct().collect()} if loads else set()
    old, losses = read_fact(spark, out, loads, losing) if losing else None, {}
    if old is not None:
        gone = old.join(replaced.select("order_id"), "order_id", "left_semi")
        losses = {r.order_month: r.n for r in gone.groupBy(month).agg(count).collect()}

    sizes = {m.month: m.fact_rows for load in loads for m in load.months}
    months = [
        Row(month=m, fact_rows=sizes.get(m, 0) + gains.get(m, 0) - losses.get(m, 0), rows_added=gains.get(m, 0))
        for m in sorted(gains.keys() | losses.keys())
    ]
    more, less = sum(gains.values()), sum(losses.values())
    load = Row(
        load_quarter=quarter,
        orders_loaded=orders_loaded,
        rows_added=more,
        rows_removed=less,
        fact_rows=(loads[-1].fact_rows if loads else 0) + more - less,
        months=months,
    )
    spark.createDataFrame([load], LOADS).coalesce(1).write.mode("overwrite").parquet(f"{out}/finished/{quarter}")
    return load


def incremental_fact_load(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Runs every load of ``path`` that is not finished below ``out``; returns the counts of all loads.

    Without ``out`` the fact is built up in a new folder. ``read_fact`` reads it.
    """
    out = (out or work_path(spark, "fact_load")).rstrip("/")
    t = load_tables(spark, path)
    loads = finished_loads(spark, out)
    done = {load.load_quarter for load in loads}
    arrived = t.orders.where("loaded_at IS NOT NULL").groupBy(_load_quarter()).count().orderBy("load_quarter").collect()
    pending = {row.load_quarter: row["count"] for row in arrived if row.load_quarter not in done}
    if pending:
        entering, rows = prepare_loads(t, list(pending))
        for quarter, orders in pending.items():
            loads.append(add_load(out, quarter, orders, entering, rows, loads))
    return spark.createDataFrame([load[:5] for load in loads], COUNTS)


INCREMENTAL_FACT_LOAD_SQL = """
WITH o AS (SELECT order_id, customer_id, order_date,
                  strftime(timezone('UTC', loaded_at), '%Y') || '-Q' || quarter(timezone('UTC', loaded_at)) AS enters FROM store_orders),
k AS (SELECT *, min(enters) OVER (PARTITION BY customer_id, order_date ORDER BY order_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS leaves FROM o),
n AS (SELECT order_id, count(*) AS n FROM order_items WHERE unit_price > 0 AND product_id IN (SELECT product_id FROM products) GROUP BY 1),
f AS (SELECT enters, leaves, n FROM k JOIN n USING (order_id)
      WHERE (leaves IS NULL OR leaves > enters) AND customer_id IN (SELECT customer_id FROM customers)),
q AS (SELECT enters AS load_quarter, count(*) AS orders_loaded,
             coalesce((SELECT sum(n) FROM f WHERE f.enters = o.enters), 0) AS rows_added,
             coalesce((SELECT sum(n) FROM f WHERE f.leaves = o.enters), 0) AS rows_removed
      FROM o GROUP BY enters)
SELECT load_quarter, orders_loaded, CAST(rows_added AS BIGINT) AS rows_added, CAST(rows_removed AS BIGINT) AS rows_removed,
       CAST(sum(rows_added - rows_removed) OVER (ORDER BY load_quarter) AS BIGINT) AS fact_rows FROM q
"""
