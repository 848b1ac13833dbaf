"""Multi-step jobs that read the tables, write result tables and report.

Each job takes the folder of the stored tables and an output folder. Without
an output folder it writes below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a new sub-folder per run. Every write replaces
earlier output at the same place, so a rerun never appends. Each job returns
a small summary DataFrame counted from what it wrote.

Where several results share an expensive input (the sales fact), the input
is written once and the results read it back, which also cuts the lineage
so a lost executor re-runs only the last step.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import expressions as E
from ordermart.operators import quality as Q
from ordermart.operators.filters import completed_orders
from ordermart.operators.joins import order_fact, order_fact_from_lines, order_line_totals, orders_of_categories
from ordermart.operators.joins import sales_fact as build_sales_fact
from ordermart.operators.measures import merge_single_rows
from ordermart.plans import customers as C
from ordermart.plans import dashboard as D
from ordermart.plans import kpis as K
from ordermart.plans import reports as R
from ordermart.sources import layout as L
from ordermart.sources.ingest import ingest_tables
from ordermart.sources.storage import result_path, work_path
from ordermart.sources.tables import load_tables, register_views, tables_from_frames


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or work_path(spark, job)).rstrip("/")


def _counts(spark: SparkSession, folders: dict[str, str], label: str, count_col: str = "rows") -> DataFrame:
    """One row per written folder: its label and row count, read back."""
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(label), count_col)
        for name, p in folders.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_result(df: DataFrame, path: str, ordered: bool = False) -> str:
    """Write a result table. A sorted report goes to a single file in its order."""
    (df.coalesce(1) if ordered else df).write.mode("overwrite").parquet(path)
    return path


# ------------------------------------------------------------ ingestion


def ingest_retail_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the four tables typed, quarantining rows that break the schema.

    Without ``out``, a rerun on the same input replaces the output of the last run.
    """
    return ingest_tables(spark, path, out or result_path(spark, "ingest", path))


# ------------------------------------------------------------ report suite

def sql_report_suite(spark: SparkSession, path: str, year: int = R.DEFAULT_YEAR, out: str | None = None) -> DataFrame:
    """The monthly view and the six SQL reports for ``year``, each in its folder.

    The monthly view is written once and its table registered as the SQL view
    ``monthly_revenue_view``; the year-over-year report reads it by name.
    """
    root = _out(spark, out, "sql_report_suite")
    t = load_tables(spark, path)
    register_views(t, monthly_view=False)
    # Several reports need the lines reduced to one row per order.
    write_result(order_line_totals(t.order_items), f"{root}/_line_totals")
    t = replace(t, line_totals=spark.read.parquet(f"{root}/_line_totals"))
    write_result(R.monthly_revenue_view(t), f"{root}/monthly_revenue_view")
    spark.read.parquet(f"{root}/monthly_revenue_view").createOrReplaceTempView("monthly_revenue_view")
    yoy = R.yoy_revenue(t, year, view=spark.sql("SELECT * FROM monthly_revenue_view"))
    reports = {
        "yoy_revenue": (yoy, True),
        "region_performance": (R.region_performance(t, year), True),
        "segment_performance": (R.segment_performance(t, year), True),
        "quarterly_churn": (R.quarterly_churn(t, year), True),
        "category_profitability": (R.category_profitability(t, year), True),
        "repeat_customer_tiers": (R.repeat_customer_tiers(t), True),
    }
    folders = {"monthly_revenue_view": f"{root}/monthly_revenue_view"}
    folders.update({name: write_result(df, f"{root}/{name}", ordered) for name, (df, ordered) in reports.items()})
    return _counts(spark, folders, "report")


# ------------------------------------------------------------ cleaning


def cleaning_audit(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Clean orders and lines for the KPIs and report what each rule removed.

    Writes the customers' null profile, the cleaned orders, the cleaned lines
    and the audit row; returns the audit row as written.
    """
    root = _out(spark, out, "cleaning_audit")
    t = load_tables(spark, path)
    write_result(Q.null_profile(t.customers, "customers"), f"{root}/customers_null_profile")
    write_result(Q.cleaned_orders(t), f"{root}/cleaned_orders")
    write_result(Q.cleaned_lines(t), f"{root}/cleaned_lines")
    kept = {name: spark.read.parquet(f"{root}/cleaned_{name}") for name in ("orders", "lines")}
    write_result(Q.cleaning_audit(t, **kept), f"{root}/audit")
    return spark.read.parquet(f"{root}/audit")


def sales_fact(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build the denormalised sales fact and write it as a table; returns it read back."""
    root = _out(spark, out, "sales_fact")
    write_result(build_sales_fact(load_tables(spark, path)), f"{root}/sales_fact")
    return spark.read.parquet(f"{root}/sales_fact")


def _fact_from_cleaned(spark: SparkSession, t, cleaning: str, out: str) -> DataFrame:
    """The sales fact built from the written cleaned orders and lines."""
    cleaned = tables_from_frames(
        {
            "customers": t.customers,
            "products": t.products,
            "store_orders": spark.read.parquet(f"{cleaning}/cleaned_orders"),
            "order_items": spark.read.parquet(f"{cleaning}/cleaned_lines"),
        }
    )
    write_result(build_sales_fact(cleaned, cleaned=True), out)
    return spark.read.parquet(out)


def apply_defaults(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Fill the schema defaults into nulls, write the filled tables, count the fills."""
    root = _out(spark, out, "apply_defaults")
    t = load_tables(spark, path)
    frames = t.as_dict()
    counts = Q.default_fill_counts(t)
    write_result(counts, f"{root}/fill_counts")
    for table in Q.COLUMN_DEFAULTS:
        write_result(Q.apply_defaults(frames[table], table), f"{root}/{table}")
    return spark.read.parquet(f"{root}/fill_counts")


# ------------------------------------------------------------ KPI run


def analysis_kpi_run(spark: SparkSession, path: str, year: int = K.DEFAULT_YEAR, out: str | None = None) -> DataFrame:
    """The analysis run: audit, sales fact, headline KPIs and chart tables.

    Returns one row per headline KPI (kpi, value, prior_value, yoy_pct).
    """
    root = _out(spark, out, "analysis_kpi_run")
    cleaning_audit(spark, path, f"{root}/cleaning")
    t = load_tables(spark, path)
    fact = _fact_from_cleaned(spark, t, f"{root}/cleaning", f"{root}/fact")
    write_result(order_fact_from_lines(fact), f"{root}/order_fact")
    orders = spark.read.parquet(f"{root}/order_fact")
    write_result(K.segment_kpis(t, year, orders=orders), f"{root}/segment_kpis")
    write_result(K.monthly_trend(t, year, orders=orders), f"{root}/monthly_trend", ordered=True)
    write_result(K.segment_revenue_rank(t, year, orders=orders), f"{root}/segment_revenue_rank", ordered=True)
    write_result(K.churn_by_quarter_pooled(t), f"{root}/churn_by_quarter_pooled", ordered=True)
    write_result(K.top_categories(t, year, fact=fact), f"{root}/top_categories", ordered=True)
    write_result(K.headline_kpis(t, year, orders=orders), f"{root}/headline_kpis")
    return spark.read.parquet(f"{root}/headline_kpis")


# ------------------------------------------------------------ dashboard

def dashboard_refresh(
    spark: SparkSession,
    path: str,
    fy: int = D.DEFAULT_FY,
    s: D.Slice = D.DEFAULT_SLICE,
    out: str | None = None,
) -> DataFrame:
    """Recompute every panel for a fiscal year and slice, and the slice cube.

    The completed sales of FY-1 and FY are written once as one row per order
    and product category, for the category panel, and added up to one row per
    order for all others. Returns one row per panel with its row count.
    """
    root = _out(spark, out, "dashboard_refresh")
    t = load_tables(spark, path)
    years = E.in_fiscal_years("order_date", fy - 1, fy, D.START_MONTH)
    write_result(completed_orders(order_fact(t, years, by_category=True)), f"{root}/_category_rows")
    categories = spark.read.parquet(f"{root}/_category_rows")
    write_result(orders_of_categories(categories), f"{root}/_order_rows")
    orders = spark.read.parquet(f"{root}/_order_rows")
    panels = {
        "kpi_cards": D.kpi_cards(t, fy, s, orders=orders),
        "fiscal_trend": D.fiscal_trend(t, fy, s, orders=orders),
        "segment_mix": D.segment_mix(t, fy, s, orders=orders),
        "region_sales": D.region_sales(t, fy, s, orders=orders),
        "fiscal_churn": D.fiscal_churn(t, fy, s),
        "category_sales": D.category_sales(t, fy, s, sales=categories),
        "segment_drilldown": D.segment_drilldown(t, fy, s, orders=orders),
    }
    ordered = {"fiscal_trend", "fiscal_churn", "category_sales"}
    folders = {name: write_result(df, f"{root}/{name}", name in ordered) for name, df in panels.items()}
    write_result(D.slice_cube(t, fy, orders=orders), f"{root}/slice_cube")
    return _counts(spark, folders, "panel")


# ------------------------------------------------------------ layouts


def layout_write(spark: SparkSession, path: str, out: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write orders by year, customers by region and segment, lines by order_id.

    The lines' catalog table is named after the output folder, so that layouts in
    different folders stand side by side. Without ``out``, a rerun on the same
    input replaces the output of the last run. Returns table_name, rows_written,
    rows_read_back and partitions.
    """
    root = (out or result_path(spark, "layout_write", path)).rstrip("/")
    t = load_tables(spark, path)
    table_name = f"ordermart_order_items_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    folders = L.write_layout(t, root, table_name, buckets)

    orders_back = spark.read.parquet(folders["store_orders"])
    customers_back = L.read_customers_layout(spark, folders["customers"])
    customer_folders = spark.read.parquet(folders["customers"]).select("region_key", "segment_key").distinct()
    lines_back = spark.table(table_name)

    def summary(name: str, written: DataFrame, back: DataFrame, parts) -> DataFrame:
        w = written.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit("w").alias("k"), "n")
        b = back.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit("b").alias("k"), "n")
        p = parts.select(F.lit(name).alias("table_name"), F.lit("p").alias("k"), F.col("n"))
        return w.unionByName(b).unionByName(p)

    parts = (
        summary("store_orders", t.orders, orders_back, orders_back.agg(F.count_distinct("order_year").alias("n")))
        .unionByName(
            summary(
                "customers",
                t.customers,
                customers_back,
                customer_folders.agg(F.count(F.lit(1)).alias("n")),
            )
        )
        .unionByName(
            summary("order_items", t.order_items, lines_back, spark.range(1).select(F.lit(1).cast("long").alias("n")))
        )
    )
    return parts.groupBy("table_name").agg(
        F.sum(F.when(F.col("k") == "w", F.col("n"))).cast("long").alias("rows_written"),
        F.sum(F.when(F.col("k") == "b", F.col("n"))).cast("long").alias("rows_read_back"),
        F.sum(F.when(F.col("k") == "p", F.col("n"))).cast("long").alias("partitions"),
    )


def customer_order_history(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every customer's orders in sequence, written so that one customer's lie together; returns them read back."""
    root = _out(spark, out, "customer_order_history")
    C.write_customer_history(C.customer_order_history(load_tables(spark, path)), root)
    return C.read_customer_history(spark, root)


# ------------------------------------------------------------ exports


def _same_multiset(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row, ``identical``: a and b hold the same rows with the same counts."""
    ca = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("_nb"))
    cond = [ca[c].eqNullSafe(cb[c]) for c in a.columns]
    j = ca.join(cb, cond, "full")
    return j.agg(
        (F.count_if(F.col("_na").isNull() | F.col("_nb").isNull() | (F.col("_na") != F.col("_nb"))) == 0).alias(
            "identical"
        )
    )


def export_report(spark: SparkSession, path: str, year: int = 2024, out: str | None = None) -> DataFrame:
    """Save region_performance as Parquet, CSV and JSON and verify each read-back."""
    root = _out(spark, out, "export_report")
    t = load_tables(spark, path)
    report_path = f"{root}/_report"
    write_result(R.region_performance(t, year), report_path)
    report = spark.read.parquet(report_path)
    parts = []
    for fmt in L.FORMATS:
        target = f"{root}/{fmt}"
        L.export_report(report, target, fmt)
        back = L.read_report(spark, target, fmt, report.schema)
        written = report.agg(F.count(F.lit(1)).alias("rows_written"))
        read_back = back.agg(F.count(F.lit(1)).alias("rows_read_back"))
        same = _same_multiset(report, back)
        row = merge_single_rows([written, read_back, same]).select(
            F.lit(fmt).alias("format"), "rows_written", "rows_read_back", "identical"
        )
        parts.append(row)
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


# ------------------------------------------------------------ SQL restatements
# DuckDB restatements of the job summaries over the stored tables, with the
# jobs' default parameters, used by the tests.


def _count_rows(label_col: str, count_col: str, queries: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_col}, CAST(count(*) AS BIGINT) AS {count_col} FROM ({sql})"
        for name, sql in queries.items()
    )


SQL_REPORT_SUITE_SQL = _count_rows(
    "report",
    "rows",
    {
        "monthly_revenue_view": R.MONTHLY_REVENUE_VIEW_SQL,
        "yoy_revenue": R.YOY_REVENUE_SQL,
        "region_performance": R.REGION_PERFORMANCE_SQL,
        "segment_performance": R.SEGMENT_PERFORMANCE_SQL,
        "quarterly_churn": R.QUARTERLY_CHURN_SQL,
        "category_profitability": R.CATEGORY_PROFITABILITY_SQL,
        "repeat_customer_tiers": R.REPEAT_CUSTOMER_TIERS_SQL,
    },
)

DASHBOARD_REFRESH_SQL = _count_rows(
    "panel",
    "rows",
    {
        "kpi_cards": D.KPI_CARDS_SQL,
        "fiscal_trend": D.FISCAL_TREND_SQL,
        "segment_mix": D.SEGMENT_MIX_SQL,
        "region_sales": D.REGION_SALES_SQL,
        "fiscal_churn": D.FISCAL_CHURN_SQL,
        "category_sales": D.CATEGORY_SALES_SQL,
        "segment_drilldown": D.SEGMENT_DRILLDOWN_SQL,
    },
)

ANALYSIS_KPI_RUN_SQL = f"""
SELECT 'revenue' AS kpi, revenue AS value, prior_revenue AS prior_value, yoy_pct FROM ({K.KPI_REVENUE_SQL})
UNION ALL SELECT 'orders', CAST(orders AS DOUBLE), CAST(prior_orders AS DOUBLE), yoy_pct FROM ({K.KPI_ORDERS_SQL})
UNION ALL SELECT 'aov', aov, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM ({K.KPI_AOV_SQL})
UNION ALL SELECT 'churn_rate', churn_rate_pct, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM ({K.KPI_CHURN_SQL})
UNION ALL SELECT 'active_customers', CAST(active_customers AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM ({K.KPI_ACTIVE_SQL})
"""

LAYOUT_WRITE_SQL = """
SELECT 'store_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back,
       CAST(count(DISTINCT year(order_date)) AS BIGINT) AS partitions FROM store_orders
UNION ALL
SELECT 'customers', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT region, segment FROM customers)) AS BIGINT) FROM customers
UNION ALL
SELECT 'order_items', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), CAST(1 AS BIGINT) FROM order_items
"""

EXPORT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{fmt}' AS format, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back,"
    f" true AS identical FROM ({R.REGION_PERFORMANCE_SQL})"
    for fmt in L.FORMATS
)
