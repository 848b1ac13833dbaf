"""The writing jobs: summaries against SQL, written folders read back, reruns replace."""

import pytest
from pyspark.sql import functions as F

from ordermart.plans import jobs as J
from ordermart.plans import reports as R
from ordermart.sources.ingest import INGEST_RETAIL_TABLES_SQL as INGEST_SQL
from tests.helpers import diff_rows


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("jobs"))


@pytest.mark.parametrize(
    "name,run,sql",
    [
        ("sql_report_suite", lambda s, p, o: J.sql_report_suite(s, p, out=o), J.SQL_REPORT_SUITE_SQL),
        ("dashboard_refresh", lambda s, p, o: J.dashboard_refresh(s, p, out=o), J.DASHBOARD_REFRESH_SQL),
        ("analysis_kpi_run", lambda s, p, o: J.analysis_kpi_run(s, p, out=o), J.ANALYSIS_KPI_RUN_SQL),
        ("layout_write", lambda s, p, o: J.layout_write(s, p, out=o, buckets=4), J.LAYOUT_WRITE_SQL),
        ("export_report", lambda s, p, o: J.export_report(s, p, out=o), J.EXPORT_REPORT_SQL),
        ("ingest_retail_tables", lambda s, p, o: J.ingest_retail_tables(s, p, out=o), INGEST_SQL),
    ],
)
def test_job_summary_matches_sql(name, run, sql, spark, sf001, duck, out):
    got = run(spark, sf001, f"{out}/{name}")
    expected = duck.sql(sql)
    assert got.columns == list(expected.columns)
    assert diff_rows(got.collect(), expected.fetchall()) == []


def test_report_suite_folders_hold_the_reports_in_order(spark, sf001, tables, out):
    root = f"{out}/suite2"
    J.sql_report_suite(spark, sf001, out=root).collect()
    back = spark.read.parquet(f"{root}/region_performance")
    assert back.collect() == R.region_performance(tables).collect()
    months = [r.month_num for r in spark.read.parquet(f"{root}/yoy_revenue").collect()]
    assert months == sorted(months)
    spark.sql("SELECT count(*) FROM monthly_revenue_view").first()


def test_rerun_replaces_output(spark, sf001, out):
    root = f"{out}/rerun"
    first = {r[0]: r[1] for r in J.dashboard_refresh(spark, sf001, out=root).collect()}
    again = {r[0]: r[1] for r in J.dashboard_refresh(spark, sf001, out=root).collect()}
    assert first == again
    assert spark.read.parquet(f"{root}/slice_cube").where(
        (F.col("region") == "all") & (F.col("segment") == "all") & (F.col("fiscal_quarter") == "all")
    ).count() == 1


def test_layout_rerun_replaces_output(spark, sf001, out):
    root = f"{out}/layout_rerun"
    first = {r[0]: tuple(r[1:]) for r in J.layout_write(spark, sf001, out=root, buckets=4).collect()}
    again = {r[0]: tuple(r[1:]) for r in J.layout_write(spark, sf001, out=root, buckets=4).collect()}
    assert first == again
    assert first["order_items"][0] == first["order_items"][1]
