"""Shared storage helpers and the SQL views."""

from ordermart.plans import reports as R
from ordermart.sources import storage as S
from ordermart.sources.tables import register_views
from tests.helpers import diff_rows


def test_checkpoint_root_and_work_paths(spark):
    root = S.checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert root.replace("file:", "").startswith(configured.replace("file:", "").rstrip("/"))
    a, b = S.work_path(spark, "job"), S.work_path(spark, "job")
    assert a != b and a.startswith(root) and "/ordermart/job/" in a


def test_cut_lineage_keeps_rows(spark, tables):
    df = R.region_performance(tables)
    cut = S.cut_lineage(df)
    assert diff_rows(cut.collect(), df.collect(), rel=0.0) == []
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan and "parquet" not in plan.lower()


def test_views_answer_sql(spark, tables):
    register_views(tables)
    via_sql = spark.sql(
        "SELECT month_num, sum(net_revenue) AS r FROM monthly_revenue_view WHERE fiscal_year = 2024 GROUP BY month_num"
    )
    via_df = R.yoy_revenue(tables).select("month_num", "rev_current")
    got = {r.month_num: r.r for r in via_sql.collect()}
    expected = {r.month_num: r.rev_current for r in via_df.collect() if r.rev_current != 0}
    assert got == expected
    assert spark.sql("SELECT count(*) FROM store_orders").first()[0] == tables.orders.count()


def test_missing_column_is_an_error(spark, tables):
    import pytest

    from ordermart.sources.tables import conform

    with pytest.raises(ValueError, match="store_orders has no column status"):
        conform(tables.orders.drop("status"), "store_orders")
    assert "loaded_at" in conform(tables.orders.drop("loaded_at"), "store_orders").columns


def test_monthly_view_is_queryable_by_name(spark, sf001):
    from ordermart.plans import queries as Q

    rows = Q.monthly_revenue_view(spark, sf001).count()
    assert spark.sql("SELECT count(*) FROM monthly_revenue_view").first()[0] == rows


def test_lines_may_be_stored_under_their_other_name(spark, tables):
    from ordermart.sources.storage import work_path
    from ordermart.sources.tables import load_tables

    root = work_path(spark, "test_alias")
    for name, frame in tables.as_dict().items():
        frame.limit(20).write.parquet(f"{root}/{'items' if name == 'order_items' else name}.parquet")
    assert load_tables(spark, root).order_items.count() == 20
