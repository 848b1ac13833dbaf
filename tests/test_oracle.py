"""Each query against its DuckDB restatement over the same stored tables."""

import pytest

from ordermart.operators import quality as QS
from ordermart.plans import baskets as B
from ordermart.plans import customers as C
from ordermart.plans import dashboard as D
from ordermart.plans import kpis as K
from ordermart.plans import reports as R
from ordermart.plans import revenue as V
from tests.helpers import diff_rows

CASES = [
    ("monthly_revenue_view", lambda t: R.monthly_revenue_view(t), R.MONTHLY_REVENUE_VIEW_SQL),
    ("yoy_revenue", lambda t: R.yoy_revenue(t), R.YOY_REVENUE_SQL),
    ("region_performance", lambda t: R.region_performance(t), R.REGION_PERFORMANCE_SQL),
    ("segment_performance", lambda t: R.segment_performance(t), R.SEGMENT_PERFORMANCE_SQL),
    ("quarterly_churn", lambda t: R.quarterly_churn(t), R.QUARTERLY_CHURN_SQL),
    ("category_profitability", lambda t: R.category_profitability(t), R.CATEGORY_PROFITABILITY_SQL),
    ("repeat_customer_tiers", lambda t: R.repeat_customer_tiers(t), R.REPEAT_CUSTOMER_TIERS_SQL),
    ("customer_order_summary", lambda t: R.customer_order_summary(t), R.CUSTOMER_ORDER_SUMMARY_SQL),
    ("registered_base", lambda t: R.registered_base(t), R.REGISTERED_BASE_SQL),
    ("region_yoy_growth", lambda t: R.region_yoy_growth(t), R.REGION_YOY_GROWTH_SQL),
    ("product_sales", lambda t: R.product_sales(t), R.PRODUCT_SALES_SQL),
    ("top_products", lambda t: R.top_products(t), R.TOP_PRODUCTS_SQL),
    ("top_customers", lambda t: R.top_customers(t), R.TOP_CUSTOMERS_SQL),
    ("customers_by_region_segment", lambda t: R.customers_by_region_segment(t), R.CUSTOMERS_BY_REGION_SEGMENT_SQL),
    ("monthly_category_revenue", lambda t: R.monthly_category_revenue(t), R.MONTHLY_CATEGORY_REVENUE_SQL),
    ("order_status_rates", lambda t: R.order_status_rates(t), R.ORDER_STATUS_RATES_SQL),
    ("discount_impact", lambda t: R.discount_impact(t), R.DISCOUNT_IMPACT_SQL),
    ("customer_cohort_retention", lambda t: R.customer_cohort_retention(t), R.CUSTOMER_COHORT_RETENTION_SQL),
    ("late_arrivals", lambda t: R.late_arrivals(t), R.LATE_ARRIVALS_SQL),
    ("order_status_by_region", lambda t: R.order_status_by_region(t), R.ORDER_STATUS_BY_REGION_SQL),
    ("products_bought_together", lambda t: B.products_bought_together(t), B.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("product_repurchase", lambda t: B.product_repurchase(t), B.PRODUCT_REPURCHASE_SQL),
    ("customer_lifetime_curve", lambda t: C.customer_lifetime_curve(t), C.CUSTOMER_LIFETIME_CURVE_SQL),
    ("customer_order_history", lambda t: C.customer_order_history(t), C.CUSTOMER_ORDER_HISTORY_SQL),
    ("customer_value_scores", lambda t: C.customer_value_scores(t), C.CUSTOMER_VALUE_SCORES_SQL),
    ("rolling_year_measures", lambda t: V.rolling_year_measures(t), V.ROLLING_YEAR_MEASURES_SQL),
    ("revenue_revisions", lambda t: V.revenue_revisions(t), V.REVENUE_REVISIONS_SQL),
    ("revenue_change_drivers", lambda t: V.revenue_change_drivers(t), V.REVENUE_CHANGE_DRIVERS_SQL),
    ("revenue_reconciliation", lambda t: V.revenue_reconciliation(t), V.REVENUE_RECONCILIATION_SQL),
    ("sales_fact", lambda t: K.sales_fact(t), K.SALES_FACT_SQL),
    ("order_totals", lambda t: K.order_totals(t), K.ORDER_TOTALS_SQL),
    ("kpi_revenue", lambda t: K.kpi_revenue(t), K.KPI_REVENUE_SQL),
    ("kpi_orders", lambda t: K.kpi_orders(t), K.KPI_ORDERS_SQL),
    ("kpi_aov", lambda t: K.kpi_aov(t), K.KPI_AOV_SQL),
    ("kpi_churn", lambda t: K.kpi_churn(t), K.KPI_CHURN_SQL),
    ("kpi_active", lambda t: K.kpi_active(t), K.KPI_ACTIVE_SQL),
    ("segment_kpis", lambda t: K.segment_kpis(t), K.SEGMENT_KPIS_SQL),
    ("monthly_trend", lambda t: K.monthly_trend(t), K.MONTHLY_TREND_SQL),
    ("segment_revenue_rank", lambda t: K.segment_revenue_rank(t), K.SEGMENT_REVENUE_RANK_SQL),
    ("churn_by_quarter_pooled", lambda t: K.churn_by_quarter_pooled(t), K.CHURN_BY_QUARTER_POOLED_SQL),
    ("top_categories", lambda t: K.top_categories(t), K.TOP_CATEGORIES_SQL),
    ("table_counts", lambda t: QS.table_counts(t), QS.TABLE_COUNTS_SQL),
    ("null_profile", lambda t: QS.null_profile_all(t), QS.NULL_PROFILE_SQL),
    ("dedup_orders", lambda t: QS.cleaned_orders(t), QS.DEDUP_ORDERS_SQL),
    ("invalid_prices", lambda t: QS.invalid_prices(t.order_items), QS.INVALID_PRICES_SQL),
    ("check_columns", lambda t: QS.check_columns(t), QS.CHECK_COLUMNS_SQL),
    ("check_unique", lambda t: QS.check_unique(t), QS.CHECK_UNIQUE_SQL),
    ("duplicate_emails", lambda t: QS.duplicate_emails(t.customers), QS.DUPLICATE_EMAILS_SQL),
    ("check_foreign_keys", lambda t: QS.check_foreign_keys(t), QS.CHECK_FOREIGN_KEYS_SQL),
    ("orders_without_lines", lambda t: QS.orders_without_lines(t), QS.ORDERS_WITHOUT_LINES_SQL),
    ("cleaning_audit", lambda t: QS.cleaning_audit(t), QS.CLEANING_AUDIT_SQL),
    ("apply_defaults", lambda t: QS.default_fill_counts(t), QS.APPLY_DEFAULTS_SQL),
    ("kpi_cards", lambda t: D.kpi_cards(t), D.KPI_CARDS_SQL),
    ("fiscal_trend", lambda t: D.fiscal_trend(t), D.FISCAL_TREND_SQL),
    ("segment_mix", lambda t: D.segment_mix(t), D.SEGMENT_MIX_SQL),
    ("region_sales", lambda t: D.region_sales(t), D.REGION_SALES_SQL),
    ("fiscal_churn", lambda t: D.fiscal_churn(t), D.FISCAL_CHURN_SQL),
    ("category_sales", lambda t: D.category_sales(t), D.CATEGORY_SALES_SQL),
    ("segment_drilldown", lambda t: D.segment_drilldown(t), D.SEGMENT_DRILLDOWN_SQL),
    ("slice_cube", lambda t: D.slice_cube(t), D.SLICE_CUBE_SQL),
    ("kpi_display_strings", lambda t: D.kpi_display_strings(t), D.KPI_DISPLAY_STRINGS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_restatement(name, build, sql, tables, duck):
    df = build(tables)
    expected = duck.sql(sql)
    assert df.columns == list(expected.columns), (df.columns, expected.columns)
    problems = diff_rows(df.collect(), expected.fetchall())
    assert not problems, problems
