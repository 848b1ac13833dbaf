"""Every query as a function of (spark, path to the stored tables).

These are the entry points a scheduler or notebook calls: each reads the
four tables below ``path`` with their declared types and returns the query's
result as a lazy DataFrame (jobs that must write tables do so first and
return their summary). Parameters keep the documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import quality as Q
from ordermart.operators import sampling as G
from ordermart.operators.ids import assign_ids as _assign_ids
from ordermart.plans import baskets as B
from ordermart.plans import customers as C
from ordermart.plans import dashboard as D
from ordermart.plans import fact_load, forecasts, jobs
from ordermart.plans import kpis as K
from ordermart.plans import masterdata as M
from ordermart.plans import reports as R
from ordermart.plans import revenue as V
from ordermart.sources.tables import load_tables

# ------------------------------------------------------------ SQL reports


def monthly_revenue_view(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, orders and buyers per month, region and segment (completed orders).

    Also makes them queryable in SQL under the name ``monthly_revenue_view``.
    """
    view = R.monthly_revenue_view(load_tables(spark, path))
    view.createOrReplaceTempView("monthly_revenue_view")
    return view


def yoy_revenue(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Month-by-month revenue of a year against the year before."""
    return R.yoy_revenue(load_tables(spark, path), year)


def region_performance(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Per-region orders, buyers, revenue, line average and share for a year."""
    return R.region_performance(load_tables(spark, path), year)


def segment_performance(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Per-segment buyers, orders, revenue, line average and share for a year."""
    return R.segment_performance(load_tables(spark, path), year)


def quarterly_churn(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Churners per quarter of a year over the customers registered by its end."""
    return R.quarterly_churn(load_tables(spark, path), year)


def category_profitability(spark: SparkSession, path: str, year: int = 2024, k: int = 10) -> DataFrame:
    """Top categories by revenue with gross profit and margin for a year."""
    return R.category_profitability(load_tables(spark, path), year, k)


def repeat_customer_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Buyers in order-count tiers with average orders, span and share."""
    return R.repeat_customer_tiers(load_tables(spark, path))


def customer_order_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per buyer: completed orders, first and last order day, days between."""
    return R.customer_order_summary(load_tables(spark, path))


def registered_base(spark: SparkSession, path: str) -> DataFrame:
    """Per year: customers registered by its end and churned in it."""
    return R.registered_base(load_tables(spark, path))


def region_yoy_growth(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Per-region revenue and orders of a year against the year before."""
    return R.region_yoy_growth(load_tables(spark, path), year)


def product_sales(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Per-product units, orders, buyers, revenue and gross profit for a year."""
    return R.product_sales(load_tables(spark, path), year)


def top_products(spark: SparkSession, path: str, year: int = 2024, k: int = 20) -> DataFrame:
    """The k products with the most revenue in a year."""
    return R.top_products(load_tables(spark, path), year, k)


def top_customers(spark: SparkSession, path: str, k: int = 100) -> DataFrame:
    """The k customers with the most revenue over all years."""
    return R.top_customers(load_tables(spark, path), k)


def customers_by_region_segment(spark: SparkSession, path: str) -> DataFrame:
    """Customers and churned customers per stored region and segment."""
    return R.customers_by_region_segment(load_tables(spark, path))


def monthly_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue and units per month and category over all years."""
    return R.monthly_category_revenue(load_tables(spark, path))


def approx_monthly_buyers(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct buyers per month of completed orders."""
    return R.approx_monthly_buyers(load_tables(spark, path))


# ------------------------------------------------------------ quality


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows of each table."""
    return Q.table_counts(load_tables(spark, path))


def null_profile(spark: SparkSession, path: str) -> DataFrame:
    """Null counts of every column that has nulls, over the four tables."""
    return Q.null_profile_all(load_tables(spark, path))


def dedup_orders(spark: SparkSession, path: str) -> DataFrame:
    """Orders without double submits: the lowest order_id per customer and day."""
    return Q.cleaned_orders(load_tables(spark, path))


def invalid_prices(spark: SparkSession, path: str) -> DataFrame:
    """Lines whose sale price is zero or negative."""
    return Q.invalid_prices(load_tables(spark, path).order_items)


def check_columns(spark: SparkSession, path: str) -> DataFrame:
    """Rule violations per column against the source schema."""
    return Q.check_columns(load_tables(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    """Repeated primary keys with counts and whether the copies are identical."""
    return Q.check_unique(load_tables(spark, path))


def duplicate_emails(spark: SparkSession, path: str) -> DataFrame:
    """Emails shared by several customers, ignoring case and outer spaces."""
    return Q.duplicate_emails(load_tables(spark, path).customers)


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """References to missing customers, orders and products."""
    return Q.check_foreign_keys(load_tables(spark, path))


def orders_without_lines(spark: SparkSession, path: str) -> DataFrame:
    """Orders that have no line at all."""
    return Q.orders_without_lines(load_tables(spark, path))


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    """Dense sequence numbers of orders by order day, then order_id."""
    orders = load_tables(spark, path).orders.select("order_id", "order_date")
    return _assign_ids(orders, ["order_date", "order_id"], "seq").select("order_id", "seq")


# ------------------------------------------------------------ KPIs


def order_totals(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per order of the cleaned sales fact."""
    return K.order_totals(load_tables(spark, path))


def kpi_revenue(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Headline revenue of a year and the year before, with growth."""
    return K.kpi_revenue(load_tables(spark, path), year)


def kpi_orders(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Orders with a valid line in a year and the year before, with growth."""
    return K.kpi_orders(load_tables(spark, path), year)


def kpi_aov(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Mean per-order revenue of a year."""
    return K.kpi_aov(load_tables(spark, path), year)


def kpi_churn(spark: SparkSession, path: str) -> DataFrame:
    """Share of customers flagged inactive."""
    return K.kpi_churn(load_tables(spark, path))


def kpi_active(spark: SparkSession, path: str) -> DataFrame:
    """Customers flagged active."""
    return K.kpi_active(load_tables(spark, path))


def segment_kpis(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Per-segment revenue, orders, buyers, order average and share for a year."""
    return K.segment_kpis(load_tables(spark, path), year)


def monthly_trend(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Monthly revenue of a year and the year before, in thousands."""
    return K.monthly_trend(load_tables(spark, path), year)


def segment_revenue_rank(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """Segments by revenue in lakhs, smallest first."""
    return K.segment_revenue_rank(load_tables(spark, path), year)


def churn_by_quarter_pooled(spark: SparkSession, path: str) -> DataFrame:
    """Churners per calendar quarter, all years pooled, over all customers."""
    return K.churn_by_quarter_pooled(load_tables(spark, path))


def top_categories(spark: SparkSession, path: str, year: int = 2024, k: int = 5) -> DataFrame:
    """The k categories with the most revenue in a year, in lakhs."""
    return K.top_categories(load_tables(spark, path), year, k)


# ------------------------------------------------------------ dashboard


def kpi_cards(spark: SparkSession, path: str, fy: int = 2024, s: D.Slice = D.DEFAULT_SLICE) -> DataFrame:
    """The five KPI cards of a fiscal year and slice."""
    return D.kpi_cards(load_tables(spark, path), fy, s)


def fiscal_trend(spark: SparkSession, path: str, fy: int = 2024, s: D.Slice = D.DEFAULT_SLICE) -> DataFrame:
    """Twelve fiscal months of revenue, a fiscal year against the one before."""
    return D.fiscal_trend(load_tables(spark, path), fy, s)


def segment_mix(spark: SparkSession, path: str, fy: int = 2024, s: D.Slice = D.DEFAULT_SLICE) -> DataFrame:
    """Each segment's percent of revenue for a fiscal year and slice."""
    return D.segment_mix(load_tables(spark, path), fy, s)


def region_sales(spark: SparkSession, path: str, fy: int = 2024, s: D.Slice = D.DEFAULT_SLICE) -> DataFrame:
    """Revenue in lakhs per region with positive revenue."""
    return D.region_sales(load_tables(spark, path), fy, s)


def fiscal_churn(spark: SparkSession, path: str, fy: int = 2024, s: D.Slice = D.DEFAULT_SLICE) -> DataFrame:
    """Churn percent per fiscal quarter within a slice."""
    return D.fiscal_churn(load_tables(spark, path), fy, s)


def category_sales(spark: SparkSession, path: str, fy: int = 2024, s: D.Slice = D.DEFAULT_SLICE) -> DataFrame:
    """Revenue in lakhs per category for a fiscal year and slice."""
    return D.category_sales(load_tables(spark, path), fy, s)


def segment_drilldown(spark: SparkSession, path: str, fy: int = 2024, s: D.Slice = D.DEFAULT_SLICE) -> DataFrame:
    """The per-segment table of a fiscal year and slice."""
    return D.segment_drilldown(load_tables(spark, path), fy, s)


def slice_cube(spark: SparkSession, path: str, fy: int = 2024) -> DataFrame:
    """Revenue, orders and buyers for every slice of a fiscal year."""
    return D.slice_cube(load_tables(spark, path), fy)


def approx_slice_cube(spark: SparkSession, path: str, fy: int = 2024) -> DataFrame:
    """The slice cube with approximate distinct counts."""
    return D.approx_slice_cube(load_tables(spark, path), fy)


def kpi_display_strings(spark: SparkSession, path: str, fy: int = 2024) -> DataFrame:
    """The KPI cards formatted as the dashboard shows them."""
    return D.kpi_display_strings(load_tables(spark, path), fy)


# ------------------------------------------------------------ sampling


def assign_weighted(spark: SparkSession, path: str) -> DataFrame:
    """A stand-in region per customer, drawn by weight from its key."""
    customers = load_tables(spark, path).customers.select("customer_id")
    return G.assign_weighted(customers, "customer_id")


def assign_uniform(spark: SparkSession, path: str) -> DataFrame:
    """A stand-in order day per order, drawn uniformly from its key."""
    orders = load_tables(spark, path).orders.select("order_id")
    return G.assign_uniform_days(orders, "order_id")


def flag_sample(spark: SparkSession, path: str) -> DataFrame:
    """A hashed churn flag and stand-in churn date per customer."""
    customers = load_tables(spark, path).customers.select("customer_id")
    return G.flag_sample(customers, "customer_id")


def fan_out(spark: SparkSession, path: str) -> DataFrame:
    """Each customer expanded into a drawn number of stand-in order rows."""
    customers = load_tables(spark, path).customers.select("customer_id")
    return G.fan_out(customers, "customer_id")


def sample_per_key(spark: SparkSession, path: str) -> DataFrame:
    """Distinct stand-in products for each order, without a cross join."""
    t = load_tables(spark, path)
    return G.sample_order_lines(t.orders, t.products)


# ------------------------------------------------------------ writing jobs


def ingest_retail_tables(spark: SparkSession, path: str) -> DataFrame:
    """Typed load with quarantine; writes below the shared checkpoint folder."""
    return jobs.ingest_retail_tables(spark, path)


def sql_report_suite(spark: SparkSession, path: str) -> DataFrame:
    """The monthly view and six SQL reports, each written to its folder."""
    return jobs.sql_report_suite(spark, path)


def cleaning_audit(spark: SparkSession, path: str) -> DataFrame:
    """Cleaning for the KPIs, with what each rule removed."""
    return jobs.cleaning_audit(spark, path)


def sales_fact(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned, denormalised sales fact, written as a table."""
    return jobs.sales_fact(spark, path)


def apply_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Schema defaults filled into nulls, with fill counts."""
    return jobs.apply_defaults(spark, path)


def analysis_kpi_run(spark: SparkSession, path: str) -> DataFrame:
    """The full KPI run: audit, fact, headline KPIs and chart tables."""
    return jobs.analysis_kpi_run(spark, path)


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Every dashboard panel and the slice cube for a fiscal year."""
    return jobs.dashboard_refresh(spark, path)


def layout_write(spark: SparkSession, path: str) -> DataFrame:
    """Tables written in year, region/segment and order_id layouts."""
    return jobs.layout_write(spark, path)


def export_report(spark: SparkSession, path: str) -> DataFrame:
    """A report saved as Parquet, CSV and JSON and verified on read-back."""
    return jobs.export_report(spark, path)


# ------------------------------------------------------------ further reports


def order_status_rates(spark: SparkSession, path: str) -> DataFrame:
    """Orders per month by status, with cancellation and return rates."""
    return R.order_status_rates(load_tables(spark, path))


def discount_impact(spark: SparkSession, path: str) -> DataFrame:
    """Revenue given away by discounts per category and year."""
    return R.discount_impact(load_tables(spark, path))


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Share of each registration-month cohort buying in each later month."""
    return R.customer_cohort_retention(load_tables(spark, path))


def late_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Orders per arrival-delay band after the order day."""
    return R.late_arrivals(load_tables(spark, path))


def order_status_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Cancellation and return rates per region and year."""
    return R.order_status_by_region(load_tables(spark, path))


# ------------------------------------------------------------ customers and baskets


def products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    """Every pair of products that share an order, with how much more often than chance."""
    return B.products_bought_together(load_tables(spark, path))


def customer_order_history(spark: SparkSession, path: str) -> DataFrame:
    """Every customer's orders in sequence with running revenue, written for lookup by customer."""
    return jobs.customer_order_history(spark, path)


def customer_value_scores(spark: SparkSession, path: str) -> DataFrame:
    """Buyers scored from 1 to 5 on recency, frequency and spending."""
    return C.customer_value_scores(load_tables(spark, path))


def churn_forecast(spark: SparkSession, path: str, cutoff: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Each active customer's probability to churn in the year after a cutoff day."""
    return C.churn_forecast(load_tables(spark, path), cutoff)


def rolling_year_measures(spark: SparkSession, path: str) -> DataFrame:
    """Per month: revenue to date in the fiscal year, and revenue, orders and buyers of twelve months."""
    return V.rolling_year_measures(load_tables(spark, path))


def revenue_revisions(spark: SparkSession, path: str) -> DataFrame:
    """How each month's revenue grew as late orders arrived."""
    return V.revenue_revisions(load_tables(spark, path))


def revenue_reconciliation(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    """From the SQL reports' revenue of a year to that of the KPIs, rule by rule."""
    return V.revenue_reconciliation(load_tables(spark, path), year)


def merge_duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    """Accounts that share an email merged into one customer, with their orders."""
    return M.merge_duplicate_customers(spark, path)


def conform_labels(spark: SparkSession, path: str) -> DataFrame:
    """One spelling per region, segment, category and order status."""
    return M.conform_labels(spark, path)


def derive_active_flag(spark: SparkSession, path: str) -> DataFrame:
    """Active flags set from churn dates; lists the customers whose flag was wrong."""
    return M.derive_active_flag(spark, path)


def product_repurchase(spark: SparkSession, path: str) -> DataFrame:
    """How many buyers come back for each product, and after how many days."""
    return B.product_repurchase(load_tables(spark, path))


def customer_lifetime_curve(spark: SparkSession, path: str) -> DataFrame:
    """Share of each segment's customers still there after each month since registration."""
    return C.customer_lifetime_curve(load_tables(spark, path))


def revenue_change_drivers(spark: SparkSession, path: str, fiscal_year: int = 2024) -> DataFrame:
    """Each product's change of revenue split into volume, price, discount and range effects."""
    return V.revenue_change_drivers(load_tables(spark, path), fiscal_year)


def incremental_fact_load(spark: SparkSession, path: str) -> DataFrame:
    """The written sales fact kept current quarter by quarter of arrival; counts what each load changed."""
    return fact_load.incremental_fact_load(spark, path)


def customer_clusters(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    """Buyers in natural groups by recency, frequency and spending."""
    return C.customer_clusters(load_tables(spark, path), k)


def sales_forecast(spark: SparkSession, path: str, cutoff: dt.date = forecasts.DEFAULT_CUTOFF) -> DataFrame:
    """Revenue of each product category in the twelve months after a cutoff day."""
    return forecasts.sales_forecast(load_tables(spark, path), cutoff)


def customer_spend_forecast(spark: SparkSession, path: str, cutoff: dt.date = forecasts.DEFAULT_CUTOFF) -> DataFrame:
    """What each known buyer will spend in the year after a cutoff day."""
    return forecasts.customer_spend_forecast(load_tables(spark, path), cutoff)
