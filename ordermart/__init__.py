"""ordermart: retail order analytics as Spark DataFrame jobs.

The package turns four raw retail tables (customers, products, order headers and
order lines) into cleaned tables, data-quality findings, SQL-style reports,
KPI series and dashboard datasets. Every operator is a function from DataFrames
to a DataFrame built from Spark's own functions, so Catalyst plans, prunes and
pushes down the work and Spark partitions and shuffles it.

Sub-packages:

* ``sources``   - reading the tables with declared types, views, layouts, sinks
* ``functions`` - column expressions: revenue, rounding, calendars, display text
* ``operators`` - filters, joins, measures, data-quality checks, sampling
* ``plans``     - the reports, KPIs, dashboard panels and multi-step jobs
* ``streaming`` - Structured Streaming jobs over arriving orders
"""

from ordermart.sources.tables import RetailTables, load_tables

__all__ = ["RetailTables", "load_tables"]
