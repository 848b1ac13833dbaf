"""Reading the four retail tables with their declared types.

The canonical model is customers 1-n orders 1-n order lines n-1 products.
Order headers are stored as ``store_orders`` and lines as ``order_items``.
``load_tables`` returns lazy DataFrames: nothing is read until an action, and
Catalyst prunes columns and pushes filters into the Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("registration_dt", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("churn_dt", T.DateType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("cost_price", T.DecimalType(10, 2)),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("discount_pct", T.DecimalType(5, 2)),
    ]
)

# Stored table name -> declared schema.
TABLE_SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "store_orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
}

# Other names of the same tables and columns in older exports.
TABLE_ALIASES = {"order_items": "items"}
COLUMN_ALIASES = {"customers": {"reg_date": "registration_dt"}}


@dataclass(frozen=True)
class RetailTables:
    """The four input tables as lazy DataFrames with declared types.

    ``line_totals`` may hold the written totals per order of ``order_items``, for
    jobs in which several reports need them.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    line_totals: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    def as_dict(self) -> dict[str, DataFrame]:
        """Tables under their stored names."""
        return {
            "customers": self.customers,
            "products": self.products,
            "store_orders": self.orders,
            "order_items": self.order_items,
        }


# Columns that no measure or rule of the sales reports depends on.
OPTIONAL_COLUMNS = {"name", "email", "loaded_at"}


def conformed_columns(df: DataFrame, table: str) -> list[Column]:
    """Columns of ``df`` cast to the declared schema of ``table``.

    Known aliases are read under their canonical names. A missing column is an
    error, except for descriptive ones (``OPTIONAL_COLUMNS``), which become nulls.
    """
    schema = TABLE_SCHEMAS[table]
    aliases = {new: old for old, new in COLUMN_ALIASES.get(table, {}).items()}
    cols = []
    for field in schema.fields:
        source = field.name if field.name in df.columns else aliases.get(field.name)
        if source in df.columns:
            cols.append(F.col(source).cast(field.dataType).alias(field.name))
        elif field.name not in OPTIONAL_COLUMNS:
            raise ValueError(f"table {table} has no column {field.name}")
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return cols


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rename known aliases and cast every column to its declared type.

    Casts that are already the declared type are removed by the optimizer, so
    a conforming Parquet file is scanned as stored.
    """
    return df.select(*conformed_columns(df, table))


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one stored table ``<path>/<table>.parquet``, or its alias if there is none, with declared types."""
    root = path.rstrip("/")
    try:
        stored = spark.read.parquet(f"{root}/{table}.parquet")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND" or table not in TABLE_ALIASES:
            raise
        stored = spark.read.parquet(f"{root}/{TABLE_ALIASES[table]}.parquet")
    return conform(stored, table)


def load_tables(spark: SparkSession, path: str) -> RetailTables:
    """Scan the four tables below ``path`` with their declared types."""
    return RetailTables(
        customers=read_table(spark, path, "customers"),
        products=read_table(spark, path, "products"),
        orders=read_table(spark, path, "store_orders"),
        order_items=read_table(spark, path, "order_items"),
    )


def tables_from_frames(frames: dict[str, DataFrame]) -> RetailTables:
    """Bundle already-loaded DataFrames, conforming them to the declared types."""
    return RetailTables(
        customers=conform(frames["customers"], "customers"),
        products=conform(frames["products"], "products"),
        orders=conform(frames["store_orders"], "store_orders"),
        order_items=conform(frames["order_items"], "order_items"),
    )


def register_views(t: RetailTables, monthly_view: bool = True) -> None:
    """Make the tables, and the monthly revenue view, queryable by name in SQL."""
    for name, df in t.as_dict().items():
        df.createOrReplaceTempView(name)
    if monthly_view:
        from ordermart.plans.reports import monthly_revenue_view

        monthly_revenue_view(t).createOrReplaceTempView("monthly_revenue_view")
