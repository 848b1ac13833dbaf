"""Physical layouts for date, key, region and segment access, and report sinks.

* Orders are partitioned by ``order_year`` so a year filter reads only that
  year's folder (partition pruning).
* Customers are partitioned by region and segment. Spark stores a null and
  an empty string partition value alike, and some file systems fold case, so
  the folders are named by an encoded key (``region_key``/``segment_key``)
  while the stored values stay untouched in the data files. Filtering on the
  keys (see ``customer_partition_filter``) prunes to one folder.
* Lines are bucketed and sorted by ``order_id`` so joins to orders on that
  key can skip the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_KEY = "~null"


def partition_key(col: str | Column) -> Column:
    """A folder-safe, case-preserving, null-distinguishing key of a text value.

    Hex of the UTF-8 bytes, prefixed so that the empty string and null differ.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(NULL_KEY)).otherwise(F.concat(F.lit("v"), F.hex(F.encode(c, "UTF-8"))))


def partition_key_value(value: str | None) -> str:
    """The partition key of one value, computed on the client for filters."""
    if value is None:
        return NULL_KEY
    return "v" + value.encode("utf-8").hex().upper()


def write_orders_by_year(orders: DataFrame, path: str) -> None:
    """Orders partitioned by the calendar year of order_date.

    Rows are range-partitioned on (order_date, order_id), a unique key, so
    each task writes a contiguous date range into one or two year folders,
    and a day or account holding many orders still splits evenly.
    """
    (
        orders.withColumn("order_year", F.year("order_date"))
        .repartitionByRange("order_date", "order_id")
        .sortWithinPartitions("order_date", "order_id")
        .write.mode("overwrite")
        .partitionBy("order_year")
        .parquet(path)
    )


def write_customers_by_region_segment(customers: DataFrame, path: str) -> None:
    """Customers partitioned by encoded region and segment keys.

    Range partitioning on (region key, segment key, customer_id) gives each
    task a contiguous run of folders, so few files are written per folder,
    and a region holding most customers still splits by customer_id.
    """
    keyed = customers.withColumns(
        {"region_key": partition_key("region"), "segment_key": partition_key("segment")}
    )
    (
        keyed.repartitionByRange("region_key", "segment_key", "customer_id")
        .write.mode("overwrite")
        .partitionBy("region_key", "segment_key")
        .parquet(path)
    )


ANY = object()


def read_customers_layout(
    spark: SparkSession, path: str, region: str | None | object = ANY, segment: str | None | object = ANY
) -> DataFrame:
    """Customers as written; a region or segment (null included) opens only its own folders."""
    rows = spark.read.parquet(path)
    for key, value in (("region_key", region), ("segment_key", segment)):
        if value is not ANY:
            rows = rows.where(F.col(key) == F.lit(partition_key_value(value)))
    return rows.drop("region_key", "segment_key")


def customer_partition_filter(region: str | None, segment: str | None = None) -> Column:
    """A filter on the folder keys that prunes to the given region (and segment)."""
    cond = F.col("region_key") == F.lit(partition_key_value(region))
    if segment is not None:
        cond = cond & (F.col("segment_key") == F.lit(partition_key_value(segment)))
    return cond


# About 128 MB of lines in Parquet.
LINES_PER_BUCKET = 8_000_000


def write_lines_bucketed(
    items: DataFrame, path: str, table_name: str, buckets: int | None = None
) -> None:
    """Lines bucketed and sorted by order_id, as an external catalog table.

    Hash-partitioning by order_id into the bucket count first (the same hash
    as bucketing) makes each task write exactly one bucket file instead of a
    file per bucket per task. All lines of one order share a bucket, which is
    the point of the layout: joins to orders on order_id need no shuffle.
    Unless given, the bucket count follows the number of lines.
    """
    buckets = buckets or max(8, math.ceil(items.count() / LINES_PER_BUCKET))
    (
        items.repartition(buckets, "order_id")
        .write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, "order_id")
        .sortBy("order_id")
        .saveAsTable(table_name)
    )


FORMATS = ("parquet", "csv", "json")

# CSV options that keep values exactly: no trimming of outer spaces, UTF-8,
# and nulls written as the token \N so that an empty string ("") reads back
# as an empty string rather than as null.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": CSV_NULL,
}


def export_report(df: DataFrame, path: str, fmt: str) -> None:
    """Write a report as Parquet, CSV (with a header) or JSON, replacing old output."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "true").json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_report(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Read an exported report back with its schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def write_layout(t, path: str, lines_table: str, buckets: int | None = None) -> dict[str, str]:
    """Write all three layouts below ``path``; returns the folder of each table.

    ``t`` is a ``RetailTables`` bundle; ``lines_table`` names the bucketed
    catalog table of the lines.
    """
    root = path.rstrip("/")
    folders = {
        "store_orders": f"{root}/store_orders",
        "customers": f"{root}/customers",
        "order_items": f"{root}/order_items",
    }
    write_orders_by_year(t.orders, folders["store_orders"])
    write_customers_by_region_segment(t.customers, folders["customers"])
    write_lines_bucketed(t.order_items, folders["order_items"], lines_table, buckets)
    return folders
