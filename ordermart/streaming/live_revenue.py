"""Monthly revenue of completed orders, kept current while orders arrive.

Orders arrive as files in a landing folder (in arrival order); order lines
are a static table. The lines are first reduced to one row per order
(line rows and exact revenue) and written once, in a folder per range of
order ids.

* Each micro-batch writes its own orders and reads them back before the join.
  Spark then knows how few they are and opens only the folders of line totals
  in which they fall (dynamic partition pruning, which a streaming side does
  not get).
* The batch's monthly sums go to a folder of their own, and readers add the
  folders up. Nothing that other batches wrote is touched, a repeated batch
  replaces its own sums, and an order arriving late by any amount still counts
  in its own month.
* Offsets live in the checkpoint folder: after a stop, the query resumes from
  the last committed batch without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions import expressions as E
from ordermart.operators.filters import completed_orders
from ordermart.operators.joins import order_line_totals
from ordermart.sources.tables import ORDERS_SCHEMA


ORDER_BUCKET_WIDTH = 1_000_000


def order_bucket(order_id: str = "order_id", width: int = ORDER_BUCKET_WIDTH):
    """The range bucket of an order id: order ids [k x width, (k+1) x width) share bucket k."""
    return F.expr(f"CAST({order_id} DIV {int(width)} AS BIGINT)")


def write_line_totals(items: DataFrame, path: str, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """Per-order line rows and revenue, written once by order bucket; returns it read back."""
    totals = order_line_totals(items).select(
        order_bucket(width=width).alias("order_bucket"),
        "order_id",
        "line_rows",
        F.coalesce("revenue_sum", F.lit(0)).cast(E.MONEY).alias("revenue"),
    )
    totals.repartition("order_bucket").write.mode("overwrite").partitionBy("order_bucket").parquet(path)
    return items.sparkSession.read.parquet(path)


def monthly_revenue(orders: DataFrame, line_totals: DataFrame) -> DataFrame:
    """Completed orders (order_bucket, order_id, status, month) with their line totals, per month."""
    return (
        completed_orders(orders)
        .join(line_totals, ["order_bucket", "order_id"])
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("line_rows").cast("long").alias("lines"),
            F.sum("revenue").cast(E.MONEY).alias("net_revenue"),
        )
    )


def order_keys(orders: DataFrame, width: int = ORDER_BUCKET_WIDTH) -> DataFrame:
    """What the monthly revenue needs to know of each order."""
    return orders.select(
        order_bucket(width=width).alias("order_bucket"), "order_id", "status", E.month_label("order_date").alias("month")
    )


def start_live_revenue(
    spark: SparkSession,
    landing: str,
    line_totals: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    width: int = ORDER_BUCKET_WIDTH,
) -> StreamingQuery:
    """Start the stream from ``landing``; every batch adds its sums below ``output``.

    ``width`` is the bucket width with which ``line_totals`` was written.
    """
    reader = spark.readStream.schema(ORDERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    orders = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = f"{output}/_arrived"
        order_keys(batch, width).write.mode("overwrite").parquet(arrived)
        sums = monthly_revenue(batch.sparkSession.read.parquet(arrived), line_totals)
        sums.coalesce(1).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = orders.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_live_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The monthly table of all batches so far."""
    return (
        spark.read.parquet(output)
        .groupBy("month")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("lines").alias("lines"),
            F.sum("net_revenue").cast(E.MONEY).alias("net_revenue"),
        )
    )


def monthly_revenue_batch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The same monthly table computed in one batch job over whole tables."""
    totals = order_line_totals(items).select(
        order_bucket().alias("order_bucket"),
        "order_id",
        "line_rows",
        F.coalesce("revenue_sum", F.lit(0)).cast(E.MONEY).alias("revenue"),
    )
    return monthly_revenue(order_keys(orders), totals)
