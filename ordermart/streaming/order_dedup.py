"""A double-submit-free copy of the orders, kept while orders arrive.

For every (customer_id, order_date) the kept row is the one with the
smallest order_id seen so far; a later arrival with a smaller order_id
replaces it, however late. The stream keeps the current row per key in
Spark's checkpointed state store (``min`` of the whole row, ordered by
order_id first) and, in ``update`` mode, emits the current row of every key
a batch touched.

The kept table is a log of those emissions: batch ``n`` writes its rows to
``<output>/changes/batch_id=n``, replacing that folder if the batch is
re-run after a failure, so the log is exactly-once. Reading takes, per key,
the smallest emitted row, which is the latest state because a key's row only
ever moves to a smaller order_id.

``compact_kept_orders`` folds the log into a snapshot folder named by the
last batch it covers; reads then combine the newest snapshot with only the
later batch folders, so read cost follows the data, not the batch count.
Compaction never deletes anything; log folders covered by a snapshot may be
removed by whoever runs the table.

No watermark is set because arrivals may be late by any amount; the state
therefore holds one row per key. On large data use the RocksDB state store
provider so that state lives on executor disks, not in the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.joins import dedup_orders
from ordermart.sources.tables import ORDERS_SCHEMA

ROW_COLUMNS = ("order_id", "customer_id", "order_date", "status", "loaded_at")


def kept_orders_stream(orders: DataFrame) -> DataFrame:
    """The streaming aggregate of the smallest order per customer and day."""
    kept = orders.groupBy("customer_id", "order_date").agg(
        F.min(F.struct("order_id", "status", "loaded_at")).alias("_kept")
    )
    return kept.select(
        F.col("_kept.order_id").alias("order_id"),
        "customer_id",
        "order_date",
        F.col("_kept.status").alias("status"),
        F.col("_kept.loaded_at").alias("loaded_at"),
    )


def start_order_dedup(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the dedup stream from ``landing``, logging changes below ``output``."""
    reader = spark.readStream.schema(ORDERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    orders = reader.parquet(landing)
    changes = f"{output.rstrip('/')}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    writer = (
        kept_orders_stream(orders)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _listed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers n of the completed sub-folders ``<prefix>=n`` of ``folder``.

    A folder counts once its write committed (it holds ``_SUCCESS``), so a
    batch or snapshot caught mid-write is neither read nor compacted.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith(prefix + "=") and fs.exists(done):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _kept_sources(spark: SparkSession, output: str) -> DataFrame:
    root = output.rstrip("/")
    snapshots = _listed(spark, f"{root}/snapshot", "upto")
    upto = snapshots[-1] if snapshots else -1
    batches = [b for b in _listed(spark, f"{root}/changes", "batch_id") if b > upto]
    paths = [f"{root}/changes/batch_id={b}" for b in batches]
    if snapshots:
        paths.append(f"{root}/snapshot/upto={upto}")
    if not paths:
        return spark.createDataFrame([], ORDERS_SCHEMA)
    return spark.read.schema(ORDERS_SCHEMA).parquet(*paths).select(*ROW_COLUMNS)


def read_kept_orders(spark: SparkSession, output: str) -> DataFrame:
    """The kept orders: per key, the smallest row of the newest snapshot and later batches."""
    return dedup_orders(_kept_sources(spark, output))


def compact_kept_orders(spark: SparkSession, output: str) -> int:
    """Write the kept orders as ``<output>/snapshot/upto=<last batch>``; returns that batch id.

    Safe to run while the stream runs: the snapshot covers only batch
    folders completed when it started, later batches are read on top, and a
    snapshot counts only once its own write completed.
    """
    root = output.rstrip("/")
    batches = _listed(spark, f"{root}/changes", "batch_id")
    if not batches:
        return -1
    last = batches[-1]
    snapshots = _listed(spark, f"{root}/snapshot", "upto")
    upto = snapshots[-1] if snapshots else -1
    paths = [f"{root}/changes/batch_id={b}" for b in batches if upto < b <= last]
    if snapshots:
        paths.append(f"{root}/snapshot/upto={upto}")
    rows = spark.read.schema(ORDERS_SCHEMA).parquet(*paths).select(*ROW_COLUMNS)
    dedup_orders(rows).write.mode("overwrite").parquet(f"{root}/snapshot/upto={last}")
    return last
