"""Dense sequence numbers, as an auto-increment column would assign them.

A global ``row_number()`` window would pull every row into one task. Instead
rows are range-partitioned on the sort keys and sorted inside each partition,
then written to the shared checkpoint folder. Read back from there, each
partition holds a fixed range in a fixed order, so a row's position inside
its partition is stable across re-runs (``monotonically_increasing_id`` packs
the partition index and that position). Each row's number is its position
plus the row count of all partitions before it; the partition counts are one
row per partition, a size bounded by the partition count, and are broadcast.
No second shuffle of the rows is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sources.storage import cut_lineage

_POSITION_BITS = 33


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order_by`` order, without gaps or repeats.

    ``order_by`` must identify rows uniquely (end it with a key) for the
    numbering to be independent of how the data is split.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = cut_lineage(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by))
    packed = F.monotonically_increasing_id()
    placed = ranged.select(
        *df.columns,
        F.shiftright(packed, _POSITION_BITS).alias("_part"),
        (packed - F.shiftleft(F.shiftright(packed, _POSITION_BITS), _POSITION_BITS)).alias("_pos"),
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long").alias(name)
    )
