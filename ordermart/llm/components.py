"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.storage import work_path


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between ids: one row (id, component) for each linked id but the smallest of its component.

    ``component`` is the smallest id that links lead to. Each round first ties
    every node's larger neighbours, then its smaller ones, to its smallest
    neighbour; the number of rounds grows with the logarithm of the longest
    chain. Links stay distributed and each round is written to shared storage.
    Links of an id to itself or to null are ignored. No join sends links to the
    driver: few bytes of a file can hold very many of them, which Spark would
    take for a small table to broadcast.
    """
    spark = links.sparkSession
    run = work_path(spark, "components")

    def written(edges: DataFrame, name: str) -> DataFrame:
        edges.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct(),
        "links",
    )
    before, turn = None, 0
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "component"))).first()
        if mark == before:
            return edges
        before, turn = mark, turn + 1
        both = edges.union(edges.select("component", "id")).toDF("id", "other")
        least = both.groupBy("id").agg(F.least("id", F.min("other")).alias("component"))
        larger = written(
            both.where("other > id").join(least.hint("merge"), "id").select(F.col("other").alias("id"), "component").distinct(),
            f"larger{turn}",
        )
        least = larger.groupBy("id").agg(F.min("component").alias("least"))
        smaller = larger.join(least.hint("merge"), "id").where("component <> least").select("component", "least")
        edges = written(smaller.union(least).toDF("id", "component").distinct(), f"smaller{turn}")
