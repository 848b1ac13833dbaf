"""Exact de-duplication against a persistent index of text digests.

The index is a table of one row per distinct text, (digest, keep_id), bucketed
and sorted by digest. New documents are reduced to one row per digest, joined
to the index by a sort-merge anti-join that moves only the new rows, and what
the index did not hold is appended to it. Texts are never compared or shuffled
themselves, only their 32-byte SHA-256 digests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import lower_ascii
from ordermart.sources.storage import work_path


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text in lower case (A-Z only), as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256))


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Registers the index at ``path``, empty if it is new, and returns its table name.

    ``buckets`` must be the number with which the index was first made.
    """
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION :path",
        args={"path": path},
    )
    return name


def deduplicate(docs: DataFrame, index_path: str, buckets: int | None = None) -> DataFrame:
    """Finds each document's exact copies in ``docs`` and in the index, and extends the index.

    Returns one row per row of ``docs``: doc_id, digest, keep_id (the document
    that stays), group_size (copies within ``docs``), kept. A text that the
    index already holds stays with the document named there; otherwise the
    largest doc_id stays. Other columns of ``docs`` are ignored. A null text
    equals an empty one; a null doc_id gives way to any other; rows that repeat
    a doc_id with the same text stay or go together.

    ``buckets`` should grow with the index (about 200 MB a bucket); unset, it is
    the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = work_path(spark, "exact_dedup")
    rows = docs.select("doc_id", text_digest().alias("digest"))
    rows.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ).write.parquet(f"{run}/new")
    new = spark.read.parquet(f"{run}/new")

    index = open_index(spark, index_path, buckets)
    fresh = new.join(spark.table(index).hint("merge"), "digest", "left_anti")
    fresh.select("digest", "keep_id").write.format("parquet").mode("append").bucketBy(
        buckets, "digest"
    ).sortBy("digest").option("path", index_path).saveAsTable(index)

    # Written, so that both sides of the last join are plain shuffles, whose
    # hot digests adaptive execution splits.
    new.select("digest", "group_size").join(spark.table(index), "digest").write.parquet(f"{run}/groups")
    groups = spark.read.parquet(f"{run}/groups")
    return rows.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_copies(docs: DataFrame, index_path: str, buckets: int | None = None) -> DataFrame:
    """``docs`` without the documents that are copies of one that stays; a doc_id names one document."""
    found = deduplicate(docs, index_path, buckets)
    return docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
