"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document's expected number of
copies is its source's target over its source's size; the whole part is taken
for certain, and the rest p is an inclusion probability. Documents are then
ranked by their random odds u / (1 - u) over their inclusion odds p / (1 - p),
and the first ones whose words fill what is left of the target get one more
copy. u comes from a hash of the doc_id, so a rerun takes the same documents.

The cut-off rank of a source is found from a histogram of ranks and the
documents of one histogram bin; no source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.text import word_count
from ordermart.sources.storage import work_path

RANK_BINS = 1 << 14


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, max_copies: float = 2.0
) -> DataFrame:
    """Adds ``target`` to one row per source of (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    ``budget`` times all words by them. No source gets more than ``max_copies``
    times its size; what it cannot take is shared among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    rows = rows.withColumn("_cap", F.col("source_size") * float(max_copies))
    # Filling all sources at one rate per weight, those with the least room per
    # weight are full first. The final rate is the highest of the rates at which
    # each source would share what the fuller ones before it have left.
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    words = F.sum("source_size").over(everything) * float(budget)
    left = words - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    rows = rows.withColumn("_rate", left / F.sum("_weight").over(onward))
    target = F.least(F.col("_cap"), F.col("_weight") * F.max("_rate").over(everything))
    return rows.select("source", "source_size", target.alias("target"))


def _pareto_rank(doc_id: Column, share: Column, preference: Column, seed: int) -> Column:
    """Random odds over inclusion odds, as a number in (0, 1)."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12).cast("double") + 0.5) / float(1 << 52)
    odds = share / (1 - share) * preference
    return u / (u + odds * (1 - u))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_copies: float = 2.0,
    preference: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Returns doc (a struct of all columns of ``docs``), size (words),
    source_size, target (words of its source) and copies. ``preference`` names
    a column of positive numbers that multiply a document's inclusion odds
    within its source; null or unset is 1. A null source is a source of its own,
    a null text has no words, and rows that repeat a doc_id share one draw.
    """
    spark = docs.sparkSession
    run = work_path(spark, "mixing")
    favour = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    measured = docs.select("doc_id", "source", word_count("text").alias("size"), favour.alias("favour"))
    measured.write.parquet(f"{run}/sizes")
    sizes = spark.read.parquet(f"{run}/sizes")

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per_word = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    source_targets(totals, weights, budget, max_copies).select(
        "source",
        "source_size",
        "target",
        F.floor(per_word).alias("certain"),
        (per_word - F.floor(per_word)).alias("share"),
    ).write.parquet(f"{run}/targets")
    targets = spark.read.parquet(f"{run}/targets").withColumnRenamed("source", "of_source")
    same_source = F.col("source").eqNullSafe(F.col("of_source"))

    # The open part of each target, from the histogram bin in which it is reached.
    rank = _pareto_rank(F.col("doc_id"), F.col("share"), F.col("favour"), seed)
    ranked = sizes.join(targets, same_source).where("share > 0").select(
        "of_source", "size", rank.alias("rank"), F.floor(rank * RANK_BINS).alias("bin"),
        (F.col("share") * F.col("source_size")).alias("open"),
    )
    in_order = Window.partitionBy("of_source").orderBy("bin")
    reached = (
        ranked.groupBy("of_source", "bin")
        .agg(F.sum("size").alias("words"), F.first("open").alias("open"))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .where("before <= open AND open < before + words")
        .select(F.col("of_source").alias("cut_source"), F.col("bin").alias("cut_bin"), "before")
    )
    in_bin = Window.partitionBy("cut_source").orderBy("rank")
    cuts = (
        ranked.join(reached, F.col("of_source").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("cut_bin")))
        .withColumn("middle", F.col("before") + F.sum("size").over(in_bin) - F.col("size") / 2)
        .groupBy("cut_source", "cut_bin")
        .agg(F.max(F.when(F.col("middle") <= F.col("open"), F.col("rank"))).alias("last"))
        .select("cut_source", F.coalesce("last", F.col("cut_bin") / RANK_BINS).alias("cut"))
    )
    targets.join(cuts, F.col("of_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source").write.parquet(
        f"{run}/cuts"
    )

    chosen = docs.select(
        F.struct("*").alias("doc"),
        F.col("doc_id").alias("_id"),
        "source",
        word_count("text").alias("size"),
        favour.alias("favour"),
    ).join(spark.read.parquet(f"{run}/cuts"), same_source)
    rank = _pareto_rank(F.col("_id"), F.col("share"), F.col("favour"), seed)
    # Without a cut, the source's documents with an open share are all taken.
    extra = (F.col("share") > 0) & (rank <= F.coalesce("cut", F.lit(1.0)))
    return chosen.select(
        "doc", "size", "source_size", "target", (F.col("certain") + extra.cast("long")).alias("copies")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each taken document, repeated as often as it is taken."""
    return mix(docs, **settings).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("_copy")
    ).select("doc.*")
