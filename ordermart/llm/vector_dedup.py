"""Near-duplicate embeddings by counting collisions on many one-dimensional projections.

Vectors are projected on many random directions. A vector takes part in the few
projections in which it lies furthest out, where others are rare. Each of these
is sorted, and two vectors collide in it if they lie within a window of each
other. Pairs with enough collisions are verified by their cosine. The count that
is enough is calibrated on random pairs that are just similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import components
from ordermart.sources.storage import work_path

LEAST_PROJECTIONS, TAKES_PART = 4096, 12
# Vectors for each projection, in a large table: TAKES_PART times as many then meet in one.
VECTORS_EACH = 16
BLOCK = 512
# Projected values that a task holds at a time.
VALUES = 1000 * LEAST_PROJECTIONS


def projections_for(vectors: int) -> int:
    """A power of two that grows with the table, so that as many vectors meet in a projection of any table."""
    return max(LEAST_PROJECTIONS, 1 << (vectors // VECTORS_EACH).bit_length() >> 1)


@lru_cache(maxsize=2)
def directions(size: int, projections: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, projections), dtype=np.float32)


def outermost(vectors: np.ndarray, projections: int) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors: their TAKES_PART projections with the largest values, and these values."""
    most = max(1, VALUES // projections)
    if len(vectors) > most:
        slices = [outermost(vectors[at : at + most], projections) for at in range(0, len(vectors), most)]
        return tuple(map(np.concatenate, zip(*slices)))
    values = vectors.astype(np.float32) @ directions(vectors.shape[1], projections)
    which = np.sort(np.argpartition(values, -TAKES_PART, axis=1)[:, -TAKES_PART:], axis=1)
    return which, np.take_along_axis(values, which, axis=1)


def window(similarity: float) -> float:
    """Three standard deviations of the distance between two such vectors' projections."""
    return 3 * float(np.sqrt(2 - 2 * similarity))


def collisions(which_a, values_a, which_b, values_b, width: float) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of rows: the number of projections in which both lie within a window, and the first of them."""
    same = (which_a[:, :, None] == which_b[:, None, :]) & (np.abs(values_a[:, :, None] - values_b[:, None, :]) <= width)
    hits = same.any(axis=2)
    return hits.sum(axis=1), which_a[np.arange(len(hits)), hits.argmax(axis=1)]


@lru_cache(maxsize=8)
def enough_collisions(size: int, similarity: float, projections: int, recall: float = 0.995, pairs: int = 2000) -> int:
    """The largest count that still finds this share of the pairs with exactly that cosine."""
    random = np.random.default_rng(1)
    a, b = random.standard_normal((2, pairs, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    b = similarity * a + np.sqrt(1 - similarity**2) * b
    found, _ = collisions(*outermost(a, projections), *outermost(b, projections), window(similarity))
    return max(1, int(np.quantile(found, 1 - recall, method="lower")))


def _linked(similarity: float, projections: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by("value")
        projection, low, high = (table.column(c)[0].as_py() for c in ("projection", "low", "high"))
        size = table.column("size")[0].as_py()
        column = lambda name: table.column(name).combine_chunks()
        ids, values, block = (column(c).to_numpy() for c in ("vec_id", "value", "block"))
        matrix = lambda name, kind: column(name).flatten().to_numpy().astype(kind).reshape(len(ids), -1)
        vectors, which, at = matrix("vector", np.float64), matrix("which", np.min_scalar_type(projections)), matrix("at", np.float32)
        width, least = window(similarity), enough_collisions(size, similarity, projections)
        ends = np.searchsorted(values, values + np.float32(width), side="right")
        for start in range(0, len(ids), 64):
            count = ends[start : start + 64] - np.arange(start, min(start + 64, len(ids))) - 1
            a = np.repeat(np.arange(start, start + len(count)), count)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            asked = (low == high) | (block[a] != block[b])
            a, b = a[asked], b[asked]
            times, first = collisions(which[a], at[a], which[b], at[b], width)
            # A pair that meets in several projections is verified in the first.
            asked = (times >= least) & (first == projection)
            a, b = a[asked], b[asked]
            close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= similarity
            if close.any():
                yield pa.record_batch({"a": ids[a[close]], "b": ids[b[close]]})

    return find


def near_vectors(embeddings: DataFrame, similarity: float = 0.95) -> DataFrame:
    """Links vectors with a cosine of ``similarity`` or more and groups them.

    Returns one row per row of ``embeddings`` (vec_id, embedding): vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable, itself included) and kept (whether it is that vector). Vectors
    that are null, empty or zero, or hold nulls or non-finite numbers, link with
    nothing; nor do vectors of different length. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    run = work_path(spark, "vector_dedup")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    values = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    rows = embeddings.select("vec_id", "embedding", F.when(usable, F.sha2(F.to_json(F.struct("embedding")), 256)).alias("same"), norm.alias("norm"))
    # One vector stands for all that are equal to it.
    single = written(
        rows.where("same IS NOT NULL").groupBy("same").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first(F.struct("embedding", "norm")).alias("v")
        ),
        "single",
    )
    projections = projections_for(single.count())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("size").to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                for at in range(0, part.num_rows, 1000):
                    some = part.slice(at, 1000)
                    which, at_value = outermost(some.column("vector").flatten().to_numpy().reshape(-1, int(size)), projections)
                    listed = lambda m: pa.array(list(m))
                    yield pa.record_batch(
                        [some.column("vec_id"), some.column("size"), some.column("vector"), listed(which.astype(np.int32)), listed(at_value)],
                        ["vec_id", "size", "vector", "which", "at"],
                    )

    unit = F.transform("v.embedding", lambda x: x.cast("double") / F.col("v.norm"))
    projected = single.select("vec_id", F.size("v.embedding").alias("size"), unit.alias("vector")).mapInArrow(
        project, "vec_id long, size int, vector array<double>, which array<int>, at array<float>"
    )
    projected = written(projected, "projected")
    entries = projected.select("*", F.explode(F.arrays_zip("which", "at")).alias("e")).select(
        "vec_id", "size", "vector", "which", "at", F.col("e.which").alias("projection"), F.col("e.at").alias("value")
    )
    # A projection with many vectors is compared block by block.
    crowd = written(entries.groupBy("size", "projection").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "crowd")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    entries = entries.join(crowd, ["size", "projection"]).withColumn("block", block)
    entries = entries.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with"))
    entries = entries.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with", "blocks")
    links = written(
        entries.groupBy("size", "projection", "low", "high").applyInArrow(_linked(similarity, projections), "a long, b long"), "links"
    )

    # Links and vectors are never broadcast: their files are small for the rows that they hold.
    copies = single.select(F.col("vec_id").alias("b"), "copies").hint("merge")
    both = links.union(links.select("b", "a"))
    counted = both.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("linked"))
    found = (
        single.join(counted.hint("merge"), F.col("vec_id") == F.col("a"), "left")
        .join(components(links).hint("merge"), F.col("vec_id") == F.col("id"), "left")
        .select("same", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "same").join(written(found, "found").hint("merge"), "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
