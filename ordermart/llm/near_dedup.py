"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

A document is the set of its word shingles. Its MinHash samples serve twice:
in bands, whose equal values bring similar documents together, and folded into
an odd sketch, a bitmap in which each sample flips one bit. The bits in which
two sketches differ estimate how many samples differ, most precisely for very
similar sets, so that unlikely pairs are dropped before any text is read. The
pairs that remain are confirmed on their full sets.

No group is ever expanded into all its pairs. Equal sets first become one
document. In each band's group, everyone is then compared with its hub only, the
member that meets most others in all its groups: copies of one text, each changed
in its own places, resemble that text more than each other. What is still not
connected to the hub's component afterwards is compared with the group's members
in other components, which completes the search: a pair within one component adds
nothing to the result. Most of these documents differ from all others by shingles
of their own. No two sets have more in common than either shares with any document
at all, which rules out pairs, and whole documents, before they meet. Similar
documents share several bands and are compared in the first of them only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordermart.llm.components import components
from ordermart.llm.text import parts, split_words
from ordermart.sources.storage import work_path

# MinHash samples: all go into the sketch, the first BANDS x ROWS also into bands.
SAMPLES, BANDS, ROWS = 480, 24, 5
SKETCH_BITS = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its shingles.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    all_words, text_of = split_words(texts)
    coded = all_words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    of_word = pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]
    lengths = np.bincount(text_of, minlength=len(texts))
    count = max(len(of_word) - words + 1, 0)
    shingles = np.zeros(count, np.uint64)
    for i in range(words):
        shingles = _mixed(shingles + of_word[i : i + count])
    sets, start = [], 0
    for length in lengths.tolist():
        if length >= words:
            sets.append(np.unique(shingles[start : start + length - words + 1]))
        elif length:
            whole = np.array([length], np.uint64)
            for i in range(start, start + length):
                whole = _mixed(whole + of_word[i : i + 1])
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
        start += length
    return sets


def _signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash samples of a non-empty set, one per factor."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 128):
        np.minimum(least, (hashes[i : i + 128, None] * FACTORS).min(axis=0), out=least)
    return least


def _describe(texts: pa.Array, words: int) -> pa.StructArray:
    order = np.arange(len(FACTORS), dtype=np.uint64)
    rows = []
    for hashes in shingle_sets(texts, words):
        if not len(hashes):
            rows.append((0, None, None, None))
            continue
        samples = _signature(hashes)
        same_set = np.array([_mixed(hashes).sum(), _mixed(hashes ^ MIX).sum()])
        bands = np.arange(BANDS, dtype=np.uint64)
        for column in samples[: BANDS * ROWS].reshape(BANDS, ROWS).T:
            bands = _mixed(bands + column)
        flips = np.bincount((_mixed(samples + order * MIX) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
        sketch = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
        rows.append((len(hashes), same_set.view(np.int64), bands.view(np.int64), sketch))
    sizes, *arrays = zip(*rows) if rows else ((), (), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), *(pa.array(a, pa.list_(pa.int64())) for a in arrays)],
        ["n_shingles", "same_set", "bands", "sketch"],
    )


@lru_cache(maxsize=8)
def most_differing_bits(similarity: float, trials: int = 4000) -> int:
    """Sketch bits in which two sets of that similarity differ at most, but for one pair in some thousands."""
    random = np.random.default_rng(3)
    differing = random.binomial(SAMPLES, 1 - similarity, trials)
    flips = [np.bincount(random.integers(0, SKETCH_BITS, 2 * n), minlength=SKETCH_BITS) & 1 for n in differing]
    bits = np.sum(flips, axis=1)
    return math.ceil(bits.mean() + 3.5 * bits.std())


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(left), 500):
            for a, b in zip(*(shingle_sets(side.slice(i, 500), words) for side in (left, right))):
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    a, b = (texts.toDF(side, f"text_{side}") for side in "ab")
    joined = pairs.join(a, "a").join(b, "b")
    return joined.where(F.arrow_udf(similar, "boolean")("text_a", "text_b")).select("a", "b")


def _common_shingles(texts: DataFrame, words: int) -> DataFrame:
    """For each text: the size of its shingle set, and how many of these shingles (common) other texts have too."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in parts(batch["text"], 1 << 20):  # small slices, as a set takes more memory than its text
                sets = shingle_sets(part, words)
                of = np.repeat(np.arange(done, done + len(part)), [len(found) for found in sets])
                hashes = pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(of, pa.int64())), hashes], ["doc_id", "shingle"])
                done += len(part)

    shape = StructType([texts.schema["doc_id"], StructField("shingle", LongType())])
    held = texts.select("doc_id", "text").mapInArrow(shingles, shape)
    own = held.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1")
    own = own.groupBy("doc_id").agg(F.count("*").alias("own"))
    sizes = held.groupBy("doc_id").agg(F.count("*").alias("size"))
    return sizes.join(own, "doc_id", "left").select("doc_id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links, itself included) and kept (whether it is
    that document). A null or blank text has no shingles and no links. Rows that
    repeat a doc_id count as one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    run = work_path(spark, "near_dedup")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    def describe(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_describe(part, words) for part in parts(texts)])

    shape = "struct<n_shingles: long, same_set: array<long>, bands: array<long>, sketch: array<long>>"
    described = written(docs.select("doc_id", F.arrow_udf(describe, shape)("text").alias("d")).select("doc_id", "d.*"), "sets")

    # One document stands for all with the same set.
    sets = described.where("n_shingles > 0")
    first = written(sets.groupBy("same_set").agg(F.min("doc_id").alias("first")), "first")
    single = sets.join(first, (F.col("doc_id") == F.col("first")) & (sets.same_set == first.same_set), "left_semi")
    single = single.dropDuplicates(["doc_id"])
    keys = single.select("doc_id", F.posexplode("bands").alias("nth", "band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = written(keys.join(shared, "band"), "members")
    ids = members.select("doc_id").distinct()
    texts = written(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    sketches = written(single.select("doc_id", "sketch", "bands").join(ids, "doc_id", "left_semi"), "sketches")

    limit = most_differing_bits(percent / 100)
    differing = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64))

    def likely(pairs: DataFrame) -> DataFrame:
        a, b = (sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
        return pairs.join(a, "a").join(b, "b").where(differing <= limit).select("a", "b")

    company = members.groupBy("doc_id").agg((-F.sum("size")).alias("company"))
    hubs = members.join(company, "doc_id").groupBy("band").agg(F.min(F.struct("company", "doc_id")).doc_id.alias("hub"))
    members = written(members.join(hubs, "band"), "grouped_members")
    to_hub = members.where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = written(_confirmed(likely(to_hub), texts, words, percent), "links")
    found = components(links)

    # Groups with members outside the component of their hub.
    part = found.toDF("doc_id", "part")
    placed = members.join(part, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    main = F.max(F.when(F.col("doc_id") == F.col("hub"), F.col("part"))).alias("main")
    mixed = placed.groupBy("band").agg(main, F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    placed = written(placed.join(mixed.select("band", "main"), "band").select("band", "nth", "doc_id", "part", "main"), "placed")
    common = written(_common_shingles(texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), words), "common")
    placed = placed.join(common.where(100 * F.col("common") >= percent * F.col("size")), "doc_id").join(sketches, "doc_id")
    placed = written(placed, "linkable")

    columns = ("nth", "doc_id", "part", "size", "common", "sketch", "bands")
    side = lambda rows, n, *more: rows.select("band", *more, *[F.col(c).alias(f"{c}_{n}") for c in columns])
    earlier = [F.slice(f"bands_{n}", F.lit(1), F.col("nth_a")) for n in "ab"]
    enough = (100 + percent) * F.least("common_a", "common_b") >= percent * (F.col("size_a") + F.col("size_b"))
    apart = (F.col("part_b") == F.col("main")) | (F.col("part_b") < F.col("part_a"))
    across = (
        side(placed.where("part <> main"), "a", "main")
        .join(side(placed, "b"), "band")
        .where(apart & enough & (differing <= limit) & ~F.arrays_overlap(*earlier))
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
        .distinct()
        .join(to_hub, ["a", "b"], "left_anti")
    )
    links = links.union(_confirmed(across, texts, words, percent))
    found = written(components(links), "components")

    grouped = first.join(found, F.col("first") == F.col("id"), "left").select(
        "same_set", F.coalesce("component", "first").alias("component_id")
    )
    grouped = written(grouped, "grouped")
    return described.join(grouped, "same_set", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; a doc_id names one document."""
    found = near_duplicates(docs, words, percent)
    return docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
