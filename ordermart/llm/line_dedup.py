"""Removal of lines that other documents already hold, by two Bloom filters.

Menus, licence texts and footers repeat from document to document, while most
lines occur only once. Tasks note the keys of their lines in a filter for lines
seen once and in another for lines seen twice; the filters of all tasks are then
merged, piece by piece. Only lines that the second filter suspects are shuffled,
as digests, to confirm that they repeat and to find the first document holding
each. Documents without a suspect never leave their task.

A filter forgets nothing, so no repeat is missed. If the lines outnumber its
bits, more lines are suspected and confirmed in vain; the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import parts
from ordermart.sources.storage import work_path

# Each filter has this many bits (16 MB), of which a line sets PROBES.
FILTER_BITS, PROBES = 1 << 27, 4
# Bytes of a filter that are merged at a time.
PIECE = 1 << 15


class Lines:
    """The lines of a batch of texts on end, and the digests of their keys.

    A line's key is the line without white space at its ends, in lower case
    (A-Z). ``key`` holds each line's place among the distinct ``digests``, or -1
    if its key has fewer than ``least`` characters.
    """

    def __init__(self, texts: pa.Array, least: int):
        split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        self.lines = split.flatten()
        self.count = pc.list_value_length(split).to_numpy()
        self.text = np.repeat(np.arange(len(texts)), self.count)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines))
        keys = pc.if_else(pc.greater_equal(pc.utf8_length(keys), least), keys, None).dictionary_encode()
        self.key = pc.fill_null(keys.indices, -1).to_numpy()
        distinct = keys.dictionary.cast(pa.binary()).to_pylist()
        self.digests = [hashlib.blake2b(key, digest_size=16).digest() for key in distinct]

    def per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct keys: the numbers of the texts and of the keys."""
        width = max(len(self.digests), 1)
        long_enough = self.key >= 0
        return np.divmod(np.unique(self.text[long_enough] * width + self.key[long_enough]), width)


def _probes(digests: list[bytes], bits: int) -> np.ndarray:
    """The bits that each digest sets; ``bits`` is a power of two."""
    first, step = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
    turns = np.arange(PROBES, dtype=np.uint64)
    return ((first[:, None] + turns * (step | np.uint64(1))[:, None]) & np.uint64(bits - 1)).astype(np.int64)


def _set(bitmap: np.ndarray, probes: np.ndarray) -> None:
    places = probes.ravel()
    np.bitwise_or.at(bitmap, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


def _holds(bitmap: np.ndarray, probes: np.ndarray) -> np.ndarray:
    return ((bitmap[probes >> 3] >> (probes & 7).astype(np.uint8)) & 1).all(axis=1)


def seen_twice(docs: DataFrame, least: int, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of keys that two or more texts hold; it may hold others, but lacks none."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, bits // 8), np.uint8)
        for batch in batches:
            for part in parts(batch.column(0)):
                lines = Lines(part, least)
                if lines.digests:
                    probes = _probes(lines.digests, bits)
                    texts = np.bincount(lines.per_text()[1], minlength=len(probes))
                    _set(twice, probes[(texts > 1) | _holds(once, probes)])
                    _set(once, probes)
        for at in range(0, len(once), PIECE):
            if once[at : at + PIECE].any():
                both = [pa.array([bitmap[at : at + PIECE].tobytes()]) for bitmap in (once, twice)]
                yield pa.record_batch([pa.array([at]), *both], ["at", "once", "twice"])

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = twice = np.uint8(0)
        for batch in batches:
            for more, again in zip(batch.column("once"), batch.column("twice")):
                more, again = (np.frombuffer(bitmap.as_buffer(), np.uint8) for bitmap in (more, again))
                once, twice = once | more, twice | again | (once & more)
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([twice.tobytes()])], ["at", "twice"])

    # As many filters as tasks run at once, not one for each part of the input.
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    noted = docs.select("text").coalesce(tasks).mapInArrow(note, "at long, once binary, twice binary")
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in noted.groupBy("at").applyInArrow(merge, "at long, twice binary").toLocalIterator():
        bitmap[row.at : row.at + PIECE] = np.frombuffer(row.twice, np.uint8)
    return bitmap


def drop_repeated_lines(docs: DataFrame, least: int = 10, bits: int = FILTER_BITS) -> DataFrame:
    """Drops the lines that a document with a smaller doc_id also holds.

    Lines end at a line feed and are compared by their keys (see Lines); those
    with fewer than ``least`` characters always stay, and so do repeats within
    the first document. Returns one row per row of ``docs``: doc_id, n_lines,
    n_dropped and kept (the other lines). A null text is one empty line. Rows
    that repeat a doc_id count as one document; one without a doc_id keeps all
    its lines. Other columns are ignored.
    """
    spark = docs.sparkSession
    run = work_path(spark, "line_dedup")
    suspected = spark.sparkContext.broadcast(seen_twice(docs, least, bits))

    def suspects(texts: pa.Array) -> pa.Array:
        found = []
        for part in parts(texts):
            lines = Lines(part, least)
            text, key = lines.per_text()
            if len(key):
                held = _holds(suspected.value, _probes(lines.digests, bits))[key]
                text, key = text[held], key[held]
            ends = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
            digests = pa.array(lines.digests, pa.binary()).take(pa.array(key))
            found.append(pa.ListArray.from_arrays(ends, digests))
        return pa.concat_arrays(found)

    def keep(texts: pa.Array, drops: pa.Array) -> pa.Array:
        found, start = [], 0
        for part in parts(texts):
            lines, drop = Lines(part, least), drops.slice(start, len(part))
            start += len(part)
            known = pc.index_in(drop.flatten(), pa.array(lines.digests, pa.binary())).to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(drop), 0).to_numpy())
            width = max(len(lines.digests), 1)
            stays = (lines.key < 0) | ~np.isin(lines.text * width + lines.key, text * width + known)
            ends = pa.array(np.searchsorted(lines.text[stays], np.arange(len(part) + 1)), pa.int32())
            kept = pc.binary_join(pa.ListArray.from_arrays(ends, lines.lines.filter(pa.array(stays))), "\n")
            dropped = np.bincount(lines.text[~stays], minlength=len(part))
            found.append(
                pa.StructArray.from_arrays(
                    [pa.array(lines.count, pa.int64()), pa.array(dropped, pa.int64()), kept], ["n_lines", "n_dropped", "kept"]
                )
            )
        return pa.concat_arrays(found)

    rows = docs.select("doc_id", "text", F.arrow_udf(suspects, "array<binary>")("text").alias("suspects"))
    rows.select("doc_id", F.explode("suspects").alias("line")).write.parquet(f"{run}/suspects")
    held = spark.read.parquet(f"{run}/suspects")
    first = held.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    first.select("line", "first").write.parquet(f"{run}/repeated")
    repeated = held.join(spark.read.parquet(f"{run}/repeated"), "line").where("doc_id > first")
    repeated.groupBy("doc_id").agg(F.collect_set("line").alias("drops")).write.parquet(f"{run}/drops")

    asked = F.size("suspects") > 0
    found = rows.where(asked).drop("suspects").join(spark.read.parquet(f"{run}/drops"), "doc_id", "left")
    none = F.lit(None).cast("array<binary>")
    return (
        found.unionByName(rows.where(~asked).select("doc_id", "text", none.alias("drops")))
        .select("doc_id", F.arrow_udf(keep, "struct<n_lines: long, n_dropped: long, kept: string>")("text", "drops").alias("found"))
        .select("doc_id", "found.*")
    )
