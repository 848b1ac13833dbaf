"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes is ranked by prefix doubling until it is
unique or past that length. Sorting all positions of a corpus would cost many
times its size, so the first ranks are given to the positions that any two
copies of a string have in common: a string is filed under the least hash of
the short prefixes (``seed`` bytes) that begin inside it. Neighbouring strings
mostly share that prefix and travel as one run.

1. Spark sorts the runs by prefix rank and by the rank of all bytes they span.
   Runs with a unique prefix drop out. Runs that equal an earlier one are
   repeats as a whole.
2. The others share their prefix with different surroundings, or repeat it
   themselves. They are sorted
   once more, in the order of the corpus, and compared string by string.
3. The bytes under repeated strings are cut out of their documents.

Groups are streamed in sorted order, never gathered; of equal runs in one batch
of documents, only the first enters the sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.storage import work_path

LENGTH, SEED = 100, 32
CHUNK = 1 << 20
_random = np.random.default_rng(5)
VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = int(_random.integers(1, 1 << 62)) * 8 + 5
MIX = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base % (1 << 64), np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS = _powers(BASE, CHUNK + (1 << 12))
INVERSE = _powers(pow(BASE, -1, 1 << 64), CHUNK + (1 << 12))


class Names:
    """Gives equal strings inside one array of bytes (up to CHUNK and some) equal 64-bit names."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * POWERS[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        names = (self.sums[ends] - self.sums[starts]) * INVERSE[: len(self.sums)][starts]
        names = (names ^ (names >> np.uint64(32))) * MIX
        return names ^ (names >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(text: bytes, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, ...]:
    """The runs of neighbouring strings with the same least prefix.

    Returns for each run: the prefix's name, the name of all bytes from its
    first string's start to its last one's end, its start, its number of strings,
    and whether the prefix occurs in it more than once, so that its own strings may repeat.
    """
    found = []
    data = np.frombuffer(text, np.uint8)
    for offset in range(0, len(data) - length + 1, CHUNK):
        names = Names(data[offset : offset + CHUNK + length - 1])
        size = len(names.sums) - 1
        prefixes = names.of(slice(0, size - seed + 1), slice(seed, size + 1))
        least = _least(prefixes, length - seed + 1)
        new = np.flatnonzero(least[1:] != least[:-1]) + 1
        starts = np.concatenate([[0], new])
        counts = np.diff(np.append(starts, len(least)))
        if counts.max() > length:  # a text that repeats itself closely: cut its runs
            pieces = -(-counts // length)
            within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = np.repeat(starts + counts, pieces)
            starts = np.repeat(starts, pieces) + within * length
            counts = np.minimum(length, ends - starts)
        spans = names.of(starts, starts + counts + length - 1) + counts.astype(np.uint64)
        last = starts + counts - 1
        there = np.append(0, np.cumsum(prefixes[: len(least)] == least))
        behind = prefixes[last[:, None] + np.arange(1, length - seed + 1)] == least[starts][:, None]
        inner = there[last + 1] - there[starts] + behind.sum(axis=1) > 1
        found.append((least[starts].view(np.int64), spans.view(np.int64), starts + offset, counts, inner))
    return tuple(map(np.concatenate, zip(*found))) if found else (*[np.empty(0, np.int64)] * 4, np.empty(0, bool))


def _document_runs(length: int, seed: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = np.unique(batch.column("doc_id").to_numpy(), return_index=True)
            texts = batch.column("text")
            each = [runs((texts[int(row)].as_py() or "").encode(), length, seed) for row in rows]
            prefix, span, start, count, inner = map(np.concatenate, zip(*each))
            doc_id = np.repeat(ids, [len(r[0]) for r in each])
            table = pd.DataFrame(
                {"prefix": prefix, "span": span, "doc_id": doc_id, "start": start, "count": count, "inner": inner}
            )
            table["again"] = table.duplicated(["prefix", "span"])
            # What is known to be a repeat needs no group: it is dealt out evenly.
            table["prefix"] = np.where(table["again"], (doc_id << 20) ^ start, prefix)
            yield pa.RecordBatch.from_pandas(table, preserve_index=False)

    return find


def _repeated_strings(length: int):
    """Compares strings in sorted order; yields the byte ranges under those seen before."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before = None, np.empty(0, np.uint64)
        step = CHUNK // (2 * length)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                prefix, doc_id, start, count = (
                    part.column(c).to_numpy() for c in ("prefix", "doc_id", "start", "count")
                )
                data = np.frombuffer(b"".join(part.column("bytes").to_pylist()), np.uint8)
                offsets = np.cumsum(count + length - 1) - (count + length - 1)
                run = np.repeat(np.arange(len(count)), count)
                within = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                names = Names(data).of(offsets[run] + within, offsets[run] + within + length)
                seen = pd.Series(names).duplicated().to_numpy()
                if prefix[0] == last:
                    first = prefix[run] == last
                    seen[first] |= np.isin(names[first], before)
                    before = before if prefix[-1] == last else before[:0]
                else:
                    before = before[:0]
                last = prefix[-1]
                before = np.union1d(before, names[prefix[run] == last])
                where = start[run] + within
                hit = np.flatnonzero(seen)
                if len(hit):
                    edge = np.flatnonzero((np.diff(run[hit]) != 0) | (np.diff(where[hit]) != 1))
                    firsts, lasts = hit[np.append(0, edge + 1)], hit[np.append(edge, len(hit) - 1)]
                    yield pa.record_batch(
                        {"doc_id": doc_id[run[firsts]], "first": where[firsts], "end": where[lasts] + length}
                    )

    return find


def _cut(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text's bytes outside the given ranges, and the ranges merged."""
    kept, merged = [], []
    for text, first, end in zip(texts, firsts, ends):
        text = (text.as_py() or "").encode()
        if not first.is_valid:
            kept.append(text)
            merged.append([])
            continue
        depth = np.zeros(len(text) + 1, np.int64)
        np.add.at(depth, first.values.to_numpy(), 1)
        np.add.at(depth, end.values.to_numpy(), -1)
        covered = np.cumsum(depth[:-1]) > 0
        kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
        edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
        merged.append([{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
    shape = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(merged, shape)], ["kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Cuts out every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the
    same one. Returns one row per row of ``docs``: doc_id, n_bytes, kept (the
    remaining bytes, on end) and removed (the maximal ranges cut out, first and
    end). A null text is empty. A doc_id names one text: rows that repeat it
    lose the same bytes. A text without a doc_id stays whole. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    run = work_path(spark, "repeats")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id IS NOT NULL")
    ranked = known.mapInArrow(
        _document_runs(length, seed), "prefix long, span long, doc_id long, start long, count long, inner boolean, again boolean"
    )
    repeated = written(
        ranked.selectExpr(
            "*",
            "first(struct(doc_id, start)) OVER (PARTITION BY prefix, span ORDER BY doc_id, start) <> struct(doc_id, start) AS later",
            "min(span) OVER (PARTITION BY prefix) <> max(span) OVER (PARTITION BY prefix) AS mixed",
        )
        .where("again OR later OR mixed OR inner")
        .select("doc_id", "start", "count", "prefix", (F.col("again") | F.col("later")).alias("whole")),
        "repeated",
    )

    # The bytes of runs of which only some strings may repeat.
    asked = repeated.where("NOT whole").groupBy("doc_id").agg(
        F.collect_set(F.struct("prefix", "start", "count")).alias("runs")
    )
    pieces = known.join(asked, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("runs").alias("r"))
    pieces = pieces.select(
        "r.prefix", "doc_id", "r.start", "r.count",
        F.substring("text", F.col("r.start").cast("int") + 1, (F.col("r.count") + length - 1).cast("int")).alias("bytes"),
    )
    compared = (
        pieces.repartition("prefix")
        .sortWithinPartitions("prefix", "doc_id", "start")
        .mapInArrow(_repeated_strings(length), "doc_id long, first long, end long")
    )
    whole = repeated.where("whole").select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + F.col("count") + length - 1).alias("end")
    )
    cuts = written(
        whole.union(compared).groupBy("doc_id").agg(
            F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends")
        ),
        "cuts",
    )
    shape = "struct<kept: binary, removed: array<struct<first: long, end: long>>>"
    cut = F.arrow_udf(_cut, shape)("text", "firsts", "ends")
    return texts.join(cuts, "doc_id", "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut.alias("cut")
    ).select("doc_id", "n_bytes", "cut.*")
