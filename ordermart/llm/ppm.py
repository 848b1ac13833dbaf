"""Scoring texts by prediction by partial matching over bytes.

The model counts which byte followed each context of up to ``ORDER`` bytes in
the training texts. A byte is predicted from its longest known context; if it
never followed that one, the model pays for an escape and looks at the next
shorter context, leaving out the bytes that the longer one has already ruled
out (symbol exclusion), down to all remaining bytes being equally likely.

Counting runs over all training texts: tasks count the grams of their texts and
Spark adds them up. The trie is split by the last ``SHARED`` bytes of a context:
all longer contexts that end in them lie in one partition, and the shorter ones,
of which there are few, are given to every task. So each gram finds its
probability in a single pass over its partition. The most frequent grams are
looked up where texts are read; the others are joined to their probabilities.

Texts are taken as their words in lower case (A-Z), with one space between
them and one end mark after the last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import parts, split_words
from ordermart.llm.workers import kept_model
from ordermart.sources.storage import work_path

ORDER = 5
SHARED = 3
MOST_GRAMS = 1 << 19
BLOCK = 1 << 19
END = b"\n"
SYMBOLS = 256


def grams(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte (and end) of the texts with the ``order`` bytes before it, as one number; and where texts start.

    A text begins in the context of end marks only.
    """
    margin = END * order
    joined = np.frombuffer(margin + b"".join(text + margin for text in texts), np.uint8)
    keys = np.zeros(max(len(joined) - order, 0), np.int64)
    for i in range(order + 1):
        keys = (keys << 8) | joined[i : i + len(keys)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths + order) - lengths - order
    wanted = np.ones(len(keys), bool)
    for i in range(1, order):
        wanted[starts + lengths + i] = False
    return keys[wanted], np.cumsum(lengths + 1) - lengths - 1


@dataclass
class Order:
    """The grams of one length: sorted, with their counts; and their contexts.

    For each context: the sum of its counts, its number of distinct bytes, and
    the sum of the counts that these bytes have in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    shorter: np.ndarray


def _found(table: np.ndarray, keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The values beside each key in a sorted table; 0 where it isn't there."""
    if not len(table):
        return [np.zeros(len(keys)) for _ in values]
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    there = table[at] == keys
    return [np.where(there, v[at], 0) for v in values]


def code_lengths(size: int, orders: int, counts: Callable[[int, np.ndarray], list[np.ndarray]]) -> np.ndarray:
    """log10 of the probabilities of ``size`` grams.

    ``counts`` gives, for a context length and the numbers of some grams, each
    one's count and its context's total, distinct and shorter (see Order).
    """
    result, open_ = np.zeros(size), np.arange(size)
    ruled_out, their_count = np.zeros(size), np.zeros(size)
    for length in range(orders - 1, -1, -1):
        count, total, distinct, shorter = counts(length, open_)
        left, new = total - their_count, distinct - ruled_out
        seen, escapes = count > 0, (count == 0) & (left > 0)
        result[open_[seen]] += np.log10((count[seen] - 0.5) / left[seen])
        result[open_[escapes]] += np.log10(new[escapes] / (2 * left[escapes]))
        open_, ruled_out, their_count = open_[~seen], distinct[~seen], shorter[~seen]
    result[open_] -= np.log10(SYMBOLS - ruled_out)
    return result


class Trie:
    """Counts by context length, and the code lengths that follow from them."""

    def __init__(self, by_length: list[tuple[np.ndarray, np.ndarray]], orders: list[Order] | None = None):
        """Takes, for contexts of 0, 1, ... bytes, the grams and their counts; or for those longer than ``orders``."""
        self.orders: list[Order] = list(orders or [])
        for keys, counts in by_length:
            sort = np.argsort(keys)
            keys, counts = keys[sort], counts[sort].astype(np.float64)
            contexts, place = np.unique(keys >> 8, return_inverse=True)
            add = lambda weights: np.bincount(place, weights, len(contexts))
            shorter = np.zeros(len(contexts))
            if self.orders:
                length = len(self.orders)
                last = self.orders[-1]
                shorter = add(_found(last.grams, keys & ((1 << 8 * length) - 1), last.counts)[0])
            self.orders.append(Order(keys, counts, contexts, add(counts), add(np.ones(len(keys))), shorter))

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last byte after the bytes before it."""

        def counts(length: int, rows: np.ndarray) -> list[np.ndarray]:
            order = self.orders[length]
            gram = keys[rows] & ((1 << 8 * (length + 1)) - 1)
            of_context = _found(order.contexts, gram >> 8, order.total, order.distinct, order.shorter)
            return _found(order.grams, gram, order.counts) + of_context

        return code_lengths(len(keys), len(self.orders), counts)


def by_length(keys: np.ndarray, counts: np.ndarray, lengths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct grams with contexts of the given lengths in which longer ones end, and their counts."""
    found = []
    for length in lengths:
        codes, ends = pd.factorize(keys & ((1 << 8 * (length + 1)) - 1))
        found.append((ends, np.bincount(codes, counts, len(ends))))
    return found


@dataclass
class Known:
    """Sorted grams and the log10 of their probabilities; all other grams are left open."""

    grams: np.ndarray
    logs: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 of the probability of each gram, and which grams are left open."""
        (logs,) = _found(self.grams, keys, self.logs)
        return logs, logs == 0  # no byte is certain


def _words(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split())


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of (..., n) with the largest n, as many as fit into ``most`` without splitting a range of n."""
    size = F.floor(F.log2("n") * 16)
    fits, least = 0, None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).toLocalIterator():
        fits += row["count"]
        if fits > most:
            break
        least = row["size"]
    return counts.where(size >= least) if least is not None else counts.where(F.lit(False))


def count_grams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, n): how often each byte follows each context of ``order`` bytes in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(0), 4 << 20):
                codes, keys = pd.factorize(grams([_words(t) for t in part.to_pylist()], order)[0])
                yield pa.record_batch({"gram": keys, "n": np.bincount(codes, minlength=len(keys))})

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def shared_orders(counts: DataFrame, order: int = ORDER) -> list[Order]:
    """The trie's part with contexts shorter than ``SHARED`` bytes: 256 ** SHARED grams at most."""
    lengths = range(min(SHARED, order + 1))
    last_bytes = F.col("gram").bitwiseAND(F.lit((1 << 8 * len(lengths)) - 1))
    short = counts.groupBy(last_bytes.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    return Trie(by_length(short.column("gram").to_numpy(), short.column("n").to_numpy(), lengths)).orders


def gram_logs(asked: DataFrame, counts: DataFrame, shared: Broadcast, order: int = ORDER) -> DataFrame:
    """(gram, log): log10 of the probability of distinct grams.

    Asked and counted grams meet in the partition of their last ``SHARED`` bytes
    of context. These are distinct grams, so even the most frequent such bytes
    have no more of them than there are contexts around them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def logs(rows: np.ndarray) -> pa.RecordBatch:
            learnt = rows[1] > 0
            trie = Trie(by_length(rows[0, learnt], rows[1, learnt], range(len(shared.value), order + 1)), shared.value)
            wanted = rows[0, ~learnt]
            return pa.record_batch({"gram": wanted, "log": trie.log10(wanted)})

        held, size = [], 0
        for batch in batches:
            held.append(np.stack([batch.column(name).to_numpy() for name in ("gram", "n")]))
            size += batch.num_rows
            if size >= BLOCK:
                rows = np.concatenate(held, axis=1)
                context = (rows[0] >> 8) & ((1 << 8 * SHARED) - 1)
                whole = np.searchsorted(context, context[-1])  # the last context may go on in the next batch
                if whole:
                    yield logs(rows[:, :whole])
                held = [rows[:, whole:]]
                size = len(rows[0]) - whole
        if held:
            yield logs(np.concatenate(held, axis=1))

    context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    rows = counts.select("gram", "n").union(asked.select("gram", F.lit(0).cast("long"))).withColumn("context", context)
    return rows.repartition("context").sortWithinPartitions("context").mapInArrow(find, "gram long, log double")


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(0), 4 << 20):
                words, _ = split_words(part)
                found = words.value_counts()
                yield pa.record_batch({"word": found.field("values"), "n": found.field("counts")})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Frequent:
    """The most frequent words and their counts."""

    words: pa.Array
    counts: np.ndarray


class Scorer:
    def __init__(self, model: Known, order: int, frequent: Frequent):
        self.model, self.order, self.frequent = model, order, frequent

    def _ppm(self, texts: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """The sum of log10 of the probabilities of each text's grams, and the grams that the model leaves open."""
        keys, starts = grams(texts, self.order)
        codes, distinct = pd.factorize(keys, sort=True)
        logs, left = self.model.look_up(distinct)
        text_of = np.repeat(np.arange(len(texts)), np.diff([*starts, len(keys)]))
        open_ = left[codes]
        pairs, times = np.unique(text_of[open_] * max(len(distinct), 1) + codes[open_], return_counts=True)
        owner, gram = np.divmod(pairs, max(len(distinct), 1))
        others = pa.StructArray.from_arrays([pa.array(distinct[gram]), pa.array(times)], ["gram", "n"])
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        scores = np.add.reduceat(logs[codes], starts) if len(texts) else np.zeros(0)
        return scores, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Each text's PPM score, and the parts of its unigram score: what frequent words add, and the other words."""
        words, text_of = split_words(texts)
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy()
        place = pc.fill_null(pc.index_in(coded.dictionary, self.frequent.words), -1).to_numpy()
        rare = place[codes] < 0
        logs = np.log10(self.frequent.counts[place[codes[~rare]]] + 0.5)
        pairs, times = np.unique(text_of[rare] * len(coded.dictionary) + codes[rare], return_counts=True)
        owner, word = np.divmod(pairs, max(len(coded.dictionary), 1))
        others = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(word)), pa.array(times)], ["word", "n"])
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        count = lambda of: pa.array(np.bincount(of, minlength=len(texts)))
        scores, open_grams = self._ppm([_words(t) for t in texts.to_pylist()])
        return pa.StructArray.from_arrays(
            [
                pa.array(scores),
                open_grams,
                count(text_of),
                count(text_of[~rare]),
                pa.array(np.bincount(text_of[~rare], logs, len(texts))),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others),
            ],
            ["score", "grams", "words", "frequent", "frequent_logs", "others"],
        )


def score_documents(
    docs: DataFrame, training: DataFrame, order: int = ORDER, most_words: int = 300_000, most_grams: int = MOST_GRAMS
) -> DataFrame:
    """Scores every text of ``docs`` by models learnt from all texts of ``training``.

    Returns one row per row of ``docs``: doc_id, n_tokens (words and one end),
    n_known (tokens that occur in the training texts), train_tokens, base_score
    (log10 probability by the tokens' smoothed frequencies) and score (by PPM).
    A null text counts as empty. Other columns are ignored.

    The ``most_words`` most frequent words and the ``most_grams`` most frequent
    grams are looked up in each task; all others, none of which is frequent, are
    joined to their counts or probabilities. Neither bound changes a score.
    """
    spark = docs.sparkSession
    run = work_path(spark, "ppm")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    counts = written(count_grams(training, order), "grams")
    shared = spark.sparkContext.broadcast(shared_orders(counts, order))
    learnt = gram_logs(_most_frequent(counts, most_grams), counts, shared, order).toArrow().sort_by("gram")
    known = Known(*(learnt.column(i).to_numpy() for i in range(2)))

    words = written(count_words(training), "words")
    ends = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    top = _most_frequent(words, most_words).toArrow().combine_chunks()
    top_words = top.column("word").combine_chunks() if top.num_rows else pa.array([], pa.string())
    model = spark.sparkContext.broadcast((known, order, Frequent(top_words, top.column("n").to_numpy())))

    def score(texts: pa.Array) -> pa.Array:
        scorer = kept_model(model, lambda parts: Scorer(*parts))
        return pa.concat_arrays([scorer.score(part) for part in parts(texts, 3 << 20)])

    shape = (
        "struct<score: double, grams: array<struct<gram: long, n: long>>, words: long, frequent: long, "
        "frequent_logs: double, others: array<struct<word: string, n: long>>>"
    )
    scored = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.arrow_udf(score, shape)("text").alias("s"))
    scored = written(scored.select("doc_id", "row", "s.*"), "scored")
    left = scored.select("row", F.explode("grams").alias("g")).select("row", "g.gram", F.col("g.n").alias("times"))
    logs = written(gram_logs(left.select("gram").distinct(), counts, shared, order), "logs")
    more = left.join(logs, "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("more"))
    scored = scored.join(more, "row", "left").withColumn("score", F.col("score") + F.coalesce("more", F.lit(0.0)))
    others = scored.select("row", F.explode("others").alias("o")).select("row", "o.word", F.col("o.n").alias("times"))
    others = (
        others.join(words, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"),
        )
    )
    tokens = F.col("words") + 1
    logs = F.col("frequent_logs") + F.coalesce("logs", F.lit(0.0)) + F.log10(F.lit(ends + 0.5))
    return scored.drop("others", "grams").join(others, "row", "left").select(
        "doc_id",
        tokens.alias("n_tokens"),
        (F.col("frequent") + F.coalesce("known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - tokens * F.log10(F.lit(total + 0.5 * (distinct + 1)))).alias("base_score"),
        "score",
    )
