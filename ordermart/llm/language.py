"""Language identification by a linear-chain conditional random field over words.

Every word gets a score per language from its affixes, its character n-grams
and the word itself (the lexicon); learned transitions say how readily a text
changes its language from one word to the next. Forward-backward then gives
each word's probability of each language in its context, so that a text that
switches languages is labelled word by word. A document's language is the one
with the largest share of its words.

These shares add up to 1 over the languages learnt, so they cannot tell that a
text is in none of them. For that, the 3-grams of each word are also compared
with letters drawn independently of each other, which stand for any other
language: a text in a known one is far likelier by its 3-grams.

The model is fitted on a sample of labelled documents whose size is a
parameter; whole texts are labelled in Arrow batches, all documents of a batch
advancing together by one word at a time.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.text import parts
from ordermart.llm.workers import kept_model

UNKNOWN = "und"
# Weights are kept in a table of this many hashed features.
FEATURES = 1 << 18
REMEMBERED = 400_000
# Words are runs of letters; digits, marks and signs say little about a language.
NO_LETTERS = r"[^\p{L}]+"


def grams(word: str) -> list[str]:
    """The 3-grams of a word with a space before and after it: as many as it has letters."""
    spaced = f" {word} "
    return [spaced[i : i + 3] for i in range(len(word))]


def features(word: str) -> list[str]:
    """The word itself, its prefixes and suffixes, and its 3-grams."""
    affixes = [f"w{word}", f"p{word[:1]}", f"p{word[:2]}", f"p{word[:4]}", f"s{word[-1:]}", f"s{word[-2:]}", f"s{word[-4:]}"]
    return affixes + grams(word)


class Hashed:
    """The hashed features of several words on end."""

    def __init__(self, words: list[str], of: Callable[[str], list[str]]):
        found = [[zlib.crc32(f.encode()) % FEATURES for f in of(word)] for word in words]
        self.lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.places = np.fromiter(chain.from_iterable(found), np.int64, self.lengths.sum())

    def add_up(self, table: np.ndarray) -> np.ndarray:
        """For each word, the sum of its features' rows in ``table``."""
        starts = np.cumsum(self.lengths) - self.lengths
        return np.add.reduceat(table[self.places], starts, axis=0) if len(starts) else table[:0]

    def spread(self, by_word: np.ndarray) -> np.ndarray:
        """For each feature, the sum of a number of each word that has it."""
        return np.bincount(self.places, np.repeat(by_word, self.lengths), FEATURES)


@dataclass
class Model:
    """Languages with the weights of features, transitions and first words."""

    languages: list[str]
    weights: np.ndarray  # feature x language
    moves: np.ndarray  # language x next language
    first: np.ndarray
    likely: np.ndarray  # log-probability of each hashed 3-gram x language
    letters: dict[str, float]  # log-probability of each letter in any language


def forward_backward(model: Model, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word-by-word probabilities of many texts at once.

    ``scores`` holds word x language scores of all texts on end, ``lengths``
    their numbers of words, longest first. Returns the probability of each
    language at each word, the expected number of moves between languages, and
    the log-likelihood that normalises each text.
    """
    starts = np.cumsum(lengths) - lengths
    longest = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(longest), side="right")
    top = scores.max(axis=1, keepdims=True)
    emit = np.exp(scores - top)
    moves = np.exp(model.moves)
    norms = np.ones(len(scores), scores.dtype)
    forward = np.empty_like(emit)
    state = np.broadcast_to(np.exp(model.first), (len(lengths), len(model.first)))
    for t in range(longest):
        at = starts[: active[t]] + t
        state = (state[: active[t]] @ moves if t else state[: active[t]]) * emit[at]
        norm = state.sum(axis=1)
        state = state / norm[:, None]
        forward[at], norms[at] = state, norm
    between = np.zeros_like(moves)
    back = np.ones((len(lengths), len(model.first)), scores.dtype)
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        ahead = emit[at] * back[: active[t]] / norms[at][:, None]
        between += forward[at - 1].T @ ahead
        back[: active[t]] = ahead @ moves.T
        forward[at - 1] *= back[: active[t]]
    likelihood = np.add.reduceat(np.log(norms) + top[:, 0], starts) if len(lengths) else np.zeros(0)
    return forward, between * moves, likelihood


def fit(texts: list[list[str]], labels: list[str], rounds: int = 40, run: int = 24, seed: int = 7) -> Model:
    """Maximises the regularised likelihood of labelled word runs.

    Runs of ``run`` words from different documents are put on end, two by two,
    so that the training texts switch languages and the transitions can be learnt.
    """
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)), np.zeros(0), np.zeros((FEATURES, 0), np.float32), {})
    number = {language: i for i, language in enumerate(languages)}
    runs = [(words[i : i + run], number[label]) for words, label in zip(texts, labels) for i in range(0, len(words), run)]
    order = np.random.default_rng(seed).permutation(len(runs))
    joined = [[runs[i] for i in order[k : k + 2]] for k in range(0, len(order), 2)]
    joined.sort(key=lambda pair: -sum(len(words) for words, _ in pair))
    lengths = np.array([sum(len(words) for words, _ in pair) for pair in joined])
    truth = np.array([label for pair in joined for words, label in pair for _ in words])
    vocabulary, codes = np.unique([w for pair in joined for words, _ in pair for w in words], return_inverse=True)
    vocabulary = vocabulary.tolist()
    hashed, count = Hashed(vocabulary, features), len(languages)
    starts = np.cumsum(lengths) - lengths
    inner = np.ones(len(truth), bool)
    inner[starts] = False
    known = np.eye(count, dtype=np.float32)[truth]
    seen_moves = np.zeros((count, count))
    np.add.at(seen_moves, (truth[:-1][inner[1:]], truth[1:][inner[1:]]), 1)
    seen = np.stack([np.bincount(codes[truth == k], minlength=len(vocabulary)) for k in range(count)])
    model = Model(
        languages, np.zeros((FEATURES, count), np.float32), np.zeros((count, count)), np.zeros(count), _likely(vocabulary, seen), _letters(vocabulary, seen)
    )
    squares = [np.full_like(p, 1e-8) for p in (model.weights, model.moves, model.first)]
    for _ in range(rounds):
        scores = hashed.add_up(model.weights)[codes]
        guess, between, _ = forward_backward(model, scores, lengths)
        wrong = known - guess
        by_word = np.stack([np.bincount(codes, wrong[:, k], len(vocabulary)) for k in range(count)], axis=1)
        by_feature = np.stack([hashed.spread(by_word[:, k]) for k in range(count)], axis=1)
        steps = (by_feature - 0.1 * model.weights, seen_moves - between - 0.1 * model.moves, wrong[starts].sum(axis=0))
        for p, step, square in zip((model.weights, model.moves, model.first), steps, squares):
            square += step * step
            p += (0.3 * step / np.sqrt(square)).astype(p.dtype)
    return model


def _likely(vocabulary: list[str], seen: np.ndarray) -> np.ndarray:
    """Smoothed log-probabilities of the 3-grams in each language, from how often each word was seen in it."""
    hashed = Hashed(vocabulary, grams)
    counts = np.stack([hashed.spread(row) for row in seen], axis=1)
    rare = 0.1
    return np.log((counts + rare) / (counts.sum(axis=0) + rare * (counts > 0).sum(axis=0))).astype(np.float32)


def _letters(vocabulary: list[str], seen: np.ndarray) -> dict[str, float]:
    """Log-probabilities of letters; that under "" is of all others.

    Rare and unseen letters count as average ones, as another language may use them often.
    """
    counts: Counter[str] = Counter()
    for word, times in zip(vocabulary, seen.sum(axis=0).tolist()):
        for letter in word:
            counts[letter] += times
    average = sum(counts.values()) / len(counts)
    return {letter: float(np.log(max(n / average, 1) / len(counts))) for letter, n in counts.items()} | {"": -float(np.log(len(counts)))}


class Labeller:
    """Labels Arrow batches of texts; remembers the scores of words."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, bytes] = {}

    def _scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For distinct words, scores per language, and how much likelier than chance their 3-grams are in it."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, words
        letters = self.model.letters
        for i in range(0, len(new), 50_000):
            part = new[i : i + 50_000]
            chance = np.array([3 * sum(letters.get(c, letters[""]) for c in word) for word in part])
            likelier = Hashed(part, grams).add_up(self.model.likely) - chance[:, None]
            both = np.hstack([Hashed(part, features).add_up(self.model.weights), likelier]).astype(np.float32)
            self.known.update(zip(part, map(bytes, both)))
        found = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.float32)
        return np.hsplit(found.reshape(len(words), -1), 2)

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Language of each text, the share of its words, in (0, 1], that has it, and whether it is likelier than chance.

        The last, ``familiar``, is a mean over words; it is above 0 for texts in a known language.
        """
        languages = np.array([*self.model.languages, UNKNOWN], object)
        split = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), NO_LETTERS)
        coded = split.flatten().dictionary_encode()
        best, share, familiar = np.full(len(texts), len(languages) - 1), np.zeros(len(texts)), np.zeros(len(texts))
        if len(languages) > 1 and len(coded):
            words = coded.dictionary.to_numpy(zero_copy_only=False)
            letters = words != ""
            scores, likelier = np.zeros((2, len(words), len(languages) - 1), np.float32)
            scores[letters], likelier[letters] = self._scores(words[letters].tolist())
            codes = coded.indices.to_numpy()
            text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
            codes, text_of = codes[letters[codes]], text_of[letters[codes]]
            lengths = np.bincount(text_of, minlength=len(texts))
            order = np.argsort(-lengths, kind="stable")
            order = order[lengths[order] > 0]
            place = np.empty(len(texts), np.int64)
            place[order] = np.arange(len(order))
            codes = codes[np.argsort(place[text_of], kind="stable")]
            lengths = lengths[order]
            if len(order):
                word_by_word, _, _ = forward_backward(self.model, scores[codes], lengths)
                shares = np.add.reduceat(word_by_word, np.cumsum(lengths) - lengths) / lengths[:, None]
                best[order], share[order] = shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)
                means = np.add.reduceat(likelier[codes], np.cumsum(lengths) - lengths) / lengths[:, None]
                familiar[order] = means[np.arange(len(order)), best[order]]
        return pa.StructArray.from_arrays(
            [pa.array(languages[best], pa.string()), pa.array(share, pa.float64()), pa.array(familiar, pa.float64())],
            ["lang", "score", "familiar"],
        )


def train(docs: DataFrame, per_language: int = 400, words: int = 72) -> Model:
    """Fits a model on text and lang of a bounded sample of ``docs``.

    For each non-null lang, the ``per_language`` documents with the smallest
    hashes of their doc_id give a run of up to ``words`` words from a hashed
    place in the text. There are as many languages as distinct labels, which
    are taken to be few. Without labelled texts, every prediction is ``und``.
    """
    draw = F.xxhash64("doc_id", F.lit("language"))
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    first = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "doc_id"))
    chosen = labelled.withColumn("_nth", first).where(F.col("_nth") <= per_language).select("doc_id").distinct()
    split = F.filter(F.split(F.lower("text"), NO_LETTERS), lambda word: word != "")
    start = F.pmod(draw, F.greatest(F.size("all") - words, F.lit(0)) + 1).cast("int") + 1
    rows = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "lang", split.alias("all"))
        .select("doc_id", "lang", F.slice("all", start, words).alias("words"))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    kept = [i for i, words in enumerate(rows["words"]) if words]
    return fit([rows["words"][i] for i in kept], [rows["lang"][i] for i in kept])


def predicting(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Column struct<lang, score, familiar> of each text (see Labeller.label).

    A text that is null or has no letter is ``und``, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: pa.Array) -> pa.Array:
        labeller = kept_model(shared, Labeller)
        return pa.concat_arrays([labeller.label(part) for part in parts(texts)])

    return F.arrow_udf(label, "struct<lang: string, score: double, familiar: double>")(text)


def keep_identified(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The documents in a known language, which at least ``min_score`` of their words share; the rest are rejected.

    The model is learnt from the labelled documents of ``docs``. A text is in none
    of their languages if letters drawn at random would explain it better.
    """
    found = docs.select(F.struct("*").alias("doc"), "text").withColumn("found", predicting(docs, train(docs)))
    known = (F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= min_score) & (F.col("found.familiar") > 0)
    return found.where(known).select("doc.*")
