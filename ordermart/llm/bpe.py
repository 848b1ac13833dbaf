"""Byte-level BPE encoding in linear time, and decoding.

Bytes are mapped to Latin-1 characters so that a pyahocorasick trie finds the
longest token at any position of a piece. The encoder takes longest matches
from left to right and steps back where two neighbours could not stand beside
each other after the byte-pair merges. Whether they can is found once per pair,
by merging their joint bytes, and remembered. Each pair of neighbours fitting
is what makes a token sequence the one that the merges give, so the result is
the same while the time grows with the length of the piece, not its square.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from ordermart.llm.text import parts
from ordermart.llm.workers import kept_model

# The split pattern published with the vocabulary: pieces are encoded one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words (and pairs of tokens) that a Python worker remembers, and the longest such word.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 64
NEVER = 1 << 62


def read_ranks(path: str) -> dict[str, int]:
    """The vocabulary of a rank file: token bytes as Latin-1 text to id.

    A vocabulary has a fixed size (some 50,000 tokens), whatever the corpus.
    """
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}


def merge(text: str, ranks: dict[str, int], least: int = 1) -> list[str]:
    """Byte-pair merges as defined: join the neighbours of least rank, leftmost first.

    Ends when no neighbours can be joined or only ``least`` tokens are left.
    """
    tokens = list(text)
    while len(tokens) > least:
        rank, i = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])))
        if rank == NEVER:
            break
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


class _Words(dict):
    """Token ids by word, as int32 bytes; unknown words are encoded when they are first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[str, int], pattern: str = PIECES):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.uneven = regex.compile(r"\s (?!\S)").search
        by_rank = {rank: token.encode("latin-1") for token, rank in ranks.items()}
        self.bytes_of = pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.binary())
        # For each token, what stands at its left and right edge as it grows by
        # merges, from one byte to the whole. A token that its own merges do not
        # give is left out: it only ever stands for a whole piece.
        self.left: dict[str, tuple[str, ...]] = {}
        self.right: dict[str, tuple[str, ...]] = {}
        self.trie = ahocorasick.Automaton()
        for token in sorted(ranks, key=len):
            halves = merge(token, ranks, 2)
            if len(halves) == 1:
                self.left[token] = self.right[token] = (token,)
            elif len(halves) == 2:
                self.left[token] = (*self.left[halves[0]], token)
                self.right[token] = (*self.right[halves[1]], token)
            else:
                continue
            self.trie.add_word(token, ranks[token])
        self.longest = max(map(len, self.left))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.piece = _Words(self._piece).__getitem__
        self.after_space = _Words(self._after_space).__getitem__

    def fits(self, before: str, after: str) -> bool:
        """Whether merging the joint bytes of two tokens gives just these two.

        They do not fit if at some point what stands left and right of their
        border would be merged before either grows within its own token.
        """
        lefts, rights, i, j = self.right[before], self.left[after], 0, 0
        while True:
            across = self.ranks.get(lefts[i] + rights[j], NEVER)
            grows_left = self.ranks[lefts[i + 1]] if i + 1 < len(lefts) else NEVER
            grows_right = self.ranks[rights[j + 1]] if j + 1 < len(rights) else NEVER
            if across < grows_left and across <= grows_right and across < NEVER:
                return False
            if grows_left == grows_right == NEVER:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1

    def _fits(self, before: str, after: str) -> bool:
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        fit = self.pairs[before, after] = self.fits(before, after)
        return fit

    def _piece(self, piece: str) -> bytes:
        text = piece.encode("utf-8").decode("latin-1")
        ranks, own, fits, prefix = self.ranks, self.left, self.pairs, self.trie.longest_prefix
        if text in ranks:
            return array("i", [ranks[text]]).tobytes()
        tokens, dead, at, most, before = [], set(), 0, self.longest, ""
        while at < len(text):
            token = text[at : at + most]
            token = token[: prefix(token)]
            while token:
                if token in own and at + len(token) not in dead:
                    if not before:
                        break
                    fit = fits.get((before, token))
                    if self._fits(before, token) if fit is None else fit:
                        break
                token = token[:-1]
            if token:
                tokens.append(token)
                at, most, before = at + len(token), self.longest, token
            else:  # no token can follow here, so none may end here
                dead.add(at)
                most = len(tokens.pop()) - 1
                at -= most + 1
                before = tokens[-1] if tokens else ""
        return array("i", [ranks[t] for t in tokens]).tobytes()

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.piece, self.split(text)))

    def _after_space(self, word: str) -> bytes:
        pieces = self.split(" " + word)
        # A word that is one piece is remembered once, as a word.
        return self._piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self.piece, pieces))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each whole text; a null text has none.

        A space begins a new piece unless it stands between white space, so
        that most texts can be cut at their spaces. Each distinct word of a
        batch is then encoded once.
        """
        texts = pc.fill_null(texts, "")
        whole = [self.uneven(t) is not None for t in texts.to_pylist()]
        words = pc.split_pattern(pc.if_else(pa.array(whole, pa.bool_()), "", texts), " ")
        starts = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        firsts = [t if w else t.partition(" ")[0] for t, w in zip(texts.to_pylist(), whole)]
        ids = [*map(self.after_space, coded.dictionary.to_numpy(zero_copy_only=False)), *map(self._pieces, firsts)]
        codes = coded.indices.to_numpy().copy()
        codes[starts[:-1]] = np.arange(len(ids) - len(firsts), len(ids))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        tokens = _lists(lengths, pa.array(np.frombuffer(b"".join(ids), np.int32))).take(pa.array(codes))
        return pa.ListArray.from_arrays(tokens.offsets.take(pa.array(starts)), tokens.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each array of ids stands for; a null array gives null."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        joined = pc.binary_join(_lists(lengths, self.bytes_of.take(ids.flatten())), b"")
        return pc.if_else(ids.is_valid(), joined, None)


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values)


def encoding(spark: SparkSession, text: str | Column, path: str | None = None) -> Column:
    """Token ids (array<int>) of each text by the rank file ``path``; a null text has none.

    ``path`` is read on the driver; unset, it is the multilingual vocabulary in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = _share(spark, path)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = kept_model(ranks, Encoder)
        return pa.concat_arrays([encoder.encode(part) for part in parts(texts)])

    return F.arrow_udf(encode, "array<int>")(text)


def decoding(spark: SparkSession, ids: str | Column, path: str | None = None) -> Column:
    """The bytes (binary) that token ids stand for; a null array gives null."""
    ranks = _share(spark, path)

    def decode(tokens: pa.Array) -> pa.Array:
        return kept_model(ranks, Encoder).decode(tokens)

    return F.arrow_udf(decode, "binary")(ids)


@lru_cache(maxsize=8)
def _share(spark: SparkSession, path: str | None) -> Broadcast:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return spark.sparkContext.broadcast(read_ranks(path))


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``token_ids`` and ``decoded`` (the bytes that the ids give back) to the documents.

    The rows leave a task in slices of some megabytes of text, so that neither
    the Python worker nor the executor holds the ids of a whole batch.
    """
    docs, ranks = docs.drop("token_ids", "decoded"), _share(docs.sparkSession, path)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_model(ranks, Encoder)
        for batch in batches:
            at = 0
            for texts in parts(batch.column("text")):
                ids = encoder.encode(texts)
                rows = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.record_batch([*rows.columns, ids, encoder.decode(ids)], [*batch.schema.names, "token_ids", "decoded"])

    shape = StructType(docs.schema.fields[:]).add("token_ids", ArrayType(IntegerType())).add("decoded", BinaryType())
    return docs.mapInArrow(both, shape)
