"""Text rules that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: str | Column) -> Column:
    """The text with A-Z in lower case; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def parts(texts: pa.Array, most_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of a batch of texts with about ``most_bytes`` each, to bound a task's memory.

    A longer text is a slice of its own. An empty batch is one empty slice.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // most_bytes)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch of texts on end, in lower case (A-Z), and the number of each word's text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    full = pc.not_equal(words, "")
    return words.filter(full), text_of[full.to_numpy(zero_copy_only=False)]
