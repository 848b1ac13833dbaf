"""Dropping repeated lines, against a plain restatement on rows made up for the tests."""

import random

import pytest

from ordermart.llm import line_dedup

SHAPE = "doc_id long, text string, n_lines string, suspects string"
SPACE = " \t\n\v\f\r"


def key(line):
    return line.strip(SPACE).encode().lower().decode()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of lines that repeat within and between documents, and odd ones."""
    draw = random.Random(5)
    pool = ["".join(draw.choices("abC é\t", k=draw.randint(6, 14))) for _ in range(60)]
    made = ["\n".join(draw.choice([str.upper, str.lower, " {} \r".format])(draw.choice(pool)) for _ in range(draw.randint(1, 9))) for _ in range(80)]
    odd = [None, "", "\n\n", "one line that repeats", "ONE line that repeats ", "x" * 3_000_000 + "\nlast line, alone", "x" * 3_000_000]
    return dict(enumerate(made + odd + made[:3]))


@pytest.mark.parametrize("bits", [1 << 20, 1 << 9])
def test_lines_match_a_plain_count(spark, texts, bits):
    """With few bits, almost every line is suspected; the result is the same."""
    first = {}
    for i, text in sorted(texts.items()):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], SHAPE).repartition(5)
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, bits=bits).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a line of some length"), (1, "a line of some length"), (1, "a line of some length"), (2, "a line of some length")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 1)]
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
