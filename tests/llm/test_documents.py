"""Document operators against plain restatements, on small rows made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import bpe, exact_dedup, language, mixing, near_dedup, ppm, repeats
from ordermart.sources.storage import work_path

SHAPE = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd ones, exact and near copies, and shared passages."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 8))) for _ in range(300)]
    base = [" ".join(draw.choices(words, k=draw.choice([3, 40, 90, 200]))) for _ in range(60)]
    near = [" ".join("x" if draw.random() < 0.02 else w for w in t.split(" ")) for t in base[:20] for _ in range(2)]
    passage = " ".join(draw.choices(words, k=60))
    shared = [f"{t[:80]} {passage} {t[80:]}" for t in base[20:35]]
    odd = [None, None, "", " \n\t ", "A", "a", "É", "é", "ab " * 900, "line of text\n" * 60, "9 - 8 ? " * 9, "x" * 5000]
    return dict(enumerate(base + near + shared + base[:8] + [t.upper() for t in base[:3]] + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", "é", None][i % 4], "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SHAPE).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def lower(text):
    return (text or "").encode().lower()


def test_exact_copies_and_index(spark, docs, texts, empty):
    index = work_path(spark, "test_index")
    groups = {}
    for i, t in texts.items():
        groups.setdefault(hashlib.sha256(lower(t)).digest(), []).append(i)
    for row in exact_dedup.deduplicate(docs, index, 4).collect():
        group = groups[bytes(row.digest)]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
    later = docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id") + 1000)
    assert not any(r.kept for r in exact_dedup.deduplicate(later, index, 4).collect())
    assert exact_dedup.deduplicate(empty, index, 4).count() == 0
    assert exact_dedup.drop_copies(docs, work_path(spark, "test_index"), 4).count() == len(groups)


def shares(sizes, weights, budget, cap):
    """Shares by weight, taking what is above the cap away and sharing it again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, open_, found = budget * sum(sizes.values()), set(sizes), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > cap * sizes[s]}
        found |= {s: cap * sizes[s] for s in full} if full else {s: rate * weight[s] for s in open_}
        left -= sum(found[s] for s in full)
        open_ = open_ - full if full else set()
    return found


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.mix(docs).collect()
    again = {r.doc.doc_id: r.copies for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {r.doc.doc_id: r.copies for r in rows} and len(rows) == len(texts)
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        assert r["size"] == len(lower(texts[r.doc.doc_id]).split()) and 0 <= r.copies <= 2
        source = r.doc.source
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["size"] * r.copies
        largest[source] = max(largest.get(source, 0), r["size"])
    expected = shares(sizes, (3, 1, 2), 1.5, 2.0)
    for r in rows:
        assert r.target == pytest.approx(expected[r.doc.source]) and r.source_size == sizes[r.doc.source]
    assert all(abs(taken[s] - expected[s]) <= largest[s] for s in sizes)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    words = {i: lower(t).split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set() for i, w in words.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    for row in near_dedup.near_duplicates(docs, words=4).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_changed_copies_do_not_meet_in_all_pairs(spark, monkeypatch):
    """Copies of one made-up text, each with new words of its own: two leave a copy near the text, four do not."""
    words = [f"word{i}" for i in range(140)]
    draw, count, compared = random.Random(5), 160, []

    def copy(i, changes):
        changed = {k * 30 + draw.randrange(6, 24): f"new{i}at{k}" for k in draw.sample(range(4), changes)}
        return " ".join(changed.get(k, w) for k, w in enumerate(words))

    rows = [(i, copy(i, 4 if i % 4 == 3 else 2)) for i in range(count)] + [(count, " ".join(words))]
    confirmed = near_dedup._confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i % 4 == 3 else 0 for i in range(count + 1)}
    with_hubs, across = compared
    assert with_hubs <= near_dedup.BANDS * count and across < count


def test_repeats_match_all_strings(docs, texts, empty):
    seen, expected = set(), {}
    for i, t in texts.items():
        data = (t or "").encode()
        covered = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                covered.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        expected[i] = bytes(b for p, b in enumerate(data) if p not in covered)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    assert all(r.n_bytes - sum(x.end - x.first for x in r.removed) == len(r.kept) for r in found.values())
    assert repeats.remove_repeats(empty).count() == 0


def test_encoding_matches_library_and_decodes(docs, texts, empty):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plain = {token.encode("latin-1"): rank for token, rank in ranks.items()}
    library = tiktoken.Encoding("test", pat_str=bpe.PIECES, mergeable_ranks=plain, special_tokens={})
    for row in bpe.round_trip(docs).collect():
        assert row.token_ids == library.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
    assert bpe.round_trip(empty).count() == 0


def test_words_are_remembered_once():
    """Words made up for the test, by a vocabulary of single bytes: only parts of "b," are remembered as pieces."""
    encoder = bpe.Encoder({chr(i): i for i in range(256)})
    assert encoder.encode(pa.array(["a c b, c"])).to_pylist() == [list(b"a c b, c")]
    assert {*encoder.piece.__self__} == {"a", " b", ","} and {*encoder.after_space.__self__} == {"a", "c", "b,"}


def test_ppm_probabilities_add_up_and_scores_cover_all_rows(docs, texts, empty):
    import numpy as np

    learnt = [lower(t) for t in texts.values()][:50]
    keys, times = np.unique(ppm.grams(learnt, 2)[0], return_counts=True)
    trie = ppm.Trie(ppm.by_length(keys, times, range(3)))
    for context in (b"ab", b"\n\n", b"zz", b" a"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert (10 ** trie.log10(every)).sum() == pytest.approx(1)
    rows = {r.doc_id: r for r in ppm.score_documents(docs, docs.where("doc_id % 5 > 0"), most_words=50).collect()}
    known = {w for i, t in texts.items() if i % 5 for w in lower(t).split()}
    assert all(r.n_known == 1 + sum(w in known for w in lower(texts[i]).split()) for i, r in rows.items())
    assert len(rows) == len(texts)
    counts = Counter(w for i, t in texts.items() if i % 5 for w in [*lower(t).split(), None])
    total = sum(counts.values())
    for i, row in rows.items():
        tokens = [*lower(texts[i]).split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (row.n_tokens, row.train_tokens) == (len(tokens), total) and row.base_score == pytest.approx(base)
    assert ppm.score_documents(docs, empty).count() == len(texts)


def plain_ppm(text, follows, order):
    """log10 of a text's probability, byte by byte from nested counts."""
    text, score = b"\n" * order + text + b"\n", 0.0
    for at in range(order, len(text)):
        ruled_out = set()
        for length in range(order, -1, -1):
            seen = follows.get(text[at - length : at], {})
            left = {byte: n for byte, n in seen.items() if byte not in ruled_out}
            if text[at] in left:
                score += math.log10((left[text[at]] - 0.5) / sum(left.values()))
                break
            if left:
                score += math.log10(len(left) / (2 * sum(left.values())))
            ruled_out |= set(seen)
        else:
            score -= math.log10(256 - len(ruled_out))
    return score


@pytest.mark.parametrize("most", [0, 500, 1 << 19])
def test_ppm_scores_match_nested_counts_whatever_fits_into_a_task(docs, texts, most):
    words = {i: b" ".join(lower(t).split()) for i, t in texts.items()}
    follows = {}
    for i, text in words.items():
        text = b"\n" * 5 + text + b"\n"
        for at in range(5, len(text) if i % 5 else 0):
            for length in range(6):
                follows.setdefault(text[at - length : at], Counter())[text[at]] += 1
    for row in ppm.score_documents(docs, docs.where("doc_id % 5 > 0"), most_grams=most).collect():
        assert row.score == pytest.approx(plain_ppm(words[row.doc_id], follows, 5))


def test_forward_backward_matches_all_paths():
    import itertools

    import numpy as np

    draw = np.random.default_rng(2)
    model = language.Model(["a", "b"], np.zeros((1, 2)), draw.normal(size=(2, 2)), draw.normal(size=2), np.zeros((1, 2)), {})
    scores = draw.normal(size=(4, 2))
    found, _, likelihood = language.forward_backward(model, scores, np.array([4]))
    weight = np.zeros((4, 2))
    for path in itertools.product(range(2), repeat=4):
        moves = sum(model.moves[a, b] for a, b in zip(path, path[1:]))
        value = np.exp(model.first[path[0]] + moves + sum(scores[t, s] for t, s in enumerate(path)))
        weight[range(4), path] += value
    assert np.allclose(found, weight / weight.sum(axis=1, keepdims=True))
    assert np.isclose(likelihood[0], np.log(weight[0].sum()))


def test_language_of_held_out_texts(spark, empty):
    """Made-up words of two alphabets stand for two languages."""
    draw = random.Random(1)
    say = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(30))
    rows = [(i, say("abcde" if i % 2 else "mnopq"), "ab" if i % 2 else "mn", None, None) for i in range(120)]
    rows += [(900, None, "ab", None, None), (901, "12 - ?", None, None, None)]
    docs = spark.createDataFrame(rows, SHAPE)
    model = language.train(docs.where("doc_id < 80"))
    found = {r.doc_id: r.p for r in docs.select("doc_id", language.predicting(docs, model).alias("p")).collect()}
    assert all(found[i].lang == ("ab" if i % 2 else "mn") and 0.5 < found[i].score <= 1 for i in range(80, 120))
    assert found[900] == found[901] == ("und", 0.0, 0.0)
    assert language.keep_identified(docs).count() == 120 and language.keep_identified(empty).count() == 0


@pytest.mark.parametrize("hidden", ["de", "fr"])
def test_texts_in_an_unlabelled_language_are_rejected(spark, sf001, hidden):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    unlabelled = docs.withColumn("truth", F.col("lang")).withColumn("lang", F.expr(f"nullif(lang, '{hidden}')"))
    total, kept = (dict(rows.groupBy("truth").count().collect()) for rows in (unlabelled, language.keep_identified(unlabelled)))
    assert kept.pop(hidden, 0) <= 0.1 * total.pop(hidden)
    assert all(kept[truth] >= 0.99 * n for truth, n in total.items())
