"""URL, quotation and vector operators, on small rows made up for the tests."""

import numpy as np

from ordermart.llm import quotes, url_filter, vector_dedup


def test_url_rules_and_learnt_verdicts(spark):
    urls = [
        None, "no scheme", "http://A.Example.ORG/es/1?x=1", "https://example.org/en/15#t", "http://notexample.org/es/",
        "http://x.com/fr/a", "http://x.com/de/a", "http://org", "http://x.net/a?b=://c",
    ]
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    assert [found[i].rule for i in range(9)] == [
        None, None, "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None,
    ]
    assert (found[2].host, found[2].path, found[8].host, found[8].path) == ("a.example.org", "/es/1", "x.net", "/a")
    assert {r.verdict for r in found.values()} <= {"allow", "block"} and found[0].host == ""
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_conversations_from_quotes(spark):
    """Made-up messages: a chain with full quotations, a shortened one, and two openings."""
    rows = [
        (1, "Shall we\nmeet?"), (2, "> Shall we\n> meet?\nYes."), (3, "> > Shall we\n> > meet?\n> Yes.\nWhen?"),
        (4, ">  yes.\nGood"), (5, None), (6, "> never said\nOdd"), (6, "> never said\nOdd"),
    ]
    found = {r.message_id: r for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id, r.depth) for i, r in found.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 2, 2), 5: (5, None, 0), 6: (6, None, 0),
    }
    assert found[3].own_text == "When?" and found[3].quote_depth == 2
    assert quotes.link_quotes(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_conversations_from_partial_quotes(spark):
    """Made-up messages: replies to one paragraph, to two messages, and with the author's name in the quotation."""
    rows = [
        (1, "Hello,\n\nThe red boat\nleaks.\n\nThe blue one sank."), (2, "Hello,\n\nWho has the keys?\n\nAnn"),
        (3, "> The red  boat leaks.\nSince when?"), (4, "> Hello,\n>\n> Who has the keys?\nNot me."),
        (5, "> The blue one sank.\nOh no.\n> Who has the keys?\n> Ann\nBob."), (6, "> Ben wrote:\n> Not me.\nNor me."),
        (7, "> The red boat\nWhich?\n> leaks.\nMuch?"), (8, "\n".join(["> never said"] * 20_000)),
    ]
    found = {r.message_id: r for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: 2, 6: 4, 7: 1, 8: None}
    assert {i for i, r in found.items() if r.conversation_id == 2} == {2, 4, 5, 6}


def test_short_replies_are_told_apart_by_what_they_quote(spark):
    """Made-up conversations of the same short replies, which quote no more than two levels."""
    said = [[f"Can you come to {c}?", f"Yes, at {c}.", "Thanks.", "Sure."] for c in range(3)]
    quote = lambda text, level: "> " * level + text + "\n"
    rows = [
        (10 * c + i, "".join(quote(texts[i - back], back) for back in (2, 1) if i >= back) + text)
        for c, texts in enumerate(said) for i, text in enumerate(texts)
    ]
    found = quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {i: i - 1 if i % 10 else None for i, _ in rows}


def test_a_quotation_means_the_last_message_that_said_it(spark):
    """Made-up short messages whose numbers lie far apart; each quotes one line that many others say too."""
    draw = np.random.default_rng(6)
    said, quoted = draw.integers(0, 5, 200), draw.integers(0, 6, 200)
    rows = [(20_000 * i, f"> Thanks {q}.\nThanks {s}.") for i, (s, q) in enumerate(zip(said, quoted))]
    expected = {
        20_000 * i: max((20_000 * j for j in range(i) if said[j] == q), default=None) for i, q in enumerate(quoted)
    }
    found = quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == expected


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = [(c + draw.normal(size=16) * 0.12).tolist() for c in centres for _ in range(5)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, vectors[0], vectors[0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 200 or i > 204}
    links = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= 0.95} for i in unit}
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(found[i].n_links <= len(links[i]) for i in links)
    assert sum(r.n_links for r in found.values()) >= 0.98 * sum(map(len, links.values())) > 0
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 205))
    assert found[206].component_id == found[0].component_id
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_growing_tables_of_vectors_stay_distributed(spark):
    """Made-up vectors: no join broadcasts them, however small they are, and a projection holds few of any table."""
    found = vector_dedup.near_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.1])], "vec_id long, embedding array<double>"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.vec_id, r.n_links, r.component_id) for r in found.orderBy("vec_id").collect()] == [(1, 1, 1), (2, 1, 1)]
    assert [vector_dedup.projections_for(n) for n in (0, 50_000, 1 << 20, 1 << 24)] == [4096, 4096, 1 << 16, 1 << 20]
