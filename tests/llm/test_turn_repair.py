"""Repair of conversations against a search of all edits, on turns made up for the tests."""

import hashlib
import heapq
import random
import re

from ordermart.llm import turn_repair

SHAPE = "conv_id long, turn long, role string, text string, nth string, first string"
SPACE = " \t\n\v\f\r"
GRAMMAR = re.compile(r"(s?(ua)+)?")


def searched(rows):
    """The cheapest edits by trying them in order of cost, then of initials; rows are (role, text, fault)."""
    open_, closed = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, made = heapq.heappop(open_)
        if at == len(rows) and GRAMMAR.fullmatch(roles):
            return cost, audit, list(made)
        state = (at, roles[-1:])
        if state in closed:
            continue
        closed.add(state)
        steps = [("I", 3, at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            steps.append(("D", 4, at + 1, None, None))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                steps.append(("K", more, at + 1, role, text))
                steps += [("R", 3 + more, at + 1, other, text) for other in ("user", "assistant")]
        for edit, price, after, role, text in steps:
            longer = roles + (role[:1] or "?" if role is not None else "")
            if longer == roles or GRAMMAR.fullmatch(longer) or GRAMMAR.fullmatch(longer + "a") or GRAMMAR.fullmatch(longer + "ua"):
                line = () if role is None else (f"{role}:{text}",)
                heapq.heappush(open_, (cost + price, audit + edit, after, longer, made + line))


def expected(turns):
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    seen, rows = set(), []
    for _, _, role, text in turns:
        last = text.strip(SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, audit, made = searched(rows)
    numbers = {n for known, n, _, _ in turns if known}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: sum(fault == kind for _, _, fault in rows) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost,
        "audit": audit,
        "sha256": hashlib.sha256("\n".join(made).encode()).hexdigest() if made else None,
    }


def test_repairs_match_a_search_of_all_edits(spark, monkeypatch):
    """Rows are dealt out in small pieces, so that conversations lie in several of them."""
    monkeypatch.setattr(turn_repair, "PIECE", 4)
    draw = random.Random(9)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why?", "cut", "", " \n", "é. \t", None]
    rows = [
        (conv, draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Line {draw.random()}.")
        for conv in range(150) for _ in range(draw.randint(1, 9))
    ]
    rows += [(500, t, ["user", "assistant"][t % 2], f"Turn {t}.") for t in range(300)] + [(None, 1, "user", "Hi."), (None, 2, "user", "Hi?")]
    turns = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SHAPE).repartition(4)
    found, repaired = turn_repair.repair(turns)
    digests = {r.conv_id: r.sha256 for r in turn_repair.conversation_digests(repaired).collect()}
    found = {r.conv_id: r.asDict() for r in found.collect()}
    by_id = {}
    for conv, *row in rows:
        by_id.setdefault(conv, []).append(row)
    assert found.keys() == by_id.keys()
    for conv, conversation in by_id.items():
        result = found[conv] | {"sha256": digests.get(conv)}
        wanted = expected(conversation)
        assert {k: result[k] for k in wanted} == wanted, conversation


def test_no_turns(spark):
    found, repaired = turn_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.count() == repaired.count() == turn_repair.conversation_digests(repaired).count() == 0
