"""Result comparison for tests: order-insensitive, exact for decimals and dates."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    return a == b


def rows_of(spark_rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in spark_rows]


def diff_rows(actual, expected, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row lists, ignoring order; empty when equal."""
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
        extra = set(map(repr, a)) ^ set(map(repr, e))
        problems += sorted(extra)[:limit]
        return problems
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_same(x, y, rel) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
            if len(problems) >= limit:
                break
    return problems
