"""Comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def assert_same_rows(got, expected, ordered: bool = False) -> None:
    got, expected = normalise(got), normalise(expected)
    if ordered:
        assert got == expected
        return
    key = repr
    missing = sorted(map(key, expected))
    have = sorted(map(key, got))
    if have != missing:
        extra = set(have) - set(missing)
        lost = set(missing) - set(have)
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"unexpected {sorted(extra)[:5]}, missing {sorted(lost)[:5]}"
        )
