"""Shared column functions against plain Python definitions, on generated
values (each example is one small DataFrame)."""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from larder.functions.columns import (
    MISSING_TOKENS,
    ascii_lower,
    integer_from_text,
    null_tokens_to_null,
    round_share,
    utc_day,
)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def half_away_from_zero(a: int, n: int) -> float:
    q = Fraction(abs(a) * 100, n)
    hundredths = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return (hundredths if a >= 0 else -hundredths) / 100


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_round_share_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, n long")
    got = [r[0] for r in df.select(round_share("a", "n")).collect()]
    assert got == [half_away_from_zero(a, n) for a, n in pairs]


INTEGER = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
texts = st.one_of(
    st.from_regex(INTEGER, fullmatch=True),
    st.text(alphabet="0123456789+-.eax ", max_size=8),
    st.sampled_from(["12.0", "12.5", "ten", "12x", "-0", "+7", "007", "1.", "9223372036854775808"]),
)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_integer_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(integer_from_text("v")).collect()]
    expected = []
    for v in values:
        if INTEGER.match(v):
            n = int(v.split(".")[0])
            expected.append(n if -(2**63) <= n < 2**63 else None)
        else:
            expected.append(None)
    assert got == expected


@SETTINGS
@given(st.lists(st.text(max_size=6), min_size=1, max_size=40))
def test_ascii_lower_and_missing_tokens(spark, values):
    values = values + list(MISSING_TOKENS)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(ascii_lower("v"), null_tokens_to_null("v")).collect()
    for v, (low, kept) in zip(values, rows):
        assert low == "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in v)
        assert kept == (None if v in MISSING_TOKENS else v)


@SETTINGS
@given(st.lists(st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)), min_size=1, max_size=30))
def test_utc_day_ignores_the_session_zone(spark, stamps):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(s.replace(tzinfo=dt.timezone.utc),) for s in stamps], "t timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(utc_day("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [s.date() for s in stamps]
