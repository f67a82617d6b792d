"""Batch sessions against a sorted walk, the streaming job, and a key whose
timeline spans many partitions."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from larder.operators.sessions import sessionize
from larder.plans import jobs
from larder.streaming import claims as claim_streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _walk(frame: pd.DataFrame, gap: pd.Timedelta) -> set[tuple]:
    out = set()
    for rid, g in frame.sort_values("Claimed_At").groupby("Receiver_ID"):
        start = last = None
        n = 0
        for ts in g["Claimed_At"]:
            if start is not None and ts - last >= gap:
                out.add((int(rid), start, last, n))
                start, n = None, 0
            if start is None:
                start = ts
            last, n = ts, n + 1
        out.add((int(rid), start, last, n))
    return out


def _naive(ts):
    return ts.tz_convert("UTC").tz_localize(None).to_pydatetime()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sessions_match_a_sorted_walk(spark, scale):
    folder = data_dir(scale)
    claims = pd.read_parquet(os.path.join(folder, "claims.parquet")).dropna(subset=["Receiver_ID"])
    expected = {(r, _naive(a), _naive(b), n) for r, a, b, n in _walk(claims, pd.Timedelta(minutes=30))}
    got = {tuple(r) for r in jobs.receiver_sessions(spark, folder).collect()}
    assert got == expected


def test_batch_and_streaming_sessions_agree(spark):
    folder = data_dir("odd")
    assert_same_rows(
        [tuple(r) for r in jobs.receiver_sessions(spark, folder).collect()],
        [tuple(r) for r in claim_streams.stream_receiver_sessions(spark, folder).collect()],
    )


def test_one_key_spanning_many_partitions(spark):
    # Made-up events: key 1 holds most rows, every 10 minutes, with an hour's
    # pause after every 500th event; key 2 has a few events.
    base = dt.datetime(2025, 1, 1)
    rows, t = [], base
    for i in range(6000):
        rows.append((1, t))
        t += dt.timedelta(minutes=70 if i % 500 == 499 else 10)
    rows += [(2, base), (2, base + dt.timedelta(minutes=29)), (2, base + dt.timedelta(minutes=58))]
    rows += [(1, base)]  # a repeat of the first event
    events = spark.createDataFrame(rows, "k long, at timestamp").repartition(16)
    got = sessionize(events, "k", "at", 30 * 60).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r["k"], []).append(r)
    assert len(by_key[1]) == 12
    assert sum(r["events"] for r in by_key[1]) == 6001
    assert sorted(r["events"] for r in by_key[1])[-1] == 501
    assert len(by_key[2]) == 1 and by_key[2][0]["events"] == 3


def test_large_keys_stay_distinct(spark):
    # Made-up events: two keys above 2**53 that differ by one, interleaved in
    # time, so they would merge if compared as floating point numbers.
    base = dt.datetime(2025, 1, 1)
    big = 2**60
    rows = [(big + (i % 2), base + dt.timedelta(minutes=i)) for i in range(4000)]
    events = spark.createDataFrame(rows, "k long, at timestamp").repartition(16)
    got = {r["k"]: r["events"] for r in sessionize(events, "k", "at", 30 * 60).collect()}
    assert got == {big: 2000, big + 1: 2000}
