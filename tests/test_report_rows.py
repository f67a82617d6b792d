"""Reports over claims against answers worked out by hand.

Ids repeat, keys are NULL or point nowhere, a claim has no id, and labels tie.
"""

from __future__ import annotations

import datetime as dt

import pytest

from larder import schemas
from larder.operators import models, sessions
from larder.streaming import claims as claim_streams

T0 = dt.datetime(2025, 3, 3, 12)


@pytest.fixture(scope="module")
def tables(spark):
    providers = [(1, "Acme"), (1, "Acme Two"), (2, "Birch"), (None, "Nomad")]
    receivers = [(1, "Haven", "Oslo"), (1, "Haven Two", "Lima"), (2, "Pantry", "Lima"), (3, "Idle", None)]
    listings = [
        (1, "Rice", 10, 1, "Lunch"),
        (1, "Rice", None, 2, "Dinner"),
        (2, "Soup", 4, 2, "Lunch"),
        (3, "Bread", 7, None, "Snack"),
        (None, "Void", 100, 1, "Lunch"),
    ]
    claims = [
        (1, 1, 1, "Completed"),
        (2, 1, 2, "Pending"),
        (3, 2, 2, "Completed"),
        (None, 2, 2, "Completed"),
        (5, 9, 1, "Completed"),
        (6, None, 1, "Completed"),
        (7, 3, None, "Completed"),
    ]
    return {
        "providers": spark.createDataFrame(
            [(i, n, None, None, None, None) for i, n in providers], schemas.PROVIDERS
        ),
        "receivers": spark.createDataFrame([(i, n, c, None) for i, n, c in receivers], schemas.RECEIVERS),
        "listings": spark.createDataFrame(
            [(f, n, q, p, None, None, None, m) for f, n, q, p, m in listings], schemas.FOOD_LISTINGS
        ),
        "claims": spark.createDataFrame([(*c, T0) for c in claims], schemas.CLAIMS),
    }


def test_live_city_quantities_equal_the_report(tables):
    live = claim_streams.city_completed_quantity(tables["claims"], tables["listings"], tables["receivers"])
    assert sorted(map(tuple, live.collect())) == [("Lima", 18), ("Oslo", 10)]


def test_sessions_split_at_exactly_thirty_minutes(spark):
    minutes = [0, 29, 59, 88]
    claims = spark.createDataFrame(
        [(k, 1, 7, "Completed", T0 + dt.timedelta(minutes=m)) for k, m in enumerate(minutes)], schemas.CLAIMS
    )
    # At once, and as a live view does it: in two batches whose sessions are merged.
    batches = [sessions.receiver_sessions(claims.filter(f"Claim_ID % 2 = {k}")) for k in (0, 1)]
    for found in (sessions.receiver_sessions(claims), sessions.merge_sessions(batches[0].unionByName(batches[1]))):
        got = sorted((r["session_start"], r["claims"]) for r in found.collect())
        assert got == [(T0, 2), (T0 + dt.timedelta(minutes=59), 2)]


def test_forecast_has_every_city_and_day(tables):
    got = models.daily_claims_forecast(tables["claims"], tables["receivers"]).collect()
    assert len(got) == 3 * 7
    # All claims fall on one Monday; the next one is the last day ahead.
    monday = {r["city"]: r["forecast_claims"] for r in got if r["day"] == dt.date(2025, 3, 10)}
    assert monday == {"Oslo": 0.75, "Lima": 1.5, None: 0.0}
    assert sum(r["forecast_claims"] for r in got) == 2.25
