"""Clean claims, wasted food and reports after edits, against small hand-worked tables."""

from __future__ import annotations

import datetime as dt
import tempfile
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import businesses, outcomes, pickups
from larder.plans import jobs
from larder.sinks.store import TableStore
from larder.sources.tables import Tables
from tests.conftest import data_dir

T0 = dt.datetime(2025, 3, 30, 12)


def at(days):
    return T0 + dt.timedelta(days=days)


def listing(spark, rows):
    return spark.createDataFrame([(f, None, q, None, None, loc, None, None) for f, q, loc in rows], schemas.FOOD_LISTINGS)


def test_clean_claims(spark):
    claims = spark.createDataFrame(
        [
            (1, 1, 1, " completed ", at(0)),
            (1, 1, 1, "Pending", at(1)),
            (2, 1, 1, "CANCELLED", at(0)),
            (2, 2, 1, None, at(0)),
            (3, 1, 1, "Completed", at(0)),
            (3, 9, 1, "Completed", at(5)),
            (4, 1, None, "Completed", at(0)),
            (None, 1, 1, "Done", at(0)),
            (None, 1, 1, "lost", at(0)),
            (None, 1, 1, "pending", at(0)),
        ],
        schemas.CLAIMS,
    )
    listings = listing(spark, [(1, 1, "Oslo"), (1, 1, "Oslo"), (2, 1, "Oslo"), (None, 1, "Oslo")])
    receivers = spark.createDataFrame([(1, "Haven", "Oslo", None), (None, "x", None, None)], schemas.RECEIVERS)
    kept, aside = outcomes.clean_claims(claims, listings, receivers)
    got = sorted(map(tuple, kept.collect()), key=str)
    assert got == sorted(
        [
            (1, 1, 1, "Pending", at(1)),
            (2, 2, 1, None, at(0)),
            (None, 1, 1, None, at(0)),
            (None, 1, 1, "Pending", at(0)),
        ],
        key=str,
    )
    assert sorted(r["Claim_ID"] for r in aside.collect()) == [3, 4]
    again, none = outcomes.clean_claims(kept, listings, receivers)
    assert sorted(map(tuple, again.collect()), key=str) == got and none.isEmpty()


def test_known_keys_are_not_collected_for_a_broadcast(spark):
    claims = spark.createDataFrame([(1, 1, 1, None, at(0)), (2, 5, 1, None, at(0)), (3, None, 1, None, at(0))], schemas.CLAIMS)
    marked = outcomes._mark_known(claims, listing(spark, [(1, 1, "Oslo"), (1, 2, "Oslo"), (None, 1, "Oslo")]), "Food_ID", "offered")
    assert {(r["Claim_ID"], r["offered"]) for r in marked.collect()} == {(1, True), (2, None), (3, None)}
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_the_ledger_merges_windows_and_listings(spark):
    listings = listing(spark, [(1, 5, "Oslo"), (1, 5, "Oslo")])
    windows = spark.createDataFrame([(1, at(0), at(2))], schemas.LISTING_WINDOWS)
    claims = spark.createDataFrame([(1, 1, 1, "Completed", at(1)), (2, 1, 2, "Completed", at(2))], schemas.CLAIMS)
    ledger = outcomes.donation_ledger(listings, windows, claims)
    assert [tuple(row) for row in ledger.collect()] == [(1, 1, 1, at(1), 5, 1)]
    assert "Broadcast" not in ledger._jdf.queryExecution().executedPlan().toString()


def test_food_waste(spark):
    listings = listing(
        spark,
        [(1, 5, " Oslo"), (1, 5, " Oslo"), (1, None, "OSLO"), (2, 7, "oslo"), (3, 9, "Lima"), (4, 1, "Lima"), (5, 2, None), (None, 3, "Lima")],
    )
    windows = spark.createDataFrame(
        [(1, at(0), at(1)), (1, at(-1), None), (2, at(0), at(3)), (3, at(0), None), (4, at(0), at(50)), (5, at(0), at(-1))],
        schemas.LISTING_WINDOWS,
    )
    claims = spark.createDataFrame(
        [(1, 1, 1, "Completed", at(1)), (2, 1, 1, "Completed", at(-1)), (3, 2, 1, "completed", at(2)), (4, 2, 1, "Completed", at(4))],
        schemas.CLAIMS,
    )
    got = {tuple(r) for r in outcomes.food_waste_by_city(listings, windows, claims).collect()}
    assert got == {
        ("oslo", dt.date(2025, 3, 1), 2, 0, 5, 0),
        ("oslo", dt.date(2025, 4, 1), 0, 1, 0, 7),
        (None, dt.date(2025, 3, 1), 0, 1, 0, 2),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_after_edits(spark, scale):
    previous = spark.conf.get("larder.workspace")
    spark.conf.set("larder.workspace", tempfile.mkdtemp(prefix="larder-edits-"))
    try:
        folder = data_dir(scale)
        rows = jobs.reports_after_edits(spark, folder).collect()
        published = TableStore.of(spark, folder).current("providers").count()
    finally:
        spark.conf.set("larder.workspace", previous)
    assert len({(r["report"], r["label"]) for r in rows}) == len(rows)
    by_city = [r for r in rows if r["report"] == "providers_by_city"]
    (total,) = [r for r in rows if r["report"] == "headline_metrics"]
    assert sum(r["after"] or 0 for r in by_city) == total["after"] == published
    assert sum(r["before"] or 0 for r in by_city) == total["before"]


def test_jobs_run_on_tables_with_repeated_and_missing_values(spark):
    clean = jobs.clean_claims(spark, data_dir("odd"))
    named = clean.filter("Claim_ID is not null")
    assert named.count() == named.select("Claim_ID").distinct().count() > 0
    waste = jobs.food_waste_by_city(spark, data_dir("odd"))
    assert waste.count() == waste.select("city", "month").distinct().count() > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pickups_are_shared_evenly(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    when = t.listing_windows.selectExpr("percentile_approx(listed_at, 0.5)").first()[0]
    plan = jobs.plan_pickups(spark, folder, as_of=when).collect()
    expected = pickups.open_listings(t.food_listings, t.listing_windows, t.claims, F.lit(when))
    assert len(plan) == expected.count() > 0
    assert [r["pickup_by"] for r in plan] == sorted(r["pickup_by"] for r in plan)
    homes = defaultdict(set)
    for r in t.receivers.filter("Receiver_ID is not null and City is not null").collect():
        homes[fold(r["City"])].add(r["Receiver_ID"])
    homes.pop("", None)
    shares = defaultdict(Counter)
    for r in plan:
        city = fold(r["Location"] or "")
        assert (r["Receiver_ID"] is None) == (city not in homes)
        if city in homes:
            assert r["Receiver_ID"] in homes[city]
            shares[city][r["Receiver_ID"]] += 1
    assert all(max(s.values()) - min(s[i] for i in homes[city]) <= 1 for city, s in shares.items())


def fold(text):
    return unicodedata.normalize("NFC", text).strip().lower()


def test_merged_providers(spark):
    rows = [
        (5, "Acme", "Cafe", "", "Oslo", "555-0101-22"),
        (5, "Acme", "Cafe", None, "Oslo", "555-0101-22"),
        (3, "Acme Ltd", "Shop", "1 St", None, "(555) 010122"),
        (8, "Birch", None, "2 St", "Lima", ""),
        (None, "Nomad", None, None, None, None),
    ]
    providers = spark.createDataFrame(rows, schemas.PROVIDERS)
    listings = spark.createDataFrame(
        [(k, None, q, p, None, None, None, None) for k, q, p in [(1, 4, 5), (2, None, 3), (2, None, 3), (3, 1, 99), (4, 2, None)]],
        schemas.FOOD_LISTINGS,
    )
    ids = businesses.business_ids(providers)
    got = sorted(map(tuple, businesses.merge_providers(providers, listings, ids).collect()))
    assert got == [
        (3, 2, "Acme", "Cafe", "1 St", "Oslo", "555-0101-22", 3, 4),
        (8, 1, "Birch", None, "2 St", "Lima", None, 0, None),
    ]
    moved = businesses.repoint_listings(listings, ids)
    assert moved.columns == listings.columns
    assert sorted((r["Provider_ID"] or 0) for r in moved.collect()) == [0, 3, 3, 3, 99]


def test_merging_keeps_every_id_and_listing(spark):
    t = Tables(spark, data_dir("odd"))
    merged = jobs.merge_duplicate_providers(spark, data_dir("odd")).collect()
    ids = t.providers.filter("Provider_ID is not null").select("Provider_ID").distinct()
    assert sum(r["merged_ids"] for r in merged) == ids.count()
    assert sum(r["listings"] for r in merged) == t.food_listings.join(ids, "Provider_ID").count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_listing_is_handed_out_once(spark, scale):
    folder = data_dir(scale)
    claims = [r for r in jobs.clean_claims(spark, folder).collect() if r.Status == "Completed" and r.Food_ID is not None]
    t = Tables(spark, folder)
    spans, quantity = {}, {}
    for row in t.listing_windows.filter("Food_ID IS NOT NULL").collect():
        start, end = spans.get(row.Food_ID, (row.listed_at, None))
        ends = [e for e in (end, row.pickup_by) if e is not None]
        spans[row.Food_ID] = (min(start, row.listed_at), max(ends, default=None))
    for row in t.food_listings.distinct().collect():
        known = [q for q in (quantity.get(row.Food_ID), row.Quantity) if q is not None]
        quantity[row.Food_ID] = sum(known) if known else None
    wanted = {}
    for row in claims:
        start, end = spans.get(row.Food_ID, (None, None))
        if end is not None and start <= row.Claimed_At <= end:
            place = (row.Claimed_At, row.Claim_ID is None, row.Claim_ID or 0, row.Receiver_ID)
            wanted.setdefault(row.Food_ID, []).append((place, row))
    expected = []
    for food, rows in wanted.items():
        first = min(rows, key=lambda x: x[0])[1]
        expected.append((food, first.Claim_ID, first.Receiver_ID, first.Claimed_At, quantity.get(food), len(rows) - 1))
    got = [tuple(row) for row in jobs.donation_ledger(spark, folder).collect()]
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)
