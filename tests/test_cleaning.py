"""Charted numbers on stored and on cleaned tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

from larder import schemas
from larder.plans import jobs
from larder.sources.tables import Tables
from tests.conftest import data_dir

T0 = dt.datetime(2025, 3, 30, 12)


def _folder(spark, **tables):
    folder = tempfile.mkdtemp(prefix="larder-cleaning-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _series(df):
    return {(r.report, r.label): (r.raw, r.clean) for r in df.collect()}


def test_dirt_in_small_tables(spark):
    # Businesses, phone numbers and people are made up for the test.
    claim = (1, 1, 1, "completed ", T0)
    tables = {
        "providers": [
            (1, "Bakery", "Shop", "a", "Oslo", "100"),
            (2, "Bakery", "Shop", "a", "Oslo", "100"),
            (3, "Farm", "Farm", "b", " OSLO", "300"),
            (3, "Farm", "Farm", "b", " OSLO", "300"),
            (None, "Stall", "Shop", "c", None, None),
        ],
        "receivers": [(1, "Haven", "oslo", "7"), (1, "Haven", "oslo", "7"), (2, "Hope", "Bergen", "8")],
        "food_listings": [
            (1, "soup", 5, 1, "Shop", "Oslo", "Vegan", "Lunch"),
            (2, "bread", 7, 2, "Shop", "Oslo ", "Vegan", "Lunch"),
            (2, "bread", 7, 2, "Shop", "Oslo ", "Vegan", "Lunch"),
        ],
        "claims": [claim, claim, (2, 9, 1, "Pending", T0)],
    }
    got = _series(jobs.dashboard_on_clean_data(spark, _folder(spark, **tables)))
    assert got["providers_by_city", "Oslo"] == (2.0, 2.0)
    assert got["providers_by_city", " OSLO"] == (2.0, None)
    assert got["providers_by_city", None] == (1.0, 1.0)
    assert got["receivers_by_city", "Oslo"] == (None, 1.0)
    assert got["receivers_by_city", "Bergen"] == (1.0, 1.0)
    assert got["quantity_by_provider_type", "Shop"] == (19.0, 12.0)
    assert got["quantity_per_provider", "Bakery"] == (19.0, 12.0)
    assert got["claim_status_share", "Completed"] == (None, 1.0)
    assert got["claim_status_share", "completed "] == (2.0, None)
    assert got["claim_status_share", "Pending"] == (1.0, None)
    assert got["top_city_by_claimed_quantity", "Oslo"] == (None, 5.0)


def test_raw_side_is_the_stored_dashboard_and_stays_so(spark):
    folder = data_dir("odd")
    stored = defaultdict(lambda: None)
    for r in jobs.report_chart_series(spark, folder).collect():
        if r.y is not None:
            stored[r.report, r.x] = (stored[r.report, r.x] or 0) + r.y
    before = Tables(spark, folder).providers.count()
    got = _series(jobs.dashboard_on_clean_data(spark, folder))
    assert {k: round(v[0], 6) for k, v in got.items() if v[0] is not None} == {k: round(v, 6) for k, v in stored.items()}
    statuses = sum(clean or 0 for (report, _), (_, clean) in got.items() if report == "claim_status_share")
    assert statuses == jobs.clean_claims(spark, folder).count()
    assert Tables(spark, folder).providers.count() == before


def test_claims_are_stored_once(spark, monkeypatch):
    frame, stored = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: stored.append(df.columns) or checkpoint(df, *args))
    jobs.dashboard_on_clean_data(spark, data_dir("sf0.001"))
    assert stored and not any("Claim_ID" in columns for columns in stored)
