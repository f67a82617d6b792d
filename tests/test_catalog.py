"""Running reports by name, chart data and dated snapshots."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder import schemas
from larder.plans import catalog, jobs
from larder.sinks.store import TableStore
from larder.sources.tables import READ_PUBLISHED, Tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_plans import plan_text


def test_run_by_name(spark):
    t = Tables(spark, data_dir("sf0.01"))
    assert catalog.run_report(t, "claims_per_food_item").columns == ["Food_Name", "total_claims"]
    with pytest.raises(KeyError):
        catalog.run_report(t, "no such report")


def test_contact_report_binds_city_ignoring_ascii_case(spark):
    t = Tables(spark, data_dir("odd"))
    lower = catalog.run_report(t, "provider_contacts_in_city", city="ostravstad").collect()
    upper = catalog.run_report(t, "provider_contacts_in_city", city="OSTRAVSTAD").collect()
    assert sorted(map(repr, lower)) == sorted(map(repr, upper))
    assert catalog.run_report(t, "provider_contacts_in_city", city="").count() == 0


def test_chart_series_covers_numeric_reports(spark):
    folder = data_dir("odd")
    series = jobs.report_chart_series(spark, folder)
    names = {r["report"] for r in series.select("report").distinct().collect()}
    assert names == set(catalog.REPORTS) - {"provider_contacts_in_city", "total_quantity_available"}
    t = Tables(spark, folder)
    share = {(r["Status"], float(r["total_claims"])) for r in catalog.run_report(t, "claim_status_share").collect()}
    got = {(r["x"], r["y"]) for r in series.filter("report = 'claim_status_share'").collect()}
    assert got == share
    food = catalog.run_report(t, "quantity_by_food_type").count()
    assert series.filter("report = 'quantity_by_food_type'").count() == food


def _small_tables(spark):
    """Made-up tables with repeated and unknown ids, missing values and an odd status."""
    at = dt.datetime(2025, 3, 30, 12)
    rows = {
        "providers": [(1, "Bakery", "Shop", "a", "Oslo", "100"), (1, "Bakery", "Shop", "a", "Oslo", "100"), (2, None, None, None, None, None)],
        "receivers": [(1, "Haven", "Oslo", "7"), (1, "Haven", "Oslo", "7"), (2, "Hope", None, "8"), (3, None, "Bergen", "9"), (None, "x", "x", "x")],
        "food_listings": [
            (1, "soup", 5, 1, "Shop", "Oslo", "Vegan", "Lunch"),
            (1, "soup", 5, 1, "Shop", "Oslo", "Vegan", "Lunch"),
            (2, None, None, 2, None, None, None, None),
            (3, "bread", 7, 9, "Farm", "Bergen", "Vegan", None),
            (None, "rice", 9, None, "Farm", "Bergen", "Vegan", "Dinner"),
        ],
        "claims": [
            (1, 1, 1, "Completed", at),
            (1, 1, 1, "Completed", at),
            (None, 1, 2, "Completed", at),
            (None, 3, 3, "Completed", at),
            (2, 2, 2, "Completed", at),
            (3, 2, 3, None, at),
            (4, 3, 1, " completed", at),
            (5, 3, None, "Completed", at),
            (6, None, 2, "Completed", at),
            (7, 8, 9, "Pending", at),
        ],
    }
    folder = tempfile.mkdtemp(prefix="larder-sums-")
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return Tables(spark, folder)


@pytest.mark.parametrize("stored", ["all", "no claims", "only a claim without listing"])
def test_reports_on_summed_claims_are_those_on_the_claims(spark, stored):
    t = _small_tables(spark)
    if stored != "all":
        kept = t.claims.filter("Food_ID = 8" if "only" in stored else "false").localCheckpoint()
        kept.write.mode("overwrite").parquet(os.path.join(t.folder, "claims.parquet"))
    summed = catalog.SummedTables.of(t)
    for name in catalog.REPORTS:
        own, shared = (catalog.run_report(tables, name, "oslo") for tables in (t, summed))
        assert shared.schema == own.schema, name
        assert_same_rows([tuple(r) for r in shared.collect()], [tuple(r) for r in own.collect()])


def test_charts_share_the_sums_of_claims(spark):
    plan = plan_text(catalog.report_chart_series(_small_tables(spark), "oslo"))
    # Only claims by status and by receiver are counted from the claims themselves.
    assert plan.count("claims.parquet") == 2


def test_snapshots_share_the_sums_of_claims(spark, monkeypatch):
    t, reading, save_all = _small_tables(spark), set(), TableStore.save_all

    def watch(store, results):
        reading.update(name.rsplit("/", 1)[1] for name, df in results.items() if "claims.parquet" in plan_text(df))
        return save_all(store, results)

    monkeypatch.setattr(TableStore, "save_all", watch)
    counts = {r["report"]: r["rows"] for r in jobs.publish_report_snapshots(spark, t.folder, dt.date(2025, 7, 4)).collect()}
    assert reading == {"top_receivers_by_claims", "claim_status_share"}
    assert counts["avg_quantity_per_receiver"] == catalog.run_report(t, "avg_quantity_per_receiver").count()


def test_snapshots_replace_only_their_date(spark):
    folder = data_dir("sf0.001")
    first = dt.date(2025, 7, 1)
    second = dt.date(2025, 7, 2)
    counts = {r["report"]: r["rows"] for r in jobs.publish_report_snapshots(spark, folder, first).collect()}
    assert len(counts) == 16
    jobs.publish_report_snapshots(spark, folder, second).collect()
    again = {r["report"]: r["rows"] for r in jobs.publish_report_snapshots(spark, folder, first).collect()}
    assert again == counts
    store = TableStore.of(spark, folder)
    for day in (first, second):
        snap = catalog.snapshot(store, day, "claim_status_share")
        assert snap.columns == ["Status", "total_claims", "percentage"]
        assert snap.count() == counts["claim_status_share"]


def test_empty_reports_are_published_and_a_failure_changes_nothing(spark, monkeypatch):
    folder, day = data_dir("sf0.001"), dt.date(2025, 7, 3)
    counts = {r["report"]: r["rows"] for r in jobs.publish_report_snapshots(spark, folder, day, city="nowhere").collect()}
    assert counts["provider_contacts_in_city"] == 0 and len(counts) == 16
    store = TableStore.of(spark, folder)
    before = store.current_version(f"snapshots/{day}/claim_status_share")

    def fail(tables, city=None):
        return tables.claims.select(F.raise_error(F.lit("broken")))

    monkeypatch.setitem(catalog.REPORTS, "top_city_by_claimed_quantity", fail)
    with pytest.raises(PySparkException):
        jobs.publish_report_snapshots(spark, folder, day)
    assert store.current_version(f"snapshots/{day}/claim_status_share") == before


def test_reports_read_the_published_providers(spark):
    folder = data_dir("odd")
    store = TableStore(spark, tempfile.mkdtemp(prefix="larder-overlay-"))
    t = Tables(spark, folder)
    from larder.operators import changes, contacts

    applied = changes.apply_provider_edits(t.providers, t.provider_edits)
    store.save(applied, "providers")
    live = Tables(spark, folder, store=store)
    assert live.providers.count() == applied.count()
    assert live.receivers.count() == t.receivers.count()
    winners = changes.latest_contacts(t.provider_edits).join(
        t.providers.select("Provider_ID").distinct(), "Provider_ID"
    ).join(changes.deleted_ids(t.provider_edits), "Provider_ID", "left_anti")
    some = winners.first()
    got = live.providers.filter(f"Provider_ID = {some['Provider_ID']}").select("Contact").distinct().collect()
    assert [r[0] for r in got] == [some["new_contact"]]
    assert catalog.run_report(live, "providers_by_city").agg({"provider_count": "sum"}).first()[0] == applied.count()


def test_reports_read_loaded_tables(spark):
    folder = data_dir("sf0.01")
    previous = spark.conf.get("larder.workspace")
    spark.conf.set("larder.workspace", tempfile.mkdtemp(prefix="larder-loaded-"))
    try:
        jobs.refresh_dashboard_tables(spark, folder).collect()
        store = TableStore.of(spark, folder)
    finally:
        spark.conf.set("larder.workspace", previous)
    live = Tables(spark, folder, store=store)
    assert live.claims.schema == Tables(spark, folder).claims.schema
    assert live.claims.count() == store.current("claims").count()
    assert catalog.run_report(live, "claim_status_share").count() > 0


def test_changes_build_on_published_tables_when_asked(spark):
    folder = data_dir("sf0.001")
    previous = spark.conf.get("larder.workspace")
    spark.conf.set("larder.workspace", tempfile.mkdtemp(prefix="larder-published-"))
    spark.conf.set(READ_PUBLISHED, "true")
    try:
        added = jobs.insert_providers(spark, folder).count()
        left = jobs.delete_providers(spark, folder).count()
        total = jobs.providers_by_city(spark, folder).agg({"provider_count": "sum"}).first()[0]
        names = jobs.provider_directory(spark, folder).count()
        assert jobs.providers_by_city(spark, data_dir("odd")).count() > 0
    finally:
        spark.conf.unset(READ_PUBLISHED)
        spark.conf.set("larder.workspace", previous)
    original = Tables(spark, folder)
    new = original.provider_edits.filter("action = 'add'").count()
    assert added == original.providers.count() + new
    assert left == jobs.delete_providers(spark, folder).count() + new == total
    assert names > 0
