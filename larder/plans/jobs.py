"""Runnable jobs: each takes a SparkSession and the folder holding the
donation tables (``<folder>/<table>.parquet``) and returns a DataFrame.

These are the library's command-line-sized units of work: they read the
tables, call the operators and, where a job publishes data, write it under
the session's workspace (see :mod:`larder.sinks.store`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder import schemas
from larder.functions.columns import utc_day
from larder.operators import (
    activity,
    businesses,
    changes,
    cleaning,
    contacts,
    estimates,
    explore,
    graph,
    metrics,
    models,
    outcomes,
    pickups,
    quality,
    reports,
    sessions,
)
from larder.plans import catalog
from larder.sinks.store import TableStore
from larder.sources import csv_files, uploads
from larder.sources.tables import Tables, in_row_order, read_table, with_row_order

# Default city of the contact report when a job runs without a user choice.
DEFAULT_CONTACT_CITY = "ostravstad"


# The fifteen reports --------------------------------------------------------


def providers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Provider rows per city (exact text; NULL city is one row)."""
    return reports.providers_by_city(Tables(spark, folder).providers)


def receivers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Receiver rows per city (exact text; NULL city is one row)."""
    return reports.receivers_by_city(Tables(spark, folder).receivers)


def quantity_by_provider_type(spark: SparkSession, folder: str) -> DataFrame:
    """Listed quantity per provider type stored on the listings, largest first."""
    return reports.quantity_by_provider_type(Tables(spark, folder).food_listings)


def provider_contacts_in_city(
    spark: SparkSession, folder: str, city: str = DEFAULT_CONTACT_CITY
) -> DataFrame:
    """Contact details of the providers in a city, ignoring ASCII letter case."""
    return reports.provider_contacts_in_city(Tables(spark, folder).providers, city)


def top_receivers_by_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The five receiver names with the most claims, all statuses."""
    t = Tables(spark, folder)
    return reports.top_receivers_by_claims(t.claims, t.receivers)


def total_quantity_available(spark: SparkSession, folder: str) -> DataFrame:
    """Total listed quantity; claimed food is not subtracted."""
    return reports.total_quantity_available(Tables(spark, folder).food_listings)


def top_city_by_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listing location with the most listings."""
    return reports.top_city_by_listings(Tables(spark, folder).food_listings)


def quantity_by_food_type(spark: SparkSession, folder: str) -> DataFrame:
    """Food types by listed quantity, a missing type shown as 'Unknown'."""
    return reports.quantity_by_food_type(Tables(spark, folder).food_listings)


def claims_per_food_item(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per food name, all statuses, most claimed first."""
    t = Tables(spark, folder)
    return reports.claims_per_food_item(t.claims, t.food_listings)


def top_provider_by_completed_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The provider name whose listings have the most completed claims."""
    t = Tables(spark, folder)
    return reports.top_provider_by_completed_claims(t.claims, t.food_listings, t.providers)


def claim_status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows per status and their share of all claims in percent."""
    return reports.claim_status_share(Tables(spark, folder).claims)


def avg_quantity_per_receiver(spark: SparkSession, folder: str) -> DataFrame:
    """Mean listed quantity of the food each receiver name claimed."""
    t = Tables(spark, folder)
    return reports.avg_quantity_per_receiver(t.claims, t.food_listings, t.receivers)


def top_meal_type_by_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The meal type with the most claims."""
    t = Tables(spark, folder)
    return reports.top_meal_type_by_claims(t.claims, t.food_listings)


def quantity_per_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Listed quantity per provider name, largest first."""
    t = Tables(spark, folder)
    return reports.quantity_per_provider(t.food_listings, t.providers)


def top_city_by_claimed_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The receiver city that got the most food through completed claims."""
    t = Tables(spark, folder)
    return reports.top_city_by_claimed_quantity(t.claims, t.food_listings, t.receivers)


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Provider rows, receiver rows and total listed quantity, in one row."""
    t = Tables(spark, folder)
    return metrics.headline_metrics(t.providers, t.receivers, t.food_listings)


# Sidebar, filters and the combined view -----------------------------------


def sidebar_facets(spark: SparkSession, folder: str) -> DataFrame:
    """The four choice lists (cities, providers, food and meal types), ranked."""
    t = Tables(spark, folder)
    return explore.sidebar_facets(t.providers, t.food_listings)


def filter_providers(
    spark: SparkSession, folder: str, city: str | None = "Ostravstad", name: str | None = None
) -> DataFrame:
    """Provider rows matching an optional exact city and name."""
    return explore.filter_providers(Tables(spark, folder).providers, city, name)


def filter_listings(
    spark: SparkSession,
    folder: str,
    food_type: str | None = "Vegan",
    meal_type: str | None = "Lunch",
) -> DataFrame:
    """Listing rows matching an optional exact food type and meal type."""
    return explore.filter_listings(Tables(spark, folder).food_listings, food_type, meal_type)


def filtered_donations(spark: SparkSession, folder: str, **filters: str | None) -> DataFrame:
    """Filtered listings joined to filtered providers (NULL ids match)."""
    t = Tables(spark, folder)
    return explore.filtered_donations(t.wide("food_listings"), t.wide("providers"), **filters)


# Contact picker -------------------------------------------------------------


def provider_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct provider names numbered in order of first appearance."""
    return contacts.name_directory(with_row_order(Tables(spark, folder).providers))


def receiver_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct receiver names numbered in order of first appearance."""
    return contacts.name_directory(with_row_order(Tables(spark, folder).receivers))


def provider_first_contact(spark: SparkSession, folder: str) -> DataFrame:
    """For every provider name, the contact on its first row."""
    return contacts.first_contacts(with_row_order(Tables(spark, folder).providers))


def receiver_first_contact(spark: SparkSession, folder: str) -> DataFrame:
    """For every receiver name, the contact on its first row."""
    return contacts.first_contacts(with_row_order(Tables(spark, folder).receivers))


def contact_call_links(spark: SparkSession, folder: str) -> DataFrame:
    """Click-to-call ``tel:`` links for every provider and receiver name."""
    t = Tables(spark, folder)
    return contacts.contact_call_links(
        with_row_order(t.providers), with_row_order(t.receivers)
    )


# Provider changes: each writes a new providers version ---------------------


def _change_providers(
    spark: SparkSession, folder: str, change: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Write the changed providers as a new version that keeps their row order."""
    t = Tables(spark, folder)
    changed = change(with_row_order(t.providers), t.provider_edits)
    return TableStore.of(spark, folder).save(in_row_order(changed), "providers")


def insert_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Append every provider added through the form; writes a new providers version."""
    return _change_providers(spark, folder, changes.insert_providers)


def delete_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Remove providers whose id was submitted for deletion; writes a new version."""
    return _change_providers(spark, folder, changes.delete_providers)


def update_provider_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each id's latest contact update; writes a new providers version."""
    return _change_providers(spark, folder, changes.update_provider_contacts)


def apply_provider_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole change log in submission order; writes a new version."""
    return _change_providers(spark, folder, changes.apply_provider_edits)


def nightly_provider_publish(spark: SparkSession, folder: str, keep: int = 7) -> DataFrame:
    """One version of the providers table for each day with edits, of which the latest ``keep``
    can be read, and what each day changed.

    A version is written once, in full, before anything points to it; versions that are no
    longer among the latest aren't written at all. :func:`providers_on` reads one.
    """
    providers, edits = (read_table(spark, folder, name) for name in ("providers", "provider_edits"))
    store = TableStore.of(spark, folder)
    daily = changes.daily_changes(providers, edits).withColumn(
        "readable", F.row_number().over(Window.orderBy(F.col("day").desc())) <= keep
    )
    kept = [row.day for row in daily.filter("readable").select("day").sort("day").collect()]
    for day in kept:
        if store.current_version(f"providers_by_day/{day}") is None:
            until = edits.filter(utc_day("submitted_at") <= F.lit(day))
            version = changes.apply_provider_edits(with_row_order(providers), until)
            store.save(in_row_order(version), f"providers_by_day/{day}")
    return daily


def providers_on(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """The providers table as :func:`nightly_provider_publish` wrote it for a day."""
    version = TableStore.of(spark, folder).current(f"providers_by_day/{day}")
    if version is None:
        raise ValueError(f"no version of the providers was written for {day}")
    return version


def contact_book_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply and publish the provider edits; the contact picker from the new table, with each
    name's contact before."""
    before = with_row_order(Tables(spark, folder).providers)
    return contacts.contact_book(with_row_order(apply_provider_edits(spark, folder)), before)


def provider_edit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per id named by updates or deletions: known, counts, final contact, outcome."""
    t = Tables(spark, folder)
    return changes.provider_edit_audit(t.providers, t.provider_edits)


def provider_contact_as_of_claim(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim with the contact its listing's provider had at claim time."""
    t = Tables(spark, folder)
    return changes.provider_contact_as_of_claim(
        t.claims, t.food_listings, with_row_order(t.providers), t.provider_edits
    )


# Claim activity -------------------------------------------------------------


def claims_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The wide claim table with listing, provider and receiver details; written."""
    t = Tables(spark, folder)
    enriched = activity.claims_enriched(t.claims, t.food_listings, t.providers, t.receivers)
    return TableStore.of(spark, folder).save(enriched, "claims_enriched")


def clean_claims(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per claim with a standard status; writes it and the claims set aside."""
    t = Tables(spark, folder)
    kept, aside = outcomes.clean_claims(t.claims, t.food_listings, t.receivers)
    return TableStore.of(spark, folder).save_all({"clean_claims": kept, "claims_set_aside": aside})["clean_claims"]


def donation_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Who really received each listing, each handed out once; writes the ledger."""
    t = Tables(spark, folder)
    ledger = outcomes.donation_ledger(t.food_listings, t.listing_windows, clean_claims(spark, folder))
    return TableStore.of(spark, folder).save(ledger, "donation_ledger")


def food_waste_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Listed food fetched in time and food gone to waste, per city and month."""
    t = Tables(spark, folder)
    return outcomes.food_waste_by_city(t.food_listings, t.listing_windows, t.claims)


def reports_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply and publish the provider edits; the provider reports before and after."""
    t = Tables(spark, folder)
    others = (t.receivers, t.food_listings, t.claims)
    before = outcomes.provider_numbers(t.providers, *others)
    edited = apply_provider_edits(spark, folder)
    return outcomes.compare_reports(before, outcomes.provider_numbers(edited, *others))


def plan_pickups(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every open listing with the receiver of its city who should fetch it."""
    t = Tables(spark, folder)
    return pickups.plan_pickups(t.food_listings, t.listing_windows, t.claims, t.receivers, as_of)


def merge_duplicate_providers(spark: SparkSession, folder: str) -> DataFrame:
    """One record per business; writes the merged providers and their repointed listings."""
    merged, tables = _merged_tables(Tables(spark, folder))
    TableStore.of(spark, folder).save_all(tables)
    return merged


def _merged_tables(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The record of each business, and the providers and listings tables that follow from them."""
    ids = businesses.business_ids(t.providers).checkpoint()
    merged = businesses.merge_providers(t.providers, t.food_listings, ids).checkpoint()
    nameless = t.providers.filter(F.col("Provider_ID").isNull())
    return merged, {
        "providers": merged.select(t.providers.columns).unionByName(nameless),
        "food_listings": businesses.repoint_listings(t.food_listings, ids),
    }


def provider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing provider id: listings, quantity, claims and quantity handed over."""
    t = Tables(spark, folder)
    return activity.provider_scorecard(t.food_listings, t.claims, t.providers)


def receiver_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per receiver id: claims by status, quantity received, first and last claim."""
    t = Tables(spark, folder)
    return activity.receiver_activity(t.claims, t.food_listings)


def city_supply_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per city spelling: providers, receivers, listings, quantity listed and received."""
    t = Tables(spark, folder)
    return activity.city_supply_demand(t.providers, t.receivers, t.food_listings, t.claims)


def food_name_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per food name: listings, quantity, claims and completed claims."""
    t = Tables(spark, folder)
    return activity.food_name_demand(t.food_listings, t.claims)


def unclaimed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings nobody has claimed, the food most at risk of going to waste."""
    t = Tables(spark, folder)
    return activity.unclaimed_listings(t.food_listings, t.claims)


def quantity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and quantity for every combination of provider, food and meal type."""
    return activity.quantity_cube(Tables(spark, folder).food_listings)


def top_receivers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """In each receiver city, the three receiver names with the most claims."""
    t = Tables(spark, folder)
    return activity.top_receivers_per_city(t.claims, t.receivers)


def top_foods_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """In each listing location, the three food names with the most quantity."""
    return activity.top_foods_per_location(Tables(spark, folder).food_listings)


def claim_status_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per receiver city split into completed, pending, cancelled, other."""
    t = Tables(spark, folder)
    return activity.claim_status_by_city(t.claims, t.receivers)


def daily_claims_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per UTC day and status."""
    return activity.daily_claims_by_status(Tables(spark, folder).claims)


def cumulative_completed_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity handed over per UTC day, every day, with a running total."""
    t = Tables(spark, folder)
    return activity.cumulative_completed_quantity(t.claims, t.food_listings)


# Data quality ---------------------------------------------------------------


def _domain(t: Tables) -> dict[str, DataFrame]:
    return {name: t.get(name) for name in schemas.DOMAIN_TABLES}


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per link between tables: rows, NULL keys, orphan keys and matched rows."""
    t = Tables(spark, folder)
    return quality.orphan_key_report(
        t.providers, t.receivers, t.food_listings, t.claims, t.provider_edits
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on more than one row of their table, and whether those rows agree."""
    return quality.duplicate_key_report(_domain(Tables(spark, folder)))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows and exact copies."""
    t = Tables(spark, folder)
    return quality.exact_duplicate_rows({name: t.get(name) for name in (*schemas.DOMAIN_TABLES, "provider_edits", "csv_uploads")})


def claim_status_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every status spelling, its count, canonical form and whether it counts."""
    return quality.claim_status_variants(Tables(spark, folder).claims)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """City spellings that differ only by case, blanks or Unicode composition."""
    t = Tables(spark, folder)
    return quality.city_name_variants(t.providers, t.receivers, t.food_listings)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and blank values and distinct values per column."""
    return quality.null_profile(_domain(Tables(spark, folder)))


def listing_quantity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose quantity is missing, zero or negative."""
    return quality.listing_quantity_checks(Tables(spark, folder).food_listings)


def claim_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Claim ids whose rows disagree, with their statuses and time span."""
    return quality.claim_id_conflicts(Tables(spark, folder).claims)


def multi_claimed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with several completed claims, counted more than once in reports."""
    t = Tables(spark, folder)
    return quality.multi_claimed_listings(t.food_listings, t.claims)


# Loading uploaded CSV files --------------------------------------------------


def _ingest_kind(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    t = Tables(spark, folder)
    store = TableStore.of(spark, folder)
    kind_uploads = uploads.distinct_uploads(
        t.csv_uploads.filter(F.col("kind") == kind)
    )
    recs = uploads.records(kind_uploads).persist(StorageLevel.MEMORY_AND_DISK)
    bad = uploads.bad_fields(recs)
    quarantined = store.current("csv_quarantine")
    if quarantined is not None:  # the other kinds' fields stay
        bad = bad.unionByName(quarantined.filter(F.col("kind") != kind))
    try:
        written = store.save_all({kind: uploads.typed_records(recs, kind), "csv_quarantine": bad})
    finally:
        recs.unpersist()
    return written[kind]


def ingest_providers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load uploaded providers files into typed rows; writes table and quarantine."""
    return _ingest_kind(spark, folder, "providers")


def ingest_receivers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load uploaded receivers files into typed rows; writes table and quarantine."""
    return _ingest_kind(spark, folder, "receivers")


def ingest_listings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load uploaded listings files into typed rows; writes table and quarantine."""
    return _ingest_kind(spark, folder, "food_listings")


def ingest_claims_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load uploaded claims files into typed rows; writes table and quarantine."""
    return _ingest_kind(spark, folder, "claims")


def csv_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every bad integer field of every uploaded file; writes the quarantine."""
    bad = uploads.quarantine(Tables(spark, folder).csv_uploads)
    return TableStore.of(spark, folder).save(bad, "csv_quarantine")


def refresh_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four tables and the quarantine from all uploads, publish
    them together, then compute the headline metrics on the new tables."""
    t = Tables(spark, folder)
    recs = uploads.records(uploads.distinct_uploads(t.csv_uploads)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        tables = {kind: uploads.typed_records(recs, kind) for kind in uploads.KINDS}
        tables["csv_quarantine"] = uploads.bad_fields(recs)
        written = TableStore.of(spark, folder).save_all(tables)
    finally:
        recs.unpersist()
    return metrics.headline_metrics(
        written["providers"], written["receivers"], written["food_listings"]
    )


def load_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four tables from CSV files on disk, and report what each column received.

    ``folder`` has a subfolder with files for each table: ``providers``, ``receivers``,
    ``food_listings`` and ``claims``. Columns that aren't declared are kept as text. The
    tables and the quarantine of bad fields are published together.
    """
    tables, bad = {}, []
    for name, columns in schemas.UPLOAD_COLUMNS.items():
        schema = StructType([schemas.TABLES[name][column] for column in columns])
        tables[name] = csv_files.read_csv_table(spark, f"{folder.rstrip('/')}/{name}", name, schema=schema, keep_extra=True)
        rejected = csv_files.rejected_csv_rows(spark, f"{folder.rstrip('/')}/{name}", name, schema=schema)
        bad.append(rejected.select("file", F.lit(name).alias("kind"), F.inline("bad_fields")))
    written = TableStore.of(spark, folder).save_all({**tables, "csv_quarantine": reduce(DataFrame.unionByName, bad)})
    return quality.column_fill({name: written[name] for name in tables})


# Reports by name, chart data and published snapshots ---------------------------


def run_named_report(
    spark: SparkSession,
    folder: str,
    name: str = "top_city_by_claimed_quantity",
    city: str | None = DEFAULT_CONTACT_CITY,
) -> DataFrame:
    """Run one of the fifteen reports by name, binding the city."""
    return catalog.run_report(Tables(spark, folder), name, city)


def report_chart_series(
    spark: SparkSession, folder: str, city: str | None = DEFAULT_CONTACT_CITY
) -> DataFrame:
    """Bar-chart data (label, value) of every report with a numeric second column."""
    return catalog.report_chart_series(Tables(spark, folder), city)


def dashboard_on_clean_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every charted number on the stored tables and on cleaned ones, side by side.

    Cleaned tables hold one current row per claim, one provider per business, one
    spelling per city and no repeated rows. They are published in a store of their own,
    so that other jobs go on with the stored tables.
    """
    t = Tables(spark, folder)
    # Only the whole claims are needed, so they are written straight to their table.
    claims = outcomes.current_claims(t.claims, t.food_listings, t.receivers).filter("whole").drop("whole")
    _, merged = _merged_tables(t)
    usual = cleaning.usual_spellings(t.providers, t.receivers, t.food_listings).checkpoint()
    respelled = {
        "providers": cleaning.respell(merged["providers"], "City", usual),
        "receivers": cleaning.respell(t.receivers, "City", usual),
        "food_listings": cleaning.respell(merged["food_listings"], "Location", usual),
    }
    store = TableStore(spark, f"{TableStore.of(spark, folder).root}/clean")
    store.save_all({"claims": claims} | {name: df.distinct() for name, df in respelled.items()})
    return cleaning.compare_series(
        catalog.report_chart_series(t, DEFAULT_CONTACT_CITY),
        catalog.report_chart_series(Tables(spark, folder, store), DEFAULT_CONTACT_CITY),
    )


def publish_report_snapshots(
    spark: SparkSession,
    folder: str,
    run_date: dt.date | None = None,
    city: str | None = DEFAULT_CONTACT_CITY,
) -> DataFrame:
    """Write every report and the headline numbers under a run date."""
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    return catalog.publish_report_snapshots(Tables(spark, folder), day, city, TableStore.of(spark, folder))


# Network and duplicate groups -------------------------------------------------


def provider_receiver_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of providers and receivers linked by claims."""
    t = Tables(spark, folder)
    return graph.provider_receiver_components(t.food_listings, t.claims)


def provider_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Provider ids linked by shared phones or names and cities, transitively."""
    return graph.provider_duplicate_clusters(Tables(spark, folder).providers)


# Estimates, samples and learned answers ---------------------------------------


def approx_distinct_receivers_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct receivers that claimed food at each listing location."""
    t = Tables(spark, folder)
    return estimates.approx_distinct_receivers_by_location(t.claims, t.food_listings)


def approx_quantity_percentiles_by_food_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per type."""
    return estimates.approx_quantity_percentiles_by_food_type(Tables(spark, folder).food_listings)


def approx_top_food_names(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most claimed food names with their claim counts."""
    t = Tables(spark, folder)
    return estimates.top_food_names(t.claims, t.food_listings)


def sample_claims_by_status(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A reproducible sample of about one claim in a hundred of every status."""
    return estimates.sample_by_status(Tables(spark, folder).claims, fraction, seed)


def food_type_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a food type for names whose listings lack one."""
    return models.food_type_imputation(Tables(spark, folder).food_listings)


def claim_completion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score pending claims with the probability that they complete."""
    t = Tables(spark, folder)
    return models.claim_completion_model(t.claims, t.past_claims, t.food_listings)


def daily_claims_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast claims per receiver city for the week after the data ends."""
    t = Tables(spark, folder)
    return models.daily_claims_forecast(t.claims, t.receivers)


# Further donation reports -------------------------------------------------------


def completion_rate_by_food_type(spark: SparkSession, folder: str) -> DataFrame:
    """Claims per food type with the completed share."""
    t = Tables(spark, folder)
    return activity.completion_rate_by_food_type(t.claims, t.food_listings)


def locations_without_receivers(spark: SparkSession, folder: str) -> DataFrame:
    """Listing locations where no receiver is based."""
    t = Tables(spark, folder)
    return activity.locations_without_receivers(t.food_listings, t.receivers)


def provider_contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider id's contact over time, from the table and the edit log."""
    t = Tables(spark, folder)
    return changes.provider_contact_history(with_row_order(t.providers), t.provider_edits)


def provider_type_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose stored provider type differs from the provider's own."""
    t = Tables(spark, folder)
    return quality.provider_type_mismatches(t.food_listings, t.providers)


def shared_names(spark: SparkSession, folder: str) -> DataFrame:
    """Provider and receiver names carried by several ids."""
    t = Tables(spark, folder)
    return quality.shared_names(t.providers, t.receivers)


def receiver_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each receiver's claims grouped into sessions split by 30-minute gaps."""
    return sessions.receiver_sessions(Tables(spark, folder).claims)
