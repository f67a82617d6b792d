"""The fifteen reports by name: run one, chart them, publish them.

``REPORTS`` maps each report's name to a function of the table set. The contact report is the only one with a parameter, the
city, which is bound when it runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import metrics, reports
from larder.sinks.store import TableStore
from larder.sources.tables import Tables


@dataclass(frozen=True)
class SummedTables(Tables):
    """Tables for a run of all reports, with their claims summed once for those that share sums."""

    claim_sums: reports.ClaimSums | None = None

    @classmethod
    def of(cls, t: Tables) -> SummedTables:
        return cls(t.spark, t.folder, t.store, reports.sum_claims(t.claims, t.food_listings))


def _claims(t: Tables) -> DataFrame | reports.ClaimSums:
    return t.claim_sums if isinstance(t, SummedTables) else t.claims


REPORTS: dict[str, Callable[..., DataFrame]] = {
    "providers_by_city": lambda t, **_: reports.providers_by_city(t.providers),
    "receivers_by_city": lambda t, **_: reports.receivers_by_city(t.receivers),
    "quantity_by_provider_type": lambda t, **_: reports.quantity_by_provider_type(
        t.food_listings
    ),
    "provider_contacts_in_city": lambda t, city=None, **_: reports.provider_contacts_in_city(
        t.providers, city
    ),
    "top_receivers_by_claims": lambda t, **_: reports.top_receivers_by_claims(
        t.claims, t.receivers
    ),
    "total_quantity_available": lambda t, **_: reports.total_quantity_available(
        t.food_listings
    ),
    "top_city_by_listings": lambda t, **_: reports.top_city_by_listings(t.food_listings),
    "quantity_by_food_type": lambda t, **_: reports.quantity_by_food_type(t.food_listings),
    "claims_per_food_item": lambda t, **_: reports.claims_per_food_item(
        _claims(t), t.food_listings
    ),
    "top_provider_by_completed_claims": lambda t, **_: reports.top_provider_by_completed_claims(
        _claims(t), t.food_listings, t.providers
    ),
    "claim_status_share": lambda t, **_: reports.claim_status_share(t.claims),
    "avg_quantity_per_receiver": lambda t, **_: reports.avg_quantity_per_receiver(
        _claims(t), t.food_listings, t.receivers
    ),
    "top_meal_type_by_claims": lambda t, **_: reports.top_meal_type_by_claims(
        _claims(t), t.food_listings
    ),
    "quantity_per_provider": lambda t, **_: reports.quantity_per_provider(
        t.food_listings, t.providers
    ),
    "top_city_by_claimed_quantity": lambda t, **_: reports.top_city_by_claimed_quantity(
        _claims(t), t.food_listings, t.receivers
    ),
}


def run_report(tables: Tables, name: str, city: str | None = None) -> DataFrame:
    """Run one report chosen by name, binding ``city`` where the report takes it."""
    if name not in REPORTS:
        raise KeyError(f"no report named {name!r}")
    return REPORTS[name](tables, city=city)


def chart_series(name: str, df: DataFrame) -> DataFrame | None:
    """``report, x, y`` bar-chart data: the first column as text and the
    second as double, or None when the second column is not numeric."""
    fields = df.schema.fields
    if len(fields) < 2 or not isinstance(fields[1].dataType, T.NumericType):
        return None
    return df.select(
        F.lit(name).alias("report"),
        F.col(fields[0].name).cast("string").alias("x"),
        F.col(fields[1].name).cast("double").alias("y"),
    )


def report_chart_series(tables: Tables, city: str | None) -> DataFrame:
    """Chart data of every chartable report, one row per report row."""
    summed = SummedTables.of(tables)
    parts = [
        series
        for name in REPORTS
        if (series := chart_series(name, run_report(summed, name, city))) is not None
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot(store: TableStore, run_date: dt.date, report: str) -> DataFrame | None:
    """A report as last published for a date, None if it never was."""
    return store.current(f"snapshots/{run_date.isoformat()}/{report}")


def publish_report_snapshots(
    tables: Tables, run_date: dt.date, city: str | None, store: TableStore
) -> DataFrame:
    """Write every report and the headline metrics to its own folder under
    the run date; returns ``report, rows`` per result.

    All are written first and made current together, so a failure leaves the
    date's earlier results whole, and other dates are untouched. Read one with
    :func:`snapshot`.
    """
    summed = SummedTables.of(tables)
    results = {name: run_report(summed, name, city) for name in REPORTS}
    results["headline_metrics"] = metrics.headline_metrics(
        tables.providers, tables.receivers, tables.food_listings
    )
    prefix = f"snapshots/{run_date.isoformat()}/"
    written = store.save_all({prefix + name: result for name, result in results.items()})
    counts = [
        df.agg(F.lit(name.removeprefix(prefix)).alias("report"), F.count(F.lit(1)).alias("rows"))
        for name, df in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)
