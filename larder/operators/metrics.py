"""The dashboard's three headline numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def provider_count(providers: DataFrame) -> DataFrame:
    """Provider rows, repeated rows and NULL ids included."""
    return providers.agg(F.count(F.lit(1)).alias("providers_count"))


def receiver_count(receivers: DataFrame) -> DataFrame:
    """Receiver rows, repeated rows and NULL ids included."""
    return receivers.agg(F.count(F.lit(1)).alias("receivers_count"))


def total_donations(listings: DataFrame) -> DataFrame:
    """Sum of listed Quantity; 0 rather than NULL when no row has one."""
    return listings.agg(F.coalesce(F.sum("Quantity"), F.lit(0).cast("bigint")).alias("total_donations"))


def headline_metrics(providers: DataFrame, receivers: DataFrame, listings: DataFrame) -> DataFrame:
    """One row: ``providers_count, receivers_count, total_donations``.

    The three single-row aggregates are combined as scalar subqueries, so
    each table is scanned once and nothing is joined.
    """
    spark = providers.sparkSession
    return spark.range(1).select(
        provider_count(providers).scalar().alias("providers_count"),
        receiver_count(receivers).scalar().alias("receivers_count"),
        total_donations(listings).scalar().alias("total_donations"),
    )


HEADLINE_METRICS_SQL = """
SELECT (SELECT COUNT(*) FROM providers) AS providers_count,
       (SELECT COUNT(*) FROM receivers) AS receivers_count,
       (SELECT CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) FROM food_listings) AS total_donations
"""
