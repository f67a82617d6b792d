"""What became of claims, listings and provider edits.

:func:`clean_claims` makes one trustworthy row of each claim, :func:`food_waste_by_city`
counts the food that nobody fetched in time, and :func:`compare_reports` shows what
a change to the providers does to the reports about them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import CANCELLED, COMPLETED, PENDING, trim_unicode, utc_day
from larder.functions.text import fold_text
from larder.operators import metrics, reports


def clean_claims(claims: DataFrame, listings: DataFrame, receivers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean claims, and those set aside because they point to no listing or
    no receiver.

    Status becomes ``Completed``, ``Pending`` or ``Cancelled`` whatever its letter
    case and outer blanks, anything else NULL. Equal rows count once, and of the
    rows of one Claim_ID the latest stays; ties go to the largest Food_ID,
    Receiver_ID and Status, NULL lowest. Rows without a Claim_ID stay apart.
    """
    marked = current_claims(claims, listings, receivers).checkpoint()
    return marked.filter("whole").drop("whole"), marked.filter(~F.col("whole")).drop("whole")


def current_claims(claims: DataFrame, listings: DataFrame, receivers: DataFrame) -> DataFrame:
    """The claims of :func:`clean_claims`, both kinds in one table, and in ``whole`` whether
    the listing and the receiver exist. Nothing is stored on the way."""
    known = F.lower(trim_unicode("Status"))
    status = reduce(lambda rest, s: F.when(known == s.lower(), s).otherwise(rest), (COMPLETED, PENDING, CANCELLED), F.lit(None))
    order = ["Claimed_At", "Food_ID", "Receiver_ID", "Status"]
    rows = claims.select("Claim_ID", "Food_ID", "Receiver_ID", status.cast("string").alias("Status"), "Claimed_At")
    latest = (
        rows.filter(F.col("Claim_ID").isNotNull()).groupBy("Claim_ID").agg(F.max(F.struct(*order)).alias("last")).select("Claim_ID", "last.*")
    )
    nameless = rows.filter(F.col("Claim_ID").isNull()).distinct()
    offered = _mark_known(latest.unionByName(nameless), listings, "Food_ID", "offered")
    marked = _mark_known(offered, receivers, "Receiver_ID", "known")
    whole = F.col("offered").isNotNull() & F.col("known").isNotNull()
    return marked.select(*claims.columns, whole.alias("whole"))


def _mark_known(rows: DataFrame, table: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with ``mark``: true if ``table`` has their ``key``, else NULL.

    The keys grow with the table, so they are merged and never collected for a broadcast.
    They are dealt out anew, so that both sides come straight from a shuffle and the rows
    of a very common key can be split.
    """
    keys = table.select(key).distinct().withColumn(mark, F.lit(True)).repartition(key, mark)
    return rows.join(keys.hint("merge"), key, "left")


def pickup_spans(windows: DataFrame) -> DataFrame:
    """``Food_ID, start, end``: from when until when each listing can be fetched, from its
    earliest listed_at to its latest pickup_by (NULL if it has none). Dealt out anew, so that a
    join can split the claims of a listing that very many want."""
    return (
        windows.filter(F.col("Food_ID").isNotNull())
        .groupBy("Food_ID")
        .agg(F.min("listed_at").alias("start"), F.max("pickup_by").alias("end"))
        .repartition("Food_ID", "start")
    )


def donation_ledger(listings: DataFrame, windows: DataFrame, claims: DataFrame) -> DataFrame:
    """``Food_ID, Claim_ID, Receiver_ID, received_at, quantity, late_claims``: who really
    received each listing.

    ``claims`` has one current row per claim (see :func:`clean_claims`). Food goes to the
    earliest completed claim in its time to be fetched, of equally early ones to the smallest
    Claim_ID (NULL last), then Receiver_ID. ``late_claims`` counts the other completed claims
    in that time, which got nothing. ``quantity`` sums a listing's different rows. Windows and
    listings are merged with the claims, never collected for a broadcast.
    """
    inside = (
        claims.filter(F.col("Status") == COMPLETED)
        .join(pickup_spans(windows).hint("merge"), "Food_ID")
        .filter(F.col("Claimed_At").between(F.col("start"), F.col("end")))
    )
    place = F.struct("Claimed_At", F.col("Claim_ID").isNull().alias("nameless"), "Claim_ID", "Receiver_ID")
    received = inside.groupBy("Food_ID").agg(F.min(place).alias("first"), (F.count(F.lit(1)) - 1).alias("late_claims"))
    offered = listings.distinct().groupBy("Food_ID").agg(F.sum("Quantity").alias("quantity"))
    return received.join(offered.hint("merge"), "Food_ID", "left").select(
        "Food_ID", "first.Claim_ID", "first.Receiver_ID", F.col("first.Claimed_At").alias("received_at"), "quantity", "late_claims"
    )


def food_waste_by_city(listings: DataFrame, windows: DataFrame, claims: DataFrame) -> DataFrame:
    """``city, month, rescued_listings, wasted_listings, rescued_quantity,
    wasted_quantity`` of listings whose time to be fetched is over.

    A Food_ID can be fetched from its earliest listed_at to its latest pickup_by.
    It is rescued when a completed claim falls in that time, and wasted otherwise.
    Listings are counted by folded Location and the UTC month in which the time
    ends; those without an end, or that end after the last claim, are left out.
    """
    last = claims.select(F.max("Claimed_At")).scalar()
    spans = pickup_spans(windows).filter(F.col("end") <= last)
    fetched = (
        claims.filter(F.col("Status") == COMPLETED)
        .select("Food_ID", "Claimed_At")
        .join(spans, "Food_ID")
        .filter(F.col("Claimed_At").between(F.col("start"), F.col("end")))
        .select("Food_ID")
        .distinct()
        .withColumn("rescued", F.lit(True))
    )
    ended = (
        listings.filter(F.col("Food_ID").isNotNull())
        .distinct()
        .select("Food_ID", "Location", "Quantity")
        .join(spans.select("Food_ID", "end"), "Food_ID")
        .join(fetched, "Food_ID", "left")
    )
    # Summed per spelling first, so that only distinct texts are folded.
    month = F.trunc(utc_day("end"), "month")
    rescued = F.coalesce("rescued", F.lit(False))
    measures = {
        "rescued_listings": F.count_if(rescued),
        "wasted_listings": F.count_if(~rescued),
        "rescued_quantity": F.coalesce(F.sum(F.when(rescued, F.col("Quantity"))), F.lit(0)),
        "wasted_quantity": F.coalesce(F.sum(F.when(~rescued, F.col("Quantity"))), F.lit(0)),
    }
    by_spelling = ended.groupBy("Location", month.alias("month")).agg(*(m.alias(name) for name, m in measures.items()))
    return (
        by_spelling.groupBy(fold_text("Location").alias("city"), "month")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select("city", "month", *measures)
    )


def provider_numbers(providers: DataFrame, receivers: DataFrame, listings: DataFrame, claims: DataFrame) -> DataFrame:
    """``report, label, number`` of all reports about providers."""
    results = {
        "providers_by_city": reports.providers_by_city(providers),
        "quantity_per_provider": reports.quantity_per_provider(listings, providers),
        "top_provider_by_completed_claims": reports.top_provider_by_completed_claims(claims, listings, providers),
        "headline_metrics": metrics.headline_metrics(providers, receivers, listings).select(
            F.lit("providers_count"), "providers_count"
        ),
    }
    parts = [
        df.toDF("label", "number").select(F.lit(name).alias("report"), "label", F.col("number").cast("bigint").alias("number"))
        for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """``report, label, before, after``: the numbers of two runs side by side,
    NULL where a run lacks the label."""
    nothing = F.lit(None).cast("bigint")
    both = before.select("report", "label", F.col("number").alias("before"), nothing.alias("after")).unionByName(
        after.select("report", "label", nothing.alias("before"), F.col("number").alias("after"))
    )
    return both.groupBy("report", "label").agg(F.max("before").alias("before"), F.max("after").alias("after"))
