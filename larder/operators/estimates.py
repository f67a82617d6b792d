"""Estimates and reproducible samples.

Percentiles use the Greenwald-Khanna sketch, which merges partial sketches
across tasks, so a group holding most of the rows costs no more than its
share of the scan. Distinct counts and top lists are exact where an exact
two-stage aggregation is as cheap as a sketch. The sample decides
each row from a hash of its position in the table, so it is the same on
every cluster layout and every re-run with the same seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.spread import spread
from larder.operators.reports import claim_counts_by
from larder.sources.tables import row_order_key

# Rank accuracy of the percentile sketch: error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (0.5, 0.9, 0.99)


def approx_distinct_receivers_by_location(claims: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct non-NULL Receiver_IDs per listing Location among claims
    paired with listings of equal Food_ID.

    Counted exactly, in two aggregations: distinct (Location, Receiver_ID)
    pairs first, hashed on both columns so a busy location spreads over
    many tasks, then a count per Location. A HyperLogLog sketch is no
    cheaper here and can miss a small group by one (a register collision),
    more than a few percent of a count of ten.

    Most pairs occur once, so they are compared only after they are spread out,
    and claims pass by the (much fewer) listings without being sorted.
    """
    claimed = claims.filter(F.col("Food_ID").isNotNull()).select("Food_ID", "Receiver_ID")
    located = listings.filter(F.col("Food_ID").isNotNull()).select("Food_ID", "Location").distinct()
    pairs = claimed.join(located.hint("shuffle_hash"), "Food_ID").select("Location", "Receiver_ID")
    return (
        spread(pairs, "Location", "Receiver_ID")
        .distinct()
        .groupBy("Location")
        .agg(F.count("Receiver_ID").alias("receivers_estimate"))
    )


def approx_quantity_percentiles_by_food_type(listings: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of listed Quantity per
    Food_Type; each answer is a listed quantity."""
    qs = F.percentile_approx("Quantity", list(PERCENTILES), PERCENTILE_ACCURACY)
    return (
        listings.filter(F.col("Quantity").isNotNull())
        .groupBy("Food_Type")
        .agg(qs.alias("q"))
        .select(
            "Food_Type",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def top_food_names(claims: DataFrame, listings: DataFrame, k: int = 20) -> DataFrame:
    """The k most claimed food names with their claim counts.

    The counts are exact: per-Food_ID claim counts are aggregated map-side
    and joined to the (much smaller) listings, so the exact answer costs no
    more than a sketch would, and it is within any error bound."""
    per_food = claim_counts_by(claims, "Food_ID")
    return (
        per_food.join(listings.filter(F.col("Food_Name").isNotNull()).select("Food_ID", "Food_Name"), "Food_ID")
        .groupBy("Food_Name")
        .agg(F.sum("claims").alias("est_claims"))
        .orderBy(F.col("est_claims").desc(), F.col("Food_Name").asc())
        .limit(k)
    )


def sample_by_status(claims: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each claims row kept independently with probability ``fraction``,
    hence about that share of every Status group.

    The decision hashes the seed with the row's file and position, so the
    same seed and input give the same rows however the table is split into
    tasks, and repeated rows are decided independently. ``claims`` must be a
    Parquet scan (the row position comes from its metadata).
    """
    draw = F.xxhash64(F.lit(seed), row_order_key())
    unit = F.pmod(draw, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return claims.filter(unit < F.lit(fraction)).select(*claims.columns)


APPROX_DISTINCT_RECEIVERS_BY_LOCATION_SQL = """
SELECT f.Location, COUNT(DISTINCT c.Receiver_ID) AS receivers_estimate
FROM claims c JOIN food_listings f ON c.Food_ID = f.Food_ID
GROUP BY f.Location
"""
