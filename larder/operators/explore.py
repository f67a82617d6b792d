"""Sidebar facets, optional filters and the combined donation view.

Unlike the contact report, these filters are exact and case-sensitive, and
the combined view pairs a NULL provider id with every NULL provider id, as
a data-frame merge does (a SQL join would drop them).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import optional_equals
from larder.functions.positions import number_rows_within

# Facet name -> (table, column) it lists.
FACETS = {
    "city": ("providers", "City"),
    "provider": ("providers", "Name"),
    "food_type": ("food_listings", "Food_Type"),
    "meal_type": ("food_listings", "Meal_Type"),
}


def facet_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of one column, sorted in code-point order."""
    return df.select(column).dropna().distinct().orderBy(column)


def sidebar_facets(providers: DataFrame, listings: DataFrame) -> DataFrame:
    """``facet, value, position``: the four choice lists from the unfiltered
    tables; ``position`` is the 1-based rank of value within its facet."""
    tables = {"providers": providers, "food_listings": listings}
    parts = [
        tables[table]
        .select(F.lit(facet).alias("facet"), F.col(column).alias("value"))
        .dropna()
        .distinct()
        for facet, (table, column) in FACETS.items()
    ]
    values = reduce(DataFrame.unionByName, parts)
    return number_rows_within(values, "facet", "value").select("facet", "value", "position")


def filter_providers(
    providers: DataFrame, city: str | None = None, name: str | None = None
) -> DataFrame:
    """Provider rows whose City and Name equal the given values exactly;
    an absent value filters nothing."""
    return providers.filter(optional_equals("City", city) & optional_equals("Name", name))


def filter_listings(
    listings: DataFrame, food_type: str | None = None, meal_type: str | None = None
) -> DataFrame:
    """Listing rows whose Food_Type and Meal_Type equal the given values
    exactly; ``Unknown`` matches only the stored text, never NULL."""
    return listings.filter(
        optional_equals("Food_Type", food_type) & optional_equals("Meal_Type", meal_type)
    )


PROVIDER_DETAILS = ["Name", "Type", "Address", "City", "Contact"]

# Tasks that pair the listings and providers without a Provider_ID.
NAMELESS_SHARES = 200


def filtered_donations(
    listings: DataFrame,
    providers: DataFrame,
    city: str | None = None,
    name: str | None = None,
    food_type: str | None = None,
    meal_type: str | None = None,
) -> DataFrame:
    """Filtered listings paired with filtered providers of equal Provider_ID,
    NULL equal to NULL; listing columns first, then the provider details.

    The filters are applied before the join, so they reach the Parquet scans. Further
    columns of either table are shown too; a provider's that has the name of a listing's
    ends in ``_provider``.
    """
    kept_listings = filter_listings(listings, food_type, meal_type)
    extra = [c for c in providers.columns if c not in ("Provider_ID", *PROVIDER_DETAILS)]
    names = {c: f"{c}_provider" if c in kept_listings.columns else c for c in extra}
    kept_providers = filter_providers(providers, city, name).select(
        F.col("Provider_ID").alias("_pid"), *PROVIDER_DETAILS, *(F.col(f"`{c}`").alias(own) for c, own in names.items())
    )
    known = kept_listings.join(kept_providers, kept_listings["Provider_ID"] == kept_providers["_pid"])
    # Listings without an id pair with every provider without one. They are dealt out in
    # shares that each get all these providers, or one task would make all the pairs.
    share = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in kept_listings.columns)), F.lit(NAMELESS_SHARES))
    nameless = kept_listings.filter(F.col("Provider_ID").isNull()).withColumn("_share", share)
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(NAMELESS_SHARES - 1).cast("long")))
    others = kept_providers.filter(F.col("_pid").isNull()).withColumn("_share", shares)
    pairs = nameless.repartition(NAMELESS_SHARES, "_share").join(others, "_share")
    return known.drop("_pid").unionByName(pairs.drop("_pid", "_share"))


FILTER_PROVIDERS_SQL = """
SELECT * FROM providers WHERE City = 'Ostravstad'
"""

FILTER_LISTINGS_SQL = """
SELECT * FROM food_listings WHERE Food_Type = 'Vegan' AND Meal_Type = 'Lunch'
"""

FILTERED_DONATIONS_SQL = """
SELECT f.*, p.Name, p.Type, p.Address, p.City, p.Contact
FROM food_listings f JOIN providers p ON f.Provider_ID IS NOT DISTINCT FROM p.Provider_ID
"""

SIDEBAR_FACETS_SQL = """
WITH v AS (
  SELECT DISTINCT 'city' AS facet, City AS value FROM providers WHERE City IS NOT NULL
  UNION ALL SELECT DISTINCT 'provider', Name FROM providers WHERE Name IS NOT NULL
  UNION ALL SELECT DISTINCT 'food_type', Food_Type FROM food_listings WHERE Food_Type IS NOT NULL
  UNION ALL SELECT DISTINCT 'meal_type', Meal_Type FROM food_listings WHERE Meal_Type IS NOT NULL
)
SELECT facet, value,
       CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM v
"""
