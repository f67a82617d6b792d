"""Claim activity beyond the fifteen reports: the enriched claim table,
per-provider and per-receiver scorecards, city supply and demand, food
demand, per-group top lists and the claim time series.

Pair semantics are those of the reports: a claim pairs with every listing
row of its (non-NULL) Food_ID, so repeated ids multiply. Counts and sums
over pairs are computed from per-key subtotals of the claims table, which
keeps the shuffle small and turns a hot key into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import (
    CANCELLED,
    COMPLETED,
    PENDING,
    count_if,
    exact_status,
    round_share,
    utc_day,
)
from larder.operators.reports import claimed_quantity_by_city, listing_quantity_by_food

def claims_enriched(
    claims: DataFrame, listings: DataFrame, providers: DataFrame, receivers: DataFrame
) -> DataFrame:
    """One wide row per claim and matching listing, provider and receiver;
    every claim appears at least once, with NULL details where nothing
    matches."""
    listing_side = (
        listings.filter(F.col("Food_ID").isNotNull())
        .select("Food_ID", "Food_Name", "Quantity", "Provider_ID", "Location", "Food_Type", "Meal_Type")
        .join(
            providers.filter(F.col("Provider_ID").isNotNull()).select(
                "Provider_ID",
                F.col("Name").alias("provider_name"),
                F.col("City").alias("provider_city"),
            ),
            "Provider_ID",
            "left",
        )
    )
    receiver_side = receivers.filter(F.col("Receiver_ID").isNotNull()).select(
        "Receiver_ID", F.col("Name").alias("receiver_name"), F.col("City").alias("receiver_city")
    )
    # Receivers first: they add less to the rows that the second join shuffles.
    return (
        claims.join(receiver_side, "Receiver_ID", "left")
        .join(listing_side, "Food_ID", "left")
        .select(
            "Claim_ID",
            "Food_ID",
            "Receiver_ID",
            "Status",
            "Claimed_At",
            "Food_Name",
            "Quantity",
            "Provider_ID",
            "Location",
            "Food_Type",
            "Meal_Type",
            "provider_name",
            "provider_city",
            "receiver_name",
            "receiver_city",
        )
    )


def claim_counts_by_food(claims: DataFrame) -> DataFrame:
    """``Food_ID, claim_rows, completed_rows, claim_ids, completed_ids``:
    per non-NULL Food_ID, claim rows and rows with a non-NULL Claim_ID, in
    all and with Status exactly ``Completed``."""
    completed = exact_status("Status", COMPLETED)
    return (
        claims.filter(F.col("Food_ID").isNotNull())
        .groupBy("Food_ID")
        .agg(
            F.count(F.lit(1)).alias("claim_rows"),
            count_if(completed).alias("completed_rows"),
            count_if(exact_status("Status", CANCELLED)).alias("cancelled_rows"),
            F.count("Claim_ID").alias("claim_ids"),
            count_if(completed & F.col("Claim_ID").isNotNull()).alias("completed_ids"),
        )
    )


def _with_claims(listings: DataFrame, claims: DataFrame) -> DataFrame:
    """Listings with their :func:`claim_counts_by_food`. Those without a Food_ID
    match no claim and needn't be shuffled, which would put them all in one task."""
    known, unknown = listings.filter(F.col("Food_ID").isNotNull()), listings.filter(F.col("Food_ID").isNull())
    counted = known.join(claim_counts_by_food(claims), "Food_ID", "left")
    return counted.unionByName(unknown, allowMissingColumns=True)


def provider_scorecard(
    listings: DataFrame, claims: DataFrame, providers: DataFrame
) -> DataFrame:
    """Per non-NULL listing Provider_ID: whether a providers row has it,
    listing rows, listed quantity, claim pairs, completed pairs and the
    quantity handed over (each completed pair carries the listing's whole
    quantity)."""
    per_listing = _with_claims(listings.filter(F.col("Provider_ID").isNotNull()), claims)
    per_provider = per_listing.groupBy("Provider_ID").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("Quantity").alias("listed_quantity"),
        F.coalesce(F.sum("claim_rows"), F.lit(0)).alias("claims"),
        F.coalesce(F.sum("completed_rows"), F.lit(0)).alias("completed_claims"),
        F.sum(F.when(F.col("completed_rows") > 0, F.col("Quantity") * F.col("completed_rows"))).alias(
            "completed_quantity"
        ),
    )
    known = (
        providers.filter(F.col("Provider_ID").isNotNull())
        .select("Provider_ID")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    return per_provider.join(known, "Provider_ID", "left").select(
        "Provider_ID",
        F.coalesce("known", F.lit(False)).alias("known"),
        "listings",
        "listed_quantity",
        F.col("claims").cast("bigint").alias("claims"),
        F.col("completed_claims").cast("bigint").alias("completed_claims"),
        "completed_quantity",
    )


def receiver_activity(claims: DataFrame, listings: DataFrame) -> DataFrame:
    """Per non-NULL claim Receiver_ID: claim rows, rows per exact status,
    quantity received through completed claims, first and last claim time."""
    with_receiver = claims.filter(F.col("Receiver_ID").isNotNull())
    counts = with_receiver.groupBy("Receiver_ID").agg(
        F.count(F.lit(1)).alias("claims"),
        count_if(exact_status("Status", COMPLETED)).alias("completed"),
        count_if(exact_status("Status", PENDING)).alias("pending"),
        count_if(exact_status("Status", CANCELLED)).alias("cancelled"),
        F.min("Claimed_At").alias("first_claim_at"),
        F.max("Claimed_At").alias("last_claim_at"),
    )
    received = (
        with_receiver.filter((F.col("Status") == COMPLETED) & F.col("Food_ID").isNotNull())
        .groupBy("Receiver_ID", "Food_ID")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(listings.select("Food_ID", F.col("Quantity").alias("quantity")), "Food_ID")
        .groupBy("Receiver_ID")
        .agg(F.sum(F.col("quantity") * F.col("n")).alias("quantity_completed"))
    )
    return counts.join(received, "Receiver_ID", "left").select(
        "Receiver_ID",
        "claims",
        "completed",
        "pending",
        "cancelled",
        "quantity_completed",
        "first_claim_at",
        "last_claim_at",
    )


def city_supply_demand(
    providers: DataFrame, receivers: DataFrame, listings: DataFrame, claims: DataFrame
) -> DataFrame:
    """Per exact city text found in providers.City, receivers.City or
    listings.Location: providers and receivers there, listings and listed
    quantity there, and the quantity its receivers got through completed
    claims. Built as one union and one aggregation rather than a chain of
    outer joins."""
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("bigint")
    parts = [
        providers.groupBy(F.col("City").alias("city")).agg(
            F.count(F.lit(1)).alias("providers"), zero.alias("receivers"), zero.alias("listings"),
            none.alias("listed_quantity"), none.alias("received_quantity"),
        ),
        receivers.groupBy(F.col("City").alias("city")).agg(
            zero.alias("providers"), F.count(F.lit(1)).alias("receivers"), zero.alias("listings"),
            none.alias("listed_quantity"), none.alias("received_quantity"),
        ),
        listings.groupBy(F.col("Location").alias("city")).agg(
            zero.alias("providers"), zero.alias("receivers"), F.count(F.lit(1)).alias("listings"),
            F.sum("Quantity").alias("listed_quantity"), none.alias("received_quantity"),
        ),
        claimed_quantity_by_city(claims, listings, receivers).select(
            "city", zero.alias("providers"), zero.alias("receivers"), zero.alias("listings"),
            none.alias("listed_quantity"), F.col("total_quantity_claimed").alias("received_quantity"),
        ),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.sum("providers").alias("providers"),
            F.sum("receivers").alias("receivers"),
            F.sum("listings").alias("listings"),
            F.sum("listed_quantity").alias("listed_quantity"),
            F.sum("received_quantity").alias("received_quantity"),
        )
    )


def food_name_demand(listings: DataFrame, claims: DataFrame) -> DataFrame:
    """Per listing Food_Name (NULL a group): listing rows, listed quantity,
    claim pairs with a non-NULL Claim_ID and those with Status exactly
    ``Completed``; names never claimed show 0."""
    return _with_claims(listings, claims).groupBy("Food_Name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("Quantity").alias("listed_quantity"),
        F.coalesce(F.sum("claim_ids"), F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce(F.sum("completed_ids"), F.lit(0)).cast("bigint").alias("completed_claims"),
    )


def unclaimed_listings(listings: DataFrame, claims: DataFrame) -> DataFrame:
    """Listing rows whose Food_ID is NULL or named by no claim."""
    claimed = claims.filter(F.col("Food_ID").isNotNull()).select("Food_ID").distinct()
    known = listings.filter(F.col("Food_ID").isNotNull()).join(claimed, "Food_ID", "left_anti")
    return known.select(*listings.columns).unionByName(listings.filter(F.col("Food_ID").isNull()))


def quantity_cube(listings: DataFrame) -> DataFrame:
    """Listing count and listed quantity for every combination of provider
    type, food type and meal type with all subtotals. ``level`` marks the
    rolled-up columns: 4 Provider_Type, 2 Food_Type, 1 Meal_Type."""
    return listings.cube("Provider_Type", "Food_Type", "Meal_Type").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("listings"),
        F.sum("Quantity").alias("total_quantity"),
    ).select("Provider_Type", "Food_Type", "Meal_Type", "level", "listings", "total_quantity")


def _top_per_group(df: DataFrame, group: str, measure: str, label: str, k: int) -> DataFrame:
    """Rows ranked 1..k inside each ``group`` by ``measure`` descending, then
    ``label`` ascending. Spark applies the rank limit inside each map task
    before the shuffle, so a large group sends only k rows per task."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(label).asc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_receivers_per_city(claims: DataFrame, receivers: DataFrame, k: int = 3) -> DataFrame:
    """In each receiver City, the k receiver names with most claims
    (non-NULL Claim_IDs), all statuses; NULL City or Name left out."""
    per_id = (
        claims.filter(F.col("Receiver_ID").isNotNull())
        .groupBy("Receiver_ID")
        .agg(F.count("Claim_ID").alias("claims"))
    )
    per_name = (
        per_id.join(
            receivers.filter(F.col("City").isNotNull() & F.col("Name").isNotNull()).select(
                "Receiver_ID", "City", "Name"
            ),
            "Receiver_ID",
        )
        .groupBy(F.col("City").alias("city"), F.col("Name").alias("Receiver_Name"))
        .agg(F.sum("claims").alias("Total_Claims"))
    )
    return _top_per_group(per_name, "city", "Total_Claims", "Receiver_Name", k).select(
        "city", F.col("rank").cast("int").alias("rank"), "Receiver_Name", "Total_Claims"
    )


def top_foods_per_location(listings: DataFrame, k: int = 3) -> DataFrame:
    """In each listing Location, the k food names with the largest listed
    quantity; groups whose quantity is NULL are left out."""
    per_name = (
        listings.filter(F.col("Location").isNotNull() & F.col("Food_Name").isNotNull())
        .groupBy("Location", "Food_Name")
        .agg(F.sum("Quantity").alias("total_quantity"))
        .filter(F.col("total_quantity").isNotNull())
    )
    return _top_per_group(per_name, "Location", "total_quantity", "Food_Name", k).select(
        "Location", F.col("rank").cast("int").alias("rank"), "Food_Name", "total_quantity"
    )


def claim_status_by_city(claims: DataFrame, receivers: DataFrame) -> DataFrame:
    """Claim pairs per receiver City split by exact status into completed,
    pending, cancelled and other (NULL included), with the total."""
    per_id = (
        claims.filter(F.col("Receiver_ID").isNotNull())
        .groupBy("Receiver_ID")
        .agg(
            count_if(exact_status("Status", COMPLETED)).alias("completed"),
            count_if(exact_status("Status", PENDING)).alias("pending"),
            count_if(exact_status("Status", CANCELLED)).alias("cancelled"),
            F.count(F.lit(1)).alias("total"),
        )
    )
    return (
        per_id.join(receivers.select("Receiver_ID", "City"), "Receiver_ID")
        .groupBy(F.col("City").alias("city"))
        .agg(
            F.sum("completed").alias("completed"),
            F.sum("pending").alias("pending"),
            F.sum("cancelled").alias("cancelled"),
            F.sum("total").alias("total"),
        )
        .select(
            "city",
            "completed",
            "pending",
            "cancelled",
            (F.col("total") - F.col("completed") - F.col("pending") - F.col("cancelled")).alias(
                "other"
            ),
            "total",
        )
    )


def daily_claims_by_status(claims: DataFrame) -> DataFrame:
    """Claim rows per UTC day of Claimed_At and exact Status."""
    return claims.groupBy(utc_day("Claimed_At").alias("day"), "Status").agg(
        F.count(F.lit(1)).alias("claims")
    )


def cumulative_completed_quantity(claims: DataFrame, listings: DataFrame) -> DataFrame:
    """Quantity handed over through completed claims per UTC day, every day
    from the first to the last claim date, with a running total.

    The running total is a window over days; the number of days is bounded
    by the calendar span of the data, not by the number of claims.
    """
    quantities = listing_quantity_by_food(listings).select(
        "Food_ID", F.coalesce("quantity", F.lit(0)).alias("quantity")
    )
    per_day = (
        claims.filter((F.col("Status") == COMPLETED) & F.col("Food_ID").isNotNull())
        .groupBy(utc_day("Claimed_At").alias("day"), "Food_ID")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(quantities, "Food_ID")
        .groupBy("day")
        .agg(F.sum(F.col("n") * F.col("quantity")).alias("quantity"))
    )
    days = claims.agg(
        F.min(utc_day("Claimed_At")).alias("first"), F.max(utc_day("Claimed_At")).alias("last")
    ).select(F.explode(F.sequence("first", "last")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(per_day, "day", "left")
        .select("day", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"))
        .withColumn("running_quantity", F.sum("quantity").over(w).cast("bigint"))
    )


CLAIMS_ENRICHED_SQL = """
WITH ls AS (
  SELECT f.Food_ID, f.Food_Name, f.Quantity, f.Provider_ID, f.Location, f.Food_Type, f.Meal_Type,
         p.Name AS provider_name, p.City AS provider_city
  FROM food_listings f LEFT JOIN providers p ON f.Provider_ID = p.Provider_ID
  WHERE f.Food_ID IS NOT NULL
)
SELECT c.Claim_ID, c.Food_ID, c.Receiver_ID, c.Status, c.Claimed_At,
       ls.Food_Name, ls.Quantity, ls.Provider_ID, ls.Location, ls.Food_Type, ls.Meal_Type,
       ls.provider_name, ls.provider_city, r.Name AS receiver_name, r.City AS receiver_city
FROM claims c LEFT JOIN ls ON c.Food_ID = ls.Food_ID
LEFT JOIN receivers r ON c.Receiver_ID = r.Receiver_ID
"""

PROVIDER_SCORECARD_SQL = """
WITH pairs AS (
  SELECT f.Provider_ID, f.Quantity, c.Status, c.Food_ID AS claimed
  FROM food_listings f LEFT JOIN claims c ON c.Food_ID = f.Food_ID
  WHERE f.Provider_ID IS NOT NULL
), lst AS (
  SELECT Provider_ID, COUNT(*) AS listings, CAST(SUM(Quantity) AS BIGINT) AS listed_quantity
  FROM food_listings WHERE Provider_ID IS NOT NULL GROUP BY Provider_ID
), clm AS (
  SELECT Provider_ID, COUNT(claimed) AS claims,
         COUNT(claimed) FILTER (WHERE Status = 'Completed') AS completed_claims,
         CAST(SUM(Quantity) FILTER (WHERE Status = 'Completed' AND claimed IS NOT NULL) AS BIGINT)
           AS completed_quantity
  FROM pairs GROUP BY Provider_ID
)
SELECT lst.Provider_ID,
       lst.Provider_ID IN (SELECT Provider_ID FROM providers WHERE Provider_ID IS NOT NULL) AS known,
       listings, listed_quantity, claims, completed_claims, completed_quantity
FROM lst JOIN clm ON lst.Provider_ID = clm.Provider_ID
"""

RECEIVER_ACTIVITY_SQL = """
WITH q AS (
  SELECT c.Receiver_ID, CAST(SUM(f.Quantity) AS BIGINT) AS quantity_completed
  FROM claims c JOIN food_listings f ON c.Food_ID = f.Food_ID
  WHERE c.Status = 'Completed' GROUP BY c.Receiver_ID
)
SELECT c.Receiver_ID, COUNT(*) AS claims,
       COUNT(*) FILTER (WHERE Status = 'Completed') AS completed,
       COUNT(*) FILTER (WHERE Status = 'Pending') AS pending,
       COUNT(*) FILTER (WHERE Status = 'Cancelled') AS cancelled,
       ANY_VALUE(q.quantity_completed) AS quantity_completed,
       MIN(Claimed_At) AS first_claim_at, MAX(Claimed_At) AS last_claim_at
FROM claims c LEFT JOIN q ON c.Receiver_ID = q.Receiver_ID
WHERE c.Receiver_ID IS NOT NULL GROUP BY c.Receiver_ID
"""

CITY_SUPPLY_DEMAND_SQL = """
WITH cities AS (
  SELECT City AS city FROM providers UNION SELECT City FROM receivers
  UNION SELECT Location FROM food_listings
), got AS (
  SELECT r.City AS city, CAST(SUM(f.Quantity) AS BIGINT) AS received_quantity
  FROM claims c JOIN food_listings f ON c.Food_ID = f.Food_ID
  JOIN receivers r ON c.Receiver_ID = r.Receiver_ID
  WHERE c.Status = 'Completed' GROUP BY r.City
)
SELECT city,
       (SELECT COUNT(*) FROM providers p WHERE p.City = cities.city) AS providers,
       (SELECT COUNT(*) FROM receivers r WHERE r.City = cities.city) AS receivers,
       (SELECT COUNT(*) FROM food_listings f WHERE f.Location = cities.city) AS listings,
       (SELECT CAST(SUM(Quantity) AS BIGINT) FROM food_listings f WHERE f.Location = cities.city)
         AS listed_quantity,
       (SELECT received_quantity FROM got WHERE got.city = cities.city) AS received_quantity
FROM cities WHERE city IS NOT NULL
"""

FOOD_NAME_DEMAND_SQL = """
WITH lst AS (
  SELECT Food_Name, COUNT(*) AS listings, CAST(SUM(Quantity) AS BIGINT) AS listed_quantity
  FROM food_listings GROUP BY Food_Name
), clm AS (
  SELECT f.Food_Name, COUNT(c.Claim_ID) AS claims,
         COUNT(c.Claim_ID) FILTER (WHERE c.Status = 'Completed') AS completed_claims
  FROM food_listings f JOIN claims c ON c.Food_ID = f.Food_ID GROUP BY f.Food_Name
)
SELECT lst.Food_Name, listings, listed_quantity,
       COALESCE(claims, 0) AS claims, COALESCE(completed_claims, 0) AS completed_claims
FROM lst LEFT JOIN clm ON lst.Food_Name IS NOT DISTINCT FROM clm.Food_Name
"""

UNCLAIMED_LISTINGS_SQL = """
SELECT * FROM food_listings f
WHERE f.Food_ID IS NULL OR NOT EXISTS (SELECT 1 FROM claims c WHERE c.Food_ID = f.Food_ID)
"""

QUANTITY_CUBE_SQL = """
SELECT Provider_Type, Food_Type, Meal_Type,
       CAST(GROUPING(Provider_Type, Food_Type, Meal_Type) AS INTEGER) AS level,
       COUNT(*) AS listings, CAST(SUM(Quantity) AS BIGINT) AS total_quantity
FROM food_listings GROUP BY CUBE (Provider_Type, Food_Type, Meal_Type)
"""

TOP_RECEIVERS_PER_CITY_SQL = """
WITH g AS (
  SELECT r.City AS city, r.Name AS Receiver_Name, COUNT(c.Claim_ID) AS Total_Claims
  FROM claims c JOIN receivers r ON c.Receiver_ID = r.Receiver_ID
  WHERE r.City IS NOT NULL AND r.Name IS NOT NULL GROUP BY r.City, r.Name
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY Total_Claims DESC, Receiver_Name)
                 AS INTEGER) AS rank FROM g
)
SELECT city, rank, Receiver_Name, Total_Claims FROM k WHERE rank <= 3
"""

TOP_FOODS_PER_LOCATION_SQL = """
WITH g AS (
  SELECT Location, Food_Name, CAST(SUM(Quantity) AS BIGINT) AS total_quantity
  FROM food_listings WHERE Location IS NOT NULL AND Food_Name IS NOT NULL
  GROUP BY Location, Food_Name HAVING SUM(Quantity) IS NOT NULL
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Location ORDER BY total_quantity DESC, Food_Name)
                 AS INTEGER) AS rank FROM g
)
SELECT Location, rank, Food_Name, total_quantity FROM k WHERE rank <= 3
"""

CLAIM_STATUS_BY_CITY_SQL = """
SELECT r.City AS city,
       COUNT(*) FILTER (WHERE c.Status = 'Completed') AS completed,
       COUNT(*) FILTER (WHERE c.Status = 'Pending') AS pending,
       COUNT(*) FILTER (WHERE c.Status = 'Cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE c.Status IS NULL OR c.Status NOT IN ('Completed', 'Pending', 'Cancelled'))
         AS other,
       COUNT(*) AS total
FROM claims c JOIN receivers r ON c.Receiver_ID = r.Receiver_ID
GROUP BY r.City
"""

DAILY_CLAIMS_BY_STATUS_SQL = """
SELECT CAST(timezone('UTC', Claimed_At) AS DATE) AS day, Status, COUNT(*) AS claims
FROM claims GROUP BY 1, 2
"""

CUMULATIVE_COMPLETED_QUANTITY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(MIN(CAST(timezone('UTC', Claimed_At) AS DATE)),
                                  MAX(CAST(timezone('UTC', Claimed_At) AS DATE)),
                                  INTERVAL 1 DAY)) AS d
    FROM claims)
), q AS (
  SELECT CAST(timezone('UTC', c.Claimed_At) AS DATE) AS day, SUM(COALESCE(f.Quantity, 0)) AS quantity
  FROM claims c JOIN food_listings f ON c.Food_ID = f.Food_ID
  WHERE c.Status = 'Completed' GROUP BY 1
)
SELECT days.day, CAST(COALESCE(q.quantity, 0) AS BIGINT) AS quantity,
       CAST(SUM(COALESCE(q.quantity, 0)) OVER (ORDER BY days.day) AS BIGINT) AS running_quantity
FROM days LEFT JOIN q ON days.day = q.day
"""


def completion_rate_by_food_type(claims: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing Food_Type (NULL a group): claim pairs, pairs with Status
    exactly ``Completed`` and ``Cancelled``, and the completed share of
    pairs in percent (two decimals, exact halves up). Shows which kinds of
    food are actually picked up once claimed."""
    return (
        listings.select("Food_ID", "Food_Type")
        .join(claim_counts_by_food(claims), "Food_ID")
        .groupBy("Food_Type")
        .agg(
            F.sum("claim_rows").alias("claims"),
            F.sum("completed_rows").alias("completed"),
            F.sum("cancelled_rows").alias("cancelled"),
        )
        .withColumn("completed_pct", round_share(F.col("completed") * 100, F.col("claims")))
    )


COMPLETION_RATE_BY_FOOD_TYPE_SQL = """
SELECT f.Food_Type, COUNT(*) AS claims,
       COUNT(*) FILTER (WHERE c.Status = 'Completed') AS completed,
       COUNT(*) FILTER (WHERE c.Status = 'Cancelled') AS cancelled,
       CAST((200 * 100 * COUNT(*) FILTER (WHERE c.Status = 'Completed') + COUNT(*))
            // (2 * COUNT(*)) AS DOUBLE) / 100 AS completed_pct
FROM claims c JOIN food_listings f ON c.Food_ID = f.Food_ID
GROUP BY f.Food_Type
"""


def locations_without_receivers(listings: DataFrame, receivers: DataFrame) -> DataFrame:
    """Listing Locations (exact text, non-NULL) where no receiver is based,
    with their listings and listed quantity: food offered where nobody
    nearby can claim it."""
    receiver_cities = (
        receivers.filter(F.col("City").isNotNull()).select(F.col("City").alias("Location")).distinct()
    )
    return (
        listings.filter(F.col("Location").isNotNull())
        .join(receiver_cities, "Location", "left_anti")
        .groupBy("Location")
        .agg(F.count(F.lit(1)).alias("listings"), F.sum("Quantity").alias("listed_quantity"))
    )


LOCATIONS_WITHOUT_RECEIVERS_SQL = """
SELECT Location, COUNT(*) AS listings, CAST(SUM(Quantity) AS BIGINT) AS listed_quantity
FROM food_listings f
WHERE Location IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM receivers r WHERE r.City = f.Location)
GROUP BY Location
"""
