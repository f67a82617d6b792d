"""Who fetches which open food, with the work shared evenly in each city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import COMPLETED
from larder.functions.positions import number_rows_within
from larder.functions.text import fold_text
from larder.operators.outcomes import pickup_spans


def open_listings(listings: DataFrame, windows: DataFrame, claims: DataFrame, now: Column) -> DataFrame:
    """Distinct listing rows that can be fetched at ``now`` and that no completed
    claim has taken since they were listed, with the end of their time as ``pickup_by``."""
    spans = (
        pickup_spans(windows).withColumnRenamed("end", "pickup_by").filter(now.between(F.col("start"), F.col("pickup_by")))
    )
    taken = (
        claims.filter((F.col("Status") == COMPLETED) & (F.col("Claimed_At") <= now))
        .select("Food_ID", "Claimed_At")
        .join(spans, "Food_ID")
        .filter(F.col("Claimed_At") >= F.col("start"))
        .select("Food_ID")
        .distinct()
    )
    still = spans.join(taken, "Food_ID", "left_anti").select("Food_ID", "pickup_by")
    return listings.filter(F.col("Food_ID").isNotNull()).distinct().join(still, "Food_ID")


def _with_city(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``_city``, the folded text of a column; each spelling is folded once."""
    cities = df.select(column).distinct().select(column, fold_text(column).alias("_city"))
    return df.join(cities, column).filter(F.col("_city") != "")


def plan_pickups(
    listings: DataFrame,
    windows: DataFrame,
    claims: DataFrame,
    receivers: DataFrame,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """``Food_ID, Food_Name, Quantity, Location, pickup_by, Receiver_ID``, the most
    urgent first: every open listing with a receiver of its city.

    A city's listings, by urgency, go to its receivers in turn, so that no two
    receivers' shares differ by more than one. Receiver_ID is NULL where the city
    has none. ``as_of`` is the time of the plan, by default that of the last claim.
    """
    now = F.lit(as_of) if as_of else claims.select(F.max("Claimed_At")).scalar()
    # Numbered twice below, from one written copy.
    food = open_listings(listings, windows, claims, now).withColumn("_row", F.struct("pickup_by", *listings.columns)).checkpoint()
    hosts = (
        _with_city(receivers.filter(F.col("Receiver_ID").isNotNull()).select("Receiver_ID", "City"), "City")
        .select("_city", "Receiver_ID")
        .distinct()
    )
    numbered = number_rows_within(hosts, "_city", "Receiver_ID", "_turn")
    counts = hosts.groupBy("_city").agg(F.count(F.lit(1)).alias("_receivers"))
    placed = number_rows_within(_with_city(food, "Location"), "_city", "_row", "_place").join(counts, "_city")
    turns = placed.withColumn("_turn", (F.pmod(F.col("_place") - 1, F.col("_receivers")) + 1).cast("int"))
    given = turns.join(numbered, ["_city", "_turn"]).select("_row", "Receiver_ID")
    return (
        food.join(given, food["_row"].eqNullSafe(given["_row"]), "left")
        .select("Food_ID", "Food_Name", "Quantity", "Location", "pickup_by", "Receiver_ID")
        .orderBy("pickup_by", "Food_ID")
    )
