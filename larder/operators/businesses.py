"""One record for each business, whatever number of provider ids it has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.graph import provider_duplicate_clusters

DETAILS = ["Name", "Type", "Address", "City", "Contact"]


def business_ids(providers: DataFrame) -> DataFrame:
    """``Provider_ID, business``: each provider id with the smallest id of the same business."""
    clusters = provider_duplicate_clusters(providers).select("Provider_ID", F.col("cluster_id").alias("cluster"))
    ids = providers.filter(F.col("Provider_ID").isNotNull()).select("Provider_ID").distinct()
    return ids.join(clusters, "Provider_ID", "left").select(
        "Provider_ID", F.coalesce("cluster", "Provider_ID").alias("business")
    )


def merge_providers(providers: DataFrame, listings: DataFrame, businesses: DataFrame) -> DataFrame:
    """``Provider_ID, merged_ids``, the details found most often, ``listings`` and
    ``listed_quantity`` of each business in ``businesses`` (see :func:`business_ids`).

    Each detail is chosen by itself among the values that aren't NULL or empty;
    ties go to the smallest text.
    """
    values = F.array(*(F.struct(F.lit(name).alias("detail"), F.col(name).alias("value")) for name in DETAILS))
    found = (
        providers.join(businesses, "Provider_ID")
        .select("business", F.explode(values).alias("v"))
        .select("business", "v.*")
        .filter((F.col("value") != "") & F.col("value").isNotNull())
        .groupBy("business", "detail", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = [
        F.min(F.when(F.col("detail") == name, F.struct(-F.col("n"), F.col("value").alias("value"))))["value"].alias(name)
        for name in DETAILS
    ]
    offered = listings.groupBy("Provider_ID").agg(F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("quantity"))
    sizes = (
        businesses.join(offered, "Provider_ID", "left")
        .groupBy("business")
        .agg(
            F.count(F.lit(1)).alias("merged_ids"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("listings"),
            F.sum("quantity").alias("listed_quantity"),
        )
    )
    return sizes.join(found.groupBy("business").agg(*best), "business", "left").select(
        F.col("business").alias("Provider_ID"), "merged_ids", *DETAILS, "listings", "listed_quantity"
    )


def repoint_listings(listings: DataFrame, businesses: DataFrame) -> DataFrame:
    """``listings`` with each merged id replaced by that of its business."""
    merged = businesses.filter(F.col("business") != F.col("Provider_ID"))
    owner = F.coalesce("business", "Provider_ID").alias("Provider_ID")
    return listings.join(merged, "Provider_ID", "left").select(
        *(owner if name == "Provider_ID" else F.col(name) for name in listings.columns)
    )
