"""Connected groups in the donation data.

:func:`connected_components` implements the alternating large-star /
small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014), with DataFrame joins and aggregations. Each round
shrinks every component towards a star around its smallest node; it
converges in O(log^2 n) rounds. The edge set is checkpointed every round, so
the lineage stays short and a lost executor recomputes one round at most.
The loop stops as soon as the edges form disjoint stars, which needs two
small checks instead of a further round.

Node values can be of any orderable type (numbers, or structs such as
``(kind, id)``). Groups that should all be linked to each other are linked
as a star to their smallest member, never as all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import digits_only
from larder.functions.spread import spread_in_order
from larder.functions.text import fold_text


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges as (larger, smaller), without self loops or repeats."""
    return (
        edges.filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _smallest(edges: DataFrame, smallest: F.Column) -> DataFrame:
    """``u, m``: one row for each node. It is dealt out anew, so that a join with
    the edges gets both sides straight from a shuffle and can split the edges of
    a node that very many others link to. The edges, far more than nodes, aren't sorted."""
    return edges.groupBy("u").agg(smallest.alias("m")).repartition("u", "m").hint("shuffle_hash")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest
    neighbour (or the node itself)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = _smallest(both, F.least(F.min("v"), F.col("u")))
    return _oriented(
        both.filter(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = _smallest(edges, F.min("v"))
    neighbours = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    itself = smallest.select("u", F.col("m").alias("v"))
    return _oriented(neighbours.unionByName(itself))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one outgoing edge and no edge ends
    at a node that itself has one: the edges are then disjoint stars, one
    per component, around the component's smallest node."""
    multi = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    chained = edges.select("v").join(edges.select(F.col("u").alias("v")), "v", "left_semi")
    return multi.isEmpty() and chained.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge list ``u, v``;
    ``component`` is the smallest node of the node's component."""
    return _components(_oriented(edges))


def _components(oriented: DataFrame) -> DataFrame:
    """:func:`connected_components` of different edges (larger, smaller)."""
    current = oriented.checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    # Every edge now links a node to the root of its star.
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(roots).distinct()


def provider_receiver_edges(listings: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct (Provider_ID, Receiver_ID) pairs linked by a claim on one of
    the provider's listings. Most pairs occur once, so they are compared only after
    they are spread out."""
    claimed = claims.filter(F.col("Food_ID").isNotNull() & F.col("Receiver_ID").isNotNull()).select("Food_ID", "Receiver_ID")
    offered = (
        listings.filter(F.col("Food_ID").isNotNull() & F.col("Provider_ID").isNotNull())
        .select("Food_ID", "Provider_ID")
        .distinct()
    )
    pairs = claimed.join(offered.hint("shuffle_hash"), "Food_ID").select("Provider_ID", "Receiver_ID")
    return spread_in_order(pairs, "Receiver_ID", "Provider_ID").distinct()


def provider_receiver_components(listings: DataFrame, claims: DataFrame) -> DataFrame:
    """``node_kind, node_id, component_id, component_size`` for every
    provider and receiver with at least one link; ``component_id`` is the
    smallest Provider_ID of the component.

    Receivers link only to providers, so the graph is contracted first:
    each receiver is anchored at its smallest provider and every other
    provider of that receiver is linked to the anchor. Components are then
    found on the provider graph alone, and each receiver takes its anchor's
    component. A receiver claiming from most providers costs one row per
    provider, as in the input, and no pair of providers is ever listed.
    """
    # Read three times below: computed once and cut from the claims lineage.
    pairs = provider_receiver_edges(listings, claims).checkpoint()
    # Aggregated sides are dealt out anew before they are joined; see :func:`_smallest`.
    anchors = pairs.groupBy("Receiver_ID").agg(F.min("Provider_ID").alias("anchor")).repartition("Receiver_ID", "anchor")
    links = (
        pairs.join(anchors.hint("shuffle_hash"), "Receiver_ID")
        .select(F.col("Provider_ID").alias("u"), F.col("anchor").alias("v"))
        .filter(F.col("u") != F.col("v"))
    )
    # An anchor is smaller than the others, so every link already points to the smaller id.
    linked = _components(spread_in_order(links, "u", "v").distinct())
    providers = (
        pairs.select("Provider_ID")
        .distinct()
        .join(linked.withColumnRenamed("node", "Provider_ID"), "Provider_ID", "left")
        .select("Provider_ID", F.coalesce("component", "Provider_ID").alias("component_id"))
    )
    receivers = anchors.join(
        providers.withColumnRenamed("Provider_ID", "anchor"), "anchor"
    ).select("Receiver_ID", "component_id")
    nodes = providers.select(
        F.lit("provider").alias("node_kind"), F.col("Provider_ID").alias("node_id"), "component_id"
    ).unionByName(
        receivers.select(
            F.lit("receiver").alias("node_kind"), F.col("Receiver_ID").alias("node_id"), "component_id"
        )
    )
    sizes = nodes.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    sizes = sizes.repartition("component_id", "component_size")
    return nodes.join(sizes, "component_id").select(
        "node_kind", "node_id", "component_id", "component_size"
    )


# A phone number needs at least this many digits to link providers.
MIN_PHONE_DIGITS = 7


def _star_links(keyed: DataFrame) -> DataFrame:
    """Link every id of a key group to the group's smallest id."""
    smallest = keyed.groupBy("key").agg(F.min("Provider_ID").alias("v")).repartition("key", "v")
    return keyed.join(smallest, "key").select(F.col("Provider_ID").alias("u"), "v")


def provider_duplicate_clusters(providers: DataFrame) -> DataFrame:
    """Provider ids that probably belong to one business: linked when rows
    share a phone number (its digits, at least seven) or a folded
    (Name, City) pair, and grouped transitively. One row per id in a
    cluster of two or more ids."""
    rows = providers.filter(F.col("Provider_ID").isNotNull())
    phones = (
        rows.select("Provider_ID", digits_only(F.coalesce("Contact", F.lit(""))).alias("key"))
        .filter(F.length("key") >= MIN_PHONE_DIGITS)
        .distinct()
    )
    pairs = rows.filter(F.col("Name").isNotNull() & F.col("City").isNotNull()).select(
        "Provider_ID", "Name", "City"
    )
    folded = (
        pairs.select("Name", "City")
        .distinct()
        .withColumn("fname", fold_text("Name"))
        .withColumn("fcity", fold_text("City"))
        .filter((F.col("fname") != "") & (F.col("fcity") != ""))
    )
    names = (
        pairs.join(folded, ["Name", "City"])
        .select("Provider_ID", F.struct("fname", "fcity").alias("key"))
        .distinct()
    )
    edges = _star_links(phones).unionByName(_star_links(names))
    clusters = connected_components(edges)
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        clusters.join(sizes, "component")
        .filter(F.col("cluster_size") >= 2)
        .select(
            F.col("node").alias("Provider_ID"),
            F.col("component").alias("cluster_id"),
            "cluster_size",
        )
    )
