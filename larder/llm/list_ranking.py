"""Sums along a linked list that is spread over a cluster.

The list is shortened until it is small, summed there, and grown again:

1. Elements come in blocks of near ids. Each block joins the links that stay
   inside it, so that only the first element of each such stretch is left.
2. While many are left, coins are flipped for all. An element with tails whose
   predecessor has heads is taken out, which removes about a quarter at a time
   without ever following the list.
3. What is left is summed in one task, and what was taken out gets its sums from
   the element that follows it, in reverse order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that a task handles together.
BLOCK = 1 << 16


def shorten(ids: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each element of a part of the list: the first element after it that
    lies outside (-1 at the end), the sums from it up to there, and whether no
    element of the part leads to it. ``following`` is -1 at the end of the list."""
    order = np.argsort(ids)
    at = np.minimum(np.searchsorted(ids, following, sorter=order), len(ids) - 1)
    to = np.where(ids[order[at]] == following, order[at], -1)
    first = np.ones(len(ids), bool)
    first[to[to >= 0]] = False
    last, sums = np.arange(len(ids)), weights.copy()
    while (open_ := np.flatnonzero(to >= 0)).size:
        step = to[open_]
        sums[:, open_] += sums[:, step]
        last[open_], to[open_] = last[step], to[step]
    return following[last], sums, first


def suffix_sums(links: DataFrame, names: list[str], block: int = BLOCK) -> DataFrame:
    """``id`` and, for each of ``names``, the sum of that column from the element to
    the end of its list.

    ``links`` has one row for each element: ``id`` (not negative, unique),
    ``next`` (null at the end) and whole numbers under ``names``. Several lists
    may share it; a circle would never end.
    """
    types = "".join(f", {name} long" for name in names)

    def joined(part: pd.DataFrame) -> pd.DataFrame:
        ids, weights = part["id"].to_numpy(np.int64), part[names].to_numpy(np.int64).T
        following, sums, first = shorten(ids, part["next"].fillna(-1).to_numpy(np.int64), weights)
        return pd.DataFrame({"id": ids, "next": following, **dict(zip(names, sums, strict=True)), "first": first})

    schema = f"id long, next long{types}, first boolean"
    near = F.floor(F.col("id") / F.lit(block))
    # Missing numbers would make pandas read ids as fractions.
    links = links.select("id", F.coalesce("next", F.lit(-1)).cast("long").alias("next"), *names)
    stretches = links.groupBy(near).applyInPandas(joined, schema).checkpoint()
    left = stretches.filter("first").drop("first")
    taken = []
    while left.count() > block:
        left, out = _thin(left, names, len(taken))
        taken.append(out)
    known = left.groupBy().applyInPandas(joined, schema).select("id", *names)
    for out in reversed(taken):
        known = known.unionByName(_add(out, known, names)).checkpoint()
    return _add(stretches, known, names)


def _thin(left: DataFrame, names: list[str], turn: int) -> tuple[DataFrame, DataFrame]:
    """The list without the elements that a coin takes out, and these."""
    heads = F.xxhash64("id", F.lit(turn)) % 2 == 0
    one = left.filter(heads).alias("one")
    other = left.filter(~heads).alias("other")
    pairs = one.join(other, F.col("one.next") == F.col("other.id"), "full").select(
        F.struct("one.*").alias("one"), F.struct("other.*").alias("other")
    ).checkpoint()
    both = F.col("one.id").isNotNull() & F.col("other.id").isNotNull()
    merged = pairs.filter(both).select(
        "one.id", "other.next", *((F.col(f"one.{name}") + F.col(f"other.{name}")).alias(name) for name in names)
    )
    alone = pairs.filter(~both).select(F.when(F.col("one.id").isNotNull(), F.col("one")).otherwise(F.col("other")).alias("e"))
    return merged.unionByName(alone.select("e.*")), pairs.filter(both).select("other.*")


def _add(elements: DataFrame, known: DataFrame, names: list[str]) -> DataFrame:
    """The elements' sums, from those of the elements that follow them."""
    after = known.select(F.col("id").alias("next"), *(F.col(name).alias(f"_{name}") for name in names))
    return elements.join(after, "next", "left").select(
        "id", *((F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in names)
    )
