"""Mixing sources of documents so that each gives a wanted number of words.

Every document gets a rate, the average number of its copies in the mix, between 0 and
a limit. Of all rates that give each source its words, those are taken that have the
greatest entropy, so that they stay as even as they can. They are the limit times a
logistic function of the document's size times one number for each source, its tilt.
The tilts solve a convex problem: Newton's steps need two sums over a source's documents,
which Spark takes over counts of documents of equal size, for all sources at once.

Rates become whole copies from the longest document down, each passing on to the next
what rounding left over, so that a source misses its words by a short document at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"
# Documents of one source that a task rounds together, about.
GROUP_DOCS = 2_000
# Words, or share of them, by which the rates of a source may miss its target.
MISS_WORDS, MISS_SHARE = 0.1, 1e-9
MOST_STEPS = 100
# Beyond this the logistic function is 0 or 1 in double precision.
FLAT = 40


def word_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``<id_col>, source, size``: the words of each whole text; a null text has none."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(id_col), F.col(source_col).alias("source"), size.alias("size"))


def share_out(sources: DataFrame, total: float, most: int = 2) -> DataFrame:
    """``sources`` with ``target``: ``total`` words shared by ``weight``, though no source gets
    more than ``most`` times its ``size``; what it can't take goes to the others by their
    weights. ``weight`` must be above 0."""
    limit = most * F.col("size")
    level = 0.0
    while True:
        # The words for each unit of weight only grow, as further sources reach their limit.
        full = F.col("weight") * level >= limit
        taken, open_ = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        following = (total - (taken or 0)) / open_ if open_ else level
        if following <= level:
            break
        level = following
    return sources.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))


def _rate(tilt: Column, size: Column, most: int) -> Column:
    return most / (1 + F.exp(-tilt * size))


def _beside(one: DataFrame, other: DataFrame) -> DataFrame:
    """The rows of ``one`` with the other columns of their source; null is a source too."""
    other = other.withColumnRenamed("source", "_source")
    return one.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def tilts(sizes: DataFrame, targets: DataFrame, most: int = 2) -> DataFrame:
    """``source, tilt`` of every source with a target between 0 and its limit."""
    counts = sizes.filter("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    inner = targets.filter((F.col("target") > 0) & (F.col("target") < most * F.col("source_size")))
    # A document has one word at least, so at this tilt all rates are at an end.
    end = F.lit(float(FLAT))
    state = inner.select("source", "target", F.lit(0.0).alias("tilt"), (-end).alias("low"), end.alias("high"), F.lit(False).alias("done"))
    rate, size, tilt = _rate(F.col("tilt"), F.col("size"), most), F.col("size"), F.col("tilt")
    for _ in range(MOST_STEPS):
        state = state.checkpoint()
        if state.filter("not done").isEmpty():
            break
        sums = _beside(counts, state).groupBy(*state.columns).agg(
            F.sum(F.col("docs") * size * rate).alias("words"),
            F.sum(F.col("docs") * size * size * rate * (1 - rate / most)).alias("slope"),
        )
        over = F.col("words") - F.col("target")
        met = F.abs(over) <= F.greatest(F.lit(MISS_WORDS), MISS_SHARE * F.col("target"))
        low, high = F.when(over < 0, tilt).otherwise(F.col("low")), F.when(over < 0, F.col("high")).otherwise(tilt)
        step = tilt - F.try_divide(over, F.col("slope"))
        inside = F.coalesce((step > low) & (step < high), F.lit(False))
        following = F.when(F.col("done") | met, tilt).when(inside, step).otherwise((low + high) / 2)
        state = sums.select(
            "source", "target", following.alias("tilt"), low.alias("low"), high.alias("high"), (F.col("done") | met).alias("done")
        )
    # Sums in another order differ in their last digits, which must not change a rerun.
    return state.select("source", F.round("tilt", 12).alias("tilt"))


def copies(rates: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """Whole copies of documents, whose words add up to those of the rates as nearly as the
    last documents allow."""
    left, found = 0.0, []
    for rate, size in zip(rates.tolist(), sizes.tolist(), strict=True):
        wanted = rate * size + left
        count = min(most, max(0, int(wanted / size + 0.5))) if size else 0
        left = wanted - count * size
        found.append(count)
    return np.array(found, np.int64)


def mix(sizes: DataFrame, targets: DataFrame, most: int = 2, id_col: str = "doc_id", group_docs: int = GROUP_DOCS) -> DataFrame:
    """``<id_col>, size, source_size, target, copies`` for every row of ``sizes``.

    ``sizes`` has ``<id_col>``, ``source`` and ``size``; ``targets`` has one row for each
    ``source`` (null may be one) with its ``source_size`` and the ``target`` words that it shall
    give, from 0 to ``most`` times its size. No document has over ``most`` copies, and one
    without words has none. Repeated rows count each. The same rows always give the same mix.
    """
    placed = _beside(sizes.select(id_col, "source", "size"), targets.select("source", "source_size", "target", "docs"))
    tilt = tilts(sizes, targets, most).withColumnRenamed("source", "_source")
    rate = F.coalesce(_rate(F.col("tilt"), F.col("size"), most), F.when(F.col("target") > 0, float(most)).otherwise(0.0))
    # A source with very many documents is rounded in parts, by a hash that reruns share.
    part = F.pmod(F.xxhash64(id_col, "size"), F.ceil(F.col("docs") / group_docs))
    rated = placed.join(tilt, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        id_col, "source", "size", "source_size", "target", rate.alias("rate"), part.alias("part")
    )
    kept = [id_col, "size", "source_size", "target"]
    schema = StructType([*(rated.schema[name] for name in kept), *StructType.fromDDL("copies long").fields])

    def rounded(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["size", id_col], ascending=[False, True], kind="stable")
        return docs[kept].assign(copies=copies(docs["rate"].to_numpy(), docs["size"].to_numpy(), most))

    return rated.groupBy("source", "part").applyInPandas(rounded, schema)
