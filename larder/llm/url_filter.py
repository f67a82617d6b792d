"""Judging URLs by allow and block rules on hosts and paths.

A rule names a host and the start of a path. Each URL is expanded into the
host suffixes and path prefixes that a rule could name, and these are looked up
by a short prefix of their SHA-256 digest. A hit counts only if the whole
digest agrees. Of the rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, with ASCII letters in lower case; empty without a ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host_name: Column, path_start: Column) -> Column:
    # A line break separates the two, since a host could end as a path starts.
    return F.sha2(F.concat(host_name, F.lit("\n"), path_start).cast("binary"), 256)


def _expressions(host_name: Column, url_path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Digests of the host suffixes and path prefixes of the given shapes: number
    of host labels and length of the path. Shapes longer than the URL are null."""
    labels = F.size(F.split(host_name, r"\."))
    return F.array_compact(
        F.array(
            *(
                F.when(
                    (labels >= count) & (F.length(url_path) >= length),
                    _digest(F.substring_index(host_name, ".", -count), F.substring(url_path, 1, length)),
                )
                for count, length in shapes
            )
        )
    )


def judge(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """``<id_col>, url, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host`` (lower case), ``path`` (from its first ``/``) and
    ``verdict``. A rule fits its host and all subdomains when the URL's path
    starts with its path. The longest rule wins: by host and path together, then
    by host; of two verdicts for the same rule, the later in the alphabet
    (``block`` over ``allow``). ``rule`` is its host and path, null if none
    fits, and then the verdict is ``otherwise``. Null URLs and those without
    ``://`` have an empty host and path. Repeated rows stay.

    The shapes of rules, a few for any rule list, are read before the job is
    built. The rules themselves are joined, by broadcast only while Spark finds
    them small.
    """
    known = rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
    labels, length = F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")
    shapes = [(r.labels, r.length) for r in known.select(labels, length).distinct().orderBy("labels", "length").collect()]
    digest = _digest(F.col("host"), F.col("path"))
    table = known.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"),
        digest.alias("digest"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("fit"),
    )
    urls = (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        # One row for all copies of a row, which a page table may hold many of.
        .groupBy("id", "url")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("*", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    )
    asked = urls.select(
        "*", F.explode_outer(_expressions(F.col("host"), F.col("path"), shapes)).alias("digest")
    ).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    fits = asked.join(table.withColumnRenamed("digest", "full"), "prefix", "left").withColumn(
        "fit", F.when(F.col("digest") == F.col("full"), F.col("fit"))
    )
    judged = fits.groupBy("id", "url").agg(
        F.first("copies").alias("copies"),
        F.first("host").alias("host"),
        F.first("path").alias("path"),
        F.max("fit").alias("fit"),
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        F.col("id").alias(id_col),
        "url",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(otherwise)).alias("verdict"),
    )
