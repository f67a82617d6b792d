"""Rejecting poor documents by rules, the cheapest way first.

Each rule is a condition on a document's text or statistics. A document is out
as soon as one rule rejects it, so the order of the rules decides what the
cascade costs, though not what it keeps. The order is found on a sample: each
rule is timed over it, again and again until its own time stands out from that of a job
without a rule, and its share of rejections counted. Rules come by rejections for
their cost, the highest first.

Everything here is a Spark column expression.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]+"
REPEAT_WORDS = 5
# Rows of the sample, and the most characters of each.
SAMPLE_ROWS = 300
SAMPLE_LENGTH = 20_000
# A rule's time counts once it is this many times that of a job without a rule.
STANDS_OUT = 4
MOST_REPEATS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though used for each element
    of an array."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of five words found twice or more.

    Runs are compared by a 64-bit hash, within one text.
    """

    def covered(hashes: Column) -> Column:
        """Length of the union of the runs whose hash occurs again."""
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            placed,
            lambda p: F.filter(
                F.transform(
                    p,
                    lambda x, k: F.when(
                        (x.h == F.get(p, k - 1).h) | (x.h == F.get(p, k + 1).h),
                        x.i,
                    ),
                ),
                F.isnotnull,
            ),
        )
        return F.aggregate(
            F.sort_array(starts),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda seen, i: F.struct(
                (i + REPEAT_WORDS).alias("end"), (seen.total + i + REPEAT_WORDS - F.greatest(i, seen.end)).alias("total")
            ),
            lambda seen: seen.total,
        )

    runs = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.slice(h, 1, F.size(h) - REPEAT_WORDS + 1),
            lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, REPEAT_WORDS))),
        ),
    )
    counted = let(
        runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r))
    )
    return F.when(F.size(words) > REPEAT_WORDS, counted).otherwise(F.lit(0))


def statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``stats`` of whole numbers for each text; null has
    no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    of markup), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to
    an earlier one) and ``n_repeat_words`` (words in runs of five words found
    twice or more).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def counted(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
        return let(
            lines,
            lambda kept: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                F.size(kept).cast("long").alias("n_lines"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
            ),
        )

    return docs.withColumn("stats", let(F.array_remove(F.split(text, SPACE + "+"), ""), counted))


def rules(text_col: str = "text", stats_col: str = "stats") -> dict[str, Column]:
    """The conditions that reject a document, by name. Each holds in any language
    written with letters, and none rejects for length."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def stat(name: str) -> Column:
        return F.col(stats_col)[name]

    def count(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    return {
        "markup": 10 * stat("n_symbols") > stat("n_words"),
        "repeated lines": 2 * stat("n_dup_lines") > stat("n_lines"),
        "long words": (stat("word_chars") > 25 * stat("n_words")) & (2 * count(UNSPACED) <= count(r"\p{L}+")),
        "few letters": 10 * count(r"\p{L}+") < 4 * stat("word_chars"),
        "capitals": 2 * count(r"\p{Lu}+") > stat("word_chars"),
        "stutter": 5 * count(r"(?<!\S)(\S+)(?=\s+\1(?!\S))") > stat("word_chars"),
    }


def rule_costs(sample: DataFrame, conditions: dict[str, Column]) -> dict[str, tuple[float, int]]:
    """For each rule: the seconds that it takes for the sample once, and how many rows it rejects."""

    def timed(condition: Column, repeats: int) -> tuple[float, int]:
        rows = sample.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
        # The turn makes each evaluation one of its own.
        job = rows.select(F.count_if(condition & (F.col("_turn") > 0)).alias("n"))
        job.collect()  # compiles the code, which is no cost of the rule
        times = []
        for _ in range(2):
            began = time.perf_counter()
            count = job.collect()[0].n
            times.append(time.perf_counter() - began)
        return min(times), count // repeats

    found, empty = {}, {}
    for name, condition in conditions.items():
        repeats = 1
        while True:
            if repeats not in empty:
                empty[repeats], _ = timed(F.lit(True), repeats)
            full, count = timed(condition, repeats)
            if full >= STANDS_OUT * empty[repeats] or repeats >= MOST_REPEATS:
                break
            repeats *= 16
        found[name] = (max(full - empty[repeats], 1e-9) / repeats, count)
    return found


def order_rules(docs: DataFrame, conditions: dict[str, Column], text_col: str, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections for their cost on up to ``sample_rows``
    rows, highest first. Only the speed of the cascade depends on it, so the
    rows may come from the first files, and very long texts may be left out."""
    short = F.coalesce(F.length(text_col), F.lit(0)) <= SAMPLE_LENGTH
    taken = docs.filter(short).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(taken, docs.schema).coalesce(1).persist()
    costs = rule_costs(sample, conditions)
    sample.unpersist()
    return sorted(conditions, key=lambda name: costs[name][1] / costs[name][0], reverse=True)


def rejected(conditions: dict[str, Column], order: list[str]) -> Column:
    """True for documents that a rule rejects. Later rules are evaluated only for
    those that the earlier ones let pass; a null condition lets pass."""
    verdict = F.lit(False)
    for name in reversed(order):
        verdict = F.when(conditions[name], True).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``stats`` (see :func:`statistics`), ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words and those with over a
    fifth of their words in repeated runs. The rest are ``kept`` unless one of
    :func:`rules` rejects them. Null and empty texts fail. All rows stay, in
    every case; columns of these three names are replaced.
    """
    measured = statistics(docs, text_col)
    conditions = rules(text_col)
    order = order_rules(measured, conditions, text_col)
    failed = (F.col("stats.n_words") < 10) | (100 * F.col("stats.n_repeat_words") > 20 * F.col("stats.n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", F.when(failed, False).otherwise(~rejected(conditions, order))
    )
