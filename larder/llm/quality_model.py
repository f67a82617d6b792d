"""Document quality learned from labels, as a short list of weighted rules.

Small decision trees are grown on text statistics of labelled documents. Every
path from a root down is a conjunctive rule, such as "over 8 % markup and words
of more than 6 letters". A logistic regression with a lasso penalty then gives
most rules no weight at all. What is left is compiled into one Spark column
expression, so that scoring the corpus needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.quality_rules import SPACE, SYMBOLS, let

TREES = 40
DEPTH = 3
CUTS = 24
PENALTY = 0.002

# A condition is a statistic's place, whether it must be above, and the limit.
Condition = tuple[int, bool, float]


def statistics(text: Column) -> dict[str, Column]:
    """Shares and means that describe a text of any length; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    counted = let(
        words,
        lambda w: F.struct(
            F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct"), F.length(F.array_join(w, "")).alias("characters")
        ),
    )

    def length_of(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    lines = F.split(text, "\n")
    return {
        "counted": counted,
        "symbols": length_of(SYMBOLS),
        "capitals": length_of(r"\p{Lu}+"),
        "marks": length_of(r"[!?]+"),
        "digits": length_of(r"[0-9]+"),
        "lines": F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)),
    }


def features(raw: str = "raw") -> dict[str, Column]:
    """The numbers that trees split on, from a struct of :func:`statistics`."""

    def share(part: str, whole: str) -> Column:
        return F.col(f"{raw}.{part}") / F.greatest(F.col(f"{raw}.{whole}"), F.lit(1))

    return {
        "words": F.log(F.col(f"{raw}.counted.words") + 1),
        "word length": share("counted.characters", "counted.words"),
        # Logarithms, since the share of distinct words falls with a text's length.
        "variety": F.log(F.col(f"{raw}.counted.distinct") + 1) / F.log(F.col(f"{raw}.counted.words") + 2),
        "markup": share("symbols", "counted.words"),
        "capitals": share("capitals", "counted.characters"),
        "marks": share("marks", "counted.words"),
        "digits": share("digits", "counted.characters"),
        "distinct lines": share("distinct_lines", "lines"),
    }


def grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> list[tuple[Condition, ...]]:
    """Rules of one tree grown on half of the rows and some of the statistics."""
    rows = rng.random(len(y)) < 0.5
    used = rng.permutation(x.shape[1])[: max(2, x.shape[1] // 2)]
    found: list[tuple[Condition, ...]] = []

    def split(inside: np.ndarray, path: tuple[Condition, ...]) -> None:
        size, positive = inside.sum(), y[inside].sum()
        if len(path) == DEPTH or size < 10 or positive in (0, size):
            return
        best = (positive * (size - positive) / size - 1e-9, None)
        for k in used:
            for limit in np.unique(np.quantile(x[inside, k], np.linspace(0, 1, CUTS + 2)[1:-1])):
                above = inside & (x[:, k] > limit)
                n, p = above.sum(), y[above].sum()
                if 0 < n < size:
                    m, q = size - n, positive - p
                    best = min(best, (p * (n - p) / n + q * (m - q) / m, (int(k), float(limit))), key=lambda b: b[0])
        if best[1]:
            k, limit = best[1]
            for side in (True, False):
                rule = (*path, (k, side, limit))
                found.append(rule)
                split(inside & ((x[:, k] > limit) == side), rule)

    split(rows, ())
    return found


def _holds(x: np.ndarray, rule: tuple[Condition, ...]) -> np.ndarray:
    return reduce(np.logical_and, ((x[:, k] > limit) == above for k, above, limit in rule))


def lasso(rules: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 1500) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression; most weights are zero."""
    design = np.column_stack([np.ones(len(y)), rules])
    rate = 4 * len(y) / max(np.linalg.norm(design, 2) ** 2, 1e-12)
    weights = ahead = np.zeros(design.shape[1])
    momentum = 1.0
    for _ in range(steps):
        slope = design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / len(y)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
    return float(weights[0]), weights[1:]


@dataclass
class RuleModel:
    """Log odds of good quality: ``start`` plus the weights of all rules that hold."""

    start: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self, columns: list[Column]) -> Column:
        """Probability of good quality, from the statistics in the order they were fitted in."""
        odds = F.lit(self.start)
        for rule, weight in self.rules:
            tests = [columns[k] > limit if above else columns[k] <= limit for k, above, limit in rule]
            odds = odds + F.when(reduce(Column.__and__, tests), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit(x: np.ndarray, y: np.ndarray, seed: int = 9) -> RuleModel:
    """Fit on a matrix of statistics and labels 0 and 1. With labels of one kind,
    or none, the score is the same for all."""
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        return RuleModel(float(np.log(share / (1 - share))), [])
    rng = np.random.default_rng(seed)
    by_rows = {}
    for _ in range(TREES):
        for rule in grow(x, y, rng):
            held = _holds(x, rule)
            by_rows.setdefault(held.tobytes(), (rule, held))  # rules for the same rows say the same
    rules = [rule for rule, _ in by_rows.values()]
    start, weights = lasso(np.column_stack([held for _, held in by_rows.values()]).astype(float), y)
    return RuleModel(start, [(rule, float(w)) for rule, w in zip(rules, weights, strict=True) if abs(w) > 1e-6])


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = 4000
) -> RuleModel:
    """Fit on up to ``rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 and those without a document are left out.
    """
    chosen = (
        labels.filter(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    measured = texts.select("id", "label", _struct(F.col("text")).alias("raw")).select("id", "label", *features().values())
    values = np.array(sorted(map(tuple, measured.collect())), float).reshape(-1, 2 + len(features()))
    return fit(values[:, 2:], values[:, 1])


def _struct(text: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in statistics(text).items()))


def score(docs: DataFrame, model: RuleModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the probability of each whole text being of
    good quality. A null text scores like an empty one. All rows stay."""
    kept = [name for name in docs.columns if name != score_col]
    raw, numbers = "_statistics", "_numbers"
    measured = docs.select(*kept, _struct(F.col(text_col)).alias(raw))
    # Each number is computed once, and the rules read it.
    listed = measured.select(*kept, F.array(*features(raw).values()).alias(numbers))
    columns = [F.get(F.col(numbers), F.lit(k)) for k in range(len(features()))]
    return listed.select(*kept, model.score(columns).alias(score_col))
