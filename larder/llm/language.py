"""The language of documents, by averaged subword embeddings.

Every run of two to five bytes inside a word, its ends marked, is hashed to an
embedding. A document is the average of its embeddings, and a linear softmax
over it gives the languages' probabilities. Both are trained by stochastic
gradient descent on a bounded sample of labelled text. A temperature, fitted on
texts kept aside, makes the probabilities honest, and the same texts tell below
which probability a prediction should be rejected.

To predict, embeddings and softmax weights are multiplied once, so a document
costs one table look-up for each subword.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import map_column

BUCKETS = 1 << 16
DIMENSIONS = 16
SIZES = (2, 3, 4, 5)
EPOCHS = 4
# Texts that each language is learned from at least, if it has as many.
LEAST_TEXTS = 100
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


def has_letter(text: str) -> bool:
    return any(found.group().isalpha() for found in _LETTERS.finditer(text))


def _bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case between spaces, and where each starts."""
    parts = [b" " + text.lower().encode("utf-8", "replace") + b" " for text in texts]
    data = np.frombuffer(b"".join(parts) + b" " * max(SIZES), np.uint8)
    starts = np.cumsum([0, *map(len, parts)])
    return np.where(data <= 32, np.uint8(32), data), starts


def subwords(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each subword size, the bucket of the subword at each byte of the texts,
    :data:`BUCKETS` where there is none; and where each text starts."""
    data, starts = _bytes(texts)
    count = int(starts[-1])
    inner = data != 32
    value = data[:count].astype(np.uint32)
    within = np.ones(count, bool)
    found = []
    for size in range(2, max(SIZES) + 1):
        value = value * np.uint32(0x01000193) ^ data[size - 1 : count + size - 1]
        if size > 2:
            within &= inner[size - 2 : count + size - 2]
        bucket = (value * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(BUCKETS)
        if size in SIZES:
            found.append(np.where(within, bucket, np.uint32(BUCKETS)))
    return found, starts


@dataclass
class LanguageModel:
    """``table`` holds each bucket's share in every language's score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        found, starts = subwords(texts)
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts))
        for buckets in found:
            total += np.add.reduceat(self.table[buckets], starts[:-1], axis=0, dtype=np.float64)
            count += np.add.reduceat((buckets < BUCKETS).astype(np.int64), starts[:-1])
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], seed: int = 5) -> LanguageModel:
    """Train on labelled texts. Every fifth of a language is kept aside to
    calibrate on. Languages of few texts see them more often."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(1))
    rng = np.random.default_rng(seed)
    target = np.array([languages.index(label) for label in labels])
    # Each text also counts as a short one, so that few words are enough later.
    short = []
    for text in texts:
        words = text.split()
        at = int(rng.integers(0, max(1, len(words) - 3)))
        short.append(" ".join(words[at : at + int(rng.integers(1, 6))]))
    seen: Counter[str] = Counter()
    aside = np.zeros(len(texts), bool)
    for k, label in enumerate(labels):
        seen[label] += 1
        aside[k] = seen[label] % 5 == 0
    examples = []
    for group in (texts, short):
        found, starts = subwords(group)
        for k in np.flatnonzero(~aside):
            own = np.concatenate([buckets[starts[k] : starts[k + 1]] for buckets in found])
            buckets, counts = np.unique(own[own < BUCKETS], return_counts=True)
            if len(buckets):
                example = (buckets, (counts / counts.sum()).astype(np.float32), target[k])
                examples += [example] * -(-LEAST_TEXTS // min(seen[labels[k]], LEAST_TEXTS))
    embeddings = rng.uniform(-1, 1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            buckets, share, label = examples[k]
            rate = np.float32(1.0 - step / steps)
            hidden = share @ embeddings[buckets]
            error = _softmax(hidden @ weights + bias).astype(np.float32)
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            bias -= np.float32(0.05) * rate * error
            embeddings[buckets] -= rate * 5 * share[:, None] * back
            step += 1
    table = (embeddings @ weights).astype(np.float32)
    table[BUCKETS] = 0
    model = LanguageModel(languages, table, bias.astype(np.float64))
    if aside.any():
        held = np.flatnonzero(aside)
        logits = np.concatenate([model.logits([group[k] for k in held]) for group in (texts, short)])
        _calibrate(model, logits, np.concatenate([target[held]] * 2))
    return model


def _calibrate(model: LanguageModel, logits: np.ndarray, target: np.ndarray, accuracy: float = 0.99) -> None:
    """Choose the temperature of highest likelihood, and the lowest score from
    which on predictions are right as often as ``accuracy`` asks."""

    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(target)), target] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.1, 100, 121), key=loss))
    chances = _softmax(logits / model.temperature)
    score, right = chances.max(axis=1), chances.argmax(axis=1) == target
    order = np.argsort(-score)
    share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(share >= accuracy)
    model.reject_below = float(score[order][good[-1]]) if len(good) else 1.0


def train(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang", rows: int = 4000, longest: int = 20_000
) -> LanguageModel:
    """Fit a model on the whole texts of about ``rows`` random rows of ``docs`` that have
    a label and a text of up to ``longest`` characters.

    Every label of such rows is learned: one that would get fewer than :data:`LEAST_TEXTS`
    of them gets about so many, or all that it has."""
    usable = docs.filter((F.length(text_col) <= longest) & F.col(label_col).isNotNull())
    counts = {row[0]: row[1] for row in usable.groupBy(label_col).count().collect()}
    share = rows / max(sum(counts.values()), 1)
    # Of a label with few rows all are taken, so that chance can't leave it out.
    shares = {label: min(1.0, max(share, LEAST_TEXTS / count)) for label, count in counts.items()}
    chosen = usable.sampleBy(label_col, shares, seed=3).select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    sample = sorted(chosen.collect())
    return fit([row.text for row in sample], [row.label for row in sample])


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` replaced by ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is the likeliest language of the whole text, ``score`` its
    probability, and ``accepted`` false where the model should rather not be
    trusted. Texts that are null or have no letter are ``und`` with score 0, not
    accepted.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def compute(column: pa.Array) -> list[pa.Array]:
            texts = [text or "" for text in column.to_pylist()]
            chances = model.probabilities(texts)
            known = np.array([has_letter(text) for text in texts])
            score = np.where(known, chances.max(axis=1), 0.0)
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(chances.argmax(axis=1), known, strict=True)]
            return [pa.array(names, pa.string()), pa.array(score), pa.array(known & (score >= model.reject_below))]

        return compute

    return map_column(docs, text_col, make, "lang_pred string, score double, accepted boolean")
