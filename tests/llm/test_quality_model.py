import random

import numpy as np

from larder.llm import quality_model


def corpus(count, seed=0):
    """Made-up documents: every third one is full of markup or says one word over and over."""
    rng = random.Random(seed)
    docs, labels = [], []
    for k in range(count):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 300))]
        if k % 6 == 0:
            words = [w + "###" for w in words]
        if k % 6 == 3:
            words = [words[0]] * len(words)
        docs.append((k, " ".join(words)))
        labels.append((k, int(k % 3 != 0)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = corpus(600)
    docs += [(-1, None), (-2, ""), (-3, "word"), (-3, "word"), (None, "x " * 100_000)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    known = spark.createDataFrame([*labels[:400], (5000, 1), (None, 1), (3, None)], "doc_id long, quality int")
    model = quality_model.train(table, known)
    assert 0 < len(model.rules) < 60
    rows = quality_model.score(table, model).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    score = {r.doc_id: r.score for r in rows}
    assert sum((score[k] >= 0.5) == bool(y) for k, y in labels[400:]) >= 195
    assert quality_model.score(table.limit(0), model).collect() == []


def test_compiled_rules_equal_the_fitted_ones(spark):
    rng = np.random.default_rng(2)
    x = rng.random((300, 3)).round(2)
    model = quality_model.fit(x, ((x[:, 0] > 0.4) & (x[:, 2] <= 0.7)).astype(float))
    table = spark.createDataFrame([(k, *map(float, row)) for k, row in enumerate(x)], "k int, a double, b double, c double")
    got = {r.k: r.s for r in table.select("k", model.score([table.a, table.b, table.c]).alias("s")).collect()}
    odds = model.start + sum(w * quality_model._holds(x, rule) for rule, w in model.rules)
    assert np.allclose([got[k] for k in range(300)], 1 / (1 + np.exp(-odds)))


def test_one_kind_of_label(spark):
    assert quality_model.fit(np.zeros((0, 8)), np.zeros(0)) == quality_model.RuleModel(0.0, [])
    assert quality_model.fit(np.zeros((9, 8)), np.ones(9)).start > 2
