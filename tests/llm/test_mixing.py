import random

import pytest

from larder.llm import mixing


def plain_shares(sizes, weights, total, most):
    """Share out one source at a time until none has more than it can give."""
    full, target = set(), {}
    while True:
        open_ = [s for s in sizes if s not in full]
        rest = total - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else rest * weights[s] / sum(weights[k] for k in open_) for s in sizes}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_what_a_source_cannot_take_goes_to_the_others(spark):
    sizes = {"a": 1000, "b": 10, "c": 0, None: 500, "é": 3000}
    weights = {"a": 5, "b": 2, "c": 1, None: 5, "é": 2}
    rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, size long, weight int")
    got = {row.source: row.target for row in mixing.share_out(rows, 1.5 * 4510).collect()}
    expected = plain_shares(sizes, weights, 1.5 * 4510, 2)
    assert got == pytest.approx(expected) and sum(got.values()) == pytest.approx(1.5 * 4510)


def mixed(spark, docs, targets, **options):
    sizes = spark.createDataFrame(docs, "doc_id long, source string, size long")
    rows = [
        (s, sum(d[2] for d in docs if d[1] == s), float(t), sum(d[1] == s for d in docs)) for s, t in targets.items()
    ]
    wanted = spark.createDataFrame(rows, "source string, source_size long, target double, docs long")
    return mixing.mix(sizes, wanted, **options).collect()


def test_every_source_gives_its_words(spark):
    random.seed(5)
    docs = [(k, random.choice(["a", "b", "b", "b", None]), int(random.lognormvariate(5, 1.5))) for k in range(3000)]
    docs += [(None, "a", 40), (7, "a", 40), (7, "a", 40), (8, "a", 0), (9, "one", 50_000), (10, "all", 3), (11, "none", 3)]
    size = {s: sum(d[2] for d in docs if d[1] == s) for s in ("a", "b", None)}
    targets = {"a": 1.9 * size["a"], "b": 0.2 * size["b"], None: 1.2 * size[None], "one": 50_000, "all": 6, "none": 0}
    rows = mixed(spark, docs, targets, group_docs=400)
    assert len(rows) == len(docs) and all(0 <= row.copies <= 2 for row in rows)
    for source, target in targets.items():
        taken = sum(row.size * row.copies for row in rows if row.target == pytest.approx(target))
        assert taken == pytest.approx(target, abs=60), source
    again = mixed(spark, random.sample(docs, len(docs)), targets, group_docs=400)
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_words_are_counted_in_whole_texts(spark):
    texts = ["a b\tc d\n", "", None, " \n", "x " * 90_000]
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)], "doc_id long, text string, source string, size int")
    assert [row.size for row in mixing.word_sizes(docs).sort("doc_id").collect()] == [3, 0, 0, 0, 90_000]


def test_no_documents_give_no_mix(spark):
    assert mixed(spark, [], {}) == []
