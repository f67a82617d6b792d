import numpy as np
import pytest

from larder.llm import nearest


def brute(vectors, query, own, count=10):
    near = [(float(np.sqrt(((v.astype(float) - query.astype(float)) ** 2).sum())), i) for i, v in vectors.items() if i != own]
    return sorted(near)[:count]


def table(spark, vectors):
    rows = [(i, [float(x) for x in v], "x") for i, v in vectors.items()]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")


@pytest.mark.parametrize("kind", ["sphere", "clusters", "copies"])
def test_recall_and_exact_scores(spark, monkeypatch, kind):
    monkeypatch.setattr(nearest, "BLOCK", 400)
    rng = np.random.default_rng(1)
    data = rng.standard_normal((2000, 24)).astype(np.float32)
    if kind == "clusters":
        data = data * np.float32(0.1) + 5 * data[rng.integers(0, 6, 2000)]
    if kind == "copies":
        data[300:1500] = data[0]
    vectors = dict(enumerate(data))
    everything = table(spark, vectors)
    got = nearest.nearest(everything.repartition(4), everything.filter("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 2000, 100):
        rows = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        expected = brute(vectors, vectors[q], q)
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert all(r.score == pytest.approx(brute({r.vec_id: vectors[r.vec_id]}, vectors[q], q)[0][0], abs=1e-12) for r in rows)
        assert [(r.score, r.vec_id) for r in rows] == sorted((r.score, r.vec_id) for r in rows)
        hits += len({r.vec_id for r in rows} & {i for _, i in expected})
    assert hits >= 0.98 * 200


def test_unusable_vectors_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0])]
    rows += [(7, []), (8, [1.0]), (None, [1.0, 1.0]), (9, [1.0, 0.5]), (9, [1.0, 0.5]), (10, [1.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(vectors, vectors.filter("vec_id in (0, 2, 3, 4)")).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 9), (0, 2, 10), (0, 3, 1)]
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).collect() == []


def test_the_commonest_length_counts_over_the_whole_table(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(3).tolist()) for i in range(6000)]
    rows += [(i, rng.standard_normal(5).tolist()) for i in range(6000, 14_000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = nearest.nearest(vectors, vectors.filter("vec_id in (5, 7000)"), count=3).collect()
    long = {i: np.array(v) for i, v in rows if len(v) == 5}
    # Double columns are measured in double precision.
    assert [(r.query_id, r.vec_id) for r in got] == [(7000, i) for _, i in brute(long, long[7000], 7000, 3)]
    assert [r.score for r in got] == pytest.approx([d for d, _ in brute(long, long[7000], 7000, 3)], rel=1e-15)
