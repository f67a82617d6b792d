import random

import corpus_pipeline


def prose(rng, words=120):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, tmp_path):
    rng = random.Random(4)
    clean = {k: prose(rng, 5000 if k == 7 else 120) for k in range(100)}
    rows = [(k, text, "en", "s", len(text), "x", True) for k, text in clean.items()]
    junk = {k: " ".join(w + "%%%" for w in prose(rng).split()) for k in range(100, 150)}
    rows += [(k, text, "en", None, None, "x", True) for k, text in junk.items()]
    near = clean[7].split()
    near[50] = "changed"
    rows += [(200, " ".join(near), None, "s", 1, "x", None), (201, clean[9], "en", "s", 1, None, True)]
    rows += [(202, None, None, None, None, None, None), (203, "", "en", "s", 0, "x", True)]
    rows += [(None, prose(rng), "en", "s", 1, "x", True), (None, prose(rng), "en", "s", 1, "x", True)]
    rows += [rows[3], rows[3]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, kept boolean"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 100), 0) for k in [*clean, *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    left = kept.collect()
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == sorted(clean)
    assert sum(r.doc_id is None for r in left) == 2
    assert {r.score for r in left} == {"x"}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*clean, None}
    assert all(len(r.ids) == 4 * r.length for r in packed)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
