import random

from larder.llm import language

# Made-up words of three invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "en", "ung", "ver"], "cc": ["ñe", "ó", "que", "ll"]}


def texts(count, seed=0, most=40):
    rng = random.Random(seed)
    rows = []
    for k in range(count):
        name = sorted(SYLLABLES)[k % 3]
        words = ["".join(rng.choices(SYLLABLES[name], k=rng.randint(2, 4))) for _ in range(rng.randint(2, most))]
        rows.append((k, " ".join(words), name))
    return rows


def test_held_out_accuracy_and_unknown_texts(spark):
    docs = spark.createDataFrame(texts(300), "doc_id long, text string, lang string")
    model = language.train(docs)
    assert model.languages == ["aa", "bb", "cc"]
    new = texts(90, seed=1)
    odd = [(1000, None, None), (1001, "", None), (1002, " 12 ² !", None), (1003, new[0][1] * 500, "aa"), (1003, "ka", None)]
    table = spark.createDataFrame([*new, *odd], "doc_id long, text string, score string").select("doc_id", "text")
    got = language.predict(table, model).collect()
    assert len(got) == len(new) + len(odd)
    by_id = {r.doc_id: r for r in got}
    assert sum(by_id[k].lang_pred == name for k, _, name in new) >= 88
    assert all(0 <= r.score <= 1 for r in got)
    assert [(by_id[k].lang_pred, by_id[k].score, by_id[k].accepted) for k in (1000, 1001, 1002)] == [("und", 0.0, False)] * 3
    assert language.predict(table.limit(0), model).collect() == []


def test_no_labels_and_few_labels(spark):
    nothing = spark.createDataFrame([(None, "aa"), ("x", None)], "text string, lang string")
    model = language.train(nothing)
    table = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict(table, model).collect()] == ["und"]
    one = language.fit(["only this"], ["aa"])
    assert one.probabilities(["other"]).tolist() == [[1.0]]


def test_rare_languages_are_learned(spark):
    rows = texts(1500)
    rare = [row for row in rows if row[2] == "cc"][:3]
    docs = spark.createDataFrame([row for row in rows if row[2] != "cc"] + rare, "doc_id long, text string, lang string")
    model = language.train(docs, rows=100)
    assert model.languages == ["aa", "bb", "cc"]
    new = [text for _, text, name in texts(90, seed=1) if name == "cc"]
    assert (model.probabilities(new).argmax(axis=1) == 2).mean() > 0.9
