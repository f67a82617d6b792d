import os
import random

import pytest
from tokenizers import Tokenizer

from larder.llm import token_counts


@pytest.fixture(scope="module")
def tokenizer_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def odd_texts(count):
    rng = random.Random(2)
    letters = "abİ '\n\t\x1c\x1f\x85\xa0 　 ​ é́Σ.!s漢½1"
    return ["".join(rng.choices([*letters, "<|endoftext|>"], k=rng.randint(1, 60))) for _ in range(count)]


def test_spliced_counts_equal_the_whole_text(tokenizer_file):
    tokenizer, rng = Tokenizer.from_str(tokenizer_file), random.Random(4)
    texts = odd_texts(400)
    for n in range(200):
        text = ("" if n % 4 else " ").join(rng.choices(texts, k=30))
        if n % 5 == 0:
            text = text.replace(" ", "").replace("\n", "")
        expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_long(tokenizer, text, chunk=100, overlap=10) == expected


def test_counts_of_a_table(spark, tokenizer_file):
    texts = [None, "", " ", "one two", "one two", "word " * 5000, "x" * 3000, *odd_texts(50)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    tokenizer = Tokenizer.from_str(tokenizer_file)
    expected = {
        i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(texts)
    }
    got = token_counts.count_tokens(docs, tokenizer_file, chunk=1000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == expected
    assert token_counts.count_tokens(docs.limit(0), tokenizer_file).collect() == []
    repeated = spark.createDataFrame([(None, "a"), (None, "a")], "doc_id long, text string")
    assert [tuple(r) for r in token_counts.count_tokens(repeated, tokenizer_file).collect()] == [(None, 1, 1)] * 2
