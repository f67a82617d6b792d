import os
import random

import pyarrow as pa
import pytest
import tiktoken

from larder.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def library(rank_file):
    ranks = byte_bpe.ByteBpe(rank_file).ranks
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(1)
    fixed = ["", " ", "  a", "a  b", "a \n b\n\nc  ", "it's we'll 12 ab12  ²Ⅷ一二 x", "日本語のテキスト" * 50, "a" * 5000]
    fixed += ["ab" * 3000 + " " * 400 + "x", "😀😀 é", " lead", "trail ", "<|endoftext|>", "-" * 7777, "\x1c a\x1c\x1d b"]
    return fixed + ["".join(rng.choices("ab '\n\t\x1c é12.!s漢", k=rng.randint(1, 40))) for _ in range(3000)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = byte_bpe.encode(docs, rank_file)
    expected = library(rank_file)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {
        i: expected.encode_ordinary(t) for i, t in enumerate(texts)
    }
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode(encoded, rank_file).collect()}
    assert decoded == {i: t.encode() for i, t in enumerate(texts)}


def test_null_repeated_and_missing_rows(spark, rank_file):
    docs = spark.createDataFrame([(None, None), (1, "a b"), (1, "a b")], "doc_id long, text string")
    rows = sorted(map(tuple, byte_bpe.encode(docs, rank_file).collect()), key=str)
    assert rows == [(1, [64, 275]), (1, [64, 275]), (None, [])]
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), rank_file), rank_file).collect() == []
    nulls = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert [r.decoded for r in byte_bpe.decode(nulls, rank_file).collect()] == [None]


def test_many_words_pass_through_a_small_memory(rank_file, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 5)
    codec, expected = byte_bpe.ByteBpe(rank_file), library(rank_file)
    for text in ("one two three four", "two five six seven", "a b c d e f g h i j", "one two"):
        assert codec.encode(pa.array([text, text]))[1].as_py() == expected.encode_ordinary(text)
        assert len(codec.words.recent) <= 5
