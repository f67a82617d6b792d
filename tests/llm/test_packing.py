import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from larder.llm import packing, word_encoder
from larder.llm.word_encoder import WordEncoder
from tests.llm.test_token_counts import odd_texts, tokenizer_file

END = 2


def test_words_are_encoded_as_in_whole_texts(tokenizer_file):
    tokenizer, encoder = Tokenizer.from_str(tokenizer_file), WordEncoder(tokenizer_file)
    texts = [*odd_texts(3000), "end. end, end., End", "ΑΣ ΑΣ. Σ", "क़. abक़, İ!"]
    assert encoder.encode(pa.array(texts)).to_pylist() == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_a_word_is_encoded_once_whatever_follows_it(tokenizer_file):
    tokenizer, encoder, given = Tokenizer.from_str(tokenizer_file), WordEncoder(tokenizer_file), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(word for text in texts for word in text.split())
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    words, marks = ["harbour", "Harbour", "lantern", "été"], ["", "!", "...", "$$$", "),", "'", "2", "|>"]
    texts = [word + mark for word in words for mark in marks]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert sorted(given) == sorted({"harbour", "lantern", "été", *marks[1:]} - {"..."})


def test_forgotten_words_are_encoded_again(tokenizer_file, monkeypatch):
    monkeypatch.setattr(word_encoder, "REMEMBERED_BYTES", 500)
    tokenizer, encoder, rng = Tokenizer.from_str(tokenizer_file), WordEncoder(tokenizer_file), random.Random(5)
    texts = odd_texts(300)
    for _ in range(60):
        some = rng.sample(texts, 7)
        expected = [e.ids for e in tokenizer.encode_batch(some, add_special_tokens=False)]
        assert encoder.encode(pa.array(some)).to_pylist() == expected
    assert encoder.words.nbytes < 5000


def test_tokenizers_that_join_words_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        with pytest.raises((ValueError, KeyError, TypeError)):
            WordEncoder(f.read())


@pytest.mark.parametrize("seed", range(20))
def test_assignment_keeps_every_token_once_with_little_padding(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 7, 64, 100, 333, rng.randint(1, 400)]) for _ in range(rng.randint(1, 300))]
    pieces = packing.assign(lengths, 64)
    tokens = [(doc, start + k) for doc, start, length, _, _ in pieces for k in range(length)]
    assert sorted(tokens) == [(doc, k) for doc, length in enumerate(lengths) for k in range(length)]
    filled = defaultdict(list)
    for _, _, length, sequence, offset in pieces:
        filled[sequence] += range(offset, offset + length)
    assert all(sorted(places) == list(range(len(places))) and len(places) <= 64 for places in filled.values())
    assert sum(64 - len(places) for places in filled.values()) < 64
    assert set(filled) == set(range(len(filled)))


def test_costs_are_balanced():
    lengths = [60] * 10 + [6] * 100
    cost = defaultdict(int)
    for _, _, length, sequence, _ in packing.assign(lengths, 100):
        cost[sequence] += length == 60
    assert max(cost.values()) == 1


def test_pack_a_table(spark, tokenizer_file):
    texts = [None, "", "one two", "one two", "word " * 500, *odd_texts(40)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = packing.pack(docs.repartition(3), tokenizer_file, END, capacity=64, window_tokens=300).collect()
    tokenizer, ids, places = Tokenizer.from_str(tokenizer_file), defaultdict(dict), set()
    for r in rows:
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert len(piece) == r.length
        ids[r.doc_id].update(zip(range(r.start, r.start + r.length), piece, strict=True))
        places |= {(r.sequence_id, r.offset + k) for k in range(r.length)}
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, END] for i, t in enumerate(texts)}
    assert {i: [own[k] for k in range(len(own))] for i, own in ids.items()} == expected
    assert len(places) == sum(map(len, expected.values()))
    assert packing.pack(docs.limit(0), tokenizer_file, END).collect() == []
