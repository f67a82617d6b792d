"""Token ids of texts whose words a tokenizer encodes apart from each other."""

from __future__ import annotations

import json
import string
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Bytes of text to encode at once: all remembered words are indexed anew for each call.
RUN_BYTES = 8_000_000
BATCH_WORDS = 2000
REMEMBERED_BYTES = 30_000_000
# What may follow a run of letters without changing its ids.
MARKS = string.punctuation + string.digits
# What a tokenizer must encode alike as a whole and word by word.
SAMPLE = "It's 3.5 % of the  naïve Café's\n\tguests, isn't it? Well... (YES)! don't re-use x_y; 漢字 ½"

_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space, encodes each run of
    letters by itself and marks its end, so that a word is encoded once and
    remembered, and apart from the punctuation and digits after it."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        suffix = settings["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.lower_case = "'Lowercase'" in str(settings["normalizer"])
        # Letters that become several characters, some of them marks, when they are normalized.
        letters = (c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha())
        self.composed = f"[{''.join(c for c in letters if not unicodedata.normalize('NFC', c.lower()).isalpha())}]"
        # The words that occurred lately, each once, and the ids of each.
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.large_list(pa.int32()))
        whole = self.tokenizer.encode(SAMPLE, add_special_tokens=False).ids
        if self.encode(pa.array([SAMPLE])).to_pylist() != [whole]:
            raise ValueError("this tokenizer doesn't encode words apart from each other")

    def _letters(self, words: pa.StringArray) -> pa.BooleanArray:
        """Which words are letters alone, also after normalizing."""
        return pc.and_not(pc.utf8_is_alpha(words), pc.match_substring_regex(words, self.composed))

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all words, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int32), [len(ids) for ids in found]

    def _encode_letters(self, runs: list[str]) -> tuple[np.ndarray, list[int]]:
        """The same for runs of letters, in one text, which costs half as much as each alone."""
        (encoded,) = self.tokenizer.encode_batch_fast([" ".join(runs)], add_special_tokens=False)
        ids = np.array(encoded.ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        # Each run has an end at least, so with as many as runs each has one.
        return (ids, np.diff(ends, prepend=0).tolist()) if len(ends) == len(runs) else self._encode_each(runs)

    def _remember(self, letters: pa.StringArray, others: pa.StringArray) -> None:
        """Encode and add these words, none of which is remembered yet."""
        ids, counts = [], [0]
        for words, encode in ((letters, self._encode_letters), (others, self._encode_each)):
            for start in range(0, len(words), BATCH_WORDS):  # what the library returns is bulky
                some, each = encode(words[start : start + BATCH_WORDS].to_numpy(zero_copy_only=False).tolist())
                ids.append(some)
                counts += each
        new = pa.LargeListArray.from_arrays(np.cumsum(counts, dtype=np.int64), np.concatenate(ids))
        self.words = pa.concat_arrays([self.words, letters, others])
        self.ids = pa.concat_arrays([self.ids, new])

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Where each of these different words is remembered, after encoding the new ones."""
        found = pc.index_in(words, self.words)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        places = found.fill_null(0).to_numpy().copy()
        if not known.all():
            if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
                used = pa.array(places[known])
                self.words, self.ids = self.words.take(used), self.ids.take(used)
                places[known] = np.arange(len(used))
            alpha = self._letters(words).to_numpy(zero_copy_only=False)
            letters, others = np.flatnonzero(~known & alpha), np.flatnonzero(~known & ~alpha)
            places[np.concatenate([letters, others])] = np.arange(len(self.words), len(self.words) + (~known).sum())
            self._remember(words.take(pa.array(letters)), words.take(pa.array(others)))
        return places

    def _split(self, words: pa.StringArray) -> pa.StringArray:
        """Two parts of each word: letters and the marks after them, or the whole
        word and nothing."""
        stems = pc.ascii_rtrim(words, characters=MARKS)
        letters = self._letters(stems)
        if self.lower_case:
            words = pc.if_else(letters, pc.ascii_lower(words), words)
        whole = pc.binary_length(words).to_numpy()
        first = pc.if_else(letters, pc.binary_length(stems), whole).to_numpy()
        # The parts lie side by side in the words' own bytes.
        edges = np.cumsum([0, *np.column_stack([first, whole - first]).ravel()], dtype=np.int32)
        return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), words.buffers()[2])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text, none of which is null."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        parts = self._split(coded.dictionary).dictionary_encode()
        places = self._places(parts.dictionary)
        ids = self.ids.take(pa.array(places[parts.indices.to_numpy()]))
        each = pa.LargeListArray.from_arrays(ids.offsets[::2], ids.values)
        found = each.take(coded.indices)
        edges = found.offsets.to_numpy()[words.offsets.to_numpy()].astype(np.int32)
        return pa.ListArray.from_arrays(edges, found.values)


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each tokenizer and Python worker, whose memory outlives a task."""
    key = hash(tokenizer_file)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_file)
    return _encoders[key]
