"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut by a split pattern, and each piece is encoded on its own: as
long as any two neighbouring parts form a token, the pair of lowest rank
merges, the leftmost first. The pair ranks of a piece are the leaves of a
segment tree over its byte positions whose root is the leftmost minimum, so a
merge is a handful of logarithmic point updates: one at the merged part, one
at its live left neighbour, one that clears the part swallowed. Trees of
pieces of like length are rows of one array, and all advance together.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import Memory, encode_words, map_column

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 250_000
RUN_BYTES = 4_000_000
TREE_CELLS = 250_000
LONG_PIECE = 512
_NONE = np.int64(2**62)
_POSITION = np.int64(2**32 - 1)

_codecs: dict[int, ByteBpe] = {}


class ByteBpe:
    """Encoder and decoder for one rank file.

    ``rank_file`` is its content: a base64 token and its rank on each line.
    Every single byte must have a rank.
    """

    def __init__(self, rank_file: bytes) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        merges = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
        self.merges = merges
        self.merge_keys = np.array(sorted(merges), np.int64)
        self.merge_ranks = np.array([merges[k] for k in self.merge_keys.tolist()], np.int64)
        # Ids of the text between two single spaces, its leading space included.
        self.words = Memory(REMEMBERED_WORDS, self.encode_words)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of ids forms; a high value if none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], _NONE >> 32)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(piece)
            elif piece:
                by_width.setdefault(max(4, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, TREE_CELLS // width)
            for start in range(0, len(members), step):
                chunk = members[start : start + step]
                for i, ids in zip(chunk, self._merge([pieces[i] for i in chunk], width), strict=True):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        """Merge pieces of at most ``width`` bytes, a power of two."""
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        parts = self.byte_ids[raw].reshape(n, width)
        places = np.arange(width)
        live = places < sizes[:, None]
        # Neighbours among live parts; column ``width`` stands for none.
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE)
        ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        found = live[:, 1:] & (ranks < _NONE >> 32)
        tree[:, width:-1] = np.where(found, ranks << 32 | places[:-1], _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def update(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray | np.int64) -> None:
            node = leaf + width
            tree[rows, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def rerank(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            rank = self.pair_ranks(parts[rows, left], parts[rows, np.minimum(right, width - 1)])
            joined = (right < sizes[rows]) & (rank < _NONE >> 32)
            update(rows, left, np.where(joined, rank << 32 | left, _NONE))

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            best = tree[rows, 1]
            at = best & _POSITION
            gone = after[rows, at]
            then = after[rows, gone]
            parts[rows, at] = best >> 32
            live[rows, gone] = False
            after[rows, at] = then
            before[rows, np.minimum(then, width)] = at
            update(rows, gone, _NONE)
            rerank(rows, at, then)
            left = before[rows, at]
            inner = left >= 0
            if inner.any():
                rerank(rows[inner], left[inner], at[inner])
            rows = rows[tree[rows, 1] < _NONE]
        ids = parts[live].astype("<u4").tobytes()
        ends = np.cumsum(live.sum(axis=1)) * 4
        start = 0
        for end in ends.tolist():
            yield ids[start:end]
            start = end

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, such as a line of dashes, where
        plain lists are faster than arrays of one row."""
        size, none = len(piece), int(_NONE)
        width = 1 << (size - 1).bit_length()
        parts = [self.byte_ids[b].item() for b in piece]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))

        def leaf(left: int, right: int) -> int:
            rank = self.merges.get(parts[left] << 32 | parts[right]) if right < size else None
            return none if rank is None else rank << 32 | left

        tree = [none] * width + [leaf(i, i + 1) for i in range(size)] + [none] * (width - size)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(place: int, value: int) -> None:
            node = place + width
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < none:
            rank, at = tree[1] >> 32, tree[1] & 0xFFFFFFFF
            gone = after[at]
            parts[at], parts[gone], after[at] = rank, -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            update(gone, none)
            update(at, leaf(at, after[at]))
            if before[at] >= 0:
                update(before[at], leaf(before[at], at))
        return np.array([part for part in parts if part >= 0], "<u4").tobytes()

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of texts that the split pattern treats alone."""
        pieces = {word: [p.encode("utf-8", "replace") for p in _pieces(word)] for word in words}
        distinct = list(set().union(*pieces.values()))
        ids = dict(zip(distinct, self.encode_pieces(distinct), strict=True))
        return {word: b"".join(map(ids.__getitem__, own)) for word, own in pieces.items()}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each whole text, none of which is null.

        The pattern never joins a single space between two other characters
        to what stands before it, so what lies between such spaces can be
        encoded once and remembered.
        """
        odd = pc.match_substring_regex(texts, _ODD_SPACES)
        # A mark before each space, so that a cut there leaves the space to the word.
        plain = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(odd)), " ", "\0 "), "\0")
        others = pa.array([_LONE_SPACE.split(text) for text in texts.filter(odd).to_pylist()], plain.type)
        ids = encode_words(pa.concat_arrays([plain, others]), self.words)
        return ids.take(pa.array(np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"))))


_PIECE = regex.compile(SPLIT_PATTERN)
_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# Two characters of white space side by side, or the mark that words are cut at.
_SPACE = r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ODD_SPACES = rf"{_SPACE}{_SPACE}|\x00"


def _pieces(word: str) -> list[str]:
    """Matches of the split pattern; most words are one, letters after a space."""
    return [word] if word[:1] == " " and word[1:].isalpha() else _PIECE.findall(word)


def _codec(rank_file: bytes) -> ByteBpe:
    """One codec for each rank file and Python worker."""
    key = hash(rank_file)
    if key not in _codecs:
        _codecs[key] = ByteBpe(rank_file)
    return _codecs[key]


def encode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, ids``: the token ids of every whole text, an array of integers.

    A null or empty text has no ids. Repeated rows stay.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        codec = _codec(rank_file)

        def compute(texts: pa.Array) -> list[pa.Array]:
            return [codec.encode(pc.fill_null(texts, ""))]

        return compute

    chosen = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return map_column(chosen, "_text", make, "ids array<int>", RUN_BYTES)


def decode(encoded: DataFrame, rank_file: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``ids_col`` replaced by ``decoded``: the bytes its ids
    stand for, null for null ids."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        known = _codec(rank_file).ranks
        tokens = pa.array(sorted(known, key=known.get), pa.large_binary())
        places = pa.array(sorted(known.values()), pa.int32())

        def compute(column: pa.Array) -> list[pa.Array]:
            found = tokens.take(pc.index_in(column.flatten(), places))
            ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset :]
            counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            # The bytes of a row's tokens lie side by side, so its ends suffice.
            edges = pa.py_buffer(ends[np.append(0, np.cumsum(counts))])
            whole = pa.Array.from_buffers(pa.large_binary(), len(column), [None, edges, found.buffers()[2]])
            return [pc.if_else(column.is_valid(), whole, None).cast(pa.binary())]

        return compute

    return map_column(encoded, ids_col, make, "decoded binary")
