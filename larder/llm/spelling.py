"""Words that differ by one letter, and the spelling that each is a variant of.

Two words are one inserted, deleted or replaced letter apart if the letters they
have in common at the start and at the end add up to the longer word's length less
one. Words are compared in dense tiles: a tile is a matrix of letters, padded to one
width, and two tiles are compared column by column, for all their pairs at once.

Which tiles can hold such pairs follows from thirds of a word. One edit leaves two of
three thirds as they are, so near words share their first two, their last two, or the
first and the last. Words are sorted by these parts over all tasks and cut into pages
of tiles. Words that share a part are neighbours, mostly within a page; parts that very
many words share fill many pages, which are compared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of a tile and of a page, and the most letters that a page is padded to.
TILE = 32
PAGE = 1024
PAGE_LETTERS = 1 << 20
# Pairs of tiles that are compared at once.
TILES = 256

# Columns of a page.
ENDS = {"first_key": "long", "last_key": "long", "first_word": "string", "last_word": "string"}
LISTS = {"sizes": "array<int>", "keys": "array<long>", "kinds": "array<int>", "words": "array<string>", "counts": "array<long>"}

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """``word, n``: every word of the whole texts and how often it occurs. Words are the
    longest runs that ``pattern`` fits; only A-Z count as their small letters. Null texts
    have no words."""
    found = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(pattern), F.lit(0))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _parts(word: Column) -> Column:
    """The parts by which near words meet: ``size`` is the longer word's length, which is the
    word's own or one more, and ``kind`` tells the first two thirds, the last two, or both ends."""
    found = []
    for more in (0, 1):
        size = F.length(word) + more
        third = F.floor(size / 3).cast("int")
        first, last = F.left(word, third), F.right(word, third)
        for kind, part in enumerate((F.left(word, 2 * third), F.right(word, 2 * third), F.concat(first, last))):
            key = F.xxhash64(size, F.lit(kind), part)
            found.append(F.struct(size.alias("size"), key.alias("key"), F.lit(kind).alias("kind")))
    return F.array(*found)


def _pages(page_words: int):
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted words in pages: one row with lists, and the first and last key and word."""
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            start = 0
            while start < len(sizes):
                # Longer words follow, but none of over twice the length shares a page.
                most = min(page_words, max(1, PAGE_LETTERS // (2 * int(sizes[start]))))
                end = min(start + most, int(np.searchsorted(sizes, 2 * sizes[start], "right")))
                page = batch.slice(start, end - start)
                keys, words = page.column(1), page.column(3)
                ends = [pa.array([x]) for x in (keys[0].as_py(), keys[-1].as_py(), words[0].as_py(), words[-1].as_py())]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(page)], pa.int32()), column) for column in page.columns]
                yield pa.RecordBatch.from_arrays(ends + lists, [*ENDS, *LISTS])
                start = end

    return pages


class _Page:
    """Words with their letters as matrices, from the start and from the end of each word:
    one row for each place in a word, one column for each tile and word."""

    def __init__(self, sizes: np.ndarray, keys: np.ndarray, kinds: np.ndarray, words: np.ndarray, counts: np.ndarray):
        self.sizes, self.keys, self.kinds, self.words, self.counts = sizes, keys, kinds, words, counts
        padded = [*words, *[""] * (-len(words) % TILE)]
        self.starts, self.ends = self._letters(padded), self._letters([word[::-1] for word in padded])
        self.lengths = np.fromiter(map(len, padded), np.int64, len(padded))

    @staticmethod
    def _letters(words: list[str]) -> np.ndarray:
        codes = np.array(words, np.str_).view(np.uint32).reshape(len(words), -1)
        return np.ascontiguousarray(codes.astype(np.min_scalar_type(codes.max())).T).reshape(codes.shape[1], -1, TILE)


def _in_common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Number of equal letters before the first difference, for all pairs in pairs of tiles."""
    width = min(len(one), len(other))
    same = np.ones((one.shape[1], TILE, TILE), bool)
    length = np.zeros(same.shape, np.min_scalar_type(width))
    for k in range(width):
        same &= one[k][:, :, None] == other[k][:, None, :]
        if not same.any():
            break
        length += same
    return length


def near_pairs(one: _Page, other: _Page) -> tuple[np.ndarray, np.ndarray]:
    """Places in two pages, or twice in one, of words one edit apart that share a part. A pair
    that shares several is found by the first of them only."""
    # Tiles meet if the first's last key, or a later one, is still open where the other starts.
    if one is other:
        run = np.cumsum(np.concatenate([[0], one.keys[1:] != one.keys[:-1]]))
        starts = np.arange(0, len(run), TILE)
        ends = np.minimum(starts + TILE, len(run)) - 1
        last = (np.searchsorted(run, run[ends], "right") - 1) // TILE
        counts = last - np.arange(len(starts)) + 1
        left = np.repeat(np.arange(len(starts)), counts)
        right = left + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
    else:
        tail = np.flatnonzero(one.keys == one.keys[-1])[0] // TILE
        head = np.flatnonzero(other.keys == other.keys[0])[-1] // TILE
        left, right = np.meshgrid(np.arange(tail, one.starts.shape[1]), np.arange(head + 1), indexing="ij")
        left, right = left.ravel(), right.ravel()
    found = []
    for k in range(0, len(left), TILES):
        a, b = left[k : k + TILES], right[k : k + TILES]
        start = _in_common(one.starts[:, a], other.starts[:, b])
        end = _in_common(one.ends[:, a], other.ends[:, b])
        long_a, long_b = one.lengths.reshape(-1, TILE)[a][:, :, None], other.lengths.reshape(-1, TILE)[b][:, None, :]
        longer = np.maximum(long_a, long_b)
        t, i, j = np.nonzero(start.astype(np.int64) + end >= longer - 1)
        start, end, longer = start[t, i, j], end[t, i, j], longer[t, i, j]
        i, j = a[t] * TILE + i, b[t] * TILE + j
        inside = (i < len(one.words)) & (j < len(other.words)) & ((i < j) if one is other else True)
        i, j, start, end, longer = (x[inside] for x in (i, j, start, end, longer))
        kind = np.where(start >= 2 * (longer // 3), 0, np.where(end >= 2 * (longer // 3), 1, 2))
        meet = (one.keys[i] == other.keys[j]) & (one.kinds[i] == kind) & (one.sizes[i] == longer)
        meet &= one.words[i] != other.words[j]
        found.append((i[meet], j[meet]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each near pair in each pair of pages; a missing second page is the first."""
    for batch in batches:
        for row in range(batch.num_rows):
            lists = [batch.column(i)[row] for i in range(10)]
            pages = [
                _Page(*(np.array(x.as_py(), object) if at == 3 else x.values.to_numpy() for at, x in enumerate(part)))
                for part in (lists[:5], lists[5:])
                if part[0].is_valid
            ]
            one, other = pages[0], pages[-1]
            i, j = near_pairs(one, other)
            if len(i):
                columns = [
                    np.concatenate(both)
                    for both in (
                        (one.words[i], other.words[j]),
                        (other.words[j], one.words[i]),
                        (other.counts[j], one.counts[i]),
                    )
                ]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "near", "near_n"])


def near_words(words: DataFrame, page_words: int = PAGE) -> DataFrame:
    """``word, near, near_n``: every pair of different ``words`` that one edit turns into each
    other, in both directions. ``words`` has each ``word`` once, with its ``n``."""
    sorted_words = (
        words.select("word", "n", F.explode(_parts(F.col("word"))).alias("part"))
        .select("part.size", "part.key", "part.kind", "word", "n")
        .repartitionByRange("size", "key", "word")
        .sortWithinPartitions("size", "key", "word")
    )
    schema = ", ".join(f"{name} {kind}" for name, kind in (ENDS | LISTS).items())
    pages = sorted_words.mapInArrow(_pages(page_words), schema).checkpoint()
    alone = pages.select(*LISTS, *(F.lit(None).cast(kind).alias(f"other_{name}") for name, kind in LISTS.items()))
    one, other = pages.alias("one"), pages.alias("other")
    going_on = (F.col("one.last_key") == F.col("other.first_key")) & (F.col("one.last_word") < F.col("other.first_word"))
    pairs = one.join(other, going_on).select(
        *(f"one.{name}" for name in LISTS), *(F.col(f"other.{name}").alias(f"other_{name}") for name in LISTS)
    )
    schema = "word string, near string, near_n long"
    return alone.mapInArrow(_compare, schema).union(pairs.mapInArrow(_compare, schema))


def spelling_variants(
    words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10, page_words: int = PAGE
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least ``min_letters`` that
    occurs ``min_count`` times or more.

    ``words`` has each ``word`` once, with the number ``n`` of its occurrences; null words are
    left out. ``n_near`` counts the other words one inserted, deleted or replaced letter away.
    The commonest of them (of equally common ones the first in code-point order) is the word's
    ``form`` if it occurs at least ``ratio`` times as often; else that is null, and so is
    ``form_n``. ``root`` is where following the forms ends, the word itself if it has none.
    """
    known = words.filter((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n").checkpoint()
    near = near_words(known, page_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    common = -F.col("best.n") >= ratio * F.col("n")
    judged = known.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    # Each step doubles how far the roots reach; a form is so much commoner that few are needed.
    roots = judged.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            break
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
