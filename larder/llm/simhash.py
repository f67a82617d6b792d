"""Near-duplicate groups of documents by SimHash.

Every text becomes a 64-bit fingerprint, and documents whose fingerprints
differ in few bits belong together, transitively. The search for such
fingerprints runs over a hierarchy kept in Gray order:

1. Equal fingerprints are one entry, so exact copies cost nothing further.
2. Cut into more parts than bits may differ, two near fingerprints agree in all other
   parts. Any choice of so many parts, shared by all below it, is a top node of the
   hierarchy and a key by which Spark deals out the work. The more fingerprints there
   are, the more parts are taken and the longer the keys get, so that the number of
   others that a fingerprint meets stays bounded.
3. Below a top node, fingerprints are sorted by Gray rank, in which neighbours
   differ in few bits, and cut into leaves, groups and smaller groups. Each keeps the bits
   its members share. On the way down, a pair adds up the differences between bits that
   both sides share, each bit once, and is dropped as a whole as soon as they are too
   many. What is left at the bottom is compared in the bits that remain.

A key that a large part of the corpus shares is many leaves, spread by
range over many tasks, and its pairs of leaves are a join that adaptive
execution can split. Links found in a pair of leaves leave it as one edge for
each fingerprint, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import map_column
from larder.operators.graph import connected_components

SEED = 42
LEAF_SIZE = 1024
# Members of the groups in a leaf, level by level; each size divides the one before.
GROUP_SIZES = (256, 32)
# Others that a fingerprint meets on average, if theirs are spread evenly. Longer keys are
# more rows to sort, each of which costs as much as comparing some hundred pairs.
PARTNERS = 1000
_BYTE_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of the XXH64 bits of a text's word shingles, as a signed 64-bit
    number. ASCII letters count as lower case; words are separated by ASCII
    white space. A text of fewer words is one shingle; one of none gives 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - span] + 1])
    digest = xxhash.xxh64_intdigest
    cuts = zip(starts.tolist(), ends[span - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in cuts), np.uint64, len(starts))
    # Eight bits are counted at a time, one in each byte of a sum, which holds
    # for up to 255 hashes.
    counts = np.zeros((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & _BYTE_LOW_BITS, blocks)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    ones = counts.reshape(64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def _marked(df: DataFrame, text_col: str, name: str, shingle_words: int) -> DataFrame:
    """``df`` with the text replaced by its fingerprint."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())]

    return map_column(df, text_col, make, f"{name} long")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id, fingerprint`` of every row; see :func:`fingerprint`."""
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _marked(chosen, "text", "fingerprint", shingle_words)


def _gray_rank(value: Column) -> Column:
    """Place of a bit pattern in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def part_count(fingerprints: int, max_bits: int) -> int:
    """Number of parts whose keys let a fingerprint meet :data:`PARTNERS` others at most."""
    parts = max_bits + 1
    while parts < 32:
        shared = parts - max_bits
        if comb(parts, shared) * fingerprints / 2 ** (64 * shared / parts) <= PARTNERS:
            break
        parts += 1
    return parts


def _keys(value: Column, parts: int, max_bits: int) -> Column:
    """The bits of every choice of all but ``max_bits`` parts, led by the choice's number."""
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    found = []
    for number, chosen in enumerate(combinations(masks, parts - max_bits)):
        mask = sum(chosen)
        bits = value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        found.append(F.struct(F.lit(number).alias("band"), bits.alias("bits")))
    return F.array(*found)


def _shared(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of values: the mask of the bits all have in common, and those bits."""
    both, either = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
    return ~(both ^ either), both


def _leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut rows sorted by band value and Gray rank into leaves."""
    for rows in batches:
        if len(rows) == 0:
            continue
        values = rows["fingerprint"].to_numpy("int64").view(np.uint64)
        band, bits = rows["band"].to_numpy(), rows["bits"].to_numpy()
        new = np.flatnonzero((np.diff(band) != 0) | (np.diff(bits) != 0)) + 1
        edges = np.concatenate([[0], new, [len(values)]])
        # A fingerprint alone with its key has nobody to meet, unless its key goes on in other rows.
        alone = np.diff(edges) == 1
        alone[[0, -1]] = False
        kept = np.repeat(~alone, np.diff(edges))
        values, band, bits = values[kept], band[kept], bits[kept]
        edges = np.concatenate([[0], np.cumsum(np.diff(edges)[~alone])])
        starts = np.concatenate([np.arange(a, b, LEAF_SIZE) for a, b in zip(edges, edges[1:], strict=False)])
        mask, common = _shared(values, starts)
        yield pd.DataFrame(
            {
                "band": band[starts],
                "bits": bits[starts],
                "first": values[starts].view(np.int64),
                "mask": mask.view(np.int64),
                "common": common.view(np.int64),
                "members": [part.tobytes() for part in np.split(values, starts[1:])],
            }
        )


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of values that differ in at most ``max_bits`` bits."""
    # Pairs of nodes, the bits that both have been compared in, and the differences so far.
    size = max(len(a), len(b), 1)
    left, right = np.zeros((2, 1), np.int64)
    seen, apart = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    for smaller in GROUP_SIZES:
        inner = np.arange(-(-size // smaller))
        (mask_a, common_a), (mask_b, common_b) = (_shared(x, np.arange(0, len(x), smaller)) for x in (a, b))
        at_a, at_b = left[:, None] * len(inner) + inner, right[:, None] * len(inner) + inner
        there = (at_a < len(mask_a))[:, :, None] & (at_b < len(mask_b))[:, None, :]
        at_a, at_b = np.minimum(at_a, len(mask_a) - 1), np.minimum(at_b, len(mask_b) - 1)
        both = mask_a[at_a][:, :, None] & mask_b[at_b][:, None, :] & ~seen[:, None, None]
        differ = (common_a[at_a][:, :, None] ^ common_b[at_b][:, None, :]) & both
        total = apart[:, None, None] + np.bitwise_count(differ)
        pair, i, j = np.nonzero((total <= max_bits) & there)
        left, right, apart, seen = at_a[pair, i], at_b[pair, j], total[pair, i, j], seen[pair] | both[pair, i, j]
        size = smaller
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    step = 4096
    for k in range(0, len(left), step):
        # The last group is filled up with its last member; repeats do no harm.
        at_a = np.minimum(left[k : k + step, None] * size + np.arange(size), len(a) - 1)
        at_b = np.minimum(right[k : k + step, None] * size + np.arange(size), len(b) - 1)
        rest = (a[at_a][:, :, None] ^ b[at_b][:, None, :]) & ~seen[k : k + step, None, None]
        g, i, j = np.nonzero(apart[k : k + step, None, None] + np.bitwise_count(rest) <= max_bits)
        found.append((at_a[g, i], at_b[g, j]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position that each position is linked to, transitively."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while (root != root[root]).any():
            root = root[root]


def _links(max_bits: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for one, other in zip(rows["one"], rows["other"], strict=True):
                a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                if one == other:
                    both, (i, j) = a, close_pairs(a, a, max_bits)
                else:
                    both, (i, j) = np.concatenate([a, b]), close_pairs(a, b, max_bits)
                    j = j + len(a)
                root = _roots(len(both), i, j)
                linked = np.flatnonzero(root != np.arange(len(both)))
                if len(linked):
                    found.append((both[linked], both[root[linked]]))
            if found:
                u, v = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
                yield pd.DataFrame({"u": u, "v": v}).drop_duplicates()

    return links


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``u, v``: edges that connect all fingerprints linked by steps of at most
    ``max_bits`` bits. ``distinct`` has each ``fingerprint`` once."""
    parts = part_count(distinct.count(), max_bits)
    banded = distinct.select(
        "fingerprint",
        _gray_rank(F.col("fingerprint")).alias("rank"),
        F.explode(_keys(F.col("fingerprint"), parts, max_bits)).alias("key"),
    ).select("fingerprint", "rank", "key.*")
    leaves = (
        banded.repartitionByRange("band", "bits", "rank")
        .sortWithinPartitions("band", "bits", "rank")
        .mapInPandas(_leaves, "band int, bits long, first long, mask long, common long, members binary")
        .checkpoint()
    )
    one, other = leaves.alias("one"), leaves.alias("other")
    apart = F.bit_count(
        F.col("one.common").bitwiseXOR(F.col("other.common")).bitwiseAND(F.col("one.mask")).bitwiseAND(F.col("other.mask"))
    )
    single = (F.col("one.first") == F.col("other.first")) & (F.length("one.members") <= 8)
    near = (F.col("one.first") <= F.col("other.first")) & ~single & (apart <= max_bits)
    pairs = one.join(
        other, (F.col("one.band") == F.col("other.band")) & (F.col("one.bits") == F.col("other.bits")) & near
    )
    return pairs.select(F.col("one.members").alias("one"), F.col("other.members").alias("other")).mapInPandas(
        _links(max_bits), "u long, v long"
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a signed 64-bit number. Rows belong to one component when
    a chain of fingerprints, each at most ``max_bits`` bits from the next, leads
    from one to the other; ``component_id`` is the component's smallest id, null
    if it has none. Texts without words, null ones too, share fingerprint 0 and
    are linked like any other. Repeated rows stay; an empty table gives no rows.
    """
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    # Written, so that the join below reads both sides straight from a shuffle
    # and a fingerprint that very many rows share can be split.
    components = _components(marked, max_bits).select("fingerprint", F.col("first.id").alias("component_id")).checkpoint()
    return marked.join(components, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def _components(marked: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, first``: for each fingerprint, the smallest id of its component, null only
    if it has none, with its smallest fingerprint."""
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("smallest")).checkpoint()
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root")
    )
    place = F.struct(F.col("smallest").isNull().alias("nameless"), F.col("smallest").alias("id"), "fingerprint")
    # Dealt out anew, so that the join can split a component of very many fingerprints.
    firsts = rooted.groupBy("root").agg(F.min(place).alias("first")).repartition("root", "first")
    return rooted.join(firsts, "root").select("fingerprint", "first")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one row of each component of :func:`near_duplicates`: that of
    the smallest id. Rows without an id go by a hash of their text, after all
    others. Of repeated rows one stays. Different texts that share an id are
    documents of their own: each stays if it is the first of its component."""
    key, mark = "_near_duplicate_key", "_near_duplicate_mark"
    text_key = F.shiftrightunsigned(F.xxhash64(text_col), 2) + F.lit(1 << 62)
    keyed = docs.withColumn(key, F.coalesce(F.col(id_col).cast("long"), text_key))
    marked = fingerprints(keyed, key, text_col, shingle_words).checkpoint()
    firsts = _components(marked, max_bits).select("first.*").select(F.col("id").alias(key), F.col("fingerprint").alias(mark)).distinct().checkpoint()
    rows = marked.groupBy(F.col("id").alias(key)).agg(F.count(F.lit(1)).alias("rows"))
    shared = rows.filter("rows > 1").select(key).checkpoint()
    once = keyed.join(firsts.join(shared, key, "left_anti"), key, "left_semi")
    # Only rows that share their id are told apart by their text.
    several = keyed.join(shared, key, "left_semi").withColumn(mark, F.col(text_col))
    chosen = _marked(several, mark, mark, shingle_words).join(firsts, [key, mark], "left_semi").dropDuplicates([key, mark])
    return once.drop(key).unionByName(chosen.drop(key, mark))
