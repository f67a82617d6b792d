"""The trie of conversations that begin alike, and what sharing it would save.

A node stands for the first turns that one or more conversations have in common.
Its key is a hash that runs along the conversation, so equal beginnings meet by
grouping, without a walk down the tree. Numbers over whole subtrees come from an
Euler tour: every node is entered and left once, the arcs of the tour form one
linked list, and the sums along it (:mod:`larder.llm.list_ranking`) at a node's
two arcs differ by what lies below the node. No subtree is gathered anywhere, and
the work doesn't depend on how deep or how wide the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.positions import number_rows
from larder.llm.list_ranking import suffix_sums

# Odd, so that no turn's hash loses bits by a power of them.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
WORD = 1 << 64

KEY = ["depth", "one", "other"]


class _Prefix:
    """Hashes of the beginnings of a conversation: its number of turns so far and,
    for each factor, the sum of the turns' hashes times the factor's powers."""

    def __init__(self, conversation: int | None = None, turns: int = 0, sums: tuple[int, ...] = (0, 0)) -> None:
        self.conversation, self.turns, self.sums = conversation, turns, sums

    def then(self, other: _Prefix) -> _Prefix:
        """This beginning with more turns after it."""
        if self.conversation != other.conversation:
            return other
        sums = (
            (a + pow(factor, self.turns, WORD) * b) % WORD
            for a, b, factor in zip(self.sums, other.sums, FACTORS, strict=True)
        )
        return _Prefix(self.conversation, self.turns + other.turns, tuple(sums))

    def follow(self, ids: np.ndarray, turns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Take in turns in order. For each: its depth, and the hashes of the
        beginning with it and without it."""
        place = np.arange(len(ids))
        new = np.concatenate([[True], ids[1:] != ids[:-1]])
        start = np.maximum.accumulate(np.where(new, place, 0))
        depth, ends, parents = place - start + 1, [], []
        going_on = (start == 0) & (ids[0] == self.conversation)
        for hashes, factor, before in zip(turns, FACTORS, self.sums, strict=True):
            powers = np.cumprod(np.full(len(ids), factor, np.uint64))
            own = hashes * powers[depth - 1]
            own[going_on] *= np.uint64(pow(factor, self.turns, WORD))
            total = np.cumsum(own)
            end = total - (total - own)[start]
            end[going_on] += np.uint64(before)
            ends.append(end)
            parents.append(end - own)
        depth[going_on] += self.turns
        self.conversation, self.turns, self.sums = int(ids[-1]), int(depth[-1]), tuple(int(end[-1]) for end in ends)
        return depth, ends, parents


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    ids, *turns = (batch.column(i).to_numpy() for i in range(3))
    return ids, [x.view(np.uint64) for x in turns]


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, one, other, above_one, above_other, chars`` of every turn: the
    key of the beginning that ends with it, and that of the one before.

    Turns are sorted over all tasks, so that a very long conversation is the work
    of many. Each task hashes its own; where a conversation goes on in the next,
    the hashes so far are passed on.
    """
    order = ["conv_id", "turn", "role", "text"]
    ordered = (
        turns.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "conv_id",
            *(F.xxhash64(F.lit(seed), "role", "text").alias(f"turn_{seed}") for seed in (1, 2)),
            F.length("text").cast("long").alias("chars"),
            F.spark_partition_id().alias("part"),
        )
        .checkpoint()
    )

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, first, part = _Prefix(), None, None
        for batch in batches:
            if batch.num_rows:
                first = batch.column(0)[0].as_py() if first is None else first
                part = batch.column(4)[0].as_py()
                seen.follow(*_columns(batch))
        if first is not None:
            sums = [str(x) for x in seen.sums]
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "first": first, "conv_id": seen.conversation, "turns": seen.turns, "sums": sums}]
            )

    # One row for each task.
    edges = ordered.mapInArrow(last, "part long, first long, conv_id long, turns long, sums array<string>").collect()
    before, carried = _Prefix(), {}
    for edge in sorted(edges, key=lambda e: e.part):
        carried[edge.part] = before
        own = _Prefix(edge.conv_id, edge.turns, tuple(map(int, edge.sums)))
        before = before.then(own) if edge.first == edge.conv_id else own

    names = ["conv_id", *KEY, "above_one", "above_other", "chars"]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            if batch.num_rows:
                if seen is None:
                    at = carried[batch.column(4)[0].as_py()]
                    seen = _Prefix(at.conversation, at.turns, at.sums)
                depth, ends, parents = seen.follow(*_columns(batch))
                found = [depth, *(x.view(np.int64) for x in (*ends, *parents))]
                arrays = [batch.column(0), *map(pa.array, found), batch.column(3)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return ordered.mapInArrow(keyed, ", ".join(f"{name} long" for name in names))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one key as one row, with their ids joined by commas."""
    for batch in batches:
        *keys, ids = (column.to_numpy() for column in batch.columns)
        if len(ids):
            new = np.any([np.diff(key) != 0 for key in keys], axis=0)
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(ids)]
            text = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(edges, edges[1:], strict=False)]
            starts = edges[:-1]
            arrays = [pa.array(column[starts]) for column in (*keys, ids)] + [pa.array(text)]
            yield pa.RecordBatch.from_arrays(arrays, [*KEY, "first", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's joined ids, whose parts come in order."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *at, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4)), strict=True):
            if at == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append([*key, digest.hexdigest()])
                key, digest = at, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield _digests(done)
    if key is not None:
        yield _digests([[*key, digest.hexdigest()]])


def _digests(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], [*KEY, "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``depth, one, other, ends_sha256``: a digest of the ids of the conversations that
    end at each node, ascending and joined by commas. Ids of a very common ending are
    joined by many tasks; only the digest itself is taken in order."""
    order = [*KEY, "conv_id"]
    keys = ", ".join(f"{name} long" for name in KEY)
    parts = (
        ends.select(*order)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_join_ids, f"{keys}, first long, ids string")
    )
    return parts.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_digest, f"{keys}, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of an Euler tour as a linked list: ``id, next, leaves, saved_tokens``.
    Node n is entered by arc 2n and left by 2n + 1."""
    inner = nodes.filter("parent is not null").select("parent", "node")
    placed = number_rows(inner, ["parent", "node"], "place", "long")
    after = placed.select(
        (F.col("place") - 1).alias("place"), F.col("parent").alias("same_parent"), F.col("node").alias("sibling")
    )
    siblings = placed.join(after, "place").filter("parent = same_parent").select("node", "sibling")
    linked = nodes.join(siblings, "node", "left")
    enter = F.struct(
        (2 * F.col("node")).alias("id"),
        F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("next"),
        F.col("first_child").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    leave = F.struct(
        (2 * F.col("node") + 1).alias("id"),
        F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"),
        F.lit(0).cast("long").alias("leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
    )
    return linked.select(F.explode(F.array(enter, leave)).alias("arc")).select("arc.*")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other
    columns are ignored. A conversation's turns are taken by ``turn``, null first, then by
    role and text; repeated rows are turns of their own. A null role or text counts as
    empty, and rows without ``conv_id`` take no part. ``conversations`` may name further
    ``conv_id``, of conversations without turns. No conversation gives no row.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, ``depth`` the
    number of turns, ``parent_conv_id`` the parent's ``conv_id`` (null for the empty
    beginning) and ``n_children`` the number of different next turns. ``n_leaves`` counts the
    nodes without children in the subtree, the node itself included. ``saved_tokens`` is what
    the subtree saves if every shared turn is kept once, in characters of text.
    ``ends_sha256`` is a digest of the ids of the conversations that end here.
    """
    blank = F.lit("")
    known = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"),
    )
    lines = beginnings(known).checkpoint()
    members = lines.filter("depth = 1").select("conv_id")
    if conversations is not None:
        more = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null")
        members = members.union(more).distinct()
    zeros = (F.lit(0).cast("long").alias(name) for name in lines.columns[1:])
    lines = lines.union(members.select("conv_id", *zeros))

    grouped = lines.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *(F.min(name).alias(name) for name in ("above_one", "above_other", "chars")),
    )
    # Neighbours in this order are mostly parent and child, which keeps the tour's links short.
    nodes = number_rows(grouped, ["conv_id", "depth"], "node", "long")
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("one").alias("above_one"),
        F.col("other").alias("above_other"),
        F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    children = nodes.join(above, ["depth", "above_one", "above_other"], "left").checkpoint()
    families = children.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("node").alias("first_child")
    )
    tree = children.join(families, "node", "left").checkpoint()

    sums = suffix_sums(_tour(tree), ["leaves", "saved_tokens"])
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    below = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved_tokens")).alias("saved_tokens")
    )
    last = lines.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("key")).select("conv_id", "key.*")
    return (
        tree.join(below, "node")
        .join(end_digests(last), KEY, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(blank.cast("binary"), 256)).alias("ends_sha256"),
        )
    )
