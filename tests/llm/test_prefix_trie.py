import hashlib
import random

import pytest

from larder.llm import list_ranking
from larder.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string"


def plain_trie(turns, conversations=()):
    """Every node by listing all beginnings of all conversations."""
    said = {c: [] for c in conversations}
    for c, turn, role, text in turns:
        if c is not None:
            said.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [x[2:] for x in sorted(rows)] for c, rows in said.items()}
    members = {}
    for c, rows in said.items():
        for d in range(len(rows) + 1):
            members.setdefault(tuple(rows[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    found = {}

    def visit(node):
        below = [visit(child) for child in children.get(node, [])]
        leaves = sum(x[0] for x in below) or 1
        saved = sum(x[1] for x in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(said[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(members[node]), len(node)] = (
            parent, len(members[node]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()
        )
        return leaves, saved

    if members:
        visit(())
    return found


def found(df):
    rows = df.collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_trie_equals_the_plain_one(spark):
    random.seed(3)
    texts = ["", "yes", "no", "é😀", None]
    turns = [
        (c, t, random.choice(["user", "bot", None]), random.choice(texts))
        for c in range(60)
        for t in range(random.choice([1, 2, 3, 8]))
    ]
    turns += [(c, t, "user", "the same") for c in range(100, 130) for t in range(4)]
    # A null turn comes first, repeated rows count each, and a row without a conversation is left out.
    turns += [(7, None, "user", "first"), (8, 1, "user", "again"), (8, 1, "user", "again"), (None, 0, "user", "lost")]
    turns += [(500, t, "user", "long " * (t % 3)) for t in range(700)]
    turns += [(501, t, "user", "long " * (t % 3)) for t in range(650)]
    random.shuffle(turns)
    df = spark.createDataFrame(turns, COLUMNS).selectExpr("*", "1 AS depth", "text AS node")
    others = spark.createDataFrame([(900,), (None,), (3,)], "conv_id long")
    assert found(prefix_trie(df, others)) == plain_trie(turns, [900])


def test_empty_tables_have_no_node(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert prefix_trie(empty).count() == 0
    assert found(prefix_trie(empty, spark.createDataFrame([(4,)], "conv_id long"))) == plain_trie([], [4])


@pytest.mark.parametrize("block", [16, 400])
def test_sums_along_a_list_in_any_order(spark, block):
    random.seed(block)
    ids = random.sample(range(5000), 1500)
    rows = [(i, n, i % 7, -1) for i, n in zip(ids, [*ids[1:], None], strict=True)]
    expected, total = {}, [0, 0]
    for i, _, a, b in reversed(rows):
        total = [total[0] + a, total[1] + b]
        expected[i] = tuple(total)
    random.shuffle(rows)
    links = spark.createDataFrame(rows, "id long, next long, a long, b long")
    got = list_ranking.suffix_sums(links, ["a", "b"], block=block).collect()
    assert {r.id: (r.a, r.b) for r in got} == expected and len(got) == len(ids)
