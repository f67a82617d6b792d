"""Connected groups against a union-find over the same links."""

from __future__ import annotations

import os
import re
import unicodedata

import pandas as pd
import pytest

from larder.operators.graph import connected_components
from larder.plans import jobs
from tests.conftest import data_dir


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)

    def groups(self):
        out = {}
        for x in list(self.parent):
            out.setdefault(self.find(x), []).append(x)
        return out


def _frame(scale, table):
    return pd.read_parquet(os.path.join(data_dir(scale), f"{table}.parquet"))


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame(path + star + [(5000, 5000)], "u long, v long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert all(got[i] == 0 for i in range(301))
    assert all(got[1000 + i] == 1000 for i in range(50))
    assert 5000 not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_provider_receiver_components(spark, scale):
    listings = _frame(scale, "food_listings").dropna(subset=["Food_ID", "Provider_ID"])
    claims = _frame(scale, "claims").dropna(subset=["Food_ID", "Receiver_ID"])
    pairs = claims.merge(listings, on="Food_ID")[["Provider_ID", "Receiver_ID"]].drop_duplicates()
    uf = UnionFind()
    for p, r in zip(pairs["Provider_ID"], pairs["Receiver_ID"]):
        uf.union((0, int(p)), (1, int(r)))
    expected = set()
    for members in uf.groups().values():
        root = min(members)
        for kind, node in members:
            expected.add(("provider" if kind == 0 else "receiver", node, root[1], len(members)))
    got = {tuple(r) for r in jobs.provider_receiver_components(spark, data_dir(scale)).collect()}
    assert got == expected


def _fold(v):
    return unicodedata.normalize("NFC", v).strip().lower()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_provider_duplicate_clusters(spark, scale):
    rows = _frame(scale, "providers").dropna(subset=["Provider_ID"])
    uf = UnionFind()
    by_phone, by_name = {}, {}
    for pid, name, city, contact in zip(rows["Provider_ID"], rows["Name"], rows["City"], rows["Contact"]):
        pid = int(pid)
        uf.find(pid)
        digits = re.sub(r"[^0-9]", "", contact or "")
        if len(digits) >= 7:
            by_phone.setdefault(digits, []).append(pid)
        if name is not None and city is not None and _fold(name) and _fold(city):
            by_name.setdefault((_fold(name), _fold(city)), []).append(pid)
    for group in list(by_phone.values()) + list(by_name.values()):
        for pid in group[1:]:
            uf.union(group[0], pid)
    expected = set()
    for members in uf.groups().values():
        ids = set(members)
        if len(ids) >= 2:
            for pid in ids:
                expected.add((pid, min(ids), len(ids)))
    got = {tuple(r) for r in jobs.provider_duplicate_clusters(spark, data_dir(scale)).collect()}
    assert got == expected
