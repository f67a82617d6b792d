"""Quality reports without a SQL statement, checked by brute force."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
import pytest

from larder.plans import jobs
from tests.conftest import data_dir


def _frame(scale: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir(scale), f"{table}.parquet"))


def _fold(v: str) -> str:
    return unicodedata.normalize("NFC", v).strip().lower()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_city_name_variants(spark, scale):
    values = pd.concat(
        [
            _frame(scale, "providers")["City"],
            _frame(scale, "receivers")["City"],
            _frame(scale, "food_listings")["Location"],
        ]
    ).dropna()
    counts = values.value_counts()
    by_canon: dict = {}
    for variant, n in counts.items():
        by_canon.setdefault(_fold(variant), []).append((variant, int(n)))
    expected = {
        (canon, v, n) for canon, vs in by_canon.items() if len(vs) >= 2 for v, n in vs
    }
    got = {tuple(r) for r in jobs.city_name_variants(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd"])
def test_null_profile(spark, scale):
    got = {(r["table_name"], r["column_name"]): r for r in jobs.null_profile(spark, data_dir(scale)).collect()}
    for table in ["providers", "receivers", "food_listings", "claims"]:
        df = _frame(scale, table)
        for column in df.columns:
            r = got[(table, column)]
            s = df[column]
            assert r["rows"] == len(df)
            assert r["nulls"] == int(s.isna().sum())
            if s.dtype == object:
                assert r["empties"] == int(s.dropna().map(lambda v: v.strip() == "").sum())
            else:
                assert r["empties"] == 0
            assert r["distinct_values"] == int(s.dropna().nunique())
