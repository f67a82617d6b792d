"""CSV uploads: the Spark load against a direct pandas reading of each file."""

from __future__ import annotations

import io
import os
import re

import pandas as pd
import pytest

from larder import schemas
from larder.functions.columns import MISSING_TOKENS
from larder.operators import explore
from larder.plans import jobs
from larder.sinks.store import TableStore
from larder.sources.tables import Tables
from tests.conftest import data_dir

INTEGER = re.compile(r"^[+-]?[0-9]+(\.0*)?$")


def _expected(scale: str, kind: str):
    up = pd.read_parquet(os.path.join(data_dir(scale), "csv_uploads.parquet"))
    up = up[up["kind"] == kind].sort_values("upload_id")
    up = up.drop_duplicates(["file_name", "body"], keep="first")
    good, bad = [], []
    for upload_id, body in zip(up["upload_id"], up["body"]):
        frame = pd.read_csv(
            io.StringIO(body.lstrip("\ufeff")),
            dtype=str,
            keep_default_na=False,
            skip_blank_lines=True,
        )
        for i, rec in enumerate(frame.to_dict("records"), start=1):
            row, failed = {}, []
            for name in schemas.UPLOAD_COLUMNS[kind]:
                raw = rec.get(name)
                value = None if raw is None or raw in MISSING_TOKENS else raw
                if name in schemas.INTEGER_COLUMNS[kind] and value is not None:
                    if INTEGER.match(value):
                        value = int(value.split(".")[0])
                    else:
                        failed.append((name, raw))
                row[name] = value
            if failed:
                bad.extend((int(upload_id), i, kind, n, r) for n, r in failed)
            else:
                good.append(tuple(row.values()) + (int(upload_id), i))
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "kind,job",
    [
        ("providers", jobs.ingest_providers_csv),
        ("receivers", jobs.ingest_receivers_csv),
        ("food_listings", jobs.ingest_listings_csv),
        ("claims", jobs.ingest_claims_csv),
    ],
)
def test_ingest_matches_pandas(spark, scale, kind, job):
    good, _ = _expected(scale, kind)
    got = job(spark, data_dir(scale))
    assert got.columns == schemas.UPLOAD_COLUMNS[kind] + ["upload_id", "record_no"]
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, good))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_lists_every_bad_field(spark, scale):
    expected = []
    for kind in schemas.UPLOAD_COLUMNS:
        expected += _expected(scale, kind)[1]
    got = [tuple(r) for r in jobs.csv_reject_quarantine(spark, data_dir(scale)).collect()]
    assert sorted(got) == sorted(expected)


def test_refresh_reports_rebuilt_tables(spark):
    folder = data_dir("sf0.01")
    row = jobs.refresh_dashboard_tables(spark, folder).collect()[0]
    providers = len(_expected("sf0.01", "providers")[0])
    receivers = len(_expected("sf0.01", "receivers")[0])
    listings = _expected("sf0.01", "food_listings")[0]
    total = sum(r[2] for r in listings if r[2] is not None)
    assert tuple(row) == (providers, receivers, total)


def test_csv_folders_load_whatever_their_headers(spark, tmp_path):
    folder = tmp_path / "with space"
    files = {
        "providers": {
            "a b [1] 100%25.csv": '\ufeffProvider_ID,Name,Notes\r\n1.0,"Bakery, ""B""","late\nshift"\r\n2,NA,\r\n',
            "sub/c.csv": "\nnotes,Name,Provider_ID,City\nx,Farm,3,Oslo\ny,Bad,3x,Oslo\n",
        },
        "receivers": {"r.csv": "Receiver_ID,Name\n"},
        "food_listings": {
            "1.csv": "Food_ID,Quantity,Provider_ID,Notes\n1,5,1,cold\n2,5,,\n3,many,1.5,\n",
            "2.csv": "Food_ID,Quantity,Provider_ID,Notes\n1,5,1,cold\n",
        },
        "claims": {"c.csv": "Claim_ID,Food_ID,Claimed_At\n7,1,soon\n"},
    }
    for table, own in files.items():
        for name, body in own.items():
            path = folder / table / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(body.encode())
    got = {tuple(row)[:2]: tuple(row)[2:] for row in jobs.load_csv_files(spark, str(folder)).collect()}
    assert {key: value for key, value in got.items() if value[1]} == {
        ("providers", "Provider_ID"): (3, 3, 3),
        ("providers", "Name"): (3, 2, 2),
        ("providers", "City"): (3, 1, 1),
        ("providers", "Notes"): (3, 1, 1),
        ("providers", "notes_2"): (3, 1, 1),
        ("food_listings", "Food_ID"): (3, 3, 2),
        ("food_listings", "Quantity"): (3, 3, 1),
        ("food_listings", "Provider_ID"): (3, 2, 1),
        ("food_listings", "Notes"): (3, 2, 1),
        ("claims", "Claim_ID"): (1, 1, 1),
        ("claims", "Food_ID"): (1, 1, 1),
        ("claims", "Claimed_At"): (1, 1, 1),
    }
    assert got["receivers", "City"] == (0, 0, 0) and len(got) == 8 + 4 + 9 + 5
    store = TableStore.of(spark, str(folder))
    bad = {(row.kind, row.column_name, row.raw_value) for row in store.current("csv_quarantine").collect()}
    assert bad == {("providers", "Provider_ID", "3x"), ("food_listings", "Quantity", "many"), ("food_listings", "Provider_ID", "1.5")}
    loaded = Tables(spark, str(folder), store)
    view = explore.filtered_donations(loaded.wide("food_listings"), loaded.wide("providers"), name='Bakery, "B"')
    assert {(row.Notes, row.Notes_provider) for row in view.collect()} == {("cold", "late\nshift")}
