"""Streaming jobs: once caught up they equal the batch answers, and a
restart after new files arrive resumes without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from larder import schemas
from larder.operators import changes
from larder.plans import jobs
from larder.sources.tables import Tables
from larder.streaming import claims as claim_streams
from larder.streaming import edits as edit_streams
from larder.streaming import uploads as upload_streams
from larder.streaming.runtime import read_batches
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_plans import plan_text

SCALE = "odd"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_hourly_counts_keep_late_rows(spark):
    folder = data_dir(SCALE)
    got = {r["window_start"]: (r["claims"], r["completed"]) for r in claim_streams.stream_hourly_claims(spark, folder).collect()}
    claims = pd.read_parquet(os.path.join(folder, "claims.parquet"))
    hours = claims["Claimed_At"].dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    expected = claims.assign(h=hours, c=(claims["Status"] == "Completed")).groupby("h").agg(n=("c", "size"), c=("c", "sum"))
    assert len(got) == len(expected)
    for h, row in expected.iterrows():
        assert got[h.to_pydatetime()] == (row["n"], row["c"])


def test_dedupe_equals_distinct_rows(spark):
    folder = data_dir(SCALE)
    got = claim_streams.stream_dedupe_claims(spark, folder)
    assert_same_rows(_rows(got), _rows(Tables(spark, folder).claims.distinct()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sessions_match_a_sorted_walk(spark, scale):
    folder = data_dir(scale)
    got = {(r[0], r[1]): (r[2], r[3]) for r in _rows(claim_streams.stream_receiver_sessions(spark, folder))}
    claims = pd.read_parquet(os.path.join(folder, "claims.parquet")).dropna(subset=["Receiver_ID"])
    expected = {}
    for rid, g in claims.sort_values("Claimed_At").groupby("Receiver_ID"):
        start = last = None
        n = 0
        for ts in g["Claimed_At"]:
            if start is not None and ts - last >= pd.Timedelta(minutes=30):
                expected[(rid, start)] = (last, n)
                start, n = None, 0
            if start is None:
                start = ts
            last, n = ts, n + 1
        expected[(rid, start)] = (last, n)
    norm = {(int(k[0]), k[1].tz_convert("UTC").tz_localize(None).to_pydatetime()): (v[0].tz_convert("UTC").tz_localize(None).to_pydatetime(), v[1]) for k, v in expected.items()}
    assert got == norm


def test_provider_edit_stream_equals_batch_apply(spark):
    folder = data_dir(SCALE)
    t = Tables(spark, folder)
    got = edit_streams.stream_provider_edits(spark, folder)
    expected = changes.apply_provider_edits(t.providers, t.provider_edits)
    assert_same_rows(_rows(got), _rows(expected))


def _split_copy(spark, folder: str, table: str, parts: int) -> list[str]:
    """Write ``table`` of ``folder`` as ``parts`` part files in a new folder."""
    scratch = tempfile.mkdtemp(prefix="larder-split-")
    spark.read.parquet(os.path.join(folder, f"{table}.parquet")).repartition(parts).write.parquet(
        os.path.join(scratch, f"{table}.parquet")
    )
    return scratch


def test_edit_stream_resumes_after_restart(spark):
    folder = data_dir(SCALE)
    t = Tables(spark, folder)
    scratch = _split_copy(spark, folder, "provider_edits", 4)
    spark.read.parquet(os.path.join(folder, "providers.parquet")).write.parquet(
        os.path.join(scratch, "providers.parquet")
    )
    part_dir = os.path.join(scratch, "provider_edits.parquet")
    files = sorted(f for f in os.listdir(part_dir) if f.endswith(".parquet"))
    hidden = [os.path.join(part_dir, f) for f in files[2:]]
    held = os.path.join(scratch, "held")
    os.mkdir(held)
    for f in hidden:
        os.rename(f, os.path.join(held, os.path.basename(f)))
    edit_streams.stream_provider_edits(spark, scratch, files_per_batch=1)
    for f in hidden:
        os.rename(os.path.join(held, os.path.basename(f)), f)
    got = edit_streams.stream_provider_edits(spark, scratch, files_per_batch=1)
    expected = changes.apply_provider_edits(t.providers, t.provider_edits)
    assert_same_rows(_rows(got), _rows(expected))


def test_incremental_uploads_match_batch_load(spark):
    folder = data_dir(SCALE)
    report = upload_streams.incremental_upload_ingest(spark, folder)
    up = pd.read_parquet(os.path.join(folder, "csv_uploads.parquet"))
    assert report.count() == len(up)
    first = up.sort_values(["uploaded_at", "upload_id"]).drop_duplicates(["file_name", "body"])
    loaded = {r["upload_id"] for r in report.filter("outcome = 'loaded'").collect()}
    assert loaded == set(first["upload_id"])
    for kind, job in [("providers", jobs.ingest_providers_csv), ("claims", jobs.ingest_claims_csv)]:
        batch = job(spark, folder)
        stream = upload_streams.loaded_table(spark, folder, kind).drop("batch")
        assert stream.count() == batch.count()
    totals = report.agg({"records_loaded": "sum"}).collect()[0][0]
    assert totals == sum(
        job(spark, folder).count()
        for job in (jobs.ingest_providers_csv, jobs.ingest_receivers_csv, jobs.ingest_listings_csv, jobs.ingest_claims_csv)
    )


def _hold_back(folder: str, table: str, keep: int) -> tuple[list[str], str]:
    """Move all but ``keep`` part files of a split table aside (a scratch
    copy made by the test), to bring them back later as new arrivals."""
    part_dir = os.path.join(folder, f"{table}.parquet")
    files = sorted(f for f in os.listdir(part_dir) if f.endswith(".parquet"))
    held = os.path.join(folder, "held")
    os.makedirs(held, exist_ok=True)
    moved = []
    for f in files[keep:]:
        os.rename(os.path.join(part_dir, f), os.path.join(held, f))
        moved.append(f)
    return moved, held


def _bring_back(folder: str, table: str, moved: list[str], held: str) -> None:
    for f in moved:
        os.rename(os.path.join(held, f), os.path.join(folder, f"{table}.parquet", f))


def test_upload_stream_resumes_without_loading_twice(spark):
    folder = data_dir(SCALE)
    whole = {tuple(r) for r in upload_streams.incremental_upload_ingest(spark, folder).collect()}
    ordered = spark.read.parquet(os.path.join(folder, "csv_uploads.parquet")).orderBy("uploaded_at", "upload_id")
    # Re-split so earlier uploads sit in earlier files, as arrivals would.
    scratch = tempfile.mkdtemp(prefix="larder-split-")
    ordered.repartitionByRange(4, "uploaded_at", "upload_id").write.parquet(
        os.path.join(scratch, "csv_uploads.parquet")
    )
    moved, held = _hold_back(scratch, "csv_uploads", 2)
    upload_streams.incremental_upload_ingest(spark, scratch, files_per_batch=1)
    _bring_back(scratch, "csv_uploads", moved, held)
    resumed = {tuple(r) for r in upload_streams.incremental_upload_ingest(spark, scratch, files_per_batch=1).collect()}
    assert resumed == whole
    for kind in ("providers", "claims"):
        a = upload_streams.loaded_table(spark, folder, kind).drop("batch")
        b = upload_streams.loaded_table(spark, scratch, kind).drop("batch")
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_latest_sessions_are_found_in_one_pass(spark):
    # Made-up claims: one receiver comes back late and joins two sessions, one stays in its
    # batch, and rows repeat or lack a receiver.
    at = [dt.datetime(2025, 3, 30, 12, minute) for minute in (0, 20, 40)]
    batches = [[(1, at[0]), (1, at[2]), (2, at[0]), (2, at[0]), (None, at[0])], [(1, at[1]), (None, at[1])], [(None, at[2])]]
    folder = tempfile.mkdtemp(prefix="larder-late-")
    for rows in batches:
        claims = [(k, 1, receiver, None, time) for k, (receiver, time) in enumerate(rows)]
        spark.createDataFrame(claims, schemas.TABLES["claims"]).coalesce(1).write.mode("append").parquet(f"{folder}/claims.parquet")
    got = claim_streams.stream_receiver_sessions(spark, folder, files_per_batch=1)
    assert_same_rows(_rows(got), [(1, at[0], at[2], 3), (2, at[0], at[0], 2)])
    assert plan_text(got).count("Location: ") == 1


def test_nothing_is_read_to_join_with_no_earlier_batches(spark):
    earlier = read_batches(spark, f"{tempfile.mkdtemp(prefix='larder-none-')}/sums", "Receiver_ID bigint")
    claims = Tables(spark, data_dir(SCALE)).claims.select("Receiver_ID").distinct()
    joined = earlier.join(claims, "Receiver_ID", "left_semi")
    assert joined.columns == ["Receiver_ID", "batch"] and joined.count() == 0
    assert "claims.parquet" not in plan_text(joined)


def test_a_batch_that_runs_again_changes_nothing(spark):
    edits = Tables(spark, data_dir(SCALE)).provider_edits
    once = changes.compact_changes(edits)
    assert_same_rows(_rows(changes.merge_changes(once, changes.compact_changes(edits.limit(50)))), _rows(once))
