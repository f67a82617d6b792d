"""The command-line entry point."""

from __future__ import annotations

import os

from larder.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_every_job_is_listed():
    found = available_jobs()
    for name in ("top_city_by_claimed_quantity", "stream_dedupe_claims", "incremental_upload_ingest"):
        assert name in found


def test_run_writes_output(spark, tmp_path):
    out = os.path.join(str(tmp_path), "contacts")
    main(["run", "provider_contacts_in_city", data_dir("sf0.001"), "city=OSTRAVSTAD", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["Provider_ID", "Name", "Address", "City", "Contact"]
    assert written.count() > 0
