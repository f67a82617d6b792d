"""Daily versions of the providers table, against a plain day-by-day run."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from larder.operators import changes
from larder.plans import jobs
from larder.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def plain_days(providers, edits):
    rows = [list(r) for r in providers[["Provider_ID", "Contact"]].astype(object).where(providers.notna(), None).values]
    edits = edits.sort_values(["submitted_at", "edit_id"])
    for day, own in edits.groupby(edits["submitted_at"].dt.tz_convert("UTC").dt.date):
        before, contacts = len(rows), [r[1] for r in rows]
        rows = [[i, c, k] for k, (i, c) in enumerate(rows)]
        added = removed = 0
        for _, edit in own.iterrows():
            if edit["action"] == "add":
                rows.append([None, edit["Contact"], None])
                added += 1
            elif edit["action"] == "delete":
                kept = [r for r in rows if r[0] is None or r[0] != edit["Provider_ID"]]
                removed, rows = removed + len(rows) - len(kept), kept
            else:
                for r in rows:
                    if r[0] is not None and r[0] == edit["Provider_ID"]:
                        r[1] = edit["Contact"]
        changed = sum(k is not None and c != contacts[k] for _, c, k in rows)
        rows = [r[:2] for r in rows]
        assert len(rows) == before + added - removed
        yield day, len(rows), added, removed, changed


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_day_and_the_versions_kept(spark, scale):
    folder = data_dir(scale)
    providers, edits = (pd.read_parquet(os.path.join(folder, f"{t}.parquet")) for t in ("providers", "provider_edits"))
    expected = list(plain_days(providers, edits))
    got = [tuple(r) for r in jobs.nightly_provider_publish(spark, folder, keep=3).sort("day").collect()]
    assert [r[:5] for r in got] == expected
    assert [r[5] for r in got] == [k >= len(got) - 3 for k in range(len(got))]
    last = jobs.providers_on(spark, folder, got[-1][0])
    assert_same_rows(
        [tuple(r) for r in last.collect()],
        [tuple(r) for r in changes.apply_provider_edits(read_table(spark, folder, "providers"), read_table(spark, folder, "provider_edits")).collect()],
    )
    files = set(last.inputFiles())
    assert [tuple(r) for r in jobs.nightly_provider_publish(spark, folder, keep=3).sort("day").collect()] == got
    assert set(jobs.providers_on(spark, folder, got[-1][0]).inputFiles()) == files
    with pytest.raises(ValueError, match="no version"):
        jobs.providers_on(spark, folder, got[0][0])
