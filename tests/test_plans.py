"""Physical plans: what the reports must and must not do at scale."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from larder.plans import catalog, jobs
from larder.__main__ import main
from larder.sinks.store import TableStore, write_table
from larder.sources.tables import Tables
from tests.conftest import data_dir

TOP_K = {
    "top_receivers_by_claims",
    "top_city_by_listings",
    "top_provider_by_completed_claims",
    "top_meal_type_by_claims",
    "top_city_by_claimed_quantity",
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(catalog.REPORTS))
def test_report_plan_shape(spark, name):
    df = catalog.run_report(Tables(spark, data_dir("sf0.01")), name, city="ostravstad")
    plan = plan_text(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    if name in TOP_K:
        assert "TakeOrderedAndProject" in plan


def test_completed_filter_reaches_the_scan(spark):
    plan = plan_text(jobs.top_city_by_claimed_quantity(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(Status), EqualTo(Status,Completed)" in plan
    assert "ReadSchema: struct<Food_ID:bigint,Receiver_ID:bigint,Status:string>" in plan


def test_claims_are_aggregated_before_the_join(spark):
    plan = plan_text(jobs.top_receivers_by_claims(spark, data_dir("sf0.01")))
    assert "partial_count(Claim_ID" in plan


def test_only_partition_counts_meet_in_one_task(spark):
    plan = plan_text(jobs.provider_directory(spark, data_dir("sf0.01")))
    sections = plan.split("\n(")
    single = [s for s in sections if "Arguments: SinglePartition" in s]
    assert single, "the offsets of the partitions are summed in one task"
    for section in single:
        inputs = section.split("Input [", 1)[1].split("]", 2)[1]
        names = {c.strip().split("#")[0] for c in inputs.strip(": [").split(",")}
        assert names <= {"_part", "_rows"}


@pytest.mark.parametrize("form", ["{}", "file:{}", "relative"])
def test_an_existing_table_is_never_overwritten(spark, form, monkeypatch):
    folder = tempfile.mkdtemp(prefix="larder with a space-")
    path = os.path.join(folder, "providers")
    spark.range(3).write.parquet(path)
    target = os.path.relpath(path) if form == "relative" else form.format(path)
    with pytest.raises(AnalysisException):
        write_table(spark.read.parquet(path), target)
    monkeypatch.setattr("larder.__main__.available_jobs", lambda: {"copy": lambda spark, folder: spark.read.parquet(folder)})
    with pytest.raises(AnalysisException):
        main(["run", "copy", path, "--output", target])
    assert spark.read.parquet(path).count() == 3
    write_table(spark.read.parquet(path), os.path.join(folder, "copy"))
    assert spark.read.parquet(os.path.join(folder, "copy")).count() == 3


def test_store_publishes_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="larder-store-"))
    assert store.current("t") is None
    store.save(spark.range(2), "t")
    store.save(spark.range(5), "t")
    assert store.current("t").count() == 5
    both = store.save_all({"a": spark.range(1), "b": spark.range(4)})
    assert both["a"].count() == 1 and store.current("b").count() == 4


def test_workspace_follows_the_session(spark):
    from larder.sinks.store import WORKSPACE_SETTING, workspace

    previous = spark.conf.get(WORKSPACE_SETTING)
    spark.conf.unset(WORKSPACE_SETTING)
    try:
        root = workspace(spark)
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if configured:
            assert root == configured.rstrip("/") + "/larder"
        else:
            parent = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
            assert root == parent + "/larder"
    finally:
        spark.conf.set(WORKSPACE_SETTING, previous)
