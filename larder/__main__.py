"""Run a job from the command line.

    python -m larder list
    python -m larder run top_city_by_claimed_quantity /data/donations
    python -m larder run provider_contacts_in_city /data/donations city=Oslo --show 50
    python -m larder run claims_enriched /data/donations --output /data/out/enriched

``run`` calls the job with the table folder and any ``name=value``
parameters, then shows the first rows or writes the result as Parquet
to a new folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from larder.plans import jobs
from larder.sinks.store import write_table
from larder.sources.tables import READ_PUBLISHED
from larder.streaming import claims as claim_streams
from larder.streaming import edits as edit_streams
from larder.streaming import pickups as pickup_streams
from larder.streaming import uploads as upload_streams


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    found = {}
    for module in (jobs, claim_streams, edit_streams, pickup_streams, upload_streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (
                not name.startswith("_")
                and fn.__module__ == module.__name__
                and params[:2] == ["spark", "folder"]
            ):
                found[name] = fn
    return found


def typed_parameters(job: Callable[..., DataFrame], given: dict[str, str]) -> dict[str, object]:
    """Parameters from the command line as the types that the job declares."""
    kinds = get_type_hints(job)
    typed: dict[str, object] = {}
    for name, text in given.items():
        kind = kinds.get(name, str)
        options = get_args(kind) or (kind,)
        convert = next((c for t, c in ((dt.date, dt.date.fromisoformat), (int, int), (float, float)) if t in options), str)
        typed[name] = convert(text)
    return typed


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet for each table")
    run.add_argument("params", nargs="*", help="job parameters as name=value")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--published", action="store_true", help="build on tables that earlier jobs published")
    run.add_argument("--output", help="write the result here as Parquet instead")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}  {doc}".rstrip())
        return
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'python -m larder list'")
    params = typed_parameters(found[args.job], dict(p.split("=", 1) for p in args.params))
    spark = SparkSession.builder.appName(f"larder {args.job}").getOrCreate()
    if args.published:
        spark.conf.set(READ_PUBLISHED, "true")
    result = found[args.job](spark, args.folder, **params)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
