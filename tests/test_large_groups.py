"""Work that must stay spread over tasks, or narrow, when the tables grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder import schemas
from larder.operators import activity, estimates, explore, graph, quality, sessions


def test_pairs_without_an_id_are_made_by_many_tasks(spark):
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FOOD_LISTINGS.fields[1:]]
    listings = spark.range(500).select(F.col("id").alias("Food_ID"), *empty)
    providers = spark.createDataFrame([(None, n, None, None, None, None) for n in "abc"], schemas.PROVIDERS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = explore.filtered_donations(listings, providers).withColumn("task", F.spark_partition_id())
        rows = pairs.select("Food_ID", "Name", "task").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted((r["Food_ID"], r["Name"]) for r in rows) == [(f, n) for f in range(500) for n in "abc"]
    assert len({r["task"] for r in rows}) > 50


def test_receivers_are_joined_before_the_wider_listings(spark):
    tables = [spark.createDataFrame([], s) for s in (schemas.CLAIMS, schemas.FOOD_LISTINGS, schemas.PROVIDERS, schemas.RECEIVERS)]
    plan = activity.claims_enriched(*tables)._jdf.queryExecution().analyzed().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "Food_ID" in joins[0] and "Receiver_ID" in joins[1]


def test_each_column_is_profiled_by_itself(spark):
    rows = spark.createDataFrame([(1, "a"), (1, " "), (None, None), (2, "")], "k long, t string")
    profile = quality.null_profile({"x": rows, "none": rows.limit(0)})
    assert {tuple(r) for r in profile.collect()} == {
        ("x", "k", 4, 1, 0, 2),
        ("x", "t", 4, 1, 2, 3),
        ("none", "k", 0, 0, 0, 0),
        ("none", "t", 0, 0, 0, 0),
    }
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()


def test_claimed_pairs_are_spread_before_they_are_compared(spark):
    claims = spark.createDataFrame([(n, n % 3, n % 2, None, None) for n in range(12)] + [(99, 1, None, None, None)], schemas.CLAIMS)
    listings = spark.createDataFrame([(f, None, None, None, None, "ab"[f % 2], None, None) for f in range(3)], schemas.FOOD_LISTINGS)
    counts = estimates.approx_distinct_receivers_by_location(claims, listings)
    assert sorted(map(tuple, counts.collect())) == [("a", 2), ("b", 2)]
    steps = counts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    spread = next(n for n, line in enumerate(steps) if "RepartitionByExpression" in line)
    join = next(n for n, line in enumerate(steps) if "Join Inner" in line)
    assert spread < join
    assert sum("Aggregate" in line for line in steps[join:]) == 1  # of the listings only


def test_linked_pairs_are_compared_by_many_tasks(spark):
    claims = spark.range(4000).selectExpr("id AS Claim_ID", "id % 500 AS Food_ID", "id % 1000 AS Receiver_ID")
    listings = spark.range(500).selectExpr("id AS Food_ID", "id % 50 AS Provider_ID")
    pairs = graph.provider_receiver_edges(listings, claims).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["Provider_ID"], r["Receiver_ID"]) for r in pairs) == sorted((n % 50, n) for n in range(1000))
    assert len({r["task"] for r in pairs}) > 4


def test_parts_of_sessions_are_merged_in_one_sort(spark):
    minute = "timestamp'2025-03-30 12:00:00' + make_interval(0, 0, 0, 0, 0, {}, 0)"
    parts = [(1, 0, 50, 4), (1, 10, 20, 2), (1, 79, 79, 1), (1, 109, 110, 3), (2, 5, 5, 1)]
    rows = spark.createDataFrame(parts, "Receiver_ID long, a int, b int, claims long").selectExpr(
        "Receiver_ID", f"{minute.format('a')} AS session_start", f"{minute.format('b')} AS session_last", "claims"
    )
    merged = sessions.merge_sessions(rows)
    clock = merged.selectExpr("Receiver_ID", "date_format(session_start, 'HH:mm')", "date_format(session_last, 'HH:mm')", "claims")
    assert sorted(map(tuple, clock.collect())) == [
        (1, "12:00", "13:19", 7),
        (1, "13:49", "13:50", 3),
        (2, "12:05", "12:05", 1),
    ]
    assert "Aggregate" not in merged._jdf.queryExecution().optimizedPlan().toString()
