"""Activity sessions: runs of one key's events with short gaps between them.

Grouping by key and sorting each group would put a key holding a large
share of all events into one task. :func:`sessionize` instead works on the
global order of ``(key, time)``:

1. events are range-partitioned on ``(key, time)``, so one key's timeline
   spreads over as many tasks as its size needs;
2. repeated events at the same time, now in one partition, collapse into one
   row with a count, and the rows are checkpointed so every later step sees
   the same layout;
3. each row's predecessor is found inside its partition; the first row of a
   partition takes the last row of the nearest earlier partition from a
   table of one row per partition, broadcast to every task;
4. a row starts a session when its predecessor belongs to another key or
   lies ``gap`` or more before it; session numbers are running counts of
   starts, per partition (a vectorised pass over each sorted partition, no
   shuffle) plus the starts of earlier partitions;
5. sessions are aggregated by number, with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _session_starts(key: str, gap_micros: int):
    """Per sorted partition: flag rows that start a session and count the
    starts so far in the partition. Runs with pandas on Arrow batches; the
    last row of a batch carries over to the next batch of the partition."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_k = last_t = None
        seen = False
        starts_so_far = 0
        for batch in batches:
            if batch.empty:
                continue
            k, t = batch[key].to_numpy(), batch["_t"].to_numpy(dtype=np.int64)
            if not seen and bool(batch["_has_before"].iloc[0]):
                last_k, last_t, seen = batch["_before_k"].iloc[0], int(batch["_before_t"].iloc[0]), True
            start = np.ones(len(t), dtype=bool)
            start[1:] = (k[1:] != k[:-1]) | (np.diff(t) >= gap_micros)
            if seen:  # only the first row's predecessor lies outside the batch
                start[0] = k[0] != last_k or t[0] - last_t >= gap_micros
            local = np.cumsum(start) + starts_so_far
            starts_so_far = int(local[-1])
            last_k, last_t, seen = k[-1], int(t[-1]), True
            yield pd.DataFrame(
                {
                    key: batch[key],
                    "_t": t,
                    "_n": batch["_n"],
                    "_pid": batch["_pid"],
                    "_start": start.astype(np.int64),
                    "_local": local.astype(np.int64),
                }
            )

    return mark


def sessionize(events: DataFrame, key: str, time: str, gap_seconds: int) -> DataFrame:
    """``key, session_start, session_last, events`` per session: events of a
    key belong to one session while consecutive ones are less than
    ``gap_seconds`` apart. Rows with a NULL key or time are left out."""
    spark = events.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_type = events.schema[key].dataType

    points = events.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, F.unix_micros(time).alias("_t"))
    ordered = (
        points.repartitionByRange(partitions, key, "_t")
        .groupBy(key, "_t")
        .agg(F.count(F.lit(1)).alias("_n"))
        .sortWithinPartitions(key, "_t")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    # One row per non-empty partition: the last point of the nearest
    # earlier non-empty partition.
    bounds = (
        ordered.groupBy("_pid")
        .agg(F.max(F.struct(F.col(key).alias("k"), F.col("_t").alias("t"))).alias("_last"))
        .withColumn("_before", F.lag("_last").over(Window.orderBy("_pid")))
        .select("_pid", F.col("_before.k").alias("_before_k"), F.col("_before.t").alias("_before_t"))
    )
    marked_schema = T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("_t", T.LongType()),
            T.StructField("_n", T.LongType()),
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_start", T.LongType()),
            T.StructField("_local", T.LongType()),
        ]
    )
    # The broadcast join keeps each partition's rows in place and in order,
    # so the pass below sees every partition sorted, with no shuffle.
    # Boundary columns are never NULL, so integer keys stay exact integers
    # in pandas; _has_before says whether an earlier partition exists.
    marked = (
        ordered.join(F.broadcast(bounds), "_pid", "left")
        .select(
            key,
            "_t",
            "_n",
            "_pid",
            F.col("_before_k").isNotNull().alias("_has_before"),
            F.coalesce("_before_k", key).alias("_before_k"),
            F.coalesce("_before_t", "_t").alias("_before_t"),
        )
        .mapInPandas(_session_starts(key, int(gap_seconds) * 1_000_000), marked_schema)
        .checkpoint()
    )
    offsets = (
        marked.groupBy("_pid")
        .agg(F.max("_local").alias("_s"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_s").over(
                    Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    numbered = marked.join(F.broadcast(offsets), "_pid").withColumn(
        "_session", F.col("_offset") + F.col("_local")
    )
    return (
        numbered.groupBy("_session")
        .agg(
            F.first(key).alias(key),
            F.min("_t").alias("_first"),
            F.max("_t").alias("_last"),
            F.sum("_n").alias("events"),
        )
        .select(
            key,
            F.timestamp_micros("_first").alias("session_start"),
            F.timestamp_micros("_last").alias("session_last"),
            "events",
        )
    )


def receiver_sessions(claims: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """``Receiver_ID, session_start, session_last, claims``: each receiver's
    claims grouped into sessions separated by quiet gaps of ``gap_seconds``
    or more (30 minutes by default); repeated rows count each time."""
    return sessionize(claims, "Receiver_ID", "Claimed_At", gap_seconds).withColumnRenamed(
        "events", "claims"
    )


def merge_sessions(parts: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Sessions of the same claims' receivers from sessions of parts of the claims: those
    that overlap or lie less than ``gap_seconds`` apart become one. A receiver has few
    sessions for its claims, a bounded number in any span of time."""
    by_start = Window.partitionBy("Receiver_ID").orderBy("session_start", "session_last")
    before = F.max("session_last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    so_far = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.unix_micros("session_start") - F.unix_micros(before) >= gap_seconds * 1_000_000
    starts = parts.select(
        "*", F.coalesce(apart, F.lit(True)).alias("_starts"), F.sum("claims").over(so_far).alias("_total")
    )
    # The last part of a session knows all of it from the parts so far, in the order they
    # already have: times and totals only grow from one session to the next.
    return (
        starts.select(
            "Receiver_ID",
            F.max(F.when(F.col("_starts"), F.col("session_start"))).over(so_far).alias("session_start"),
            F.max("session_last").over(so_far).alias("session_last"),
            (F.col("_total") - F.max(F.when(F.col("_starts"), F.col("_total") - F.col("claims"))).over(so_far)).alias("claims"),
            F.lead("_starts", 1, True).over(by_start).alias("_ends"),
        )
        .filter("_ends")
        .drop("_ends")
    )


RECEIVER_SESSIONS_SQL = """
WITH t AS (
  SELECT Receiver_ID, Claimed_At, COUNT(*) AS n FROM claims
  WHERE Receiver_ID IS NOT NULL AND Claimed_At IS NOT NULL
  GROUP BY Receiver_ID, Claimed_At
), o AS (
  SELECT *, lag(Claimed_At) OVER (PARTITION BY Receiver_ID ORDER BY Claimed_At) AS prev FROM t
), s AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR Claimed_At - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY Receiver_ID ORDER BY Claimed_At
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM o
)
SELECT Receiver_ID, MIN(Claimed_At) AS session_start, MAX(Claimed_At) AS session_last,
       CAST(SUM(n) AS BIGINT) AS claims
FROM s GROUP BY Receiver_ID, session
"""
