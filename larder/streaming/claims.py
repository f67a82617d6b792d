"""Live views over the claims stream.

Each job reads the claims table as a stream of files and keeps a result
that, once every file has been read, equals the batch report of the same
name. Late claims are never dropped (there is no watermark).

Counts by status and hour run in complete mode: their state is one row per group, held
by Spark's state store, and each micro-batch publishes the full result as a new version
of the result table. Sums by city and sessions keep what each micro-batch adds in a
partition of its own, replaced if the batch runs again, so a retry changes nothing.

``files_per_batch`` bounds how many input files one micro-batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.columns import COMPLETED, count_if, exact_status
from larder.operators import sessions
from larder.sinks.store import TableStore
from larder.sources.tables import Tables
from larder.streaming.runtime import (
    publish_each_batch,
    read_batches,
    read_table_stream,
    run_until_caught_up,
    stream_root,
    write_batch_partition,
)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def status_counts(claims: DataFrame) -> DataFrame:
    return claims.groupBy("Status").agg(F.count(F.lit(1)).alias("total_claims"))


def hourly_counts(claims: DataFrame) -> DataFrame:
    """Claims and completed claims per UTC hour of Claimed_At."""
    return (
        claims.groupBy(F.window("Claimed_At", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            count_if(exact_status("Status", COMPLETED)).alias("completed"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "claims",
            "completed",
        )
    )


def city_completed_quantity(claims: DataFrame, listed: DataFrame, receivers: DataFrame) -> DataFrame:
    """Quantity of completed claims per receiver City. ``listed`` has the summed quantity of
    each Food_ID once. Claims are counted by listing and receiver before each join, so
    that a very common one is few rows."""
    claimed = (
        claims.filter((F.col("Status") == COMPLETED) & F.col("Receiver_ID").isNotNull())
        .groupBy("Food_ID", "Receiver_ID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    received = claimed.join(listed, "Food_ID").groupBy("Receiver_ID").agg(F.sum(F.col("n") * F.col("quantity")).alias("quantity"))
    return (
        received.join(receivers.select("Receiver_ID", "City"), "Receiver_ID")
        .groupBy(F.col("City").alias("city"))
        .agg(F.sum("quantity").alias("total_quantity_claimed"))
    )


def _run_complete(spark: SparkSession, folder: str, job: str, result: DataFrame) -> DataFrame:
    root = stream_root(spark, job, folder)
    store = TableStore(spark, root)
    writer = result.writeStream.outputMode("complete").foreachBatch(publish_each_batch(store, job))
    run_until_caught_up(writer, f"{root}/checkpoint")
    current = store.current(job)
    if current is None:  # no input yet: an empty result of the right shape
        return result.sparkSession.createDataFrame([], result.schema)
    return current


def stream_claim_status_counts(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Live claim count per status, restart-safe."""
    claims = read_table_stream(spark, folder, "claims", files_per_batch)
    return _run_complete(spark, folder, "stream_claim_status_counts", status_counts(claims))


def stream_hourly_claims(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Claims and completed claims per UTC hour; late rows count in their own hour."""
    claims = read_table_stream(spark, folder, "claims", files_per_batch)
    return _run_complete(spark, folder, "stream_hourly_claims", hourly_counts(claims))


def stream_city_completed_quantity(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Live quantity received per receiver city through completed claims."""
    job = "stream_city_completed_quantity"
    root = stream_root(spark, job, folder)
    store, sums_path = TableStore(spark, root), f"{root}/sums"
    t = Tables(spark, folder)
    # The fixed sides are joined with every micro-batch: keep them cached
    # for the life of the run instead of re-reading them per batch.
    listed = t.food_listings.groupBy("Food_ID").agg(F.sum("Quantity").alias("quantity")).persist()
    receivers = t.receivers.select("Receiver_ID", "City").persist()

    def total() -> DataFrame:
        sums = read_batches(spark, sums_path, "city string, total_quantity_claimed bigint")
        return sums.groupBy("city").agg(F.sum("total_quantity_claimed").alias("total_quantity_claimed"))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(city_completed_quantity(batch, listed, receivers), sums_path, batch_id)
        store.save(total(), job)

    try:
        claims = read_table_stream(spark, folder, "claims", files_per_batch)
        run_until_caught_up(claims.writeStream.foreachBatch(add_batch), f"{root}/checkpoint")
    finally:
        listed.unpersist()
        receivers.unpersist()
    current = store.current(job)
    return total() if current is None else current


_SESSIONS = "Receiver_ID bigint, session_start timestamp, session_last timestamp, claims bigint"


def _latest_sessions(written: DataFrame) -> DataFrame:
    """Of each receiver, the sessions that its last batch wrote. A receiver has few of them (see
    :func:`larder.operators.sessions.merge_sessions`), so one pass over all compares them."""
    last = F.max("batch").over(Window.partitionBy("Receiver_ID"))
    return written.withColumn("_last", last).filter(F.col("batch") == F.col("_last")).drop("batch", "_last")


def stream_receiver_sessions(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Each receiver's claims grouped into sessions split by 30-minute gaps.

    A micro-batch finds the sessions of its own claims, merges them with the earlier ones
    of the same receivers, and writes these receivers' sessions only."""
    root = stream_root(spark, "stream_receiver_sessions", folder)
    path = f"{root}/sessions"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        new = sessions.receiver_sessions(batch).select("Receiver_ID", "session_start", "session_last", "claims")
        earlier = read_batches(spark, path, _SESSIONS, before=batch_id)
        own = earlier.join(batch.select("Receiver_ID").distinct(), "Receiver_ID", "left_semi")
        write_batch_partition(sessions.merge_sessions(_latest_sessions(own).unionByName(new)), path, batch_id)

    claims = read_table_stream(spark, folder, "claims", files_per_batch)
    run_until_caught_up(claims.writeStream.foreachBatch(add_batch), f"{root}/checkpoint")
    written = _latest_sessions(read_batches(spark, path, _SESSIONS))
    return written.select("Receiver_ID", "session_start", "session_last", "claims")


def stream_dedupe_claims(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Each distinct claims row once, however late its repeats arrive.

    ``dropDuplicates`` over all five columns keeps every row seen so far in
    the state store (NULL equal to NULL) and emits only first copies; the
    Parquet file sink commits each batch's files in its own log, so no row
    is written twice across restarts.
    """
    root = stream_root(spark, "stream_dedupe_claims", folder)
    claims = read_table_stream(spark, folder, "claims", files_per_batch)
    writer = (
        claims.dropDuplicates(claims.columns)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/rows")
    )
    # Every distinct row stays in the state: on disk, not in executor memory.
    previous = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_until_caught_up(writer, f"{root}/checkpoint")
    finally:
        spark.conf.set(STATE_STORE, previous) if previous else spark.conf.unset(STATE_STORE)
    return spark.read.schema(claims.schema).parquet(f"{root}/rows")


# What each stream holds once every claims file has been read.
STREAM_CLAIM_STATUS_COUNTS_SQL = """
SELECT Status, COUNT(*) AS total_claims FROM claims GROUP BY Status
"""

STREAM_HOURLY_CLAIMS_SQL = """
WITH h AS (
  SELECT to_timestamp(CAST(floor(epoch(Claimed_At) / 3600) AS BIGINT) * 3600) AS window_start,
         Status FROM claims
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS claims,
       COUNT(*) FILTER (WHERE Status = 'Completed') AS completed
FROM h GROUP BY window_start
"""

STREAM_DEDUPE_CLAIMS_SQL = """
SELECT DISTINCT Claim_ID, Food_ID, Receiver_ID, Status, Claimed_At FROM claims
"""

STREAM_RECEIVER_SESSIONS_SQL = """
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
