"""A live list of the food that nobody fetched in time.

Windows and claims arrive in any order, so a listing can leave the list again: a later row
may lengthen its time to be fetched, or bring a completed claim into it. Each micro-batch
keeps the times of its completed claims and judges anew only the listings that it names;
the list follows from the last verdict on each. Every write is a partition of its own,
replaced if the batch runs again, so a retry changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import COMPLETED
from larder.operators.outcomes import pickup_spans
from larder.sources.tables import Tables
from larder.streaming.runtime import (
    read_batches,
    read_table_stream,
    run_until_caught_up,
    stream_root,
    write_batch_partition,
)

_JOB = "stream_missed_pickups"
_VERDICTS = "Food_ID bigint, start timestamp, end timestamp, rescued boolean"
_COMPLETED = "Food_ID bigint, Claimed_At timestamp"


def _latest_verdicts(written: DataFrame) -> DataFrame:
    """Of each listing, what the last batch that named it found."""
    last = F.max_by(F.struct("start", "end", "rescued"), "batch").alias("last")
    return written.groupBy("Food_ID").agg(last).select("Food_ID", "last.*")


def missed_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """The list of missed pickups as the stream's last batch left it."""
    root = stream_root(spark, _JOB, folder)
    last_claim = read_batches(spark, f"{root}/clock", "last timestamp").select(F.max("last")).scalar()
    missed = _latest_verdicts(read_batches(spark, f"{root}/verdicts", _VERDICTS)).filter(
        ~F.col("rescued") & (F.col("end") <= last_claim)
    )
    return (
        Tables(spark, folder)
        .food_listings.distinct()
        .join(missed, "Food_ID")
        .select("Food_ID", "Food_Name", "Quantity", "Location", F.col("end").alias("pickup_by"))
    )


def stream_missed_pickups(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Live list of listings whose time to be fetched ended without a completed claim."""
    root = stream_root(spark, _JOB, folder)
    verdicts, completed = f"{root}/verdicts", f"{root}/completed"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fetched = batch.filter(F.col("Status") == COMPLETED).select("Food_ID", "Claimed_At").distinct()
            write_batch_partition(fetched, completed, batch_id)
            named = batch.filter(F.col("Food_ID").isNotNull()).select("Food_ID").distinct()
            earlier = read_batches(spark, verdicts, _VERDICTS, before=batch_id).join(named, "Food_ID", "left_semi")
            known = _latest_verdicts(earlier).select(
                "Food_ID", F.col("start").alias("listed_at"), F.col("end").alias("pickup_by")
            )
            spans = pickup_spans(known.unionByName(batch.select("Food_ID", "listed_at", "pickup_by")))
            rescued = (
                read_batches(spark, completed, _COMPLETED, before=batch_id + 1)
                .join(spans, "Food_ID")
                .filter(F.col("Claimed_At").between(F.col("start"), F.col("end")))
                .select("Food_ID", F.lit(True).alias("rescued"))
                .distinct()
            )
            judged = spans.join(rescued, "Food_ID", "left").withColumn("rescued", F.coalesce("rescued", F.lit(False)))
            write_batch_partition(judged, verdicts, batch_id)
            # Last, so that time moves on only once the batch's own claims count.
            write_batch_partition(batch.agg(F.max("Claimed_At").alias("last")), f"{root}/clock", batch_id)
        finally:
            batch.unpersist()

    windows = read_table_stream(spark, folder, "listing_windows", files_per_batch)
    claims = read_table_stream(spark, folder, "claims", files_per_batch).select("Food_ID", "Status", "Claimed_At")
    both = windows.unionByName(claims, allowMissingColumns=True)
    run_until_caught_up(both.writeStream.foreachBatch(add_batch), f"{root}/checkpoint")
    return missed_pickups(spark, folder)


# The list once every row has been read.
STREAM_MISSED_PICKUPS_SQL = """
WITH spans AS (
  SELECT Food_ID, MIN(listed_at) AS first_time, MAX(pickup_by) AS last_time
  FROM listing_windows GROUP BY Food_ID
)
SELECT l.Food_ID, l.Food_Name, l.Quantity, l.Location, s.last_time AS pickup_by
FROM (SELECT DISTINCT * FROM food_listings) l JOIN spans s ON s.Food_ID = l.Food_ID
WHERE s.last_time <= (SELECT MAX(Claimed_At) FROM claims)
  AND NOT EXISTS (
    SELECT 1 FROM claims c
    WHERE c.Food_ID = l.Food_ID AND c.Status = 'Completed'
      AND c.Claimed_At BETWEEN s.first_time AND s.last_time
  )
"""
