"""Loading uploaded CSV files as they arrive.

Each micro-batch of ``csv_uploads`` rows is taken in uploaded_at order
(ties by upload_id). An upload whose file name and body equal an earlier
upload's (an earlier batch's load, or an earlier row of the same batch) is
skipped; every other upload is parsed with the rules of the batch loaders.
Good records are appended to one table per kind, bad fields to the
quarantine, and one report row per upload to the upload report, each as
partition ``batch=<id>`` so that a batch run again after a failure replaces
its own earlier attempt. The checkpoint records which files each batch
read, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.sources import uploads
from larder.streaming.runtime import (
    read_batches,
    read_table_stream,
    run_until_caught_up,
    stream_root,
    write_batch_partition,
)

REPORT_COLUMNS = (
    "upload_id bigint, file_name string, kind string, outcome string, "
    "records_loaded bigint, records_rejected bigint, digest string"
)


def incremental_upload_ingest(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load uploaded CSV files as they arrive, each distinct file once; report per upload."""
    root = stream_root(spark, "incremental_upload_ingest", folder)
    report_path = f"{root}/report"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        digested = batch.withColumn("digest", F.sha2("body", 256))
        # Decide on the small key columns only; bodies move by upload_id, so
        # a file sent many times never gathers all its copies in one task.
        keys = digested.select("upload_id", "file_name", "digest", "uploaded_at")
        loaded_before = (
            read_batches(spark, report_path, REPORT_COLUMNS, before=batch_id)
            .filter(F.col("outcome") == "loaded")
            .select("file_name", "digest")
            .distinct()
            .withColumn("_seen", F.lit(True))
        )
        firsts = (
            keys.groupBy("file_name", "digest")
            .agg(F.min(F.struct("uploaded_at", "upload_id")).alias("_first"))
            .join(loaded_before, ["file_name", "digest"], "left")
            .filter(F.col("_seen").isNull())
            .select(F.col("_first.upload_id").alias("upload_id"), F.lit("loaded").alias("outcome"))
        )
        marked = (
            digested.join(firsts, "upload_id", "left")
            .withColumn("outcome", F.coalesce("outcome", F.lit("skipped_duplicate")))
            .persist()
        )
        try:
            recs = uploads.records(marked.filter(F.col("outcome") == "loaded")).persist()
            for kind in uploads.KINDS:
                write_batch_partition(uploads.typed_records(recs, kind), f"{root}/tables/{kind}", batch_id)
            write_batch_partition(uploads.bad_fields(recs), f"{root}/quarantine", batch_id)
            report = (
                marked.select("upload_id", "file_name", "kind", "outcome", "digest")
                .join(uploads.record_outcomes(recs), "upload_id", "left")
                .select(
                    "upload_id",
                    "file_name",
                    "kind",
                    "outcome",
                    F.coalesce("records_loaded", F.lit(0)).cast("bigint").alias("records_loaded"),
                    F.coalesce("records_rejected", F.lit(0)).cast("bigint").alias("records_rejected"),
                    "digest",
                )
            )
            write_batch_partition(report, report_path, batch_id)
            recs.unpersist()
        finally:
            marked.unpersist()

    stream = read_table_stream(spark, folder, "csv_uploads", files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(load_batch), f"{root}/checkpoint")
    return read_batches(spark, report_path, REPORT_COLUMNS).select(
        "upload_id", "file_name", "kind", "outcome", "records_loaded", "records_rejected"
    )


def loaded_table(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Rows the incremental loader has appended to one typed table so far."""
    root = stream_root(spark, "incremental_upload_ingest", folder)
    columns = ", ".join(
        f"{c} {'bigint' if c in schemas.INTEGER_COLUMNS[kind] else 'string'}"
        for c in schemas.UPLOAD_COLUMNS[kind]
    )
    return read_batches(spark, f"{root}/tables/{kind}", f"{columns}, upload_id bigint, record_no int")
