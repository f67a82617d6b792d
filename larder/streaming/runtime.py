"""Shared plumbing of the streaming jobs: sources, state folders, sinks.

Every streaming job keeps its checkpoint and outputs under
``<workspace>/streams/<job>/v<state version>/<source key>/``, where the
source key is a digest of the source folder, so the same job over two
table sets never mixes progress. The checkpoint records which input files each micro-batch
consumed; the sinks below make re-running a batch after a failure harmless,
which together gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder import schemas
from larder.sinks.store import TableStore, source_key, workspace
from larder.sources.tables import table_path


# Bumped whenever a job's state or output layout changes, so a new layout
# never restarts from a checkpoint written by an older one.
STATE_VERSION = 3


def stream_root(spark: SparkSession, job: str, source_folder: str) -> str:
    return f"{workspace(spark)}/streams/{job}/v{STATE_VERSION}/{source_key(source_folder)}"


def _bare(path: str) -> str:
    return path.split("://", 1)[-1].rstrip("/")


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and _bare(files[0]).endswith(_bare(path).lstrip("/"))


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """A table of ``folder`` as a stream of its Parquet files.

    A table may be a single ``<table>.parquet`` file or a folder of part
    files; the file source needs a folder, so a single file is streamed from
    its parent with a file-name filter.
    """
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, table)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder.rstrip("/"))
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source
    limits allow, then stop. Re-running resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def publish_each_batch(store: TableStore, table: str):
    """foreachBatch sink for complete-mode results: each batch's full result
    becomes the new current version of ``table``. Re-running a batch writes
    the same rows again, so a retry changes nothing."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.save(batch, table)

    return sink


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch=<batch_id>`` of ``path``, replacing
    only that partition, so a re-run batch overwrites its own earlier
    attempt and nothing else."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by :func:`write_batch_partition` (optionally only from
    batches before ``before``); empty when nothing was written yet, in a way that
    Spark knows when it plans, so that it reads nothing to join with it."""
    try:
        df = spark.read.schema(f"{schema}, batch bigint").parquet(path)
        df.inputFiles()
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch bigint").limit(0)
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df
