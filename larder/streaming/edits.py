"""A live providers table kept current from the stream of provider edits.

What all edits so far do to an id is kept in one row, its latest contact and whether it
is deleted. Each micro-batch merges its own edits into these rows, appends its added
providers (partition ``batch=<id>``, replaced if the batch runs again) and republishes
the providers table from both, so it never reads the edits of earlier batches again.
Merging the same edits twice changes nothing, so the result after any number of
batches, stops and restarts equals applying every edit once in submission order; a
double submission has its own edit_id and applies twice, as it should.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import changes
from larder.sinks.store import TableStore
from larder.sources.tables import Tables, in_row_order, with_row_order
from larder.streaming.runtime import (
    read_batches,
    read_table_stream,
    run_until_caught_up,
    stream_root,
    write_batch_partition,
)

_EDIT_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PROVIDER_EDITS.fields)


def stream_provider_edits(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep a live providers table current as provider edits stream in."""
    root = stream_root(spark, "stream_provider_edits", folder)
    store = TableStore(spark, root)
    providers = Tables(spark, folder).providers
    added_path = f"{root}/added"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.filter(F.col("action") == changes.ADD), added_path, batch_id)
        added = read_batches(spark, added_path, _EDIT_COLUMNS).drop("batch")
        changed, earlier = changes.compact_changes(batch), store.current("provider_changes")
        if earlier is not None:
            changed = changes.merge_changes(earlier, changed)
        live = in_row_order(changes.apply_changes(with_row_order(providers), changed, added))
        store.save_all({"provider_changes": changed, "providers": live})

    edits = read_table_stream(spark, folder, "provider_edits", files_per_batch)
    run_until_caught_up(edits.writeStream.foreachBatch(apply_batch), f"{root}/checkpoint")
    current = store.current("providers")
    return providers if current is None else current


# Once every edit has been read, the live table is the whole log applied.
STREAM_PROVIDER_EDITS_SQL = changes.APPLY_PROVIDER_EDITS_SQL
