"""Running Python over one column of a DataFrame in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of the column that are held as Python objects at once; a longer value
# is held alone.
RUN_BYTES = 1_000_000


def runs(batch: pa.RecordBatch, column: int, size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose values in ``column`` have about ``size`` bytes together."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    run = np.cumsum(pc.fill_null(sizes, 0).to_numpy().astype(np.int64)) // size
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
    for start, end in zip(edges, edges[1:], strict=False):
        yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: str,
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    fields: str,
    size: int = RUN_BYTES,
) -> DataFrame:
    """``df`` with ``column`` replaced by the columns ``fields`` (as in a table
    definition) that a function computes from it, row by row.

    ``make`` runs once in each task and returns that function, which gets a run
    of values, ``size`` bytes or one value, and returns one array for each new column.
    """
    at = df.columns.index(column)
    kept = [i for i in range(len(df.columns)) if i != at]
    new = StructType.fromDDL(fields)
    schema = StructType([df.schema.fields[i] for i in kept] + new.fields)
    names = schema.names

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if batch.num_rows:
                for run in runs(batch, at, size):
                    arrays = [run.column(i) for i in kept] + compute(run.column(at))
                    yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(mapped, schema)


class Memory[V]:
    """What a function made of each key, for the keys that were used lately.

    ``compute`` gets a set of keys and returns a dictionary of them. Between
    ``size`` and twice as many keys are held.
    """

    def __init__(self, size: int, compute: Callable[[set[str]], dict[str, V]]) -> None:
        self.size = size
        self.compute = compute
        self.recent: dict[str, V] = {}
        self.older: dict[str, V] = {}

    def values(self, keys: set[str]) -> dict[str, V]:
        """A dictionary that holds all of ``keys``, and others."""
        recent, older = self.recent, self.older
        missing = keys.difference(recent)
        recent.update({key: older[key] for key in missing if key in older})
        missing.difference_update(recent)
        recent.update(self.compute(missing))
        if len(recent) > self.size:
            self.older, self.recent = recent, {}
        return recent


def encode_words(words: pa.ListArray, memory: Memory[bytes]) -> pa.ListArray:
    """The ids of each text, from its words and the ids of each word, which
    ``memory`` gives as 32-bit integers. Each word of a run is looked up once."""
    coded = words.flatten().dictionary_encode()
    keys = coded.dictionary.to_pylist()
    known = memory.values(set(keys))
    ids = [known[key] for key in keys]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
    each = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))
    found = each.take(coded.indices)
    counts = np.cumsum([0, *pc.list_value_length(words).to_pylist()])
    edges = found.offsets.to_numpy()[counts].astype(np.int32)
    return pa.ListArray.from_arrays(edges, found.values)
