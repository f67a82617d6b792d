"""Packing documents into training sequences of equal size and like cost.

A document's cost is linear in its tokens, for the dense layers, and quadratic,
for attention. Documents are assigned from the longest down, each to the
sequence of lowest cost that has room for it, so that no sequence holds several
long documents while another holds only short ones. A document longer than a
sequence fills whole ones first. One that no sequence has room for is cut at the
end of the emptiest, which leaves less than one sequence of padding in a window
of documents.

Each task packs its own documents, window after window; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.batches import runs
from larder.llm.word_encoder import RUN_BYTES, word_encoder

# Cost of a document of n tokens: n + n * n / LINEAR_TOKENS. The two parts are
# equal for a document of this many tokens.
LINEAR_TOKENS = 8192
WINDOW_TOKENS = 1_000_000


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these lengths: ``document, start, length, sequence,
    offset`` of every piece. Each token lies in one piece, and the pieces of a
    sequence lie side by side from 0."""
    pieces, sequence, rest = [], 0, []
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rest.append((length % capacity, doc))
    rest.sort(key=lambda x: (-x[0], x[1]))
    count = -(-sum(length for length, _ in rest) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for length, doc in rest:
        start = lengths[doc] - length
        while length:
            open_cost = np.where(room >= length, cost, np.inf)
            at = int(open_cost.argmin())
            if open_cost[at] == np.inf:
                at = int(room.argmax())
            part = min(length, int(room[at]))
            pieces.append((doc, start, part, sequence + at, capacity - int(room[at])))
            room[at] -= part
            cost[at] += part + part * part / LINEAR_TOKENS
            start, length = start + part, length - part
    return pieces


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """``<id_col>, start, length, doc_tokens, sequence_id, offset, ids``: the
    pieces of all documents, packed into sequences of ``capacity`` tokens.

    ``tokenizer_file`` is the content of a JSON file of a tokenizer that drops
    white space. ``end_id`` follows each document's ids. ``start`` counts the
    document's ids before the piece, ``doc_tokens`` all of them, and ``ids``
    holds the piece's as little-endian unsigned 32-bit integers. A null or empty
    text is one piece with the end id alone. Repeated rows are packed each.
    """
    schema = StructType(
        [docs.select(F.col(id_col)).schema[0]]
        + StructType.fromDDL(
            "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
        ).fields
    )
    end = int(end_id).to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        encoder = word_encoder(tokenizer_file)
        # Sequences of a task are numbered on from a start of its own.
        sequence = TaskContext.get().partitionId() << 33
        keys: list[pa.Array] = []
        ids: list[bytes] = []

        def window() -> pa.RecordBatch:
            nonlocal sequence
            pieces = assign([len(x) // 4 for x in ids], capacity)
            doc, start, length, at, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
            parts = [ids[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            columns = [start, length, tokens[doc], at + sequence, offset]
            sequence += int(at.max()) + 1
            key = pa.concat_arrays(keys).take(pa.array(doc))
            return pa.RecordBatch.from_arrays(
                [key, *map(pa.array, columns), pa.array(parts, pa.binary())], schema.names
            )

        held = 0
        for batch in batches:
            for run in runs(batch, 1, RUN_BYTES) if batch.num_rows else ():
                encoded = encoder.encode(pc.fill_null(run.column(1), ""))
                data, edges = encoded.values.to_numpy().tobytes(), (4 * encoded.offsets.to_numpy().astype(np.int64)).tolist()
                new = [data[a:b] + end for a, b in zip(edges, edges[1:], strict=False)]
                keys.append(run.column(0))
                ids += new
                held += sum(map(len, new)) // 4
                if held >= window_tokens:
                    yield window()
                    keys, ids, held = [], [], 0
        if ids:
            yield window()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(packed, schema)
