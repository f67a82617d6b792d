"""Nearest neighbours of many query vectors, by randomly rotated one-bit codes.

Every vector is centred, turned by one random rotation and reduced to the signs
of its components. From these bits, its length and one correction scalar, the
inner product with a query can be estimated, and how far off the estimate may
be is known too. A block of vectors is searched by these estimates first; only
vectors whose lower bound of distance is within the upper bound of the tenth
best are measured exactly.

Blocks of queries meet blocks of vectors, so neither side is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

BLOCK = 8192
QUERY_BLOCK = 512
SAMPLE = 5000
# Standard errors that an estimate may be off. The chance that a true neighbour
# is missed beyond it is about one in a thousand.
CONFIDENCE = 3.0


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, center: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance from the center, and the correction scalar (the
    inner product of a turned unit vector with its own code) of each vector."""
    turned = (vectors - center) @ turn
    length = np.linalg.norm(turned, axis=1)
    correction = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-30) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.maximum(correction, 1e-9)


def bounds(
    codes: np.ndarray, length: np.ndarray, correction: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distances between queries, centred
    and turned, and encoded vectors: one row for each query."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    query_length = np.linalg.norm(queries, axis=1)[:, None]
    product = (queries.astype(np.float32) @ signs.T) / np.float32(np.sqrt(size)) / correction * length
    spread = np.sqrt(np.maximum(1 - correction**2, 0)) / correction / np.sqrt(max(size - 1, 1))
    error = CONFIDENCE * spread * length * query_length
    middle = length**2 + query_length**2 - 2 * product
    return middle - 2 * error, middle + 2 * error


def _search(center: np.ndarray, turn: np.ndarray, count: int, numbers: type):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(center)
        for pairs in batches:
            for row in pairs.itertuples():
                ids, vectors = np.frombuffer(row.ids, np.int64), np.frombuffer(row.vectors, numbers).reshape(-1, size)
                codes = np.frombuffer(row.codes, np.uint8).reshape(len(ids), -1)
                length, correction = np.frombuffer(row.scalars, np.float64).reshape(2, -1)
                query_ids = np.frombuffer(row.query_ids, np.int64)
                queries = np.frombuffer(row.queries, numbers).reshape(-1, size).astype(np.float64)
                low, high = bounds(codes, length, correction, (queries - center) @ turn)
                own = query_ids[:, None] == ids
                high[own] = np.inf
                low[own] = np.inf
                kth = min(count, len(ids)) - 1
                reach = np.partition(high, kth, axis=1)[:, kth]
                found = []
                for k, query in enumerate(queries):
                    near = np.flatnonzero((low[k] <= reach[k]) & ~own[k])
                    exact = np.sqrt(((vectors[near].astype(np.float64) - query) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], exact))[:count]
                    found.append((np.full(len(best), query_ids[k]), ids[near][best], exact[best]))
                query_id, vec_id, score = (np.concatenate(part) for part in zip(*found, strict=True))
                yield pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    return search


def _matrix(batch: pa.RecordBatch, size: int, numbers: type) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return ids, batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(numbers).reshape(-1, size)


def nearest(
    vectors: DataFrame, queries: DataFrame, count: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest ``vectors`` of each
    of the ``queries`` by Euclidean distance, nearest first, ties to the smaller id.

    Both tables have an integer id and an array of numbers. A query's own id is
    no neighbour of it. Rows without an id and vectors that are null, zero, of
    another length than most of the table, or hold null or non-finite components take no part.
    Repeated rows count once. Only the center of the codes is fitted on a sample,
    of up to :data:`SAMPLE` vectors; every vector is encoded and searched.
    """

    wide = vectors.schema[vector_col].dataType.elementType != FloatType()
    numbers = np.float64 if wide else np.float32

    def usable(table: DataFrame) -> DataFrame:
        value = F.col("vector")
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>" if wide else "array<float>").alias("vector"),
        ).filter(F.col("id").isNotNull() & (F.size(value) > 0) & finite & F.exists(value, lambda x: x != 0))

    lengths = usable(vectors).groupBy(F.size("vector").alias("size")).count()
    size = (lengths.agg(F.max_by("size", F.struct("count", "size"))).first()[0]) or 1
    fitting = F.size("vector") == size
    sample = [row.vector for row in usable(vectors).filter(fitting).select("vector").limit(SAMPLE).collect()]
    center = np.mean(sample or [[0.0]], axis=0)
    turn = rotation(size)
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                ids, block = _matrix(batch.slice(start, BLOCK), size, numbers)
                codes, length, correction = encode(block, center, turn)
                parts = [ids, block, codes, np.stack([length, correction])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place % groups], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                    ["place", "ids", "vectors", "codes", "scalars"],
                )
                place += 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_BLOCK):
                parts = _matrix(batch.slice(start, QUERY_BLOCK), size, numbers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p.tobytes()], pa.binary()) for p in parts], ["query_ids", "queries"]
                )

    blocks = usable(vectors).filter(fitting).mapInArrow(
        index, "place int, ids binary, vectors binary, codes binary, scalars binary"
    )
    # Every block of queries goes to every place; the vectors are moved once.
    asked = (
        usable(queries)
        .filter(fitting)
        .mapInArrow(gather, "query_ids binary, queries binary")
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    )
    found = blocks.join(asked, "place").mapInPandas(
        _search(center, turn, count, numbers), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
