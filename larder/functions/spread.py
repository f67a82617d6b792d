"""Dealing rows out to enough tasks.

Adaptive execution merges shuffled partitions by their compressed size. Rows of a few
ids compress so well that one task would get many millions of them, and a step that
keeps all different rows in memory would need gigabytes. These functions ask for as many
tasks as ``spark.sql.shuffle.partitions`` says, and such a number is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``."""
    return df.repartition(_tasks(df), *keys)


def spread_in_order(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ranges of ``keys``. Rows of one first key stay together unless they
    are very many, so that a later count or minimum for each is nearly done in every task."""
    return df.repartitionByRange(_tasks(df), *keys)
