"""Numbering rows in a global order without a single-task window.

``row_number()`` over a window with no partition key moves every row into
one task. :func:`number_rows` instead range-partitions the rows on the order
key, numbers them inside each partition and adds the row count of all
earlier partitions, which needs only a table of one row per partition.
:func:`carry_forward` fills gaps along such an order in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def number_rows(df: DataFrame, order_by: list[str], name: str = "position", kind: str = "int") -> DataFrame:
    """``df`` with ``name`` = 1..n, of type ``kind``, following ``order_by`` ascending (NULL first).

    The order key should be unique; rows with equal keys get distinct
    numbers in an unspecified order. The range-partitioned, sorted rows are
    checkpointed so that the numbering and the per-partition counts see the
    same layout even if a task is recomputed after an executor is lost.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("_rid", _PART_BITS)
    ordered = ordered.withColumn("_part", part).withColumn(
        "_idx", F.col("_rid") - F.shiftleft(part, _PART_BITS)
    )
    # One row per partition: a size bound set by the partition count.
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast(kind))
        .drop("_rid", "_part", "_idx", "_offset")
    )


def number_rows_within(
    df: DataFrame, group: str, order_by: str, name: str = "position"
) -> DataFrame:
    """``name`` = 1..n inside each ``group`` value, ordered by ``order_by``.

    Numbers all rows globally by ``(group, order_by)`` and subtracts the
    number before each group's first row, so a group holding most of the
    rows is still spread over many tasks.
    """
    numbered = number_rows(df, [group, order_by], "_global", "bigint")
    starts = numbered.groupBy(group).agg(F.min("_global").alias("_start"))
    return (
        numbered.join(starts, group)
        .withColumn(name, (F.col("_global") - F.col("_start") + 1).cast("int"))
        .drop("_global", "_start")
    )


def carry_forward(df: DataFrame, group: str, order_by: list[Column], value: str) -> DataFrame:
    """``df`` with every missing ``value`` replaced by the last one before it in its
    ``group``, following ``order_by`` ascending (NULL first).

    Rows are dealt out by group and order together, so a group that holds most of the
    rows is the work of many tasks. What a task has last is passed on to the tasks after it
    through a table of one row per task.
    """
    keys = {f"_order_{k}": column for k, column in enumerate(order_by)}
    ordered = df.withColumns(keys).repartitionByRange(group, *keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    place = F.struct(group, *keys)
    last = ordered.filter(F.col(value).isNotNull()).groupBy("_part").agg(
        F.max_by(F.struct(F.col(group).alias("group"), F.col(value).alias("value")), place).alias("_last")
    )
    parts = ordered.select("_part").distinct().join(last, "_part", "left")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = parts.select("_part", F.last("_last", ignorenulls=True).over(before).alias("_before"))
    so_far = Window.partitionBy("_part", group).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ordered.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    earlier = F.when(F.col("_before.group") == F.col(group), F.col("_before.value"))
    return (
        filled.join(F.broadcast(passed_on), "_part")
        .withColumn(value, F.coalesce(value, earlier))
        .drop("_part", "_before", *keys)
    )
