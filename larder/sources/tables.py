"""Reading the donation tables.

Tables are Parquet datasets named after the table inside one folder, e.g.
``<folder>/claims.parquet``. They are read with the declared schema so that
a file with extra or differently typed columns fails fast instead of
changing report types, and so that only the columns a query names are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder import schemas
from larder.sinks.store import TableStore

# Session setting: read the tables that earlier jobs published, where there are any.
READ_PUBLISHED = "larder.read_published"

# Columns that tell which uploaded record a loaded row came from.
UPLOAD_KEYS = ("upload_id", "record_no")

# Name of the hidden row-order column (see :func:`with_row_order`).
ROW_ORDER = "_row_order"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def _declared(stored: DataFrame, schema: StructType) -> list[Column]:
    """The declared columns of a stored table, NULL where it has none."""
    return [
        (F.col(f.name) if f.name in stored.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ]


@dataclass(frozen=True)
class Tables:
    """The tables of one folder, read lazily on first use.

    With a ``store``, a table that has a published version there is read from
    that version instead, so reports and lookups see the result of earlier
    change and load jobs, and further changes build on it. With the session
    setting :data:`READ_PUBLISHED` that holds for every job, with the store of
    its folder.
    """

    spark: SparkSession
    folder: str
    store: TableStore | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.get(name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        store = self._store()
        current = store.current(name) if store else None
        if current is not None:
            return current.select(*_declared(current, schemas.TABLES[name]))
        return read_table(self.spark, self.folder, name)

    def wide(self, name: str) -> DataFrame:
        """A table with every column that it is stored with, beyond the declared ones, except
        those that only tell which upload a row came from."""
        store = self._store()
        stored = store.current(name) if store else None
        if stored is None:
            stored = self.spark.read.parquet(table_path(self.folder, name))
        declared = schemas.TABLES[name]
        extra = [c for c in stored.columns if c not in (*declared.names, *UPLOAD_KEYS)]
        return stored.select(*_declared(stored, declared), *(F.col(f"`{c}`") for c in extra))

    def _store(self) -> TableStore | None:
        if self.store is None and self.spark.conf.get(READ_PUBLISHED, "false") == "true":
            return TableStore.of(self.spark, self.folder)
        return self.store


def row_order_key() -> Column:
    """Position of a row in its table: files in ascending path order, then
    the row's index inside its Parquet file.

    Built from Spark's hidden ``_metadata`` columns, so it survives shuffles
    and lets "first row" questions be answered with ``min`` instead of a
    sort of the whole table.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def with_row_order(df: DataFrame) -> DataFrame:
    """``df`` (a Parquet scan) with :data:`ROW_ORDER` added."""
    return df.withColumn(ROW_ORDER, row_order_key())


def added_order(at: Column, number: Column) -> Column:
    """A row order for rows that were added later: after every file, by the time they were
    added at and then by a number."""
    return F.struct(F.concat(F.lit("~"), F.lpad(F.unix_micros(at), 20, "0")).alias("file"), number.alias("row"))


def in_row_order(df: DataFrame) -> DataFrame:
    """``df`` sorted by its :data:`ROW_ORDER`, which is left away: written like that, its files
    and their rows have that order again. Rows without one come last."""
    order = [F.col(ROW_ORDER).isNull(), F.col(ROW_ORDER)]
    return df.repartitionByRange(*order).sortWithinPartitions(*order).drop(ROW_ORDER)
