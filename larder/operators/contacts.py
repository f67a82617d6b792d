"""The contact picker: name directories, first-row contacts and call links.

"First" means table row order: files in ascending path order, then row
order within a file (:func:`larder.sources.tables.row_order_key`). Tables
must therefore carry :data:`~larder.sources.tables.ROW_ORDER`, added with
:func:`~larder.sources.tables.with_row_order` at the scan. Rows without an
order (for instance rows appended by a change job) sort after all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.positions import number_rows
from larder.sources.tables import ROW_ORDER


def _order_key() -> F.Column:
    # NULL orders (rows without a position) sort last.
    return F.struct(F.col(ROW_ORDER).isNull().alias("unordered"), F.col(ROW_ORDER).alias("at"))


def name_directory(df: DataFrame) -> DataFrame:
    """``Name, position``: distinct names (NULL included) numbered by the
    position of each name's first row."""
    firsts = df.groupBy("Name").agg(F.min(_order_key()).alias("_first"))
    return number_rows(firsts, ["_first"]).select("Name", "position")


def first_contacts(df: DataFrame) -> DataFrame:
    """``Name, Contact``: for each non-NULL name, the Contact of its first
    row, even when that Contact is NULL or empty and a later row has one."""
    return (
        df.filter(F.col("Name").isNotNull())
        .groupBy("Name")
        .agg(F.min(F.struct(_order_key().alias("k"), F.col("Contact").alias("c"))).alias("_first"))
        .select("Name", F.col("_first.c").alias("Contact"))
    )


def first_contact(df: DataFrame, name: str) -> DataFrame:
    """The click-to-call lookup for one chosen name (no row if the name is absent)."""
    return first_contacts(df.filter(F.col("Name") == F.lit(name)))


def call_links(contacts: DataFrame) -> DataFrame:
    """Adds ``tel_uri``: ``tel:`` and the contact exactly as stored; NULL
    stays NULL."""
    return contacts.withColumn("tel_uri", F.concat(F.lit("tel:"), F.col("Contact")))


def contact_call_links(providers: DataFrame, receivers: DataFrame) -> DataFrame:
    """``side, Name, Contact, tel_uri`` for every provider and receiver name."""
    sides = [
        first_contacts(providers).select(F.lit("provider").alias("side"), "Name", "Contact"),
        first_contacts(receivers).select(F.lit("receiver").alias("side"), "Name", "Contact"),
    ]
    return call_links(sides[0].unionByName(sides[1]))


def contact_book(edited: DataFrame, before: DataFrame) -> DataFrame:
    """``Name, position, Contact, previous_contact``: every non-NULL name of the edited
    table in order of its first row, with that row's contact and the one that the name had
    before (NULL if it is new)."""
    named = edited.filter(F.col("Name").isNotNull()).groupBy("Name")
    firsts = named.agg(F.min(F.struct(_order_key().alias("k"), F.col("Contact").alias("c"))).alias("_first"))
    placed = number_rows(firsts, ["_first"]).select("Name", "position", F.col("_first.c").alias("Contact"))
    return placed.join(first_contacts(before).withColumnRenamed("Contact", "previous_contact"), "Name", "left")
