"""One spelling for each city, and what cleaning does to the charted numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.quality import city_spellings


def usual_spellings(providers: DataFrame, receivers: DataFrame, listings: DataFrame) -> DataFrame:
    """``variant, usual``: city spellings that have a commoner one, and that one. Of
    equally common spellings the smallest text is the usual one."""
    spellings = city_spellings(providers, receivers, listings)
    usual = spellings.groupBy("canonical").agg(F.min(F.struct(-F.col("rows"), "variant"))["variant"].alias("usual"))
    return spellings.join(usual, "canonical").filter(F.col("variant") != F.col("usual")).select("variant", "usual")


def respell(table: DataFrame, column: str, usual: DataFrame) -> DataFrame:
    """``table`` with the usual spelling in ``column`` (see :func:`usual_spellings`)."""
    spelled = F.coalesce("usual", column).alias(column)
    return table.join(usual, table[column] == usual["variant"], "left").select(
        *(spelled if name == column else F.col(name) for name in table.columns)
    )


def compare_series(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """``report, label, raw, clean``: chart series of two runs side by side. Values of a
    repeated label are summed; a run that lacks the label has NULL."""
    nothing = F.lit(None).cast("double")
    both = raw.select("report", F.col("x").alias("label"), F.col("y").alias("raw"), nothing.alias("clean")).unionByName(
        clean.select("report", F.col("x").alias("label"), nothing.alias("raw"), F.col("y").alias("clean"))
    )
    return both.groupBy("report", "label").agg(F.sum("raw").alias("raw"), F.sum("clean").alias("clean"))
