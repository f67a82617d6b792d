"""Column expressions shared by the reports and jobs.

Everything here returns a :class:`pyspark.sql.Column`, so it stays inside the
JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "no value" in an uploaded CSV file: the
# missing-value tokens of common CSV readers, plus the empty field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The claim status the reports count as a handed-over donation, and the
# three statuses the per-status breakdowns name. Compared exactly.
COMPLETED = "Completed"
PENDING = "Pending"
CANCELLED = "Cancelled"

# An integer field as it may be written in a CSV file: optional sign, digits,
# optionally a decimal point followed only by zeros ("12.0" is 12). Nothing may
# follow, not even the line break that "$" allows.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ranked(measure: str, label: str) -> list[Column]:
    """Sort keys of a two-column report: measure descending with NULL last,
    then label ascending in code-point order with NULL first."""
    return [F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_first()]


def round_share(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` rounded to two decimals, exact halves away
    from zero, computed in exact integer arithmetic.

    Binary floating point misrounds shares such as 23/40 = 0.575, so the
    rounding is done on ``200 * |a| + n`` divided by ``2 * n`` in decimal and
    only the final hundredths are turned into a double. NULL when either side
    is NULL or the denominator is 0.
    """
    a = col(numerator).cast("decimal(38,0)")
    n = col(denominator).cast("decimal(38,0)")
    x = F.abs(a) * 200 + n
    d = n * 2
    # (x - x mod d) is a multiple of d, so this decimal division is exact.
    hundredths = ((x - F.pmod(x, d)) / d).cast("bigint")
    value = (F.signum(a) * hundredths).cast("double") / F.lit(100.0)
    return F.when(n > 0, value)


def ascii_lower(c: str | Column) -> Column:
    """Map ASCII ``A-Z`` to ``a-z`` and nothing else (accented capitals stay)."""
    return F.translate(col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def optional_equals(name: str, value: str | None) -> Column:
    """True when ``value`` is None (filter absent), else exact equality;
    NULL never equals."""
    if value is None:
        return F.lit(True)
    return F.col(name) == F.lit(value)


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def exact_status(c: str | Column, status: str) -> Column:
    return F.coalesce(col(c) == F.lit(status), F.lit(False))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def null_tokens_to_null(c: str | Column) -> Column:
    """NULL for a missing-value token, else the text unchanged."""
    c = col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_integer_text(c: str | Column) -> Column:
    return col(c).rlike(INTEGER_TEXT)


def integer_from_text(c: str | Column) -> Column:
    """Parse integer text such as ``-12`` or ``12.0`` to bigint.

    The decimal point and trailing zeros are removed before the cast, so
    ``12.0`` gives 12 where a direct cast to bigint would fail. Values that
    are not integer text, or do not fit a bigint, give NULL; callers reject
    those records beforehand.
    """
    c = col(c)
    return F.when(is_integer_text(c), F.regexp_replace(c, r"\.0*$", "").try_cast("bigint"))


def trim_unicode(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")
