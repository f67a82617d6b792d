"""Data-quality reports over the donation tables: broken links, repeated
ids and rows, status and city spellings, missing values, bad quantities,
conflicting claims and listings counted more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.functions.columns import COMPLETED, trim_unicode
from larder.functions.text import fold_text

EXACT_STATUSES = ("Completed", "Pending", "Cancelled")


def _link_counts(name: str, referring: DataFrame, key: str, target: DataFrame, target_key: str) -> DataFrame:
    per_key = referring.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    targets = (
        target.filter(F.col(target_key).isNotNull())
        .select(F.col(target_key).alias("_k"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = per_key.join(targets, "_k", "left")
    return joined.agg(
        F.lit(name).alias("link"),
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(), F.col("_n")).otherwise(0)).alias(
            "orphans"
        ),
        F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).alias("matched"),
    ).select(
        "link",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "null_keys", "orphans", "matched")],
    )


def orphan_key_report(
    providers: DataFrame,
    receivers: DataFrame,
    listings: DataFrame,
    claims: DataFrame,
    edits: DataFrame,
) -> DataFrame:
    """Per link between tables: referring rows, rows with a NULL key, rows
    whose key matches nothing (orphans) and matched rows."""
    targeted_edits = edits.filter(F.col("action").isin("update_contact", "delete"))
    parts = [
        _link_counts("listing_provider", listings, "Provider_ID", providers, "Provider_ID"),
        _link_counts("claim_listing", claims, "Food_ID", listings, "Food_ID"),
        _link_counts("claim_receiver", claims, "Receiver_ID", receivers, "Receiver_ID"),
        _link_counts("edit_provider", targeted_edits, "Provider_ID", providers, "Provider_ID"),
    ]
    return reduce(DataFrame.unionByName, parts)


ID_COLUMNS = {
    "providers": "Provider_ID",
    "receivers": "Receiver_ID",
    "food_listings": "Food_ID",
    "claims": "Claim_ID",
}


def rows_of_repeated_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``id_col`` occurs on two or more rows.

    Found from the id column alone first, so the wide comparisons that
    follow only see the (usually few) rows that can matter.
    """
    repeated = (
        df.filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= 2)
        .select(id_col)
    )
    return df.join(repeated, id_col, "left_semi")


def _repeated_ids(table_name: str, df: DataFrame, id_col: str) -> DataFrame:
    # Collapse exact copies (NULL equals NULL in grouping), then count rows
    # and distinct rows per id.
    copies = rows_of_repeated_ids(df, id_col).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy(F.col(id_col).alias("id"))
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), "id", "rows", "distinct_rows")
    )


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per domain table and non-NULL id on two or more rows: how many rows
    carry it and how many of those differ (all columns, NULL equal NULL)."""
    parts = [_repeated_ids(name, tables[name], col) for name, col in ID_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


# Text columns that can hold whole files: rows are compared on a SHA-256
# digest and the length of these instead of shuffling the text itself.
LARGE_TEXT_COLUMNS = ("body",)


def _comparable(df: DataFrame) -> list[F.Column]:
    out = []
    for c in df.columns:
        if c in LARGE_TEXT_COLUMNS:
            out += [F.sha2(F.col(c), 256).alias(f"{c}_sha256"), F.length(c).alias(f"{c}_length")]
        else:
            out.append(F.col(c))
    return out


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows over all columns and their difference."""
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*_comparable(df)).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            copies.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
        )
    return reduce(DataFrame.unionByName, parts)


def claim_status_variants(claims: DataFrame) -> DataFrame:
    """Every exact Status spelling with its row count, its canonical form
    (trimmed, lower case) and whether the reports count it as a status."""
    return (
        claims.groupBy("Status")
        .agg(F.count(F.lit(1)).alias("claims"))
        .select(
            "Status",
            "claims",
            F.lower(trim_unicode("Status")).alias("canonical"),
            F.coalesce(F.col("Status").isin(*EXACT_STATUSES), F.lit(False)).alias("exact"),
        )
    )


def city_spellings(providers: DataFrame, receivers: DataFrame, listings: DataFrame) -> DataFrame:
    """``variant, rows, canonical``: each spelling in providers.City, receivers.City and
    listings.Location, how often it occurs there, and its folded text (NFC, trimmed,
    lower case)."""
    return (
        providers.select(F.col("City").alias("variant"))
        .unionByName(receivers.select(F.col("City").alias("variant")))
        .unionByName(listings.select(F.col("Location").alias("variant")))
        .filter(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", fold_text("variant"))
    )


def city_name_variants(
    providers: DataFrame, receivers: DataFrame, listings: DataFrame
) -> DataFrame:
    """City spellings that fold to the same canonical text as another spelling, with
    their occurrence counts (see :func:`city_spellings`)."""
    values = city_spellings(providers, receivers, listings)
    spread = (
        values.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .filter(F.col("_variants") >= 2)
        .select("canonical")
    )
    return values.join(spread, "canonical").select("canonical", "variant", "rows")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, NULLs, empty or blank texts (0 for
    non-text columns) and distinct non-NULL values. Each column is counted by
    itself, so that a task holds single values and not whole rows."""
    parts = []
    for name, df in tables.items():
        for field in df.schema.fields:
            values = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            blank = trim_unicode("value") == "" if isinstance(field.dataType, T.StringType) else F.lit(False)
            parts.append(
                values.agg(
                    F.lit(name).alias("table_name"),
                    F.lit(field.name).alias("column_name"),
                    F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                    F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("empties"),
                    F.count("value").alias("distinct_values"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def listing_quantity_checks(listings: DataFrame) -> DataFrame:
    """Listing rows whose Quantity is missing, zero or negative."""
    q = F.col("Quantity")
    problem = F.when(q.isNull(), "missing").when(q == 0, "zero").when(q < 0, "negative")
    return listings.select(
        "Food_ID", "Food_Name", "Provider_ID", "Quantity", problem.alias("problem")
    ).filter(F.col("problem").isNotNull())


def claim_id_conflicts(claims: DataFrame) -> DataFrame:
    """Non-NULL Claim_IDs whose rows are not all identical, with their row
    counts, distinct statuses and time span."""
    copies = (
        rows_of_repeated_ids(claims, "Claim_ID")
        .groupBy(*claims.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        copies.groupBy("Claim_ID")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.array_sort(F.collect_set("Status")).alias("statuses"),
            F.min("Claimed_At").alias("first_at"),
            F.max("Claimed_At").alias("last_at"),
        )
        .filter(F.col("distinct_rows") > 1)
    )


def multi_claimed_listings(listings: DataFrame, claims: DataFrame) -> DataFrame:
    """Listing ids with two or more completed claims, and the quantity the
    claimed-quantity reports count for them (every pair of a listing row and
    a completed claim carries the row's whole quantity)."""
    completed = (
        claims.filter((F.col("Status") == COMPLETED) & F.col("Food_ID").isNotNull())
        .groupBy("Food_ID")
        .agg(F.count(F.lit(1)).alias("completed_claims"))
        .filter(F.col("completed_claims") >= 2)
    )
    per_listing = (
        listings.filter(F.col("Food_ID").isNotNull())
        .groupBy("Food_ID")
        .agg(
            F.count(F.lit(1)).alias("listing_rows"),
            F.max("Quantity").alias("quantity"),
            F.sum("Quantity").alias("_sum"),
        )
    )
    return completed.join(per_listing, "Food_ID").select(
        "Food_ID",
        "completed_claims",
        "listing_rows",
        "quantity",
        (F.col("_sum") * F.col("completed_claims")).alias("counted_quantity"),
    )


ORPHAN_KEY_REPORT_SQL = """
WITH links AS (
  SELECT 'listing_provider' AS link, f.Provider_ID AS k,
         EXISTS (SELECT 1 FROM providers p WHERE p.Provider_ID = f.Provider_ID) AS hit
  FROM food_listings f
  UNION ALL
  SELECT 'claim_listing', c.Food_ID, EXISTS (SELECT 1 FROM food_listings f WHERE f.Food_ID = c.Food_ID)
  FROM claims c
  UNION ALL
  SELECT 'claim_receiver', c.Receiver_ID,
         EXISTS (SELECT 1 FROM receivers r WHERE r.Receiver_ID = c.Receiver_ID)
  FROM claims c
  UNION ALL
  SELECT 'edit_provider', e.Provider_ID,
         EXISTS (SELECT 1 FROM providers p WHERE p.Provider_ID = e.Provider_ID)
  FROM provider_edits e WHERE e.action IN ('update_contact', 'delete')
)
SELECT link, COUNT(*) AS rows, COUNT(*) FILTER (WHERE k IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE k IS NOT NULL AND NOT hit) AS orphans,
       COUNT(*) FILTER (WHERE hit) AS matched
FROM links GROUP BY link
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'providers' AS table_name, Provider_ID AS id, COUNT(*) AS rows,
       COUNT(DISTINCT (Provider_ID, Name, Type, Address, City, Contact)) AS distinct_rows
FROM providers WHERE Provider_ID IS NOT NULL GROUP BY Provider_ID HAVING COUNT(*) >= 2
UNION ALL
SELECT 'receivers', Receiver_ID, COUNT(*), COUNT(DISTINCT (Receiver_ID, Name, City, Contact))
FROM receivers WHERE Receiver_ID IS NOT NULL GROUP BY Receiver_ID HAVING COUNT(*) >= 2
UNION ALL
SELECT 'food_listings', Food_ID, COUNT(*),
       COUNT(DISTINCT (Food_ID, Food_Name, Quantity, Provider_ID, Provider_Type, Location, Food_Type,
                       Meal_Type))
FROM food_listings WHERE Food_ID IS NOT NULL GROUP BY Food_ID HAVING COUNT(*) >= 2
UNION ALL
SELECT 'claims', Claim_ID, COUNT(*), COUNT(DISTINCT (Claim_ID, Food_ID, Receiver_ID, Status, Claimed_At))
FROM claims WHERE Claim_ID IS NOT NULL GROUP BY Claim_ID HAVING COUNT(*) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = """
WITH t AS (
SELECT 'providers' AS table_name, (SELECT COUNT(*) FROM providers) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM providers)) AS distinct_rows
UNION ALL SELECT 'receivers', (SELECT COUNT(*) FROM receivers),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM receivers))
UNION ALL SELECT 'food_listings', (SELECT COUNT(*) FROM food_listings),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM food_listings))
UNION ALL SELECT 'claims', (SELECT COUNT(*) FROM claims),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM claims))
UNION ALL SELECT 'provider_edits', (SELECT COUNT(*) FROM provider_edits),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM provider_edits))
UNION ALL SELECT 'csv_uploads', (SELECT COUNT(*) FROM csv_uploads),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM csv_uploads))
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicate_rows FROM t
"""

CLAIM_STATUS_VARIANTS_SQL = """
SELECT Status, COUNT(*) AS claims,
       lower(regexp_replace(Status, '^\\s+|\\s+$', '', 'g')) AS canonical,
       COALESCE(Status IN ('Completed', 'Pending', 'Cancelled'), false) AS exact
FROM claims GROUP BY Status
"""

LISTING_QUANTITY_CHECKS_SQL = """
SELECT Food_ID, Food_Name, Provider_ID, Quantity,
       CASE WHEN Quantity IS NULL THEN 'missing' WHEN Quantity = 0 THEN 'zero' ELSE 'negative' END
         AS problem
FROM food_listings WHERE Quantity IS NULL OR Quantity <= 0
"""

CLAIM_ID_CONFLICTS_SQL = """
SELECT Claim_ID, COUNT(*) AS rows,
       COUNT(DISTINCT (Claim_ID, Food_ID, Receiver_ID, Status, Claimed_At)) AS distinct_rows,
       list_sort(list_distinct(list(Status) FILTER (WHERE Status IS NOT NULL))) AS statuses,
       MIN(Claimed_At) AS first_at, MAX(Claimed_At) AS last_at
FROM claims WHERE Claim_ID IS NOT NULL GROUP BY Claim_ID
HAVING COUNT(DISTINCT (Claim_ID, Food_ID, Receiver_ID, Status, Claimed_At)) > 1
"""

MULTI_CLAIMED_LISTINGS_SQL = """
WITH cc AS (
  SELECT Food_ID, COUNT(*) AS completed_claims FROM claims
  WHERE Status = 'Completed' AND Food_ID IS NOT NULL GROUP BY Food_ID HAVING COUNT(*) >= 2
), lr AS (
  SELECT Food_ID, COUNT(*) AS listing_rows, MAX(Quantity) AS quantity, SUM(Quantity) AS total
  FROM food_listings WHERE Food_ID IS NOT NULL GROUP BY Food_ID
)
SELECT cc.Food_ID, completed_claims, listing_rows, quantity,
       CAST(total * completed_claims AS BIGINT) AS counted_quantity
FROM cc JOIN lr ON cc.Food_ID = lr.Food_ID
"""


def provider_type_mismatches(listings: DataFrame, providers: DataFrame) -> DataFrame:
    """Listing rows whose stored Provider_Type differs (exact text, NULL
    equal to NULL) from the Type of a providers row with the same id: the
    quantity-by-type report groups on the listing's copy, so these rows
    land under another type than the provider's own. One row per listing
    row and disagreeing provider row."""
    return (
        listings.filter(F.col("Provider_ID").isNotNull())
        .join(
            providers.filter(F.col("Provider_ID").isNotNull()).select(
                "Provider_ID", F.col("Type").alias("registered_type")
            ),
            "Provider_ID",
        )
        .filter(~F.col("Provider_Type").eqNullSafe(F.col("registered_type")))
        .select("Food_ID", "Provider_ID", "Provider_Type", "registered_type")
    )


PROVIDER_TYPE_MISMATCHES_SQL = """
SELECT f.Food_ID, f.Provider_ID, f.Provider_Type, p.Type AS registered_type
FROM food_listings f JOIN providers p ON f.Provider_ID = p.Provider_ID
WHERE f.Provider_Type IS DISTINCT FROM p.Type
"""


def shared_names(providers: DataFrame, receivers: DataFrame) -> DataFrame:
    """Names (exact text) carried by two or more distinct non-NULL ids on
    one side: ``side, Name, ids, rows``. The name-grouped reports add these
    ids together into one row."""
    parts = []
    for side, df, key in (("provider", providers, "Provider_ID"), ("receiver", receivers, "Receiver_ID")):
        parts.append(
            df.filter(F.col("Name").isNotNull())
            .groupBy("Name", key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("Name")
            .agg(F.count(key).alias("ids"), F.sum("_n").alias("rows"))
            .filter(F.col("ids") >= 2)
            .select(F.lit(side).alias("side"), "Name", "ids", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


SHARED_NAMES_SQL = """
SELECT 'provider' AS side, Name, COUNT(DISTINCT Provider_ID) AS ids, COUNT(*) AS rows
FROM providers WHERE Name IS NOT NULL GROUP BY Name HAVING COUNT(DISTINCT Provider_ID) >= 2
UNION ALL
SELECT 'receiver', Name, COUNT(DISTINCT Receiver_ID), COUNT(*)
FROM receivers WHERE Name IS NOT NULL GROUP BY Name HAVING COUNT(DISTINCT Receiver_ID) >= 2
"""


CITY_NAME_VARIANTS_SQL = r"""
WITH v AS (
  SELECT City AS variant FROM providers WHERE City IS NOT NULL
  UNION ALL SELECT City FROM receivers WHERE City IS NOT NULL
  UNION ALL SELECT Location FROM food_listings WHERE Location IS NOT NULL
), c AS (
  SELECT variant, COUNT(*) AS rows,
         lower(regexp_replace(nfc_normalize(variant), '^\s+|\s+$', '', 'g')) AS canonical
  FROM v GROUP BY variant
)
SELECT canonical, variant, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING COUNT(*) >= 2)
"""


def _null_profile_sql() -> str:
    parts = []
    for table in schemas.DOMAIN_TABLES:
        for field in schemas.TABLES[table].fields:
            c = f'"{field.name}"'
            if isinstance(field.dataType, T.StringType):
                empties = f"COUNT(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))"
            else:
                empties = "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST({empties} AS BIGINT) AS empties, "
                f"COUNT(DISTINCT {c}) AS distinct_values FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# One SELECT per column of the four domain tables, from their declared schemas.
NULL_PROFILE_SQL = _null_profile_sql()


def column_fill(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, records, filled, distinct_values`` for every column of
    every table: its rows, those with a value, and the different values. Values are
    counted before they are compared, so a very common one is one row by then."""
    parts = []
    for table, df in tables.items():
        cells = F.array(
            *(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns)
        )
        values = df.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
        counted = values.groupBy("cell.column_name").agg(
            F.sum("n").alias("records"),
            F.sum(F.when(F.col("cell.value").isNotNull(), F.col("n"))).alias("filled"),
            F.count("cell.value").alias("distinct_values"),
        )
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        parts.append(names.join(counted, "column_name", "left").withColumn("table_name", F.lit(table)))
    numbers = ("records", "filled", "distinct_values")
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers)
    )
