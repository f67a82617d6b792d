"""Provider changes: adds, contact updates and deletions.

Changes arrive one per form submission. Every operator here takes the
providers table and the whole change log ``provider_edits`` (``edit_id,
action, Provider_ID, Name, Type, Address, City, Contact, submitted_at``) and
returns the new providers table, so a whole day of submissions is one Spark
job.

Semantics: an added row gets no id (NULL), blank form fields stay empty
text, unknown ids change nothing, a deletion removes every row with the
id, and rows with a NULL id are never touched. If the providers carry a row order
(:data:`~larder.sources.tables.ROW_ORDER`), the result does too, with added rows
last in order of their submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import utc_day
from larder.functions.positions import carry_forward
from larder.sources.tables import ROW_ORDER, added_order

ADD, UPDATE_CONTACT, DELETE = "add", "update_contact", "delete"
PROVIDER_FIELDS = ["Name", "Type", "Address", "City", "Contact"]


def _with_added(providers: DataFrame, edits: DataFrame) -> DataFrame:
    added = edits.filter(F.col("action") == ADD).select(
        F.lit(None).cast("bigint").alias("Provider_ID"),
        *PROVIDER_FIELDS,
        added_order(F.col("submitted_at"), F.col("edit_id")).alias(ROW_ORDER),
    )
    if ROW_ORDER not in providers.columns:
        added = added.drop(ROW_ORDER)
    return providers.unionByName(added, allowMissingColumns=True)


def deleted_ids(edits: DataFrame) -> DataFrame:
    """Distinct non-NULL Provider_IDs named by ``delete`` edits."""
    return (
        edits.filter((F.col("action") == DELETE) & F.col("Provider_ID").isNotNull())
        .select("Provider_ID")
        .distinct()
    )


def latest_contacts(edits: DataFrame) -> DataFrame:
    """``Provider_ID, new_contact``: each id's winning ``update_contact``,
    the latest by submitted_at with ties going to the larger edit_id."""
    return (
        edits.filter((F.col("action") == UPDATE_CONTACT) & F.col("Provider_ID").isNotNull())
        .groupBy("Provider_ID")
        .agg(F.max(F.struct("submitted_at", "edit_id", "Contact")).alias("_w"))
        .select("Provider_ID", F.col("_w.Contact").alias("new_contact"))
    )


def insert_providers(providers: DataFrame, edits: DataFrame) -> DataFrame:
    """Every providers row plus one row per ``add`` edit; extra columns of
    providers are kept (NULL on added rows)."""
    return _with_added(providers, edits)


def delete_providers(providers: DataFrame, edits: DataFrame) -> DataFrame:
    """Providers rows whose id no ``delete`` edit names. A NULL id never
    matches, so those rows always stay (unlike ``filter(id != x)``)."""
    return providers.join(deleted_ids(edits), "Provider_ID", "left_anti").select(
        *providers.columns
    )


def update_provider_contacts(providers: DataFrame, edits: DataFrame) -> DataFrame:
    """Every providers row; rows whose id has a winning contact update take
    that Contact exactly. The update table holds one row per id, so the
    join never multiplies provider rows."""
    updates = latest_contacts(edits).withColumn("_hit", F.lit(True))
    return (
        providers.join(updates, "Provider_ID", "left")
        .withColumn(
            "Contact", F.when(F.col("_hit"), F.col("new_contact")).otherwise(F.col("Contact"))
        )
        .select(*providers.columns)
    )


def compact_changes(edits: DataFrame) -> DataFrame:
    """``Provider_ID, latest, deleted``: what a change log does to each id that it names,
    its winning contact update (NULL if none) and whether it is deleted. The changes of
    several logs add up with :func:`merge_changes`, in any order and also twice."""
    named = edits.filter(F.col("action").isin(UPDATE_CONTACT, DELETE) & F.col("Provider_ID").isNotNull())
    update = F.when(F.col("action") == UPDATE_CONTACT, F.struct("submitted_at", "edit_id", "Contact"))
    return named.groupBy("Provider_ID").agg(
        F.max(update).alias("latest"), F.bool_or(F.col("action") == DELETE).alias("deleted")
    )


def merge_changes(one: DataFrame, other: DataFrame) -> DataFrame:
    """The :func:`compact_changes` of two logs together."""
    return one.unionByName(other).groupBy("Provider_ID").agg(
        F.max("latest").alias("latest"), F.bool_or("deleted").alias("deleted")
    )


def apply_changes(providers: DataFrame, changes: DataFrame, added: DataFrame) -> DataFrame:
    """The providers table after compacted ``changes``, with a row for each ``add`` edit of
    ``added``. The changes hold one row per id, so the join never multiplies provider rows."""
    changed = (
        providers.join(changes, "Provider_ID", "left")
        .filter(~F.coalesce("deleted", F.lit(False)))
        .withColumn("Contact", F.when(F.col("latest").isNotNull(), F.col("latest.Contact")).otherwise(F.col("Contact")))
        .select(*providers.columns)
    )
    return _with_added(changed, added)


def apply_provider_edits(providers: DataFrame, edits: DataFrame) -> DataFrame:
    """The providers table after applying the whole log in submission order.

    Applying edits one by one gives the same table as this set form: a
    deleted id never comes back (added rows carry no id), so the rows that
    survive are those whose id no deletion names; their contact is the
    latest update's, whenever it was made; and every add appends one row.
    """
    return apply_changes(providers, compact_changes(edits), edits)


def daily_changes(providers: DataFrame, edits: DataFrame) -> DataFrame:
    """``day, provider_rows, added_rows, removed_rows, changed_rows`` for every UTC day with an
    edit: the providers table after that day, and what the day did to it.

    Nothing is applied day by day: an id's rows go on the day of its first deletion, and an
    id's contact changes on a day whose last update differs from the contact before, which
    for the first update is each row's stored one.
    """
    dated = edits.withColumn("day", utc_day("submitted_at"))
    named = dated.filter(F.col("Provider_ID").isNotNull())
    gone = named.filter(F.col("action") == DELETE).groupBy("Provider_ID").agg(F.min("day").alias("gone"))
    updates = (
        named.filter(F.col("action") == UPDATE_CONTACT)
        .groupBy("Provider_ID", "day")
        .agg(F.max(F.struct("submitted_at", "edit_id", "Contact")).alias("w"))
        .withColumn("before", F.lag(F.struct("w.Contact")).over(Window.partitionBy("Provider_ID").orderBy("day")))
    )
    rows = providers.groupBy("Provider_ID", "Contact").agg(F.count(F.lit(1)).alias("n"))
    removed = rows.join(gone, "Provider_ID").select(F.col("gone").alias("day"), F.col("n").alias("removed_rows"))
    before = F.when(F.col("before").isNull(), F.col("Contact")).otherwise(F.col("before.Contact"))
    changed = (
        rows.join(updates, "Provider_ID")
        .join(gone, "Provider_ID", "left")
        .filter((F.col("gone").isNull() | (F.col("day") < F.col("gone"))) & ~before.eqNullSafe(F.col("w.Contact")))
        .select("day", F.col("n").alias("changed_rows"))
    )
    added = dated.select("day", (F.col("action") == ADD).cast("long").alias("added_rows"))
    parts = added.unionByName(removed, allowMissingColumns=True).unionByName(changed, allowMissingColumns=True)
    counts = ("added_rows", "removed_rows", "changed_rows")
    daily = parts.groupBy("day").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts))
    # One row a day: a calendar bounds this window.
    so_far = F.sum(F.col("added_rows") - F.col("removed_rows")).over(Window.orderBy("day"))
    return daily.select("day", (so_far + providers.count()).alias("provider_rows"), *counts)


def provider_edit_audit(providers: DataFrame, edits: DataFrame) -> DataFrame:
    """Per id named by contact updates or deletions: whether it exists, how
    many edits of each kind it got, its final contact and the outcome."""
    named = edits.filter(
        F.col("action").isin(UPDATE_CONTACT, DELETE) & F.col("Provider_ID").isNotNull()
    )
    per_id = named.groupBy("Provider_ID").agg(
        F.count(F.when(F.col("action") == UPDATE_CONTACT, 1)).alias("updates"),
        F.count(F.when(F.col("action") == DELETE, 1)).alias("deletes"),
        F.max(
            F.when(
                F.col("action") == UPDATE_CONTACT,
                F.struct("submitted_at", "edit_id", "Contact"),
            )
        ).alias("_w"),
    )
    known = providers.filter(F.col("Provider_ID").isNotNull()).select("Provider_ID").distinct()
    return (
        per_id.join(known.withColumn("known", F.lit(True)), "Provider_ID", "left")
        .withColumn("known", F.coalesce("known", F.lit(False)))
        .select(
            "Provider_ID",
            "known",
            "updates",
            "deletes",
            F.col("_w.Contact").alias("final_contact"),
            F.when(~F.col("known"), "unknown")
            .when(F.col("deletes") > 0, "deleted")
            .otherwise("updated")
            .alias("outcome"),
        )
    )


def _contact_events(providers: DataFrame, edits: DataFrame) -> DataFrame:
    """``Provider_ID, at, edit_id, contact, source``: every moment from which on a known
    provider id had another contact. The stored one has no time and comes first."""
    if ROW_ORDER in providers.columns:
        order = F.struct(F.col(ROW_ORDER).isNull(), F.col(ROW_ORDER))
    else:
        order = F.lit(0)
    stored = (
        providers.filter(F.col("Provider_ID").isNotNull())
        .groupBy("Provider_ID")
        .agg(F.min(F.struct(order.alias("o"), F.col("Contact").alias("c"))).alias("_f"))
        .select(
            "Provider_ID",
            F.lit(None).cast("timestamp").alias("at"),
            F.lit(-1).cast("bigint").alias("edit_id"),
            F.col("_f.c").alias("contact"),
            F.lit("stored").alias("source"),
        )
    )
    first_delete = (
        edits.filter((F.col("action") == DELETE) & F.col("Provider_ID").isNotNull())
        .groupBy("Provider_ID")
        .agg(F.min(F.struct("submitted_at", "edit_id")).alias("_d"))
    )
    updates = edits.filter(
        (F.col("action") == UPDATE_CONTACT) & F.col("Provider_ID").isNotNull()
    ).select(
        "Provider_ID",
        F.col("submitted_at").alias("at"),
        "edit_id",
        F.col("Contact").alias("contact"),
        F.lit("update").alias("source"),
    )
    deletes = first_delete.select(
        "Provider_ID",
        F.col("_d.submitted_at").alias("at"),
        F.col("_d.edit_id").alias("edit_id"),
        F.lit(None).cast("string").alias("contact"),
        F.lit("deleted").alias("source"),
    )
    # Edits of ids that no providers row carries change nothing.
    known = stored.select("Provider_ID")
    events = (
        stored.unionByName(updates.join(known, "Provider_ID", "left_semi"))
        .unionByName(deletes.join(known, "Provider_ID", "left_semi"))
    )
    # Only edits up to the first deletion matter; later ones name no row.
    return (
        events.join(first_delete, "Provider_ID", "left")
        .filter(
            F.col("_d").isNull()
            | (F.col("source") == "stored")
            | (F.struct(F.col("at").alias("submitted_at"), "edit_id") <= F.col("_d"))
        )
        .drop("_d")
    )


def contact_history(providers: DataFrame, edits: DataFrame) -> DataFrame:
    """``Provider_ID, valid_from, valid_to, contact, source``: which contact
    each provider id had over time.

    The stored contact (of the id's first row) holds from the beginning of
    time until the first update; each update holds until the next one; a
    deletion ends the history (source ``deleted`` from then on, contact
    NULL). Intervals are half-open ``[valid_from, valid_to)``; NULL bounds
    are open ends. The table has one row per update or deletion plus one
    per id, so it grows with the edit log, not with the claims.
    """
    w = Window.partitionBy("Provider_ID").orderBy(F.col("at").asc_nulls_first(), "edit_id")
    return _contact_events(providers, edits).select(
        "Provider_ID",
        F.col("at").alias("valid_from"),
        F.lead("at").over(w).alias("valid_to"),
        "contact",
        "source",
    )


def provider_contact_as_of_claim(
    claims: DataFrame, listings: DataFrame, providers: DataFrame, edits: DataFrame
) -> DataFrame:
    """Each claim paired with its listings (equal non-NULL Food_ID) and the
    contact the listing's provider had at the claim's time. Every claim
    appears at least once; one without a listing has NULL provider fields.

    An as-of merge: claims and changes of contact are sorted together by provider
    and time, and each claim takes the last contact before it, so it meets one
    change only, however many its provider had. ``contact_source`` says where the
    contact came from: ``stored`` (the table's contact, no update yet), ``update``,
    ``deleted`` (provider removed before the claim) or NULL (listing names no provider).
    """
    pairs = claims.join(
        listings.filter(F.col("Food_ID").isNotNull()).select("Food_ID", "Provider_ID"),
        "Food_ID",
        "left",
    )
    asked = pairs.select(
        "Provider_ID", F.col("Claimed_At").alias("at"), F.lit(None).cast("bigint").alias("edit_id"), F.struct(*claims.columns).alias("claim")
    )
    known = _contact_events(providers, edits).select(
        "Provider_ID", "at", "edit_id", F.struct("contact", "source").alias("held")
    )
    merged = carry_forward(
        asked.unionByName(known, allowMissingColumns=True),
        "Provider_ID",
        # At the same moment a change comes before a claim.
        [F.col("at"), F.col("claim").isNotNull(), F.col("edit_id")],
        "held",
    )
    return merged.filter("claim IS NOT NULL").select(
        *(f"claim.{name}" for name in ("Claim_ID", "Food_ID", "Receiver_ID", "Status", "Claimed_At")),
        "Provider_ID",
        F.col("held.contact").alias("contact_at_claim"),
        F.col("held.source").alias("contact_source"),
    )


INSERT_PROVIDERS_SQL = """
SELECT Provider_ID, Name, Type, Address, City, Contact FROM providers
UNION ALL
SELECT CAST(NULL AS BIGINT), Name, Type, Address, City, Contact FROM provider_edits WHERE action = 'add'
"""

DELETE_PROVIDERS_SQL = """
SELECT * FROM providers p
WHERE p.Provider_ID IS NULL OR p.Provider_ID NOT IN (
  SELECT Provider_ID FROM provider_edits WHERE action = 'delete' AND Provider_ID IS NOT NULL)
"""

UPDATE_PROVIDER_CONTACTS_SQL = """
WITH w AS (
  SELECT Provider_ID, arg_max(Contact, (submitted_at, edit_id)) AS new_contact
  FROM provider_edits WHERE action = 'update_contact' AND Provider_ID IS NOT NULL
  GROUP BY Provider_ID
)
SELECT p.Provider_ID, p.Name, p.Type, p.Address, p.City,
       CASE WHEN w.Provider_ID IS NOT NULL THEN w.new_contact ELSE p.Contact END AS Contact
FROM providers p LEFT JOIN w ON p.Provider_ID = w.Provider_ID
"""

APPLY_PROVIDER_EDITS_SQL = """
WITH w AS (
  SELECT Provider_ID, arg_max(Contact, (submitted_at, edit_id)) AS new_contact
  FROM provider_edits WHERE action = 'update_contact' AND Provider_ID IS NOT NULL
  GROUP BY Provider_ID
)
SELECT p.Provider_ID, p.Name, p.Type, p.Address, p.City,
       CASE WHEN w.Provider_ID IS NOT NULL THEN w.new_contact ELSE p.Contact END AS Contact
FROM providers p LEFT JOIN w ON p.Provider_ID = w.Provider_ID
WHERE p.Provider_ID IS NULL OR p.Provider_ID NOT IN (
  SELECT Provider_ID FROM provider_edits WHERE action = 'delete' AND Provider_ID IS NOT NULL)
UNION ALL
SELECT CAST(NULL AS BIGINT), Name, Type, Address, City, Contact FROM provider_edits WHERE action = 'add'
"""

PROVIDER_EDIT_AUDIT_SQL = """
SELECT Provider_ID,
       Provider_ID IN (SELECT Provider_ID FROM providers WHERE Provider_ID IS NOT NULL) AS known,
       COUNT(*) FILTER (WHERE action = 'update_contact') AS updates,
       COUNT(*) FILTER (WHERE action = 'delete') AS deletes,
       arg_max(Contact, (submitted_at, edit_id)) FILTER (WHERE action = 'update_contact') AS final_contact,
       CASE WHEN NOT (Provider_ID IN (SELECT Provider_ID FROM providers WHERE Provider_ID IS NOT NULL))
            THEN 'unknown'
            WHEN COUNT(*) FILTER (WHERE action = 'delete') > 0 THEN 'deleted' ELSE 'updated' END AS outcome
FROM provider_edits
WHERE action IN ('update_contact', 'delete') AND Provider_ID IS NOT NULL
GROUP BY Provider_ID
"""


def provider_contact_history(providers: DataFrame, edits: DataFrame) -> DataFrame:
    """Per known provider id, the contact it had over time: ``Provider_ID,
    valid_from, valid_to, contact, source`` (see :func:`contact_history`).
    Lets support staff see which number a provider had on a given day."""
    return contact_history(providers, edits)
