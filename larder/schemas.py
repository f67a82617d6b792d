"""Declared schemas of the donation tables. Every field is nullable and no key
is enforced: NULL, repeated and orphan ids are all legal."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, TS = T.StringType(), T.LongType(), T.TimestampType()

PROVIDERS = _schema(
    [("Provider_ID", L), ("Name", S), ("Type", S), ("Address", S), ("City", S), ("Contact", S)]
)
RECEIVERS = _schema([("Receiver_ID", L), ("Name", S), ("City", S), ("Contact", S)])
FOOD_LISTINGS = _schema(
    [
        ("Food_ID", L),
        ("Food_Name", S),
        ("Quantity", L),
        ("Provider_ID", L),
        ("Provider_Type", S),
        ("Location", S),
        ("Food_Type", S),
        ("Meal_Type", S),
    ]
)
CLAIMS = _schema(
    [("Claim_ID", L), ("Food_ID", L), ("Receiver_ID", L), ("Status", S), ("Claimed_At", TS)]
)
PROVIDER_EDITS = _schema(
    [
        ("edit_id", L),
        ("action", S),
        ("Provider_ID", L),
        ("Name", S),
        ("Type", S),
        ("Address", S),
        ("City", S),
        ("Contact", S),
        ("submitted_at", TS),
    ]
)
CSV_UPLOADS = _schema(
    [("upload_id", L), ("kind", S), ("file_name", S), ("uploaded_at", TS), ("body", S)]
)

LISTING_WINDOWS = _schema([("Food_ID", L), ("listed_at", TS), ("pickup_by", TS)])

TABLES: dict[str, T.StructType] = {
    "providers": PROVIDERS,
    "receivers": RECEIVERS,
    "food_listings": FOOD_LISTINGS,
    "claims": CLAIMS,
    "provider_edits": PROVIDER_EDITS,
    "csv_uploads": CSV_UPLOADS,
    "listing_windows": LISTING_WINDOWS,
    "past_claims": CLAIMS,
}

# The four tables the dashboard reads.
DOMAIN_TABLES = ("providers", "receivers", "food_listings", "claims")

# Columns of each domain table that a CSV upload carries (claims files have
# no claim time) and which of them hold integers.
UPLOAD_COLUMNS: dict[str, list[str]] = {
    "providers": [f.name for f in PROVIDERS.fields],
    "receivers": [f.name for f in RECEIVERS.fields],
    "food_listings": [f.name for f in FOOD_LISTINGS.fields],
    "claims": ["Claim_ID", "Food_ID", "Receiver_ID", "Status"],
}
INTEGER_COLUMNS: dict[str, list[str]] = {
    "providers": ["Provider_ID"],
    "receivers": ["Receiver_ID"],
    "food_listings": ["Food_ID", "Quantity", "Provider_ID"],
    "claims": ["Claim_ID", "Food_ID", "Receiver_ID"],
}
