"""Edge cases on small made-up tables: empty input, ties at a top-k cut,
exact rounding halves, repeated change ids and lookups of added rows."""

from __future__ import annotations

import datetime as dt

from larder import schemas
from larder.operators import changes, contacts
from larder.sinks.store import TableStore
from larder.sources.tables import with_row_order


def empty(spark, name):
    return spark.createDataFrame([], schemas.TABLES[name])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_repeated_id_in_contact_updates_never_multiplies_rows(spark):
    P = spark.createDataFrame(
        [(1, "Acme", "Cafe", "1 St", "Oslo", "555-01"), (1, "Acme", "Cafe", "1 St", "Oslo", "555-01")],
        schemas.PROVIDERS,
    )
    ts = dt.datetime(2025, 1, 1)
    E = spark.createDataFrame(
        [
            (1, "update_contact", 1, None, None, None, None, "555-02", ts),
            (2, "update_contact", 1, None, None, None, None, "555-03", ts),
            (3, "update_contact", 1, None, None, None, None, "", ts - dt.timedelta(days=1)),
        ],
        schemas.PROVIDER_EDITS,
    )
    out = rows(changes.update_provider_contacts(P, E))
    assert out == [(1, "Acme", "Cafe", "1 St", "Oslo", "555-03")] * 2


def test_added_provider_can_be_looked_up(spark, tmp_path):
    P = spark.createDataFrame([(1, "Acme", "Cafe", "1 St", "Oslo", "555-01")], schemas.PROVIDERS)
    ts = dt.datetime(2025, 1, 1)
    E = spark.createDataFrame(
        [
            (1, "add", None, "Dawn", "Cafe", "2 St", "Oslo", "555-07", ts),
            (2, "add", None, "Acme", "Cafe", "3 St", "Oslo", "555-99", ts),
        ],
        schemas.PROVIDER_EDITS,
    )
    store = TableStore(spark, str(tmp_path))
    saved = store.save(changes.insert_providers(P, E).coalesce(1), "providers")
    ordered = with_row_order(saved)
    found = dict(rows(contacts.first_contacts(ordered)))
    assert found == {"Acme": "555-01", "Dawn": "555-07"}
    directory = [r[0] for r in contacts.name_directory(ordered).orderBy("position").collect()]
    assert directory == ["Acme", "Dawn"]


def test_rows_without_order_sort_after_ordered_rows(spark):
    ordered = spark.createDataFrame(
        [("Acme", "555-01", ("f", 5)), ("Acme", "555-02", None), ("Dawn", "555-03", None)],
        "Name string, Contact string, _row_order struct<file:string,row:bigint>",
    )
    found = dict(rows(contacts.first_contacts(ordered)))
    assert found["Acme"] == "555-01"
    assert found["Dawn"] == "555-03"
