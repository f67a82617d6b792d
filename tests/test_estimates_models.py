"""Estimates within their error bounds, reproducible samples, learned
answers measured on held-out data, and the as-of contact lookup."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from larder.operators import changes, estimates, models
from larder.plans import jobs
from larder.sources.tables import Tables, with_row_order
from tests.conftest import data_dir, duck_views

SCALE = "odd"


def _frame(scale, table):
    return pd.read_parquet(os.path.join(data_dir(scale), f"{table}.parquet"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_receivers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {r[0]: r[1] for r in jobs.approx_distinct_receivers_by_location(spark, folder).collect()}
    exact = dict(duck_views(folder).execute(estimates.APPROX_DISTINCT_RECEIVERS_BY_LOCATION_SQL).fetchall())
    assert set(got) == set(exact)
    for loc, n in exact.items():
        assert abs(got[loc] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_percentiles_are_listed_values_near_the_rank(spark, scale):
    folder = data_dir(scale)
    got = {r[0]: r[1:] for r in jobs.approx_quantity_percentiles_by_food_type(spark, folder).collect()}
    listings = _frame(scale, "food_listings").dropna(subset=["Quantity"])
    groups: dict = {}
    for key, q in zip(listings["Food_Type"], listings["Quantity"]):
        groups.setdefault(key, []).append(q)
    assert len(got) == len(groups)
    for key, values in groups.items():
        v = np.sort(np.array(values))
        n = len(v)
        row = got[key]
        for p, answer in zip((0.5, 0.9, 0.99), row):
            target = math.ceil(p * n)
            positions = np.nonzero(v == answer)[0] + 1
            assert len(positions) > 0
            assert positions.min() <= target + 0.01 * n and positions.max() >= target - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_top_food_names_meet_the_bound(spark, scale):
    folder = data_dir(scale)
    got = {r[0]: r[1] for r in jobs.approx_top_food_names(spark, folder).collect()}
    claims = _frame(scale, "claims")
    pairs = claims.dropna(subset=["Food_ID", "Claim_ID"]).merge(
        _frame(scale, "food_listings").dropna(subset=["Food_ID", "Food_Name"]), on="Food_ID"
    )
    exact = pairs.groupby("Food_Name").size().sort_values(ascending=False)
    n = len(claims)
    c20 = exact.iloc[min(19, len(exact) - 1)]
    assert len(got) == min(20, len(exact))
    for name, est in got.items():
        assert exact[name] >= c20 - 0.001 * n
        assert abs(est - exact[name]) <= 0.001 * n
    for name, c in exact.items():
        if c > c20 + 0.001 * n:
            assert name in got


def test_sample_is_reproducible_and_near_one_percent(spark):
    folder = data_dir("sf0.1")
    first = jobs.sample_claims_by_status(spark, folder)
    second = jobs.sample_claims_by_status(spark, folder)
    rows = sorted(map(repr, first.collect()))
    assert rows == sorted(map(repr, second.collect()))
    claims = Tables(spark, folder).claims
    totals = {r[0]: r[1] for r in claims.groupBy("Status").count().collect()}
    kept = {r[0]: r[1] for r in first.groupBy("Status").count().collect()}
    for status, n in totals.items():
        k = kept.get(status, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    other_seed = jobs.sample_claims_by_status(spark, folder, seed=18).collect()
    assert sorted(map(repr, other_seed)) != rows


def test_food_type_imputation_recovers_majority_labels(spark):
    folder = data_dir(SCALE)
    got = {r[0]: r[1] for r in jobs.food_type_imputation(spark, folder).collect()}
    listings = _frame(SCALE, "food_listings")
    labelled = listings[listings["Food_Type"].isin(models.FOOD_TYPES)]
    counts = labelled.groupby(["Food_Name", "Food_Type"]).size()
    targets = set(listings[listings["Food_Type"].isna() | (listings["Food_Type"] == "Unknown")]["Food_Name"].dropna())
    assert set(got) == targets
    assert set(got.values()) <= set(models.FOOD_TYPES)
    scored = [name for name in got if name in counts.index.get_level_values(0)]
    hits = sum(got[name] in set(counts[name][counts[name] == counts[name].max()].index) for name in scored)
    assert hits >= 0.9 * len(scored)


def test_food_type_of_unseen_name_comes_from_its_words(spark):
    # Made-up listings: the unseen name shares words only with Halal foods.
    rows = [(i, "Lamb Stew", 1, 1, "Cafe", "Oslo", "Halal", "Lunch") for i in range(3)]
    rows += [(10 + i, "Bean Salad", 1, 1, "Cafe", "Oslo", "Vegan", "Lunch") for i in range(3)]
    rows += [(20, "Lamb Pie", 1, 1, "Cafe", "Oslo", None, "Lunch")]
    schema = "Food_ID long, Food_Name string, Quantity long, Provider_ID long, Provider_Type string, Location string, Food_Type string, Meal_Type string"
    got = models.food_type_imputation(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in got] == [("Lamb Pie", "Halal")]


def _ranking_quality(scored):
    """Share of (completed, cancelled) pairs that the probabilities put in the right order."""
    rows = pd.DataFrame([(r["label"], r["p"]) for r in scored.collect()], columns=["label", "p"])
    rank, good = rows["p"].rank(), rows["label"] == 1
    return (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_completion_model_ranks_claims_of_a_later_time(spark):
    t = Tables(spark, data_dir("sf0.1"))
    cut = F.lit("2024-12-01").cast("timestamp")
    past, later = t.past_claims.filter(F.col("Claimed_At") < cut), t.past_claims.filter(F.col("Claimed_At") >= cut)
    model = models.fit_completion(past, t.food_listings)
    features = models.claim_features(models.resolved_claims(later), models.resolved_claims(past), t.food_listings)
    scored = model.transform(features).select("label", vector_to_array("probability")[1].alias("p"))
    assert _ranking_quality(scored) > 0.7


def test_completion_model_scores_every_pending_claim(spark):
    t = Tables(spark, data_dir("sf0.01"))
    pending = jobs.claim_completion_model(spark, data_dir("sf0.01"))
    assert pending.count() == t.claims.filter(F.col("Status") == "Pending").count()
    assert pending.filter("not completion_probability between 0 and 1 or completion_probability is null").isEmpty()
    nothing = models.claim_completion_model(t.claims, t.past_claims.limit(0), t.food_listings)
    assert nothing.filter("completion_probability is not null").isEmpty() and nothing.count() == pending.count()


def test_forecast_beats_zero_on_the_last_week(spark):
    folder = data_dir("sf0.1")
    t = Tables(spark, folder)
    day = F.to_date(F.timestamp_micros(F.unix_micros("Claimed_At")))
    last = t.claims.select(F.max(day)).first()[0]
    cutoff = last - pd.Timedelta(days=7).to_pytimedelta()
    history = t.claims.filter(day <= F.lit(cutoff))
    forecast = models.daily_claims_forecast(history, t.receivers)
    actual = (
        t.claims.filter(day > F.lit(cutoff))
        .join(t.receivers.select("Receiver_ID", "City"), "Receiver_ID")
        .groupBy(F.col("City").alias("city"), day.alias("day"))
        .count()
    )
    joined = forecast.join(actual, ["city", "day"], "full").fillna(0, ["count", "forecast_claims"])
    err = joined.select(F.avg(F.abs(F.col("forecast_claims") - F.col("count")))).first()[0]
    zero = joined.select(F.avg("count")).first()[0]
    assert err < zero


def test_contact_as_of_claim_matches_a_direct_lookup(spark):
    folder = data_dir(SCALE)
    t = Tables(spark, folder)
    got = changes.provider_contact_as_of_claim(
        t.claims, t.food_listings, with_row_order(t.providers), t.provider_edits
    )
    assert got.count() == t.claims.join(t.food_listings.select("Food_ID", "Provider_ID"), "Food_ID", "left").count()
    providers = _frame(SCALE, "providers")
    edits = _frame(SCALE, "provider_edits").sort_values(["submitted_at", "edit_id"])
    stored = providers.dropna(subset=["Provider_ID"]).drop_duplicates("Provider_ID", keep="first")
    stored = dict(zip(stored["Provider_ID"].astype(int), stored["Contact"]))
    sample = got.filter(F.col("Provider_ID").isNotNull()).orderBy("Claimed_At").limit(400).collect()
    for r in sample:
        pid = r["Provider_ID"]
        if pid not in stored:
            assert r["contact_source"] is None
            continue
        ts = pd.Timestamp(r["Claimed_At"], tz="UTC")
        mine = edits[(edits["Provider_ID"] == pid) & (edits["submitted_at"] <= ts)]
        deleted = mine[mine["action"] == "delete"]
        if len(deleted):
            assert (r["contact_source"], r["contact_at_claim"]) == ("deleted", None)
            continue
        updates = mine[mine["action"] == "update_contact"]
        if len(updates):
            assert (r["contact_source"], r["contact_at_claim"]) == ("update", updates.iloc[-1]["Contact"])
        else:
            assert (r["contact_source"], r["contact_at_claim"]) == ("stored", stored[pid])


def test_contact_history_intervals_tile_time(spark):
    t = Tables(spark, data_dir(SCALE))
    history = jobs.provider_contact_history(spark, data_dir(SCALE))
    ids = {r[0] for r in t.providers.filter("Provider_ID IS NOT NULL").select("Provider_ID").distinct().collect()}
    per_id = {}
    for r in history.collect():
        per_id.setdefault(r["Provider_ID"], []).append(r)
    assert set(per_id) == ids
    for pid, spans in per_id.items():
        spans.sort(key=lambda r: (r["valid_from"] is not None, r["valid_from"] or 0))
        assert spans[0]["valid_from"] is None and spans[0]["source"] == "stored"
        assert spans[-1]["valid_to"] is None
        for a, b in zip(spans, spans[1:]):
            assert a["valid_to"] == b["valid_from"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_contact_as_of_claim_for_every_claim(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    got = changes.provider_contact_as_of_claim(
        t.claims, t.food_listings, with_row_order(t.providers), t.provider_edits
    ).toPandas()
    providers = _frame(scale, "providers").dropna(subset=["Provider_ID"])
    stored = providers.drop_duplicates("Provider_ID", keep="first").set_index("Provider_ID")["Contact"]
    edits = _frame(scale, "provider_edits").dropna(subset=["Provider_ID"])
    edits = edits[edits["Provider_ID"].isin(stored.index)]
    deletes = edits[edits["action"] == "delete"].groupby("Provider_ID")["submitted_at"].min()
    updates = edits[edits["action"] == "update_contact"].sort_values(["submitted_at", "edit_id"])
    rows = got[got["Provider_ID"].notna()].copy()
    rows["Provider_ID"] = rows["Provider_ID"].astype("int64")
    rows["at"] = pd.to_datetime(rows["Claimed_At"]).dt.tz_localize("UTC").astype("datetime64[ns, UTC]")
    rows = rows.reset_index().sort_values("at")
    ups = updates[["Provider_ID", "submitted_at", "edit_id", "Contact"]].rename(columns={"submitted_at": "at"})
    ups["Provider_ID"] = ups["Provider_ID"].astype("int64")
    ups["at"] = ups["at"].dt.tz_convert("UTC").astype("datetime64[ns, UTC]")
    merged = pd.merge_asof(rows, ups.sort_values("at"), on="at", by="Provider_ID", direction="backward")
    for r in merged.itertuples():
        pid = r.Provider_ID
        if pid not in stored.index:
            assert r.contact_source is None or pd.isna(r.contact_source)
            continue
        gone = deletes.get(pid)
        if gone is not None and gone.tz_convert("UTC") <= r.at:
            assert r.contact_source == "deleted" and (r.contact_at_claim is None or pd.isna(r.contact_at_claim))
        elif not pd.isna(r.edit_id):
            assert r.contact_source == "update"
            assert r.contact_at_claim == r.Contact or (pd.isna(r.Contact) and pd.isna(r.contact_at_claim))
        else:
            expected = stored[pid]
            assert r.contact_source == "stored"
            assert r.contact_at_claim == expected or (pd.isna(expected) and pd.isna(r.contact_at_claim))


def test_food_type_words_beat_the_majority_on_held_out_names(spark):
    t = Tables(spark, data_dir("sf0.1"))
    listings = t.food_listings
    labelled = listings.filter(F.col("Food_Type").isin(*models.FOOD_TYPES) & F.col("Food_Name").isNotNull())
    held = F.pmod(F.xxhash64("Food_Name"), F.lit(5)) == 0
    truth = {
        r["Food_Name"]: r["best"]["Food_Type"]
        for r in labelled.filter(held)
        .groupBy("Food_Name", "Food_Type")
        .count()
        .groupBy("Food_Name")
        .agg(F.max(F.struct("count", "Food_Type")).alias("best"))
        .collect()
    }
    # Held-out names lose their labels: they become names to predict.
    training = listings.withColumn(
        "Food_Type", F.when(held & F.col("Food_Name").isNotNull(), F.lit(None)).otherwise(F.col("Food_Type"))
    )
    predicted = {r[0]: r[1] for r in models.food_type_imputation(training).collect()}
    scored = [name for name in truth if name in predicted]
    assert len(scored) == len(truth) > 20
    accuracy = sum(predicted[n] == truth[n] for n in scored) / len(scored)
    overall = labelled.filter(~held).groupBy("Food_Type").count().orderBy(F.desc("count")).first()[0]
    baseline = sum(truth[n] == overall for n in scored) / len(scored)
    assert accuracy > baseline
    print(f"held-out accuracy {accuracy:.3f}, majority baseline {baseline:.3f}")
