"""Learned answers: missing food types, claim completion and claim volume.

All three train and score with Spark: counts and joins for the food-type
and forecast models, and :mod:`pyspark.ml` logistic regression for claim
completion. Nothing is collected to the driver except model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import CANCELLED, COMPLETED, PENDING, utc_day

# Food types a listing can be labelled with, in the listing data's spelling.
FOOD_TYPES = ("Vegan", "Vegetarian", "Omnivore", "Halal")


def _words(name: F.Column) -> F.Column:
    """Tokens of a food name: its lower-case words and the character
    trigrams of each word with boundary marks, so that spelling variants
    such as 'apple' and 'apples' share most tokens."""
    words = F.filter(F.split(F.lower(name), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    marked = F.transform(words, lambda w: F.concat(F.lit("^"), w, F.lit("$")))
    trigrams = F.flatten(
        F.transform(
            marked,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(w) - 2, F.lit(1))),
                lambda i: F.substring(w, i, 3),
            ),
        )
    )
    return F.concat(words, trigrams)


def food_type_imputation(listings: DataFrame) -> DataFrame:
    """``Food_Name, predicted_type`` for every name with a listing whose
    Food_Type is NULL or ``Unknown``.

    A name seen with labelled listings gets its most frequent label. Other
    names are scored by a multinomial naive Bayes over their tokens (words
    and their character trigrams; counts per label, add-one smoothing);
    with no known token the most frequent label overall wins.
    """
    labelled = listings.filter(F.col("Food_Type").isin(*FOOD_TYPES) & F.col("Food_Name").isNotNull())
    targets = (
        listings.filter(
            F.col("Food_Name").isNotNull()
            & (F.col("Food_Type").isNull() | (F.col("Food_Type") == "Unknown"))
        )
        .select("Food_Name")
        .distinct()
    )
    by_name = (
        labelled.groupBy("Food_Name", "Food_Type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("Food_Name")
        .agg(F.max(F.struct("n", "Food_Type")).alias("best"))
        .select("Food_Name", F.col("best.Food_Type").alias("by_name"))
    )
    word_counts = (
        labelled.select(F.explode(_words(F.col("Food_Name"))).alias("word"), "Food_Type")
        .groupBy("word")
        .pivot("Food_Type", list(FOOD_TYPES))
        .agg(F.count(F.lit(1)))
        .fillna(0)
    )
    label_totals = labelled.select(F.explode(_words(F.col("Food_Name"))).alias("word"), "Food_Type").groupBy(
        "Food_Type"
    ).agg(F.count(F.lit(1)).alias("n"))
    totals = label_totals.groupBy().pivot("Food_Type", list(FOOD_TYPES)).agg(F.first("n")).fillna(0)
    vocabulary = word_counts.select(F.count(F.lit(1))).scalar()
    overall = (
        labelled.groupBy("Food_Type")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.max(F.struct("n", "Food_Type")).alias("b"))
        .select(F.col("b.Food_Type"))
        .scalar()
    )
    scored = (
        targets.select("Food_Name", F.explode(_words(F.col("Food_Name"))).alias("word"))
        .join(word_counts, "word")
        .groupBy("Food_Name")
        .agg(
            *[
                F.sum(
                    F.log((F.col(label) + 1) / (totals.select(label).scalar() + vocabulary))
                ).alias(label)
                for label in FOOD_TYPES
            ]
        )
        .select(
            "Food_Name",
            F.greatest(*[F.struct(F.col(label).alias("s"), F.lit(label).alias("t")) for label in FOOD_TYPES])
            .getField("t")
            .alias("by_words"),
        )
    )
    return (
        targets.join(by_name, "Food_Name", "left")
        .join(scored, "Food_Name", "left")
        .select("Food_Name", F.coalesce("by_name", "by_words", overall).alias("predicted_type"))
    )


# Pseudo-counts pulling a history rate towards the overall rate.
RATE_PRIOR = 4.0
FEATURES = ["receiver_rate", "provider_rate", "log_quantity"]


def resolved_claims(claims: DataFrame) -> DataFrame:
    """Claims that ended, with ``label`` 1 if completed and 0 if cancelled.
    Letter case and outer blanks of the status don't matter here."""
    status = F.lower(F.trim("Status"))
    label = F.when(status == COMPLETED.lower(), 1.0).when(status == CANCELLED.lower(), 0.0)
    return claims.withColumn("label", label).filter(F.col("label").isNotNull())


def _odds(done: F.Column, count: F.Column, overall: float) -> F.Column:
    """Log odds of a completion rate, pulled towards the overall rate where little is known."""
    rate = (done + RATE_PRIOR * overall) / (count + RATE_PRIOR)
    return F.log(rate / (1 - rate))


def claim_features(claims: DataFrame, history: DataFrame, listings: DataFrame) -> DataFrame:
    """``claims`` with :data:`FEATURES`: how often the receiver's and the
    provider's claims in ``history`` completed, and the quantity at stake.

    ``history`` has resolved claims, all older than those in ``claims``. A
    repeated Food_ID stands for the mean over its listing rows. A key without
    history has the overall rate.
    """
    done, count = F.sum("label").alias("done"), F.count(F.lit(1)).alias("n")
    overall = history.agg(F.avg("label")).first()[0]
    overall = 0.5 if overall is None else min(max(overall, 0.01), 0.99)
    receivers = history.groupBy("Receiver_ID").agg(done, count)
    per_food = history.groupBy("Food_ID").agg(done, count)
    offered = listings.filter(F.col("Food_ID").isNotNull()).select("Food_ID", "Provider_ID", "Quantity")
    providers = (
        offered.select("Food_ID", "Provider_ID").distinct().join(per_food, "Food_ID")
        .groupBy("Provider_ID").agg(F.sum("done").alias("done"), F.sum("n").alias("n"))
    )
    unknown = _odds(F.lit(0.0), F.lit(0), overall)
    receiver_rates = receivers.select("Receiver_ID", _odds(F.col("done"), F.col("n"), overall).alias("receiver_rate"))
    provider_rates = providers.select("Provider_ID", _odds(F.col("done"), F.col("n"), overall).alias("provider_rate"))
    foods = (
        offered.join(provider_rates, "Provider_ID", "left")
        .groupBy("Food_ID")
        .agg(F.avg("provider_rate").alias("provider_rate"), F.avg("Quantity").alias("quantity"))
    )
    # Written, so that a join can split a receiver or listing that very many claims name.
    return (
        claims.join(receiver_rates.checkpoint(), "Receiver_ID", "left")
        .join(foods.checkpoint(), "Food_ID", "left")
        .select(
            *(claims[name] for name in claims.columns),
            F.coalesce("receiver_rate", unknown).alias("receiver_rate"),
            F.coalesce("provider_rate", unknown).alias("provider_rate"),
            F.log1p(F.greatest(F.coalesce("quantity", F.lit(0.0)), F.lit(0.0))).alias("log_quantity"),
        )
    )


def fit_completion(past: DataFrame, listings: DataFrame) -> PipelineModel | None:
    """Learn how the later half of ``past`` ended from the earlier half; None if
    there is nothing to learn from."""
    resolved = resolved_claims(past)
    middle = resolved.agg(F.percentile_approx("Claimed_At", 0.5)).first()[0]
    if middle is None:
        return None
    older, newer = resolved.filter(F.col("Claimed_At") <= middle), resolved.filter(F.col("Claimed_At") > middle)
    examples = claim_features(newer, older, listings)
    if examples.select("label").distinct().count() < 2:
        return None
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=50, regParam=0.001)]
    return Pipeline(stages=stages).fit(examples)


def claim_completion_model(claims: DataFrame, past: DataFrame, listings: DataFrame) -> DataFrame:
    """Every claim whose Status is exactly ``Pending`` with the probability that
    it completes, learned from the ``past`` claims of an earlier period. NULL if
    those don't hold both outcomes."""
    keys = ["Claim_ID", "Food_ID", "Receiver_ID", "Claimed_At"]
    pending = claims.filter(F.col("Status") == PENDING)
    model = fit_completion(past, listings)
    if model is None:
        return pending.select(*keys, F.lit(None).cast("double").alias("completion_probability"))
    scored = model.transform(claim_features(pending, resolved_claims(past), listings))
    return scored.select(*keys, vector_to_array("probability")[1].alias("completion_probability"))


# Days forecast after the last day of data.
FORECAST_DAYS = 7


def daily_claims_forecast(claims: DataFrame, receivers: DataFrame, weeks: int = 4) -> DataFrame:
    """``city, day, forecast_claims`` for every receiver City and each of the
    :data:`FORECAST_DAYS` days after the last claim day: the mean number of
    claims on that weekday over the last ``weeks`` weeks, 0 without any."""
    last = claims.select(F.max(utc_day("Claimed_At"))).scalar()
    per_receiver = (
        claims.filter(F.col("Receiver_ID").isNotNull())
        .withColumn("day", utc_day("Claimed_At"))
        .filter(F.col("day") > F.date_sub(last, 7 * weeks))
        .groupBy("Receiver_ID", F.dayofweek("day").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = F.sequence(F.date_add(last, 1), F.date_add(last, FORECAST_DAYS))
    # Each city brings a row of 0 for every day, so none can be missing.
    expected = (
        receivers.select("City").distinct().select("City", F.explode(days).alias("day"))
        .select(F.col("City").alias("city"), F.dayofweek("day").alias("weekday"), "day", F.lit(0).cast("bigint").alias("n"))
    )
    seen = (
        per_receiver.join(receivers.select("Receiver_ID", "City"), "Receiver_ID")
        .groupBy(F.col("City").alias("city"), "weekday")
        .agg(F.sum("n").alias("n"))
        .withColumn("day", F.lit(None).cast("date"))
    )
    return (
        expected.unionByName(seen)
        .groupBy("city", "weekday")
        .agg(F.max("day").alias("day"), (F.sum("n") / F.lit(float(weeks))).alias("forecast_claims"))
        .filter(F.col("day").isNotNull())
        .select("city", "day", "forecast_claims")
    )
