"""Learned models with Spark ML: cancellation risk and nightly price suggestions.

Both are pipelines of Spark ML stages (indexing, encoding, a linear model),
so fitting runs as distributed aggregations over the training rows and
scoring is a projection; only model coefficients and category labels (a
bounded list per column) reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybase.functions.exprs import nights, timestamp_ntz
from staybase.functions.joins import spread_join
from staybase.sources.tables import Tables, facts

LABELLED_STATUSES = ("Cancelled", "Completed", "Confirmed", "Pending")
TRAIN_BEFORE = dt.date(2025, 7, 1)


def _categorical(cols: list[str]) -> list:
    """Index and one-hot encode text columns; NULL and unseen values get their own slot."""
    indexed, encoded = [f"{c}_ix" for c in cols], [f"{c}_oh" for c in cols]
    return [
        StringIndexer(inputCols=cols, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
    ]


def cancellation_features(t: Tables) -> DataFrame:
    """One row per distinct labelled booking with features known at booking time.

    Lead time and stay length are bucketed (cancellation risk rises with
    both but not linearly); party size, price per night of the stay and the
    listing's size and type come from booking, listing and property only.
    """
    cols = ["booking_id", "listing_id", "check_in_date", "check_out_date", "booking_date", "no_of_guests",
            "booking_status", "total_amount"]
    b = facts(t, "booking", cols, F.col("booking_status").isin(*LABELLED_STATUSES))
    listing = t["listing"].select("listing_id", "property_id", "price_per_night", "max_guests", "bedrooms")
    prop = t["property"].select("property_id", "property_type")
    lead = F.datediff(F.col("check_in_date"), F.col("booking_date").cast("date"))
    stay = nights()
    return (
        b.join(listing, "listing_id", "left")
        .join(prop, "property_id", "left")
        .select(
            "booking_id",
            "booking_date",
            (F.col("booking_status") == "Cancelled").cast("double").alias("label"),
            F.least(F.greatest(F.floor(lead / 14), F.lit(-1)), F.lit(20)).cast("string").alias("lead_bucket"),
            F.least(F.greatest(stay, F.lit(0)), F.lit(15)).cast("string").alias("stay_bucket"),
            F.coalesce(F.col("property_type"), F.lit("?")).alias("property_type"),
            F.month("check_in_date").cast("string").alias("check_in_month"),
            F.coalesce(F.col("no_of_guests").cast("double"), F.lit(0.0)).alias("guests"),
            F.coalesce(F.log1p(F.greatest(lead, F.lit(0)).cast("double")), F.lit(0.0)).alias("log_lead"),
            F.coalesce(F.log1p(F.greatest(stay, F.lit(0)).cast("double")), F.lit(0.0)).alias("log_stay"),
            F.coalesce(
                F.log1p((F.col("total_amount") / F.greatest(stay, F.lit(1))).cast("double")), F.lit(0.0)
            ).alias("log_nightly_paid"),
            F.coalesce(F.col("max_guests").cast("double"), F.lit(0.0)).alias("max_guests"),
            F.coalesce(F.col("bedrooms").cast("double"), F.lit(0.0)).alias("bedrooms"),
        )
    )


def cancellation_risk_model(t: Tables, train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Probability of cancellation for every labelled booking made on or after ``train_before``.

    A logistic regression is fitted on the bookings made before it; its
    probabilities are calibrated to the training cancellation rate.
    """
    rows = cancellation_features(t)
    cats = ["lead_bucket", "stay_bucket", "property_type", "check_in_month"]
    nums = ["guests", "log_lead", "log_stay", "log_nightly_paid", "max_guests", "bedrooms"]
    pipeline = Pipeline(
        stages=_categorical(cats)
        + [
            VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + nums, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
        ]
    )
    cutoff = timestamp_ntz(train_before)
    model = pipeline.fit(rows.where(F.col("booking_date") < cutoff))
    scored = model.transform(rows.where(F.col("booking_date") >= cutoff))
    return scored.select(
        "booking_id", vector_to_array("probability")[1].cast("double").alias("cancel_probability")
    )


def price_features(t: Tables) -> DataFrame:
    """Listings with a positive price, joined to property, with their model inputs."""
    return (
        t["listing"]
        .where(F.col("price_per_night") > 0)
        .select("listing_id", "property_id", "price_per_night", "bedrooms", "bathrooms", "max_guests")
        .join(t["property"].select("property_id", "city", "country", "property_type"), "property_id")
        .select(
            "listing_id",
            F.log(F.col("price_per_night").cast("double")).alias("log_price"),
            F.coalesce("city", F.lit("?")).alias("city"),
            F.coalesce("country", F.lit("?")).alias("country"),
            F.coalesce("property_type", F.lit("?")).alias("property_type"),
            *[F.col(c).cast("double").alias(c) for c in ("bedrooms", "bathrooms", "max_guests")],
            *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in ("bedrooms", "bathrooms", "max_guests")],
        )
    )


def with_city_level(rows: DataFrame, is_training: Column, prior_rows: float = 5.0) -> DataFrame:
    """Add ``city_level``: how far the city's training listings lie from the mean log price.

    A training listing's own price is left out of its city's mean, and ``prior_rows``
    listings at the overall mean are added, so small and unknown cities stay near 0.
    """
    mean = rows.where(is_training).agg(F.avg("log_price")).first()[0] or 0.0
    above = F.when(is_training, F.col("log_price") - mean)
    cities = rows.groupBy("city").agg(F.sum(above).alias("city_sum"), F.count(above).alias("city_rows"))
    others = F.col("city_rows") - F.when(is_training, 1).otherwise(0)
    level = (F.coalesce("city_sum", F.lit(0.0)) - F.coalesce(above, F.lit(0.0))) / (others + prior_rows)
    return spread_join(rows, cities, ["city"], ["listing_id"]).withColumn("city_level", level)


def nightly_price_model(t: Tables, holdout_modulus: int = 5) -> DataFrame:
    """Suggested nightly price for held-out listings (id divisible by ``holdout_modulus``).

    A linear model of log price on the price level of the city, country and
    property type (one-hot) and size (bedrooms, bathrooms, guests; missing values
    imputed with the training median and flagged) is fitted on the other listings;
    the suggestion is the exponential of the prediction, so always positive.
    """
    held_out = (F.col("listing_id") % holdout_modulus) == 0
    rows = with_city_level(price_features(t), ~held_out)
    cats = ["country", "property_type"]
    sizes = ["bedrooms", "bathrooms", "max_guests"]
    pipeline = Pipeline(
        stages=_categorical(cats)
        + [
            Imputer(inputCols=sizes, outputCols=[f"{c}_f" for c in sizes], strategy="median"),
            VectorAssembler(
                inputCols=["city_level"]
                + [f"{c}_oh" for c in cats]
                + [f"{c}_f" for c in sizes]
                + [f"{c}_missing" for c in sizes],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.01, elasticNetParam=0.0, solver="l-bfgs"),
        ]
    )
    model = pipeline.fit(rows.where(~held_out))
    return model.transform(rows.where(held_out)).select(
        "listing_id", F.exp("prediction").cast("double").alias("suggested_price")
    )
