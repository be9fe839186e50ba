"""Predict a flight's arrival delay at the moment it departs.

A linear model learns from earlier years how much time flights make up or lose on the way, given the departure delay, the
carrier, the hour and the month. The prediction is the departure delay plus that difference.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.filters import for_years
from flightlens.schema import FLIGHT_COLUMNS

TEST_YEAR = 2008
# Delays beyond two days are taken for mistakes: the model doesn't learn from them, and treats them as two days.
LONGEST_DELAY = 2880.0

_CATEGORIES = ["known_carrier", "hour", "month"]


def _finite(delay: Column) -> Column:
    return F.abs(delay) < float("inf")


def with_features(flights: DataFrame) -> DataFrame:
    """Add what is known at departure, as the model reads it; a missing value is a category of its own."""
    late = F.greatest(F.lit(-LONGEST_DELAY), F.least(F.lit(LONGEST_DELAY), F.col("dep_delay")))
    values = [F.col("carrier"), F.floor(F.col("dep_time") / 100).cast("string"), F.month("flight_date").cast("string")]
    # The indexer takes neither nulls nor empty names.
    named = [F.concat(F.lit("is "), F.coalesce(value, F.lit("missing"))).alias(c) for c, value in zip(_CATEGORIES, values, strict=True)]
    return flights.select(*FLIGHT_COLUMNS, late.alias("late"), *named)


def arrival_delay_pipeline() -> Pipeline:
    """The untrained model; codes that it hasn't seen share one category."""
    numbers, flags = [f"{c}_number" for c in _CATEGORIES], [f"{c}_flags" for c in _CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=_CATEGORIES, outputCols=numbers, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=["late", *flags], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="gained", predictionCol="change", regParam=0.1),
    ])


def predict_arrival_delays(flights: DataFrame, model_path: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Train on the years before ``test_year``, save the model to ``model_path``, and predict that year's flights.

    Returns every flight of the year with a finite departure delay, and its ``predicted_delay``. Without earlier flights to
    learn from no model is saved, and the departure delay is the prediction.
    """
    departed = with_features(for_years(flights, [test_year]).where(_finite(F.col("dep_delay"))))
    usual = (F.abs("dep_delay") <= LONGEST_DELAY) & (F.abs("arr_delay") <= LONGEST_DELAY)
    earlier = with_features(flights.where((F.col("flight_date") < F.lit(f"{test_year:04d}-01-01").cast("date")) & usual))
    if earlier.isEmpty():
        return departed.select(*FLIGHT_COLUMNS, F.col("dep_delay").alias("predicted_delay"))
    model = arrival_delay_pipeline().fit(earlier.withColumn("gained", F.col("arr_delay") - F.col("dep_delay")))
    model.save(model_path)
    return model.transform(departed).select(*FLIGHT_COLUMNS, (F.col("dep_delay") + F.col("change")).alias("predicted_delay"))


def prediction_errors(predicted: DataFrame) -> tuple[float | None, float | None]:
    """Root mean squared errors over flights that arrived: of the prediction, and of the departure delay in its place."""
    arrived = predicted.where(_finite(F.col("arr_delay")))
    errors = [F.sqrt(F.avg((F.col(c) - F.col("arr_delay")) ** 2)) for c in ("predicted_delay", "dep_delay")]
    return tuple(arrived.select(*errors).first())
