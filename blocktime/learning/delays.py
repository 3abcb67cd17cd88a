"""Predict the probability and length of an arrival delay from a flight's schedule and earlier flights."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    exp,
    get,
    lit,
    sinh,
    trunc,
    when,
)

from blocktime.concurrency import map_concurrently
from blocktime.functions.clock import date_literal
from blocktime.functions.frames import create_local_df, union_all
from blocktime.learning.additive import BINOMIAL, GAUSSIAN, INPUT_COLUMNS, AdditiveModel
from blocktime.operators.features import LABEL
from blocktime.operators.separation import compute_classification_metrics
from blocktime.storage.scratch import materialize

# Feature table columns required for training and scoring.
EXAMPLE_COLUMNS = ("flight_id", "fl_date", *INPUT_COLUMNS, "arr_delay", LABEL)

# Delays are fitted on an asinh scale, which is linear up to about this many minutes and logarithmic beyond.
# The model therefore predicts a typical delay rather than a mean dominated by a few day-long outliers.
_LINEAR_SCALE_MINUTES = 15

_BACKTEST_SCHEMA = "quarter_start date, train_rows bigint, test_rows bigint, delayed_rows bigint, auc double, brier double"


def train_risk_model(flights: DataFrame) -> AdditiveModel:
    """Fit a logistic regression for the log-odds that a flight is delayed."""
    return AdditiveModel.fit(flights, col(LABEL), BINOMIAL)


def predict_risk(model: AdditiveModel, flights: DataFrame) -> DataFrame:
    """Return the label and predicted delay probability for each flight."""
    return model.transform(flights).select("flight_id", LABEL, _score_to_probability())


def explain_risk(
    model: AdditiveModel, flights: DataFrame, usual: DataFrame
) -> DataFrame:
    """Return each flight's delay probability and the features that raised and lowered it most.

    A feature's contribution is its effect in log-odds minus its mean effect on the baseline flights in
    ``usual``. For an additive model this is the exact Shapley value. If no feature raises the risk, or
    none lowers it, the corresponding pair of columns is null.
    """
    baseline_means = model.transform(usual).agg(*map(avg, model.features)).first()
    contributions = array(
        *(
            col(feature) - (mean or 0)
            for feature, mean in zip(model.features, baseline_means, strict=True)
        )
    )
    highest = array_max("shifts")
    lowest = array_min("shifts")
    top_contributions = {
        "raised_log_odds": when(highest > 0, highest),
        "lowered_log_odds": when(lowest < 0, lowest),
    }

    def lookup_feature_name(contribution_col: str) -> Column:
        return get(
            lit(model.features),
            array_position("shifts", col(contribution_col)).cast("int") - 1,
        )

    return (
        model.transform(flights)
        .withColumn("shifts", contributions)
        .withColumns(top_contributions)
        .select(
            "flight_id",
            _score_to_probability(),
            lookup_feature_name("raised_log_odds").alias("raised_most_by"),
            "raised_log_odds",
            lookup_feature_name("lowered_log_odds").alias("lowered_most_by"),
            "lowered_log_odds",
        )
    )


def backtest_risk(flights: DataFrame) -> DataFrame:
    """Backtest with an expanding window: evaluate each quarter after the first using a model trained on all earlier flights."""
    spark = flights.sparkSession
    quarter_start = col("quarter_start")
    # Partition by quarter so that training and evaluation read only the partitions they need.
    flights = materialize(
        flights.withColumn("quarter_start", trunc("fl_date", "quarter")),
        "quarter_start",
    )
    row_counts = dict(flights.groupBy(quarter_start).count().collect())
    test_quarters = sorted(row_counts)[1:]
    if not test_quarters:
        return create_local_df(spark, [], _BACKTEST_SCHEMA)

    def score_quarter(quarter: date) -> DataFrame:
        model = train_risk_model(flights.where(quarter_start < date_literal(quarter)))
        predictions = model.transform(
            flights.where(quarter_start == date_literal(quarter))
        )
        return predictions.select(
            quarter_start, LABEL, _score_to_probability().alias("score")
        )

    scores = union_all(map_concurrently(spark, score_quarter, test_quarters).values())
    train_counts = [
        (quarter, sum(count for start, count in row_counts.items() if start < quarter))
        for quarter in test_quarters
    ]
    return (
        create_local_df(spark, train_counts, "quarter_start date, train_rows bigint")
        .join(
            compute_classification_metrics(scores, "quarter_start").drop("correlation"),
            "quarter_start",
        )
        .withColumnsRenamed({"flights": "test_rows", "delayed_flights": "delayed_rows"})
    )


def train_delay_model(flights: DataFrame) -> AdditiveModel:
    """Fit asinh-transformed arrival delay by least squares, skipping null and non-finite delays."""
    delay = col("arr_delay")
    return AdditiveModel.fit(
        flights.where(F.abs(delay) < math.inf),
        asinh(delay / _LINEAR_SCALE_MINUTES),
        GAUSSIAN,
    )


def predict_delay_minutes(model: AdditiveModel, flights: DataFrame) -> DataFrame:
    """Return the actual and predicted arrival delay in minutes for each flight."""
    minutes = _LINEAR_SCALE_MINUTES * sinh("score")
    return model.transform(flights).select(
        "flight_id", "arr_delay", minutes.alias("predicted_delay")
    )


def _score_to_probability() -> Column:
    """Convert the log-odds ``score`` column to a probability."""
    return (1 / (1 + exp(-col("score")))).alias("delay_probability")
