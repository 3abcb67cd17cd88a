"""Train models on historical flights and score later flights.

``folder`` is either a built warehouse, whose feature table is read, or a folder of bronze inputs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blocktime.learning import airports, delays
from blocktime.learning.additive import AdditiveModel
from blocktime.plans.models import open_models
from blocktime.storage.table import Table
from blocktime.storage.warehouse import Warehouse

FIRST_SCORED_DATE = date(2026, 1, 1)

_DELAY_MODEL_TABLE = "delay_model"


def _load_examples(spark: SparkSession, folder: str) -> DataFrame:
    return open_models(spark, folder).enriched(*delays.EXAMPLE_COLUMNS)


def _split(
    spark: SparkSession, folder: str, since: date
) -> tuple[DataFrame, DataFrame]:
    """Split flights into training (before ``since``) and scoring sets, materialized once for repeated scans."""
    flights_df = open_models(spark, folder).enriched_once(*delays.EXAMPLE_COLUMNS)
    return flights_df.where(col("fl_date") < since), flights_df.where(
        col("fl_date") >= since
    )


def _load_stored_model(model_table: Table, since: date) -> AdditiveModel | None:
    """Load the stored model, or return ``None`` if it is missing or its training cutoff is after ``since``."""
    if model_table.exists() and model_table.read().first().trained_before <= since:
        return AdditiveModel.from_table(model_table.read())
    return None


def predict_delay_15plus(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    since: date = FIRST_SCORED_DATE,
    retrain: bool = False,
) -> DataFrame:
    """Predict the probability that each flight on or after ``since`` arrives 15 or more minutes late.

    The model is trained on earlier flights and saved to the warehouse. A stored model is reused for later
    loads, unless ``retrain`` is set or its training period overlaps the dates to be scored.
    """
    model_table = Warehouse(spark, location).table(_DELAY_MODEL_TABLE)
    if not retrain and (model := _load_stored_model(model_table, since)):
        return delays.predict_risk(
            model,
            open_models(spark, folder).enriched_since(since, *delays.EXAMPLE_COLUMNS),
        )
    train_df, scoring_df = _split(spark, folder, since)
    model = delays.train_risk_model(train_df)
    model_table.replace(model.as_table(spark).withColumn("trained_before", lit(since)))
    return delays.predict_risk(model, scoring_df)


def explain_delay_predictions(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    since: date = FIRST_SCORED_DATE,
) -> DataFrame:
    """Return each scored flight's delay probability with its top positive and negative feature contributions.

    Uses the warehouse's stored model if :func:`predict_delay_15plus` would score with it.
    """
    train_df, scoring_df = _split(spark, folder, since)
    model = _load_stored_model(
        Warehouse(spark, location).table(_DELAY_MODEL_TABLE), since
    ) or delays.train_risk_model(train_df)
    return delays.explain_risk(model, scoring_df, usual=train_df)


def predict_arrival_minutes(
    spark: SparkSession, folder: str, since: date = FIRST_SCORED_DATE
) -> DataFrame:
    """Predict the arrival delay of each flight on or after ``since``, using a model trained on earlier flights."""
    train_df, scoring_df = _split(spark, folder, since)
    return delays.predict_delay_minutes(delays.train_delay_model(train_df), scoring_df)


def backtest_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the delay model: for each quarter, train on earlier flights and evaluate on that quarter."""
    return delays.backtest_risk(_load_examples(spark, folder))


def cluster_airport_congestion(
    spark: SparkSession, folder: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster high-traffic airports by their time-of-day departure delay profile."""
    return airports.cluster_profiles(
        airports.build_congestion_profiles(open_models(spark, folder).completed()),
        num_clusters,
    )
