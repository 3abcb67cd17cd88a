"""Tests for the delay models, evaluated on held-out flights, and for airport clustering."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, lit, rand

from blocktime.learning import airports, delays
from blocktime.learning.additive import BINOMIAL, INPUT_COLUMNS, AdditiveModel, Curve
from blocktime.operators import features
from blocktime.operators.features import LABEL
from blocktime.queries import predictions
from blocktime.queries.predictions import FIRST_SCORED_DATE
from tests import odd_inputs
from tests.compare import assert_same_rows, run_reference_sql, values
from tests.made_up import completed, write_input_files, flight


def compute_roc_auc(scores, labels):
    """Return ROC AUC: the fraction of (delayed, non-delayed) flight pairs that the scores rank correctly."""
    signs = np.sign(
        np.subtract.outer(scores[labels].to_numpy(), scores[~labels].to_numpy())
    )
    return (signs.mean() + 1) / 2


def split_train_test(folder):
    flights_pdf = run_reference_sql("completed_flights", folder).to_pandas()
    return (
        flights_pdf[flights_pdf.fl_date < FIRST_SCORED_DATE],
        flights_pdf[flights_pdf.fl_date >= FIRST_SCORED_DATE],
    )


def test_model_inputs_exclude_post_departure_columns():
    schedule_columns = {
        "crs_dep_time",
        "distance",
        "day_of_week",
        "carrier_code",
        "origin",
    }
    assert set(INPUT_COLUMNS) <= {*schedule_columns, *features.FEATURES}


def test_risk_model_meets_holdout_auc_threshold_and_is_reused_once_saved(
    spark, warehouse, sample_folder
):
    first_result = predictions.predict_delay_15plus(
        spark, sample_folder, warehouse.root
    ).toArrow()
    scored_pdf = first_result.to_pandas()
    assert sorted(scored_pdf.flight_id) == sorted(
        split_train_test(sample_folder)[1].flight_id
    )
    assert compute_roc_auc(scored_pdf.delay_probability, scored_pdf[LABEL]) >= 0.6
    assert scored_pdf.delay_probability.mean() == pytest.approx(
        scored_pdf[LABEL].mean(), abs=0.05
    )

    assert_same_rows(
        predictions.predict_delay_15plus(spark, sample_folder, warehouse.root),
        first_result,
    )
    assert warehouse.table("delay_model").version() == 1


def test_saved_model_is_not_reused_to_score_its_training_period(
    spark, warehouse, tmp_path
):
    folder = write_input_files(
        tmp_path / "inputs",
        flights_raw=[flight(1, "2025-03-03"), flight(2, "2025-09-09")],
    )
    for cutoff_date in (date(2026, 1, 1), date(2025, 6, 1), date(2025, 9, 1)):
        predictions.predict_delay_15plus(spark, folder, warehouse.root, cutoff_date)
    assert set(values(warehouse.read("delay_model"), "trained_before")) == {
        date(2025, 6, 1)
    }


def test_explanations_use_saved_model_even_if_training_data_changes(
    spark, warehouse, built_warehouse, tmp_path
):
    predictions.predict_delay_15plus(spark, built_warehouse.root, warehouse.root)
    folder = write_input_files(
        tmp_path / "inputs", flights_raw=[flight(1), flight(2, "2026-02-02")]
    )
    scored_df = predictions.predict_delay_15plus(spark, folder, warehouse.root).drop(
        LABEL
    )
    assert_same_rows(
        predictions.explain_delay_predictions(spark, folder, warehouse.root).select(
            scored_df.columns
        ),
        scored_df,
    )


def test_delay_regression_beats_training_mean_baseline(spark, sample_folder):
    scored_pdf = (
        predictions.predict_arrival_minutes(spark, sample_folder)
        .toArrow()
        .to_pandas()
        .dropna(subset="arr_delay")
    )
    baseline = split_train_test(sample_folder)[0].arr_delay.mean()
    assert (scored_pdf.predicted_delay - scored_pdf.arr_delay).abs().mean() < (
        baseline - scored_pdf.arr_delay
    ).abs().mean()
    assert scored_pdf.predicted_delay.rank().corr(scored_pdf.arr_delay.rank()) >= 0.1


@pytest.mark.parametrize("inputs", ["odd_folder", "empty_folder"])
def test_every_holdout_flight_has_finite_prediction(request, spark, inputs):
    folder = request.getfixturevalue(inputs)
    holdout_ids = sorted(split_train_test(folder)[1].flight_id)
    probabilities = dict(
        values(
            predictions.explain_delay_predictions(spark, folder),
            "flight_id",
            "delay_probability",
        )
    )
    predicted_delays = dict(
        values(
            predictions.predict_arrival_minutes(spark, folder),
            "flight_id",
            "predicted_delay",
        )
    )
    assert list(probabilities) == list(predicted_delays) == holdout_ids
    assert all(0 < probability < 1 for probability in probabilities.values())
    assert all(map(math.isfinite, predicted_delays.values()))


def test_flight_outcome_does_not_leak_into_its_prediction(spark, tmp_path):
    def predict_last_flight(delay_minutes):
        last_flight = flight(
            10**6,
            "2026-12-24",
            reporting_airline="unseen",
            depdelay=delay_minutes,
            arrdelay=delay_minutes,
        )
        folder = write_input_files(
            tmp_path / str(delay_minutes),
            flights_raw=[*odd_inputs.flights(300), last_flight],
        )
        return values(
            predictions.predict_delay_15plus(spark, folder),
            "delay_probability",
            by="flight_id",
        )[-1]

    assert predict_last_flight(0) == pytest.approx(predict_last_flight(600))


def test_model_trained_without_delayed_flights_predicts_low_risk(spark):
    flights_df = features.enrich(completed(spark, map(flight, range(8))))
    probabilities = values(
        delays.predict_risk(delays.train_risk_model(flights_df), flights_df),
        "delay_probability",
    )
    assert probabilities == pytest.approx([0.1] * 8)


def test_fit_recovers_true_log_odds(spark):
    flights_df = spark.range(200_000).withColumns(
        dict.fromkeys(INPUT_COLUMNS, lit(0)) | {"share": rand(1)}
    )
    flights_df = flights_df.withColumns(
        {"crs_dep_time": 500 + 1900 * col("share"), "log_odds": col("share") - 2}
    )
    is_delayed = rand(20) < 1 / (1 + exp(-col("log_odds")))
    scored_df = AdditiveModel.fit(flights_df, is_delayed, BINOMIAL).transform(
        flights_df
    )
    assert scored_df.where("abs(score - log_odds) > 0.05").isEmpty()


def test_explanation_lists_top_feature_contributions_relative_to_baseline(spark):
    model = AdditiveModel(
        -1.0,
        {Curve("distance", (0, 1000)): [2.0], Curve("crs_dep_time", (0, 2000)): [-1.0]},
    )
    flights_df = completed(
        spark,
        [
            flight(1, distance=5000, crsdeptime=2000),
            flight(2, distance=None, crsdeptime=0),
        ],
    )
    explanations_df = delays.explain_risk(model, flights_df, usual=flights_df)
    assert values(explanations_df, *explanations_df.columns) == [
        (1, 0.5, "distance", 1.0, "crs_dep_time", -0.5),
        (2, pytest.approx(1 / (1 + math.e)), "crs_dep_time", 0.5, "distance", -1.0),
    ]


def test_quarterly_backtest_uses_expanding_training_window(spark, sample_folder):
    flights_pdf = run_reference_sql("completed_flights", sample_folder).to_pandas()
    quarters = flights_pdf.fl_date.map(
        lambda day: date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
    )
    results = predictions.backtest_delay_model(spark, sample_folder).collect()
    assert sorted(row.quarter_start for row in results) == sorted(set(quarters))[1:]
    for row in results:
        holdout_pdf = flights_pdf[quarters == row.quarter_start]
        assert row.train_rows == (quarters < row.quarter_start).sum()
        assert (row.test_rows, row.delayed_rows) == (
            len(holdout_pdf),
            (holdout_pdf.arr_delay >= 15).sum(),
        )
        delay_rate = row.delayed_rows / row.test_rows
        assert row.auc >= 0.57
        assert row.brier < delay_rate * (1 - delay_rate)


def test_backtest_is_empty_for_single_quarter(spark, tmp_path):
    assert predictions.backtest_delay_model(
        spark, write_input_files(tmp_path, flights_raw=[flight(1)])
    ).isEmpty()


def test_airports_with_same_peak_delay_time_share_cluster(spark):
    rng = random.Random(5)
    dep_times = [959, 1000, 1400, 1800]
    flights = [
        flight(
            0,
            origin=f"{peak}-{i}",
            crsdeptime=dep_time,
            depdelay=15 * (dep_time == peak or rng.random() < 0.1),
        )
        for peak in dep_times
        for i in range(5)
        for dep_time in dep_times * 25
    ]
    clustered_df = airports.cluster_profiles(
        airports.build_congestion_profiles(completed(spark, flights))
    )
    peak_cluster_pairs = {
        (origin.partition("-")[0], cluster)
        for origin, cluster in values(clustered_df, "origin", "cluster_id")
    }
    assert sorted(cluster for _, cluster in peak_cluster_pairs) == [0, 1, 2, 3]


def test_four_clusters_meet_explained_variance_threshold(spark, sample_folder):
    clustered_pdf = (
        predictions.cluster_airport_congestion(spark, sample_folder)
        .toArrow()
        .to_pandas()
    )
    delay_rates = clustered_pdf[list(airports.TIME_OF_DAY_BANDS)]
    centroids = delay_rates.groupby(clustered_pdf.cluster_id).transform("mean")
    assert set(clustered_pdf.cluster_id) == {0, 1, 2, 3}
    assert (
        np.square(delay_rates - centroids).sum().sum()
        <= 0.65 * np.square(delay_rates - delay_rates.mean()).sum().sum()
    )


def test_empty_time_band_is_imputed_with_overall_airport_delay_rate(spark, tmp_path):
    hub_flights = [
        flight(i, crsdeptime=800 + 1200 * (i < 25), depdelay=15 * (i < 25))
        for i in range(100)
    ]
    folder = write_input_files(
        tmp_path,
        flights_raw=[*hub_flights, *(flight(100 + i, origin="QXS") for i in range(99))],
    )
    assert predictions.cluster_airport_congestion(spark, folder).collect() == [
        ("QXH", 100, 0, 0.25, 0.25, 1, 0)
    ]


def test_empty_input_produces_no_clusters(spark, empty_folder):
    assert predictions.cluster_airport_congestion(spark, empty_folder).isEmpty()
