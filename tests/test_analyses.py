"""Tests for approximate metrics against exact values, and for aircraft and network analyses on small datasets."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise
from statistics import correlation, fmean

import pytest

from blocktime.functions.frames import create_local_df
from blocktime.operators import aircraft, leakage, network
from blocktime.operators.features import LABEL
from blocktime.operators.profiles import PERCENTILES
from blocktime.operators.separation import compute_classification_metrics
from blocktime.queries import analyses
from tests.compare import run_reference_sql, values
from tests.conditions import create_isolated_session
from tests.made_up import completed, flight, models, parse_utc


def test_approx_percentiles_are_observed_delays_within_rank_tolerance(spark, folder):
    delays_by_group = defaultdict(list)
    for row in run_reference_sql("completed_flights", folder).to_pylist():
        if row["arr_delay"] is not None:
            delays_by_group[
                row["carrier_code"], row["flight_year"], row["flight_month"]
            ].append(row["arr_delay"])

    for row in analyses.approx_delay_percentiles(spark, folder).collect():
        delays = delays_by_group.pop(
            (row.carrier_code, row.flight_year, row.flight_month)
        )
        assert row.flights == len(delays)
        for column, quantile in PERCENTILES.items():
            assert row[column] in delays
            assert (
                sum(delay < row[column] for delay in delays)
                <= (quantile + 0.005) * len(delays) + 1
            )
            assert (
                sum(delay <= row[column] for delay in delays)
                >= (quantile - 0.005) * len(delays) - 1
            )
    assert not delays_by_group


def test_approx_distinct_aircraft_counts_are_within_tolerance(spark, folder):
    tail_numbers_by_group = defaultdict(list)
    for row in run_reference_sql("completed_flights", folder).to_pylist():
        if row["origin"] is not None and row["tail_number"]:
            for period in (f"{row['fl_date']:%Y-%m}", f"{row['fl_date']:%Y}", "all"):
                tail_numbers_by_group[row["origin"], period].append(row["tail_number"])

    for row in analyses.approx_distinct_aircraft(spark, folder).collect():
        tail_numbers = tail_numbers_by_group.pop((row.origin, row.period))
        assert row.flights == len(tail_numbers)
        assert row.aircraft == pytest.approx(len(set(tail_numbers)), rel=0.05, abs=2)
    assert not tail_numbers_by_group


def test_classification_metrics_match_brute_force_across_range_partitions(spark):
    rng = random.Random(11)
    scores = [rng.randrange(40) / 40 for _ in range(400)]
    labels = [rng.random() < score for score in scores]
    samples = list(zip(scores, labels, strict=True))
    concordances = [
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score, label in samples
        if label
        for neg_score, other_label in samples
        if not other_label
    ]

    no_coalesce_spark = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    scored_df = create_local_df(
        no_coalesce_spark,
        [(1, *sample) for sample in samples],
        f"model int, score double, {LABEL} boolean",
    )
    [metrics] = compute_classification_metrics(scored_df, "model").collect()
    assert metrics.auc == pytest.approx(fmean(concordances))
    assert metrics.correlation == pytest.approx(correlation(scores, labels))
    assert metrics.brier == pytest.approx(
        fmean((score - label) ** 2 for score, label in samples)
    )


def test_timeline_orders_legs_across_midnight_and_time_zones(spark):
    legs = [
        flight(1, "2025-03-03", crsdeptime=2330, deptime=15, depdelay=45),
        flight(2, "2025-03-04", crsdeptime=900, origin="QXS", dest="QXH"),
    ]
    timeline_df = aircraft.build_aircraft_timeline(models(spark, legs).star())
    assert values(
        timeline_df,
        "departed_at",
        "prev_flight_id",
        "ground_minutes",
        "connected",
        by="flight_id",
    ) == [
        (parse_utc("2025-03-04 06:15"), 2, 105, True),
        (parse_utc("2025-03-04 03:30"), None, None, None),
    ]


def test_detects_feature_leakage_when_previous_flight_has_not_arrived(spark):
    departure_times = [800, 845, 2000]
    flights = [
        flight(flight_id, crsdeptime=time, deptime=time)
        for flight_id, time in enumerate(departure_times)
    ]
    leakage_df = leakage.feature_leakage(models(spark, flights).star())
    assert values(leakage_df, *leakage_df.columns) == [
        ("carrier_90d_avg_delay", 2, 1, 15),
        ("origin_hourly_avg_delay_30d", 1, 0, None),
        ("prev_flight_arr_delay", 2, 1, 15),
        ("route_90d_avg_delay", 2, 1, 15),
    ]


def test_shortest_paths_follow_directed_routes_to_any_depth_within_each_month(spark):
    stops = ["QXH", *"ABCDEFG"]
    flights = [
        flight(0, origin=origin, dest=dest)
        for origin, dest in [*pairwise(stops), ("UP", "QXH"), ("G", "A")]
    ]
    paths_df = network.compute_shortest_paths(
        completed(spark, [*flights, flight(0, "2025-04-01", origin="A", dest="B")]),
        "QXH",
    )
    assert set(values(paths_df, "flight_month", "airport_code", "legs")) == {
        *((3, stop, hops) for hops, stop in enumerate(stops)),
        (3, "UP", None),
        (4, "A", None),
        (4, "B", None),
    }


def test_delay_pagerank_ranks_upstream_airports_highest_and_sums_to_one(spark):
    flights = [
        flight(0, origin=origin, dest=dest, arrdelay=30)
        for origin, dest in ["AB", "BC", "AC"]
    ]
    scores = values(
        network.compute_delay_pagerank(completed(spark, flights)),
        "score",
        by="airport_code",
    )
    assert scores == sorted(scores, reverse=True)
    assert sum(scores) == pytest.approx(1)
