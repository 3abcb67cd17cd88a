"""Tests for physical plan properties that only affect performance at scale."""

from __future__ import annotations

import re
from datetime import date
from unittest import mock

import pytest

from blocktime.operators import dimensions, facts, quality, reports
from blocktime.plans.models import Models, StoredModels
from blocktime.session import MIN_SLICE_ROWS
from tests.compare import get_physical_plan
from tests.conditions import create_isolated_session


@pytest.fixture(scope="module")
def models(spark, odd_folder):
    """Return the models in a session with automatic broadcast joins disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 10_000,
    }
    return Models.over(create_isolated_session(spark, settings), odd_folder)


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_kpi_query_prunes_columns_and_pushes_down_filters(models):
    plan = get_physical_plan(reports.compute_kpis(models.star()))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "flightdate",
        "reporting_airline",
        "arrdelay",
        "cancelled",
        "diverted",
    ]
    assert "EqualTo(cancelled,0.0)" in plan
    assert "IsNotNull(flightdate)" in plan


def test_window_features_use_four_shuffles_and_four_sorts(models):
    plan = get_physical_plan(models.enriched())
    assert count_shuffles(plan) == plan.count("Sort [") == 4
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("fact", [facts.fact, facts.fact_as_of])
def test_surrogate_key_joins_add_no_shuffle(models, fact):
    plan = get_physical_plan(fact(models.enriched(), models.published))
    assert count_shuffles(plan) == 4
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 3


def test_fact_prunes_unused_columns_with_sliced_windows(spark, odd_folder):
    session = create_isolated_session(
        spark, {MIN_SLICE_ROWS: 4, "spark.sql.maxMetadataStringLength": 10_000}
    )
    plan = get_physical_plan(Models.over(session, odd_folder).fact())
    assert "_slice" in plan
    assert "quarter" not in plan


def test_mart_partially_aggregates_before_shuffle(models):
    plan_lines = get_physical_plan(models.carrier_mart()).splitlines()
    [scan_index] = [i for i, line in enumerate(plan_lines) if "flights_raw" in line]
    next_operator = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Exchange|Aggregate|Join", line)
    )
    assert "partial_count" in next_operator


def test_month_filter_prunes_fact_partitions(built_warehouse):
    plan = get_physical_plan(
        reports.compute_kpis(
            StoredModels(built_warehouse).star().selected(months=[6, 7])
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*flight_month#\d+ IN \(6,7\)", plan)


def test_top_n_ranking_avoids_full_sort(models):
    assert "TakeOrderedAndProject(limit=5" in get_physical_plan(
        reports.get_top_delayed_routes(models.star())
    )


def test_enriched_since_prunes_earlier_feature_partitions(built_warehouse):
    stored_models = StoredModels(built_warehouse)
    recent_df = stored_models.enriched_since(date(2025, 6, 15), "flight_id")
    assert re.search(
        r"PartitionFilters: \[[^]]*fl_month#\d+ >= 2025-06-01",
        get_physical_plan(recent_df),
    )
    assert (
        recent_df.count()
        == stored_models.enriched().where("fl_date >= '2025-06-15'").count()
        > 0
    )


def test_origin_filter_is_applied_at_scan(models):
    plan_lines = get_physical_plan(
        reports.find_severe_delays(models.star(), "QXH")
    ).splitlines()
    [scan_index] = [i for i, line in enumerate(plan_lines) if "flights_raw" in line]
    assert "= QXH" in plan_lines[scan_index - 1]


def test_quality_checks_compute_each_dimension_history_once(models):
    with mock.patch.object(
        dimensions, "merge_extracts", side_effect=dimensions.merge_extracts
    ) as merge_spy:
        results_df = quality.run_checks(
            models.gold({check.column for check in quality.WAREHOUSE_CHECKS})
        )
    assert merge_spy.call_count == 2
    assert "_lookup.parquet" not in get_physical_plan(results_df)
