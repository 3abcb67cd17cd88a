"""Tests that queries with a reference SQL statement return the same results as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from blocktime.queries import catalog, reports, sql
from tests.compare import assert_same_rows, run_reference_sql
from tests.conditions import simulate_executor_loss, create_isolated_session

QUERIES = catalog()
SQL_QUERY_NAMES = sorted(QUERIES.keys() & sql.names())

# Queries that use a different execution strategy for large groups or lookup tables.
SPLITTING_QUERIES = [
    "aircraft_timeline_utc",
    "build_fact_as_of",
    "copied_archives",
    "corrected_columns",
    "delay_cascade_chains",
    "feature_leakage",
    "history_trailing_days",
    "origin_hour_density",
    "rebooking_waits",
    "refresh_features_incrementally",
    "route_delay_trends",
    "scan_flight_csv",
    "stream_severe_delay_feed",
    "upsert_corrected_flights",
]
# Queries that read the stored models when given a built warehouse.
STORED_MODEL_QUERIES = [
    *(name for name in SQL_QUERY_NAMES if QUERIES[name].__module__ == reports.__name__),
    "aircraft_timeline_utc",
    "as_of_coverage",
    "build_fact_as_of",
    "cascade_effect",
    "dimension_changes",
    "failing_fact_rows",
    "feature_label_strength",
    "ml_training_features",
    "quality_report",
    "reconcile_layers",
    "route_trailing_delay",
    "upsert_route_months",
    "worst_cascades",
]
# Queries that reuse intermediate results or samples, which must survive executor loss.
TRUNCATED_LINEAGE_QUERIES = [
    "airport_delay_influence",
    "delay_cascade_chains",
    "feature_label_strength",
    "fewest_legs_from_hub",
]
TIMESTAMP_QUERIES = [
    "aircraft_timeline_utc",
    "as_of_coverage",
    "dim_airports",
    "missing_months",
    "upsert_route_months",
]


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query on one input folder. Planning dominates runtime, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name):
        return QUERIES[name](create_isolated_session(spark, {}), folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in sorted({case["name"] for case in cases})
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", TRUNCATED_LINEAGE_QUERIES)
def test_results_are_unchanged_after_executor_loss(cramped_spark, odd_folder, name):
    result_df = QUERIES[name](cramped_spark, odd_folder)
    result_df.collect()
    simulate_executor_loss(cramped_spark)
    assert_same_rows(result_df, run_reference_sql(name, odd_folder))


def test_every_sql_statement_is_used_by_a_query():
    combined_sql = "".join(map(sql.statement, SQL_QUERY_NAMES))
    assert [name for name in sql.names() if f"{name} AS (" not in combined_sql] == []
