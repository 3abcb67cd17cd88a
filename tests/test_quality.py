"""Tests for data quality checks and their effect on run status."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from blocktime.functions.frames import create_local_df
from blocktime.operators import quality
from blocktime.operators.quality import Check
from blocktime.plans.models import BRONZE_TABLES, FACT_TABLE
from blocktime.plans.runs import JobRun
from blocktime.queries import audits
from tests.compare import assert_same_rows, read_input_rows, run_reference_sql, values
from tests.conditions import create_isolated_session


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        (1, "a", -1.0),
        (2, "a", 0.0),
        (3, "a", None),
        (4, "b", 9.0),
        (5, None, -2.0),
        (6, None, 1.0),
    ]
    return create_local_df(spark, records, "id int, code string, minutes double")


def test_unique_check_reports_each_duplicate_value_once_and_ignores_nulls(rows):
    assert quality.find_duplicate_values(rows, "code").collect() == [("a", 3)]


def test_all_checks_run_despite_failures(rows):
    checks = [
        Check("rows", "absent", "not_null"),
        Check("rows", "code", "not_null", "warn"),
        Check("rows", "code", "unique"),
        Check("rows", "id", "unique"),
        Check("rows", "minutes", "accepted_range", max_value=1),
    ]
    assert values(
        quality.run_checks(lambda _: rows, checks),
        "column_name",
        "check_name",
        "failures",
        "status",
    ) == [
        ("absent", "not_null", None, "fail"),
        ("code", "not_null", 2, "warn"),
        ("code", "unique", 1, "fail"),
        ("id", "unique", 0, "pass"),
        ("minutes", "accepted_range", 3, "fail"),
    ]


def test_missing_table_does_not_block_other_checks(warehouse, rows):
    warehouse.store("dim_airports", rows)
    keys = [
        (table, "code") for table in ("dim_airports", "dim_carriers", "no_such_table")
    ]
    results_df = quality.run_checks(
        warehouse.read, [Check(*key, "unique") for key in keys]
    )
    assert values(results_df, "failures", "status", by="table_name") == [
        (1, "fail"),
        (None, "fail"),
        (None, "fail"),
    ]
    assert quality.find_duplicate_keys(warehouse.read, keys).collect() == [
        ("dim_airports", "code", "a", 3)
    ]


def test_failing_rows_are_listed_once_per_failed_check(rows):
    checks = [
        Check("rows", "code", "not_null"),
        Check("rows", "minutes", "accepted_range"),
    ]
    failures = values(
        quality.find_failing_rows(rows, "id", checks), "id", "column_name", "bad_value"
    )
    assert failures == [
        (1, "minutes", -1),
        (5, "code", None),
        (5, "minutes", -2),
        (6, "code", None),
    ]


@pytest.mark.parametrize(
    ("severity", "status", "alerts_sent"),
    [("warn", "succeeded", 0), ("error", "failed", 1)],
)
def test_only_error_severity_fails_run(warehouse, rows, severity, status, alerts_sent):
    alerts = []
    run = JobRun(warehouse, "checks", alert=alerts.append)
    run.finish_with_tests(lambda _: rows, [Check("rows", "code", "not_null", severity)])
    assert values(warehouse.read("run_log"), "status") == [status]
    assert values(warehouse.read("test_results"), "failures") == [2]
    assert len(alerts) == alerts_sent


def test_unknown_check_type_raises_on_construction():
    with pytest.raises(ValueError, match="positive"):
        Check("rows", "minutes", "positive")


def test_quality_report_checks_stored_warehouse_tables(spark, warehouse):
    warehouse.store(
        FACT_TABLE,
        create_local_df(
            spark,
            [(2025, 3, -1.0)],
            "flight_year int, flight_month int, distance double",
        ),
    )
    report_df = audits.quality_report(
        spark, warehouse.root, checks=[Check(FACT_TABLE, "distance", "accepted_range")]
    )
    assert values(report_df, "failures") == [1]


def test_bronze_review_stores_previews_and_row_counts(spark, warehouse, odd_folder):
    audits.review_bronze_tables(spark, odd_folder, warehouse.root)
    assert values(warehouse.read("bronze_previews"), "table_name") == sorted(
        BRONZE_TABLES * 3
    )
    assert_same_rows(
        warehouse.read("bronze_row_counts"),
        run_reference_sql("source_row_counts", odd_folder),
    )


def test_preview_returns_numbered_json_rows_with_utc_timestamps(
    spark, odd_folder, empty_folder
):
    non_utc_session = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}
    )
    previews = audits.preview_tables(
        non_utc_session, odd_folder, ["carriers_lookup", "dim_airports"], rows=2
    ).collect()
    assert [row.row_no for row in sorted(previews)] == [1, 2, 3, 1, 2]
    source_rows = read_input_rows(odd_folder, "carriers_lookup")
    for row in (
        json.loads(preview.row_json)
        for preview in previews
        if preview.table_name == "carriers_lookup"
    ):
        assert row["extracted_at"].endswith("Z")
        assert (
            row | {"extracted_at": datetime.fromisoformat(row["extracted_at"])}
            in source_rows
        )
    assert audits.preview_tables(spark, empty_folder).isEmpty()
