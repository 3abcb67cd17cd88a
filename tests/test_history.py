"""Tests for SCD Type 2 lookup history and the dimensions published from it."""

from __future__ import annotations

from hashlib import md5

import pytest
from pyspark.sql.functions import col

from blocktime.operators import dimensions
from blocktime.operators.dimensions import AIRPORTS, DIMENSIONS
from blocktime.plans.lookups import update_history
from blocktime.plans.models import Models
from tests.compare import assert_same_rows, run_reference_sql, values
from tests.conditions import stop_while_writing
from tests.made_up import airport, make_input_df, parse_utc
from tests.odd_inputs import EXTRACT_TIMESTAMPS

FIRST = "2025-01-01"
SECOND = "2025-02-01"
THIRD = "2025-03-01 12:30:00"


def lookup(spark, *rows):
    return make_input_df(spark, "airports_lookup", rows)


def collect_versions(history_df, *columns):
    return values(history_df, *columns, "valid_from", "valid_to", by="valid_from")


def test_tracked_change_creates_version_including_to_and_from_null(spark):
    extracts = [
        airport(1, "QXH", FIRST),
        airport(1, "QXH", SECOND, city=None),
        airport(1, "QXH", THIRD),
    ]
    assert collect_versions(
        dimensions.merge_extracts(None, lookup(spark, *extracts), AIRPORTS), "city"
    ) == [
        ("QXH City", parse_utc(FIRST), parse_utc(SECOND)),
        (None, parse_utc(SECOND), parse_utc(THIRD)),
        ("QXH City", parse_utc(THIRD), None),
    ]


def test_untracked_changes_and_missing_keys_leave_current_version_unchanged(spark):
    extracts = [
        airport(1, "QXH", FIRST),
        airport(2, "QXS", SECOND),
        airport(1, "QXH", THIRD, latitude=9.0),
    ]
    history_df = dimensions.merge_extracts(None, lookup(spark, *extracts), AIRPORTS)
    assert collect_versions(history_df, "airport_code", "latitude") == [
        ("QXH", 1.5, parse_utc(FIRST), None),
        ("QXS", 1.5, parse_utc(SECOND), None),
    ]


def test_version_is_created_when_all_tracked_columns_are_null(spark):
    null_attributes_row = airport(
        1, "QXH", FIRST, name=None, city=None, country=None, timezone=None
    )
    assert collect_versions(
        dimensions.merge_extracts(None, lookup(spark, null_attributes_row), AIRPORTS)
    ) == [(parse_utc(FIRST), None)]


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_incremental_history_matches_full_rebuild(
    spark, warehouse, odd_folder, dimension
):
    extracts_df = Models.over(spark, odd_folder).lookup(dimension)
    for extracted_at in (*EXTRACT_TIMESTAMPS, EXTRACT_TIMESTAMPS[-1]):
        history_df = update_history(
            warehouse,
            extracts_df.where(col("extracted_at") == parse_utc(extracted_at)),
            dimension,
        )
    assert_same_rows(
        history_df, run_reference_sql(f"snapshot_{dimension.name}", odd_folder)
    )


def test_reports_backdated_rows_that_conflict_with_history(spark, warehouse):
    initial_rows = [
        airport(1, "QXH", FIRST, city=None),
        airport(1, "QXH", THIRD, name="Hub"),
        airport(2, "QXS", FIRST),
    ]
    update_history(warehouse, lookup(spark, *initial_rows), AIRPORTS)
    update_history(warehouse, lookup(spark, *initial_rows), AIRPORTS)
    assert "backdated_airports" not in warehouse.stored_names()
    backdated_rows = [
        airport(1, "QXH", SECOND, name="Between"),
        airport(2, "QXS", SECOND),
        airport(3, "QXA", SECOND),
    ]
    assert (
        update_history(warehouse, lookup(spark, *backdated_rows), AIRPORTS).count() == 3
    )
    assert values(warehouse.read("backdated_airports"), "airport_name") == [
        "Between",
        "QXA Field",
    ]
    assert (
        update_history(
            warehouse,
            lookup(spark, *initial_rows, *backdated_rows),
            AIRPORTS,
            rebuild=True,
        ).count()
        == 5
    )


def test_interrupted_write_preserves_history_and_rebuild_resets_it(spark, warehouse):
    update_history(warehouse, lookup(spark, airport(1, "QXH", FIRST)), AIRPORTS)
    renamed_df = lookup(spark, airport(1, "QXH", SECOND, name="Hub"))
    with stop_while_writing(AIRPORTS.history_table):
        update_history(warehouse, renamed_df, AIRPORTS)
    assert collect_versions(warehouse.read(AIRPORTS.history_table)) == [
        (parse_utc(FIRST), None)
    ]
    assert collect_versions(
        update_history(warehouse, renamed_df, AIRPORTS, rebuild=True)
    ) == [(parse_utc(SECOND), None)]


def test_reports_shared_airport_codes_but_not_duplicate_rows(spark, warehouse):
    rows = [
        airport(2, "QXH", name="Second"),
        airport(1, "QXH", name="First"),
        airport(3, "QXS"),
        airport(3, "QXS"),
    ]
    history_df = update_history(warehouse, lookup(spark, *rows), AIRPORTS)
    assert values(history_df, "airport_name") == ["First", "QXS Field"]
    assert values(warehouse.read("shared_airport_codes"), "code", "n_entities") == [
        ("QXH", 2)
    ]


def test_surrogate_key_is_hash_of_code_and_valid_from(spark):
    extracts_df = lookup(
        spark, airport(1, "QXH", FIRST), airport(1, "QXH", THIRD, name="Hub")
    )
    dimension_df = dimensions.publish(
        dimensions.merge_extracts(None, extracts_df, AIRPORTS), AIRPORTS
    )
    assert values(
        dimension_df, "airport_sk", "valid_to", "is_current", by="valid_from"
    ) == [
        (md5(b"QXH-2025-01-01 00:00:00").hexdigest(), parse_utc(THIRD), False),
        (md5(b"QXH-2025-03-01 12:30:00").hexdigest(), parse_utc("9999-12-31"), True),
    ]
