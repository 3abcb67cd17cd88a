"""Tests that windows and joins distribute skewed keys across tasks without changing results."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql.functions import lag, spark_partition_id

from blocktime.functions.frames import create_local_df
from blocktime.operators import aircraft
from blocktime.operators.joins import LookupTable, join_null_safe
from blocktime.operators.slices import WindowOrdering, plan_slices
from blocktime.queries import catalog
from blocktime.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from tests.compare import assert_same_rows, get_physical_plan, run_reference_sql, values
from tests.conditions import create_isolated_session
from tests.made_up import completed, flight

NUM_ROWS = 60_000
SLICE_ROWS = 3_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and day, and another third have a null key."""
    settings = {
        MIN_SLICE_ROWS: SLICE_ROWS,
        MAX_BROADCAST_BYTES: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return (
        create_isolated_session(spark, settings)
        .range(NUM_ROWS)
        .selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 100) END AS key",
            "IF(id % 3 = 0, 1, nullif(pmod(hash(id), 9), 0)) AS day",
            "pmod(hash(id, 1), 100) AS value",
        )
    )


@pytest.mark.parametrize("reach", [1, 90, 1_500])
def test_sliced_window_matches_unsliced_window(skewed, reach):
    ordering = WindowOrdering(("key",), ("day", "id"), reach)
    [slices] = plan_slices(skewed, ordering)
    assert slices.cuts is not None
    sliced_df = slices.with_columns(
        skewed, {"earlier": lag("id", reach).over(slices.window)}
    )
    assert_same_rows(
        sliced_df, skewed.withColumn("earlier", lag("id", reach).over(ordering.window))
    )


def test_slices_are_balanced_and_replicate_few_rows(skewed):
    [slices] = plan_slices(skewed, WindowOrdering(("key",), ("day", "id"), 30))
    slice_sizes = values(
        slices.spread(skewed).groupBy(*slices.partition).count(), "count"
    )
    assert max(slice_sizes) < 1.25 * SLICE_ROWS
    assert sum(slice_sizes) < 1.05 * NUM_ROWS


def test_hot_key_slices_are_assigned_to_distinct_partitions(skewed):
    [slices] = plan_slices(skewed, WindowOrdering(("key",), ("day", "id"), 30))
    hot_key_df = (
        slices.spread(skewed)
        .withColumn("task", spark_partition_id())
        .where("key = 'hot'")
    )
    assert (
        len(set(values(hot_key_df, "task")))
        == len(set(values(hot_key_df, "_slice")))
        > 1
    )


@pytest.mark.parametrize("row_count", [10**9, 10**12])
def test_task_count_scales_at_two_million_rows_per_task(skewed, row_count):
    [slices] = plan_slices(
        skewed, WindowOrdering(("key",), ("day", "id"), 30), row_count=row_count
    )
    assert slices.tasks == row_count / 2_000_000


@mock.patch("blocktime.operators.slices._MAX_COARSE_SLICES", 7)
def test_two_level_slicing_is_balanced_and_matches_unsliced_window(skewed):
    ordering = WindowOrdering(("key",), ("day", "id"), 90)
    [slices] = plan_slices(skewed, ordering)
    assert slices.most_cuts and slices.most_finer
    assert (
        max(values(slices.spread(skewed).groupBy(*slices.partition).count(), "count"))
        < 1.25 * SLICE_ROWS
    )
    sliced_df = slices.with_columns(
        skewed, {"earlier": lag("id", 90).over(slices.window)}
    )
    assert_same_rows(
        sliced_df, skewed.withColumn("earlier", lag("id", 90).over(ordering.window))
    )


@pytest.mark.parametrize("name", ["enrich_flights", "delay_cascade_chains"])
@mock.patch("blocktime.operators.slices._MAX_COARSE_SLICES", 40)
def test_two_level_slicing_matches_reference_sql(cramped_spark, odd_folder, name):
    assert_same_rows(
        catalog()[name](cramped_spark, odd_folder), run_reference_sql(name, odd_folder)
    )


def test_small_groups_are_not_sliced(skewed):
    [slices] = plan_slices(skewed, WindowOrdering(("value",), ("id",), 1))
    assert slices.cuts is None


def test_delay_chain_is_traced_across_slices(cramped_spark):
    legs = [
        flight(i, arrdelay=20, lateaircraftdelay=0 if i == 70 else 5)
        for i in range(100)
    ]
    chains_df = aircraft.trace_delay_chains(completed(cramped_spark, legs))
    assert values(
        chains_df,
        "root_flight_id",
        "depth",
        "chain_flights",
        "chain_minutes",
        by="flight_id",
    ) == [
        *((0, depth, 70, 1400) for depth in range(70)),
        *((70, depth, 30, 600) for depth in range(30)),
    ]


def labels(spark, length):
    return create_local_df(
        spark,
        [(key, "x" * length) for key in ("hot", None, "7", "unused")],
        "key string, label string",
    )


@pytest.mark.parametrize(
    ("length", "join"),
    [(1, "BroadcastHash"), (100, "ShuffledHash"), (1_000, "SortMerge")],
)
def test_join_strategy_depends_on_lookup_size_in_bytes(skewed, length, join):
    lookup = LookupTable.of(labels(skewed.sparkSession, length).limit(1), ["key"])
    assert (
        re.search(r"(\w+)Join", get_physical_plan(lookup.attach(skewed, salt_by="id")))[
            1
        ]
        == join
    )


@pytest.mark.parametrize("length", [100, 1_000])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how, length):
    lookup_df = labels(skewed.sparkSession, length)
    salted_df = LookupTable.of(lookup_df, ["key"]).attach(skewed, how, salt_by="id")
    assert_same_rows(salted_df, join_null_safe(skewed, lookup_df, ["key"], how))


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    joined_df = LookupTable.of(labels(skewed.sparkSession, 100), ["key"]).attach(
        skewed, salt_by="id"
    )
    key_partitions_df = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).distinct()
    assert key_partitions_df.where("key = 'hot'").count() >= 3
