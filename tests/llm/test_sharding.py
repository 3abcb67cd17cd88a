"""Tests for deterministic shuffling and sharding."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from blocktime.llm import queries
from blocktime.llm.sharding import FeistelPermutation, assign_shards, write_shards
from blocktime.session import MIN_SLICE_ROWS
from tests.compare import read_input_rows, get_physical_plan
from tests.conditions import create_isolated_session
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    sort_rows,
    collect_dicts,
    make_edge_case_rows,
    select_sorted_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    actual = permuted_df.withColumn(
        "back", permutation.backward(col("position"))
    ).toArrow()
    assert sorted(actual["position"].to_pylist()) == list(range(size))
    assert actual["back"].to_pylist() == actual["id"].to_pylist()


def test_permutation_spreads_consecutive_ids_over_trillion_row_range(spark):
    permuted_df = spark.range(5000).withColumn(
        "position", FeistelPermutation(10**12 + 1).forward(col("id"))
    )
    assert abs(permuted_df.corr("id", "position")) < 0.05
    assert 0.99e12 < permuted_df.agg(F.max("position")).first()[0] <= 10**12


def test_assigns_unique_positions_to_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "shard", "slot"
    )
    actual = collect_dicts(assign_shards(docs, 4))
    assert_input_preserved(actual, docs, "shard", "slot")
    assert sorted(row["slot"] * 4 + row["shard"] for row in actual) == list(
        range(len(actual))
    )
    assert collect_dicts(assign_shards(docs.limit(0), 4)) == []


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    def get_assignments(session, seed):
        docs = documents(session, [(i * 7, None) for i in range(200)])
        return select_sorted_rows(
            collect_dicts(assign_shards(docs, 5, seed)), "doc_id", "shard", "slot"
        )

    assert (
        get_assignments(spark, 1)
        == get_assignments(
            create_isolated_session(spark, {"spark.sql.shuffle.partitions": 100}), 1
        )
        != get_assignments(spark, 2)
    )


def test_splits_hot_key_across_tasks_without_reassigning_other_rows(spark):
    def run_sharding(session):
        rows = [(i, "a") for i in range(600)] + [(None, "a")] * 1200
        docs = with_conflicting_columns(documents(session, rows), "slice")
        actual = collect_dicts(
            assign_shards(docs, 5).withColumn("task", spark_partition_id())
        )
        assert_input_preserved(actual, docs)
        assert sorted(row["slot"] * 5 + row["shard"] for row in actual) == list(
            range(len(rows))
        )
        hot_rows_per_task = Counter(
            row["task"] for row in actual if row["doc_id"] is None
        )
        return select_sorted_rows(
            (row for row in actual if row["doc_id"] is not None),
            "doc_id",
            "shard",
            "slot",
        ), max(hot_rows_per_task.values())

    conf = {
        MIN_SLICE_ROWS: 4,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
    }
    (sliced_assignments, max_hot_rows_per_task), (baseline_assignments, _) = (
        run_sharding(create_isolated_session(spark, conf)),
        run_sharding(spark),
    )
    assert sliced_assignments == baseline_assignments
    assert max_hot_rows_per_task < 600


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(i, "a") for i in range(90)]), 3),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(30))


def test_shuffled_shards_query_computes_sizes_and_positions_without_python_udfs(
    spark, sample_folder
):
    result_df = queries.shuffled_shards(spark, sample_folder)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_input_rows(sample_folder, "documents")
    }
    actual = collect_dicts(result_df)
    expected = sort_rows(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert select_sorted_rows(actual, "doc_id", "size", "text_crc32") == expected
    assert sorted(row["slot"] * 24 + row["shard"] for row in actual) == list(
        range(len(texts))
    )
