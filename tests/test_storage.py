"""Tables whose writes are all-or-nothing, and the shared scratch folder."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from blocktime.concurrency import run_concurrently
from blocktime.functions.frames import create_local_df
from blocktime.storage import scratch
from blocktime.storage.folder import HadoopFolder
from blocktime.storage.table import BatchId, Table
from blocktime.storage.warehouse import Warehouse
from tests.compare import values
from tests.conditions import stop_while_writing


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a folder" / "totals"), partition_by=["month"])


@pytest.fixture
def totals(spark):
    return lambda *rows: create_local_df(spark, rows, "month int, total bigint")


def stored(table):
    return values(table.read(), "month", "total")


def add_up(rows):
    return rows.groupBy("month").agg(F.sum("total").alias("total"))


def test_a_table_exists_from_its_first_write_even_without_rows(table, totals):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(totals())
    assert table.read().dtypes == [("month", "int"), ("total", "bigint")]
    assert stored(table) == []


def test_a_table_can_be_replaced_from_itself_without_disturbing_a_reader(table, totals):
    reader = table.replace(totals((1, 5), (2, 6)))
    table.replace(table.read().where("month = 2"))
    assert stored(table) == [(2, 6)]
    assert reader.count() == 2


def test_a_stopped_write_is_invisible_and_its_files_are_listed_as_unused(table, totals):
    table.append(totals((1, 5)))
    with stop_while_writing("totals"):
        table.append(totals((1, 6)))
    assert stored(table) == [(1, 5)]
    [unused] = table.unused_folders()
    assert values(table.spark.read.parquet(unused), "total") == [6]


def test_each_batch_of_each_source_is_written_once(table, totals):
    for total, batch in enumerate(
        [
            BatchId("a", 0),
            BatchId("a", 1),
            BatchId("a", 1),
            BatchId("a", 0),
            BatchId("b", 0),
        ]
    ):
        table.append(totals((1, total)), batch)
    assert stored(table) == [(1, 0), (1, 1), (1, 4)]


def test_a_merge_reads_and_rewrites_only_the_partitions_that_it_touches(table, totals):
    table.replace(totals((None, 1), (1, 2), (2, 3)))
    changes = totals((None, 10), (2, 10), (3, 10))
    assert values(table.partitions_of(changes), "month") == [None, 2]
    before = set(table.read().inputFiles())
    table.merge(changes, add_up, BatchId("load"))
    assert stored(table) == [(None, 11), (1, 2), (2, 13), (3, 10)]
    assert [
        Path(path).parent.name for path in before & set(table.read().inputFiles())
    ] == ["month=1"]


def test_compacting_changes_no_row_and_leaves_tidy_partitions_and_the_last_write_alone(
    table, totals
):
    for number, month in enumerate([2, None, None, 1, 1, 1]):
        table.append(totals((month, number)), BatchId("stream", number))
    rows = stored(table)
    files = set(table.read().inputFiles())
    with stop_while_writing("totals"):
        table.compact()
    table.compact()

    assert stored(table) == rows
    assert len(table.read().inputFiles()) == 4
    assert sorted(
        Path(path).parent.name for path in files & set(table.read().inputFiles())
    ) == ["month=1", "month=2"]
    assert table.newest_rows().collect() == [(1, 5)]
    assert table.has(BatchId("stream", 5))


@pytest.mark.parametrize(("large_bytes", "files"), [(1024**2, 2), (1, 4)])
def test_appends_compact_small_folders_now_and_then_but_never_large_ones(
    table, totals, large_bytes, files
):
    with mock.patch.multiple(
        "blocktime.storage.table", _COMPACT_EVERY=4, _LARGE_FOLDER_BYTES=large_bytes
    ):
        added = [table.append(totals((1, number))).collect() for number in range(4)]
    assert added == [[row] for row in stored(table)]
    assert len(table.read().inputFiles()) == files


def test_a_table_either_feeds_streams_or_is_compacted(spark, table, totals, tmp_path):
    followed = Table(spark, str(tmp_path / "followed"), feeds_streams=True)
    for number in range(3):
        followed.append(totals((1, number)))
    followed.compact()
    assert followed.version() == 3
    with pytest.raises(ValueError, match="twice"):
        table.stream(lambda: spark.readStream)


def test_rows_of_another_schema_cannot_be_appended(table, totals):
    table.append(totals((1, 5)))
    with pytest.raises(ValueError, match="total"):
        table.append(totals((1, 5)).withColumn("total", lit("five")))


def test_linked_data_is_read_where_it_lies_and_never_written(table, totals, tmp_path):
    outside = tmp_path / "outside"
    totals((1, 5)).drop("total").write.parquet(str(outside))
    files = set(outside.iterdir())
    table.link(str(outside), {"month": "int", "total": "bigint"})
    table.append(totals((2, 6)))
    assert stored(table) == [(1, None), (2, 6)]
    assert table.newest_rows().collect() == [(2, 6)]
    assert set(outside.iterdir()) == files


def test_a_registered_table_is_read_by_name_from_any_session_and_changes_when_registered_again(
    table, totals
):
    def registered():
        return values(
            table.spark.newSession().table("monthly_totals"), "month", "total"
        )

    table.replace(totals((None, 1), (1, 5)))
    table.register("monthly_totals")
    table.replace(totals())
    assert registered() == [(None, 1), (1, 5)]
    table.register("monthly_totals")
    assert registered() == []


def test_a_table_of_several_writes_cannot_be_registered(table, totals):
    table.append(totals((1, 5)))
    table.append(totals((2, 6)))
    with pytest.raises(ValueError, match="one piece"):
        table.register("scattered_totals")


def test_of_two_writers_of_one_version_the_second_fails(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create_text("manifests", "1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("manifests", "1.json", "second")
    assert folder.read_text("manifests/1.json") == "first"


def test_scratch_data_goes_to_the_folder_that_the_cluster_names(spark, totals):
    shared = spark.conf.get(scratch.CHECKPOINT_DIR)
    scratch.checkpoint(totals((1, 5)))
    assert shared in spark.sparkContext.getCheckpointDir()
    assert all(
        shared in path for path in scratch.materialize(totals((1, 5))).inputFiles()
    )
    assert Warehouse(spark).root.startswith(f"file:{shared}/")


def test_the_end_of_an_application_removes_its_scratch_folders_and_nothing_else(
    tmp_path,
):
    (tmp_path / "of another job").mkdir()
    program = f"""
from blocktime.session import build_session
from blocktime.storage.scratch import CHECKPOINT_DIR, materialize
from blocktime.storage.warehouse import Warehouse

spark = build_session(settings={{"spark.master": "local[1]", CHECKPOINT_DIR: {str(tmp_path)!r}}})
for root in (None, {str(tmp_path / "named")!r}):
    Warehouse(spark, root).store("run_log", materialize(spark.range(3)))
"""
    subprocess.run(
        [sys.executable, "-c", program],
        check=True,
        capture_output=True,
        cwd=Path(__file__).parents[1],
    )
    left = {path.name.partition("-")[0] for path in tmp_path.iterdir()}
    assert left >= {"of another job", "named"}
    assert not left & {"materialized", "warehouse"}


def test_a_cluster_without_a_shared_folder_is_refused():
    cluster = mock.Mock()
    cluster.conf.get.return_value = (
        cluster.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_shared_folder(cluster)


def test_a_failing_job_does_not_cut_a_concurrent_write_short(spark, table, totals):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: table.append(totals((1, 5))))
    assert stored(table) == [(1, 5)]
