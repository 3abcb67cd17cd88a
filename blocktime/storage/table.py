"""A Parquet table with atomic, idempotent writes.

Spark's ``overwrite`` deletes a table before it has written the new one, and its ``append`` duplicates
rows when a job is restarted. Here every write goes to a new subfolder instead, and is then committed
by adding a versioned manifest that lists the table's folders. Readers use the latest manifest, so a
job that fails partway leaves the previous contents intact. A table supports only one writer
at a time.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamReader

from blocktime.functions.frames import create_local_df, quoted, union_all
from blocktime.schemas import to_ddl
from blocktime.session import RETAINED_WRITES, override_max_file_writers, get_setting
from blocktime.storage.folder import HadoopFolder, build_glob_pattern
from blocktime.storage.scratch import checkpoint

_MANIFESTS_DIR = "manifests"
_WRITE_ID_COLUMN = "write_id"

# Appends trigger compaction at this version interval. Compaction skips folders at or above the size threshold.
_COMPACT_EVERY = 32
_LARGE_FOLDER_BYTES = 64 * 1024**2
# Maximum open partition files per task. If a task sees more partitions, Spark sorts only its remaining rows.
_MAX_OPEN_PARTITIONS = 48
# Most columns are dictionary-encoded, which Spark's default codec, Snappy, barely compresses.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class BatchId:
    """Idempotency key for a write. Batch numbers must increase monotonically for each source.

    ``marks`` are additional named progress markers, committed together with the batch.
    """

    source: str
    number: int = 0
    marks: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version: its data ``folders``, ``linked`` external paths and committed batches."""

    version: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    linked: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)

    def has(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.source, -math.inf) >= batch.number
        )


def build_partition_filter(keys: DataFrame) -> Column:
    """Build a null-safe filter on the distinct partition values in ``keys``, which are collected and should be few."""
    partition = struct(*keys.columns).cast("string")
    return partition.isin(
        [row[0] for row in keys.distinct().select(partition).collect()]
    )


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


class Table:
    """A table stored under ``path``, optionally partitioned by the ``partition_by`` columns.

    A table with ``feeds_streams`` set is append-only and never compacted, because streams track progress by file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        feeds_streams: bool = False,
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self._feeds_streams = feeds_streams
        self._folder = HadoopFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._manifest().version

    def has(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self._manifest().has(batch)

    def marks(self) -> dict[str, int]:
        """Return each source's last committed batch number and the latest value of each progress marker."""
        return self._manifest().last_batches

    def columns(self) -> dict[str, str]:
        """Return each column's type from the manifest, without listing data files."""
        return self._manifest().columns

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"No table has been written to {self._folder.uri}")
        return self._scan(manifest)

    def stream(self, make_reader: Callable[[], DataStreamReader]) -> DataFrame:
        """Stream all appends committed so far. A query resumed on a later call's stream gets only the new rows."""
        if not self._feeds_streams:
            raise ValueError(
                f"{self._folder.uri} rewrites its files, so a stream would see rows twice"
            )
        manifest = self._manifest()
        schema = to_ddl(manifest.columns)
        linked = [
            make_reader()
            .schema(schema)
            .parquet(build_glob_pattern(*path.rsplit("/", 1)))
            for path in manifest.linked
        ]
        reader = (
            make_reader()
            .schema(f"{schema}, {_WRITE_ID_COLUMN} string")
            .option("basePath", self._folder.uri)
        )
        appended = reader.parquet(
            build_glob_pattern(
                self._folder.uri, *dict.fromkeys(map(_parse_write_id, manifest.folders))
            )
        )
        return union_all([*linked, appended.selectExpr(*map(quoted, manifest.columns))])

    def newest_rows(self) -> DataFrame:
        """Read the rows of the latest non-empty write without scanning earlier writes."""
        manifest = self._manifest()
        if not manifest.folders:
            return self.read()
        latest = [
            folder
            for folder in manifest.folders
            if _parse_write_id(folder) == _parse_write_id(manifest.folders[-1])
        ]
        return self._scan(replace(manifest, linked=[], folders=latest))

    def partitions_of(self, changes: DataFrame) -> DataFrame:
        """Read the partitions affected by ``changes``, pruning all others."""
        if not self.partition_by:
            return self.read()
        return self.read().where(
            build_partition_filter(changes.select(*self.partition_by))
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite data and schema with ``rows``, which may be read from this table, and return the new snapshot.

        Rows are written to their partitions unsorted, since sorting a task's share of a whole table would spill.
        """
        manifest = self._manifest()
        with override_max_file_writers(rows.sparkSession, _MAX_OPEN_PARTITIONS):
            new_folders = self._write(rows)
        return self._scan(
            self._commit(
                manifest,
                None,
                columns=dict(rows.dtypes),
                linked=[],
                folders=new_folders,
            )
        )

    def link(
        self, path: str, columns: dict[str, str], batch: BatchId | None = None
    ) -> None:
        """Initialize the table from existing Parquet data without copying it. Missing columns are read as null."""
        self._commit(
            _Manifest(),
            batch,
            columns=columns,
            linked=[HadoopFolder(self.spark, path).uri],
        )

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append ``rows`` unless ``batch`` is already committed, and return the rows that were added."""
        manifest = self._manifest()
        columns = self._same_columns(manifest, rows)
        new_folders = []
        if not manifest.has(batch):
            new_folders = self._write(rows)
            new_manifest = self._commit(
                manifest, batch, columns=columns, folders=manifest.folders + new_folders
            )
            if new_manifest.version % _COMPACT_EVERY == 0:
                self.compact()
        return self._scan(_Manifest(columns=columns, folders=new_folders))

    def compact(self) -> None:
        """Compact each partition's small folders, since a stream adds one with every micro-batch.

        The data is unchanged. The latest write is excluded so that :meth:`newest_rows` can still find it.
        """
        if self._feeds_streams:
            return
        manifest = self._manifest()
        older = [
            folder
            for folder in manifest.folders
            if _parse_write_id(folder) != _parse_write_id(manifest.folders[-1])
        ]
        small_folders = [
            folder
            for folder in older
            if self._folder.size_bytes(folder) < _LARGE_FOLDER_BYTES
        ]
        count_by_partition = Counter(map(_parse_partition_path, small_folders))
        to_compact = {
            folder
            for folder in small_folders
            if count_by_partition[_parse_partition_path(folder)] > 1
        }
        if to_compact:
            df = self._scan(replace(manifest, linked=[], folders=sorted(to_compact)))
            retained = [
                folder for folder in manifest.folders if folder not in to_compact
            ]
            self._commit(
                manifest,
                None,
                folders=self._write(df.hint("rebalance", *self.partition_by))
                + retained,
            )

    def replace_partitions(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        manifest = self._manifest()
        if manifest.has(batch):
            return
        columns = self._same_columns(manifest, rows)
        new_folders = self._write(rows)
        replaced_partitions = set(map(_parse_partition_path, new_folders))
        retained = [
            folder
            for folder in manifest.folders
            if _parse_partition_path(folder) not in replaced_partitions
        ]
        self._commit(manifest, batch, columns=columns, folders=retained + new_folders)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: BatchId,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``changes``."""
        if self.has(batch):
            return
        if self.exists():
            # Finding the affected partitions is a separate action, so checkpoint to avoid computing the changes twice.
            changes = checkpoint(changes) if self.partition_by else changes
            changes = self.partitions_of(changes).unionByName(changes)
        self.replace_partitions(self.clustered(merge_fn(changes)), batch)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files while splitting large partitions across tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def register(self, name: str) -> None:
        """Point the catalog view ``name`` at the current snapshot, which must come from a single write.

        The files are first registered as their own external table, so the switch is atomic for readers of the view.
        """
        manifest = self._manifest()
        write_ids = set(map(_parse_write_id, manifest.folders))
        if not manifest.version or manifest.linked or len(write_ids) > 1:
            raise ValueError(f"{self._folder.uri} was not written in one piece")
        write_id = min(write_ids, default=f"{_WRITE_ID_COLUMN}=empty{manifest.version}")
        table_name = f"{name}_{write_id.partition('=')[2]}"
        partitioning = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by and write_ids
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(manifest.columns)}) USING parquet {partitioning} LOCATION :path",
            args={
                "path": HadoopFolder(self.spark, f"{self._folder.uri}/{write_id}")
                .create()
                .uri
            },
        )
        if partitioning:
            self.spark.catalog.recoverPartitions(table_name)
        columns = ", ".join(map(quoted, manifest.columns))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {table_name}"
        )

    def unused_folders(self) -> list[str]:
        """List write folders that the table no longer references. They can be deleted once no running job reads them."""
        in_use = {_MANIFESTS_DIR, *map(_parse_write_id, self._manifest().folders)}
        return [
            f"{self._folder.uri}/{name}"
            for name in self._folder.names("")
            if name not in in_use
        ]

    def _manifest(self) -> _Manifest:
        latest = self._folder.last_name(f"{_MANIFESTS_DIR}/[0-9]*.json")
        return (
            _Manifest(
                **json.loads(self._folder.read_text(f"{_MANIFESTS_DIR}/{latest}"))
            )
            if latest
            else _Manifest()
        )

    def _commit(
        self, manifest: _Manifest, batch: BatchId | None, **changes
    ) -> _Manifest:
        last_batches = manifest.last_batches | (
            {batch.source: batch.number, **batch.marks} if batch else {}
        )
        new_manifest = replace(
            manifest, version=manifest.version + 1, last_batches=last_batches, **changes
        )
        self._folder.create_text(
            _MANIFESTS_DIR,
            f"{new_manifest.version:010d}.json",
            json.dumps(asdict(new_manifest)),
        )
        if num_retained := get_setting(self.spark, RETAINED_WRITES):
            self._folder.remove_own(
                set(map(_parse_write_id, new_manifest.folders)), num_retained
            )
        return new_manifest

    def _same_columns(self, manifest: _Manifest, rows: DataFrame) -> dict[str, str]:
        columns = dict(rows.dtypes)
        if manifest.version and columns != manifest.columns:
            schema_diff = sorted(set(columns.items()) ^ set(manifest.columns.items()))
            raise ValueError(
                f"The rows and {self._folder.uri} differ in columns {schema_diff}"
            )
        return manifest.columns or columns

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to a new subfolder and return the leaf folders that contain the data files."""
        folders = [self._folder.new_name(f"{_WRITE_ID_COLUMN}=")]
        writer = rows.write.option("compression", _COMPRESSION).partitionBy(
            *self.partition_by
        )
        writer.parquet(f"{self._folder.uri}/{folders[0]}")
        for _ in self.partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._folder.names(folder)
            ]
        return folders

    def _scan(self, manifest: _Manifest) -> DataFrame:
        schema = to_ddl(manifest.columns)
        dfs = [self.spark.read.schema(schema).parquet(path) for path in manifest.linked]
        if manifest.folders:
            reader = self.spark.read.schema(
                f"{schema}, {_WRITE_ID_COLUMN} string"
            ).option("basePath", self._folder.uri)
            df = reader.parquet(
                *(f"{self._folder.uri}/{folder}" for folder in manifest.folders)
            )
            dfs.append(df.selectExpr(*map(quoted, manifest.columns)))
        return union_all(dfs) if dfs else create_local_df(self.spark, [], schema)
