"""Read and inspect landed ZIP archives as rows of ``archive_id``, ``file_path``, ``landed_at`` and ``payload``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    concat,
    count,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from blocktime.functions.frames import create_local_df, materialize_with_counts
from blocktime.functions.payloads import classify_payload, payload_size
from blocktime.operators.joins import LookupTable
from blocktime.schemas import FLIGHT_SCHEMA, to_ddl
from blocktime.session import override_arrow_batch_bytes, get_parallelism
from blocktime.sources import archive_batches, csv_lines, headers, task_files, unzip
from blocktime.sources.archive_batches import SOURCE, VERDICT
from blocktime.sources.inputs import create_file_stream_reader
from blocktime.storage.folder import HadoopFolder
from blocktime.storage.scratch import checkpoint, materialize

for _shipped in (archive_batches, headers, task_files, unzip):
    cloudpickle.register_pickle_by_value(_shipped)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GIGABYTE = 1024**3
# Spark's default batch size suits small rows. It would load thousands of archives into Python memory at once.
_PAYLOAD_BATCH_BYTES = 1024**2


def list_files(folder: HadoopFolder) -> DataFrame:
    """Recursively list each file's path, length and modification time without opening it. Includes empty files."""
    schema = from_arrow_schema(task_files.LISTING_SCHEMA)
    list_entries = partial(task_files.listings, uri=folder.uri_for_tasks())
    root = create_local_df(folder.spark, [("", True, None, None)], schema.toDDL())
    entries = root.mapInArrow(
        partial(list_entries, recursive=False), schema
    ).repartition(get_parallelism(folder.spark), "path")
    files = entries.mapInArrow(partial(list_entries, recursive=True), schema).where(
        "NOT is_folder"
    )
    return files.select(
        concat(lit(f"{folder.uri}/"), "path").alias("path"), "length", "modified"
    )


def read_landed_archives(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Recursively read a folder's ``.zip`` files in batch or streaming mode. The archive ID is a hash of the path.

    The path and timestamp come from file metadata, so filters on them skip files without opening them.
    """
    reader = create_file_stream_reader(spark) if streaming else spark.read
    files = reader.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.zip",
    )
    return files.select(
        xxhash64("path").alias("archive_id"),
        "_metadata.file_path",
        col("_metadata.file_modification_time").alias("landed_at"),
        col("content").alias("payload"),
    )


def inspect_payloads(
    payloads: DataFrame,
    id_column: str = "archive_id",
    extract_to: HadoopFolder | None = None,
) -> DataFrame:
    """Replace ``payload`` with ``size_bytes``, ``members`` and ``problem`` (null for a valid ZIP).

    If ``extract_to`` is set, computing the result also extracts each member there, skipping files whose size and
    checksum already match. The folder must be accessible to all executors.
    """
    with_size = payloads.withColumn("size_bytes", payload_size())
    uri = extract_to and extract_to.uri_for_tasks()
    schema = StructType(
        [*with_size.drop("payload").schema, *from_arrow_schema(unzip.CONTENTS_SCHEMA)]
    )
    return with_size.mapInArrow(
        partial(unzip.contents, id_column=id_column, extract_to=uri), schema
    )


def has_csv() -> Column:
    """Return a boolean column indicating whether an inspected payload has a CSV member."""
    return exists("members.file_name", lambda name: name.endswith(".csv"))


def extract_csv_blocks(payloads: DataFrame, id_column: str) -> DataFrame:
    """Extract headerless CSV text from valid payloads as ``block``s of complete lines, rebalanced across partitions."""
    blocks = payloads.select(id_column, "payload").mapInArrow(
        partial(unzip.csv_blocks, id_column=id_column),
        from_arrow_schema(unzip.BLOCKS_SCHEMA),
    )
    return blocks.hint("rebalance", "payload_id", "block_no").withColumnRenamed(
        "payload_id", id_column
    )


@dataclass(frozen=True)
class ScanResult:
    """Typed ``records`` from valid archives, validation results for all archives, and the ``unreadable`` count.

    ``verdicts`` has one row per archive: its non-payload columns plus ``problem``, ``has_csv`` and a ``records`` count.
    """

    records: DataFrame
    verdicts: DataFrame
    unreadable: int


def scan_archives(
    archives: DataFrame,
    record: Mapping[str, str] = FLIGHT_SCHEMA,
    bind: headers.ColumnResolver = headers.by_name,
    id_column: str = "archive_id",
) -> ScanResult:
    """Read the columns of ``record`` from all archives without a shuffle, decompressing each archive once.

    Records are staged in the shared folder until their archive has passed all checksum checks.
    """
    validation_schema = archives.drop("payload").schema.toNullable()
    validation_schema.add("problem", "string").add("has_csv", "boolean").add(
        "records", "long"
    )
    schema = StructType.fromDDL(to_ddl({SOURCE: "bigint", **record})).add(
        VERDICT, validation_schema
    )
    parse_batches = partial(
        archive_batches.records_and_verdicts,
        record=record,
        bind=bind,
        schema=to_arrow_schema(schema),
    )
    failed = col(VERDICT)["problem"].isNotNull()
    failed_with_records = failed & (col(VERDICT)["records"] > 0)
    counts = count_if(failed), count_if(failed_with_records)
    with override_arrow_batch_bytes(archives.sparkSession, _PAYLOAD_BATCH_BYTES):
        staged, (num_unreadable, num_partially_read) = materialize_with_counts(
            archives.mapInArrow(parse_batches, schema), materialize, *counts
        )

    records = staged.where(isnull(VERDICT)).drop(VERDICT)
    if num_partially_read:
        failed_ids = LookupTable.of(
            staged.where(failed_with_records).select(
                col(VERDICT)["archive_id"].alias(SOURCE)
            ),
            [SOURCE],
        )
        records = failed_ids.attach(records, "left_anti", salt_by=SOURCE)
    validation_results = staged.where(isnotnull(VERDICT)).select(f"`{VERDICT}`.*")
    return ScanResult(
        records.withColumnRenamed(SOURCE, id_column), validation_results, num_unreadable
    )


def infer_source_schema(archives: DataFrame) -> dict[str, str]:
    """Return ``FLIGHT_SCHEMA`` plus any extra columns in valid archives, each with its narrowest compatible type."""
    observed_types = archives.select("payload").mapInArrow(
        archive_batches.column_types,
        from_arrow_schema(archive_batches.COLUMN_TYPES_SCHEMA),
    )
    with override_arrow_batch_bytes(archives.sparkSession, _PAYLOAD_BATCH_BYTES):
        columns = (
            observed_types.groupBy("column_name")
            .agg(F.min("place"), csv_lines.narrowest_common_type())
            .collect()
        )
    extra_columns = sorted(
        (position, name, dtype)
        for name, position, dtype in columns
        if name not in FLIGHT_SCHEMA
    )
    return FLIGHT_SCHEMA | {name: dtype for _, name, dtype in extra_columns}


def landed_files(inspected: DataFrame) -> DataFrame:
    """Return one row per archive (folder ``zipped``) and one per member of a valid archive (folder ``unzipped``)."""
    name = substring_index("file_path", "/", -1)
    null_string = lit(None).cast("string")
    archive_entry = struct(
        name.alias("file_name"), "size_bytes", null_string.alias("stored_as")
    )
    files = inspected.select(
        "*", posexplode(array_prepend("members", archive_entry)).alias("place", "file")
    )
    folder = when(col("place") == 0, "zipped").otherwise("unzipped")
    return files.select("archive_id", folder.alias("folder"), "file.*", "landed_at")


def copies(archives: DataFrame) -> DataFrame:
    """Find ZIPs that are byte-identical duplicates of an earlier archive, identified by ``original_id``.

    Loading such an archive would duplicate its records. Payloads are read once, and only their digests are shuffled.
    """
    zips = archives.where(classify_payload() == "zip").withColumn(
        "digest", sha2("payload", 256)
    )
    digests = checkpoint(zips.select("archive_id", "file_path", "landed_at", "digest"))
    original_id = F.min(struct("landed_at", "archive_id"))["archive_id"].alias(
        "original_id"
    )
    originals = (
        digests.groupBy("digest")
        .agg(original_id, count("*").alias("times_landed"))
        .where("times_landed > 1")
    )
    is_duplicate = col("archive_id") != col("original_id")
    return (
        LookupTable.of(originals, ["digest"])
        .attach(digests, "inner", is_duplicate, salt_by="archive_id")
        .drop("digest")
    )


def build_size_report(inspected: DataFrame) -> DataFrame:
    """Return one row with the total size of all archives, including corrupt ones, and of their extractable contents."""
    extracted_bytes = aggregate(
        "members.size_bytes", lit(0).cast("bigint"), lambda total, size: total + size
    )
    totals = inspected.agg(
        F.sum("size_bytes").alias("zipped_bytes"),
        F.sum(extracted_bytes).alias("extracted_bytes"),
    )
    return totals.fillna(0).withColumns(
        {
            "zipped_gb": col("zipped_bytes") / _GIGABYTE,
            "extracted_gb": col("extracted_bytes") / _GIGABYTE,
            "expansion_ratio": try_divide("extracted_bytes", "zipped_bytes"),
        }
    )
