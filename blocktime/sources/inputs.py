"""Read input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from blocktime.schemas import INPUT_TABLES, to_ddl
from blocktime.session import get_parallelism
from blocktime.storage.folder import build_glob_pattern

_BATCH_BYTES_PER_TASK = 1024**3
# By default, a file stream ignores new files whose modification time is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default, micro-batch size scales with the cluster."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", _BATCH_BYTES_PER_TASK * get_parallelism(spark)
    )


class InputReader:
    """Reads the tables of :data:`blocktime.schemas.INPUT_TABLES` from ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(
            self.path(table)
        )

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            to_ddl(INPUT_TABLES[table])
        )
        return reader.parquet(build_glob_pattern(self.folder, f"{table}.parquet"))
