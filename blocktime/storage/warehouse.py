"""Warehouse table definitions and storage locations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blocktime.functions.clock import MONTH_COLUMNS, date_literal, flight_month_start
from blocktime.functions.frames import quoted
from blocktime.storage.scratch import create_scratch_folder
from blocktime.storage.table import Table

_FLIGHT_MONTH_PARTITION = ("fl_month",)

# The tables in each layer, with their partition columns.
LAYERS: dict[str, dict[str, tuple[str, ...]]] = {
    "bronze": {
        "flights_raw": ("year", "month"),
        "flights_all_columns": ("year", "month"),
        "airports_lookup": (),
        "carriers_lookup": (),
    },
    "silver": {
        "airports_snapshot": (),
        "carriers_snapshot": (),
        "int_flights_enriched": _FLIGHT_MONTH_PARTITION,
        "flight_features": _FLIGHT_MONTH_PARTITION,
        "latest_flights": _FLIGHT_MONTH_PARTITION,
        "completed_flights": MONTH_COLUMNS,
        "disrupted_flights": (),
        "aircraft_state": (),
    },
    "gold": {
        "dim_airports": (),
        "dim_carriers": (),
        "fct_flights": MONTH_COLUMNS,
        "agg_carrier_monthly_performance": (),
        "agg_route_delay_trends": (),
        "ml_training_features": _FLIGHT_MONTH_PARTITION,
        "delay_model": (),
        "route_months": MONTH_COLUMNS,
        "carrier_months": MONTH_COLUMNS,
        "origin_hours": _FLIGHT_MONTH_PARTITION,
        "carrier_trailing_days": (),
        "severe_delay_feed": _FLIGHT_MONTH_PARTITION,
    },
    "audit": {
        "run_log": (),
        "test_results": (),
        "load_monitor": (),
        "bronze_previews": (),
        "bronze_row_counts": (),
        "landed_files": (),
        "loaded_archives": (),
        "download_log": (),
        "backdated_airports": (),
        "backdated_carriers": (),
        "faulty_lines": (),
        "rejected_archives": (),
        "rejected_downloads": (),
        "shared_airport_codes": (),
        "agent_results": (),
        "agent_answers": (),
    },
}
_LAYER_BY_TABLE = {name: layer for layer, tables in LAYERS.items() for name in tables}
# Tables whose month partition column is added on write and dropped on read.
_HIDDEN_MONTH_PARTITION_TABLES = ("int_flights_enriched", "ml_training_features")


class Warehouse:
    """The tables under one root folder, laid out as ``<root>/<layer>/<table>``.

    If ``root`` is omitted, an empty warehouse is created in the shared folder and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or create_scratch_folder(spark, "warehouse")).rstrip("/")

    @staticmethod
    def layer(name: str) -> str:
        """Return the layer that a table belongs to."""
        if name not in _LAYER_BY_TABLE:
            raise FileNotFoundError(f"There is no table called {name}")
        return _LAYER_BY_TABLE[name]

    def table(self, name: str) -> Table:
        """Return a table by name, whether or not it has been written yet."""
        layer = self.layer(name)
        feeds_streams = name == "flights_raw"
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            LAYERS[layer][name],
            feeds_streams,
        )

    def has_flights(self) -> bool:
        """Return whether the raw or fact flights table exists, which distinguishes a warehouse from other folders."""
        return any(self.table(name).exists() for name in ("flights_raw", "fct_flights"))

    def stored_names(self) -> list[str]:
        """Return the names of the tables that have been written."""
        return [name for name in _LAYER_BY_TABLE if self.table(name).exists()]

    def read(self, name: str, since: date | None = None) -> DataFrame:
        """Read a table. If it is partitioned by ``fl_month``, ``since`` filters by date and prunes earlier months."""
        df = self.table(name).read()
        if since:
            first_month = date_literal(since.replace(day=1))
            df = df.where(
                (col("fl_month") >= first_month)
                & (col("fl_date") >= date_literal(since))
            )
        return (
            df.drop(*_FLIGHT_MONTH_PARTITION)
            if name in _HIDDEN_MONTH_PARTITION_TABLES
            else df
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from storage."""
        if name in _HIDDEN_MONTH_PARTITION_TABLES:
            return (
                self.table(name)
                .replace(df.select("*", flight_month_start()))
                .drop(*_FLIGHT_MONTH_PARTITION)
            )
        return self.table(name).replace(df)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`store`, but also register the table as a temporary view."""
        stored_df = self.store(name, df)
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def attach(self, *names: str) -> None:
        """Register tables written by another session as temporary views. Defaults to all stored tables."""
        for name in names or self.stored_names():
            self.read(name).createOrReplaceTempView(name)

    def register(self, database: str, *names: str) -> None:
        """Register tables as ``<database>.<name>`` for every session and tool that shares Spark's catalog."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name in names:
            self.table(name).register(f"{quoted(database)}.{name}")
