"""Bronze layer audits: table profiles and monthly load history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    min_by,
    month,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    year,
)

from blocktime.functions.clock import MONTH_COLUMNS, to_utc_timestamp_ntz
from blocktime.functions.frames import create_local_df, quoted, union_all
from blocktime.storage.scratch import checkpoint

# The earliest month the warehouse is expected to contain.
FIRST_MONTH = date(2025, 1, 1)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count and null count of every column, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        non_null_counts = array(*(count(quoted(name)) for name in df.columns))
        counts = df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
        return counts.select(
            "row_count", posexplode("filled").alias("place", "filled_rows")
        ).select(
            lit(table_name).alias("table_name"),
            get(lit(df.columns), "place").alias("column_name"),
            (col("place") + 1).alias("column_no"),
            get(lit([data_type for _, data_type in df.dtypes]), "place").alias(
                "data_type"
            ),
            "row_count",
            (col("row_count") - col("filled_rows")).alias("null_count"),
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, with the table name in ``source``."""
    return union_all(
        df.agg(lit(table_name).alias("source"), count("*").alias("row_count"))
        for table_name, df in tables.items()
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return each column's row count, non-null count and control total (sum of numeric values or string lengths)."""

    def build_cell_expr(column: str, data_type: str) -> str:
        amount = {"string": f"length({column})", "date": "NULL"}.get(data_type, column)
        return f"({column} IS NOT NULL AS filled, double({amount}) AS amount)"

    # Unpivot first, since one aggregate per column of a wide table generates too much code to compile.
    cell_exprs = ", ".join(
        build_cell_expr(quoted(name), data_type) for name, data_type in df.dtypes
    )
    totals = (
        df.selectExpr(f"posexplode(array({cell_exprs})) AS (place, cell)")
        .groupBy("place")
        .agg(count("*"), count_if("cell.filled"), F.sum("cell.amount"))
        .toDF("place", "row_count", "value_count", "control_total")
    )
    schema_rows = [(position, *column) for position, column in enumerate(df.dtypes)]
    column_metadata = create_local_df(
        df.sparkSession, schema_rows, "place int, column_name string, data_type string"
    )
    return (
        column_metadata.join(totals, "place", "left")
        .fillna(0, ["row_count", "value_count"])
        .drop("place")
    )


def preview(table_name: str, df: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return a few arbitrary rows, numbered and serialized as JSON so tables with different schemas can be unioned."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    json_rows = df.limit(num_rows).agg(
        collect_list(to_json(struct("*"), options)).alias("shown")
    )
    numbered_rows = json_rows.select(posexplode("shown").alias("place", "row_json"))
    return numbered_rows.select(
        lit(table_name).alias("table_name"),
        (col("place") + 1).alias("row_no"),
        "row_json",
    )


def loaded_months(raw_flights: DataFrame) -> DataFrame:
    """Return the distinct months present in bronze."""
    return raw_flights.select("year", "month").dropna().distinct().toDF(*MONTH_COLUMNS)


def monthly_counts(raw_flights: DataFrame) -> DataFrame:
    """Count bronze records by their stored year and month, in chronological order."""
    return (
        raw_flights.groupBy("year", "month")
        .count()
        .toDF(*MONTH_COLUMNS, "flight_count")
        .orderBy(*MONTH_COLUMNS)
    )


def missing_months(
    raw_flights: DataFrame, first_month: date = FIRST_MONTH
) -> DataFrame:
    """Return the months missing from bronze before each past load, with the row count that load added to each."""
    loads = checkpoint(
        raw_flights.groupBy("loaded_at", "year", "month")
        .count()
        .toDF("run_at", *MONTH_COLUMNS, "records")
    )
    first_loads = loads.groupBy(*MONTH_COLUMNS).agg(
        F.min("run_at").alias("first_run"),
        min_by("records", "run_at").alias("first_records"),
    )
    rows_added = when(
        col("first_run") == col("run_at"), col("first_records")
    ).otherwise(0)
    return (
        _get_expected_months(loads.select("run_at").distinct(), first_month)
        .join(first_loads, list(MONTH_COLUMNS), "left")
        .where("first_run IS NULL OR first_run >= run_at")
        .select("run_at", *MONTH_COLUMNS, rows_added.alias("rows_added"))
    )


def _get_expected_months(runs: DataFrame, first_month: date) -> DataFrame:
    """For each ``run_at``, generate every month from ``first_month`` through the run's UTC month."""
    start_date = lit(first_month.replace(day=1))
    run_date = to_utc_timestamp_ntz("run_at").cast("date")
    months = explode(sequence(start_date, run_date, expr("INTERVAL 1 MONTH")))
    expected_months = runs.where(run_date >= start_date).withColumn("due", months)
    return expected_months.select("run_at", year("due"), month("due")).toDF(
        "run_at", *MONTH_COLUMNS
    )
