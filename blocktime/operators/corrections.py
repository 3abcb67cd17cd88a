"""Late-arriving, duplicate and corrected records: the source sends some flights months late or resends them revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    struct,
)

from blocktime.functions.clock import MONTH_COLUMNS
from blocktime.functions.measures import (
    HEADLINE_MEASURES,
    finalize_measures,
    partial_measures,
)
from blocktime.functions.windows import cumulative_frame, unbounded_frame
from blocktime.operators.joins import LookupTable
from blocktime.operators.staging import FLIGHT_KEY


def get_latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per flight by ``loaded_at``, breaking ties by highest ``flight_id``.

    The entire record is kept, with ``record_count`` replaced by the sum over all the flight's records.
    Duplicates are rare, so they are identified from the key columns alone, and the wide rows
    are only joined to that list. Partial aggregation reduces a flight's duplicates to one row
    per task before the shuffle.
    """
    duplicate_keys = (
        records.groupBy(*FLIGHT_KEY)
        .agg(
            count("*").alias("_rows"),
            F.max(struct("loaded_at", "flight_id"))["flight_id"].alias("_winner"),
            F.sum("record_count").alias("_all_records"),
        )
        .where("_rows > 1")
    )
    return (
        LookupTable.of(duplicate_keys, FLIGHT_KEY)
        .attach(records)
        .where("_winner IS NULL OR _winner = flight_id")
        .withColumn("record_count", coalesce("_all_records", "record_count"))
        .drop("_rows", "_winner", "_all_records")
    )


def corrected_columns(staged_flights: DataFrame) -> DataFrame:
    """Return the columns that differ between a flight's duplicate records, with the number of flights affected."""
    duplicate_keys = (
        staged_flights.groupBy(*FLIGHT_KEY).count().where("count > 1").drop("count")
    )
    duplicate_records = LookupTable.of(duplicate_keys, FLIGHT_KEY).attach(
        staged_flights, "left_semi"
    )
    columns = staged_flights.drop("flight_id", *FLIGHT_KEY).columns
    diff_exprs = [
        expr(f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in columns
    ]
    flight_diffs = duplicate_records.groupBy(*FLIGHT_KEY).agg(
        array(*diff_exprs).alias("differ")
    )
    return (
        flight_diffs.select(posexplode("differ").alias("place", "differs"))
        .groupBy(get(lit(columns), "place").alias("column_name"))
        .agg(
            count("*").alias("repeated_flights"),
            count_if("differs").alias("corrected_flights"),
        )
        .where("corrected_flights > 0")
    )


def compute_monthly_restatements(flights: DataFrame) -> DataFrame:
    """Compute each month's headline measures as of every load (``loaded_at``) that added to it.

    ``pct_loaded`` is the fraction of the month's current flights that had been loaded by then.
    """
    loads = flights.groupBy(*MONTH_COLUMNS, "loaded_at").agg(
        *partial_measures(*HEADLINE_MEASURES)
    )
    month_window = Window.partitionBy(*MONTH_COLUMNS).orderBy("loaded_at")
    partial_columns = loads.drop(*MONTH_COLUMNS, "loaded_at").columns
    return (
        loads.withColumns(
            {
                name: F.sum(name).over(cumulative_frame(month_window))
                for name in partial_columns
            }
        )
        .select(*MONTH_COLUMNS, "loaded_at", *finalize_measures(*HEADLINE_MEASURES))
        .withColumn(
            "pct_loaded",
            col("total_flights")
            / F.max("total_flights").over(unbounded_frame(month_window)),
        )
    )
