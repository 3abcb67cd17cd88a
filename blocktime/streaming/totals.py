"""Streaming jobs that maintain running aggregates over completed flights.

Records can arrive months late, so there is no watermark and late data is never dropped. Spark's state store
is used only for low-cardinality keys. Otherwise the target table holds the state: each batch is reduced
to partial aggregates and merged into the affected months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    flatten,
    get,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
)

from blocktime.functions.clock import MONTH_COLUMNS, flight_month_start
from blocktime.functions.frames import union_all
from blocktime.functions.measures import (
    PUNCTUALITY_MEASURES,
    finalize_measures,
    aggregate_measures,
    partial_measures,
    summed_parts,
)
from blocktime.operators import staging
from blocktime.operators.dimensions import CARRIERS
from blocktime.operators.features import ACTUAL_DEPARTURE_ORDER, with_dep_hour
from blocktime.operators.star import DimensionLoader
from blocktime.operators.trailing_days import HISTORY_DAYS
from blocktime.storage.scratch import checkpoint
from blocktime.storage.table import BatchId
from blocktime.storage.warehouse import Warehouse
from blocktime.streaming.job import StreamJob

_CARRIER_MONTH_KEYS = ("carrier_code", *MONTH_COLUMNS)
_ORIGIN_HOUR_KEYS = ("origin", "fl_date", "dep_hour")
_DEPARTURE_METRICS = ("total_flights", "avg_dep_delay")
_ARRIVAL_METRICS = ("total_flights", "avg_arr_delay")
# Each scan task emits at most one row per carrier and month, so a few state stores suffice at any input volume.
_CARRIER_STATE_PARTITIONS = 4


def carrier_monthly(warehouse: Warehouse, raw_df: DataFrame) -> StreamJob:
    """Upsert monthly metrics per carrier code into ``carrier_months``, rewriting only the months that changed."""

    def get_latest_metrics(df: DataFrame) -> DataFrame:
        """Return the latest row per carrier and month. Counts only increase, so it is the one with the most flights."""
        latest_metrics = max_by(struct(*PUNCTUALITY_MEASURES), "total_flights")
        return (
            df.groupBy(*_CARRIER_MONTH_KEYS)
            .agg(latest_metrics.alias("figures"))
            .select(*_CARRIER_MONTH_KEYS, "figures.*")
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Spark commits a batch's state as its rows are consumed, so materialize the whole batch even on a replay.
        warehouse.table("carrier_months").merge(
            checkpoint(batch_df), get_latest_metrics, batch_id
        )

    monthly_df = (
        _stage_completed_flights(raw_df)
        .groupBy(*_CARRIER_MONTH_KEYS)
        .agg(*aggregate_measures(*PUNCTUALITY_MEASURES))
    )
    return StreamJob(
        warehouse,
        "carrier_monthly",
        monthly_df,
        write_batch,
        "update",
        _CARRIER_STATE_PARTITIONS,
    )


def carrier_mart(warehouse: Warehouse, load_dimension: DimensionLoader) -> DataFrame:
    """Return the stored monthly metrics with current carrier names, excluding carriers not in the dimension."""
    enriched_df = warehouse.read("carrier_months").join(
        load_dimension(CARRIERS), "carrier_code"
    )
    return enriched_df.select(
        "carrier_code", "carrier_name", *MONTH_COLUMNS, *PUNCTUALITY_MEASURES
    )


def origin_hour_density(warehouse: Warehouse, raw_df: DataFrame) -> StreamJob:
    """Maintain departure counts and delay aggregates per origin, date and scheduled hour."""
    group_keys = (*_ORIGIN_HOUR_KEYS, "fl_month")

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*group_keys).agg(
            *summed_parts(*_DEPARTURE_METRICS),
            F.max("max_dep_delay").alias("max_dep_delay"),
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        totals_df = batch_df.groupBy(*group_keys).agg(
            *partial_measures(*_DEPARTURE_METRICS),
            F.max("dep_delay").alias("max_dep_delay"),
        )
        warehouse.table("origin_hours").merge(totals_df, merge_totals, batch_id)

    departures_df = with_dep_hour(_stage_completed_flights(raw_df)).select(
        *_ORIGIN_HOUR_KEYS, flight_month_start(), "dep_delay"
    )
    return StreamJob(warehouse, "origin_hour_density", departures_df, write_batch)


def origin_hours(warehouse: Warehouse) -> DataFrame:
    """Return the departure count and the mean and maximum delay per origin, date and hour."""
    hourly_df = warehouse.read("origin_hours").select(
        *_ORIGIN_HOUR_KEYS, *finalize_measures(*_DEPARTURE_METRICS), "max_dep_delay"
    )
    return hourly_df.withColumnRenamed("total_flights", "flight_count")


def carrier_trailing_days(
    warehouse: Warehouse, raw_df: DataFrame, window_days: int = HISTORY_DAYS
) -> StreamJob:
    """Maintain each carrier's totals over the ``window_days`` days preceding each date.

    A sliding window would replicate each flight for every date it contributes to. Pre-aggregating
    replicates only each carrier's daily totals.
    """

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("carrier_code", "as_of_date").agg(
            *summed_parts(*_ARRIVAL_METRICS)
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        daily_df = batch_df.groupBy("carrier_code", "fl_date").agg(
            *partial_measures(*_ARRIVAL_METRICS)
        )
        as_of_dates = sequence(date_add("fl_date", 1), date_add("fl_date", window_days))
        totals_df = daily_df.withColumn("as_of_date", explode(as_of_dates)).drop(
            "fl_date"
        )
        warehouse.table("carrier_trailing_days").merge(
            totals_df, merge_totals, batch_id
        )

    arrivals_df = _stage_completed_flights(raw_df).select(
        "carrier_code", "fl_date", "arr_delay"
    )
    return StreamJob(warehouse, "carrier_trailing_days", arrivals_df, write_batch)


def compute_trailing_delays(warehouse: Warehouse) -> DataFrame:
    """Return each carrier's flight count and mean arrival delay over the trailing window before each date."""
    trailing_df = warehouse.read("carrier_trailing_days").select(
        "carrier_code", "as_of_date", *finalize_measures(*_ARRIVAL_METRICS)
    )
    return trailing_df.withColumnRenamed("total_flights", "flights")


def aircraft_state(warehouse: Warehouse, raw_df: DataFrame) -> StreamJob:
    """Maintain each aircraft's leg count and two latest legs, even when records arrive out of order.

    Spark applies the top-two limit within each task before the shuffle, so even a placeholder
    tail number shared by many flights does not cause skew.
    """
    latest_first_window = Window.partitionBy("tail_number").orderBy(
        *map(desc, ACTUAL_DEPARTURE_ORDER)
    )

    def merge_states(states_df: DataFrame) -> DataFrame:
        sorted_legs = sort_array(flatten(collect_list("last_legs")), asc=False)
        last_two_legs = F.slice(sorted_legs, 1, 2)
        return states_df.groupBy("tail_number").agg(
            F.sum("legs").alias("legs"), last_two_legs.alias("last_legs")
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        counts_df = batch_df.groupBy("tail_number").agg(count("*").alias("legs"))
        latest_legs_df = (
            batch_df.withColumn("age", row_number().over(latest_first_window))
            .where("age <= 2")
            .select(
                "tail_number",
                array(struct(*ACTUAL_DEPARTURE_ORDER, "dest", "arr_delay")).alias(
                    "last_legs"
                ),
            )
        )
        warehouse.table("aircraft_state").merge(
            union_all([counts_df, latest_legs_df]), merge_states, batch_id
        )

    legs_df = (
        _stage_completed_flights(raw_df)
        .where(staging.has_tail_number())
        .select("tail_number", *ACTUAL_DEPARTURE_ORDER, "dest", "arr_delay")
    )
    return StreamJob(warehouse, "aircraft_state", legs_df, write_batch)


def last_legs(warehouse: Warehouse) -> DataFrame:
    """Return each aircraft's latest leg, whose delay is the previous-leg feature for its next flight."""
    last_leg = get("last_legs", 0)
    previous_leg = get("last_legs", 1)
    return warehouse.read("aircraft_state").select(
        "tail_number",
        "legs",
        last_leg["flight_id"].alias("last_flight_id"),
        last_leg["fl_date"].alias("last_date"),
        last_leg["dest"].alias("last_dest"),
        last_leg["arr_delay"].alias("last_arr_delay"),
        previous_leg["arr_delay"].alias("prev_flight_arr_delay"),
    )


def _stage_completed_flights(raw_df: DataFrame) -> DataFrame:
    return staging.completed(staging.stage_flights(raw_df))
