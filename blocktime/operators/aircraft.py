"""Per-aircraft analysis of consecutive legs: rotations, UTC timelines and delay propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    lit,
    row_number,
    when,
)

from blocktime.functions.clock import (
    parse_utc_offset,
    local_time_to_timestamp,
    hhmm_to_minutes,
    minutes_between,
)
from blocktime.functions.measures import (
    DELAY_THRESHOLD_MINUTES,
    PUNCTUALITY_MEASURES,
    SEVERE_THRESHOLD_MINUTES,
    is_delayed,
    aggregate_measures,
)
from blocktime.functions.windows import cumulative_frame, unbounded_frame
from blocktime.operators.dimensions import AIRPORTS
from blocktime.operators.features import ACTUAL_DEPARTURE_ORDER, LABEL, PREVIOUS_LEG
from blocktime.operators.slices import WindowOrdering, SlicePlan, plan_slices
from blocktime.operators.staging import has_tail_number
from blocktime.operators.star import StarSchema
from blocktime.storage.scratch import materialize

_DEPARTURE_ORDERING = WindowOrdering(("tail_number",), ("departed_at", "flight_id"), 1)


def get_aircraft_rotation(
    flights: DataFrame, tail_number: str, max_legs: int = 10
) -> DataFrame:
    """Return an aircraft's first legs by date and local departure time, each with the previous leg's delay."""
    return (
        flights.where(col("tail_number") == tail_number)
        .select("flight_id", "tail_number", "fl_date", "dep_time", "arr_delay")
        .orderBy(*ACTUAL_DEPARTURE_ORDER)
        .limit(max_legs)
        .withColumn(PREVIOUS_LEG.name, PREVIOUS_LEG.over(PREVIOUS_LEG.ordering.window))
        .orderBy(*ACTUAL_DEPARTURE_ORDER)
    )


def worst_cascades(
    flights: DataFrame, min_delay_minutes: int = SEVERE_THRESHOLD_MINUTES, top: int = 20
) -> DataFrame:
    """Return the flights with the largest inbound aircraft delay. Requires the previous-leg feature."""
    prev_delay = col(PREVIOUS_LEG.name)
    return (
        flights.where(prev_delay >= min_delay_minutes)
        .select(
            "flight_id",
            "fl_date",
            "flight_number",
            prev_delay,
            "dep_delay",
            "arr_delay",
            is_delayed().alias(LABEL),
        )
        .orderBy(prev_delay.desc(), "flight_id")
        .limit(top)
    )


def cascade_effect(flights: DataFrame) -> DataFrame:
    """Aggregate punctuality by carrier and inbound delay bucket. Requires the previous-leg feature."""
    prev_delay = col(PREVIOUS_LEG.name)
    delay_bucket = (
        when(prev_delay.isNull(), "unknown")
        .when(prev_delay < DELAY_THRESHOLD_MINUTES, "on_time")
        .when(prev_delay < SEVERE_THRESHOLD_MINUTES, "late")
        .otherwise("severe")
    )
    return flights.groupBy("carrier_code", delay_bucket.alias("previous_leg")).agg(
        *aggregate_measures(*PUNCTUALITY_MEASURES)
    )


def build_aircraft_timeline(star: StarSchema) -> DataFrame:
    """Sequence each aircraft's legs by UTC departure time and compute the ground time since the previous leg.

    Legs without a tail number or without UTC timestamps are excluded.
    """
    timestamped_flights = with_utc_timestamps(star.where(has_tail_number())).dropna(
        subset=["departed_at", "arrived_at"]
    )
    legs = timestamped_flights.select(
        "flight_id", "tail_number", "origin", "dest", "departed_at", "arrived_at"
    )
    [slice_plan] = plan_slices(
        legs, _DEPARTURE_ORDERING, row_count=star.flights.count()
    )
    window = slice_plan.window
    lag_columns = {
        f"prev_{name}": lag(name).over(window)
        for name in ("flight_id", "arrived_at", "dest")
    }
    is_connected = when(
        col("prev_flight_id").isNotNull(), col("prev_dest").eqNullSafe(col("origin"))
    )
    return slice_plan.with_columns(legs, lag_columns).select(
        "flight_id",
        "tail_number",
        "departed_at",
        "arrived_at",
        "prev_flight_id",
        minutes_between("prev_arrived_at", "departed_at").alias("ground_minutes"),
        is_connected.alias("connected"),
    )


def with_utc_timestamps(star: StarSchema) -> DataFrame:
    """Add ``due_at`` (scheduled departure), ``departed_at`` and ``arrived_at`` timestamps to staged flights.

    Source times are local and wrap at midnight, so each timestamp is derived from the schedule, the delay
    and the origin's UTC offset. It is null if any of its inputs is null.
    """
    scheduled_minutes = hhmm_to_minutes("crs_dep_time")
    departure_minutes = scheduled_minutes + col("dep_delay")
    minute_offsets = {
        "due_at": scheduled_minutes,
        "departed_at": departure_minutes,
        "arrived_at": departure_minutes + col("actual_elapsed_time"),
    }
    airports = star.dimensions(AIRPORTS).withColumn(
        "timezone", parse_utc_offset("timezone")
    )
    flights = star.with_dimension(AIRPORTS, airports).described("origin_timezone")
    utc_offset = col("origin_timezone")
    return flights.withColumns(
        {
            name: local_time_to_timestamp("fl_date", minutes, utc_offset)
            for name, minutes in minute_offsets.items()
        }
    )


def trace_delay_chains(flights: DataFrame) -> DataFrame:
    """Trace each delayed flight back to the leg of its aircraft where the delay began.

    A delay is propagated if the flight reports a late-aircraft delay and the previous leg was also delayed. A
    chain is therefore a run of consecutive legs, identified with running counts rather than by iterating.
    """
    legs = flights.where(has_tail_number()).select(
        "tail_number", *ACTUAL_DEPARTURE_ORDER, "arr_delay", "late_aircraft_delay"
    )
    [slice_plan] = plan_slices(legs, PREVIOUS_LEG.ordering)
    window = slice_plan.window

    is_propagated = (col("late_aircraft_delay") > 0) & (
        lag("arr_delay").over(window) >= DELAY_THRESHOLD_MINUTES
    )
    flagged_legs = slice_plan.spread(legs).withColumn(
        "is_root", ~is_propagated.eqNullSafe(True)
    )
    root_count = count_if("is_root")
    delayed_legs = (
        slice_plan.without_lead_in(flagged_legs)
        .where(is_delayed())
        .withColumns(
            {
                "run": root_count.over(cumulative_frame(window)),
                "last_run": root_count.over(unbounded_frame(window)),
            }
        )
    )

    run_window = Window.partitionBy(*slice_plan.partition, "run").orderBy(
        *ACTUAL_DEPARTURE_ORDER
    )
    chain_columns = {
        "root_flight_id": first("flight_id").over(cumulative_frame(run_window)),
        "depth": row_number().over(run_window) - 1,
        "chain_flights": count("*").over(unbounded_frame(run_window)),
        "chain_minutes": F.sum("arr_delay").over(unbounded_frame(run_window)),
    }
    runs = delayed_legs.withColumns(chain_columns).select(
        "flight_id", *slice_plan.partition, "run", "last_run", *chain_columns
    )
    if slice_plan.cuts is not None:
        runs = _merge_chains_across_slices(materialize(runs), slice_plan)
    return runs.select("flight_id", "tail_number", *chain_columns)


def _merge_chains_across_slices(runs: DataFrame, slice_plan: SlicePlan) -> DataFrame:
    """Merge chains that span slice boundaries. Run 0 of a slice has no root and continues an earlier run.

    Only the first and last run in each slice of a sliced aircraft are involved, so the windows here hold
    at most two rows per boundary.
    """
    sliced_aircraft = slice_plan.first_rows().select("tail_number").distinct()
    first_and_last_runs = runs.where("depth = 0 AND run IN (0, last_run)")
    boundary_runs = slice_plan.attach_per_cut(
        first_and_last_runs, sliced_aircraft, ["tail_number"], "left_semi"
    )
    aircraft_window = Window.partitionBy("tail_number").orderBy("_slice", "run")
    chain_window = Window.partitionBy("tail_number", "chain").orderBy("_slice", "run")
    merged_chains = boundary_runs.withColumn(
        "chain", count_if(col("run") > 0).over(aircraft_window)
    ).select(
        *slice_plan.partition,
        "run",
        first("root_flight_id").over(chain_window).alias("whole_root"),
        (F.sum("chain_flights").over(chain_window) - col("chain_flights")).alias(
            "flights_before"
        ),
        F.sum("chain_flights")
        .over(unbounded_frame(chain_window))
        .alias("whole_flights"),
        F.sum("chain_minutes")
        .over(unbounded_frame(chain_window))
        .alias("whole_minutes"),
    )
    return slice_plan.attach_per_cut(
        runs, merged_chains, [*slice_plan.partition, "run"]
    ).withColumns(
        {
            "root_flight_id": coalesce("whole_root", "root_flight_id"),
            "depth": (col("depth") + coalesce("flights_before", lit(0))).cast("int"),
            "chain_flights": coalesce("whole_flights", "chain_flights"),
            "chain_minutes": coalesce("whole_minutes", "chain_minutes"),
        }
    )
