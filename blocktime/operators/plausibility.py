"""Source data audits for cross-column consistency and daily completeness.

Staging accepts the source's calendar columns, delays and causes without validation, and the monthly load
treats a month as complete once it has any record. These audits show where those assumptions fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    month,
    sequence,
    struct,
    weekday,
    when,
    year,
)

from blocktime.functions.clock import (
    MINUTES_PER_DAY,
    hhmm_to_minutes,
    flight_month_start,
)
from blocktime.functions.measures import is_delayed
from blocktime.operators.profiles import DELAY_CAUSES
from blocktime.storage.scratch import checkpoint


def check_record_consistency(flights: DataFrame) -> DataFrame:
    """Count the completed flights checked and failed per month and rule, with one example of a failing flight."""

    def aggregate_rule_results(rule: str, passed: Column) -> Column:
        return struct(
            lit(rule).alias("rule"),
            count(passed).alias("checked_flights"),
            count_if(~passed).alias("failures"),
            F.min(when(~passed, col("flight_id"))).alias("example_flight_id"),
        )

    rules = _build_consistency_rules()
    rule_results = flights.select(
        "flight_id",
        flight_month_start(),
        *(predicate.alias(rule) for rule, predicate in rules.items()),
    )
    monthly_results = rule_results.groupBy("fl_month").agg(
        array(*(aggregate_rule_results(rule, col(rule)) for rule in rules)).alias(
            "rules"
        )
    )
    return monthly_results.select("fl_month", inline("rules"))


def find_low_volume_days(
    staged_flights: DataFrame, min_share: float = 0.5, lookback_weeks: int = 8
) -> DataFrame:
    """Find days when a carrier's flight count is below ``min_share`` of its baseline, including days with no flights.

    The baseline is the mean for the same weekday over the previous ``lookback_weeks``, ignoring days with no flights.
    Dates after the table's latest date are excluded. Aggregating to daily counts first keeps later steps small.
    """
    daily_counts = checkpoint(staged_flights.groupBy("carrier_code", "fl_date").count())
    # Replicate each daily count to the same weekday of the following weeks, so days with no flights get a row.
    exploded_counts = daily_counts.withColumn(
        "weeks_on", explode(sequence(lit(0), lit(lookback_weeks)))
    )
    is_same_day = col("weeks_on") == 0
    target_date = date_add("fl_date", 7 * col("weeks_on"))
    daily_volumes = exploded_counts.groupBy(
        "carrier_code", target_date.alias("fl_date")
    ).agg(
        F.sum(when(is_same_day, col("count")).otherwise(0)).alias("flights"),
        avg(when(~is_same_day, col("count"))).alias("usual_flights"),
    )
    is_in_date_range = col("fl_date") <= daily_counts.agg(F.max("fl_date")).scalar()
    return daily_volumes.where(
        is_in_date_range & (col("flights") < min_share * col("usual_flights"))
    )


def _build_consistency_rules() -> dict[str, Column]:
    """Build the cross-column predicates a completed flight should satisfy. Each is null where it cannot be evaluated."""

    def times_match_delay(prefix: str) -> Column:
        expected_minutes = hhmm_to_minutes(f"crs_{prefix}_time") + col(
            f"{prefix}_delay"
        )
        return (
            expected_minutes - hhmm_to_minutes(f"{prefix}_time")
        ) % MINUTES_PER_DAY == 0

    en_route_delay = col("actual_elapsed_time") - col("crs_elapsed_time")
    total_cause_minutes = sum(col(f"{cause}_delay") for cause in DELAY_CAUSES)
    return {
        "month_of_date": (col("flight_year") == year("fl_date"))
        & (col("flight_month") == month("fl_date")),
        "weekday_of_date": col("day_of_week") == weekday("fl_date") + 1,
        "departure_shows_delay": times_match_delay("dep"),
        "arrival_shows_delay": times_match_delay("arr"),
        "delays_differ_by_time_lost": col("arr_delay")
        == col("dep_delay") + en_route_delay,
        "air_time_within_elapsed": col("air_time") <= col("actual_elapsed_time"),
        "causes_add_up_to_delay": when(
            is_delayed(), col("arr_delay") == total_cause_minutes
        ),
    }
