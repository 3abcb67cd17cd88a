"""Analyses of delay sources and propagation by cause, calendar, schedule, aircraft and route network.

``folder`` is either a built warehouse or a folder of bronze inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blocktime.operators import (
    aircraft,
    episodes,
    features,
    leakage,
    network,
    profiles,
    schedules,
    separation,
)
from blocktime.operators.schedules import MAX_CONNECTION_MINUTES, MIN_CONNECTION_MINUTES
from blocktime.plans.models import open_models
from blocktime.queries.reports import MAIN_HUB


def _load_completed_flights(spark: SparkSession, folder: str) -> DataFrame:
    return open_models(spark, folder).completed()


def delay_cause_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each carrier's monthly delay minutes by the five reported causes."""
    return profiles.summarize_delay_causes(_load_completed_flights(spark, folder))


def disruption_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cancellations and diversions per origin and month, with the most common cancellation reason."""
    return profiles.compute_disruption_rates(open_models(spark, folder).staged())


def disruption_episodes(
    spark: SparkSession, folder: str, baseline_multiplier: float = 1.5
) -> DataFrame:
    """Find consecutive days when an airport's cancelled, diverted or delayed departures far exceeded its baseline."""
    return episodes.find_disruption_episodes(
        open_models(spark, folder).staged(), baseline_multiplier
    )


def rebooking_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cancelled flight with the wait until its carrier's next flight on the same route."""
    return schedules.rebooking_waits(open_models(spark, folder).staged())


def missed_connections(
    spark: SparkSession,
    folder: str,
    min_minutes: int = MIN_CONNECTION_MINUTES,
    max_minutes: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Compute the share of scheduled connections missed due to late arrivals, per airport, carrier and month."""
    return schedules.compute_missed_connections(
        _load_completed_flights(spark, folder), min_minutes, max_minutes
    )


def schedule_padding(
    spark: SparkSession, folder: str, percentile: int = 85
) -> DataFrame:
    """Compare scheduled block time with a percentile of actual block time, per carrier and route."""
    return schedules.compute_block_times(
        _load_completed_flights(spark, folder), percentile
    )


def calendar_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delays by holiday season, weekend and scheduled departure hour."""
    return profiles.compute_calendar_profile(_load_completed_flights(spark, folder))


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail arrival delays per carrier and month, which the mean alone does not capture."""
    return profiles.compute_delay_percentiles(_load_completed_flights(spark, folder))


def approx_distinct_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport per month, per year and overall."""
    return profiles.count_distinct_aircraft(_load_completed_flights(spark, folder))


def approx_chronic_delays(
    spark: SparkSession, folder: str, min_share: float = 0.001
) -> DataFrame:
    """Find the combinations of carrier, route and hour that account for the most delayed flights."""
    return profiles.find_chronic_delays(
        _load_completed_flights(spark, folder), min_share
    )


def aircraft_rotation(
    spark: SparkSession, folder: str, tail_number: str = "Z104AA", max_legs: int = 10
) -> DataFrame:
    """Return an aircraft's first ``max_legs`` flights, each with the delay inherited from the previous leg."""
    return aircraft.get_aircraft_rotation(
        _load_completed_flights(spark, folder), tail_number, max_legs
    )


def aircraft_timeline_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence each aircraft's legs in UTC, across midnight and time zones, with the ground time between legs."""
    models = open_models(spark, folder)
    return aircraft.build_aircraft_timeline(models.star(models.completed()))


def worst_cascades(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Return the flights whose aircraft had the largest arrival delay on its previous leg."""
    return aircraft.worst_cascades(
        open_models(spark, folder).with_feature(features.PREVIOUS_LEG), top=top
    )


def cascade_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how strongly the previous leg's delay propagates to the next flight, per carrier."""
    return aircraft.cascade_effect(
        open_models(spark, folder).with_feature(features.PREVIOUS_LEG)
    )


def delay_cascade_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each delayed flight back to the leg of the same aircraft where the delay originated."""
    return aircraft.trace_delay_chains(_load_completed_flights(spark, folder))


def airport_delay_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Score airports with PageRank by how much delay they propagate through the route network."""
    return network.compute_delay_pagerank(_load_completed_flights(spark, folder))


def fewest_legs_from_hub(
    spark: SparkSession, folder: str, hub: str = MAIN_HUB
) -> DataFrame:
    """Compute the shortest path, in legs, from a hub to every airport over the routes flown in each month."""
    return network.compute_shortest_paths(_load_completed_flights(spark, folder), hub)


def adjusted_carrier_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each carrier's delay rate, adjusted for its mix of departure airports and hours."""
    return network.compute_adjusted_delay_rates(_load_completed_flights(spark, folder))


def feature_label_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each of the seven features individually separates delayed from on-time flights."""
    return separation.compute_feature_strength(
        open_models(spark, folder).enriched(*features.FEATURES, features.LABEL)
    )


def feature_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each lookback feature uses a delay that was not yet known at scheduled departure."""
    models = open_models(spark, folder)
    return leakage.feature_leakage(models.star(models.completed()))
