"""Delay thresholds and measure definitions shared by marts, reports, streams and ad-hoc questions.

A measure is a count or a ratio of two sums. Its components are additive, so a job can pre-aggregate flights
with :func:`partial_measures`, then join, store or regroup the much smaller result, and compute ratios last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

# Minimum arrival delay for a flight to count as delayed or severely delayed.
DELAY_THRESHOLD_MINUTES = 15
SEVERE_THRESHOLD_MINUTES = 60


@dataclass(frozen=True)
class Measure:
    """SQL aggregates over flights: a ``total`` and, for ratios, a ``weight`` used as the denominator."""

    total: str
    weight: str | None = None

    @property
    def sql(self) -> str:
        """The measure's final value as a single SQL aggregate expression."""
        return f"try_divide({self.total}, {self.weight})" if self.weight else self.total


MEASURES = {
    "total_flights": Measure("count(*)"),
    "delayed_flights": Measure(f"count_if(arr_delay >= {DELAY_THRESHOLD_MINUTES})"),
    "pct_delayed": Measure(
        f"count_if(arr_delay >= {DELAY_THRESHOLD_MINUTES})", "count(*)"
    ),
    "avg_dep_delay": Measure("sum(dep_delay)", "count(dep_delay)"),
    "avg_arr_delay": Measure("sum(arr_delay)", "count(arr_delay)"),
    "avg_congestion_score": Measure(
        "sum(origin_hourly_avg_delay_30d)", "count(origin_hourly_avg_delay_30d)"
    ),
}
HEADLINE_MEASURES = ("total_flights", "avg_arr_delay", "pct_delayed")
PUNCTUALITY_MEASURES = (
    "total_flights",
    "avg_dep_delay",
    "avg_arr_delay",
    "pct_delayed",
)


def is_delayed() -> Column:
    """Return whether the arrival delay meets the delay threshold; false if the delay is null."""
    return coalesce(col("arr_delay") >= DELAY_THRESHOLD_MINUTES, lit(False))


def aggregate_measures(*names: str) -> list[Column]:
    """Return aggregates that compute the named measures directly from flights."""
    return [expr(MEASURES[name].sql).alias(name) for name in names]


def partial_measures(*names: str) -> list[Column]:
    """Return aggregates that compute the additive components of the named measures from flights."""
    return [
        expr(aggregate).alias(column)
        for name in names
        for column, aggregate in _partial_aggregates(name).items()
    ]


def summed_parts(*names: str) -> list[Column]:
    """Return aggregates that roll up :func:`partial_measures` rows without finalizing them."""
    return [
        F.sum(column).alias(column)
        for name in names
        for column in _partial_aggregates(name)
    ]


def finalize_measures(*names: str) -> list[Column]:
    """Compute the named measures from a single row of :func:`partial_measures`."""
    return [
        _finalize_measure(*map(col, _partial_aggregates(name))).alias(name)
        for name in names
    ]


def merge_partial_measures(*names: str, where: Column | None = None) -> list[Column]:
    """Aggregate :func:`partial_measures` rows into the named measures, optionally filtered by ``where``."""

    def sum_partial(column: str) -> Column:
        return F.sum(column if where is None else when(where, col(column)))

    return [
        _finalize_measure(*map(sum_partial, _partial_aggregates(name))).alias(name)
        for name in names
    ]


def _partial_aggregates(name: str) -> dict[str, str]:
    """Map a measure's partial aggregate column names to their SQL expressions."""
    measure = MEASURES[name]
    aggregates = {f"{name}_total": measure.total}
    if measure.weight:
        aggregates[f"{name}_weight"] = measure.weight
    return aggregates


def _finalize_measure(total: Column, weight: Column | None = None) -> Column:
    """Return the final count or ratio. With no flights, a count is 0 and a ratio is null."""
    return coalesce(total, lit(0)) if weight is None else try_divide(total, weight)
