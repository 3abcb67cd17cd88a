"""Star schema of flight facts with carrier, origin airport and destination airport dimensions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from blocktime.concurrency import map_concurrently
from blocktime.functions.measures import (
    finalize_measures,
    merge_partial_measures,
    partial_measures,
    summed_parts,
)
from blocktime.operators.dimensions import AIRPORTS, CARRIERS, Dimension
from blocktime.operators.joins import LookupTable
from blocktime.storage.scratch import checkpoint

# Returns the DataFrame for a given dimension.
DimensionLoader = Callable[[Dimension], DataFrame]

_JOIN_KEY = "_link"


@dataclass(frozen=True)
class DimensionRole:
    """A role in which flights reference a dimension: by ``code`` in staging, by ``key`` in the fact table.

    ``attributes`` maps dimension columns to their role-specific names on a flight.
    """

    name: str
    dimension: Dimension
    attributes: Mapping[str, str]

    @property
    def code(self) -> str:
        return self.attributes[self.dimension.code]

    @property
    def key(self) -> str:
        return self.attributes[self.dimension.surrogate_key]

    @property
    def link(self) -> str:
        """The name of the temporary join key column for this role."""
        return f"_{self.name}"

    def columns(self, requested: Collection[str]) -> dict[str, str]:
        """Map the join key and the requested attributes from dimension columns to role-specific names."""
        return {_JOIN_KEY: self.link} | {
            column: name
            for column, name in self.attributes.items()
            if name in requested
        }


def _build_airport_role(role_name: str) -> DimensionRole:
    attributes = {
        "airport_sk": f"{role_name}_airport_sk",
        "airport_code": role_name,
        "airport_name": f"{role_name}_airport",
        "city": f"{role_name}_city",
        "country": f"{role_name}_country",
        "timezone": f"{role_name}_timezone",
    }
    return DimensionRole(role_name, AIRPORTS, attributes)


CARRIER = DimensionRole(
    "carrier",
    CARRIERS,
    {name: name for name in ("carrier_sk", "carrier_code", "carrier_name")},
)
ORIGIN = _build_airport_role("origin")
DEST = _build_airport_role("dest")
ROLES = (CARRIER, ORIGIN, DEST)


@dataclass(frozen=True)
class StarSchema:
    """Flights and their dimensions, with methods to filter, join and aggregate them.

    ``flights`` is either the fact table, with ``dimensions`` loading the published dimensions, or
    staged flights, with ``dimensions`` loading one row per code. Both produce the same results, so a
    report can run on the stored gold tables or directly on bronze. A flight with no match for a role
    gets null attributes for it, unless the role is ``required``, in which case the flight is dropped.
    """

    flights: DataFrame
    dimensions: DimensionLoader
    required: tuple[DimensionRole, ...] = ()
    is_condensed: bool = False

    def matched(self, *roles: DimensionRole) -> StarSchema:
        """Keep only flights that have a matching dimension row for each of these roles."""
        return replace(self, required=(*self.required, *roles))

    def where(self, condition: Column) -> StarSchema:
        """Filter flights by a condition on their own columns."""
        return replace(self, flights=self.flights.where(condition))

    def at(self, role: DimensionRole, code: str) -> StarSchema:
        """Filter flights to one code in a role, using a predicate that can be pushed down to the scan."""
        if not self._is_fact:
            return self.where(col(role.code) == code)
        versions = (
            self._linked(role.dimension)
            .where(col(role.dimension.code) == code)
            .select(_JOIN_KEY)
            .collect()
        )
        return self.where(col(role.key).isin([key for [key] in versions]))

    def selected(
        self, months: Collection[int] = (), carrier_names: Collection[str] = ()
    ) -> StarSchema:
        """Apply a report's month number and carrier name filters. An empty collection disables that filter."""
        star = self.where(col("flight_month").isin(*months)) if months else self
        if not carrier_names:
            return star
        selected_carriers = self.dimensions(CARRIERS).where(
            col("carrier_name").isin(*carrier_names)
        )
        return star.with_dimension(CARRIERS, selected_carriers).matched(CARRIER)

    def with_dimension(self, target: Dimension, df: DataFrame) -> StarSchema:
        """Return a copy that uses ``df`` for the ``target`` dimension."""
        return replace(
            self,
            dimensions=lambda dimension: (
                df if dimension is target else self.dimensions(dimension)
            ),
        )

    def described(self, *attributes: str) -> DataFrame:
        """Join the given dimension attributes onto the flights, replacing flight columns of the same name."""
        roles = self._roles(attributes)

        def build_lookup(dimension: Dimension) -> LookupTable:
            columns = {
                column
                for role in roles
                if role.dimension is dimension
                for column in role.columns(attributes)
            }
            return LookupTable.of(
                self._linked(dimension).select(*sorted(columns)), [_JOIN_KEY]
            )

        lookups = map_concurrently(
            self.flights.sparkSession, build_lookup, (role.dimension for role in roles)
        )
        df = self.flights.select("*", *map(self._link, roles)).drop(*attributes)
        for role in roles:
            role_lookup = lookups[role.dimension].select(role.columns(attributes))
            df = role_lookup.attach(df, self._join_type(role)).drop(role.link)
        return df

    def summarize(
        self, group_cols: Sequence[str], measure_names: Sequence[str]
    ) -> DataFrame:
        """Aggregate the named measures, grouped by flight columns and dimension attributes."""
        totals = self.partial_totals(group_cols, measure_names)
        if not self._roles(group_cols):
            return totals.select(*group_cols, *finalize_measures(*measure_names))
        return totals.groupBy(*group_cols).agg(*merge_partial_measures(*measure_names))

    def partial_totals(
        self, group_cols: Sequence[str], measure_names: Sequence[str]
    ) -> DataFrame:
        """Return additive partial aggregates of the named measures, still to be merged by ``group_cols``.

        Flights are aggregated before the dimension joins, which avoids flight-level joins and hot keys.
        """
        roles = self._roles(group_cols)
        dimension_dfs = {
            dimension: self._linked(dimension)
            for dimension in {role.dimension for role in roles}
        }
        flight_cols = [
            name
            for name in group_cols
            if not any(name in role.attributes.values() for role in roles)
        ]
        totals = self._totals([*flight_cols, *map(self._link, roles)], measure_names)
        for role in roles:
            columns = role.columns(group_cols)
            role_df = (
                dimension_dfs[role.dimension].select(*columns).toDF(*columns.values())
            )
            totals = totals.join(role_df, role.link, self._join_type(role)).drop(
                role.link
            )
        return totals

    def condensed(
        self, group_cols: Sequence[str], measure_names: Sequence[str]
    ) -> StarSchema:
        """Return a copy pre-aggregated by carrier, route and ``group_cols``, so that summaries share one scan."""
        totals = self._totals(
            [*group_cols, *map(self._foreign_key, ROLES)], measure_names
        )
        return replace(self, flights=checkpoint(totals), is_condensed=True)

    def _totals(
        self, group_cols: Sequence[Column | str], measure_names: Sequence[str]
    ) -> DataFrame:
        build_aggregates = summed_parts if self.is_condensed else partial_measures
        return self.flights.groupBy(*group_cols).agg(*build_aggregates(*measure_names))

    @property
    def _is_fact(self) -> bool:
        return CARRIER.key in self.flights.columns

    def _roles(self, columns: Collection[str]) -> list[DimensionRole]:
        """Return the roles that are required or that provide any of ``columns``."""
        return [
            role
            for role in ROLES
            if role in self.required or set(columns) & set(role.attributes.values())
        ]

    def _join_type(self, role: DimensionRole) -> str:
        return "inner" if role in self.required else "left"

    def _foreign_key(self, role: DimensionRole) -> str:
        return role.key if self._is_fact else role.code

    def _link(self, role: DimensionRole) -> Column:
        return col(self._foreign_key(role)).alias(role.link)

    def _linked(self, dimension: Dimension) -> DataFrame:
        key_col = dimension.surrogate_key if self._is_fact else dimension.code
        return self.dimensions(dimension).withColumn(_JOIN_KEY, col(key_col))
