"""The silver and gold models, derived from the three bronze tables or read from a built warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from blocktime.functions.clock import MONTH_COLUMNS, date_literal
from blocktime.functions.measures import PUNCTUALITY_MEASURES
from blocktime.operators import dimensions, facts, features, marts, staging
from blocktime.operators.dimensions import AIRPORTS, CARRIERS, Dimension
from blocktime.operators.features import LookbackFeature
from blocktime.operators.star import StarSchema
from blocktime.sources.inputs import InputReader
from blocktime.storage.scratch import checkpoint, materialize
from blocktime.storage.warehouse import Warehouse

BRONZE_TABLES = ("flights_raw", "airports_lookup", "carriers_lookup")
FEATURE_TABLE = "int_flights_enriched"
FACT_TABLE = "fct_flights"
CARRIER_MART = "agg_carrier_monthly_performance"
ROUTE_MART = "agg_route_delay_trends"
GOLD_TABLES = (
    AIRPORTS.gold_table,
    CARRIERS.gold_table,
    FACT_TABLE,
    CARRIER_MART,
    ROUTE_MART,
)


def open_models(spark: SparkSession, folder: str) -> Models:
    """Return the stored models if ``folder`` is a warehouse, otherwise derive them from its input tables."""
    warehouse = Warehouse(spark, folder)
    return (
        StoredModels(warehouse)
        if warehouse.has_flights()
        else Models.over(spark, folder)
    )


class Models:
    """Builds each model as a DataFrame, using only the transformations that it needs. Nothing is published.

    For example, the carrier mart equals an aggregate of the fact table, but needs none of its window functions.
    ``bronze`` returns a bronze table by name.
    """

    def __init__(self, bronze: Callable[[str], DataFrame]):
        self.bronze = bronze

    @staticmethod
    def over(spark: SparkSession, folder: str) -> Models:
        """Create the models from the bronze tables in an input folder."""
        return Models(InputReader(spark, folder).read)

    def raw(self) -> DataFrame:
        """Return the bronze flight records."""
        return self.bronze("flights_raw")

    def staged(self, *extra_columns: str) -> DataFrame:
        """Return the valid flight records in the staging schema, followed by ``extra_columns`` from bronze."""
        return staging.stage_flights(self.raw(), *extra_columns)

    def completed(self, *extra_columns: str) -> DataFrame:
        """Return the staged flights that were neither cancelled nor diverted."""
        return staging.completed(self.staged(*extra_columns))

    def enriched(self, *columns: str) -> DataFrame:
        """Return the feature table, optionally limited to ``columns``."""
        return features.enrich(self.completed(), *columns)

    def enriched_once(self, *columns: str) -> DataFrame:
        """Like :meth:`enriched`, but materialized for jobs that scan the features several times."""
        return materialize(self.enriched(*columns))

    def enriched_since(self, start_date: date, *columns: str) -> DataFrame:
        """Like :meth:`enriched`, but filtered to flights on or after ``start_date``."""
        return self.enriched(*columns).where(col("fl_date") >= date_literal(start_date))

    def with_feature(self, feature: LookbackFeature) -> DataFrame:
        """Return the completed flights with at least the given lookback feature."""
        return features.with_lookback_feature(self.completed(), feature)

    def lookup(self, dimension: Dimension) -> DataFrame:
        """Return all extracts of a dimension's lookup table."""
        return self.bronze(dimension.lookup_table)

    def known(self, dimension: Dimension) -> DataFrame:
        """Return the codes present in a dimension."""
        return dimensions.get_known_codes(self.lookup(dimension), dimension)

    def current(self, dimension: Dimension) -> DataFrame:
        """Return each code with the tracked attributes of its current version."""
        return dimensions.get_latest_attributes(self.lookup(dimension), dimension)

    def history(self, dimension: Dimension) -> DataFrame:
        """Return the SCD Type 2 history built from all extracts."""
        return dimensions.merge_extracts(None, self.lookup(dimension), dimension)

    def published(self, dimension: Dimension) -> DataFrame:
        """Return a dimension with its surrogate keys."""
        return dimensions.publish(self.history(dimension), dimension)

    def fact(self, columns: Sequence[str] = facts.FACT_COLUMNS) -> DataFrame:
        """Return the fact table, optionally limited to ``columns``."""
        return facts.fact(
            self.enriched(*facts.get_source_columns(columns)), self.published, columns
        )

    def star(self, flights: DataFrame | None = None) -> StarSchema:
        """Return a star schema of all completed flights, or the given staged ones, with the current carriers and airports."""
        return StarSchema(
            self.completed() if flights is None else flights, self.current
        )

    def carrier_mart(self) -> DataFrame:
        """Return punctuality measures per carrier and month."""
        return marts.carrier_months(self.star())

    def route_mart(self) -> DataFrame:
        """Return delay and congestion measures per route and month."""
        return marts.route_months(self.star(self.with_feature(features.CONGESTION)))

    def route_delays(self) -> DataFrame:
        """Return the route mart without its congestion score, which avoids a window over all flights."""
        return marts.route_months(self.star(), marts.ROUTE_DELAY_MEASURES)

    def star_and_marts(self) -> tuple[StarSchema, DataFrame, DataFrame]:
        """Return the report page's inputs from a single scan: the star schema, carrier mart and route delays."""
        star = self.star().condensed(MONTH_COLUMNS, PUNCTUALITY_MEASURES)
        return (
            star,
            marts.carrier_months(star),
            marts.route_months(star, marts.ROUTE_DELAY_MEASURES),
        )

    def gold(self, needed: Collection[str]) -> Callable[[str], DataFrame]:
        """Return a loader like :meth:`table` that computes each dimension once and prunes the fact to the ``needed`` columns."""
        fact_columns = [
            column for column in facts.FACT_COLUMNS if column in {"flight_id", *needed}
        ]
        load_dimension = cache(lambda dimension: checkpoint(self.published(dimension)))
        builders = {
            AIRPORTS.gold_table: lambda: load_dimension(AIRPORTS),
            CARRIERS.gold_table: lambda: load_dimension(CARRIERS),
            FACT_TABLE: lambda: facts.fact(
                self.enriched(*facts.get_source_columns(fact_columns)),
                load_dimension,
                fact_columns,
            ),
            CARRIER_MART: self.carrier_mart,
            ROUTE_MART: self.route_mart,
        }
        return lambda name: builders[name]() if name in builders else self.table(name)

    def table(self, name: str) -> DataFrame:
        """Return a bronze table, staging view or model by name. Raises ``FileNotFoundError`` if it does not exist."""
        if name in BRONZE_TABLES:
            return self.bronze(name)
        if name not in _MODEL_BUILDERS:
            raise FileNotFoundError(f"There is no table called {name}")
        return _MODEL_BUILDERS[name](self)


STAGING_VIEWS: dict[str, Callable[[Models], DataFrame]] = {
    "stg_flights": Models.staged,
    "stg_flights_completed": Models.completed,
    "stg_flights_cancelled_diverted": lambda models: staging.disrupted(models.staged()),
    "stg_airports": lambda models: dimensions.stage_airports(models.lookup(AIRPORTS)),
    "stg_carriers": lambda models: dimensions.stage_carriers(models.lookup(CARRIERS)),
}
_MODEL_BUILDERS = STAGING_VIEWS | {
    AIRPORTS.history_table: lambda models: models.history(AIRPORTS),
    CARRIERS.history_table: lambda models: models.history(CARRIERS),
    AIRPORTS.gold_table: lambda models: models.published(AIRPORTS),
    CARRIERS.gold_table: lambda models: models.published(CARRIERS),
    FEATURE_TABLE: Models.enriched,
    FACT_TABLE: Models.fact,
    CARRIER_MART: Models.carrier_mart,
    ROUTE_MART: Models.route_mart,
}


class StoredModels(Models):
    """Reads the same models from a built warehouse, so that a report scans a mart rather than all flights."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.read)
        self._warehouse = warehouse

    def enriched(self, *columns: str) -> DataFrame:
        return self._warehouse.read(FEATURE_TABLE).select(*(columns or ["*"]))

    def enriched_once(self, *columns: str) -> DataFrame:
        return self.enriched(*columns)

    def enriched_since(self, start_date: date, *columns: str) -> DataFrame:
        return self._warehouse.read(FEATURE_TABLE, since=start_date).select(
            *(columns or ["*"])
        )

    def with_feature(self, feature: LookbackFeature) -> DataFrame:
        return self.enriched()

    def lookup(self, dimension: Dimension) -> DataFrame:
        """Return the lookup table as an extract taken now, since the warehouse only stores its latest snapshot."""
        return super().lookup(dimension).withColumn("extracted_at", current_timestamp())

    def known(self, dimension: Dimension) -> DataFrame:
        return self.current(dimension).select(dimension.code)

    def current(self, dimension: Dimension) -> DataFrame:
        return (
            self.published(dimension)
            .where("is_current")
            .select(dimension.code, *dimension.tracked)
        )

    def history(self, dimension: Dimension) -> DataFrame:
        return self._warehouse.read(dimension.history_table)

    def published(self, dimension: Dimension) -> DataFrame:
        return self._warehouse.read(dimension.gold_table)

    def fact(self, columns: Sequence[str] = facts.FACT_COLUMNS) -> DataFrame:
        return self._warehouse.read(FACT_TABLE).select(*columns)

    def star(self, flights: DataFrame | None = None) -> StarSchema:
        return (
            StarSchema(self.fact(), self.published)
            if flights is None
            else super().star(flights)
        )

    def carrier_mart(self) -> DataFrame:
        return self._warehouse.read(CARRIER_MART)

    def route_mart(self) -> DataFrame:
        return self._warehouse.read(ROUTE_MART)

    def route_delays(self) -> DataFrame:
        return self.route_mart().select(
            *marts.ROUTE_MONTH_KEYS, *marts.ROUTE_DELAY_MEASURES
        )

    def star_and_marts(self) -> tuple[StarSchema, DataFrame, DataFrame]:
        return self.star(), self.carrier_mart(), self.route_delays()

    def gold(self, needed: Collection[str]) -> Callable[[str], DataFrame]:
        return self.table

    def table(self, name: str) -> DataFrame:
        return (
            STAGING_VIEWS[name](self)
            if name in STAGING_VIEWS
            else self._warehouse.read(name)
        )
