"""Data quality checks, load audits and reconciliation across layers.

``folder`` is either a warehouse or a folder of bronze inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blocktime.concurrency import run_concurrently
from blocktime.functions.clock import MONTH_COLUMNS
from blocktime.functions.frames import union_all
from blocktime.functions.measures import aggregate_measures
from blocktime.operators import (
    audits,
    corrections,
    coverage,
    dimensions,
    plausibility,
    quality,
    staging,
)
from blocktime.operators.dimensions import DIMENSIONS
from blocktime.operators.quality import FACT_CHECKS, WAREHOUSE_CHECKS, Check
from blocktime.plans.models import BRONZE_TABLES, open_models
from blocktime.plans.runs import JobRun
from blocktime.sources.inputs import InputReader
from blocktime.storage.warehouse import Warehouse

UNIQUE_KEYS = (
    "dim_airports.airport_sk",
    "dim_carriers.carrier_sk",
    "stg_airports.airport_code",
    "stg_carriers.carrier_code",
    "carriers_lookup.iata",
)
PREVIEW_TABLES = (*BRONZE_TABLES, "stg_airports", "stg_carriers")


def _load_raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    return open_models(spark, folder).raw()


def quality_report(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Run all checks on the gold tables. Only failures of severity ``error`` mark the run as failed in ``run_log``."""
    read_table = open_models(spark, folder).gold(
        needed={check.column for check in checks}
    )
    return JobRun(Warehouse(spark, location), "quality_report").finish_with_tests(
        read_table, checks
    )


def failing_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flights that fail each fact table check, with the offending value."""
    fact_df = open_models(spark, folder).fact(
        ["flight_id", *(check.column for check in FACT_CHECKS)]
    )
    return quality.find_failing_rows(fact_df, "flight_id", FACT_CHECKS)


def failing_unique_keys(
    spark: SparkSession, folder: str, keys: Sequence[str] = UNIQUE_KEYS
) -> DataFrame:
    """Find duplicate values in each ``table.column``. For lookup tables, only the latest extract is checked."""
    models = open_models(spark, folder)
    dims_by_lookup = {dim.lookup_table: dim for dim in DIMENSIONS}

    def read_table(name: str) -> DataFrame:
        return (
            staging.get_latest_extract(models.lookup(dims_by_lookup[name]))
            if name in dims_by_lookup
            else models.table(name)
        )

    return quality.find_duplicate_keys(
        read_table, [tuple(key.split(".", 1)) for key in keys]
    )


def preview_tables(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = PREVIEW_TABLES,
    bronze_rows: int = 3,
    rows: int = 5,
) -> DataFrame:
    """Return a few full rows from each table as JSON, for manual inspection of a load or model."""
    models = open_models(spark, folder)
    row_limits = {
        name: bronze_rows if name in BRONZE_TABLES else rows for name in tables
    }
    return union_all(
        audits.preview(name, models.table(name), limit)
        for name, limit in row_limits.items()
    )


def review_bronze_tables(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Profile each bronze column's type, row and null counts. Also write ``bronze_previews`` and ``bronze_row_counts``."""
    source = Warehouse(spark, folder)
    warehouse = Warehouse(spark, location)
    read_table = (
        source.read
        if source.has_flights()
        else InputReader(spark, folder).read_as_stored
    )
    tables = {name: read_table(name) for name in BRONZE_TABLES}
    run_concurrently(
        spark,
        lambda: warehouse.store(
            "bronze_previews",
            union_all(audits.preview(*table) for table in tables.items()),
        ),
        lambda: warehouse.store("bronze_row_counts", audits.row_counts(tables)),
    )
    return audits.profile_columns(tables)


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each bronze table."""
    models = open_models(spark, folder)
    return audits.row_counts({name: models.bronze(name) for name in BRONZE_TABLES})


def status_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze records by outcome: completed, disrupted, missing status or dropped."""
    return coverage.status_counts(_load_raw_flights(spark, folder))


def loaded_months(spark: SparkSession, folder: str) -> DataFrame:
    """List the months already present in bronze, which the monthly load skips."""
    return audits.loaded_months(_load_raw_flights(spark, folder)).orderBy(
        *MONTH_COLUMNS
    )


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """List the months missing from bronze before each past load, with the number of rows it added for each."""
    return audits.missing_months(_load_raw_flights(spark, folder))


def monthly_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze records per month, in chronological order."""
    return audits.monthly_counts(_load_raw_flights(spark, folder))


def thin_days(spark: SparkSession, folder: str, min_share: float = 0.5) -> DataFrame:
    """Find days with unusually low record volume for a carrier, which monthly counts would hide."""
    return plausibility.find_low_volume_days(
        open_models(spark, folder).staged(), min_share
    )


def record_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights with inconsistent dates, times, delays or delay causes, per month."""
    return plausibility.check_record_consistency(open_models(spark, folder).completed())


def corrected_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns change when the publisher resends a flight, and how often."""
    return corrections.corrected_columns(open_models(spark, folder).staged())


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Show how late-arriving records restated each month's KPIs, to judge when a month is stable enough to report."""
    return corrections.compute_monthly_restatements(
        open_models(spark, folder).completed("loaded_at")
    )


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature table's class balance: total flights and flights labelled as delayed."""
    counts_df = (
        open_models(spark, folder)
        .completed()
        .agg(*aggregate_measures("total_flights", "delayed_flights"))
    )
    return counts_df.toDF("total", "delayed_count")


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly record counts across bronze, staging, the fact table and each mart."""
    models = open_models(spark, folder)
    return coverage.reconcile_layers(models.raw(), models.known)


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find carrier and airport codes that appear in flights but in no lookup extract, with their flight volume."""
    models = open_models(spark, folder)
    return coverage.find_unmatched_codes(models.completed(), models.known)


def repeated_lookup_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes duplicated within a lookup extract. The dimension history keeps only one of the duplicate rows."""
    models = open_models(spark, folder)
    return union_all(
        dimensions.find_duplicate_codes(models.lookup(dim), dim) for dim in DIMENSIONS
    )


def dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List every change to a tracked airport or carrier attribute, with the old and new values."""
    models = open_models(spark, folder)
    return union_all(
        dimensions.get_attribute_changes(models.history(dim), dim) for dim in DIMENSIONS
    )


def as_of_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flights that would keep, change or lose their surrogate keys under a point-in-time join."""
    models = open_models(spark, folder)
    return coverage.as_of_coverage(models.completed(), models.published)
