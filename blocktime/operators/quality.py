"""Data quality checks, declared per table and column, counted in one scan per table and traceable to failing rows."""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from blocktime.functions.frames import quoted, union_all

log = logging.getLogger(__name__)

CHECK_NAMES = ("not_null", "unique", "accepted_range")
SEVERITIES = ("warn", "error")


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. Only ``accepted_range`` uses the bounds; they are inclusive, and nulls pass."""

    table: str
    column: str
    name: str
    severity: str = "error"
    min_value: float = 0.0
    max_value: float = math.inf

    def __post_init__(self) -> None:
        if self.name not in CHECK_NAMES or self.severity not in SEVERITIES:
            raise ValueError(
                f"A check is one of {CHECK_NAMES} with a severity in {SEVERITIES}, not {self}"
            )

    @property
    def is_per_row(self) -> bool:
        """Whether the check can be evaluated on each row independently."""
        return self.name != "unique"

    def fails(self) -> Column:
        """Return a predicate that is true for rows failing this row-level check."""
        value = col(quoted(self.column))
        return (
            value.isNull()
            if self.name == "not_null"
            else ~value.between(self.min_value, self.max_value)
        )

    def labels(self) -> list[Column]:
        """Return the literal columns that identify this check in the results."""
        return [
            lit(self.table).alias("table_name"),
            lit(self.column).alias("column_name"),
            lit(self.name).alias("check_name"),
            lit(self.severity).alias("severity"),
        ]


# The airport list is maintained manually and lacks a few small airports, so missing airport keys only warn.
FACT_CHECKS = (
    Check("fct_flights", "origin_airport_sk", "not_null", "warn"),
    Check("fct_flights", "dest_airport_sk", "not_null", "warn"),
    Check("fct_flights", "air_time", "accepted_range"),
    Check("fct_flights", "distance", "accepted_range"),
)
WAREHOUSE_CHECKS = (
    *FACT_CHECKS,
    Check("dim_airports", "airport_sk", "not_null"),
    Check("dim_airports", "airport_sk", "unique"),
    Check("dim_carriers", "carrier_sk", "not_null"),
    Check("dim_carriers", "carrier_sk", "unique"),
)


def run_checks(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Return one row per check with its failure count and status: ``pass``, ``warn`` or ``fail``.

    A check on a missing table or column has a null count and does not pass. The other checks still run.
    """
    failure_counts = []
    for table in dict.fromkeys(check.table for check in checks):
        failure_counts += _count_failures(
            _read_table_or_empty(read_table, table),
            [check for check in checks if check.table == table],
        )
    status = (
        when(col("failures") == 0, "pass")
        .when(col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return union_all(failure_counts).withColumn("status", status)


def find_failing_rows(df: DataFrame, key: str, checks: Sequence[Check]) -> DataFrame:
    """Return one row per input row and failed row-level check, with the out-of-range value if there is one."""

    def evaluate_check(check: Check) -> Column:
        value = (
            col(quoted(check.column)) if check.name == "accepted_range" else lit(None)
        )
        return struct(
            check.fails().alias("failed"),
            *check.labels(),
            value.cast("double").alias("bad_value"),
        )

    failing_df = df.where(reduce(operator.or_, (check.fails() for check in checks)))
    check_results = failing_df.select(key, inline(array(*map(evaluate_check, checks))))
    return check_results.where("failed").drop("failed", "table_name")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values in a column, with their row counts."""
    values = df.select(col(quoted(column)).alias("value")).where("value IS NOT NULL")
    return (
        values.groupBy("value")
        .agg(count("*").alias("n_records"))
        .where("n_records > 1")
    )


def find_duplicate_keys(
    read_table: Callable[[str], DataFrame], keys: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the values that fail a ``unique`` check, as strings, per table and column. A missing column yields no rows."""

    def find_column_duplicates(table: str, column: str) -> DataFrame:
        df = _read_table_or_empty(read_table, table)
        if column not in df.columns:
            log.warning("%s has no column %s to test", table, column)
            df = df.limit(0).withColumn(column, lit(None))
        duplicates = find_duplicate_values(df, column).withColumn(
            "value", col("value").cast("string")
        )
        return duplicates.select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )

    return union_all(find_column_duplicates(*key) for key in dict.fromkeys(keys))


def _read_table_or_empty(
    read_table: Callable[[str], DataFrame], name: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame with no columns if it cannot be found."""
    try:
        return read_table(name)
    except (FileNotFoundError, KeyError, AnalysisException) as error:
        log.warning("%s cannot be tested: %s", name, error)
        return SparkSession.active().range(0).select()


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> Iterator[DataFrame]:
    """Yield failure counts for one table's checks. Row-level checks share a scan; each ``unique`` needs a shuffle."""
    single_scan_aggregates = {}
    for check in checks:
        if check.column not in df.columns:
            single_scan_aggregates[check] = F.max(lit(None).cast("bigint"))
        elif check.is_per_row:
            single_scan_aggregates[check] = count_if(check.fails())
        else:
            yield _aggregate_check_results(
                find_duplicate_values(df, check.column), {check: count("*")}
            )
    if single_scan_aggregates:
        yield _aggregate_check_results(df, single_scan_aggregates)


def _aggregate_check_results(
    df: DataFrame, aggregates: Mapping[Check, Column]
) -> DataFrame:
    results = [
        struct(*check.labels(), failures.alias("failures"))
        for check, failures in aggregates.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
