"""Airport and carrier dimensions: deduplication, SCD Type 2 history and publishing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    md5,
    row_number,
    struct,
)

from blocktime.functions.clock import END_OF_TIME, utc_literal, format_utc
from blocktime.operators import staging


@dataclass(frozen=True)
class Dimension:
    """Specification for building a dimension from a manually maintained lookup table.

    A change in a ``tracked`` attribute creates a new version; untracked attributes keep their values from
    the start of the version. Duplicate codes within an extract are resolved by sorting ascending
    on the SQL expressions in ``preference`` and keeping the first row.
    """

    name: str
    code: str
    surrogate_key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    preference: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.code, *self.attributes)

    @property
    def lookup_table(self) -> str:
        return f"{self.name}_lookup"

    @property
    def history_table(self) -> str:
        return f"{self.name}_snapshot"

    @property
    def gold_table(self) -> str:
        return f"dim_{self.name}"


AIRPORTS = Dimension(
    name="airports",
    code="airport_code",
    surrogate_key="airport_sk",
    attributes=(
        "airport_name",
        "city",
        "country",
        "latitude",
        "longitude",
        "timezone",
        "tz_database_timezone",
    ),
    tracked=("airport_name", "city", "country", "timezone"),
    preference=("entity_id",),
    clean=staging.clean_airports,
)
CARRIERS = Dimension(
    name="carriers",
    code="carrier_code",
    surrogate_key="carrier_sk",
    attributes=("carrier_name", "country", "active"),
    tracked=("carrier_name", "country", "active"),
    preference=("active IS DISTINCT FROM 'Y'", "carrier_name", "country", "active"),
    clean=staging.clean_carriers,
)
DIMENSIONS = (AIRPORTS, CARRIERS)


def stage_airports(lookup: DataFrame) -> DataFrame:
    """Return the airports in the latest extract, without deduplicating rows or codes."""
    return AIRPORTS.clean(staging.get_latest_extract(lookup)).select(*AIRPORTS.columns)


def stage_carriers(lookup: DataFrame) -> DataFrame:
    """Return one carrier per code from the latest extract, preferring active carriers."""
    return get_latest_attributes(staging.get_latest_extract(lookup), CARRIERS)


def get_latest_attributes(lookup: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each code's tracked attributes from the latest extract that contains it.

    These match the current version, so callers that need no surrogate keys can skip the history.
    """
    return _deduplicate_lookup(lookup, dimension, [dimension.code]).select(
        dimension.code, *dimension.tracked
    )


def get_known_codes(lookup: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct codes across all extracts. Once seen, a code always has a current version."""
    return dimension.clean(lookup).select(dimension.code).distinct()


def find_duplicate_codes(lookup: DataFrame, dimension: Dimension) -> DataFrame:
    """Return codes duplicated within an extract, with their row counts and distinct entity counts."""
    return (
        dimension.clean(lookup)
        .groupBy("extracted_at", col(dimension.code).alias("code"))
        .agg(
            count("*").alias("n_records"),
            count_distinct("entity_id").alias("n_entities"),
        )
        .where("n_records > 1")
        .select(lit(dimension.name).alias("lookup_name"), "*")
    )


def merge_extracts(
    history: DataFrame | None, lookup: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge any number of extracts into an SCD Type 2 history, as if applied sequentially.

    Existing versions and extract rows are both timestamped snapshots of a code. A snapshot that differs
    from the previous one starts a version, which is valid until the next one starts. A code missing from
    an extract has no snapshot there, so its version stays open. Extracts taken at or before the
    history's last change are skipped; :func:`find_backdated_rows` finds any that the history does not reflect.
    """
    if history is not None:
        last_change = history.agg(F.max("valid_from")).scalar()
        lookup = lookup.where(coalesce(col("extracted_at") > last_change, lit(True)))
    deduplicated = _deduplicate_lookup(
        lookup, dimension, [dimension.code, "extracted_at"]
    )
    snapshots = deduplicated.select(
        *dimension.columns, col("extracted_at").alias("valid_from")
    )
    if history is not None:
        snapshots = snapshots.unionByName(history.drop("valid_to"))

    version_window = Window.partitionBy(dimension.code).orderBy("valid_from")
    tracked = struct(*dimension.tracked)
    return (
        snapshots.withColumn(
            "unchanged", tracked.eqNullSafe(lag(tracked).over(version_window))
        )
        .where("NOT unchanged")
        .drop("unchanged")
        .withColumn("valid_to", lead("valid_from").over(version_window))
    )


def find_backdated_rows(
    history: DataFrame, lookup: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return rows skipped by :func:`merge_extracts` that match no version valid at their extraction time."""
    skipped_rows = lookup.where(
        col("extracted_at") <= history.agg(F.max("valid_from")).scalar()
    )
    deduplicated = _deduplicate_lookup(
        skipped_rows, dimension, [dimension.code, "extracted_at"]
    )
    match_key = struct(dimension.code, *dimension.tracked)
    extracted_at = col("extracted_at")
    versions = history.select(match_key.alias("version"), "valid_from", "valid_to")
    was_valid = (col("valid_from") <= extracted_at) & coalesce(
        extracted_at < col("valid_to"), lit(True)
    )
    unmatched_rows = deduplicated.join(
        versions, (match_key == col("version")) & was_valid, "left_anti"
    )
    return unmatched_rows.select(*dimension.columns, "extracted_at")


def publish(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return every version with a surrogate key stable across extracts, non-null validity bounds and a current flag."""
    return history.select(
        md5(concat_ws("-", dimension.code, format_utc("valid_from"))).alias(
            dimension.surrogate_key
        ),
        *dimension.columns,
        "valid_from",
        coalesce("valid_to", utc_literal(END_OF_TIME)).alias("valid_to"),
        isnull("valid_to").alias("is_current"),
    )


def format_validity_bounds(versions: DataFrame) -> DataFrame:
    """Format validity bounds as UTC strings, for clients whose timestamps cannot represent the year 9999."""
    return versions.withColumns(
        {bound: format_utc(bound) for bound in ("valid_from", "valid_to")}
    )


def find_multi_version_codes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the codes whose tracked attributes have changed, with their version counts."""
    return (
        history.groupBy(dimension.code)
        .agg(count("*").alias("version_count"))
        .where("version_count > 1")
    )


def get_attribute_changes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per code, version and changed tracked attribute, with the old and new values."""
    version_window = Window.partitionBy(dimension.code).orderBy("valid_from")

    def build_change_struct(attribute: str) -> Column:
        old_value = col("before")[attribute].cast("string")
        new_value = col(attribute).cast("string")
        return struct(
            lit(attribute).alias("attribute"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )

    return (
        history.withColumn(
            "before", lag(struct(*dimension.tracked)).over(version_window)
        )
        .where("before IS NOT NULL")
        .select(
            lit(dimension.name).alias("lookup_name"),
            col(dimension.code).alias("code"),
            col("valid_from").alias("changed_at"),
            inline(array(*map(build_change_struct, dimension.tracked))),
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def _deduplicate_lookup(
    lookup: DataFrame, dimension: Dimension, key_columns: Sequence[str]
) -> DataFrame:
    """Clean the lookup and keep, for each key, the preferred row from its latest extract.

    Spark also applies the window group limit before the shuffle, so a skewed code does not create an oversized task.
    """
    rank_window = Window.partitionBy(*key_columns).orderBy(
        desc("extracted_at"), *map(expr, dimension.preference)
    )
    return (
        dimension.clean(lookup)
        .withColumn("place", row_number().over(rank_window))
        .where("place = 1")
    )
