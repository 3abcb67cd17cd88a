"""Incremental merges into stored tables, rewriting only the month partitions that each load affects.

Each merge commits its rows together with its batch ID, so an interrupted merge is retried and a completed
one is skipped. It also commits the number of rows processed per load day. If more rows arrive later,
from a partial or backdated load, the affected months are recomputed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lead,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
)

from blocktime.functions.clock import (
    MONTH_COLUMNS,
    date_literal,
    flight_month_start,
    utc_literal,
)
from blocktime.functions.measures import (
    finalize_measures,
    partial_measures,
    summed_parts,
)
from blocktime.operators import corrections, features
from blocktime.operators.features import (
    LOOKBACK_FEATURES,
    WINDOW_FEATURES,
    WINDOW_INPUTS,
    LookbackFeature,
)
from blocktime.operators.marts import ROUTE_DELAY_MEASURES, ROUTE_MONTH_KEYS
from blocktime.operators.star import DEST, ORIGIN, DimensionLoader
from blocktime.storage.table import BatchId, Table, build_partition_filter
from blocktime.storage.warehouse import Warehouse

LATEST_FLIGHTS = "latest_flights"
ROUTE_MONTHS = "route_months"
FLIGHT_FEATURES = "flight_features"

_LOAD_TIME_COLUMN = "loaded_at"
_DAILY_ROW_COUNT_PREFIX = "rows loaded on day "


@dataclass(frozen=True)
class LateArrivals:
    """Late-arriving data: the ``rows`` of the affected load days, and all rows up to the watermark (``due``)."""

    batch: BatchId
    rows: DataFrame
    due: DataFrame


def iter_pending_batches(
    table: Table, source: DataFrame, boundaries: Sequence[datetime]
) -> Iterator[tuple[int, BatchId, DataFrame]]:
    """Split the rows after the table's watermark at ``boundaries``, yielding each batch's 1-based number, ID and rows.

    A batch is identified by its latest ``loaded_at``, so a later run resumes from there, even with different boundaries.
    """
    marks = Counter(table.marks())
    pending = (
        source.where(~_is_loaded_by(marks[_LOAD_TIME_COLUMN]))
        if _LOAD_TIME_COLUMN in marks
        else source
    )
    per_day = pending.groupBy(batch_number(boundaries), _load_day_key())
    daily_stats = per_day.agg(F.max(unix_micros("loaded_at")), F.count("*")).collect()
    if not daily_stats and not table.exists():
        yield 1, BatchId("no loads"), source.limit(0)
    for batch_no in sorted({number for number, *_ in daily_stats}):
        watermark = max(
            max_loaded_at
            for number, _, max_loaded_at, _ in daily_stats
            if number == batch_no
        )
        marks.update(
            {day: count for number, day, _, count in daily_stats if number == batch_no}
        )
        daily_counts = {
            day: marks[day] for number, day, *_ in daily_stats if number == batch_no
        }
        yield batch_no, BatchId(
            _LOAD_TIME_COLUMN, watermark, daily_counts
        ), pending.where(_is_loaded_by(watermark))
        pending = pending.where(~_is_loaded_by(watermark))


def amendment(table: Table, source: DataFrame) -> LateArrivals | None:
    """Find late-arriving rows missed by :func:`iter_pending_batches`, along with all other rows of their load days."""
    marks = table.marks()
    if _LOAD_TIME_COLUMN not in marks:
        return None
    expected = source.where(_is_loaded_by(marks[_LOAD_TIME_COLUMN]))
    counts = dict(expected.groupBy(_load_day_key()).count().collect())
    if any(
        counts.get(key, 0) < merged_count
        for key, merged_count in marks.items()
        if key.startswith(_DAILY_ROW_COUNT_PREFIX)
    ):
        raise ValueError(
            "Rows that were merged have left the source. Merge it into a new warehouse."
        )
    changed_counts = {
        day: count for day, count in counts.items() if count > marks.get(day, 0)
    }
    if not changed_counts:
        return None
    return LateArrivals(
        BatchId("amendment", sum(counts.values()), changed_counts),
        expected.where(_load_day_key().isin(*changed_counts)),
        expected,
    )


def batch_number(boundaries: Sequence[datetime]) -> Column:
    """Return the 1-based number of the batch that a row's load time falls into."""
    return sum(
        (
            (col("loaded_at") >= utc_literal(boundary)).cast("int")
            for boundary in boundaries
        ),
        lit(1),
    ).alias("place")


def _is_loaded_by(micros: int) -> Column:
    return col("loaded_at") <= timestamp_micros(lit(micros))


def _load_day_key() -> Column:
    return concat(
        lit(_DAILY_ROW_COUNT_PREFIX), expr("string(unix_seconds(loaded_at) DIV 86400)")
    )


def merge_flight_records(
    warehouse: Warehouse, staged: DataFrame, batch_id: BatchId
) -> None:
    """Upsert staged records, which must include ``loaded_at``, into the deduplicated flights table."""
    table = warehouse.table(LATEST_FLIGHTS)
    if table.has(batch_id):
        return
    records = staged.select(
        "*", lit(1).cast("bigint").alias("record_count"), flight_month_start()
    )
    if table.exists():
        records = records.unionByName(table.partitions_of(records))
    table.replace_partitions(corrections.get_latest_records(records), batch_id)


def backfill_flight_records(warehouse: Warehouse, late: LateArrivals) -> None:
    """Recompute the month partitions affected by late-arriving staged records."""
    records = late.due.select(
        "*", lit(1).cast("bigint").alias("record_count"), flight_month_start()
    )
    affected = records.where(
        build_partition_filter(late.rows.select(flight_month_start()))
    )
    warehouse.table(LATEST_FLIGHTS).replace_partitions(
        corrections.get_latest_records(affected), late.batch
    )


def latest_flights(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each flight, with the number of records received for it."""
    return warehouse.read(LATEST_FLIGHTS).drop("fl_month")


def merge_route_months(
    warehouse: Warehouse, completed: DataFrame, batch_id: BatchId, batch_no: int
) -> None:
    """Add a load's completed flights to the stored sums and counts per route and month, recording its ``batch_no``.

    Routes with unknown airports are stored too, so an airport added to the dimension later gets its earlier months.
    """

    def combine_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*ROUTE_MONTH_KEYS).agg(
            *summed_parts(*ROUTE_DELAY_MEASURES),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )

    warehouse.table(ROUTE_MONTHS).merge(
        _aggregate_route_totals(completed, lit(batch_no)), combine_totals, batch_id
    )


def backfill_route_months(
    warehouse: Warehouse, late: LateArrivals, boundaries: Sequence[datetime]
) -> None:
    """Recompute the month partitions affected by late-arriving completed flights."""
    table = warehouse.table(ROUTE_MONTHS)
    affected = late.due.where(build_partition_filter(late.rows.select(*MONTH_COLUMNS)))
    table.replace_partitions(
        table.clustered(_aggregate_route_totals(affected, batch_number(boundaries))),
        late.batch,
    )


def route_months(warehouse: Warehouse, load_known_codes: DimensionLoader) -> DataFrame:
    """Return the flight count, mean arrival delay and first and last batch per month and route between known airports."""
    totals = warehouse.read(ROUTE_MONTHS)
    for role in (ORIGIN, DEST):
        totals = totals.join(
            load_known_codes(role.dimension).toDF(role.code), role.code, "left_semi"
        )
    return totals.select(
        *ROUTE_MONTH_KEYS,
        *finalize_measures(*ROUTE_DELAY_MEASURES),
        "first_batch",
        "last_batch",
    )


def _aggregate_route_totals(completed: DataFrame, batch_no: Column) -> DataFrame:
    batch_range = F.min(batch_no).alias("first_batch"), F.max(batch_no).alias(
        "last_batch"
    )
    return completed.groupBy(*ROUTE_MONTH_KEYS).agg(
        *partial_measures(*ROUTE_DELAY_MEASURES), *batch_range
    )


def merge_features(
    warehouse: Warehouse,
    completed: DataFrame,
    batch_id: BatchId,
    backfill_source: DataFrame | None = None,
) -> None:
    """Merge a load's completed flights into the stored features, with the same result as a full rebuild.

    Features only look back, so the months before the load's earliest flight are unchanged. Later
    months are recomputed and need the last few preceding flights of each aircraft, airport, route
    and carrier, however old. Each row therefore stores the last date a lookback window may need it,
    and files are sorted by that date so that the scan for those flights can skip most of the data.

    In a backfill, the recomputed months read their flights from ``backfill_source`` only.
    """
    table = warehouse.table(FLIGHT_FEATURES)
    if table.has(batch_id):
        return
    flights = completed.select(*WINDOW_INPUTS)
    is_affected = lit(True)
    if table.exists():
        [first_month] = completed.agg(trunc(F.min("fl_date"), "month")).first()
        if first_month is None:
            return
        is_affected = col("fl_month") >= date_literal(first_month)
        required_history = table.read().where(
            col("needed_until") >= date_literal(first_month)
        )
        if backfill_source is not None:
            flights = backfill_source.where(
                col("fl_date") >= date_literal(first_month)
            ).select(*WINDOW_INPUTS)
            required_history = required_history.where(~is_affected)
        flights = flights.unionByName(required_history.select(*WINDOW_INPUTS))

    enriched = features.with_window_features(
        flights, extra_columns=_last_dependent_date_columns
    ).select(*WINDOW_INPUTS, *WINDOW_FEATURES, "needed_until", flight_month_start())
    table.replace_partitions(
        enriched.where(is_affected).sortWithinPartitions("fl_month", "needed_until"),
        batch_id,
    )


def flight_features(warehouse: Warehouse) -> DataFrame:
    """Return the five window features of every flight merged so far."""
    return warehouse.read(FLIGHT_FEATURES).select(
        "flight_id", "fl_date", *WINDOW_FEATURES
    )


def _last_dependent_date_columns(
    feature: LookbackFeature, window: WindowSpec
) -> dict[str, Column]:
    """Compute the date of the last flight whose window frame includes this row. Later loads can only make it earlier.

    Each window updates the same running maximum, so only one extra column is shuffled.
    """
    last_dependent_date = lead("fl_date", feature.ordering.reach).over(window)
    running_max_column = (
        "fl_date" if feature is LOOKBACK_FEATURES[0] else "needed_until"
    )
    return {
        "needed_until": greatest(
            running_max_column, coalesce(last_dependent_date, date_literal(date.max))
        )
    }
