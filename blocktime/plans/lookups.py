"""Loading the airport and carrier lookup tables, and maintaining their history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    isnull,
    last,
    struct,
    when,
)

from blocktime.concurrency import map_concurrently, run_concurrently
from blocktime.functions.frames import create_local_df, union_all
from blocktime.functions.windows import unbounded_frame
from blocktime.operators import dimensions
from blocktime.operators.dimensions import AIRPORTS, DIMENSIONS, Dimension
from blocktime.schemas import AIRPORT_SCHEMA, CARRIER_SCHEMA, to_ddl
from blocktime.sources import downloads
from blocktime.storage.scratch import checkpoint
from blocktime.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LOOKUP_SCHEMAS = {"airports": AIRPORT_SCHEMA, "carriers": CARRIER_SCHEMA}


def load_lookup(
    warehouse: Warehouse, fetched: DataFrame, dimension: Dimension
) -> DataFrame:
    """Like :func:`refresh_lookup`, but store an empty table if there is no valid download. Returns the lookup table."""
    if not refresh_lookup(warehouse, fetched, dimension):
        warehouse.store(
            dimension.lookup_table,
            create_local_df(
                warehouse.spark, [], to_ddl(LOOKUP_SCHEMAS[dimension.name])
            ),
        )
    return warehouse.read(dimension.lookup_table)


def refresh_lookup(
    warehouse: Warehouse, fetched: DataFrame, dimension: Dimension
) -> bool:
    """Overwrite a bronze lookup table's data and schema with its latest valid download. Returns whether there was one.

    Invalid downloads are appended to the audit table ``rejected_downloads`` with the rejection reason.
    """
    validation_results = checkpoint(
        downloads.verdicts(fetched.where(col("lookup_name") == dimension.name))
    )

    def log_rejected() -> None:
        rejected = validation_results.where("reason IS NOT NULL").withColumn(
            "checked_at", current_timestamp()
        )
        warehouse.table("rejected_downloads").append(rejected.drop("outcome"))

    return run_concurrently(
        warehouse.spark,
        lambda: _store_latest_download(
            warehouse, fetched, validation_results, dimension
        ),
        log_rejected,
    )[0]


def apply_downloads(warehouse: Warehouse, fetched: DataFrame) -> DataFrame:
    """Apply download attempts to both lookup tables in chronological order. Only a valid download changes its table.

    Returns each attempt's ``outcome``, with the download ID and row count of its table after that attempt. Only the final
    state is written. The audit table ``download_log`` records the attempts of all runs, so a later run resumes from it.
    """
    attempts = fetched.where(col("lookup_name").isin(*LOOKUP_SCHEMAS))
    download_log = warehouse.table("download_log")
    new_attempts = (
        attempts.join(download_log.read(), "download_id", "left_anti")
        if download_log.exists()
        else attempts
    )
    validation_results = checkpoint(downloads.verdicts(new_attempts))
    valid = new_attempts.join(
        validation_results.where("reason IS NULL").select("download_id", "kind"),
        "download_id",
    )
    lines = union_all(
        downloads.extract_lines(valid.where(col("kind") == kind), kind == "zip")
        for kind in ("zip", "data")
    )
    new_entries = validation_results.join(
        lines.groupBy("download_id").count(), "download_id", "left"
    ).fillna({"count": 0})

    window = Window.partitionBy("lookup_name").orderBy("fetched_at", "download_id")
    last_valid = last(
        when(isnull("reason"), struct("download_id", "count")), ignorenulls=True
    )
    all_entries = (
        new_entries.unionByName(download_log.read())
        if download_log.exists()
        else new_entries
    )
    states = checkpoint(
        all_entries.withColumns(
            {
                "held": last_valid.over(window),
                "final": last_valid.over(unbounded_frame(window)),
            }
        )
    )
    latest = validation_results.join(
        states.where("download_id = final.download_id"), "download_id", "left_semi"
    )
    map_concurrently(
        warehouse.spark,
        lambda dimension: _store_latest_download(
            warehouse, new_attempts, latest, dimension
        ),
        DIMENSIONS,
    )
    download_log.replace(states.select(*new_entries.columns))
    return states.join(attempts, "download_id", "left_semi").selectExpr(
        "download_id",
        "lookup_name",
        "outcome",
        "held.download_id AS stored_download_id",
        "coalesce(held.count, 0) AS stored_rows",
    )


def _store_latest_download(
    warehouse: Warehouse,
    fetched: DataFrame,
    validation_results: DataFrame,
    dimension: Dimension,
) -> bool:
    valid = validation_results.where(
        isnull("reason") & (col("lookup_name") == dimension.name)
    )
    latest = valid.orderBy(desc("fetched_at"), desc("download_id")).first()
    if latest is None:
        log.warning("There is no new usable download of %s", dimension.name)
        return False
    download = fetched.where(col("download_id") == latest.download_id)
    records = downloads.records(
        download, LOOKUP_SCHEMAS[dimension.name], latest.kind == "zip"
    )
    log.info(
        "Stored %d rows in %s",
        warehouse.store(dimension.lookup_table, records).count(),
        dimension.lookup_table,
    )
    return True


def update_history(
    warehouse: Warehouse, lookup: DataFrame, dimension: Dimension, rebuild: bool = False
) -> DataFrame:
    """Merge new extracts into the stored history, or recreate it from scratch if ``rebuild`` is set.

    Carrier codes are routinely reused. An airport code shared by several airports is an error
    in the source data, and is written to the audit table ``shared_airport_codes``.

    An extract dated at or before the history's last change cannot be merged without changing keys that
    are in use. Any of its rows that conflict with the history are written to ``backdated_airports`` or
    ``backdated_carriers``, and a rebuild from all extracts applies them.
    """
    table = warehouse.table(dimension.history_table)
    stored = table.read() if table.exists() and not rebuild else None

    def merge_history() -> DataFrame:
        return warehouse.publish(
            dimension.history_table,
            dimensions.merge_extracts(stored, lookup, dimension),
        )

    def report_duplicate_codes() -> None:
        if dimension is AIRPORTS:
            duplicate_codes = dimensions.find_duplicate_codes(lookup, dimension).where(
                "n_entities > 1"
            )
            warehouse.store("shared_airport_codes", duplicate_codes)

    def report_backdated() -> None:
        if (
            stored is not None
            and not (
                backdated := checkpoint(
                    dimensions.find_backdated_rows(stored, lookup, dimension)
                )
            ).isEmpty()
        ):
            warehouse.table(f"backdated_{dimension.name}").append(
                backdated.withColumn("checked_at", current_timestamp())
            )
            log.warning(
                "%d backdated changes of %s were not applied",
                backdated.count(),
                dimension.name,
            )

    history, *_ = run_concurrently(
        warehouse.spark, merge_history, report_duplicate_codes, report_backdated
    )
    return history
