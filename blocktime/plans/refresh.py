"""The monthly pipeline, from landed archives and lookup extracts to tested marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from blocktime.concurrency import map_concurrently
from blocktime.functions.clock import utc_literal
from blocktime.operators.dimensions import DIMENSIONS, Dimension
from blocktime.plans import build, ingest, lookups
from blocktime.plans.models import Models, StoredModels
from blocktime.plans.runs import JobRun
from blocktime.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("ingest", "history", "models", "tests")


def monthly_refresh(
    warehouse: Warehouse,
    landed: DataFrame | str | None,
    as_of: datetime,
    extracts: Callable[[str], DataFrame] | None = None,
    alert: Callable[[str], None] = log.error,
    database: str | None = None,
    stages: Collection[str] = STAGES,
    more_columns: Mapping[str, str] | None = None,
) -> JobRun:
    """Load the missing months from the ``landed`` archives, update the histories, rebuild the models and test them.

    ``landed`` can also be a URL template with ``{year}`` and ``{month}`` placeholders. Only ``ingest`` needs it.
    ``extracts`` returns a lookup's dated extracts by table name. If omitted, the lookup tables stored in the
    warehouse are treated as one extract taken at ``as_of``. If ``database`` is set, the rebuilt models are
    also registered under it in the Spark catalog. The initial load also stores ``more_columns`` in bronze.

    Every stage is safe to rerun, so an interrupted run can be retried with the same arguments.
    A failed stage is reported through ``alert`` and blocks the downstream stages. Stages exchange data
    only through stored tables, so a scheduler can also run or retry a subset of ``stages`` independently.
    """

    def read_bronze(name: str) -> DataFrame:
        if name == ingest.BRONZE_FLIGHTS:
            return warehouse.read(name)
        return (
            extracts(name)
            if extracts
            else warehouse.read(name).withColumn("extracted_at", utc_literal(as_of))
        )

    def update_history(dimension: Dimension) -> DataFrame:
        return lookups.update_history(
            warehouse, read_bronze(dimension.lookup_table), dimension
        )

    def rebuild_models() -> None:
        build.rebuild_models(
            warehouse, Models(read_bronze), StoredModels(warehouse).history
        )
        if database:
            warehouse.register(database, *build.STORED_MODELS)

    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"The stages are {STAGES}, not {sorted(unknown)}")
    steps = {
        "ingest": lambda: ingest.ingest_missing_months(
            warehouse, landed, as_of, more_columns=more_columns
        ),
        "history": lambda: map_concurrently(
            warehouse.spark, update_history, DIMENSIONS
        ),
        "models": rebuild_models,
    }
    run = JobRun(warehouse, "monthly_refresh", as_of, alert)
    for name, step in steps.items():
        if name in stages:
            with run.stage(name):
                step()
    if "tests" in stages:
        run.finish_with_tests(warehouse.read)
    else:
        run.finish()
    return run
