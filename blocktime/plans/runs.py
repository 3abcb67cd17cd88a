"""Audit logging for job runs: data quality test results and final status."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from blocktime.functions.clock import to_utc, utc_literal
from blocktime.functions.frames import create_local_df
from blocktime.operators.quality import WAREHOUSE_CHECKS, Check, run_checks
from blocktime.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCEEDED, FAILED = "succeeded", "failed"
_LOG_SCHEMA = "job string, as_of timestamp, started_at timestamp, stage string, status string, detail string"


def _now() -> datetime:
    return datetime.now(UTC)


class StageFailedError(RuntimeError):
    """Raised when a stage fails, with the original exception as its cause. Later stages are not run."""


@dataclass
class JobRun:
    """A single job run. Writes its final status to the ``run_log`` audit table and sends an alert on failure."""

    warehouse: Warehouse
    job: str
    as_of: datetime = field(default_factory=_now)
    alert: Callable[[str], None] = log.error
    started_at: datetime = field(default_factory=_now, init=False)
    status: str | None = field(default=None, init=False)
    _stage: str | None = field(default=None, init=False)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Run a block as a named stage. On error, mark the run as failed and raise ``StageFailedError``."""
        log.info("%s: starting %s", self.job, name)
        self._stage, start_time = name, _now()
        try:
            yield
        except Exception as error:
            self._end(FAILED, f"{type(error).__name__}: {error}")
            raise StageFailedError(f"{self.job} failed in stage '{name}'") from error
        log.info("%s: %s took %s", self.job, name, _now() - start_time)

    def finish(self) -> None:
        """Mark the run as succeeded without running any tests."""
        self._end(SUCCEEDED, None)

    def finish_with_tests(
        self,
        read_table: Callable[[str], DataFrame],
        checks: Sequence[Check] = WAREHOUSE_CHECKS,
    ) -> DataFrame:
        """Run all checks, append the results to ``test_results``, finish the run and return the results.

        Only failures of severity ``error`` fail the run. Failed checks neither raise nor roll back any table.
        """
        with self.stage("tests"):
            timestamped_df = run_checks(read_table, checks).withColumn(
                "started_at", utc_literal(self.started_at)
            )
            results_df = self.warehouse.table("test_results").append(timestamped_df)
            failures = results_df.where("status = 'fail'").collect()
        detail = ", ".join(
            sorted(
                f"{row.check_name} on {row.table_name}.{row.column_name}"
                for row in failures
            )
        )
        self._end(FAILED if failures else SUCCEEDED, detail or None)
        return results_df.drop("started_at")

    def _end(self, status: str, detail: str | None) -> None:
        self.status = status
        entry = (
            self.job,
            to_utc(self.as_of),
            self.started_at,
            self._stage,
            status,
            detail,
        )
        try:
            self.warehouse.table("run_log").append(
                create_local_df(self.warehouse.spark, [entry], _LOG_SCHEMA)
            )
        finally:
            if status == FAILED:
                self.alert(
                    f"{self.job} as of {self.as_of:%Y-%m-%d %H:%M} failed in stage '{self._stage}': {detail}"
                )
