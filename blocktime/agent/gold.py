"""Run user- or LLM-written SQL in a sandbox restricted to the gold tables."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from blocktime.concurrency import time_limit
from blocktime.operators.dimensions import AIRPORTS, CARRIERS
from blocktime.plans.models import CARRIER_MART, FACT_TABLE, GOLD_TABLES, ROUTE_MART
from blocktime.session import STATEMENT_TIMEOUT_SECONDS, get_setting
from blocktime.storage.warehouse import Warehouse

MAX_ROWS = 100
OK, FAILED, REFUSED = "ok", "failed", "refused"

# Keywords that indicate a write statement. Matched as substrings, so they also match inside longer words.
WRITE_KEYWORDS = (
    "insert",
    "update",
    "delete",
    "drop",
    "alter",
    "truncate",
    "merge",
    "create",
)

# Grain and usage notes that a query author needs in addition to each table's schema.
_TABLE_DESCRIPTIONS = {
    AIRPORTS.gold_table: "One row per airport and version; count airports only where is_current.",
    CARRIERS.gold_table: "One row per airline and version; count airlines only where is_current.",
    FACT_TABLE: (
        "One row per completed flight, none for cancelled or diverted ones. Delays are minutes, negative if early. "
        "Times are local hhmm, and Monday is day 1. Joins the dimensions on carrier_sk and on either airport_sk."
    ),
    CARRIER_MART: "One row per airline and month. pct_delayed is a fraction from 0 to 1.",
    ROUTE_MART: "One row per directed route and month. Weigh its means by total_flights to combine them.",
}

# Functions and plan nodes that let a SELECT execute arbitrary code or access other tables.
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")
_FORBIDDEN_PLAN_NODES = re.compile(
    r"^[ :+-]*(ScriptTransformation|SubqueryAlias \w+\.\S+)", re.MULTILINE
)


class StatementRejectedError(ValueError):
    """Raised before execution when a statement is not a single query."""


@dataclass(frozen=True)
class QueryResult:
    """A statement's status, with either its column names and first rows as strings, or an error message."""

    status: str
    columns: list[str] | None = None
    rows: list[list[str | None]] | None = None
    error: str | None = None


def find_keyword_violations(statement: str | None) -> list[str]:
    """Apply a strict keyword check to a statement and return a user-facing message for each violation."""
    text = (statement or "").lower()
    violations = [
        f"it contains '{keyword}'" for keyword in WRITE_KEYWORDS if keyword in text
    ]
    if not re.match(r"\s*select", text):
        violations.append("it does not start with SELECT")
    return violations


class Gold:
    """A snapshot of the gold tables, registered by name in an isolated Spark session.

    The session does not inherit the caller's views or functions and cannot read files by path.
    """

    def __init__(self, warehouse: Warehouse):
        self._session = _create_restricted_session(warehouse.spark)
        self._max_seconds = get_setting(warehouse.spark, STATEMENT_TIMEOUT_SECONDS)
        Warehouse(self._session, warehouse.root).attach(*GOLD_TABLES)

    @cached_property
    def description(self) -> str:
        """The schema and description of each gold table, one table per line."""
        schemas = {
            name: self._session.table(name).schema.toDDL() for name in GOLD_TABLES
        }
        return "\n".join(
            f"{name}({schemas[name]}) -- {_TABLE_DESCRIPTIONS[name]}"
            for name in GOLD_TABLES
        )

    def carrier_keys(self, name: str) -> list[str]:
        """Return the surrogate keys of up to two current carriers matching ``name``, case-insensitively."""
        lookup_sql = f"SELECT carrier_sk FROM {CARRIERS.gold_table} WHERE is_current AND lower(carrier_name) = lower(:name)"
        return [key for [key] in self._session.sql(lookup_sql, {"name": name}).take(2)]

    def query(self, statement: str | None, max_rows: int = MAX_ROWS) -> DataFrame:
        """Validate a query and return its first rows. The limit is part of the plan, so Spark can stop early.

        Validation relies on Spark's parser: DESCRIBE QUERY accepts only queries and does not execute them.
        """
        try:
            self._session.sql(
                f"DESCRIBE QUERY {statement if statement and statement.strip() else '()'}"
            )
        except ParseException as error:
            raise StatementRejectedError(
                f"The statement was not run, as it is no single query: {_format_error(error)}"
            ) from error
        result_df = self._session.sql(statement)
        if match := _FORBIDDEN_PLAN_NODES.search(
            self._session.sql(f"EXPLAIN EXTENDED {statement}").first()[0]
        ):
            raise PermissionError(
                f"Only the gold tables may be used, but the plan has {match[1]}."
            )
        return result_df.limit(max_rows)

    def attempt(
        self, statement: str | None, max_rows: int = MAX_ROWS, screened: bool = True
    ) -> QueryResult:
        """Run a statement, reporting errors and timeouts in the result instead of raising.

        If ``screened``, only statements flagged by :func:`find_keyword_violations` are marked as refused,
        and parse errors are marked as failed.
        """
        if screened and (violations := find_keyword_violations(statement)):
            return QueryResult(
                REFUSED, error=f"The statement was not run: {' and '.join(violations)}."
            )
        try:
            result_df = self.query(statement, max_rows)
            aliases = [f"column_{index}" for index in range(len(result_df.columns))]
            with time_limit(self._session, self._max_seconds):
                rows = (
                    result_df.toDF(*aliases)
                    .selectExpr(*(f"string({alias})" for alias in aliases))
                    .collect()
                )
        except StatementRejectedError as rejection:
            return QueryResult(FAILED if screened else REFUSED, error=str(rejection))
        except (PySparkException, Py4JJavaError, PermissionError) as error:
            return QueryResult(FAILED, error=_format_error(error))
        return QueryResult(OK, result_df.columns, list(map(list, rows)))


def _format_error(error: Exception) -> str:
    """Return an error's first line. Py4J errors are unwrapped, as they start with the failed call, not the cause."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def _create_restricted_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's SQL settings but no access to files, the environment or Java reflection."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.") and spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    session.conf.set("spark.sql.variable.substitute", "false")
    # Built-in functions cannot be dropped, so shadow them with a class that is not a valid UDF.
    for function in _REFLECTION_FUNCTIONS:
        session.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function} AS 'java.lang.Void'"
        )
    return session
