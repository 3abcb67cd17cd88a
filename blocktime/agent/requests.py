"""Batch-process a table of requests: SQL statements to run or questions to answer.

Only the driver can submit statements, so distinct request texts are fetched in small batches
and run as concurrent Spark jobs. Each batch's results are written straight to storage, then joined
back to the requests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from blocktime.agent.gold import Gold
from blocktime.agent.questions import LanguageModel, answer
from blocktime.concurrency import run_concurrently
from blocktime.functions.frames import create_local_df
from blocktime.operators.joins import join_null_safe
from blocktime.schemas import to_ddl
from blocktime.storage.scratch import create_scratch_folder
from blocktime.storage.table import Table
from blocktime.storage.warehouse import Warehouse

_REQUEST_BATCH_SIZE = 64
_RESULT_SCHEMA = "status string, column_names array<string>, result_rows array<array<string>>, error string"
_ANSWER_SCHEMA = (
    f"statement string, statement_source string, answer string, {_RESULT_SCHEMA}"
)
_RESULT_SIZE_EXPRS = (
    "array_size(column_names) AS column_count",
    "array_size(result_rows) AS row_count",
)


def run_statements(warehouse: Warehouse, requests_df: DataFrame) -> DataFrame:
    """Run each request's ``sql_text`` and return its status, column count and row count.

    Column names, rows and errors are written to the audit table ``agent_results``.
    """
    sandbox = Gold(warehouse)
    results_df = _apply_per_distinct_text(
        requests_df,
        ["sql_text"],
        lambda sql: astuple(sandbox.attempt(sql)),
        _RESULT_SCHEMA,
    )
    return warehouse.store("agent_results", results_df).selectExpr(
        "request_id", "status", *_RESULT_SIZE_EXPRS
    )


def answer_questions(
    warehouse: Warehouse, requests_df: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Answer each request's ``question`` using the ``model``, its stored ``sql_text`` or a predefined template.

    The result rows for each answer are written to the audit table ``agent_answers``.
    """
    sandbox = Gold(warehouse)

    def build_answer_row(question: str, suggestion: str | None) -> tuple:
        response = answer(sandbox, question, model, suggestion)
        return (
            response.statement,
            response.source,
            response.summary,
            *astuple(response.outcome),
        )

    answers_df = warehouse.store(
        "agent_answers",
        _apply_per_distinct_text(
            requests_df, ["question", "sql_text"], build_answer_row, _ANSWER_SCHEMA
        ),
    )
    return answers_df.selectExpr(
        "request_id",
        "question",
        "statement",
        "statement_source",
        "status",
        *_RESULT_SIZE_EXPRS,
        "answer",
    )


def _apply_per_distinct_text(
    requests_df: DataFrame,
    text_columns: Sequence[str],
    func: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per distinct combination of ``text_columns`` and join the results to the requests.

    ``schema`` is the DDL for the tuple that ``func`` returns.
    """
    spark = requests_df.sparkSession
    schema = f"{to_ddl(dict.fromkeys(text_columns, 'string'))}, {schema}"
    results_table = Table(spark, create_scratch_folder(spark, "outcomes"))
    for batch in batched(
        requests_df.select(*text_columns).distinct().toLocalIterator(),
        _REQUEST_BATCH_SIZE,
    ):
        results = run_concurrently(spark, *(partial(func, *row) for row in batch))
        results_table.append(
            create_local_df(
                spark,
                [(*row, *result) for row, result in zip(batch, results, strict=True)],
                schema,
            )
        )
    return join_null_safe(
        requests_df,
        (
            results_table.read()
            if results_table.exists()
            else create_local_df(spark, [], schema)
        ),
        text_columns,
    )
