"""Ad-hoc SQL and natural-language queries over the gold tables, which are built first if any are missing."""

from __future__ import annotations

from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from blocktime.agent import requests
from blocktime.agent.gold import Gold
from blocktime.plans import build
from blocktime.plans.models import GOLD_TABLES, Models
from blocktime.sources.inputs import InputReader
from blocktime.storage.warehouse import Warehouse

FLIGHTS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS total_flights, avg(arr_delay) AS avg_arr_delay
FROM fct_flights JOIN dim_airports ON origin_airport_sk = airport_sk
GROUP BY country
ORDER BY total_flights DESC, country
"""


def _ensure_gold_tables(
    spark: SparkSession, folder: str, location: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, location)
    if not all(warehouse.table(name).exists() for name in GOLD_TABLES):
        build.build_gold(warehouse, Models.over(spark, folder))
    return warehouse


def query_gold(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    statement: str = FLIGHTS_PER_COUNTRY_SQL,
) -> DataFrame:
    """Query the gold tables and return up to 100 rows. The default query ranks countries by departures."""
    return Gold(_ensure_gold_tables(spark, folder, location)).query(statement)


def run_agent_requests(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Validate each request's SQL and run it if allowed, writing up to 100 rows per request to ``agent_results``."""
    return requests.run_statements(
        _ensure_gold_tables(spark, folder, location),
        InputReader(spark, folder).read("agent_requests"),
    )


def answer_question(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Resolve each request's question to SQL, validate and run it, and summarize the result in natural language.

    ``model`` is the import path (``package.module:function``) of a function that maps a prompt to a response.
    """
    requests_df = InputReader(spark, folder).read("agent_requests")
    return requests.answer_questions(
        _ensure_gold_tables(spark, folder, location),
        requests_df,
        model and resolve_name(model),
    )


def answer_new_questions(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Answer questions that have no SQL yet. Without a ``model``, all but the predefined questions are declined."""
    questions_df = InputReader(spark, folder).read("agent_questions")
    requests_df = questions_df.selectExpr(
        "question_id AS request_id", "asked_at", "question", "string(NULL) AS sql_text"
    )
    answers_df = requests.answer_questions(
        _ensure_gold_tables(spark, folder, location),
        requests_df,
        model and resolve_name(model),
    )
    return answers_df.withColumnRenamed("request_id", "question_id")
