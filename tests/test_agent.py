"""Tests for ad-hoc SQL and question answering. All questions, statements and LLM responses are synthetic."""

from __future__ import annotations

import duckdb
import pytest

from blocktime.agent import questions, requests
from blocktime.agent.gold import Gold, StatementRejectedError, find_keyword_violations
from blocktime.plans.models import FACT_TABLE, GOLD_TABLES
from blocktime.queries import agent
from blocktime.session import STATEMENT_TIMEOUT_SECONDS
from blocktime.storage.warehouse import Warehouse
from tests.compare import read_input_rows, values
from tests.conditions import create_isolated_session
from tests.made_up import make_input_df, request


@pytest.fixture(scope="module")
def gold(built_warehouse):
    return Gold(built_warehouse)


@pytest.mark.parametrize(
    ("statement", "status"),
    [
        ("\n  Select count(*) FROM dim_airports; ", "ok"),
        ("SELECT origin, origin FROM agg_route_delay_trends -- twice", "ok"),
        (None, "refused"),
        ("", "refused"),
        ("WITH one AS (SELECT 1) SELECT * FROM one", "refused"),
        ("SELECT valid_from AS created_at FROM dim_carriers", "refused"),
        ("SELECT 1; DROP VIEW fct_flights", "refused"),
        ("SELECT count(* FROM fct_flights", "failed"),
        ("SELECT ticket_price FROM fct_flights", "failed"),
        ("SELECT 1 / (flight_id - flight_id) FROM fct_flights", "failed"),
        ("SELECT * FROM stg_flights", "failed"),
        ("SELECT reflect('java.lang.System', 'getProperty', 'user.dir')", "failed"),
        ("SELECT TRANSFORM(airport_code) USING 'cat' FROM dim_airports", "failed"),
    ],
)
def test_statement_returns_expected_status(gold, statement, status):
    assert gold.attempt(statement).status == status


def test_query_allows_ctes_and_column_names_containing_keywords(gold):
    assert gold.query(
        "WITH one AS (SELECT 1 AS created_at) SELECT * FROM one; -- done"
    ).collect() == [(1,)]


@pytest.mark.parametrize(
    "statement",
    [
        " ",
        "DROP VIEW fct_flights",
        "SELECT 1; DROP VIEW fct_flights",
        "WITH one AS (SELECT * FROM dim_carriers) INSERT INTO dim_carriers SELECT * FROM one",
        "FROM dim_carriers INSERT INTO dim_carriers SELECT *",
        "SET spark.sql.runSQLOnFiles = true",
        "EXECUTE IMMEDIATE 'DROP VIEW fct_flights'",
    ],
)
def test_parser_rejects_non_query_statements(gold, statement):
    with pytest.raises(StatementRejectedError):
        gold.query(statement)


def test_statement_cannot_access_files_or_catalog_tables(spark, gold, odd_folder):
    path = f"{odd_folder}/flights_raw.parquet"
    spark.catalog.createTable("outside_gold", path)
    for source in (f"parquet.`{path}`", "outside_gold"):
        assert (
            gold.attempt(
                f"SELECT (SELECT count(*) FROM {source}) FROM dim_carriers"
            ).status
            == "failed"
        )


def test_statement_cannot_read_environment_variables(gold):
    assert gold.attempt("SELECT '${env:PATH}'").rows == [["${env:PATH}"]]


def test_timeout_cancels_statement_and_leaves_sandbox_usable(spark, built_warehouse):
    sandbox = Gold(
        Warehouse(
            create_isolated_session(spark, {STATEMENT_TIMEOUT_SECONDS: 3}),
            built_warehouse.root,
        )
    )
    outcome = sandbox.attempt(
        "SELECT max(md5(string(id))) FROM range(0, 1000000000000, 1, 1)"
    )
    assert (outcome.status, "cancelled" in outcome.error) == ("failed", True)
    assert sandbox.attempt("SELECT carrier_code FROM dim_carriers").status == "ok"


def test_results_are_row_limited_and_stored_for_every_request(spark, built_warehouse):
    statements = [
        "SELECT * FROM fct_flights",
        "SELECT nothing",
        None,
        *["SELECT 1 AS a, NULL AS b"] * 2,
    ]
    requests_df = make_input_df(
        spark,
        "agent_requests",
        [request(request_id, "?", sql) for request_id, sql in enumerate(statements)],
    )
    initial_version = built_warehouse.table(FACT_TABLE).version()
    assert sorted(requests.run_statements(built_warehouse, requests_df).collect()) == [
        (0, "ok", 27, 100),
        (1, "failed", None, None),
        (2, "refused", None, None),
        (3, "ok", 2, 1),
        (4, "ok", 2, 1),
    ]
    stored_results = values(
        built_warehouse.read("agent_results"),
        "column_names",
        "result_rows",
        by="request_id",
    )
    assert stored_results[4] == (["a", "b"], [["1", None]])
    assert built_warehouse.table(FACT_TABLE).version() == initial_version


@pytest.mark.parametrize(
    "question",
    [
        "",
        "Will it snow tomorrow?",
        "How many flights were not late?",
        "Flights for Q'; DROP TABLE x",
        "Average arrival delay for Q'; DROP TABLE x; -- in 2025",
        "What was the average delay for March?",
        "How many airlines had flights in 2025?",
        "Which airport had the most late arrivals?",
        "Show me the busiest routes",
        "What was the average delay for Quillavo in 2025?",
        "Which carrier had the most delayed flights in January 2026?",
        "Top 5 routes by average arrival delay out of QXH",
    ],
)
def test_declines_questions_that_are_not_fully_recognized(gold, question):
    answer = questions.answer(gold, question)
    assert (answer.statement, answer.outcome.status) == (None, "declined")


def test_llm_is_prompted_with_schema_then_query_result(gold):
    prompts = []
    responses = iter(["```sql\nSELECT 41 + 1 AS gates\n```", "There are 42."])

    def fake_llm(prompt):
        prompts.append(prompt)
        return next(responses)

    answer = questions.answer(
        gold, "Top 2 most delayed routes", fake_llm, suggestion="SELECT 1"
    )
    assert (answer.statement, answer.source, answer.summary) == (
        "SELECT 41 + 1 AS gates",
        "model",
        "There are 42.",
    )
    assert "dim_airports(airport_sk" in prompts[0]
    assert "fraction from 0 to 1" in prompts[0]
    assert "gates 42" in prompts[1]


def test_llm_generated_sql_is_validated(gold):
    answer = questions.answer(
        gold, "Tidy up, please", lambda _: "DELETE FROM fct_flights"
    )
    assert answer.outcome.status == "refused"


def test_questions_use_fallback_sql_when_llm_is_unavailable(spark, built_warehouse):
    def unavailable_llm(_):
        raise TimeoutError

    predefined_question = "Top 2 most delayed routes"
    request_rows = [
        request(1, predefined_question, "SELECT x"),
        request(2, predefined_question, "SELECT 42 AS gates"),
        request(3, "Why?", None),
    ]
    answers_df = requests.answer_questions(
        built_warehouse,
        make_input_df(spark, "agent_requests", request_rows),
        unavailable_llm,
    )
    assert values(answers_df, "status", by="request_id") == ["ok", "ok", "declined"]
    assert values(answers_df, "statement_source", by="request_id") == [
        "standing",
        "stored",
        None,
    ]
    assert values(answers_df, "answer", by="request_id")[1] == "The result is gates 42."


def get_duckdb_result_summary(warehouse, statement):
    """Return a statement's status, column count and capped row count, using DuckDB as the reference engine."""
    if find_keyword_violations(statement):
        return "refused", None, None
    connection = duckdb.connect()
    for table_name in GOLD_TABLES:
        connection.register(table_name, warehouse.read(table_name).toArrow())
    try:
        result = connection.sql(statement).to_arrow_table()
    except duckdb.Error:
        return "failed", None, None
    return "ok", result.num_columns, min(result.num_rows, 100)


def test_every_request_gets_a_status_and_an_answer(spark, warehouse, folder):
    sql_by_id = {
        row["request_id"]: row["sql_text"]
        for row in read_input_rows(folder, "agent_requests")
    }
    outcomes = agent.run_agent_requests(spark, folder, warehouse.root).collect()
    assert sorted(outcomes) == [
        (request_id, *get_duckdb_result_summary(warehouse, sql_by_id[request_id]))
        for request_id in sorted(sql_by_id)
    ]

    answers = agent.answer_question(spark, folder, warehouse.root).collect()
    successful_ids = {row.request_id for row in outcomes if row.status == "ok"}
    assert sorted(row.request_id for row in answers) == sorted(sql_by_id)
    assert all(row.answer for row in answers)
    assert all(
        row.status == "ok" for row in answers if row.request_id in successful_ids
    )


def test_new_questions_are_answered_or_declined(spark, sample_folder):
    answers = agent.answer_new_questions(spark, sample_folder).collect()
    assert len(answers) == len(read_input_rows(sample_folder, "agent_questions"))
    assert {(row.status, row.statement_source) for row in answers} == {
        ("ok", "standing"),
        ("declined", None),
    }
