"""End-to-end CLI tests using synthetic input files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from blocktime.cli import main
from blocktime.plans.runs import StageFailedError
from tests.compare import values
from tests.made_up import HTML_PAGE, flight, parse_utc, zipped, make_flights_zip

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "flights_2025_03.zip").write_bytes(
        make_flights_zip([flight(0, arrdelay=20), flight(0)])
    )
    (folder / "flights_2025_04.zip").write_bytes(HTML_PAGE)
    (folder / "airports.dat").write_text(
        "1,Hub,Kelquo,Orvessary,QXH,\\N,1.5,2.5,10,-6,A,Zone/Six,airport,made up\n"
    )
    (folder / "airlines.dat").write_bytes(
        zipped({"airlines.csv": "1,Quillavo Airways,\\N,Q1,QVO,QUILL,Orvessary,Y"})
    )
    return folder


def made_up_model(prompt):
    """Stub an LLM: return a fixed query for SQL generation prompts and echo any other prompt."""
    return "SELECT city FROM dim_airports" if prompt.startswith("Tables:") else prompt


def test_builds_queryable_gold_tables_from_landing_files(warehouse, landing, capsys):
    def run_cli(*args):
        return (
            main([*map(str, args), "--warehouse", warehouse.root]),
            capsys.readouterr().out,
        )

    def run_query(name):
        assert main(["run", name, "--inputs", warehouse.root, "--rows", "100"]) == 0
        return capsys.readouterr().out

    assert run_cli("load-list", "airports", landing / "flights_2025_04.zip")[0] == 1
    assert run_cli("load-list", "airports", landing / "airports.dat")[0] == 0
    assert run_cli("load-list", "airports", landing / "airports.dat")[0] == 0
    assert run_cli("load-list", "carriers", landing / "airlines.dat")[0] == 0
    assert run_cli("refresh", "--landing", landing, "--database", "punctuality")[0] == 0
    assert values(
        warehouse.spark.newSession().table("punctuality.fct_flights"), "arr_delay"
    ) == [0, 20]

    exit_code, stdout = run_cli("ask", "In March, which airline had the most delays?")
    assert (exit_code, stdout.splitlines()[0]) == (
        0,
        "The result is carrier_name Quillavo Airways, delayed_flights 1.",
    )
    assert (
        "Kelquo"
        in run_cli("ask", "Where is the hub?", "--model", f"{__name__}:made_up_model")[
            1
        ]
    )
    assert "Kelquo" in run_cli("sql", "SELECT city FROM dim_airports")[1]
    assert "Quillavo Airways" in run_query("stage_carriers")
    assert "archive_id" in run_query("review_bronze_tables")
    assert '"city":"Kelquo"' in run_cli("preview", "stg_airports")[1]
    assert run_cli("preview", "no_such_table")[0] == 1
    assert run_cli("sql", "DROP TABLE dim_airports")[0] == 1
    assert "bronze/airports_lookup" in run_cli("unused")[1]


def test_empty_warehouse_reports_clear_error(warehouse, capsys):
    assert main(["sql", "SELECT 1", "--warehouse", warehouse.root]) == 1
    assert "No table has been written" in capsys.readouterr().err


def test_stage_failure_triggers_alert_callback(warehouse, capsys):
    with pytest.raises(StageFailedError):
        main(
            [
                "refresh",
                "--warehouse",
                warehouse.root,
                "--stages",
                "models",
                "--alert",
                "builtins:print",
            ]
        )
    assert "failed in stage 'models'" in capsys.readouterr().out


def test_all_data_tests_run_and_command_fails_when_tables_are_missing(
    warehouse, capsys
):
    assert (
        main(
            [
                "refresh",
                "--warehouse",
                warehouse.root,
                "--stages",
                "tests",
                "--alert",
                "builtins:print",
            ]
        )
        == 1
    )
    assert "failed in stage 'tests'" in capsys.readouterr().out
    assert (
        values(warehouse.read("test_results"), "status") == ["fail"] * 6 + ["warn"] * 2
    )


def test_ingest_without_source_is_usage_error(warehouse, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["refresh", "--warehouse", warehouse.root])
    assert "needs --landing or --url" in capsys.readouterr().err


def test_watch_loads_each_archive_once(warehouse, landing):
    args = ["watch", "--landing", str(landing), "--warehouse", warehouse.root]
    assert main(args) == 0
    (landing / "flights_2025_05.zip").write_bytes(
        make_flights_zip([flight(0, "2025-05-05")])
    )
    assert main(args) == 0
    assert values(warehouse.read("flights_raw"), "month") == [3, 3, 5]


def test_watch_loads_late_archive_with_old_mtime(warehouse, landing):
    args = ["watch", "--landing", str(landing), "--warehouse", warehouse.root]
    assert main(args) == 0
    late_archive = landing / "flights_2025_01.zip"
    old_mtime = parse_utc("2025-02-01").timestamp()
    late_archive.write_bytes(make_flights_zip([flight(0, "2025-01-05")]))
    os.utime(late_archive, (old_mtime, old_mtime))
    assert main(args) == 0
    assert values(warehouse.read("flights_raw"), "month") == [1, 3, 3]


def test_query_accepts_parameters_and_writes_output(odd_folder, tmp_path):
    output = tmp_path / "result"
    assert (
        main(
            [
                "run",
                "carrier_trend",
                "--inputs",
                odd_folder,
                "--set",
                "codes=X2,J4",
                "--output",
                str(output),
            ]
        )
        == 0
    )
    assert set(pq.read_table(output)["carrier_code"].to_pylist()) == {"X2", "J4"}


@pytest.mark.parametrize("assignment", ["colour=red", "top=many"])
def test_invalid_parameter_is_usage_error(odd_folder, capsys, assignment):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "worst_carriers", "--inputs", odd_folder, "--set", assignment])
    assert assignment.partition("=")[0] in capsys.readouterr().err


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The three headline figures" in capsys.readouterr().out
