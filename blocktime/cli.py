"""Load, refresh and query an airline on-time warehouse. Commands exit with status 1 on failure."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pkgutil import resolve_name
from typing import Any

from blocktime.agent import questions
from blocktime.agent.gold import OK, Gold
from blocktime.operators import audits
from blocktime.operators.dimensions import DIMENSIONS
from blocktime.plans import lookups, refresh
from blocktime.plans.models import StoredModels
from blocktime.plans.runs import SUCCEEDED
from blocktime.queries import catalog
from blocktime.session import build_session
from blocktime.sources import archives, downloads
from blocktime.storage.warehouse import Warehouse
from blocktime.streaming import loads

log = logging.getLogger(__name__)

_DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}


class UsageError(ValueError):
    """Raised when command-line arguments are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        return 0 if options.command(options) else 1
    except UsageError as error:
        parser.error(str(error))
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return 1


def _load_list(options: argparse.Namespace) -> bool:
    """Overwrite the airport or airline lookup table from a URL or file. Leave it unchanged if no input is usable."""
    warehouse = Warehouse(build_session(), options.warehouse)
    read = downloads.fetched_from if options.url else downloads.saved_at
    files = read(warehouse.spark, options.url or options.path, options.list)
    return lookups.refresh_lookup(warehouse, files, _DIMENSIONS_BY_NAME[options.list])


def _refresh(options: argparse.Namespace) -> bool:
    """Ingest missing months from a landing folder or source URL, then rebuild and test all models."""
    if "ingest" in options.stages and not (options.landing or options.url):
        raise UsageError("The stage 'ingest' needs --landing or --url")
    warehouse = Warehouse(build_session(), options.warehouse)
    source = (
        archives.read_landed_archives(warehouse.spark, options.landing)
        if options.landing
        else options.url
    )
    run = refresh.monthly_refresh(
        warehouse,
        source,
        options.as_of or datetime.now(UTC),
        alert=options.alert,
        database=options.database,
        stages=options.stages,
        more_columns=dict(options.column),
    )
    return run.status == SUCCEEDED


def _watch(options: argparse.Namespace) -> bool:
    """Stream archives from a landing folder into the bronze table, appending each exactly once."""
    warehouse = Warehouse(build_session(), options.warehouse)
    archive_stream = archives.read_landed_archives(
        warehouse.spark, options.landing, streaming=True
    )
    loads.ingest_archives(warehouse, archive_stream).run(options.every)
    return True


def _sql(options: argparse.Namespace) -> bool:
    """Run one query over the gold tables and print its first rows as CSV."""
    result = Gold(Warehouse(build_session(), options.warehouse)).attempt(
        options.statement, screened=False
    )
    if result.status == OK:
        csv.writer(sys.stdout, lineterminator="\n").writerows(
            [result.columns, *result.rows]
        )
    else:
        print(result.error, file=sys.stderr)
    return result.status == OK


def _ask(options: argparse.Namespace) -> bool:
    """Answer a question about the gold tables and print the SQL used."""
    answer = questions.answer(
        Gold(Warehouse(build_session(), options.warehouse)),
        options.question,
        options.model,
    )
    print(answer.summary)
    if answer.statement:
        print(answer.statement)
    return answer.outcome.status == OK


def _preview(options: argparse.Namespace) -> bool:
    """Print a few complete rows from any table or staging view as JSON."""
    df = StoredModels(Warehouse(build_session(), options.warehouse)).table(
        options.table
    )
    for row in audits.preview(options.table, df, options.rows).collect():
        print(row.row_json)
    return True


def _unused(options: argparse.Namespace) -> bool:
    """List unreferenced folders left by superseded or aborted writes."""
    warehouse = Warehouse(build_session(), options.warehouse)
    for name in warehouse.stored_names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)
    return True


def _list(_: argparse.Namespace) -> bool:
    """List the built-in queries."""
    for name, query in sorted(catalog().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return True


def _run(options: argparse.Namespace) -> bool:
    """Run a built-in query over a folder of input tables, and show or write its result."""
    query = catalog()[options.query]
    assignments = options.set + (
        [f"location={options.warehouse}"] if options.warehouse else []
    )
    parameters = dict(_parse_parameter(query, assignment) for assignment in assignments)
    result_df = query(build_session(), options.inputs, **parameters)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)
    return True


def _parse_parameter(query: Callable, assignment: str) -> tuple[str, Any]:
    """Parse ``name=value`` into an argument for ``query``, inferring the type from the parameter's default."""
    name, _, text = assignment.partition("=")
    parameters = inspect.signature(query).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    if name not in defaults:
        raise UsageError(
            f"{query.__name__} has no parameter '{name}', only {list(defaults)}"
        )
    try:
        return name, _parse_as_type_of(defaults[name], text)
    except (KeyError, TypeError, ValueError) as error:
        raise UsageError(
            f"'{text}' is no value for '{name}', whose default is {defaults[name]}"
        ) from error


def _parse_as_type_of(default: Any, text: str) -> Any:
    match default:
        case None:
            return text
        case bool():
            return {"true": True, "false": False}[text]
        case date():
            return type(default).fromisoformat(text)
        case tuple():
            return tuple(
                _parse_as_type_of(default[0], part) for part in text.split(",") if part
            )
        case _:
            return type(default)(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("blocktime", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        return subparser

    load_list_parser = add_command("load-list", _load_list)
    load_list_parser.add_argument("list", choices=_DIMENSIONS_BY_NAME)
    list_source = load_list_parser.add_mutually_exclusive_group(required=True)
    list_source.add_argument(
        "path", nargs="?", help="a headerless CSV file, a ZIP of one, or a pattern"
    )
    list_source.add_argument("--url", help="an address to fetch such a file from")

    refresh_parser = add_command("refresh", _refresh)
    flight_source = refresh_parser.add_mutually_exclusive_group()
    flight_source.add_argument(
        "--landing", help="a folder of archives named flights_YYYY_MM*.zip"
    )
    flight_source.add_argument(
        "--url", help="the address of a month's archive, with {year} and {month} in it"
    )
    refresh_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="in UTC unless it has a zone; now by default",
    )
    refresh_parser.add_argument(
        "--database",
        help="a database of Spark's catalog in which to register the models",
    )
    refresh_parser.add_argument(
        "--stages",
        nargs="+",
        choices=refresh.STAGES,
        default=refresh.STAGES,
        help="all by default",
    )
    refresh_parser.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TYPE"),
        help="a further column for bronze",
    )
    refresh_parser.add_argument(
        "--alert",
        type=resolve_name,
        default=log.error,
        metavar="MODULE:FUNCTION",
        help="is told why a run failed",
    )

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument(
        "--landing", required=True, help="the folder that archives land in"
    )
    watch_parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )

    ask_parser = add_command("ask", _ask)
    ask_parser.add_argument("question")
    ask_parser.add_argument(
        "--model",
        type=resolve_name,
        metavar="MODULE:FUNCTION",
        help="a function from prompt to reply",
    )

    preview_parser = add_command("preview", _preview)
    preview_parser.add_argument("table")
    preview_parser.add_argument("--rows", type=int, default=5)

    add_command("sql", _sql).add_argument("statement")
    add_command("unused", _unused)
    add_command("list", _list, needs_warehouse=False)

    run_parser = add_command("run", _run, needs_warehouse=False)
    run_parser.add_argument(
        "query",
        choices=catalog(),
        metavar="QUERY",
        help="one of those that 'list' shows",
    )
    run_parser.add_argument(
        "--inputs", required=True, help="the folder of input tables"
    )
    run_parser.add_argument(
        "--warehouse",
        help="where a query that stores tables keeps them; by default they are temporary",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    run_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    return parser
