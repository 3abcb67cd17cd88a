"""Run a predefined corpus query on a folder of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from blocktime.llm import queries
from blocktime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: fn
        for name, fn in functions
        if fn.__module__ == queries.__name__ and _takes_session(fn)
    }
    parser = argparse.ArgumentParser(
        f"python -m {queries.__package__}", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--inputs", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(args.query), args.inputs).write.parquet(
        args.output
    )


def _takes_session(fn: object) -> bool:
    return "spark" in inspect.signature(fn).parameters


if __name__ == "__main__":
    main()
