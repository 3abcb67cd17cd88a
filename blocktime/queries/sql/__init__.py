"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

Each file is named after its result and may select from other files by name. The statements are
written purely for readability and share no code with the Spark queries they validate.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies included as CTEs."""
    available = set(names())
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = (
            files(__name__).joinpath(f"{current}.sql").read_text(encoding="utf-8")
        )
        dependencies[current] = sorted(
            available.intersection(
                re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[current])
            )
        )
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
