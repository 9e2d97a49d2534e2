"""DuckDB SQL versions of the named queries, used as a reference implementation in tests.

Each file is named after the query it implements and reads the input tables as views. It may select
from another file by that file's name, and may call the macros in `macros.sql`; `build_statement`
inlines both. Files that start with an underscore are shared CTEs, not queries.
"""

import re
from functools import cache
from importlib import resources

_MACRO = re.compile(r"CREATE MACRO (\w+)\(x\) AS\s+(.*?);\n", re.S)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        name
        for name in _load_sql_files()
        if not name.startswith("_") and name != "macros"
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}"
    # Expand in reverse order, since a macro may call those defined before it.
    for macro, body in reversed(_MACRO.findall(_load_sql_files()["macros"])):
        template = re.sub(r"(?<![\w\\])x\b", r"\\1", body.replace("\\", "\\\\"))
        sql = re.sub(rf"\b{macro}\(([\w.]+)\)", f"({template})", sql)
    return sql


@cache
def _load_sql_files() -> dict[str, str]:
    entries = (
        entry
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    direct_deps = [
        ref
        for ref in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if ref in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [*(dep for ref in direct_deps for dep in _resolve_dependencies(ref)), name]
        )
    )
