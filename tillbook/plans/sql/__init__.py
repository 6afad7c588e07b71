"""DuckDB SQL reference implementations of the jobs, querying views named after the input tables.

The queries share no code with the jobs, and the tests compare their results. A file may start with
`-- with: a, b` to include other files as CTEs; an entry of the form `a = b` uses file `b` as CTE `a`.
"""

from importlib.resources import files

_DEPENDENCY_DIRECTIVE = "-- with:"


def _sql_file(name: str):
    return files(__name__) / f"{name}.sql"


def has_sql_statement(name: str) -> bool:
    """Return whether the named job has a SQL reference implementation."""
    return _sql_file(name).is_file()


def _load_query(name: str, ctes: dict[str, str]) -> str:
    """Return a file's query, recursively adding its dependencies to `ctes` in topological order."""
    sql_text = _sql_file(name).read_text(encoding="utf-8")
    if not sql_text.startswith(_DEPENDENCY_DIRECTIVE):
        return sql_text
    dependencies, body = sql_text.removeprefix(_DEPENDENCY_DIRECTIVE).split("\n", 1)
    for dependency in dependencies.replace(" ", "").split(","):
        cte_name, _, override_name = dependency.partition("=")
        if cte_name not in ctes:
            ctes[cte_name] = _load_query(override_name or cte_name, ctes)
    return body


def statement(name: str) -> str:
    """Build a self-contained query for the named job, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    ctes["result"] = _load_query(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
        + "\nSELECT * FROM result"
    )
