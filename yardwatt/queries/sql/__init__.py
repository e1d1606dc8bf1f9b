"""DuckDB SQL reference implementations that the tests compare each query against.

Each ``.sql`` file is named for what it computes. It selects from the input tables, and from any
other files declared as dependencies in a ``-- uses: a, b`` line.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_DEPENDENCY_PREFIX = "-- uses: "


def names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared intermediate results."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name = {}
    for line in sql.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(", "):
                sql_by_name |= _load_with_dependencies(dependency)
    return sql_by_name | {name: sql}


def build_statement(name: str) -> str:
    """Build a SQL statement that needs only the input tables, inlining dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
