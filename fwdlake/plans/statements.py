"""Reference SQL, in DuckDB's dialect, that defines each query's result over the archive tables.

A statement may begin with `-- uses: a, b` to depend on the relations defined in `shared/a.sql` and `shared/b.sql`,
or on other queries. The macro `@name(argument)` expands to `shared/expressions/name.sql`, with the argument
substituted for $1.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_DEPENDENCY_PREFIX = "-- uses:"
_MACRO_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")


def list_sql_queries() -> list[str]:
    return sorted(
        file.stem for file in _PLANS_DIR.glob("*/*.sql") if file.parent.name != "shared"
    )


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        body = (
            (_PLANS_DIR / "shared" / "expressions" / f"{match[1]}.sql")
            .read_text()
            .strip()
        )
        return _expand_macros(body.replace("$1", match[2]))

    return _MACRO_PATTERN.sub(expand_match, sql)


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        (file,) = _PLANS_DIR.glob(f"*/{name}.sql")
        sql = file.read_text()
        if sql.startswith(_DEPENDENCY_PREFIX):
            header, _, sql = sql.partition("\n")
            for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
                _resolve_dependencies(dependency.strip(), resolved)
        resolved[name] = _expand_macros(sql)
    return resolved


def build_statement(query: str) -> str:
    """Build the query's full SQL statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(query, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {query}"
