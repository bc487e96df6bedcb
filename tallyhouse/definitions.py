"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in a ``sql`` directory. They specify query results as simply as
possible, ignoring scalability, and the tests validate the Spark jobs against them. A first line
such as ``-- uses: clean_users, clean_activity`` declares other definitions that the SQL reads as
tables. A line such as ``-- include: user_profile`` is replaced with that definition.
"""

import re
from functools import cache
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> dict[str, str]:
    for names in _USES.findall(sql):
        for name in names.split(", "):
            if name not in dependencies:
                body = _text(name)
                _collect_dependencies(body, dependencies)[name] = _USES.sub("", body)
    return dependencies


def build_standalone_sql(sql: str) -> str:
    """Make SQL self-contained by expanding includes and adding its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _collect_dependencies(sql, {}).items()
    )
    sql = _INCLUDE.sub(lambda match: load_definition(match[1]), _USES.sub("", sql))
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_definition(name: str) -> str:
    """Return the self-contained SQL of the named definition."""
    return build_standalone_sql(_text(name))


def has_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model-based queries do not."""
    return name in _find_sql_files()
