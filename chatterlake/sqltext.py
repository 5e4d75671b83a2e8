"""Reference DuckDB SQL for the queries, stored in each package's ``sql/`` directory."""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` in ``sql`` with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` with its includes expanded."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))
