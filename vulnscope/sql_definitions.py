"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package keeps them in its `sql` directory, and the tests compare Spark results against them.
A statement can include another with a `{{name}}` placeholder.
"""

import re
from functools import cache
from pathlib import Path


def list_sql_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_files())


def load_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    return expand_includes(_files()[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each `{{name}}` with that statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
