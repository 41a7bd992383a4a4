"""Independent DuckDB SQL reference implementations that tests compare with the built-in queries.

Statements reference input tables by name. A ``{{name}}`` placeholder expands to the statement in
``name.sql``. Fragments that are only used as subqueries live in ``parts/``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    sql_file = _SQL_DIR / f"{name}.sql"
    if not sql_file.is_file():
        sql_file = _SQL_DIR / "parts" / f"{name}.sql"
    template = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
