"""Reference implementations of the queries in DuckDB SQL, one file per query.

The statements read the input tables by name and favor clarity over speed. Tests compare the Spark
results against them. A ``$name`` placeholder expands to the statement in ``parts/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        file.name[:-4] for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load a query's SQL, recursively expanding placeholders into subqueries."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{statement(f'parts/{match[1]}')})", template
    )
