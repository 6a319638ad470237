"""Reference DuckDB queries for the job outputs.

Each package stores them in its `sql` directory, one file per result. They favor readability over
performance, and the tests compare job outputs against them. A `${name}` placeholder expands to the
query with that name.
"""

import re
from pathlib import Path


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_form(name: str) -> bool:
    """Return whether a reference query exists for the named result."""
    return name in _files()


def get_sql_form(name: str) -> str:
    """Return the named query with placeholders expanded. It reads views named after the tables."""
    query = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{get_sql_form(match[1])})", query)
