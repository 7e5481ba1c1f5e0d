"""Reference DuckDB SQL queries that define each job's expected result.

The ``.sql`` files live next to the jobs. They use the default parameters and favor readability over
scalability. Tests compare job output against them. ``{{name}}`` expands to another file's query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_query(name: str) -> bool:
    """Return whether a job has a reference query. Jobs with random, approximate or ML-based results do not."""
    return name in _find_sql_files()


def load_sql_query(name: str) -> str:
    """Load a query and inline its ``{{name}}`` references. The query expects views named after the tables."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_query(match[1])})", template
    )
