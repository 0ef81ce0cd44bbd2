"""Reference implementations of each job in plain DuckDB SQL.

The statements live in the ``sql`` directories next to the jobs. They apply the definitions by brute
force, so they share no algorithm with the jobs and are only suitable for small datasets. The tests
validate job output against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named statement, recursively inlining each ``{{other}}`` reference as a subquery."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
