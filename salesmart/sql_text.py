"""Loader for the reference SQL that defines each job's expected output.

Most jobs have an adjacent `.sql` file with an equivalent, unoptimized DuckDB query that reads the feeds
as views. Tests compare each job's output against that query. A file can include another by its name
without the extension, e.g. `${current_sales}`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def load_statement(name: str) -> str:
    """Load `<name>.sql` from anywhere in this package and expand its includes."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with the statement in `<name>.sql`."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_statement(match[1])}", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
