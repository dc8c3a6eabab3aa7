"""Reference SQL definitions of the queries, used as documentation and in tests.

Each definition is a DuckDB SQL file named after the query, stored next to its module and written
for its default parameters. A ``{{name}}`` placeholder includes the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _expand_includes(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{_expand_includes(match[1])}", sql)


def get_sql_definition(query: Callable) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if it has no SQL definition."""
    return (
        _expand_includes(query.__name__)
        if query.__name__ in _find_sql_files()
        else None
    )
