"""Reference DuckDB SQL defining the expected result of each exact query. Not designed to scale.

The statements are stored in ``sql`` directories next to the Spark code, and the tests compare the
two implementations. A ``{{name}}`` placeholder expands to the named statement as a subquery, and
``{{name a=b}}`` also replaces its references to statement ``a`` with ``b``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load and expand the named statement. It reads views named after a data folder's tables."""
    return expand_placeholders(_SQL_FILES[name].read_text())


def expand_placeholders(sql: str, overrides: Mapping[str, str] | None = None) -> str:
    """Recursively replace each placeholder in ``sql`` with the statement it references."""
    overrides = overrides or {}

    def render_subquery(placeholder: re.Match) -> str:
        name, *pairs = placeholder[1].split()
        nested_overrides = {**overrides, **dict(pair.split("=") for pair in pairs)}
        return f"(\n{expand_placeholders(_SQL_FILES[overrides.get(name, name)].read_text(), nested_overrides)})"

    return re.sub(r"\{\{(.+?)\}\}", render_subquery, sql)
