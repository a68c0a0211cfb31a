"""DuckDB SQL reference implementations of the queries, used for expected results in tests.

Each package keeps the statements for its queries in its ``sql`` folder. They read the input
tables as views and assume the default settings. ``${name}`` expands to the text of ``name.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


def names() -> frozenset[str]:
    """Return the names of all SQL statements and shared fragments."""
    return frozenset(_files())


def load(name: str) -> str:
    """Load a SQL statement and recursively expand its includes."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {fragment: load(fragment) for fragment in template.get_identifiers()}
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
