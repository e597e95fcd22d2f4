"""Rendering the reference SQL kept beside each report.

Each report module carries a SQL text (DuckDB dialect, over views named
``crime_incidents``, ``population`` and ``coordinates``) that states the same
result in plain SQL. The tests run it as an independent check of the Spark plan.
"""

from __future__ import annotations


def literal(value: object) -> str:
    """A SQL literal for an int or a string (quotes doubled)."""
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    raise TypeError(f"no SQL literal for {value!r}")


def render(sql: str, **params: object) -> str:
    """Substitute ``{name}`` placeholders with SQL literals."""
    return sql.format(**{k: literal(v) for k, v in params.items()})
