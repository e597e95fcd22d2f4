"""Helpers that check a Spark result against the same question asked in SQL.

The tables are registered in an in-process DuckDB connection under their
names, the reference SQL kept beside each report is run there, and the two
row multisets are compared with a relative tolerance on doubles.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import duckdb
import pandas as pd

from cityscope.plans.sqltext import render


def duck_for_paths(paths: Mapping[str, str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name, path in paths.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_for_frames(frames: Mapping[str, pd.DataFrame]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(f"_{name}_frame", frame)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}_frame")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str, **params: object) -> list[tuple]:
    return [tuple(r) for r in con.execute(render(sql, **params)).fetchall()]


def _norm(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _key(row: Sequence[object]) -> tuple:
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a: object, b: object, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def diff_rows(
    actual: Sequence[Sequence[object]],
    expected: Sequence[Sequence[object]],
    ordered: bool = False,
    rel: float = 1e-9,
) -> str | None:
    """None when the row multisets (or sequences, with ``ordered``) agree."""
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    if len(a) != len(e):
        return f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re) in enumerate(zip(a, e)):
        if len(ra) != len(re) or not all(_same(x, y, rel) for x, y in zip(ra, re)):
            return f"row {i}: {ra!r} != {re!r}"
    return None
