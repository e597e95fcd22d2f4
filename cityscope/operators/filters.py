"""Projections, predicates and row-level derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_category(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly.

    The value is always bound as a literal, so quotes and other SQL characters
    in it are plain text. Case, white space and Unicode form all count, and a
    NULL never matches.
    """
    if not isinstance(value, str):
        raise TypeError(f"{col} must be a string, got {type(value).__name__}")
    return df.where(F.col(col) == F.lit(value))


def check_year_range(start: int, end: int) -> None:
    for name, value in (("start_year", start), ("end_year", end)):
        if isinstance(value, bool) or not isinstance(value, int):
            raise TypeError(f"{name} must be an integer, got {value!r}")


def filter_year_range(df: DataFrame, start: int, end: int, col: str = "year") -> DataFrame:
    """Rows with ``start <= col <= end``; a NULL year never matches and a
    reversed range matches nothing. On a table partitioned by year the
    predicate prunes partitions."""
    check_year_range(start, end)
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def row_total(cols: Sequence[str]) -> Column:
    """The sum of ``cols`` in one row; NULL as soon as any of them is NULL."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def filter_inhabited(df: DataFrame, col: str, positive_only: bool) -> DataFrame:
    """Rows whose computed total is above 0 (``positive_only``) or non-zero.
    A NULL total is never kept."""
    cond = F.col(col) > 0 if positive_only else F.col(col) != 0
    return df.where(cond)


def filter_located(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose latitude and longitude are both known: non-NULL and non-zero
    (0 stands for an unknown coordinate)."""
    return df.where((F.col(lat) != 0) & (F.col(lon) != 0))
