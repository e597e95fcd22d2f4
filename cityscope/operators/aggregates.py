"""Grouped aggregations.

Each aggregation is a partial (map-side) plus final hash aggregate, so a hot
neighbourhood contributes one partial row per map task to the shuffle however
many records it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Sum of non-NULL ``col`` per group; NULL when a group has only NULLs."""
    return df.groupBy(*keys).agg(F.sum(col).alias(alias))


def one_per_key(df: DataFrame, key: str, col: str, alias: str) -> DataFrame:
    """One value per key: the largest ``col`` among the key's rows."""
    return df.groupBy(key).agg(F.max(col).alias(alias))


def centroid(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One row: the plain mean of the non-NULL latitudes and longitudes.
    Both are NULL for an empty input."""
    return df.agg(
        F.avg(lat).alias("center_latitude"), F.avg(lon).alias("center_longitude")
    )


def sort_key(col: str, descending: bool) -> list[Column]:
    """Struct fields that order ``col`` with NULLs last; a descending order
    negates the (numeric) value so that the smallest key is the best."""
    value = F.col(col)
    return [value.isNull(), -value if descending else value]


def first_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, bool]],
    values: Sequence[tuple[str, str]],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Per group of ``keys``, the values of the row that sorts first.

    ``order`` lists ``(column, descending)`` pairs, each with NULLs last (a
    descending column must be numeric); ``values`` lists ``(column, alias)``
    pairs taken from the first row; ``also`` are further aggregate columns
    computed in the same pass. The pick is one ``min`` over a struct, so it is
    an ordinary partial/final aggregate: no window, and a large group never has
    to sit whole in one task. Ties in ``order`` go to the smallest ``values``.
    """
    fields: list[Column] = []
    for i, (col, descending) in enumerate(order):
        null_flag, value = sort_key(col, descending)
        fields += [null_flag.alias(f"_n{i}"), value.alias(f"_v{i}")]
    fields += [F.col(col).alias(f"_x{j}") for j, (col, _) in enumerate(values)]
    best = df.groupBy(*keys).agg(*also, F.min(F.struct(*fields)).alias("_best"))
    kept = [c for c in best.columns if c != "_best"]
    return best.select(
        *kept, *[F.col(f"_best._x{j}").alias(alias) for j, (_, alias) in enumerate(values)]
    )
