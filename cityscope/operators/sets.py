"""Row-appending set operations (``UNION ALL`` shapes)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_domain_keys(
    df: DataFrame, domain: DataFrame, key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Append one placeholder row per ``domain`` key to ``df``.

    The placeholders carry ``defaults`` in the other columns (NULL measures),
    so an aggregation grouped on ``key`` right after this yields a row for
    every domain key -- the missing ones with the aggregate of the defaults --
    without a separate anti join and a second pass over ``df``. Rows of ``df``
    with keys outside the domain are kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fillers = domain.select(
        F.col(key).cast(types[key]).alias(key),
        *[F.lit(v).cast(types[c]).alias(c) for c, v in defaults.items()],
    )
    return df.unionByName(fillers)


def stack_sides(side_col: str, sides: Mapping[str, DataFrame]) -> DataFrame:
    """Tag each frame with its side name and stack them, keeping every row
    (a row may appear under several sides)."""
    tagged = [df.select(F.lit(name).alias(side_col), *df.columns) for name, df in sides.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
