"""Key joins between the fact table's aggregates and the two dimensions.

All joins are equi-joins on the neighbourhood name: a NULL name never matches,
and repeated names on either side multiply rows. No side is forced to
broadcast -- both dimensions grow with the data -- so the planner (with
adaptive execution) picks a broadcast only when the runtime size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.schemas import KEY


def inner_on_key(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Inner equi-join on ``key``; the key column appears once."""
    return left.join(right, on=key, how="inner")


def locate_population(population: DataFrame, coordinates: DataFrame, key: str = KEY) -> DataFrame:
    """Pair every census row with every location row of the same name."""
    return inner_on_key(population, coordinates, key)


def attach_coordinates(ranked: DataFrame, coordinates: DataFrame, key: str = KEY) -> DataFrame:
    """Look up the location of already ranked rows; rows without one vanish
    and are not replaced.

    The location side is cut to non-NULL names and matched with a NULL-safe
    equality, which gives the same pairs as a plain equi-join. Written this
    way the optimizer infers no ``IS NOT NULL`` filter on the ranked side, so
    the ranked side's aggregation stays identical to the one its top-N cut
    value was computed from, and the two share one shuffle instead of reading
    the fact table twice.
    """
    located = coordinates.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_loc_key"), "latitude", "longitude"
    )
    joined = ranked.join(located, ranked[key].eqNullSafe(located["_loc_key"]), "inner")
    return joined.drop("_loc_key")


def attach_population(totals: DataFrame, population: DataFrame, key: str = KEY) -> DataFrame:
    """Pair incident totals with the resident count of the same name."""
    return inner_on_key(totals, population, key)


def missing_keys(domain: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """The rows of ``domain`` whose ``key`` does not occur in ``df``."""
    present = df.select(key).where(F.col(key).isNotNull()).distinct()
    return domain.join(present, on=key, how="left_anti")


def flag_presence(df: DataFrame, other: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df``'s key occurs in ``other``.

    ``other`` is reduced to its distinct non-NULL keys before the join, so a
    name repeated in ``other`` never multiplies ``df``'s rows.
    """
    keys = (
        other.select(key)
        .where(F.col(key).isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return df.join(keys, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
