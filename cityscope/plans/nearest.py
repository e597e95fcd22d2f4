"""The nearest neighbourhoods of each one, in town and country alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityscope.operators.spatial import CELL, EARTH_KM, at_cells_around, distance_km, with_cells
from cityscope.plans.surroundings import MARGIN, positions
from cityscope.schemas import KEY
from cityscope.session import shared_folder

FINEST_KM = 0.004
LEVELS = 22  # cells double in width this often, until one holds the globe
SPOT = ("latitude", "longitude")


def nearest_neighbourhoods(coordinates: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other places of every located place, at any distance;
    all others, if there are fewer.

    Cubes of all sizes, each twice as wide as the one before, are counted out.
    Every place takes the smallest cube around it with more than ``k`` places:
    the k nearest are no further away than its diagonal, so they lie at most two
    such cubes away. Few places take one cube, as the next smaller ones hold at
    most ``k``, so comparisons grow in proportion to the places. Cubes further
    away than the diagonal, or off the globe's surface, are left out."""
    shared_folder(coordinates.sparkSession)
    places = with_cells(positions(coordinates), FINEST_KM)
    # Counted from a corner of the globe's cube, so that the widest cell is one.
    places = places.withColumns({c: F.col(c) + (1 << LEVELS - 1) for c in CELL}).checkpoint()
    cell = ["level", *CELL]
    # Of places at one position, the first k + 1 can be among anyone's nearest.
    in_place = Window.partitionBy(*SPOT).orderBy(KEY)
    offered = places.withColumn("_n", F.row_number().over(in_place)).where(F.col("_n") <= k + 1).drop("_n")
    spots = places.select(*SPOT, *CELL).distinct()
    sparse = _at_levels(offered).groupBy(*cell).count().where(F.col("count") <= k)
    level = F.least(F.count("count"), F.lit(LEVELS)).cast("int")
    searches = (
        _at_levels(spots).join(sparse, cell, "left").groupBy(*SPOT).agg(level.alias("level"))
        .join(spots, list(SPOT)).withColumns(_widened()).checkpoint()
    )
    used = [row.level for row in searches.select("level").distinct().collect()]  # at most LEVELS + 1
    near = (
        _at_levels(offered, used).alias("b").join(at_cells_around(searches, 2).where(_in_reach()).alias("a"), cell)
        .select(*[F.col(f"a.{c}").alias(c) for c in SPOT], F.col(f"b.{KEY}").alias("nearest_name"), distance_km("a", "b").alias("distance_km"))
    )
    by_distance = Window.partitionBy(*SPOT).orderBy("distance_km", "nearest_name")
    near = near.withColumn("_n", F.row_number().over(by_distance)).where(F.col("_n") <= k + 1).drop("_n")
    own = Window.partitionBy(KEY).orderBy("distance_km", "nearest_name")
    return (
        places.select(KEY, *SPOT).join(near, list(SPOT)).where(F.col(KEY) != F.col("nearest_name"))
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
        .select(KEY, "rank", "nearest_name", "distance_km")
    )


def _widened() -> dict:
    """The cell columns at the row's level."""
    return {c: F.expr(f"shiftright({c}, level)") for c in CELL}


def _in_reach() -> Column:
    """Whether the row's cell has points of the globe's surface that are no
    further from the row's position than the diagonal of a cell."""
    side = FINEST_KM * F.pow(F.lit(2.0), F.col("level"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    away, nearest, furthest = F.lit(0.0), F.lit(0.0), F.lit(0.0)  # squares; the last two from the globe's centre
    for c, v in zip(CELL, place):
        low = F.col(c) * side - FINEST_KM * (1 << LEVELS - 1)
        high = low + side
        away += F.pow(F.greatest(low - v * EARTH_KM, v * EARTH_KM - high, F.lit(0.0)), 2)
        nearest += F.pow(F.greatest(low, -high, F.lit(0.0)), 2)
        furthest += F.pow(F.greatest(-low, high), 2)
    surface = F.lit(EARTH_KM**2)
    return (away <= 3 * MARGIN * side * side + 1e-6) & (nearest <= surface * MARGIN) & (furthest * MARGIN >= surface)


def _at_levels(points: DataFrame, levels: list[int] | None = None) -> DataFrame:
    """Each row once for every level, with its cell there."""
    levels = list(range(LEVELS + 1)) if levels is None else levels
    every = F.array(*[F.lit(x) for x in levels]) if levels else F.array().cast("array<int>")
    return points.withColumn("level", F.explode(every)).withColumns(_widened())
