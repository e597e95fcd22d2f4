"""Finding points near each other on the globe.

Points are dealt into cubes of space rather than into a grid of degrees, so
that cells have one size everywhere and none is cut by a pole or the date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
CELL = ("cell_x", "cell_y", "cell_z")


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of the points whose latitude and longitude the
    row aliases ``a`` and ``b`` hold (haversine, exact for short distances)."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    across = F.radians(F.col(f"{a}.longitude") - F.col(f"{b}.longitude"))
    h = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def with_cells(points: DataFrame, side_km: float) -> DataFrame:
    """``points`` with the cube, ``side_km`` wide, that each lies in."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return points.withColumns({c: F.floor(v * EARTH_KM / side_km) for c, v in zip(CELL, place)})


def at_cells_around(points: DataFrame, reach: int) -> DataFrame:
    """Each row once for every cube at most ``reach`` away from its own, which
    the cell columns then name. These are many more rows than ``points`` has, so
    joins merge them and never broadcast them."""
    for c in CELL:
        points = points.withColumn(c, F.explode(F.sequence(F.col(c) - reach, F.col(c) + reach)))
    return points.hint("merge")
