"""Reports that look across neighbourhood borders: areas of adjoining hotspots,
crime rates of surroundings, and map tiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.operators.aggregates import sum_by
from cityscope.operators.components import connected_components
from cityscope.operators.filters import filter_category, filter_located, filter_year_range
from cityscope.operators.spatial import CELL, at_cells_around, distance_km, with_cells
from cityscope.plans.population import resident_population
from cityscope.schemas import KEY
from cityscope.session import shared_folder

MAX_ZOOM = 14
# Rounding may not put two points further apart in cells than they are.
MARGIN = 1 + 1e-6

HOTSPOT_AREAS_SQL = """
WITH RECURSIVE place AS (
    SELECT neighbourhood_name AS name, min((latitude, longitude)) AS spot
    FROM coordinates WHERE latitude <> 0 AND longitude <> 0 GROUP BY ALL
), hotspot AS (
    SELECT name, any_value(radians(spot[1])) AS lat, any_value(radians(spot[2])) AS lon, sum(incidents_count) AS total
    FROM crime_incidents JOIN place ON name = neighbourhood_name
    WHERE crime_type = {crime_type} AND year BETWEEN {start_year} AND {end_year}
    GROUP BY name HAVING sum(incidents_count) >= {min_incidents}
), near AS (
    SELECT a.name AS a, b.name AS b
    FROM hotspot a JOIN hotspot b ON 2 * 6371 * asin(sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= {distance_km}
), reached AS (
    SELECT a, b FROM near UNION SELECT reached.a, near.b FROM reached JOIN near ON reached.b = near.a
)
SELECT a, any_value(own.total), min(b), count(*), sum(other.total)
FROM reached JOIN hotspot own ON own.name = a JOIN hotspot other ON other.name = b
GROUP BY a
"""

SURROUNDING_CRIME_RATE_SQL = """
WITH place AS (
    SELECT neighbourhood_name AS name, min((latitude, longitude)) AS spot
    FROM coordinates
    WHERE neighbourhood_name IS NOT NULL AND latitude <> 0 AND longitude <> 0
    GROUP BY ALL
), crime AS (
    SELECT neighbourhood_name AS name, sum(incidents_count) AS incidents
    FROM crime_incidents WHERE year BETWEEN {start_year} AND {end_year} GROUP BY ALL
), census AS (
    SELECT neighbourhood_name AS name, max(canadian_citizen + non_canadian_citizen + no_response) AS residents
    FROM population WHERE canadian_citizen + non_canadian_citizen + no_response <> 0 GROUP BY ALL
), own AS (
    SELECT name, radians(spot[1]) AS lat, radians(spot[2]) AS lon,
        coalesce(incidents, 0) AS incidents, coalesce(residents, 0) AS residents
    FROM place LEFT JOIN crime USING (name) LEFT JOIN census USING (name)
)
SELECT a.name, count(*), sum(b.incidents), sum(b.residents),
    CASE WHEN sum(b.residents) <> 0 THEN sum(b.incidents)::DOUBLE / sum(b.residents) END
FROM own a JOIN own b ON 2 * 6371 * asin(sqrt(
    sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= {radius_km}
GROUP BY a.name
"""

INCIDENT_MAP_TILES_SQL = """
WITH place AS (
    SELECT neighbourhood_name, min((latitude, longitude)) AS spot
    FROM coordinates
    WHERE latitude <> 0 AND longitude <> 0 AND latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
    GROUP BY ALL
), crime AS (
    SELECT neighbourhood_name, sum(incidents_count) AS incidents
    FROM crime_incidents
    WHERE year BETWEEN {start_year} AND {end_year} AND incidents_count IS NOT NULL
    GROUP BY ALL
)
SELECT zoom, floor((spot[2] + 180) / 360 * 2 ** zoom)::INT AS x,
    floor((1 - ln(tan(radians(spot[1])) + 1 / cos(radians(spot[1]))) / pi()) / 2 * 2 ** zoom)::INT AS y,
    count(*), sum(incidents)
FROM place JOIN crime USING (neighbourhood_name), range(15) AS zooms(zoom)
GROUP BY ALL
"""


def positions(coordinates: DataFrame) -> DataFrame:
    """One known position for each name: of several, the one with the smallest
    latitude, then longitude."""
    known = filter_located(coordinates).where(F.col(KEY).isNotNull())
    return (
        known.groupBy(KEY).agg(F.min(F.struct("latitude", "longitude")).alias("_at"))
        .select(KEY, "_at.latitude", "_at.longitude")
    )


def hotspot_areas(
    incidents: DataFrame, coordinates: DataFrame, crime_type: str, start_year: int, end_year: int,
    min_incidents: int, distance_km_: float,
) -> DataFrame:
    """Located neighbourhoods with at least ``min_incidents`` incidents of a
    type, joined into areas by chains of steps of at most ``distance_km_``.

    Hotspots of one cell are always that close, so cells are what is linked:
    a crowded city gives few links."""
    rows = filter_year_range(filter_category(incidents, "crime_type", crime_type), start_year, end_year)
    totals = sum_by(rows.where(F.col(KEY).isNotNull()), [KEY], "incidents_count", "total_incidents")
    hotspots = with_cells(
        totals.where(F.col("total_incidents") >= min_incidents).join(positions(coordinates), KEY),
        distance_km_ / 2 * MARGIN,
    ).withColumn("cell", F.concat_ws(",", *CELL))
    shared_folder(incidents.sparkSession)
    hotspots = hotspots.checkpoint()
    spots = hotspots.select("latitude", "longitude", "cell", *CELL).distinct()
    near = (F.col("a.cell") < F.col("b.cell")) & (distance_km("a", "b") <= distance_km_)
    links = (
        at_cells_around(spots, 2).alias("a").join(spots.alias("b"), list(CELL)).where(near)
        .select(F.col("a.cell").alias("a"), F.col("b.cell").alias("b"))
    )
    roots = connected_components(links).withColumnRenamed("id", "cell")
    placed = hotspots.join(roots, "cell", "left").withColumn("root", F.coalesce("root", "cell"))
    areas = placed.groupBy("root").agg(
        F.min(KEY).alias("area"), F.count("*").alias("area_hotspots"), F.sum("total_incidents").alias("area_incidents")
    )
    return placed.join(areas, "root").select(KEY, "total_incidents", "area", "area_hotspots", "area_incidents")


def surrounding_crime_rate(
    incidents: DataFrame, population: DataFrame, coordinates: DataFrame, start_year: int, end_year: int,
    radius_km: float,
) -> DataFrame:
    """Incidents per resident within ``radius_km`` of every located place.

    Places at one position are added up before positions are compared."""
    totals = sum_by(filter_year_range(incidents, start_year, end_year), [KEY], "incidents_count", "incidents")
    residents = resident_population(population).toDF(KEY, "residents")
    places = positions(coordinates).join(totals, KEY, "left").join(residents, KEY, "left")
    spots = with_cells(
        places.groupBy("latitude", "longitude").agg(
            F.count("*").alias("places"),
            F.coalesce(F.sum("incidents"), F.lit(0)).alias("incidents"),
            F.coalesce(F.sum("residents"), F.lit(0)).alias("residents"),
        ),
        radius_km * MARGIN,
    )
    centres = at_cells_around(spots.select("latitude", "longitude", *CELL), 1)
    sums = (
        centres.alias("a").join(spots.alias("b"), list(CELL)).where(distance_km("a", "b") <= radius_km)
        .groupBy("a.latitude", "a.longitude")
        .agg(*[F.sum(f"b.{c}").alias(c) for c in ("places", "incidents", "residents")])
    )
    ratio = F.when(F.col("residents") != 0, F.col("incidents") / F.col("residents"))
    return (
        places.select(KEY, "latitude", "longitude").join(sums, ["latitude", "longitude"])
        .select(KEY, "places", "incidents", "residents", ratio.alias("ratio"))
    )


def incident_map_tiles(incidents: DataFrame, coordinates: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Names and incidents per tile of the usual web map, zoom 0 to 14.

    Tiles of the closest zoom are summed first; the others are made of them."""
    drawable = coordinates.where(
        F.col("latitude").between(-85, 85) & (F.col("longitude") >= -180) & (F.col("longitude") < 180)
    )
    totals = sum_by(filter_year_range(incidents, start_year, end_year), [KEY], "incidents_count", "incidents")
    lat = F.radians("latitude")
    x = (F.col("longitude") + 180) / 360
    y = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2
    closest = (
        totals.where("incidents IS NOT NULL").join(positions(drawable), KEY)
        .groupBy(*[F.floor(v * 2**MAX_ZOOM).cast("int").alias(c) for c, v in (("x", x), ("y", y))])
        .agg(F.count("*").alias("neighbourhoods"), F.sum("incidents").alias("incidents"))
    )
    return (
        closest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(MAX_ZOOM))))
        .groupBy("zoom", *[F.expr(f"shiftright({c}, {MAX_ZOOM} - zoom)").alias(c) for c in "xy"])
        .agg(F.sum("neighbourhoods").alias("neighbourhoods"), F.sum("incidents").alias("incidents"))
    )
