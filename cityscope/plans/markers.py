"""Marker tables: the map layers of the reports, as data.

A marker row carries a position, a popup label, a circle radius, stroke and
fill colours and the map view (centre and zoom) it belongs to, so any map
client can draw it. Without a ``limit`` every report row gets a marker; with
one, only the first ``limit`` rows in the report's order do, as the legacy
maps showed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityscope.functions.expressions import (
    fixed_decimals,
    linear_radius,
    marker_label,
    stepped_radius,
)
from cityscope.operators.ranking import check_n, limit_rows
from cityscope.plans.hotspots import CRIME_HOTSPOTS_SQL
from cityscope.plans.population import POPULATION_EXTREMES_SQL
from cityscope.plans.rates import CRIME_RATE_RANKING_SQL
from cityscope.schemas import KEY

# The fixed map view of the population and crime-rate maps.
CITY_CENTER = (53.5444, -113.323)
CITY_ZOOM = 11
# The hotspot map centres on its markers and zooms closer.
HOTSPOT_ZOOM = 14

# Marker styles per population side: radius factor, stroke colour, fill colour.
POPULATION_STYLE = {
    "least": (1.1, "green", "blue"),
    "most": (0.1, "crimson", "red"),
}
HOTSPOT_COLOR = "crimson"
RATE_COLOR = "crimson"
RATE_RADIUS_FACTOR = 1500.0
# Stepped hotspot radius: this many metres per whole block of incidents.
HOTSPOT_STEP = 45
HOTSPOT_BLOCK = 50


def _view(center_lat: Column, center_lon: Column, zoom: int) -> list[Column]:
    return [
        center_lat.cast("double").alias("center_latitude"),
        center_lon.cast("double").alias("center_longitude"),
        F.lit(zoom).cast("int").alias("zoom"),
    ]


def _by_side(index: int) -> Column:
    expr = None
    for side, style in POPULATION_STYLE.items():
        value = F.lit(style[index])
        expr = F.when(F.col("side") == side, value) if expr is None else expr.when(
            F.col("side") == side, value
        )
    return expr


def population_markers(extremes: DataFrame, limit: int | None = None) -> DataFrame:
    """Circles for the population extremes: ``least`` green on blue, radius
    1.1 x total; ``most`` crimson on red, radius 0.1 x total.

    With ``limit``, each side keeps its first ``limit`` rows (most by total
    descending, least ascending, then name and position).
    """
    if limit is not None:
        check_n(limit)
        tail = [F.asc_nulls_last(KEY), F.asc_nulls_last("latitude"), F.asc_nulls_last("longitude")]
        most = limit_rows(
            extremes.where(F.col("side") == "most"), [F.desc_nulls_last("total"), *tail], limit
        )
        least = limit_rows(
            extremes.where(F.col("side") == "least"), [F.asc_nulls_last("total"), *tail], limit
        )
        extremes = most.unionByName(least)
    factor = _by_side(0)
    return extremes.select(
        "side",
        KEY,
        "latitude",
        "longitude",
        marker_label(KEY, F.col("total").cast("long"), sep="\n").alias("label"),
        (F.col("total").cast("long").cast("double") * factor).alias("radius"),
        _by_side(1).alias("color"),
        _by_side(2).alias("fill_color"),
        *_view(F.lit(CITY_CENTER[0]), F.lit(CITY_CENTER[1]), CITY_ZOOM),
    )


def hotspot_markers(hotspots: DataFrame, limit: int | None = None) -> DataFrame:
    """Crimson circles for located hotspots, radius 45 per whole 50 incidents,
    centred on the mean position of all rows (taken before any ``limit``).

    The centre is one scalar subquery over the rows; an empty input gives no
    markers.
    """
    center = hotspots.select(
        F.struct(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    ).scalar()
    if limit is not None:
        check_n(limit)
        hotspots = limit_rows(
            hotspots,
            [
                F.desc_nulls_last("total_incidents"),
                F.asc_nulls_last(KEY),
                F.asc_nulls_last("latitude"),
                F.asc_nulls_last("longitude"),
            ],
            limit,
        )
    return hotspots.select(
        "total_incidents",
        KEY,
        "latitude",
        "longitude",
        marker_label(KEY, "total_incidents", sep=" <br> ", suffix=" ").alias("label"),
        stepped_radius("total_incidents", HOTSPOT_BLOCK, HOTSPOT_STEP).alias("radius"),
        F.lit(HOTSPOT_COLOR).alias("color"),
        F.lit(HOTSPOT_COLOR).alias("fill_color"),
        *_view(center.getField("lat"), center.getField("lon"), HOTSPOT_ZOOM),
    )


def rate_markers(ranking: DataFrame, limit: int | None = None) -> DataFrame:
    """Crimson circles for the crime-rate ranking, radius 1500 x ratio, with
    name, dominant type and ratio (six decimals) in the label."""
    if limit is not None:
        check_n(limit)
        ranking = limit_rows(
            ranking,
            [
                F.desc_nulls_last("ratio"),
                F.asc_nulls_last(KEY),
                F.asc_nulls_last("latitude"),
                F.asc_nulls_last("longitude"),
            ],
            limit,
        )
    return ranking.select(
        "crime_type",
        "ratio",
        KEY,
        "latitude",
        "longitude",
        marker_label(KEY, "crime_type", fixed_decimals("ratio", 6), sep=" <br> ").alias("label"),
        linear_radius("ratio", RATE_RADIUS_FACTOR).alias("radius"),
        F.lit(RATE_COLOR).alias("color"),
        F.lit(RATE_COLOR).alias("fill_color"),
        *_view(F.lit(CITY_CENTER[0]), F.lit(CITY_CENTER[1]), CITY_ZOOM),
    )


# Reference SQL for the population markers, over the extremes' rows (``extremes``).
POPULATION_MARKERS_SQL = """
SELECT side, neighbourhood_name, latitude, longitude,
       neighbourhood_name || chr(10) || CAST(total AS VARCHAR) AS label,
       CAST(total AS DOUBLE) * CASE side WHEN 'least' THEN 1.1::DOUBLE ELSE 0.1::DOUBLE END AS radius,
       CASE side WHEN 'least' THEN 'green' ELSE 'crimson' END AS color,
       CASE side WHEN 'least' THEN 'blue' ELSE 'red' END AS fill_color,
       53.5444::DOUBLE AS center_latitude, -113.323::DOUBLE AS center_longitude, 11 AS zoom
FROM extremes
"""

# Reference SQL for the hotspot markers, over the hotspot rows (``hotspots``).
HOTSPOT_MARKERS_SQL = """
SELECT total_incidents, neighbourhood_name, latitude, longitude,
       neighbourhood_name || ' <br> ' || coalesce(CAST(total_incidents AS VARCHAR), '') || ' ' AS label,
       CAST(45 * floor(total_incidents / 50) AS DOUBLE) AS radius,
       'crimson' AS color, 'crimson' AS fill_color,
       (SELECT avg(latitude) FROM hotspots) AS center_latitude,
       (SELECT avg(longitude) FROM hotspots) AS center_longitude,
       14 AS zoom
FROM hotspots
"""

# Reference SQL for the crime-rate markers, over the ranking rows (``ranking``).
RATE_MARKERS_SQL = """
SELECT crime_type, ratio, neighbourhood_name, latitude, longitude,
       neighbourhood_name || ' <br> ' || coalesce(crime_type, '') || ' <br> '
           || coalesce(CAST(CAST(ratio AS DECIMAL(38, 6)) AS VARCHAR), '') AS label,
       1500.0::DOUBLE * ratio AS radius,
       'crimson' AS color, 'crimson' AS fill_color,
       53.5444::DOUBLE AS center_latitude, -113.323::DOUBLE AS center_longitude, 11 AS zoom
FROM ranking
"""


def _with(name: str, body: str, query: str) -> str:
    return f"WITH {name} AS ({body})\n{query}"


def _first_rows(source: str, order: str, limit: str) -> str:
    return f"SELECT * FROM {source} ORDER BY {order} LIMIT {limit}"


_SPOT_ORDER = "total_incidents DESC NULLS LAST, neighbourhood_name, latitude, longitude"
_RATE_ORDER = "ratio DESC NULLS LAST, neighbourhood_name, latitude, longitude"

# Reference SQL for the population markers over the input tables.
POPULATION_MARKERS_FULL_SQL = _with("extremes", POPULATION_EXTREMES_SQL, POPULATION_MARKERS_SQL)

# Reference SQL for the population markers, n per side.
POPULATION_MARKERS_MAP_LIMIT_SQL = _with(
    "all_extremes",
    POPULATION_EXTREMES_SQL,
    POPULATION_MARKERS_SQL.replace(
        "FROM extremes",
        """FROM (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY side
            ORDER BY CASE WHEN side = 'most' THEN -total ELSE total END,
                     neighbourhood_name, latitude, longitude
        ) AS pos FROM all_extremes
    ) WHERE pos <= {n}
)""",
    ),
)

# Reference SQL for the hotspot markers over the input tables.
HOTSPOT_MARKERS_FULL_SQL = _with("hotspots", CRIME_HOTSPOTS_SQL, HOTSPOT_MARKERS_SQL)

# Reference SQL for the first five hotspot markers (centre over all hotspots).
HOTSPOT_MARKERS_MAP_LIMIT_SQL = _with(
    "hotspots",
    CRIME_HOTSPOTS_SQL,
    HOTSPOT_MARKERS_SQL.replace(
        "FROM hotspots\n", f"FROM ({_first_rows('hotspots', _SPOT_ORDER, '5')})\n"
    ),
)

# Reference SQL for the crime-rate markers over the input tables.
RATE_MARKERS_FULL_SQL = _with("ranking", CRIME_RATE_RANKING_SQL, RATE_MARKERS_SQL)

# Reference SQL for the first five crime-rate markers.
RATE_MARKERS_MAP_LIMIT_SQL = _with(
    "ranking_all",
    CRIME_RATE_RANKING_SQL,
    RATE_MARKERS_SQL.replace("FROM ranking", f"FROM ({_first_rows('ranking_all', _RATE_ORDER, '5')})"),
)
