"""Crime hotspots: the neighbourhoods with the most incidents of one type.

The ranking happens on the per-neighbourhood totals before any location is
attached, so a winner without a location row uses up its place and is not
replaced -- the location lookup is a presentation step, not a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.functions.expressions import spelling_key
from cityscope.operators.aggregates import centroid, sum_by
from cityscope.operators.filters import filter_year_range
from cityscope.operators.joins import attach_coordinates
from cityscope.operators.ranking import (
    check_n,
    top_n_per_group_with_ties,
    top_n_with_places,
    top_n_with_ties,
)
from cityscope.plans.monthly import incident_rows_for_type
from cityscope.schemas import KEY


def type_incident_totals(
    incidents: DataFrame, start_year: int, end_year: int, crime_type: str
) -> DataFrame:
    """Incidents of one type per neighbourhood name (NULL name one group)."""
    rows = incident_rows_for_type(incidents, start_year, end_year, crime_type)
    return sum_by(rows, [KEY], "incidents_count", "total_incidents")


def hotspot_candidates(
    incidents: DataFrame, start_year: int, end_year: int, crime_type: str, n: int
) -> DataFrame:
    """The top ``n`` neighbourhoods by incidents of one type, ties kept, with
    their place, before locations are attached."""
    check_n(n)
    totals = type_incident_totals(incidents, start_year, end_year, crime_type)
    return top_n_with_places(totals, "total_incidents", n).select(
        KEY, "total_incidents", "place"
    )


def crime_hotspots(
    incidents: DataFrame,
    coordinates: DataFrame,
    start_year: int,
    end_year: int,
    crime_type: str,
    n: int,
) -> DataFrame:
    """The top ``n`` neighbourhoods by incidents of one type, ties at the cut
    kept, each paired with every location row of its name."""
    check_n(n)
    totals = type_incident_totals(incidents, start_year, end_year, crime_type)
    winners = top_n_with_ties(totals, "total_incidents", n)
    return attach_coordinates(winners, coordinates).select(
        KEY, "total_incidents", "latitude", "longitude"
    )


def crime_hotspots_any_spelling(
    incidents: DataFrame,
    coordinates: DataFrame,
    start_year: int,
    end_year: int,
    crime_type: str,
    n: int,
) -> DataFrame:
    """:func:`crime_hotspots` pooled over every spelling of ``crime_type``:
    records count when their type has the same spelling key (Unicode form,
    outer and repeated spaces, case) as the type asked for.

    The matching spellings are found among the distinct type values in a
    narrow scan of the type column, so the key's Python step sees each value
    once. These few values go to the records, which are summed before they are
    shuffled.
    """
    check_n(n)
    rows = filter_year_range(incidents, start_year, end_year).where(
        F.col("crime_type").isNotNull()
    )
    target = (
        incidents.sparkSession.range(1)
        .select(spelling_key(F.lit(crime_type), fold="lower"))
        .scalar()
    )
    spellings = (
        rows.select("crime_type")
        .distinct()
        .where(spelling_key("crime_type", fold="lower") == target)
    )
    pooled = sum_by(
        rows.join(F.broadcast(spellings), on="crime_type", how="inner"),
        [KEY],
        "incidents_count",
        "total_incidents",
    )
    winners = top_n_with_ties(pooled, "total_incidents", n)
    return attach_coordinates(winners, coordinates).select(
        KEY, "total_incidents", "latitude", "longitude"
    )


def hotspot_centroid(hotspots: DataFrame) -> DataFrame:
    """One row: the mean position of the located winners, zeros included."""
    return centroid(hotspots)


def crime_hotspots_all_types(
    incidents: DataFrame,
    coordinates: DataFrame,
    start_year: int,
    end_year: int,
    n: int,
) -> DataFrame:
    """The located top-``n`` hotspots of every non-NULL crime type in one pass.

    Totals per (type, name) come from one scan; the per-type rank filter is
    planned with a partial window-group limit, so each type's group is cut to
    about ``n`` rows per map partition before it is shuffled.
    """
    check_n(n)
    rows = filter_year_range(incidents, start_year, end_year).where(
        F.col("crime_type").isNotNull()
    )
    totals = sum_by(rows, ["crime_type", KEY], "incidents_count", "total_incidents")
    winners = top_n_per_group_with_ties(totals, ["crime_type"], "total_incidents", n)
    return attach_coordinates(winners, coordinates).select(
        "crime_type", KEY, "total_incidents", "latitude", "longitude"
    )


_TYPE_TOTALS = """
SELECT neighbourhood_name, CAST(sum(incidents_count) AS BIGINT) AS total_incidents
FROM crime_incidents
WHERE crime_type = {crime_type} AND year BETWEEN {start_year} AND {end_year}
GROUP BY neighbourhood_name
"""

# Reference SQL for incidents of one type per neighbourhood.
TYPE_INCIDENT_TOTALS_SQL = _TYPE_TOTALS

_PLACED = f"""
SELECT *, rank() OVER (ORDER BY total_incidents DESC NULLS LAST) AS place
FROM ({_TYPE_TOTALS})
"""

# Reference SQL for the tie-keeping top n before locations.
HOTSPOT_CANDIDATES_SQL = f"""
SELECT neighbourhood_name, total_incidents, CAST(place AS INTEGER) AS place
FROM ({_PLACED}) WHERE place <= {{n}}
"""

# Reference SQL for the located hotspots.
CRIME_HOTSPOTS_SQL = f"""
SELECT w.neighbourhood_name, w.total_incidents, c.latitude, c.longitude
FROM ({_PLACED}) w JOIN coordinates c ON w.neighbourhood_name = c.neighbourhood_name
WHERE w.place <= {{n}}
"""

# Reference SQL for the mean position of the located hotspots.
HOTSPOT_CENTROID_SQL = f"""
SELECT avg(latitude) AS center_latitude, avg(longitude) AS center_longitude
FROM ({CRIME_HOTSPOTS_SQL})
"""

# Reference SQL (DuckDB) for the located hotspots pooled over every spelling of a type.
CRIME_HOTSPOTS_ANY_SPELLING_SQL = """
WITH keyed AS (
    SELECT neighbourhood_name, incidents_count,
           lower(trim(regexp_replace(nfc_normalize(crime_type), '\\s+', ' ', 'g'), ' ')) AS type_key
    FROM crime_incidents
    WHERE year BETWEEN {start_year} AND {end_year} AND crime_type IS NOT NULL
),
totals AS (
    SELECT neighbourhood_name, CAST(sum(incidents_count) AS BIGINT) AS total_incidents
    FROM keyed
    WHERE type_key = lower(trim(regexp_replace(nfc_normalize({crime_type}), '\\s+', ' ', 'g'), ' '))
    GROUP BY neighbourhood_name
),
placed AS (
    SELECT *, rank() OVER (ORDER BY total_incidents DESC NULLS LAST) AS place FROM totals
)
SELECT p.neighbourhood_name, p.total_incidents, c.latitude, c.longitude
FROM placed p JOIN coordinates c ON p.neighbourhood_name = c.neighbourhood_name
WHERE p.place <= {n}
"""

# Reference SQL for the located hotspots of every type.
CRIME_HOTSPOTS_ALL_TYPES_SQL = """
WITH totals AS (
    SELECT crime_type, neighbourhood_name, CAST(sum(incidents_count) AS BIGINT) AS total_incidents
    FROM crime_incidents
    WHERE year BETWEEN {start_year} AND {end_year} AND crime_type IS NOT NULL
    GROUP BY crime_type, neighbourhood_name
),
placed AS (
    SELECT *, rank() OVER (PARTITION BY crime_type ORDER BY total_incidents DESC NULLS LAST) AS place
    FROM totals
)
SELECT p.crime_type, p.neighbourhood_name, p.total_incidents, c.latitude, c.longitude
FROM placed p JOIN coordinates c ON p.neighbourhood_name = c.neighbourhood_name
WHERE p.place <= {n}
"""
