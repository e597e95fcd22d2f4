"""Crime per resident: totals, dominant types and the rate ranking.

The fact table is scanned once. Incidents are summed per (name, type); a
second, much smaller aggregation per name yields both the name's total over
all types and its dominant type, so the totals and the dominant type never
need separate scans or a join between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.functions.expressions import per_capita
from cityscope.operators.aggregates import first_by_order, sum_by
from cityscope.operators.filters import filter_year_range
from cityscope.operators.joins import attach_coordinates, attach_population
from cityscope.operators.ranking import (
    check_n,
    top_n_exact,
    top_n_per_group_exact,
    top_n_with_places,
)
from cityscope.plans.population import resident_population
from cityscope.schemas import KEY


def rate_order() -> list:
    """Ranking order of the crime-rate reports: ratio descending with NULL
    last, then name ascending -- a total order, so the cut is deterministic."""
    return [F.desc_nulls_last("ratio"), F.asc_nulls_last(KEY)]


def neighbourhood_incident_totals(
    incidents: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Incidents of all types per neighbourhood name (NULL name one group)."""
    rows = filter_year_range(incidents, start_year, end_year)
    return sum_by(rows, [KEY], "incidents_count", "total_incidents")


def neighbourhood_type_totals(
    incidents: DataFrame, start_year: int, end_year: int, by_year: bool = False
) -> DataFrame:
    """Incidents per neighbourhood and crime type (and year with ``by_year``)."""
    rows = filter_year_range(incidents, start_year, end_year)
    keys = (["year"] if by_year else []) + [KEY, "crime_type"]
    return sum_by(rows, keys, "incidents_count", "total_incidents")


def _dominant(type_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: the sum over all types (``total_incidents``), the
    dominant type (largest sum, NULL sums last, ties by type in code-point
    order, NULL type last) and that type's sum (``type_incidents``)."""
    return first_by_order(
        type_totals,
        keys,
        order=[("total_incidents", True), ("crime_type", False)],
        values=[("crime_type", "crime_type"), ("total_incidents", "type_incidents")],
        also=[F.sum("total_incidents").alias("total_incidents")],
    )


def dominant_crime_type(incidents: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Per neighbourhood name (NULL included), the type with the most incidents."""
    profile = _dominant(neighbourhood_type_totals(incidents, start_year, end_year), [KEY])
    return profile.select(KEY, "crime_type", F.col("type_incidents").alias("total_incidents"))


def _type_totals(
    incidents: DataFrame, start_year: int, end_year: int, by_year: bool
) -> DataFrame:
    return neighbourhood_type_totals(incidents, start_year, end_year, by_year).where(
        F.col(KEY).isNotNull()
    )


def _ratios(type_totals: DataFrame, population: DataFrame, keys: list[str]) -> DataFrame:
    """Per named neighbourhood (and year): total over all types, resident
    count and ratio, for names having both incidents and a usable census.
    A plain hash aggregation over the (name, type) sums."""
    totals = sum_by(type_totals, keys, "total_incidents", "total_incidents")
    joined = attach_population(totals, resident_population(population))
    return joined.withColumn("ratio", per_capita("total_incidents", "population_count"))


def _with_dominant(
    winners: DataFrame,
    type_totals: DataFrame,
    keys: list[str],
    carry: list[str],
) -> DataFrame:
    """The ``winners`` (unique ``keys``) with their dominant type, keeping the
    ``carry`` columns.

    Only the winners' (name, type) sums are ranked: the sums are joined with
    the winners -- by broadcast if Spark finds them small -- so the sort-based pick
    never sees the other names, and the carried columns ride along through
    the pick instead of being joined back. An inner join rather than a semi
    join: the optimizer would push a semi join below the aggregation and read
    the fact table a second time, while this form keeps the (name, type) sums
    shared with the ranking branch.
    """
    chosen = winners.select(*keys, *carry)
    sums = type_totals.join(chosen, on=keys, how="inner")
    return first_by_order(
        sums,
        keys,
        order=[("total_incidents", True), ("crime_type", False)],
        values=[("crime_type", "crime_type")],
        also=[F.first(c).alias(c) for c in carry],
    )


def _rates(
    incidents: DataFrame,
    population: DataFrame,
    start_year: int,
    end_year: int,
) -> DataFrame:
    """Per named neighbourhood: total, dominant type, resident count and
    ratio -- totals and dominant type from one aggregation pass."""
    profile = _dominant(_type_totals(incidents, start_year, end_year, False), [KEY])
    joined = attach_population(profile, resident_population(population))
    return joined.withColumn("ratio", per_capita("total_incidents", "population_count"))


def per_capita_rates(
    incidents: DataFrame, population: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Incidents per resident of every neighbourhood with incidents and a
    usable census total, unranked."""
    type_totals = _type_totals(incidents, start_year, end_year, False)
    rates = _ratios(type_totals, population, [KEY])
    return rates.select(KEY, "total_incidents", "population_count", "ratio")


def rate_candidates(
    incidents: DataFrame, population: DataFrame, start_year: int, end_year: int, n: int
) -> DataFrame:
    """The first ``n`` names by ratio (descending, NULL last, then name), with
    their dominant type, before locations are attached.

    The cut runs on the ratios alone; the dominant type is then picked for
    the ``n`` winners only.
    """
    check_n(n)
    type_totals = _type_totals(incidents, start_year, end_year, False)
    winners = top_n_exact(_ratios(type_totals, population, [KEY]), rate_order(), n)
    return _with_dominant(winners, type_totals, [KEY], ["ratio"]).select(
        KEY, "crime_type", "ratio"
    )


def crime_rate_ranking_with_ties(
    incidents: DataFrame,
    population: DataFrame,
    coordinates: DataFrame,
    start_year: int,
    end_year: int,
    n: int,
) -> DataFrame:
    """The crime-rate ranking without the exact cut: every name whose ratio
    fewer than ``n`` names exceed (``RANK() <= n``, NULL ratios last), with its
    place, dominant type and every location row of the name.

    Compared with :func:`crime_rate_ranking` it shows the names the exact cut
    drops at a tie. Ties make the winner count unbounded, so the winners are
    not hinted for broadcast.
    """
    check_n(n)
    type_totals = _type_totals(incidents, start_year, end_year, False)
    rates = _ratios(type_totals, population, [KEY])
    winners = top_n_with_places(rates, "ratio", n)
    ranked = _with_dominant(winners, type_totals, [KEY], ["ratio", "place"])
    return attach_coordinates(ranked, coordinates).select(
        KEY, "place", "crime_type", "ratio", "latitude", "longitude"
    )


def crime_rate_ranking(
    incidents: DataFrame,
    population: DataFrame,
    coordinates: DataFrame,
    start_year: int,
    end_year: int,
    n: int,
) -> DataFrame:
    """At most ``n`` neighbourhoods with the most incidents per resident, with
    dominant type and every location row of the name; a winner without a
    location vanishes and is not replaced."""
    winners = rate_candidates(incidents, population, start_year, end_year, n)
    return attach_coordinates(winners, coordinates).select(
        KEY, "crime_type", "ratio", "latitude", "longitude"
    )


def neighbourhood_crime_profile(
    incidents: DataFrame,
    population: DataFrame,
    coordinates: DataFrame,
    start_year: int,
    end_year: int,
) -> DataFrame:
    """Ratio and dominant type of every neighbourhood with incidents, a census
    total and a location -- the crime-rate report without its cut."""
    rates = _rates(incidents, population, start_year, end_year)
    return attach_coordinates(rates, coordinates).select(
        KEY, "crime_type", "ratio", "latitude", "longitude"
    )


def yearly_rate_ranking(
    incidents: DataFrame,
    population: DataFrame,
    coordinates: DataFrame,
    start_year: int,
    end_year: int,
    n: int,
) -> DataFrame:
    """The crime-rate ranking of each single year in the range, tagged with
    the year. One scan serves every year; the per-year cut is a row-number
    filter that Spark plans with a partial window-group limit, and dominant
    types are picked for the winners only."""
    check_n(n)
    type_totals = _type_totals(incidents, start_year, end_year, True)
    rates = _ratios(type_totals, population, ["year", KEY])
    winners = top_n_per_group_exact(rates, ["year"], rate_order(), n)
    ranked = _with_dominant(winners, type_totals, ["year", KEY], ["ratio"])
    return attach_coordinates(ranked, coordinates).select(
        "year", KEY, "crime_type", "ratio", "latitude", "longitude"
    )


_IN_RANGE = """
SELECT * FROM crime_incidents WHERE year BETWEEN {start_year} AND {end_year}
"""

# Reference SQL for incidents of all types per neighbourhood.
NEIGHBOURHOOD_INCIDENT_TOTALS_SQL = f"""
SELECT neighbourhood_name, CAST(sum(incidents_count) AS BIGINT) AS total_incidents
FROM ({_IN_RANGE}) GROUP BY neighbourhood_name
"""

# Reference SQL for incidents per neighbourhood and type.
NEIGHBOURHOOD_TYPE_TOTALS_SQL = f"""
SELECT neighbourhood_name, crime_type, CAST(sum(incidents_count) AS BIGINT) AS total_incidents
FROM ({_IN_RANGE}) GROUP BY neighbourhood_name, crime_type
"""

_DOMINANT = f"""
SELECT neighbourhood_name, crime_type, total_incidents FROM (
    SELECT *, row_number() OVER (
        PARTITION BY neighbourhood_name
        ORDER BY total_incidents DESC NULLS LAST, crime_type ASC NULLS LAST
    ) AS pick
    FROM ({NEIGHBOURHOOD_TYPE_TOTALS_SQL})
) WHERE pick = 1
"""

# Reference SQL for the dominant type per neighbourhood.
DOMINANT_CRIME_TYPE_SQL = _DOMINANT

_RESIDENTS = """
SELECT neighbourhood_name,
       max(canadian_citizen + non_canadian_citizen + no_response) AS population_count
FROM population
WHERE neighbourhood_name IS NOT NULL
  AND canadian_citizen + non_canadian_citizen + no_response <> 0
GROUP BY neighbourhood_name
"""

_RATES = f"""
SELECT t.neighbourhood_name, t.total_incidents, CAST(p.population_count AS BIGINT) AS population_count,
       CAST(t.total_incidents AS DOUBLE) / CAST(p.population_count AS DOUBLE) AS ratio,
       d.crime_type
FROM ({NEIGHBOURHOOD_INCIDENT_TOTALS_SQL}) t
JOIN ({_RESIDENTS}) p ON t.neighbourhood_name = p.neighbourhood_name
JOIN ({_DOMINANT}) d ON t.neighbourhood_name = d.neighbourhood_name
"""

# Reference SQL for the unranked per-resident rates.
PER_CAPITA_RATES_SQL = f"""
SELECT neighbourhood_name, total_incidents, population_count, ratio FROM ({_RATES})
"""

_TOP = f"""
SELECT neighbourhood_name, crime_type, ratio FROM ({_RATES})
ORDER BY ratio DESC NULLS LAST, neighbourhood_name ASC LIMIT {{n}}
"""

# Reference SQL for the first n names by ratio, before locations.
RATE_CANDIDATES_SQL = _TOP

# Reference SQL for the located crime-rate ranking.
CRIME_RATE_RANKING_SQL = f"""
SELECT w.neighbourhood_name, w.crime_type, w.ratio, c.latitude, c.longitude
FROM ({_TOP}) w JOIN coordinates c ON w.neighbourhood_name = c.neighbourhood_name
"""

# Reference SQL for every located neighbourhood's ratio and dominant type.
NEIGHBOURHOOD_CRIME_PROFILE_SQL = f"""
SELECT r.neighbourhood_name, r.crime_type, r.ratio, c.latitude, c.longitude
FROM ({_RATES}) r JOIN coordinates c ON r.neighbourhood_name = c.neighbourhood_name
"""

# Reference SQL for the crime-rate ranking keeping ties at the n-th ratio.
CRIME_RATE_RANKING_WITH_TIES_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY ratio DESC NULLS LAST) AS place FROM ({_RATES})
)
SELECT r.neighbourhood_name, CAST(r.place AS INTEGER) AS place, r.crime_type, r.ratio,
       c.latitude, c.longitude
FROM ranked r JOIN coordinates c ON r.neighbourhood_name = c.neighbourhood_name
WHERE r.place <= {{n}}
"""

# Reference SQL for the ranking of each single year.
YEARLY_RATE_RANKING_SQL = """
WITH type_totals AS (
    SELECT year, neighbourhood_name, crime_type, sum(incidents_count) AS s
    FROM crime_incidents
    WHERE year BETWEEN {start_year} AND {end_year} AND neighbourhood_name IS NOT NULL
    GROUP BY year, neighbourhood_name, crime_type
),
totals AS (
    SELECT year, neighbourhood_name, sum(s) AS total FROM type_totals GROUP BY year, neighbourhood_name
),
dominant AS (
    SELECT year, neighbourhood_name, crime_type FROM (
        SELECT *, row_number() OVER (
            PARTITION BY year, neighbourhood_name ORDER BY s DESC NULLS LAST, crime_type ASC NULLS LAST
        ) AS pick FROM type_totals
    ) WHERE pick = 1
),
residents AS (
    SELECT neighbourhood_name,
           max(canadian_citizen + non_canadian_citizen + no_response) AS population_count
    FROM population
    WHERE neighbourhood_name IS NOT NULL
      AND canadian_citizen + non_canadian_citizen + no_response <> 0
    GROUP BY neighbourhood_name
),
rates AS (
    SELECT t.year, t.neighbourhood_name, d.crime_type,
           CAST(t.total AS DOUBLE) / CAST(r.population_count AS DOUBLE) AS ratio
    FROM totals t
    JOIN residents r ON t.neighbourhood_name = r.neighbourhood_name
    JOIN dominant d ON t.year = d.year AND t.neighbourhood_name = d.neighbourhood_name
),
cut AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY year ORDER BY ratio DESC NULLS LAST, neighbourhood_name ASC
        ) AS pos FROM rates
    ) WHERE pos <= {n}
)
SELECT CAST(k.year AS INTEGER) AS year, k.neighbourhood_name, k.crime_type, k.ratio, c.latitude, c.longitude
FROM cut k JOIN coordinates c ON k.neighbourhood_name = c.neighbourhood_name
"""
