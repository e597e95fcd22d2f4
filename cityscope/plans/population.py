"""Census totals, known locations and the most / least populous report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.operators.aggregates import one_per_key
from cityscope.operators.filters import (
    filter_inhabited,
    filter_located,
    row_total,
)
from cityscope.operators.joins import locate_population
from cityscope.operators.ranking import (
    bottom_n_with_ties,
    check_n,
    nth_value,
    rank_all,
    top_n_with_ties,
)
from cityscope.operators.sets import stack_sides
from cityscope.schemas import CENSUS_COLUMNS, KEY


def census_totals(population: DataFrame) -> DataFrame:
    """Every census row's resident total; NULL when any count is NULL."""
    return population.select(KEY, row_total(CENSUS_COLUMNS).alias("total"))


def resident_population(population: DataFrame) -> DataFrame:
    """One resident count per named neighbourhood: the largest non-zero,
    non-NULL census total among its rows (negative totals allowed)."""
    totals = census_totals(population).where(F.col(KEY).isNotNull())
    usable = filter_inhabited(totals, "total", positive_only=False)
    return one_per_key(usable, KEY, "total", "population_count")


def located_coordinates(coordinates: DataFrame) -> DataFrame:
    """Location rows whose latitude and longitude are both known."""
    return filter_located(coordinates)


def located_population(population: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Candidates of the population ranking: each pair of a census row with a
    positive total and a known location row of the same name.

    Both filters run before the join, on each side's own rows.
    """
    inhabited = filter_inhabited(census_totals(population), "total", positive_only=True)
    pairs = locate_population(inhabited, located_coordinates(coordinates))
    return pairs.select(KEY, "latitude", "longitude", "total")


def population_extremes(
    population: DataFrame, coordinates: DataFrame, n: int
) -> DataFrame:
    """The ``n`` most and ``n`` least populous candidates, ties at each cut kept.

    A candidate may be on both sides. The two cut values come from bounded
    top-N subqueries; the candidates are then read once and each is emitted
    for every side it qualifies for.
    """
    check_n(n)
    candidates = located_population(population, coordinates)
    if n == 0:
        return candidates.select(F.lit(None).cast("string").alias("side"), "*").where(F.lit(False))
    most_cut = nth_value(candidates, "total", n, descending=True)
    least_cut = nth_value(candidates, "total", n, descending=False)
    flagged = candidates.select(
        "*",
        (most_cut.isNull() | (F.col("total") >= most_cut)).alias("_most"),
        (least_cut.isNull() | (F.col("total") <= least_cut)).alias("_least"),
    )
    sides = F.array_compact(
        F.array(
            F.when(F.col("_most"), F.lit("most")),
            F.when(F.col("_least"), F.lit("least")),
        )
    )
    return flagged.select(
        F.explode(sides).alias("side"), KEY, "latitude", "longitude", "total"
    )


def population_extremes_by_union(
    population: DataFrame, coordinates: DataFrame, n: int
) -> DataFrame:
    """The same rows as :func:`population_extremes`, computed as two separate
    tie-keeping cuts stacked together (kept as a cross-check of the single-pass
    plan)."""
    candidates = located_population(population, coordinates)
    return stack_sides(
        "side",
        {
            "most": top_n_with_ties(candidates, "total", n),
            "least": bottom_n_with_ties(candidates, "total", n),
        },
    )


def population_ranks(population: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Every candidate with both of its population ranks, so the extremes for
    any ``n`` are ``most_rank <= n`` and ``least_rank <= n``."""
    candidates = located_population(population, coordinates)
    ranked = rank_all(candidates, "total", most="most_rank", least="least_rank")
    return ranked.select(KEY, "latitude", "longitude", "total", "most_rank", "least_rank")


_TOTAL = "canadian_citizen + non_canadian_citizen + no_response"

# Reference SQL for the per-row census total.
CENSUS_TOTALS_SQL = f"""
SELECT neighbourhood_name, CAST({_TOTAL} AS BIGINT) AS total FROM population
"""

# Reference SQL for the resident count per neighbourhood.
RESIDENT_POPULATION_SQL = f"""
SELECT neighbourhood_name, CAST(max({_TOTAL}) AS BIGINT) AS population_count
FROM population
WHERE neighbourhood_name IS NOT NULL AND {_TOTAL} <> 0
GROUP BY neighbourhood_name
"""

# Reference SQL for the known locations.
LOCATED_COORDINATES_SQL = """
SELECT neighbourhood_name, latitude, longitude FROM coordinates
WHERE latitude <> 0 AND longitude <> 0
"""

_CANDIDATES = f"""
SELECT p.neighbourhood_name, c.latitude, c.longitude, CAST({_TOTAL} AS BIGINT) AS total
FROM population p JOIN coordinates c ON p.neighbourhood_name = c.neighbourhood_name
WHERE {_TOTAL} > 0 AND c.latitude <> 0 AND c.longitude <> 0
"""

# Reference SQL for the ranking candidates.
LOCATED_POPULATION_SQL = _CANDIDATES

# Reference SQL for both sides of the population extremes, ties kept.
POPULATION_EXTREMES_SQL = f"""
WITH candidates AS ({_CANDIDATES}),
ranked AS (
    SELECT *, rank() OVER (ORDER BY total DESC) AS most_rank,
              rank() OVER (ORDER BY total ASC) AS least_rank
    FROM candidates
)
SELECT 'most' AS side, neighbourhood_name, latitude, longitude, total
FROM ranked WHERE most_rank <= {{n}}
UNION ALL
SELECT 'least' AS side, neighbourhood_name, latitude, longitude, total
FROM ranked WHERE least_rank <= {{n}}
"""

# Reference SQL for both ranks of every candidate.
POPULATION_RANKS_SQL = f"""
WITH candidates AS ({_CANDIDATES})
SELECT neighbourhood_name, latitude, longitude, total,
       CAST(rank() OVER (ORDER BY total DESC) AS BIGINT) AS most_rank,
       CAST(rank() OVER (ORDER BY total ASC) AS BIGINT) AS least_rank
FROM candidates
"""
