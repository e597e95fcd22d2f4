"""Crime rates that a few residents can't distort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.operators.filters import filter_year_range, row_total
from cityscope.schemas import CENSUS_COLUMNS, KEY

SMOOTHED_CRIME_RATES_SQL = """
WITH residents AS (
    SELECT neighbourhood_name AS name, max(canadian_citizen + non_canadian_citizen + no_response) AS residents
    FROM population WHERE neighbourhood_name IS NOT NULL GROUP BY name HAVING residents > 0
), counts AS (
    SELECT neighbourhood_name AS name, sum(incidents_count) AS incidents FROM crime_incidents
    WHERE year BETWEEN {start_year} AND {end_year} GROUP BY name
), rates AS (
    SELECT name, greatest(coalesce(incidents, 0), 0)::BIGINT AS incidents, residents, greatest(coalesce(incidents, 0), 0) / residents AS ratio
    FROM residents LEFT JOIN counts USING (name)
), mean AS (SELECT sum(incidents) / sum(residents) AS m, sum(residents) AS r, count(*) AS k FROM rates
), spread AS (
    SELECT m, greatest(sum(residents * (ratio - m) ** 2) / r - m * k / r, 0) AS v FROM rates, mean GROUP BY m, r, k
)
SELECT name, incidents, residents, ratio, CASE WHEN m = 0 THEN 0 ELSE (m * m + v * incidents) / (m + v * residents) END
FROM rates, spread
"""


def smoothed_crime_rates(incidents: DataFrame, population: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Incidents per resident of every inhabited neighbourhood, drawn towards
    the mean of all the more, the fewer residents it has.

    True rates are taken to follow a gamma distribution, whose mean and variance
    are estimated from all neighbourhoods, and incidents a Poisson distribution
    around them. The smoothed ratio is what to expect of the true rate."""
    residents = population.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max(row_total(CENSUS_COLUMNS)).alias("residents")
    ).where("residents > 0")
    counts = filter_year_range(incidents, start_year, end_year).groupBy(KEY).agg(F.sum("incidents_count").alias("incidents"))
    rates = (
        residents.join(counts, KEY, "left")
        .withColumn("incidents", F.greatest(F.coalesce("incidents", F.lit(0)), F.lit(0)))
        .withColumn("ratio", F.col("incidents") / F.col("residents"))
    )
    everyone = rates.agg(
        (F.sum("incidents") / F.sum("residents")).alias("m"), F.sum("residents").alias("r"), F.count("*").alias("k")
    )
    spread = rates.join(F.broadcast(everyone)).groupBy("m", "r", "k").agg(
        F.sum(F.col("residents") * F.pow(F.col("ratio") - F.col("m"), 2)).alias("squares")
    ).select("m", F.greatest((F.col("squares") - F.col("m") * F.col("k")) / F.col("r"), F.lit(0.0)).alias("v"))
    m, v = F.col("m"), F.col("v")
    expected = (m * m + v * F.col("incidents")) / (m + v * F.col("residents"))
    return rates.join(F.broadcast(spread)).select(  # one row
        KEY, "incidents", "residents", "ratio", F.when(m > 0, expected).otherwise(0.0).alias("smoothed_ratio")
    )
