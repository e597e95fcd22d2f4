"""Months in which a neighbourhood reports far more incidents than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.operators.filters import filter_year_range
from cityscope.schemas import KEY

UNUSUAL_MONTHS_SQL = """
WITH rows AS (
    SELECT neighbourhood_name AS name, year, month, incidents_count
    FROM crime_incidents
    WHERE year BETWEEN {start_year} AND {end_year} AND month BETWEEN 1 AND 12 AND neighbourhood_name IS NOT NULL
), calendar AS (
    SELECT y.y::INT AS year, m.m::INT AS month
    FROM range({start_year}, {end_year} + 1) AS y(y), range(1, 13) AS m(m)
), totals AS (
    SELECT name, year, month, coalesce(sum(incidents_count), 0)::BIGINT AS incidents
    FROM (SELECT DISTINCT name FROM rows) CROSS JOIN calendar LEFT JOIN rows USING (name, year, month)
    GROUP BY ALL
), usual AS (
    SELECT name, avg(incidents) AS mean, stddev_pop(incidents) AS s FROM totals GROUP BY name
)
SELECT name, year, month, incidents, mean, (incidents - mean) / s
FROM totals JOIN usual USING (name)
WHERE s > 0 AND (incidents - mean) / s > {threshold}
"""


def unusual_months(incidents: DataFrame, start_year: int, end_year: int, threshold: float) -> DataFrame:
    """Months whose total lies more than ``threshold`` standard deviations
    above the mean of all months of the range, those without records included.

    Mean and deviation come from whole-number sums, so that neither rounding
    nor the scale of the counts decides on a month."""
    months = 12 * (end_year - start_year + 1)
    rows = filter_year_range(incidents, start_year, end_year).where(
        F.col("month").between(1, 12) & F.col(KEY).isNotNull()
    )
    totals = rows.groupBy(KEY, ((F.col("year") - start_year) * 12 + F.col("month") - 1).alias("at")).agg(
        F.coalesce(F.sum("incidents_count"), F.lit(0)).alias("incidents")
    )
    exact = F.col("incidents").cast("decimal(19,0)")
    # At most one entry for each month of the range.
    names = totals.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("at", "incidents"))).alias("by_month"),
        F.sum("incidents").alias("sum"),
        F.sum(exact * exact).alias("squares"),
    )
    spread = F.expr(f"{months} * squares - cast(sum AS decimal(19,0)) * cast(sum AS decimal(19,0))").cast("double")
    filled = (
        names.withColumn("spread", F.sqrt(spread)).where("spread > 0")
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(max(months, 1) - 1))))
        .withColumn("incidents", F.coalesce(F.try_element_at("by_month", F.col("at")), F.lit(0)))
        .withColumn("score", (F.col("incidents") * months - F.col("sum")) / F.col("spread"))
    )
    return filled.where(F.col("score") > threshold).select(
        KEY, (F.floor(F.col("at") / 12) + start_year).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"), "incidents",
        (F.col("sum") / F.lit(months)).alias("usual_incidents"), "score",
    )
