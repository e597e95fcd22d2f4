"""Incidents by year, month and type with all their subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.schemas import KEY

INCIDENT_CUBE_SQL = """
SELECT grouping(year) = 1, grouping(month) = 1, grouping(crime_type) = 1, year, month, crime_type,
    count(*), sum(incidents_count)::BIGINT, count(DISTINCT neighbourhood_name)
FROM crime_incidents GROUP BY CUBE (year, month, crime_type)
"""

LEVELS = {"year": "all_years", "month": "all_months", "crime_type": "all_types"}


def incident_cube(incidents: DataFrame) -> DataFrame:
    """Records, incidents and neighbourhoods for each combination of year, month
    and crime type, and for each subtotal over one, two or all of them.

    A flag such as all_years tells a subtotal from the rows without a value.
    Records and incidents of all subtotals come from the smallest groups. For the
    neighbourhoods, each name's groups come together once, and its months stay
    bits until its subtotals over years and types are found."""
    sums = incidents.groupBy(*LEVELS).agg(F.count("*").alias("records"), F.sum("incidents_count").alias("incidents"))
    # Sixteen months share a row. Records of months beyond 0 to 15 also count in the row from 0, without a bit there,
    # so each name has exactly one row from 0 in a group, which stands for the subtotal over all months.
    months = (
        incidents.where(F.col(KEY).isNotNull())
        .withColumn("_from", F.expr("explode(if(month BETWEEN 0 AND 15, array(0), array(0, shiftright(month, 4))))"))
        .groupBy(KEY, "year", "crime_type", "_from")
        .agg(F.expr("bit_or(if(_from <=> shiftright(month, 4), shiftleft(1, month & 15), 0))").alias("_months"))
        .repartition(KEY)
    )
    groups = [KEY, "all_years", "all_types", "year", "crime_type"]
    names = (
        _with_subtotals(months, "year", "crime_type").groupBy(*groups, "_from").agg(F.bit_or("_months").alias("_months"))
        .withColumn("_bit", F.expr("explode(sequence(-1, 15))"))  # -1: all months
        .where("CASE WHEN _bit = -1 THEN _from = 0 WHEN _from IS NULL THEN _bit = 0 ELSE getbit(_months, _bit) = 1 END")
        .select(*groups, F.expr("_bit = -1").alias("all_months"), F.expr("if(_bit = -1, NULL, _from * 16 + _bit)").alias("month"))
    )
    none = {"records": F.lit(0).cast("long"), "incidents": F.lit(None).cast("long")}
    rows = _with_subtotals(sums, *LEVELS).withColumn(KEY, F.lit(None).cast("string")).unionByName(names.withColumns(none))
    return rows.groupBy(*LEVELS.values(), *LEVELS).agg(
        F.sum("records").alias("records"), F.sum("incidents").alias("incidents"), F.count(KEY).alias("neighbourhoods")
    )


def _with_subtotals(rows: DataFrame, *levels: str) -> DataFrame:
    """Each row once for every subset of the levels, with NULL for the others."""
    subsets = [kept for size in range(len(levels) + 1) for kept in combinations(levels, size)]
    flags = [F.struct(*[F.lit(c not in kept).alias(LEVELS[c]) for c in levels]) for kept in subsets]
    every = rows.withColumn("_all", F.explode(F.array(*flags))).select("*", "_all.*").drop("_all")
    return every.withColumns({c: F.when(~F.col(LEVELS[c]), F.col(c)) for c in levels})
