"""Crime types that peak in the same neighbourhoods and months."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.operators.filters import filter_year_range
from cityscope.schemas import KEY
from cityscope.session import shared_folder


def peaks(incidents: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Neighbourhood, type and month (counted from the first) wherever a type's
    incidents exceed their monthly mean there by more than a standard deviation.

    Months without rows count as 0. They can only be peaks where corrections make
    the mean negative."""
    months = 12 * (end_year - start_year + 1)
    rows = filter_year_range(incidents, start_year, end_year).where(
        F.col(KEY).isNotNull() & F.col("crime_type").isNotNull() & F.col("month").between(1, 12)
    )
    by_month = [F.sum(F.when(F.col("month") == m, F.col("incidents_count"))) for m in range(1, 13)]
    years = rows.groupBy(KEY, "crime_type", "year").agg(F.array(*by_month).alias("months"))
    # All later groups lie within a neighbourhood, so its years move only once.
    totals = years.repartition(KEY).select(KEY, "crime_type", "year", F.posexplode("months").alias("_month", "total"))
    at = ((F.col("year") - start_year) * 12 + F.col("_month")).cast("int")
    exact = F.col("total").cast("decimal(18,0)")
    series = totals.where("total IS NOT NULL").select(KEY, "crime_type", at.alias("at"), exact.alias("total")).groupBy(KEY, "crime_type").agg(
        F.collect_list(F.struct("at", "total")).alias("series"),  # at most one for each month
        F.sum("total").cast("decimal(18,0)").alias("sum"),
        F.sum(F.col("total") * F.col("total")).cast("decimal(34,0)").alias("squares"),
    )
    # The mean and the deviation times the number of months are whole numbers.
    spread = F.col("squares") * months - F.col("sum") * F.col("sum")

    def high(total):
        above = total * months - F.col("sum")
        return (above > 0) & (above * above > spread)

    present = F.transform(F.filter("series", lambda m: high(m["total"])), lambda m: m["at"])
    absent = F.array_except(F.sequence(F.lit(0), F.lit(months - 1)), F.transform("series", lambda m: m["at"]))
    none = F.array().cast("array<int>")
    return series.select(
        KEY, "crime_type",
        F.explode(F.concat(present, F.when(high(F.lit(0).cast("decimal(18,0)")), absent).otherwise(none))).alias("at"),
    )


def types_rising_together(incidents: DataFrame, start_year: int, end_year: int, min_share: float) -> DataFrame:
    """Sets of crime types that peak together in at least ``min_share`` of all
    neighbourhoods and months with a peak, how often they do, and how many times
    as often as if they were independent."""
    shared_folder(incidents.sparkSession)
    cases = peaks(incidents, start_year, end_year).groupBy(KEY, "at").agg(F.collect_set("crime_type").alias("items")).select("items").checkpoint()
    n = cases.count()
    # Slightly less, since the share is rounded up to whole cases inside.
    found = FPGrowth(minSupport=min_share * (1 - 1e-9), minConfidence=1.0).fit(cases).freqItemsets.checkpoint()
    alone = found.where(F.size("items") == 1).select(F.col("items")[0].alias("type"), F.col("freq").alias("own"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("crime_types"), F.col("freq").alias("cases"))
    return (
        sets.withColumn("type", F.explode("crime_types")).join(alone, "type")
        .groupBy("crime_types", "cases").agg(F.sort_array(F.collect_list("own")).alias("own"))
        .select("crime_types", "cases", F.aggregate(
            "own", F.col("cases") / F.lit(float(max(n, 1))), lambda share, own: share / (own / F.lit(float(max(n, 1))))
        ).alias("lift"))
    )
