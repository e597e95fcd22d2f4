"""Typical and extreme incident counts, from a small summary for each month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ranks are off by about 0.25 % (in 99 of 100 cases), also after merging.
SKETCH_SIZE = 2000
SCHEMA = "month int, crime_type string, records long, sketch binary, year int"


def month_summaries(incidents: DataFrame) -> DataFrame:
    """The number of counts and their quantile sketch for each month and type.
    Rows without a count, a year or a month from 1 to 12 are left out."""
    counted = incidents.where("incidents_count IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12")
    return counted.groupBy("year", "month", "crime_type").agg(
        F.count("*").alias("records"),
        F.kll_sketch_agg_bigint(F.col("incidents_count").cast("long"), SKETCH_SIZE).alias("sketch"),
    )


def write_summaries(summaries: DataFrame, target: str) -> None:
    """Store ``summaries`` in the new folder ``target``, by year."""
    summaries.repartition("year").write.partitionBy("year").parquet(target)


def count_quantiles(
    spark: SparkSession, target: str, first: tuple[int, int], last: tuple[int, int], quantiles: Sequence[float]
) -> DataFrame:
    """The wanted quantiles of each type's counts from the month ``first`` to
    ``last``, each a (year, month), read from the summaries in ``target`` alone."""
    def number(year: int | Column, month: int | Column) -> int | Column:
        return year * 12 + month

    at = number(F.col("year"), F.col("month"))
    merged = (
        spark.read.schema(SCHEMA).parquet(target)
        .where(F.col("year").between(first[0], last[0]) & at.between(number(*first), number(*last)))
        .groupBy("crime_type")
        .agg(F.sum("records").alias("records"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    values = [
        F.struct(F.lit(q).alias("quantile"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias("incidents_count"))
        for q in quantiles
    ]
    return merged.select("crime_type", "records", F.explode(F.array(*values)).alias("at")).select(
        "crime_type", "at.quantile", "records", "at.incidents_count"
    )
