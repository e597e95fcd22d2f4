"""Every version of each delivered crime record, and the table as of any night."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.schemas import CRIME_DELIVERIES

CRIME_RECORD_HISTORY_SQL = """
WITH counted AS (
    SELECT *, {{'n': incidents_count, 'y': year, 'm': month, 't': crime_type, 'p': neighbourhood_name}} AS content
    FROM crime_deliveries
    QUALIFY row_number() OVER (PARTITION BY record_id, delivered_at ORDER BY incidents_count DESC NULLS LAST,
        year DESC NULLS LAST, month DESC NULLS LAST, crime_type DESC NULLS LAST, neighbourhood_name DESC NULLS LAST) = 1
), started AS (
    SELECT * FROM counted
    WINDOW w AS (PARTITION BY record_id ORDER BY delivered_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
)
SELECT record_id, delivered_at,
    lead(delivered_at) OVER (PARTITION BY record_id ORDER BY delivered_at NULLS FIRST),
    neighbourhood_name, year, month, crime_type, incidents_count
FROM started
"""

# What a version holds; of several deliveries in one night the greatest counts,
# compared in this order, NULL being lowest.
CONTENT = ("incidents_count", "year", "month", "crime_type", "neighbourhood_name")
CLOSED = "closed_year"


def crime_record_history(deliveries: DataFrame) -> DataFrame:
    """One row for each version of a record, with the time it was valid:
    valid_from up to, but not including, valid_to.

    A delivery that repeats the values before it starts no version. Deliveries
    without a time come before all others and leave valid_from NULL."""
    nights = deliveries.groupBy("record_id", "delivered_at").agg(F.max(F.struct(*CONTENT)).alias("content"))
    in_time = Window.partitionBy("record_id").orderBy(F.asc_nulls_first("delivered_at"))
    started = (
        nights.withColumn("first", F.row_number().over(in_time) == 1).withColumn("before", F.lag("content").over(in_time))
        .where(F.col("first") | ~F.col("content").eqNullSafe(F.col("before")))
    )
    return started.select(
        "record_id", F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(in_time).alias("valid_to"),
        *[F.col("content")[c].alias(c) for c in ("neighbourhood_name", "year", "month", "crime_type", "incidents_count")],
    )


def write_history(history: DataFrame, target: str) -> DataFrame:
    """Store ``history`` in the new folder ``target``, by the year in which
    versions ended, and return it as stored."""
    closed = history.withColumn(CLOSED, F.year("valid_to"))
    closed.repartition(CLOSED, F.pmod("record_id", F.lit(64))).write.partitionBy(CLOSED).parquet(target)
    return read_history(history.sparkSession, target).drop(CLOSED)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    kinds = {f.name: f.dataType.simpleString() for f in CRIME_DELIVERIES}
    content = ", ".join(f"{c} {kinds[c]}" for c in ("neighbourhood_name", "year", "month", "crime_type", "incidents_count"))
    schema = f"record_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, {content}, {CLOSED} int"
    return spark.read.schema(schema).parquet(target)


def records_as_of(spark: SparkSession, target: str, night: datetime.datetime) -> DataFrame:
    """All records of the history in ``target`` as they were known at ``night``.
    Versions that ended in earlier years are not read."""
    at = F.lit(night.isoformat(sep=" ")).cast("timestamp_ntz")
    return read_history(spark, target).where(
        (F.col(CLOSED).isNull() | (F.col(CLOSED) >= night.year))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= at))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    ).select(*[c for c in CRIME_DELIVERIES.fieldNames() if c != "delivered_at"])
