"""The nightly feed of crime records: the latest version of each record, and how
many records late deliveries will still add to a month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.schemas import CRIME_DELIVERIES
from cityscope.sinks import rename_new

CURRENT_CRIME_RECORDS_SQL = """
SELECT * FROM crime_deliveries
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY delivered_at DESC NULLS LAST,
    incidents_count DESC NULLS LAST, year DESC NULLS LAST, month DESC NULLS LAST,
    crime_type DESC NULLS LAST, neighbourhood_name DESC NULLS LAST) = 1
"""

EXPECTED_MONTH_RECORDS_SQL = """
WITH first AS (
    SELECT record_id, year * 12 + month AS m, min(delivered_at) AS arrived
    FROM crime_deliveries WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND delivered_at IS NOT NULL
    GROUP BY ALL
), delays AS (
    SELECT m, year(arrived) * 12 + month(arrived) - m AS delay, (
        SELECT year(max(delivered_at)) * 12 + month(max(delivered_at)) FROM crime_deliveries) - m AS age
    FROM first WHERE year(arrived) * 12 + month(arrived) >= m
), steps AS (
    SELECT d, count_if(delay <= d + 1) AS after, count_if(delay <= d) AS before
    FROM delays, range(0, 1000) AS r(d) WHERE age >= d + 1 GROUP BY d
), months AS (SELECT m, age, count(*) AS records FROM delays GROUP BY ALL)
SELECT ((m - 1) // 12)::INT AS year, ((m - 1) % 12 + 1)::INT AS month, records,
    records * coalesce((SELECT product(after / before) FROM steps WHERE d >= age AND before > 0), 1)
FROM months
"""

# What decides between versions of a record, first to last; NULL is lowest.
VERSION = ("delivered_at", "incidents_count", "year", "month", "crime_type", "neighbourhood_name")


def latest_versions(rows: DataFrame) -> DataFrame:
    """The whole row of each record's latest version."""
    latest = rows.groupBy("record_id").agg(F.max(F.struct(*VERSION)).alias("_row"))
    return latest.select("record_id", "_row.*").select(*CRIME_DELIVERIES.fieldNames())


def update_current_records(
    spark: SparkSession, feed: str, target: str, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the table of current records under ``target`` up to date with the
    Parquet files of ``feed`` (a folder or a pattern) and return it.

    Files read by an earlier call are not read again. Each batch merges its
    rows with the version of the table before it and publishes the next one by
    a rename. A batch repeated after a stop finds its version complete or
    makes it anew from the same predecessor, so no record is lost or counted
    twice, and readers never see half a table."""
    path = f"{target}/version="

    def merge(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        if number:
            batch = batch.unionByName(session.read.schema(CRIME_DELIVERIES).parquet(f"{path}{number - 1}"))
        staged = f"{target}/_staging/{uuid.uuid4().hex}"
        latest_versions(batch).write.parquet(staged)
        rename_new(session, staged, f"{path}{number}")

    rows = spark.readStream.schema(CRIME_DELIVERIES)
    if files_per_batch:
        rows = rows.option("maxFilesPerTrigger", files_per_batch)
    query = (
        rows.parquet(feed).writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{target}/_progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    newest = last_version(spark, target)
    if newest is None:  # nothing delivered yet
        return spark.createDataFrame([], CRIME_DELIVERIES)
    return spark.read.schema(CRIME_DELIVERIES).parquet(f"{path}{newest}")


def last_version(spark: SparkSession, target: str) -> int | None:
    """Number of the newest ``version=`` folder under ``target``, if any."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/version=*")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
    return max((int(f.getPath().getName().partition("=")[2]) for f in found or ()), default=None)


def _month_number(at: str) -> str:
    return f"year({at}) * 12L + month({at})"  # any INT may stand for a year


def expected_month_records(deliveries: DataFrame) -> DataFrame:
    """Records per month so far, and the number to expect once late ones are in.

    Older months show by what factor a month grows from one age to the next;
    a month's records are multiplied by the factors still ahead of it. After
    the first aggregation there is one row for each month and delay."""
    latest = deliveries.select(F.expr(_month_number("max(delivered_at)"))).scalar()
    delays = (
        deliveries.where("year IS NOT NULL AND month BETWEEN 1 AND 12 AND delivered_at IS NOT NULL")
        .groupBy("record_id", "year", "month").agg(F.min("delivered_at").alias("at"))
        .withColumn("delay", F.expr(f"{_month_number('at')} - (year * 12L + month)")).where("delay >= 0")
        .groupBy("year", "month", "delay").agg(F.count("*").alias("n"))
        .withColumn("age", latest - F.expr("year * 12L + month"))
    )
    by_age = (
        delays.withColumn("d", F.explode(F.sequence("delay", "age"))).groupBy("d")
        .agg(F.sum("n").alias("reached"), F.sum(F.when(F.col("d") < F.col("age"), F.col("n"))).alias("going_on"))
    )
    growth = by_age.select("d", "going_on").join(
        by_age.select((F.col("d") - 1).alias("d"), F.col("reached").alias("next")), "d", "left"
    ).withColumn("growth", F.when(F.col("going_on") > 0, F.col("next") / F.col("going_on")).otherwise(1.0))
    ahead = growth.select(
        F.col("d").alias("age"),
        F.product("growth").over(Window.orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, 0)).alias("factor"),
    )
    months = delays.groupBy("year", "month", "age").agg(F.sum("n").alias("records"))
    return months.join(ahead, "age").select(
        "year", "month", "records", (F.col("records") * F.col("factor")).alias("expected_records")
    )
