"""Neighbourhoods that have stopped sending crime records, noticed while the
silence lasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.plans.deliveries import last_version
from cityscope.schemas import CRIME_DELIVERIES, KEY
from cityscope.sinks import rename_new

OVERDUE_DELIVERIES_SQL = """
WITH nights AS (
    SELECT neighbourhood_name, delivered_at AS silent_from,
        lead(delivered_at) OVER (PARTITION BY neighbourhood_name ORDER BY delivered_at) AS silent_until
    FROM (SELECT DISTINCT neighbourhood_name, delivered_at FROM crime_deliveries)
    WHERE neighbourhood_name IS NOT NULL AND delivered_at IS NOT NULL
)
SELECT neighbourhood_name, silent_from, silent_until FROM nights
WHERE silent_from + to_days({days}) < coalesce(silent_until, (SELECT max(silent_from) FROM nights))
"""

SPELLS = f"{KEY} string, heard_from timestamp_ntz, silent_from timestamp_ntz, silent_until timestamp_ntz, silent boolean"


def delivery_times(rows: DataFrame, days: int) -> DataFrame:
    """First and last delivery of each neighbourhood in every block of ``days``
    dates. Deliveries within a block are too close for a silence between them,
    so these two stand for all, however many rows a neighbourhood has."""
    block = F.floor(F.datediff(F.col("delivered_at").cast("date"), F.lit("1970-01-01").cast("date")) / days)
    return (
        rows.where(F.col(KEY).isNotNull() & F.col("delivered_at").isNotNull()).groupBy(KEY, block.alias("_block"))
        .agg(F.min("delivered_at").alias("heard_from"), F.max("delivered_at").alias("silent_from")).drop("_block")
    )


def delivery_spells(parts: DataFrame, days: int) -> DataFrame:
    """``parts`` (name, heard_from, silent_from) joined into spells without a
    silence, each with the delivery that ended the silence behind it. The last
    spell of a neighbourhood is followed by a silence if any other has been
    heard of more than ``days`` days later."""
    pause = F.make_dt_interval(F.lit(days))
    in_time = Window.partitionBy(KEY).orderBy("heard_from", "silent_from")
    before = F.max("silent_from").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    spells = (
        parts.withColumn("_new", F.coalesce(before + pause < F.col("heard_from"), F.lit(True)).cast("int"))
        .withColumn("_spell", F.sum("_new").over(in_time)).groupBy(KEY, "_spell")
        .agg(F.min("heard_from").alias("heard_from"), F.max("silent_from").alias("silent_from"))
        .withColumn("silent_until", F.lead("heard_from").over(Window.partitionBy(KEY).orderBy("heard_from")))
    )
    latest = parts.select(F.max("silent_from")).scalar()
    silent = F.col("silent_from") + pause < F.coalesce("silent_until", latest)
    return spells.select(KEY, "heard_from", "silent_from", "silent_until", silent.alias("silent"))


def update_silences(
    spark: SparkSession, feed: str, target: str, days: int = 90, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the table of silences under ``target`` up to date with the Parquet
    files of ``feed`` (a folder or a pattern) and return it: the delivery before
    each silence of more than ``days`` days, and the one that ended it, if any.

    The table keeps every neighbourhood's spells of regular deliveries. That is
    enough to place a delivery that arrives out of turn, however late: it may
    shorten, split or remove a silence. Each batch publishes a new version of
    the table by a rename, made from the one before it, so a batch repeated
    after a stop changes nothing. Use the same ``days`` for the same target."""
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    path = f"{target}/version="

    def merge(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        parts = delivery_times(batch, days)
        if number:
            known = session.read.schema(SPELLS).parquet(f"{path}{number - 1}")
            parts = parts.unionByName(known.select(*parts.columns))
        staged = f"{target}/_staging/{uuid.uuid4().hex}"
        delivery_spells(parts, days).write.parquet(staged)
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
    spells = (
        spark.createDataFrame([], SPELLS) if newest is None
        else spark.read.schema(SPELLS).parquet(f"{path}{newest}")
    )
    return spells.where("silent").select(KEY, "silent_from", "silent_until")
