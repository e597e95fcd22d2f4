"""Shards of near equal bytes, equal texts together, by longest processing time.

The longest-processing-time rule gives the largest group to the least loaded
shard, then the next. Groups can be as many as documents, so the rule runs on a
bounded number of units: a group over a small share of all bytes is a unit of
its own, and the others are gathered by hash into bundles, which are small too.
The number of units depends on the number of shards only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.llm.tables import read_table, stored

SHARDS = 24
BUNDLES_PER_SHARD = 256
SLOT_PARTS = 1024


def longest_first(units: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(unit, shard) for every (unit, size); ties by unit, then by shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, size in sorted(units, key=lambda u: (-u[1], u[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((unit, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    Size is the UTF-8 length of the text plus 8. Rows with equal texts share a
    shard; null texts are a group too, of size 8 a row and checksum 0. Slots
    number the rows of a shard from 0 without gaps, by hash and id; repeated
    rows get a slot each. Shards stay empty when there are fewer groups."""
    spark = docs.sparkSession
    body = F.col("text").cast("binary")
    rows = stored(docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(body), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text", F.col("text").isNull()).alias("group"),
    ))
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod("group", F.lit(bundles)).alias("unit")
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Fewer than ``bundles`` groups can each hold over 1 / bundles of the bytes.
    heavy = (
        rows.groupBy("group").agg(F.sum("size").alias("group_size"))
        .where(F.col("group_size") * bundles > total).collect()
    )
    sums = {r["unit"]: r["s"] for r in rows.groupBy(bundle).agg(F.sum("size").alias("s")).collect()}
    single = {r["group"]: bundles + i for i, r in enumerate(sorted(heavy))}
    for r in heavy:
        sums[r["group"] % bundles] -= r["group_size"]
        sums[single[r["group"]]] = r["group_size"]
    placed = spark.createDataFrame(
        longest_first(((u, s) for u, s in sums.items() if s), shards), "unit int, shard int"
    )
    alone = spark.createDataFrame(list(single.items()), "group long, own int")
    sharded = (
        rows.join(F.broadcast(alone), "group", "left")
        .withColumn("unit", F.coalesce("own", bundle))
        .join(F.broadcast(placed), "unit")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)))
    )
    return number_slots(sharded).select("doc_id", "size", "text_crc32", "shard", "slot")


def number_slots(sharded: DataFrame) -> DataFrame:
    """Adds ``slot``: rows are counted per shard and part, and numbered within
    the part after those of the parts before it."""
    counts = sharded.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "group", "size"))
    # At most shards x SLOT_PARTS starts.
    return sharded.withColumn("slot", within).join(F.broadcast(starts), ["shard", "part"]).withColumn(
        "slot", F.col("start") + F.col("slot") - 1
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, shards of near equal bytes."""
    return assign_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
