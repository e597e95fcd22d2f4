"""Mixing sources to target weights by Pareto order sampling.

The mix takes a stated multiple of all words. Sources share it by weight; none
gets more than a stated multiple of its own words, and the excess is reshared
among the others. Within a source every document gets the whole copies that
target / source words allows. For the words still missing, long documents are
likelier to be taken once more than short ones: p, the inclusion probability,
rises with the number of words, and is set so that the expected words are those
missing. Pareto order sampling draws with these probabilities: documents are
ranked by the odds of a random number u over the odds of p, and the lowest ranks
are taken until the missing words are reached, to the nearest document.

The random number is a hash of the document id and a seed, so reruns agree. The
cut is found by counting words per slice of the ranking, twice, and ordering
only the rows of the last slice: no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.llm.tables import WORD, read_table, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
SLICES = 4096
TYPICAL_WORDS = 200  # a document of this size has half the longest one's weight
WEIGHT_STEPS = 1000


def size_weight(size: Column) -> Column:
    """From 0 for no words to nearly WEIGHT_STEPS for very many. Whole numbers, so
    that their sums are the same in whatever order rows come."""
    return F.floor(size * WEIGHT_STEPS / (size + TYPICAL_WORDS))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float
) -> DataFrame:
    """source, source_size, target and mean_weight (of a word, by the size of its
    document) of every source.

    Sources in order of code points, null last, take ``weights`` in turn. With
    sources in the order in which they reach their cap, the first one that
    stays below its cap sets the level that all uncapped ones share."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    total = F.sum("source_size").over(everywhere)
    return (
        sizes.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.coalesce(F.try_divide(F.sum(F.col("size") * size_weight(F.col("size"))), F.sum("size")), F.lit(0.0)).alias("mean_weight"),
        )
        .withColumn("weight", turn)
        .withColumn("cap", F.col("source_size") * float(max_copies))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (
            total * min(share, max_copies) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
        ) / F.sum("weight").over(after))
        .withColumn("level", F.min(
            F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))
        ).over(everywhere)["level"])
        .select(
            "source", "source_size", "mean_weight",
            F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
        )
    )


def inclusion(part: Column, size: Column, mean_weight: Column) -> Column:
    """Probability that a document is taken once more, when ``part`` of its
    source's words are missing. Weighted by size, it averages ``part``; the slope
    is the steepest that keeps it between 0 and 1."""
    lean = (size_weight(size) - mean_weight) / WEIGHT_STEPS
    return F.when(size > 0, part + F.least(part, 1 - part) * lean).otherwise(0.0)


def pareto_rank(p: Column, *key: Column, seed: int) -> Column:
    """Rank in [0, 1) of the document with this key: x / (1 + x) of
    x = odds(u) / odds(p), which orders documents as x does."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) + F.lit(0.5)) / float(1 << 53)
    return u * (1 - p) / (u * (1 - p) + (1 - u) * p)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_copies: float = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """doc_id, source, size, source_size, target, expected (copies on average over
    all seeds) and copies of every row of ``docs`` (doc_id, text, source).

    Size counts the words of the whole text, none for null. A null source is a
    source. Rows without words and sources without words get no copies beyond
    the whole part. Repeated rows are drawn one by one; rows alike in id and
    size are interchangeable, so the result does not depend on their order."""
    sizes = stored(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    targets = stored(source_targets(sizes, weights, share, max_copies))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ranked = (
        _with_source(sizes, targets.withColumn("rate", rate).withColumn("certain", F.floor("rate")))
        .withColumn("part", inclusion(F.col("rate") - F.col("certain"), F.col("size"), F.col("mean_weight")))
        .withColumn("rank", pareto_rank(F.col("part"), F.col("doc_id"), seed=seed))
        .withColumn("slice", F.floor(F.col("rank") * SLICES))
        .withColumn("fine", F.floor(F.col("rank") * SLICES * SLICES))
    )
    need = targets.select(
        "source", (F.col("target") - F.floor(rate) * F.col("source_size")).alias("left")
    )
    coarse = _last_slice(ranked, need, "slice")
    ranked = _with_source(ranked, coarse.select("source", F.col("slice").alias("cut"), "left"))
    fine = _last_slice(ranked.where("slice = cut"), coarse.select("source", "left"), "fine")
    ranked = _with_source(
        ranked.drop("left"), fine.select("source", F.col("fine").alias("fine_cut"), "left")
    )
    # Only rows of one slice in 16 million per source are put in order.
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    last = (F.col("slice") == F.col("cut")) & (F.col("fine") == F.col("fine_cut"))
    lower = (F.col("slice") < F.col("cut")) | ((F.col("slice") == F.col("cut")) & (F.col("fine") < F.col("fine_cut")))
    lower, last = F.coalesce(lower, F.lit(False)), F.coalesce(last, F.lit(False))
    drawn = ranked.where(~last).withColumn("drawn", lower).unionByName(
        ranked.where(last).withColumn("drawn", before + F.col("size") / 2 <= F.col("left"))
    )
    return drawn.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("certain") + F.col("part")).alias("expected"),
        (F.col("certain") + F.col("drawn").cast("int")).cast("int").alias("copies"),
    )


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source, a null source included."""
    other = per_source.withColumnRenamed("source", "_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _last_slice(ranked: DataFrame, need: DataFrame, slice_: str) -> DataFrame:
    """Per source, the slice in which the needed words are reached, and the
    words still needed there. Sources that need no words are left out."""
    upto = F.sum("words").over(Window.partitionBy("source").orderBy(slice_))
    return (
        _with_source(ranked.groupBy("source", slice_).agg(F.sum("size").alias("words")), need)
        .withColumn("upto", upto)
        .where("left > 0 AND upto - words < left")
        .groupBy("source")
        .agg(F.max(F.struct(slice_, (F.col("left") - F.col("upto") + F.col("words")).alias("left"))).alias("_at"))
        .select("source", "_at.*")
    )


def mixture(docs: DataFrame, **options: object) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it. Rows that
    share a doc_id and source are taken equally often."""
    copies = (
        mix_sources(docs, **options).where("copies > 0")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source")).agg(F.max("copies").alias("_copies"))
    )
    own = (F.col("doc_id") == F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
    return (
        docs.join(copies, own)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
    )


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words the standard mix takes of every document."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies",
    )
