"""Sorts, top-N cuts and ranks.

The tie-keeping cuts never route every row through one task. They first find
the value at the N-th place with a bounded top-N (``orderBy().limit(n)``, a
per-partition heap of N rows) and then keep rows with a plain filter against
that value, which runs where the rows already are. The value arrives as a
scalar subquery, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityscope.session import shared_folder

def check_n(n: int) -> int:
    """Validate a report size: a non-negative integer."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"n must be an integer, got {n!r}")
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return n


def ordering(col: str, descending: bool) -> Column:
    """Sort order on ``col`` with NULLs last in either direction."""
    return F.desc_nulls_last(col) if descending else F.asc_nulls_last(col)


# Report size above which cuts and places come from counts of a distributed sort
# or of distinct values instead of a top-N heap of n rows.
LARGE_N = 100_000
RANGES = 1024

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _counted(n: int, large: bool | None) -> bool:
    """Whether to derive cut values from distinct-value counts."""
    if large is not None:
        return large
    return n > LARGE_N


def nth_value(
    df: DataFrame, by: str, n: int, descending: bool = True, large: bool | None = None
) -> Column:
    """Scalar subquery: the value at place ``n`` of ``by``, NULLs last.

    It is NULL when fewer than ``n`` non-NULL values exist, in which case every
    row (NULLs included) lies within the first ``n`` places. Up to
    :data:`LARGE_N` it comes from a top-N heap of ``n`` rows; beyond it from
    prefix counts over the distinct values, so no task holds ``n`` rows.
    """
    if _counted(n, large):
        pos = value_positions(df, by)
        if descending:
            # rows with a value >= v: all minus those below
            return pos.where(F.col("_all") - F.col("_below") >= n).select(F.max(by)).scalar()
        return pos.where(F.col("_below") + F.col("_c") >= n).select(F.min(by)).scalar()
    head = df.select(F.col(by).alias("_v")).orderBy(ordering("_v", descending)).limit(n)
    edge = F.min("_v") if descending else F.max("_v")
    return head.select(F.when(F.count("_v") == F.lit(n), edge)).scalar()


def n_with_ties(
    df: DataFrame, by: str, n: int, descending: bool = True, large: bool | None = None
) -> DataFrame:
    """Rows that fewer than ``n`` rows beat on ``by`` (SQL ``RANK() <= n``).

    Every row tied with the N-th is kept, so more than ``n`` rows can come
    back. NULL ranks below every value.
    """
    check_n(n)
    if n == 0:
        return df.where(F.lit(False))
    cut = nth_value(df, by, n, descending, large)
    beats = F.col(by) >= cut if descending else F.col(by) <= cut
    return df.where(cut.isNull() | beats)


def top_n_with_ties(df: DataFrame, by: str, n: int, large: bool | None = None) -> DataFrame:
    """The ``n`` largest rows by ``by`` plus every row tied with the N-th."""
    return n_with_ties(df, by, n, descending=True, large=large)


def bottom_n_with_ties(df: DataFrame, by: str, n: int, large: bool | None = None) -> DataFrame:
    """The ``n`` smallest rows by ``by`` plus every row tied with the N-th."""
    return n_with_ties(df, by, n, descending=False, large=large)


def places_of_top(df: DataFrame, by: str, n: int, large: bool | None = None) -> DataFrame:
    """Place (1 + number of strictly larger values, NULLs last) of the values
    among the first ``n`` rows by ``by`` descending: columns ``_v``, ``_place``.

    A row tied with a value in the first ``n`` has that value's place, since
    every larger row is among the first ``n`` too. Up to :data:`LARGE_N` the
    places come from the ``n``-row head (a window over at most ``n`` rows);
    beyond it from prefix counts over the distinct values.
    """
    if _counted(n, large):
        pos = value_positions(df, by)
        valued = pos.select(
            F.col(by).alias("_v"),
            (F.lit(1) + F.col("_all") - F.col("_below") - F.col("_c")).alias("_place"),
        )
        # NULL ranks after every value: its place is 1 + the non-NULL rows.
        non_null = df.select(F.count(by)).scalar()
        nulls = df.where(F.col(by).isNull()).limit(1).select(
            F.lit(None).cast(df.schema[by].dataType).alias("_v"),
            (F.lit(1) + non_null).alias("_place"),
        )
        return valued.where(F.col("_place") <= n).unionByName(nulls)
    head = df.select(F.col(by).alias("_v")).orderBy(ordering("_v", True)).limit(n)
    counts = head.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    # A window over at most n rows: bounded by the report size.
    above = Window.orderBy(F.desc_nulls_last("_v")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return counts.select(
        "_v", (F.lit(1) + F.coalesce(F.sum("_c").over(above), F.lit(0))).alias("_place")
    )


def top_n_with_places(
    df: DataFrame, by: str, n: int, place: str = "place", large: bool | None = None
) -> DataFrame:
    """:func:`top_n_with_ties` plus each row's place (``RANK()`` with NULLs last)."""
    winners = top_n_with_ties(df, by, n, large)
    if n == 0:
        return winners.withColumn(place, F.lit(None).cast("int"))
    places = places_of_top(df, by, n, large)
    joined = winners.join(places, F.col(by).eqNullSafe(places["_v"]), "inner")
    return joined.drop("_v").withColumn(place, F.col("_place").cast("int")).drop("_place")


def sorted_ranges(df: DataFrame, order: Sequence[Column], ranges: int = RANGES) -> DataFrame:
    """``df`` dealt into ranges of ``order``, their number in ``_range``: every
    row of a range comes before those of the next. The rows are kept in the
    checkpoint folder, since drawing the ranges again could move rows."""
    shared_folder(df.sparkSession)
    dealt = df.repartitionByRange(ranges, *order)
    return dealt.withColumn("_range", F.spark_partition_id()).checkpoint()


def top_n_exact(
    df: DataFrame, order: Sequence[Column], n: int, large: bool | None = None
) -> DataFrame:
    """The first ``n`` rows in ``order``, cutting through ties; ``order``
    should end in a unique tie-break to make the cut deterministic.

    Above :data:`LARGE_N` the rows are sorted into ranges and counted: whole
    ranges are kept, and only the one that holds the n-th row is put in order.
    """
    check_n(n)
    if not _counted(n, large):
        return df.orderBy(*order).limit(n)
    dealt = sorted_ranges(df, order)
    before, last = 0, RANGES
    for row in dealt.groupBy("_range").count().orderBy("_range").collect():
        if before + row["count"] >= n:
            last = row["_range"]
            break
        before += row["count"]
    within = Window.partitionBy("_range").orderBy(*order)
    cut = dealt.where(F.col("_range") == last).withColumn("_place", F.row_number().over(within))
    kept = dealt.where(F.col("_range") < last)
    return kept.unionByName(cut.where(F.col("_place") <= n - before).drop("_place")).drop("_range")


def limit_rows(df: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    """Cap a marker table at ``limit`` rows in ``order``; ``None`` keeps all."""
    if limit is None:
        return df
    return top_n_exact(df, order, limit)


# Number of sub-groups a group is split into before a per-group cut that
# Spark would not pre-limit on the map side.
SALT_BUCKETS = 256


def _needs_salt(df: DataFrame, n: int, salted: bool | None) -> bool:
    """Whether a per-group cut of size ``n`` should run in two salted levels.

    Spark pre-limits rank and row-number filters on the map side only up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``; above it a whole group
    would reach one task.
    """
    if salted is not None:
        return salted
    conf = df.sparkSession.conf
    threshold = int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    return n > threshold


def _salt(df: DataFrame, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))


def top_n_per_group_with_ties(
    df: DataFrame,
    group: Sequence[str],
    by: str,
    n: int,
    place: str = "place",
    salted: bool | None = None,
) -> DataFrame:
    """Per group, rows whose ``RANK()`` on ``by`` (descending, NULLs last) is at
    most ``n``, with the rank in ``place``.

    Spark plans a rank filter like this one with a partial window-group limit
    before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each group reaches
    its task already cut to about ``n`` rows per map partition. Above that
    threshold the cut runs in two levels: first within hash-salted sub-groups,
    then per group over the survivors -- exact, since a row beaten by fewer
    than ``n`` rows of its group is beaten by fewer than ``n`` of its sub-group.
    """
    check_n(n)
    if n == 0:
        return df.where(F.lit(False)).withColumn(place, F.lit(None).cast("int"))
    order = F.desc_nulls_last(by)
    if _needs_salt(df, n, salted):
        df = df.withColumn("_salt", _salt(df, SALT_BUCKETS))
        first = Window.partitionBy(*group, "_salt").orderBy(order)
        df = (
            df.withColumn("_sub", F.rank().over(first))
            .where(F.col("_sub") <= n)
            .drop("_salt", "_sub")
        )
    ranked = df.withColumn(place, F.rank().over(Window.partitionBy(*group).orderBy(order)))
    return ranked.where(F.col(place) <= n).withColumn(place, F.col(place).cast("int"))


def top_n_per_group_exact(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    salted: bool | None = None,
) -> DataFrame:
    """Per group, the first ``n`` rows in ``order`` (``ROW_NUMBER() <= n``).

    Like :func:`top_n_per_group_with_ties`, a cut above Spark's window-group
    limit threshold first keeps the first ``n`` rows of hash-salted sub-groups.
    """
    check_n(n)
    if n == 0:
        return df.where(F.lit(False))
    if _needs_salt(df, n, salted):
        df = df.withColumn("_salt", _salt(df, SALT_BUCKETS))
        first = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = (
            df.withColumn("_sub", F.row_number().over(first))
            .where(F.col("_sub") <= n)
            .drop("_salt", "_sub")
        )
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def value_positions(df: DataFrame, by: str, bucket_bits: int = 12) -> DataFrame:
    """One row per distinct non-NULL value of ``by``: ``_c``
    rows hold it, ``_below`` rows hold a smaller value, ``_all`` rows hold any.

    The counts come from prefix sums over the distinct values, in two levels so
    no single task sees every value: values are grouped into buckets of
    ``2**bucket_bits`` consecutive integers (or into :data:`RANGES` sorted ranges
    for a column that is not an integer); one small window orders the bucket
    totals, and a window partitioned by bucket orders the values inside each
    bucket.
    """
    hist = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("_c"))
    if isinstance(df.schema[by].dataType, _INTEGRAL):
        hist = hist.withColumn("_b", F.shiftright(F.col(by), bucket_bits))
    else:
        hist = sorted_ranges(hist, [F.asc(by)]).withColumnRenamed("_range", "_b")
    buckets = hist.groupBy("_b").agg(F.sum("_c").alias("_bc"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    buckets = buckets.select(
        "_b",
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_below_bucket"),
        F.sum("_bc").over(everything).alias("_all"),
    )
    within = Window.partitionBy("_b").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    values = hist.select(
        by, "_b", "_c", F.coalesce(F.sum("_c").over(within), F.lit(0)).alias("_below_in")
    )
    return values.join(buckets, on="_b").select(
        by, "_c", (F.col("_below_bucket") + F.col("_below_in")).alias("_below"), "_all"
    )


def rank_all(
    df: DataFrame, by: str, most: str, least: str, bucket_bits: int = 12
) -> DataFrame:
    """Add both ranks of the integral column ``by`` to every row whose value
    is not NULL (rows with a NULL value are left out).

    ``most`` is 1 plus the number of rows with a strictly larger value and
    ``least`` 1 plus the number with a strictly smaller one, both from
    :func:`value_positions`, joined back to the rows on the value.
    """
    df = df.where(F.col(by).isNotNull())
    ranks = value_positions(df, by, bucket_bits).select(
        by,
        (F.lit(1) + F.col("_below")).alias(least),
        (F.lit(1) + F.col("_all") - F.col("_below") - F.col("_c")).alias(most),
    )
    return df.join(ranks, on=by, how="inner")
