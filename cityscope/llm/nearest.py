"""Exact top-k search by inner product with vector approximations.

Blocks of queries meet blocks of vectors. At each meeting, every component of
the vectors is reduced to one byte: the cell of its value. The cells bound every
inner product from above. Exact products are then computed in order of these
bounds until the k-th best result beats all bounds left, and the best k of each
meeting are merged. The cells save exact products, not reading: they are not
stored, and the whole vectors come to every meeting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.llm.tables import read_table

K = 10
SCALE = 1024
QUERY_STEP = 100
BLOCK_ROWS = 4096
QUERY_ROWS = 256
LANES = 64
CELLS = 255
FIRST_READ = 64


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and v: components as floor(scale * x) of every usable vector."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & usable & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v")
    )


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors packed into rows of up to ``rows``: width, ids and data."""

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["v"].map(len)):
                for first in range(0, len(same), rows):
                    part = same.iloc[first:first + rows]
                    yield pd.DataFrame({
                        "width": [width],
                        "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                        "data": [b"".join(np.asarray(v, np.int64).tobytes() for v in part["v"])],
                    })

    return vectors.mapInPandas(pack, "width int, ids binary, data binary")


def cells(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of every component, with the lowest value and the cell width of
    each dimension: a value lies within one width above its cell's start."""
    low = data.min(0).astype(float)
    width = np.maximum((data.max(0) - low) / CELLS, 1e-9)
    return np.minimum((data - low) // width, CELLS).astype(np.uint8), low, width


def best_of_block(query: np.ndarray, own: int, ids: np.ndarray, data: np.ndarray, upper: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, vec_id) of a block, without the query's own row.
    ``upper`` bounds every score."""
    order = np.argsort(-upper, kind="stable")
    best: list[tuple[int, int]] = []
    first, size = 0, max(FIRST_READ, 2 * k)
    while first < len(order) and (len(best) < k or upper[order[first]] >= best[-1][0]):
        read = order[first:first + size]
        read = read[ids[read] != own]
        best.extend(zip((data[read] @ query).tolist(), ids[read].tolist()))
        best = sorted(best, key=lambda r: (-r[0], r[1]))[:k]
        first, size = first + size, 2 * size
    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k highest inner products
    of every query with all other rows of ``vectors`` (vec_id, embedding).

    Components count as floor(scale * x). Ties go to the smaller vec_id. Vectors
    that are null or hold a null or non-finite component take no part; only
    vectors of the same length are compared. A query with fewer than k others
    gets all. A row repeated with the same vec_id and components counts once.
    Other columns are ignored."""
    whole = whole_vectors(vectors, scale).dropDuplicates(["vec_id", "v"])
    lane = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    queries = blocks(whole.where(is_query), QUERY_ROWS).select(
        "width", lane.alias("lane"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data")
    )
    stock = blocks(whole, BLOCK_ROWS).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(LANES)).cast("int"))

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                data = np.frombuffer(row.data, np.int64).reshape(len(ids), row.width)
                query_ids = np.frombuffer(row.query_ids, np.int64)
                queries = np.frombuffer(row.query_data, np.int64).reshape(len(query_ids), row.width)
                cell, low, width = cells(data)
                steps = queries * width
                upper = cell.astype(float) @ steps.T + queries @ low + np.maximum(steps, 0).sum(1)
                upper += 1e-6 * (1 + np.abs(upper))  # rounding
                found = [
                    (int(own), vec_id, score)
                    for i, own in enumerate(query_ids)
                    for score, vec_id in best_of_block(queries[i], own, ids, data, upper[:, i], k)
                ]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(np.int64)

    found = (
        stock.join(queries, ["width", "lane"])
        .select("width", "ids", "data", "query_ids", "query_data")
        .mapInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest others of every hundredth embedding."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
