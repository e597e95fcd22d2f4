"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.session import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (smallest id reachable) of every id in ``links``
    (a, b) that is not its own root. Ids may be of any type with an order.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. The
    number of rounds grows with the logarithm of the longest chain. Sums are
    formed before rows move, so one node may have any number of links. Each
    round is kept in the shared checkpoint folder."""
    shared_folder(links.sparkSession)
    edges = _downward(links).checkpoint()
    state = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = both.groupBy("id").agg(F.least("id", F.min("root")).alias("low"))
        up = both.where("root > id").join(lowest, "id").select(F.col("root").alias("a"), F.col("low").alias("b"))
        raised = _downward(up)
        lowest = raised.groupBy("id").agg(F.min("root").alias("low"))
        down = raised.join(lowest, "id").select(F.col("root").alias("a"), F.col("low").alias("b"))
        down = down.unionByName(lowest.select(F.col("id").alias("a"), F.col("low").alias("b")))
        edges = _downward(down).checkpoint()
        before, state = state, _summary(edges)
        if state == before:
            return edges


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller end."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
        .distinct()
    )


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first())
