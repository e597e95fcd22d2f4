"""Months from which a neighbourhood's incidents stay higher or lower."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityscope.operators.filters import filter_year_range
from cityscope.schemas import KEY

CUT_WEIGHT = 3


def best_cuts(totals: np.ndarray, shortest: int) -> list[int]:
    """Where to cut a series into periods of at least ``shortest`` values, so that
    squared deviations from the periods' means plus a charge for each cut are
    least. The charge grows with the series' noise, taken from its steps."""
    size = len(totals)
    noise = float(np.mean(np.diff(totals).astype(float) ** 2)) / 2 if size > 1 else 0.0
    if not noise or size < 2 * shortest:
        return []
    charge = CUT_WEIGHT * noise * np.log(size)
    values = (totals - int(np.mean(totals))).astype(float)  # small numbers keep sums exact
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values ** 2))
    least, last = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    least[0] = -charge
    for end in range(shortest, size + 1):
        start = np.arange(end - shortest + 1)
        deviation = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cost = least[start] + charge + deviation
        last[end] = int(np.argmin(cost))
        least[end] = cost[last[end]]
    cuts = [int(last[size])]
    while cuts[-1]:
        cuts.append(int(last[cuts[-1]]))
    return cuts[-2::-1]


def level_changes(incidents: DataFrame, start_year: int, end_year: int, min_months: int) -> DataFrame:
    """The first month of each new level of a neighbourhood's monthly incidents,
    with the mean before and after. Months without records count as 0."""
    months = max(12 * (end_year - start_year + 1), 0)
    rows = filter_year_range(incidents, start_year, end_year).where(F.col("month").between(1, 12) & F.col(KEY).isNotNull())
    totals = rows.groupBy(KEY, ((F.col("year") - start_year) * 12 + F.col("month") - 1).alias("at")).agg(
        F.coalesce(F.sum("incidents_count"), F.lit(0)).alias("total")
    )
    # At most one entry for each month of the range.
    series = totals.groupBy(KEY).agg(F.collect_list("at").alias("at"), F.collect_list("total").alias("total"))

    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for name, at, total in zip(batch[KEY], batch["at"], batch["total"]):
                filled = np.zeros(months, np.int64)
                filled[at] = total
                ends = [0, *best_cuts(filled, min_months), months]
                means = [float(filled[a:b].mean()) for a, b in zip(ends, ends[1:])]
                found += [
                    (name, start_year + cut // 12, cut % 12 + 1, *levels)
                    for cut, levels in zip(ends[1:-1], zip(means, means[1:]))
                ]
            yield pd.DataFrame(found, columns=[KEY, "year", "month", "level_before", "level_after"])

    return series.mapInPandas(find, f"{KEY} string, year int, month int, level_before double, level_after double")
