"""Census names that misspelt neighbourhood names most likely mean."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityscope.schemas import KEY

MAX_DISTANCE = 2


def with_letters_deleted(text: Column) -> Column:
    """``text`` and all that is left of it without one or two of its letters, as
    hashes. Texts within distance 2 of each other have one of these in common."""
    def shorter(s: Column) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1)))
        return F.transform(at, lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))

    one = shorter(text)
    variants = F.array_distinct(F.concat(F.array(text), one, F.flatten(F.transform(F.array_distinct(one), shorter))))
    return F.transform(variants, lambda v: F.xxhash64(v))


def neighbourhood_name_corrections(sources: list[DataFrame], population: DataFrame) -> DataFrame:
    """For each name in ``sources`` that no census row has, the census names at
    the smallest distance, if that is at most 2.

    Distance is the number of letters to insert, delete or replace, whatever the
    case. Names meet through an index of their spellings with letters deleted,
    so that each is compared with few others, however many there are. The index
    has hundreds of rows for each name, so it is merged and never broadcast."""
    census = population.where(F.col(KEY).isNotNull()).select(F.col(KEY).alias("census_name")).distinct()
    names = reduce(DataFrame.unionByName, [s.select(KEY).distinct() for s in sources]).where(F.col(KEY).isNotNull())
    misspelt = names.distinct().join(census, F.col(KEY) == F.col("census_name"), "left_anti")
    spelt = {
        name: df.select(name, F.explode(with_letters_deleted(F.upper(name))).alias("_spelling"))
        for name, df in ((KEY, misspelt), ("census_name", census))
    }
    distance = F.levenshtein(F.upper(KEY), F.upper("census_name"), MAX_DISTANCE)  # -1 beyond it
    near = (
        spelt[KEY].join(spelt["census_name"].hint("merge"), "_spelling").select(KEY, "census_name").distinct()
        .withColumn("distance", distance).where("distance >= 0")
    )
    closest = F.min("distance").over(Window.partitionBy(KEY))
    return near.withColumn("_closest", closest).where("distance = _closest").drop("_closest")
