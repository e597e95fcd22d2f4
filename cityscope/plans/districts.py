"""Compact patrol districts with nearly the same number of incidents each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityscope.operators.filters import filter_located, filter_year_range
from cityscope.schemas import KEY

CURVE_BITS = 20
STRETCH_BITS = 12


def hilbert_place(x: Column, y: Column, bits: int = CURVE_BITS) -> Column:
    """Place on the Hilbert curve of the cell (x, y) of a square grid with
    2 ** ``bits`` cells a side. Cells that are close on the curve are close in
    the plane."""
    def enter(state: Column, side: Column) -> Column:
        right, up = state["x"].bitwiseAND(side) > 0, state["y"].bitwiseAND(side) > 0
        quarter = F.when(right & up, 2).when(right, 3).when(up, 1).otherwise(0)
        # The lower quarters hold the curve mirrored at a diagonal.
        x, y = (F.when(right & ~up, (1 << bits) - 1 - state[c]).otherwise(state[c]) for c in "xy")
        return F.struct(
            F.when(up, x).otherwise(y).alias("x"), F.when(up, y).otherwise(x).alias("y"),
            (state["place"] * 4 + quarter).alias("place"),
        )

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"), F.lit(0).cast("long").alias("place"))
    sides = F.array(*[F.lit(1 << b).cast("long") for b in reversed(range(bits))])
    return F.aggregate(sides, start, enter, lambda state: state["place"])


def patrol_districts(
    incidents: DataFrame, coordinates: DataFrame, start_year: int, end_year: int, districts: int
) -> DataFrame:
    """Every located neighbourhood with its incidents and its district, from 1.

    Neighbourhoods are lined up along a Hilbert curve, which is cut wherever
    another equal share of all incidents is reached. So no district's incidents
    differ from the share by more than the largest neighbourhood's. One that
    has more than a share leaves the next districts empty."""
    places = filter_located(coordinates).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min(F.struct("latitude", "longitude")).alias("at")
    )
    counts = filter_year_range(incidents, start_year, end_year).groupBy(KEY).agg(F.sum("incidents_count").alias("incidents"))
    sized = places.join(counts, KEY, "left").withColumn("incidents", F.greatest(F.coalesce("incidents", F.lit(0)), F.lit(0)))
    ends = places.agg(
        F.min("at.latitude").alias("south"), F.min("at.longitude").alias("west"),
        F.greatest(F.max("at.latitude") - F.min("at.latitude"), F.max("at.longitude") - F.min("at.longitude")).alias("extent"),
    )
    cells = (1 << CURVE_BITS) - 1

    def cell(value: str, low: str) -> Column:
        return F.when(F.col("extent") > 0, F.floor((F.col(value) - F.col(low)) / F.col("extent") * cells)).otherwise(0)

    lined = sized.join(F.broadcast(ends)).select(  # one row
        KEY, "incidents", hilbert_place(cell("at.longitude", "west"), cell("at.latitude", "south")).alias("place")
    ).withColumn("stretch", F.shiftright("place", 2 * CURVE_BITS - STRETCH_BITS))
    # Sums before each stretch of the curve, then within it.
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = lined.groupBy("stretch").agg(F.sum("incidents").alias("own")).select(
        "stretch", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("start"),
        F.sum("own").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    within = Window.partitionBy("stretch").orderBy("place", KEY).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("start") + F.coalesce(F.sum("incidents").over(within), F.lit(0))
    share = F.when(F.col("total") > 0, F.floor(reached.cast("decimal(28,0)") * districts / F.col("total"))).otherwise(0)
    return lined.join(F.broadcast(stretches), "stretch").select(  # at most 2 ** STRETCH_BITS rows
        KEY, "incidents", (F.least(share, F.lit(districts - 1)) + 1).cast("int").alias("district")
    )
