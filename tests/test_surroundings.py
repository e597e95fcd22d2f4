"""Hotspot areas, unusual months and the record feed against plain Python."""

import datetime
import math
import os
import random

from cityscope.plans.deliveries import update_current_records
from cityscope.plans.surroundings import hotspot_areas
from cityscope.plans.unusual import unusual_months
from cityscope.schemas import CRIME_DELIVERIES


def kilometres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_hotspot_areas_match_a_search_from_every_hotspot(spark, make_tables):
    rng = random.Random(5)
    # Two crowds, one across the date line, and a chain of single steps.
    at = {f"A{i}": (53 + rng.random() / 5, -113 + rng.random() / 3) for i in range(60)}
    at |= {f"B{i}": (10 + rng.random() / 20, (180 + rng.uniform(-0.05, 0.05) + 180) % 360 - 180) for i in range(30)}
    at |= {f"C{i}": (40 + i * 0.0179, 5.0) for i in range(40)}
    count = {name: rng.randrange(4, 9) for name in at}
    incidents, _, coordinates = make_tables(
        [(n, 2015, 1, "Assault", c) for n, c in count.items()] + [("A1", 2015, 1, "Assault", None), (None, 2015, 1, "Assault", 9)],
        coordinates=[(n, *p) for n, p in at.items()] + [("A1", 89.0, 1.0), ("A2", 0.0, 1.0), (None, 53.0, -113.0)],
    )
    hot = {n for n in at if count[n] >= 5}
    expected, left = {}, set(hot)
    while left:
        area, new = set(), [left.pop()]
        while new:
            here = new.pop()
            area.add(here)
            near = {n for n in left if kilometres(at[here], at[n]) <= 2}
            left -= near
            new += near
        for name in area:
            expected[name] = (count[name], min(area), len(area), sum(count[n] for n in area))
    got = hotspot_areas(incidents, coordinates, "Assault", 2009, 2024, 5, 2).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected and len(got) == len(expected)


def test_month_without_records_can_be_the_unusual_one(make_tables):
    rows = [("A", 2010 + i // 12, i % 12 + 1, "Fraud", -5) for i in range(23)]
    incidents, _, _ = make_tables(rows + [("EVEN", 2010, m, "Fraud", 7) for m in range(1, 13)] * 1)
    got = unusual_months(incidents, 2010, 2011, 3).collect()
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [("A", 2011, 12, 0)]


def test_record_table_goes_on_after_a_stop(spark, scratch):
    rng = random.Random(3)
    night = datetime.datetime(2024, 1, 1)
    rows = [
        (rng.randrange(40), rng.choice([None, night, night + datetime.timedelta(rng.randrange(9))]),
         rng.choice([None, "A", "É", "Z"]), 2024, rng.choice([None, 1, 13]), "Fraud", rng.choice([None, -1, 4]))
        for _ in range(400)
    ]

    def rank(row):
        return [(row[i] is not None, row[i] if row[i] is not None else 0) for i in (1, 6, 3, 4, 5, 2)]

    def latest(rows):
        return {i: max((r for r in rows if r[0] == i), key=rank) for i in {r[0] for r in rows}}

    feed, target = f"{scratch}/feed", f"{scratch}/table"

    def deliver(part):
        spark.createDataFrame(part, CRIME_DELIVERIES).coalesce(1).write.mode("append").parquet(feed)

    def update():
        return {r[0]: tuple(r) for r in update_current_records(spark, feed, target, files_per_batch=1).collect()}

    deliver(rows[:100])
    deliver(rows[100:200])
    assert update() == latest(rows[:200])
    # The last batch was published, but the stop came before this was noted.
    for name in ("1", ".1.crc"):
        os.remove(f"{target}/_progress/commits/{name}")
    deliver(rows[200:])
    assert update() == latest(rows)
    assert update() == latest(rows)
