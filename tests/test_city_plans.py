"""Name corrections, districts, level changes and history against plain Python."""

import datetime
import math
import os
import random

import numpy as np
import pytest

from cityscope import jobs
from cityscope.plans import history
from cityscope.plans.corrections import neighbourhood_name_corrections
from cityscope.plans.levels import best_cuts, level_changes
from cityscope.schemas import KEY


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_corrections_match_all_pairs(spark):
    draw = random.Random(3)
    census = ["", "A", "ÉTANG", "É" * 40, *("".join(draw.choices("ABÉ ", k=draw.randint(1, 9))) for _ in range(60))]
    names = [None, "é", "a", "Étang", "ÉTANG", "X" * 30, *("".join(draw.choices("ABéÉ  ", k=draw.randint(0, 10))) for _ in range(150))]
    got = neighbourhood_name_corrections(
        [spark.createDataFrame([(n,) for n in part], f"{KEY} string") for part in (names, names[::2])],
        spark.createDataFrame([(n,) for n in [*census, None, "A"]], f"{KEY} string"),
    ).collect()
    want = set()
    for name in set(names) - {None} - set(census):
        apart = {c: edits(name.upper(), c.upper()) for c in census}
        if min(apart.values()) <= 2:
            want |= {(name, c, d) for c, d in apart.items() if d == min(apart.values())}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_districts_are_even_and_compact(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    rows = jobs.patrol_districts(spark, root).collect()
    at = {}
    for name, lat, lon in jobs.read_coordinates(spark, root).collect():
        if name is not None and lat and lon:
            at[name] = min(at.get(name, (lat, lon)), (lat, lon))
    assert sorted(r[0] for r in rows) == sorted(at)
    loads, members = [0] * 50, [[] for _ in range(50)]
    for name, incidents, district in rows:
        loads[district - 1] += incidents
        members[district - 1].append(at[name])
    share, largest = sum(loads) / 50, max(r.incidents for r in rows)
    assert all(abs(load - share) <= largest for load in loads)
    extent = max(max(p[i] for p in at.values()) - min(p[i] for p in at.values()) for i in (0, 1))
    assert sum(max((math.dist(a, b) for a in m for b in m), default=0) ** 2 for m in members) <= 7 * extent ** 2


def test_cuts_cost_least():
    draw = random.Random(6)
    for length in (5, 9, 14):
        for _ in range(20):
            level = [draw.choice([10, 10, 40])] * length
            values = [x + draw.randint(0, 6) + 30 * (i > length // 2) for i, x in enumerate(level)]
            noise = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (length - 1) / 2

            def cost(cuts):
                ends = [0, *cuts, length]
                parts = [values[a:b] for a, b in zip(ends, ends[1:])]
                return 3 * noise * math.log(length) * len(cuts) + sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)

            every = [[i for i in range(1, length) if bits >> i & 1] for bits in range(0, 1 << length, 2)]
            allowed = [c for c in every if all(b - a >= 2 for a, b in zip([0, *c], [*c, length]))]
            assert cost(best_cuts(np.array(values), 2)) == pytest.approx(min(map(cost, allowed)))


def test_level_changes_of_a_known_series(spark, make_tables):
    rows = [("A", 2009 + i // 12, i % 12 + 1, "x", 5 + i % 2 + 20 * (i >= 30)) for i in range(60)]
    rows += [("B", 2010, 1, "x", None), (None, 2010, 1, "x", 3), ("A", 2010, 13, "x", 900)]
    got = level_changes(make_tables(incidents=rows)[0], 2009, 2013, 12).collect()
    assert [tuple(r) for r in got] == [("A", 2011, 7, 5.5, 25.5)]


def test_records_as_of_any_night(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    target = f"{scratch}/history"
    jobs.crime_record_history(spark, root, target)
    rows = jobs.read_deliveries(spark, root).collect()
    low = lambda v: (v is not None, v)  # NULL is lowest
    for night in (datetime.datetime(2021, 6, 1), datetime.datetime(2023, 12, 31, 12), datetime.datetime(2030, 1, 1)):
        latest = {}
        for r in rows:
            if r.delivered_at is None or r.delivered_at <= night:
                key = [low(v) for v in (r.delivered_at, r.incidents_count, r.year, r.month, r.crime_type, r.neighbourhood_name)]
                latest[r.record_id] = max(latest.get(r.record_id, key), key)
        got = history.records_as_of(spark, target, night).collect()
        assert len(got) == len(latest)
        assert {(r.record_id, r.incidents_count, r.year, r.month, r.crime_type, r.neighbourhood_name) for r in got} == {
            (i, *(v for _, v in key[1:])) for i, key in latest.items()}
