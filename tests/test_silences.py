"""The table of silences against plain Python, delivery by delivery."""

import datetime
import random

import pytest

from cityscope.plans.silences import update_silences
from cityscope.schemas import CRIME_DELIVERIES

PAUSE = datetime.timedelta(days=90)


def silences(rows):
    """Silences by comparing each neighbourhood's deliveries in order."""
    counted = {(name, at) for name, at in rows if name is not None and at is not None}
    latest = max((at for _, at in counted), default=None)
    found = set()
    for name in {name for name, _ in counted}:
        times = sorted(at for other, at in counted if other == name)
        found |= {(name, a, b) for a, b in zip(times, times[1:]) if b - a > PAUSE}
        if latest - times[-1] > PAUSE:
            found.add((name, times[-1], None))
    return found


def test_silences_follow_a_feed_out_of_order(spark, tmp_path):
    draw = random.Random(5)
    start = datetime.datetime(2020, 1, 1, 3, 30)
    rows = [(draw.choice("ABCDEF"), start + datetime.timedelta(days=draw.randint(0, 1500))) for _ in range(60)]
    # Exactly 90 days apart is no silence, one microsecond more is one.
    rows += [("edge", start), ("edge", start + PAUSE), ("edge", start + 2 * PAUSE + datetime.timedelta(microseconds=1))]
    rows += [(None, start), ("A", None), ("old", datetime.datetime(1955, 6, 1)), *rows[:10]]
    draw.shuffle(rows)
    feed, target = str(tmp_path / "feed"), str(tmp_path / "silences")
    seen = []
    for part in (rows[:25], rows[25:26], rows[26:60], rows[60:]):
        seen += part
        batch = [(1, at, name, 2020, 1, "Assault", 1) for name, at in part]
        spark.createDataFrame(batch, CRIME_DELIVERIES).repartition(3).write.mode("append").parquet(feed)
        # Every call is a new start that goes on where the last one ended.
        got = [tuple(r) for r in update_silences(spark, feed, target, files_per_batch=2).collect()]
        assert len(got) == len(set(got)) and set(got) == silences(seen)
    again = {tuple(r) for r in update_silences(spark, feed, target).collect()}
    assert again == silences(rows)


def test_silences_of_an_empty_feed(spark, tmp_path):
    feed = str(tmp_path / "feed")
    spark.createDataFrame([], CRIME_DELIVERIES).write.parquet(feed)
    assert update_silences(spark, feed, str(tmp_path / "silences")).collect() == []
    with pytest.raises(ValueError):
        update_silences(spark, feed, str(tmp_path / "other"), days=0)
