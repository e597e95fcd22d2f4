"""Moving folders: nothing is replaced, and a missing source is an error."""

import datetime
import os

import pytest

from cityscope.plans.deliveries import expected_month_records
from cityscope.schemas import CRIME_DELIVERIES
from cityscope.sinks import rename_new, replace_folder


def test_missing_source_is_an_error_and_leaves_the_target(spark, scratch):
    os.makedirs(f"{scratch}/target")
    with pytest.raises(FileNotFoundError):
        replace_folder(spark, f"{scratch}/gone", f"{scratch}/target")
    assert os.listdir(scratch) == ["target"]
    os.makedirs(f"{scratch}/new")
    assert not rename_new(spark, f"{scratch}/new", f"{scratch}/target")


def test_impossible_years_do_not_stop_the_forecast(spark):
    night = datetime.datetime(2024, 3, 1)
    rows = [(i, night, "A", year, 1, "Assault", 1) for i, year in enumerate((2024, 200_000_000, -200_000_000, 2024))]
    got = expected_month_records(spark.createDataFrame(rows, CRIME_DELIVERIES)).collect()
    assert (2024, 1, 2) in {tuple(r)[:3] for r in got}
