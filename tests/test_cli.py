"""The command-line runner."""

import os

import pytest

from cityscope.__main__ import available_jobs, main
from cityscope.sinks import existing_runs


def test_every_job_is_offered():
    names = set(available_jobs())
    assert {"crime_hotspots", "monthly_profile", "ingest_database_file", "yearly_rate_ranking"} <= names
    assert not {n for n in names if n.startswith("read_") or n == "read_input"}


def test_run_saves_numbered_runs(spark, scratch, data_dir, capsys):
    root = os.path.join(data_dir, "sf0.001")
    assert main(["crime_hotspots", "--data", root, "--out", scratch, "--n", "3"]) == 0
    assert main(["crime_hotspots", "--data", root, "--out", scratch, "--n", "3",
                 "--crime-type", "Driver's Licence Offence"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed[-2].endswith("crime_hotspots/run=1") and printed[-1].endswith("crime_hotspots/run=2")
    assert existing_runs(spark, scratch, "crime_hotspots") == [1, 2]


def test_options_a_job_does_not_take_are_refused(data_dir, scratch):
    with pytest.raises(SystemExit):
        main(["census_totals", "--data", os.path.join(data_dir, "sf0.001"), "--n", "3"])
