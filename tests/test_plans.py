"""Physical plan shapes that matter once the tables are large."""

import contextlib
import inspect
import io
import os

import pytest

from cityscope import jobs
from cityscope.plans.together import peaks


def build(spark, root, name):
    """The job's plan, without saving a numbered run."""
    job = getattr(jobs, name)
    kwargs = {"save": False} if "save" in inspect.signature(job).parameters else {}
    return job(spark, root, **kwargs)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


REPORTS = [
    "monthly_profile", "population_extremes", "crime_hotspots", "crime_rate_ranking",
    "hotspot_markers", "rate_markers", "yearly_rate_ranking", "crime_hotspots_all_types",
    "population_ranks", "unmatched_crime_neighbourhoods", "duplicate_neighbourhood_keys",
    "monthly_profile_all_types",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_cross_product_or_nested_loop(spark, root, name):
    text = formatted(build(spark, root, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_type_and_year_filters_reach_the_scan(spark, root):
    text = formatted(build(spark, root, "crime_hotspots"))
    assert "PushedFilters: [IsNotNull(crime_type), IsNotNull(year), EqualTo(crime_type,Assault)" in text
    assert "GreaterThanOrEqual(year,2012)" in text and "LessThanOrEqual(year,2018)" in text


def test_scans_read_only_needed_columns(spark, root):
    text = formatted(build(spark, root, "crime_hotspots"))
    assert "ReadSchema: struct<neighbourhood_name:string,year:int,crime_type:string,incidents_count:bigint>" in text


def final_plan(df):
    """The executed adaptive plan without the 'Initial Plan' sections."""
    df.collect()
    text = plan_text(df)
    kept, skip_from = [], None
    for line in text.splitlines():
        start = len(line) - len(line.lstrip(" :|"))
        if skip_from is not None:
            if start > skip_from:
                continue
            skip_from = None
        if "== Initial Plan ==" in line:
            skip_from = start
            continue
        kept.append(line)
    return "\n".join(kept)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_profile", "crime_hotspots", "hotspot_candidates", "hotspot_markers",
        "crime_rate_ranking", "rate_candidates", "yearly_rate_ranking", "rate_markers",
        "crime_hotspots_all_types", "monthly_profile_all_types", "neighbourhood_crime_profile",
        "crime_rate_ranking_with_ties", "monthly_profile_by_year", "name_spelling_matches",
        "crime_type_spellings",
    ],
)
def test_fact_table_is_scanned_once(spark, root, name):
    plan = final_plan(build(spark, root, name))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l and "crime_incidents" in l]
    assert len(scans) == 1, plan


def test_monthly_profile_needs_no_join(spark, root):
    text = formatted(build(spark, root, "monthly_profile"))
    assert "Join" not in text


def test_per_group_cuts_use_window_group_limit(spark, root):
    for name in ("yearly_rate_ranking", "crime_hotspots_all_types"):
        df = build(spark, root, name)
        df.collect()
        assert "WindowGroupLimit" in plan_text(df), name


def test_spelling_hotspots_key_only_distinct_types(spark, root):
    plan = final_plan(build(spark, root, "crime_hotspots_any_spelling"))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l and "crime_incidents" in l]
    assert len(scans) == 2, plan
    assert sum("incidents_count" in l for l in scans) == 1, plan
    python_inputs = [l for l in plan.splitlines() if "ArrowEvalPython" in l]
    assert python_inputs, plan


def joins_on(df, column):
    """The kinds of join in the plan that compare ``column``."""
    lines = [line.lstrip(" :+-*()0123456789") for line in plan_text(df).splitlines()]
    return {line.split()[0] for line in lines if "Join" in line.split("[")[0] and column in line}


def test_index_of_misspelt_names_is_never_broadcast(spark, root):
    assert joins_on(jobs.neighbourhood_name_corrections(spark, root), "_spelling#") == {"SortMergeJoin"}


def test_cells_around_places_are_never_broadcast(spark, root):
    assert joins_on(jobs.surrounding_crime_rate(spark, root), "cell_x#") == {"SortMergeJoin"}


def test_cube_brings_each_name_together_once(spark, root):
    exchanges = [line for line in plan_text(jobs.incident_cube(spark, root)).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("neighbourhood_name#" in line and "all_years#" in line for line in exchanges)


def test_cube_holds_no_row_for_each_month_of_a_name(spark, root):
    lines = plan_text(jobs.incident_cube(spark, root)).splitlines()
    keys = [line.split("], functions=")[0] for line in lines if "HashAggregate(keys=" in line]
    by_name = [k for k in keys if "neighbourhood_name#" in k]
    assert by_name and not any("month#" in k for k in by_name)


def test_spellings_go_to_the_records_of_large_tables(spark, root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        assert joins_on(jobs.crime_hotspots_any_spelling(spark, root), "crime_type#") == {"BroadcastHashJoin"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_peaks_of_a_neighbourhood_stay_together(spark, root):
    found = peaks(jobs.read_incidents(spark, root), 2009, 2024).groupBy("neighbourhood_name", "at").count()
    assert plan_text(found).count("Exchange hashpartitioning") == 2
