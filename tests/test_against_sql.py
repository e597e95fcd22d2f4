"""Every job agrees with its reference SQL, run by DuckDB over the same tables.

The tables are the shipped sf0.01 set and a small set with nulls, repeated
rows and repeated keys.
"""

import os

import pytest

from cityscope import jobs
from cityscope.plans.cube import INCIDENT_CUBE_SQL
from cityscope.plans.history import CRIME_RECORD_HISTORY_SQL
from cityscope.plans.silences import OVERDUE_DELIVERIES_SQL
from cityscope.plans.smoothing import SMOOTHED_CRIME_RATES_SQL
from cityscope.plans import deliveries as D
from cityscope.plans import hotspots as H
from cityscope.plans import markers as K
from cityscope.plans import monthly as M
from cityscope.plans import population as P
from cityscope.plans import quality as Q
from cityscope.plans import rates as R
from cityscope.plans import surroundings as S
from cityscope.plans import unusual as U
from oracle import diff_rows, duck_for_paths, run_sql

Y = dict(start_year=jobs.START_YEAR, end_year=jobs.END_YEAR)
T = dict(Y, crime_type=jobs.CRIME_TYPE)
N = dict(n=jobs.N)
ALL = dict(start_year=jobs.FIRST_YEAR, end_year=jobs.LAST_YEAR)

# job name -> (reference SQL, parameters, whether row order is part of the result)
CASES = {
    "monthly_profile": (M.MONTHLY_PROFILE_SQL, T, True),
    "monthly_profile_sum": (M.MONTHLY_PROFILE_SUM_SQL, T, True),
    "monthly_profile_legacy_label": (M.MONTHLY_PROFILE_LEGACY_LABEL_SQL, T, True),
    "incident_rows_for_type": (M.INCIDENT_ROWS_FOR_TYPE_SQL, T, False),
    "type_month_counts": (M.TYPE_MONTH_COUNTS_SQL, T, False),
    "absent_months": (M.ABSENT_MONTHS_SQL, T, False),
    "monthly_profile_all_types": (M.MONTHLY_PROFILE_ALL_TYPES_SQL, Y, False),
    "census_totals": (P.CENSUS_TOTALS_SQL, {}, False),
    "resident_population": (P.RESIDENT_POPULATION_SQL, {}, False),
    "located_coordinates": (P.LOCATED_COORDINATES_SQL, {}, False),
    "located_population": (P.LOCATED_POPULATION_SQL, {}, False),
    "population_extremes": (P.POPULATION_EXTREMES_SQL, N, False),
    "population_ranks": (P.POPULATION_RANKS_SQL, {}, False),
    "population_markers": (K.POPULATION_MARKERS_FULL_SQL, N, False),
    "population_markers_map_limit": (K.POPULATION_MARKERS_MAP_LIMIT_SQL, N, False),
    "type_incident_totals": (H.TYPE_INCIDENT_TOTALS_SQL, T, False),
    "hotspot_candidates": (H.HOTSPOT_CANDIDATES_SQL, dict(T, **N), False),
    "crime_hotspots": (H.CRIME_HOTSPOTS_SQL, dict(T, **N), False),
    "hotspot_centroid": (H.HOTSPOT_CENTROID_SQL, dict(T, **N), False),
    "hotspot_markers": (K.HOTSPOT_MARKERS_FULL_SQL, dict(T, **N), False),
    "hotspot_markers_map_limit": (K.HOTSPOT_MARKERS_MAP_LIMIT_SQL, dict(T, **N), False),
    "crime_hotspots_all_types": (H.CRIME_HOTSPOTS_ALL_TYPES_SQL, dict(Y, **N), False),
    "neighbourhood_incident_totals": (R.NEIGHBOURHOOD_INCIDENT_TOTALS_SQL, Y, False),
    "neighbourhood_type_totals": (R.NEIGHBOURHOOD_TYPE_TOTALS_SQL, Y, False),
    "dominant_crime_type": (R.DOMINANT_CRIME_TYPE_SQL, Y, False),
    "per_capita_rates": (R.PER_CAPITA_RATES_SQL, Y, False),
    "rate_candidates": (R.RATE_CANDIDATES_SQL, dict(Y, **N), False),
    "crime_rate_ranking": (R.CRIME_RATE_RANKING_SQL, dict(Y, **N), False),
    "neighbourhood_crime_profile": (R.NEIGHBOURHOOD_CRIME_PROFILE_SQL, Y, False),
    "yearly_rate_ranking": (R.YEARLY_RATE_RANKING_SQL, dict(Y, **N), False),
    "rate_markers": (K.RATE_MARKERS_FULL_SQL, dict(Y, **N), False),
    "rate_markers_map_limit": (K.RATE_MARKERS_MAP_LIMIT_SQL, dict(Y, **N), False),
    "crime_type_totals": (Q.CRIME_TYPE_TOTALS_SQL, Y, False),
    "unmatched_crime_neighbourhoods": (Q.UNMATCHED_CRIME_NEIGHBOURHOODS_SQL, {}, False),
    "duplicate_neighbourhood_keys": (Q.DUPLICATE_NEIGHBOURHOOD_KEYS_SQL, {}, False),
    "name_spelling_matches": (Q.NAME_SPELLING_MATCHES_SQL, {}, False),
    "crime_type_spellings": (Q.CRIME_TYPE_SPELLINGS_SQL, Y, False),
    "monthly_profile_by_year": (M.MONTHLY_PROFILE_BY_YEAR_SQL, T, True),
    "crime_rate_ranking_with_ties": (R.CRIME_RATE_RANKING_WITH_TIES_SQL, dict(Y, **N), False),
    "crime_hotspots_any_spelling": (H.CRIME_HOTSPOTS_ANY_SPELLING_SQL, dict(T, **N), False),
    "hotspot_areas": (
        S.HOTSPOT_AREAS_SQL, dict(ALL, crime_type=jobs.CRIME_TYPE, min_incidents=500, distance_km=2), False,
    ),
    "surrounding_crime_rate": (S.SURROUNDING_CRIME_RATE_SQL, dict(ALL, radius_km=2), False),
    "incident_map_tiles": (S.INCIDENT_MAP_TILES_SQL, ALL, False),
    "unusual_months": (U.UNUSUAL_MONTHS_SQL, dict(ALL, threshold=3), False),
    "current_crime_records": (D.CURRENT_CRIME_RECORDS_SQL, {}, False),
    "expected_month_records": (D.EXPECTED_MONTH_RECORDS_SQL, {}, False),
    "crime_record_history": (CRIME_RECORD_HISTORY_SQL, {}, False),
    "smoothed_crime_rates": (SMOOTHED_CRIME_RATES_SQL, dict(start_year=2024, end_year=2024), False),
    "incident_cube": (INCIDENT_CUBE_SQL, {}, False),
    "overdue_deliveries": (OVERDUE_DELIVERIES_SQL, dict(days=90), False),
}

TABLES = ("crime_incidents", "population", "coordinates", "crime_deliveries")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck_for_paths({t: f"{root}/{t}.parquet" for t in TABLES})


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    root, con = tables
    sql, params, ordered = CASES[name]
    got = getattr(jobs, name)(spark, root).collect()
    expected = run_sql(con, sql, **params)
    assert diff_rows(got, expected, ordered=ordered) is None


@pytest.mark.parametrize(
    "params",
    [
        dict(start_year=2009, end_year=2024, crime_type="Theft From Vehicle", n=3),
        dict(start_year=2020, end_year=2020, crime_type="Driver's Licence Offence", n=25),
        dict(start_year=2019, end_year=2010, crime_type="Assault", n=5),
        dict(start_year=2015, end_year=2016, crime_type="Méfait", n=1),
        dict(start_year=2009, end_year=2024, crime_type="Assault", n=1500),
        dict(start_year=2012, end_year=2014, crime_type="Assault", n=150_000),
    ],
)
def test_type_reports_other_parameters(spark, data_dir, params):
    root = os.path.join(data_dir, "sf0.01")
    con = duck_for_paths({t: f"{root}/{t}.parquet" for t in TABLES})
    for name in ("monthly_profile", "monthly_profile_by_year", "crime_hotspots",
                 "hotspot_candidates", "hotspot_markers", "crime_hotspots_any_spelling"):
        sql, _, ordered = CASES[name]
        kwargs = {k: v for k, v in params.items() if not name.startswith("monthly") or k != "n"}
        got = getattr(jobs, name)(spark, root, **kwargs).collect()
        assert diff_rows(got, run_sql(con, sql, **kwargs), ordered=ordered) is None, name
    for name in ("crime_rate_ranking", "crime_rate_ranking_with_ties", "yearly_rate_ranking",
                 "crime_hotspots_all_types"):
        sql, _, ordered = CASES[name]
        kwargs = dict(start_year=params["start_year"], end_year=params["end_year"], n=params["n"])
        got = getattr(jobs, name)(spark, root, **kwargs).collect()
        assert diff_rows(got, run_sql(con, sql, **kwargs), ordered=ordered) is None, name
