"""Runnable jobs: each reads the input tables under a folder and returns one
report as a DataFrame.

Every job takes the Spark session and the folder holding the tables
(``crime_incidents``, ``population``, ``coordinates``, either raw as
``<name>.parquet`` or as ingested typed tables ``<name>/``), plus the
report's parameters with the defaults below.
Report sizes and year ranges are checked before any table is read. The ingest
jobs write typed tables and return them as stored. The report jobs -- the
monthly profiles, the three rankings and their marker tables -- save each
result as a new numbered run (under ``runs``, by default the shared folder)
and return the stored rows; ``save=False`` returns the lazy plan instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.operators.filters import check_year_range
from cityscope.operators.ranking import check_n
from cityscope.plans import corrections as correction_plans
from cityscope.plans import cube as cube_plans
from cityscope.plans import deliveries as delivery_plans
from cityscope.plans import districts as district_plans
from cityscope.plans import history as history_plans
from cityscope.plans import hotspots as hotspot_plans
from cityscope.plans import levels as level_plans
from cityscope.plans import markers as marker_plans
from cityscope.plans import monthly as monthly_plans
from cityscope.plans import nearest as nearest_plans
from cityscope.plans import population as population_plans
from cityscope.plans import quality as quality_plans
from cityscope.plans import quantiles as quantile_plans
from cityscope.plans import rates as rate_plans
from cityscope.plans import silences as silence_plans
from cityscope.plans import smoothing as smoothing_plans
from cityscope.plans import surroundings as surrounding_plans
from cityscope.plans import together as together_plans
from cityscope.plans import unusual as unusual_plans
from cityscope.schemas import CRIME_DELIVERIES, TABLE_SCHEMAS
from cityscope.session import shared_folder
from cityscope.sinks import read_run, save_run
from cityscope.sources.database import ingest_database_file as ingest_database
from cityscope.sources.ingest import ingest_table, read_stored
from cityscope.sources.tables import scan_table

START_YEAR = 2012
END_YEAR = 2018
CRIME_TYPE = "Assault"
N = 10
# Reports across neighbourhood borders and alerts cover every recorded year.
FIRST_YEAR = 2009
LAST_YEAR = 2024
# Legacy map layers drew at most this many hotspot and crime-rate markers.
MAP_LIMIT = 5


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``: the ingested table ``<name>/`` if there is
    one, otherwise the raw ``<name>.parquet``."""
    stored = f"{root.rstrip('/')}/{name}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return read_stored(spark, stored, TABLE_SCHEMAS[name])
    return scan_table(spark, f"{stored}.parquet", TABLE_SCHEMAS[name])


def read_incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "crime_incidents")


def read_population(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "population")


def read_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "coordinates")


def _years(start_year: int, end_year: int) -> None:
    check_year_range(start_year, end_year)


def _publish(
    spark: SparkSession,
    report: str,
    df: DataFrame,
    save: bool,
    runs: str | None,
    order: list[Column] | None = None,
) -> DataFrame:
    """Save ``df`` as a new numbered run of ``report`` and return the stored
    rows (in ``order`` when the report's rows are ordered); with ``save``
    false, return ``df`` itself."""
    if not save:
        return df
    path = save_run(df, runs or f"{shared_folder(spark)}/cityscope/runs", report)
    stored = read_run(spark, path)
    return stored.orderBy(*order) if order else stored


def _by_month() -> list[Column]:
    return [F.asc_nulls_last("month")]


# ---------------------------------------------------------------- ingest


def _ingest(spark: SparkSession, root: str, name: str, target: str | None) -> DataFrame:
    target = target or f"{shared_folder(spark)}/cityscope/tables/{name}"
    return ingest_table(spark, name, f"{root.rstrip('/')}/{name}.parquet", target)


def ingest_crime_incidents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the crime records as a typed table partitioned by year."""
    return _ingest(spark, root, "crime_incidents", target)


def ingest_population(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the census table as a typed table."""
    return _ingest(spark, root, "population", target)


def ingest_coordinates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the location table as a typed table."""
    return _ingest(spark, root, "coordinates", target)


def ingest_database_file(
    spark: SparkSession, root: str, target: str | None = None, partitions: int = 64
) -> DataFrame:
    """Read the three tables from the SQLite database file ``root`` in
    parallel, store them as typed tables under ``target`` and return the
    stored crime records."""
    target = target or f"{shared_folder(spark)}/cityscope/tables"
    return ingest_database(spark, root, target, partitions)["crime_incidents"]


# ---------------------------------------------------------------- monthly


def monthly_profile(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
    *,
    save: bool = True,
    runs: str | None = None,
) -> DataFrame:
    """Records of one type per calendar month, gaps filled with 0."""
    _years(start_year, end_year)
    df = monthly_plans.monthly_profile(
        read_incidents(spark, root), start_year, end_year, crime_type
    )
    return _publish(spark, "monthly_profile", df, save, runs, _by_month())


def monthly_profile_sum(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
    *,
    save: bool = True,
    runs: str | None = None,
) -> DataFrame:
    """Incidents of one type per calendar month, gaps filled with 0."""
    _years(start_year, end_year)
    df = monthly_plans.monthly_profile(
        read_incidents(spark, root), start_year, end_year, crime_type, measure="sum"
    )
    return _publish(spark, "monthly_profile_sum", df, save, runs, _by_month())


def monthly_profile_legacy_label(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
    *,
    save: bool = True,
    runs: str | None = None,
) -> DataFrame:
    """The record profile with filled months labelled ``Homicide``, as the
    legacy chart labelled them."""
    _years(start_year, end_year)
    df = monthly_plans.monthly_profile(
        read_incidents(spark, root), start_year, end_year, crime_type, fill_label="Homicide"
    )
    return _publish(spark, "monthly_profile_legacy_label", df, save, runs, _by_month())


def monthly_profile_by_year(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
) -> DataFrame:
    """Records of one type per year and calendar month, gaps filled with 0."""
    _years(start_year, end_year)
    return monthly_plans.monthly_profile_by_year(
        read_incidents(spark, root), start_year, end_year, crime_type
    )


def type_month_counts(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
) -> DataFrame:
    """Records and incidents of one type per month value present."""
    _years(start_year, end_year)
    return monthly_plans.type_month_counts(
        read_incidents(spark, root), start_year, end_year, crime_type
    )


def absent_months(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
) -> DataFrame:
    """Calendar months without a record of the type."""
    _years(start_year, end_year)
    return monthly_plans.absent_months(
        read_incidents(spark, root), start_year, end_year, crime_type
    )


def incident_rows_for_type(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
) -> DataFrame:
    """The raw records of one type in the range."""
    _years(start_year, end_year)
    return monthly_plans.incident_rows_for_type(
        read_incidents(spark, root), start_year, end_year, crime_type
    )


def monthly_profile_all_types(
    spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """The filled record profile of every crime type."""
    _years(start_year, end_year)
    return monthly_plans.monthly_profile_all_types(
        read_incidents(spark, root), start_year, end_year
    )


# ---------------------------------------------------------------- population


def census_totals(spark: SparkSession, root: str) -> DataFrame:
    """Resident total of every census row."""
    return population_plans.census_totals(read_population(spark, root))


def resident_population(spark: SparkSession, root: str) -> DataFrame:
    """One resident count per neighbourhood."""
    return population_plans.resident_population(read_population(spark, root))


def located_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Location rows with both coordinates known."""
    return population_plans.located_coordinates(read_coordinates(spark, root))


def located_population(spark: SparkSession, root: str) -> DataFrame:
    """Inhabited, located census rows: the population ranking's candidates."""
    return population_plans.located_population(
        read_population(spark, root), read_coordinates(spark, root)
    )


def population_extremes(
    spark: SparkSession, root: str, n: int = N, *, save: bool = True, runs: str | None = None
) -> DataFrame:
    """The ``n`` most and least populous neighbourhoods, ties kept."""
    check_n(n)
    df = population_plans.population_extremes(
        read_population(spark, root), read_coordinates(spark, root), n
    )
    return _publish(spark, "population_extremes", df, save, runs)


def population_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Both population ranks of every candidate."""
    return population_plans.population_ranks(
        read_population(spark, root), read_coordinates(spark, root)
    )


def population_markers(
    spark: SparkSession, root: str, n: int = N, *, save: bool = True, runs: str | None = None
) -> DataFrame:
    """Marker table of the population extremes, every row drawn."""
    extremes = population_extremes(spark, root, n, save=False)
    df = marker_plans.population_markers(extremes)
    return _publish(spark, "population_markers", df, save, runs)


def population_markers_map_limit(
    spark: SparkSession, root: str, n: int = N, *, save: bool = True, runs: str | None = None
) -> DataFrame:
    """Marker table of the population extremes, ``n`` per side."""
    extremes = population_extremes(spark, root, n, save=False)
    df = marker_plans.population_markers(extremes, limit=n)
    return _publish(spark, "population_markers_map_limit", df, save, runs)


# ---------------------------------------------------------------- hotspots


def type_incident_totals(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
) -> DataFrame:
    """Incidents of one type per neighbourhood."""
    _years(start_year, end_year)
    return hotspot_plans.type_incident_totals(
        read_incidents(spark, root), start_year, end_year, crime_type
    )


def hotspot_candidates(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
    n: int = N,
) -> DataFrame:
    """The tie-keeping top ``n`` by incidents of one type, with places."""
    check_n(n)
    _years(start_year, end_year)
    return hotspot_plans.hotspot_candidates(
        read_incidents(spark, root), start_year, end_year, crime_type, n
    )


def crime_hotspots(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
    n: int = N,
    *,
    save: bool = True,
    runs: str | None = None,
) -> DataFrame:
    """The located top ``n`` neighbourhoods by incidents of one type."""
    check_n(n)
    _years(start_year, end_year)
    df = hotspot_plans.crime_hotspots(
        read_incidents(spark, root), read_coordinates(spark, root), start_year, end_year,
        crime_type, n,
    )
    return _publish(spark, "crime_hotspots", df, save, runs)


def crime_hotspots_any_spelling(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
    n: int = N,
) -> DataFrame:
    """The located hotspots pooled over every spelling of a crime type."""
    check_n(n)
    _years(start_year, end_year)
    return hotspot_plans.crime_hotspots_any_spelling(
        read_incidents(spark, root), read_coordinates(spark, root), start_year, end_year,
        crime_type, n,
    )


def hotspot_centroid(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
    n: int = N,
) -> DataFrame:
    """The mean position of the located hotspots."""
    return hotspot_plans.hotspot_centroid(
        crime_hotspots(spark, root, start_year, end_year, crime_type, n, save=False)
    )


def hotspot_markers(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
    n: int = N,
    *,
    save: bool = True,
    runs: str | None = None,
) -> DataFrame:
    """Marker table of the located hotspots, every row drawn."""
    df = marker_plans.hotspot_markers(
        crime_hotspots(spark, root, start_year, end_year, crime_type, n, save=False)
    )
    return _publish(spark, "hotspot_markers", df, save, runs)


def hotspot_markers_map_limit(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    crime_type: str = CRIME_TYPE,
    n: int = N,
    *,
    save: bool = True,
    runs: str | None = None,
) -> DataFrame:
    """Marker table of the first five located hotspots."""
    df = marker_plans.hotspot_markers(
        crime_hotspots(spark, root, start_year, end_year, crime_type, n, save=False),
        limit=MAP_LIMIT,
    )
    return _publish(spark, "hotspot_markers_map_limit", df, save, runs)


def crime_hotspots_all_types(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    n: int = N,
) -> DataFrame:
    """The located top ``n`` hotspots of every crime type."""
    check_n(n)
    _years(start_year, end_year)
    return hotspot_plans.crime_hotspots_all_types(
        read_incidents(spark, root), read_coordinates(spark, root), start_year, end_year, n
    )


# ---------------------------------------------------------------- rates


def neighbourhood_incident_totals(
    spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Incidents of all types per neighbourhood."""
    _years(start_year, end_year)
    return rate_plans.neighbourhood_incident_totals(
        read_incidents(spark, root), start_year, end_year
    )


def neighbourhood_type_totals(
    spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Incidents per neighbourhood and crime type."""
    _years(start_year, end_year)
    return rate_plans.neighbourhood_type_totals(read_incidents(spark, root), start_year, end_year)


def dominant_crime_type(
    spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """The crime type with the most incidents per neighbourhood."""
    _years(start_year, end_year)
    return rate_plans.dominant_crime_type(read_incidents(spark, root), start_year, end_year)


def per_capita_rates(
    spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Incidents per resident of every neighbourhood, unranked."""
    _years(start_year, end_year)
    return rate_plans.per_capita_rates(
        read_incidents(spark, root), read_population(spark, root), start_year, end_year
    )


def rate_candidates(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    n: int = N,
) -> DataFrame:
    """The first ``n`` neighbourhoods by incidents per resident."""
    check_n(n)
    _years(start_year, end_year)
    return rate_plans.rate_candidates(
        read_incidents(spark, root), read_population(spark, root), start_year, end_year, n
    )


def crime_rate_ranking(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    n: int = N,
    *,
    save: bool = True,
    runs: str | None = None,
) -> DataFrame:
    """The located first ``n`` neighbourhoods by incidents per resident."""
    check_n(n)
    _years(start_year, end_year)
    df = rate_plans.crime_rate_ranking(
        read_incidents(spark, root), read_population(spark, root), read_coordinates(spark, root),
        start_year, end_year, n,
    )
    return _publish(spark, "crime_rate_ranking", df, save, runs)


def crime_rate_ranking_with_ties(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    n: int = N,
) -> DataFrame:
    """The crime-rate ranking keeping every name tied with the n-th ratio."""
    check_n(n)
    _years(start_year, end_year)
    return rate_plans.crime_rate_ranking_with_ties(
        read_incidents(spark, root), read_population(spark, root), read_coordinates(spark, root),
        start_year, end_year, n,
    )


def rate_markers(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    n: int = N,
    *,
    save: bool = True,
    runs: str | None = None,
) -> DataFrame:
    """Marker table of the crime-rate ranking, every row drawn."""
    ranking = crime_rate_ranking(spark, root, start_year, end_year, n, save=False)
    return _publish(spark, "rate_markers", marker_plans.rate_markers(ranking), save, runs)


def rate_markers_map_limit(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    n: int = N,
    *,
    save: bool = True,
    runs: str | None = None,
) -> DataFrame:
    """Marker table of the first five rows of the crime-rate ranking."""
    ranking = crime_rate_ranking(spark, root, start_year, end_year, n, save=False)
    df = marker_plans.rate_markers(ranking, limit=MAP_LIMIT)
    return _publish(spark, "rate_markers_map_limit", df, save, runs)


def neighbourhood_crime_profile(
    spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Ratio and dominant type of every located neighbourhood."""
    _years(start_year, end_year)
    return rate_plans.neighbourhood_crime_profile(
        read_incidents(spark, root), read_population(spark, root), read_coordinates(spark, root),
        start_year, end_year,
    )


def yearly_rate_ranking(
    spark: SparkSession,
    root: str,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    n: int = N,
) -> DataFrame:
    """The crime-rate ranking of each single year in the range."""
    check_n(n)
    _years(start_year, end_year)
    return rate_plans.yearly_rate_ranking(
        read_incidents(spark, root), read_population(spark, root), read_coordinates(spark, root),
        start_year, end_year, n,
    )


# ---------------------------------------------------------------- data checks


def crime_type_totals(
    spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Records and incidents per crime-type value."""
    _years(start_year, end_year)
    return quality_plans.crime_type_totals(read_incidents(spark, root), start_year, end_year)


def unmatched_crime_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """Crime names without census or location rows."""
    return quality_plans.unmatched_crime_neighbourhoods(
        read_incidents(spark, root), read_population(spark, root), read_coordinates(spark, root)
    )


def duplicate_neighbourhood_keys(spark: SparkSession, root: str) -> DataFrame:
    """Names repeated in the census or location table."""
    return quality_plans.duplicate_neighbourhood_keys(
        read_population(spark, root), read_coordinates(spark, root)
    )


def name_spelling_matches(spark: SparkSession, root: str) -> DataFrame:
    """Crime names that match a census or location name only after
    normalising spelling."""
    return quality_plans.name_spelling_matches(
        read_incidents(spark, root), read_population(spark, root), read_coordinates(spark, root)
    )


def crime_type_spellings(
    spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Crime-type values grouped by spelling key."""
    _years(start_year, end_year)
    return quality_plans.crime_type_spellings(read_incidents(spark, root), start_year, end_year)


def neighbourhood_name_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Census names that misspelt names of the other tables most likely mean."""
    sources = [read_incidents(spark, root), read_coordinates(spark, root), read_deliveries(spark, root)]
    return correction_plans.neighbourhood_name_corrections(sources, read_population(spark, root))


# ---------------------------------------------------------------- surroundings


def hotspot_areas(
    spark: SparkSession,
    root: str,
    crime_type: str = CRIME_TYPE,
    start_year: int = FIRST_YEAR,
    end_year: int = LAST_YEAR,
    min_incidents: int = 500,
    distance_km: float = 2,
) -> DataFrame:
    """Adjoining hotspots of a crime type joined into areas."""
    return surrounding_plans.hotspot_areas(
        read_incidents(spark, root), read_coordinates(spark, root), crime_type, start_year, end_year,
        min_incidents, distance_km,
    )


def surrounding_crime_rate(
    spark: SparkSession, root: str, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR, radius_km: float = 2
) -> DataFrame:
    """Incidents per resident around every located neighbourhood."""
    return surrounding_plans.surrounding_crime_rate(
        read_incidents(spark, root), read_population(spark, root), read_coordinates(spark, root),
        start_year, end_year, radius_km,
    )


def incident_map_tiles(
    spark: SparkSession, root: str, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR
) -> DataFrame:
    """Incidents per map tile at every zoom level, for a heat map."""
    return surrounding_plans.incident_map_tiles(
        read_incidents(spark, root), read_coordinates(spark, root), start_year, end_year
    )


def unusual_months(
    spark: SparkSession, root: str, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR, threshold: float = 3
) -> DataFrame:
    """Months with far more incidents than a neighbourhood usually has."""
    _years(start_year, end_year)
    return unusual_plans.unusual_months(read_incidents(spark, root), start_year, end_year, threshold)


def level_changes(
    spark: SparkSession, root: str, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR, min_months: int = 12
) -> DataFrame:
    """Months from which a neighbourhood's incidents stay higher or lower."""
    _years(start_year, end_year)
    return level_plans.level_changes(read_incidents(spark, root), start_year, end_year, min_months)


def smoothed_crime_rates(
    spark: SparkSession, root: str, start_year: int = LAST_YEAR, end_year: int = LAST_YEAR
) -> DataFrame:
    """Incidents per resident, corrected for chance."""
    _years(start_year, end_year)
    return smoothing_plans.smoothed_crime_rates(
        read_incidents(spark, root), read_population(spark, root), start_year, end_year
    )


def incident_cube(spark: SparkSession, root: str) -> DataFrame:
    """Incidents by year, month and type with all subtotals."""
    return cube_plans.incident_cube(read_incidents(spark, root))


def count_quantiles(
    spark: SparkSession,
    root: str,
    first: tuple[int, int] = (2020, 3),
    last: tuple[int, int] = (2022, 8),
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    target: str | None = None,
) -> DataFrame:
    """Typical and extreme counts of each crime type between two months. The
    monthly summaries go to the new folder ``target``, from which
    ``quantiles.count_quantiles`` answers any other range."""
    target = target or f"{shared_folder(spark)}/cityscope/month_summaries/{uuid.uuid4().hex}"
    quantile_plans.write_summaries(quantile_plans.month_summaries(read_incidents(spark, root)), target)
    return quantile_plans.count_quantiles(spark, target, first, last, quantiles)


def types_rising_together(
    spark: SparkSession, root: str, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR, min_share: float = 0.0002
) -> DataFrame:
    """Crime types that peak in the same neighbourhoods and months."""
    _years(start_year, end_year)
    return together_plans.types_rising_together(read_incidents(spark, root), start_year, end_year, min_share)


def nearest_neighbourhoods(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The nearest other neighbourhoods of each one, at any distance."""
    return nearest_plans.nearest_neighbourhoods(read_coordinates(spark, root), k)


def patrol_districts(
    spark: SparkSession, root: str, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR, districts: int = 50
) -> DataFrame:
    """Compact districts with nearly the same number of incidents each."""
    _years(start_year, end_year)
    return district_plans.patrol_districts(
        read_incidents(spark, root), read_coordinates(spark, root), start_year, end_year, districts
    )


# ---------------------------------------------------------------- delivery feed


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, f"{root.rstrip('/')}/crime_deliveries.parquet", CRIME_DELIVERIES)


def crime_record_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every version of each delivered record, stored in the new folder
    ``target``; ``records_as_of`` reads any night's table from there."""
    target = target or f"{shared_folder(spark)}/cityscope/crime_record_history/{uuid.uuid4().hex}"
    return history_plans.write_history(history_plans.crime_record_history(read_deliveries(spark, root)), target)


def current_crime_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every record of the delivery feed in its latest version. Name a
    ``target`` to go on with the table there; without one, a new table is
    made from the whole feed."""
    target = target or f"{shared_folder(spark)}/cityscope/current_crime_records/{uuid.uuid4().hex}"
    # A stream takes a pattern or a folder, not the path of one file.
    return delivery_plans.update_current_records(spark, f"{root.rstrip('/')}/crime_deliveries*.parquet", target)


def expected_month_records(spark: SparkSession, root: str) -> DataFrame:
    """Records per month, and how many to expect once late ones have arrived."""
    return delivery_plans.expected_month_records(read_deliveries(spark, root))


def overdue_deliveries(spark: SparkSession, root: str, days: int = 90, target: str | None = None) -> DataFrame:
    """Neighbourhoods silent for more than ``days`` days, and since when. Name a
    ``target`` to go on with the table there; without one, a new table is made
    from the whole feed."""
    target = target or f"{shared_folder(spark)}/cityscope/overdue_deliveries/{uuid.uuid4().hex}"
    return silence_plans.update_silences(spark, f"{root.rstrip('/')}/crime_deliveries*.parquet", target, days)
