"""Randomised checks: on small generated tables, the Spark plans and the
reference SQL agree for every parameter choice tried."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cityscope.operators.ranking import rank_all, top_n_with_places
from cityscope.plans import hotspots as H
from cityscope.plans import markers as K
from cityscope.plans import monthly as M
from cityscope.plans import population as P
from cityscope.plans import rates as R
from cityscope.schemas import COORDINATES, CRIME_INCIDENTS, POPULATION
from oracle import diff_rows, duck_for_frames, run_sql

NAMES = st.sampled_from(["A", "B", "C", "D", "a", " A", None])
TYPES = st.sampled_from(["X", "Y", "x", "Z'Q", None])

incident_rows = st.lists(
    st.tuples(
        NAMES,
        st.sampled_from([2014, 2015, 2016, None]),
        st.sampled_from([1, 2, 12, 0, 13, None]),
        TYPES,
        st.sampled_from([1, 2, 5, 50, 0, -3, None]),
    ),
    max_size=40,
)
population_rows = st.lists(
    st.tuples(NAMES, *[st.sampled_from([0, 1, 3, 10, -20, None])] * 3), max_size=10
)
coordinate_rows = st.lists(
    st.tuples(NAMES, st.sampled_from([0.0, 53.5, 53.25, None]), st.sampled_from([0.0, -113.5, None])),
    max_size=10,
)

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def tables(spark, inc, pop, coo):
    frames = (
        spark.createDataFrame(inc, CRIME_INCIDENTS),
        spark.createDataFrame(pop, POPULATION),
        spark.createDataFrame(coo, COORDINATES),
    )
    con = duck_for_frames({
        "crime_incidents": frames[0].toPandas(),
        "population": frames[1].toPandas(),
        "coordinates": frames[2].toPandas(),
    })
    for name, schema in (("crime_incidents", CRIME_INCIDENTS), ("population", POPULATION),
                         ("coordinates", COORDINATES)):
        casts = ", ".join(
            f"CAST({f.name} AS {'VARCHAR' if f.dataType.simpleString() == 'string' else f.dataType.simpleString().upper()}) AS {f.name}"
            for f in schema.fields
        )
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT {casts} FROM _{name}_frame")
    return frames, con


def check(df, con, sql, ordered=False, **params):
    assert diff_rows(df.collect(), run_sql(con, sql, **params), ordered=ordered) is None


@SETTINGS
@given(inc=incident_rows, coo=coordinate_rows, n=st.integers(0, 5), ctype=TYPES.filter(lambda t: t is not None))
def test_hotspots(spark, inc, coo, n, ctype):
    (incidents, _, coords), con = tables(spark, inc, [], coo)
    p = dict(start_year=2015, end_year=2016, crime_type=ctype, n=n)
    check(H.crime_hotspots(incidents, coords, 2015, 2016, ctype, n), con, H.CRIME_HOTSPOTS_SQL, **p)
    check(H.hotspot_candidates(incidents, 2015, 2016, ctype, n), con, H.HOTSPOT_CANDIDATES_SQL, **p)
    check(H.crime_hotspots_all_types(incidents, coords, 2015, 2016, n), con,
          H.CRIME_HOTSPOTS_ALL_TYPES_SQL, start_year=2015, end_year=2016, n=n)
    spots = H.crime_hotspots(incidents, coords, 2015, 2016, ctype, n)
    check(K.hotspot_markers(spots, limit=5), con, K.HOTSPOT_MARKERS_MAP_LIMIT_SQL, **p)


@SETTINGS
@given(inc=incident_rows, ctype=TYPES.filter(lambda t: t is not None))
def test_monthly(spark, inc, ctype):
    (incidents, _, _), con = tables(spark, inc, [], [])
    p = dict(start_year=2014, end_year=2015, crime_type=ctype)
    check(M.monthly_profile(incidents, 2014, 2015, ctype), con, M.MONTHLY_PROFILE_SQL, ordered=True, **p)
    check(M.monthly_profile(incidents, 2014, 2015, ctype, measure="sum"), con,
          M.MONTHLY_PROFILE_SUM_SQL, ordered=True, **p)
    check(M.monthly_profile_all_types(incidents, 2014, 2015), con, M.MONTHLY_PROFILE_ALL_TYPES_SQL,
          start_year=2014, end_year=2015)
    check(M.absent_months(incidents, 2014, 2015, ctype), con, M.ABSENT_MONTHS_SQL, **p)


@SETTINGS
@given(inc=incident_rows, pop=population_rows, coo=coordinate_rows, n=st.integers(0, 5))
def test_rates(spark, inc, pop, coo, n):
    (incidents, population, coords), con = tables(spark, inc, pop, coo)
    y = dict(start_year=2014, end_year=2016)
    check(R.crime_rate_ranking(incidents, population, coords, 2014, 2016, n), con,
          R.CRIME_RATE_RANKING_SQL, n=n, **y)
    check(R.dominant_crime_type(incidents, 2014, 2016), con, R.DOMINANT_CRIME_TYPE_SQL, **y)
    check(R.yearly_rate_ranking(incidents, population, coords, 2014, 2016, n), con,
          R.YEARLY_RATE_RANKING_SQL, n=n, **y)
    ranking = R.crime_rate_ranking(incidents, population, coords, 2014, 2016, n)
    check(K.rate_markers(ranking, limit=5), con, K.RATE_MARKERS_MAP_LIMIT_SQL, n=n, **y)


@SETTINGS
@given(pop=population_rows, coo=coordinate_rows, n=st.integers(0, 6))
def test_population(spark, pop, coo, n):
    (_, population, coords), con = tables(spark, [], pop, coo)
    check(P.population_extremes(population, coords, n), con, P.POPULATION_EXTREMES_SQL, n=n)
    check(P.population_ranks(population, coords), con, P.POPULATION_RANKS_SQL)
    extremes = P.population_extremes(population, coords, n)
    check(K.population_markers(extremes, limit=n), con, K.POPULATION_MARKERS_MAP_LIMIT_SQL, n=n)


@SETTINGS
@given(values=st.lists(st.integers(-40, 40), max_size=30), bits=st.integers(0, 4))
def test_rank_all_matches_sql_rank(spark, values, bits):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = rank_all(df, "v", most="most", least="least", bucket_bits=bits).select("v", "most", "least")
    expected = [
        (v, 1 + sum(w > v for w in values), 1 + sum(w < v for w in values)) for v in values
    ]
    assert diff_rows(got.collect(), expected) is None


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=25), n=st.integers(1, 8),
       large=st.booleans())
def test_places_match_rank_with_nulls_last(spark, values, n, large):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = top_n_with_places(df, "v", n, large=large).select("id", "v", "place")

    def place(v):
        if v is None:
            return 1 + sum(w is not None for w in values)
        return 1 + sum(w is not None and w > v for w in values)

    expected = [(i, v, place(v)) for i, v in enumerate(values) if place(v) <= n]
    assert diff_rows(got.collect(), expected) is None


def test_negative_n_raises_before_anything_runs(spark):
    df = spark.createDataFrame([(1,)], "v long")
    with pytest.raises(ValueError):
        top_n_with_places(df, "v", -1)


def _stored_as(kind, value):
    """How a value may arrive from SQLite for a declared integer column."""
    return {"int": value, "real": float(value), "text": str(value)}[kind]


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.one_of(st.none(), st.text(max_size=6)),
            st.one_of(st.none(), st.integers(-5, 5)),
            st.sampled_from(["int", "real", "text"]),
            st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32)),
        ),
        max_size=30,
    ),
    parts=st.integers(1, 5),
)
def test_sqlite_round_trip(spark, tmp_path_factory, rows, parts):
    import sqlite3

    from cityscope.sources.database import read_database_table

    db = str(tmp_path_factory.mktemp("db") / "city.db")
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE coordinates (neighbourhood_name TEXT, latitude REAL, longitude REAL)")
    # Columns without a declared type keep each value's own storage class.
    con.execute("CREATE TABLE population (neighbourhood_name, canadian_citizen, "
                "non_canadian_citizen, no_response)")
    con.executemany(
        "INSERT INTO population VALUES (?, ?, ?, ?)",
        [(name, None if v is None else _stored_as(kind, v), v, None) for name, v, kind, _ in rows],
    )
    con.executemany(
        "INSERT INTO coordinates VALUES (?, ?, ?)", [(name, f, f) for name, _, _, f in rows]
    )
    con.commit()
    con.close()
    got = read_database_table(spark, db, "population", parts).collect()
    assert diff_rows(got, [(name, v, v, None) for name, v, _, _ in rows]) is None
    got = read_database_table(spark, db, "coordinates", parts).collect()
    assert diff_rows(got, [(name, f, f) for name, _, _, f in rows]) is None
