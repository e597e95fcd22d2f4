"""Operators checked against brute-force answers computed in plain Python."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cityscope.operators.aggregates import first_by_order
from cityscope.operators.joins import flag_presence, missing_keys
from cityscope.operators.ranking import (
    n_with_ties,
    top_n_exact,
    top_n_per_group_exact,
    top_n_per_group_with_ties,
    top_n_with_places,
)
from cityscope.operators.sets import with_domain_keys
from oracle import diff_rows

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(-4, 4)), max_size=20)


def beaten_by(v, others, descending):
    if v is None:
        return sum(w is not None for w in others)
    return sum(w is not None and (w > v if descending else w < v) for w in others)


@SETTINGS
@given(vals=values, n=st.integers(0, 7), descending=st.booleans(), large=st.booleans())
def test_n_with_ties(spark, vals, n, descending, large):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    got = n_with_ties(df, "v", n, descending, large=large).collect()
    expected = [(i, v) for i, v in enumerate(vals) if beaten_by(v, vals, descending) < n]
    assert diff_rows(got, expected) is None


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["g", "h", None]), st.one_of(st.none(), st.integers(0, 3))),
                     max_size=20), n=st.integers(0, 4), salted=st.booleans())
def test_per_group_cuts(spark, rows, n, salted):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v long")
    got = top_n_per_group_with_ties(df, ["g"], "v", n, salted=salted).collect()
    expected = []
    for i, (g, v) in enumerate(rows):
        group = [w for h, w in rows if h == g]
        place = 1 + beaten_by(v, group, True)
        if place <= n:
            expected.append((i, g, v, place))
    assert diff_rows(got, expected) is None

    exact = top_n_per_group_exact(
        df, ["g"], [F.desc_nulls_last("v"), F.asc("id")], n, salted=salted
    ).collect()
    by_group = {}
    for i, (g, v) in sorted(enumerate(rows), key=lambda t: (t[1][1] is None, -(t[1][1] or 0), t[0])):
        by_group.setdefault(g, []).append((i, g, v))
    expected_exact = [r for group in by_group.values() for r in group[:n]]
    assert diff_rows(exact, expected_exact) is None


def test_top_n_exact_cuts_through_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, None)], "id long, v long")
    got = top_n_exact(df, [F.desc_nulls_last("v"), F.asc("id")], 2).collect()
    assert [r.id for r in got] == [1, 2]


def test_first_by_order_nulls_last_and_ties(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 3, "z"), ("a", 3, "y"), ("b", None, "q"), ("b", None, None)],
        "k string, s long, t string",
    )
    got = first_by_order(df, ["k"], [("s", True), ("t", False)], [("t", "pick")],
                         also=[F.count(F.lit(1)).alias("rows")]).collect()
    assert sorted(map(tuple, got)) == [("a", 3, "y"), ("b", 2, "q")]


def test_domain_keys_and_missing_keys(spark):
    domain = spark.range(1, 4).select(F.col("id").cast("int").alias("m"))
    df = spark.createDataFrame([(2, 10), (2, None), (7, 1), (None, 4)], "m int, v long")
    filled = with_domain_keys(df, domain, "m", {"v": None})
    sums = {r.m: r.c for r in filled.groupBy("m").agg(F.count("v").alias("c")).collect()}
    assert sums == {1: 0, 2: 1, 3: 0, 7: 1, None: 1}
    assert sorted(r.m for r in missing_keys(domain, df, "m").collect()) == [1, 3]


def test_flag_presence_never_multiplies(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    got = sorted((r.k or "", r.seen) for r in flag_presence(left, right, "k", "seen").collect())
    assert got == [("", False), ("a", True), ("b", False)]


@SETTINGS
@given(vals=values, n=st.integers(0, 7))
def test_exact_cut_is_within_the_tie_keeping_cut(spark, vals, n):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    exact = {r.id for r in top_n_exact(df, [F.desc_nulls_last("v"), F.asc("id")], n).collect()}
    ties = {r.id for r in n_with_ties(df, "v", n).collect()}
    assert exact <= ties and len(exact) == min(n, len(vals))


@SETTINGS
@given(months=st.lists(st.one_of(st.none(), st.integers(-1, 14)), max_size=15))
def test_monthly_profile_covers_the_calendar(spark, months):
    from cityscope.plans.monthly import monthly_profile
    from cityscope.schemas import CRIME_INCIDENTS

    incidents = spark.createDataFrame([("A", 2015, m, "X", 1) for m in months], CRIME_INCIDENTS)
    got = [r.month for r in monthly_profile(incidents, 2015, 2015, "X").collect()]
    assert set(range(1, 13)) <= set(got)
    assert set(got) == set(range(1, 13)) | set(months)
    assert got == sorted(m for m in got if m is not None) + [None] * got.count(None)


@pytest.mark.parametrize("n", [1, 7, 30, 59, 60, 100])
def test_large_cuts_on_ratios_with_many_ties(spark, n):
    rows = [(i, [0.5, 1 / 3, 0.5, None, 0.1][i % 5]) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, v double")
    place = {i: 1 + sum(1 for _, w in rows if w is not None and (v is None or w > v)) for i, v in rows}
    ranked = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    exact = top_n_exact(df, [F.desc_nulls_last("v"), F.asc("id")], n, large=True)
    assert {r.id for r in exact.collect()} == {i for i, _ in ranked[:n]}
    ties = top_n_with_places(df, "v", n, large=True).collect()
    assert {r.id: r.place for r in ties} == {i: p for i, p in place.items() if p <= n}
