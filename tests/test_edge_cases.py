"""Reports on a small invented city whose answers were worked out by hand."""

import pytest

import edge_tables as E
from cityscope.plans import hotspots, markers, monthly, population, rates


@pytest.fixture()
def city(make_tables):
    return make_tables(E.INCIDENTS, E.POPULATION, E.COORDINATES)


def profile(df):
    return [(r.month, r.i_c) for r in df.collect()]


def test_monthly_profile_counts_records_and_fills_gaps(city):
    incidents, _, _ = city
    df = monthly.monthly_profile(incidents, 2015, 2016, "Assault")
    assert [c for _, c in profile(df)] == [3, 0, 2, 0, 2, 0, 0, 0, 0, 0, 0, 2]
    assert {r.crime_type for r in df.collect()} == {"Assault"}


def test_monthly_profile_sum(city):
    incidents, _, _ = city
    df = monthly.monthly_profile(incidents, 2015, 2016, "Assault", measure="sum")
    assert [c for _, c in profile(df)] == [220, 0, 98, 0, 2, 0, 0, 0, 0, 0, 0, 65]


def test_monthly_profile_keeps_out_of_range_month(city):
    incidents, _, _ = city
    rows = profile(monthly.monthly_profile(incidents, 2015, 2016, "Robbery"))
    assert [m for m, _ in rows] == list(range(1, 14))
    assert {m for m, c in rows if c == 1} == {2, 3, 4, 7, 13}


def test_monthly_profile_unknown_type_and_reversed_range(city):
    incidents, _, _ = city
    for df in (
        monthly.monthly_profile(incidents, 2015, 2016, "assault"),
        monthly.monthly_profile(incidents, 2016, 2015, "Assault"),
    ):
        assert profile(df) == [(m, 0) for m in range(1, 13)]


def test_monthly_profile_legacy_label(city):
    incidents, _, _ = city
    rows = monthly.monthly_profile(incidents, 2015, 2016, "Assault", fill_label="Homicide").collect()
    labels = {r.month: r.crime_type for r in rows}
    assert labels[1] == "Assault" and labels[8] == "Assault"
    assert labels[2] == "Homicide" and labels[11] == "Homicide"


def test_absent_months(city):
    incidents, _, _ = city
    got = sorted(r.month for r in monthly.absent_months(incidents, 2015, 2016, "Assault").collect())
    assert got == [2, 4, 6, 7, 9, 10, 11]


def sides(df):
    out = {"most": [], "least": []}
    for r in df.collect():
        out[r.side].append(r.neighbourhood_name)
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize(
    "n, most, least",
    [
        (1, ["ALDER"], ["DOGWOOD", "ELM"]),
        (2, ["ALDER", "BIRCH", "CEDAR"], ["DOGWOOD", "ELM"]),
        (3, ["ALDER", "BIRCH", "CEDAR"], ["BIRCH", "CEDAR", "DOGWOOD", "ELM"]),
        (99, ["ALDER", "BIRCH", "CEDAR", "DOGWOOD", "ELM"], ["ALDER", "BIRCH", "CEDAR", "DOGWOOD", "ELM"]),
        (0, [], []),
    ],
)
def test_population_extremes_keep_ties(city, n, most, least):
    _, pop, coords = city
    got = sides(population.population_extremes(pop, coords, n))
    assert got == {"most": most, "least": least}
    assert sides(population.population_extremes_by_union(pop, coords, n)) == got


def test_negative_n_is_rejected(city):
    incidents, pop, coords = city
    with pytest.raises(ValueError):
        population.population_extremes(pop, coords, -1)
    with pytest.raises(ValueError):
        hotspots.crime_hotspots(incidents, coords, 2015, 2016, "Assault", -1)
    with pytest.raises(ValueError):
        rates.crime_rate_ranking(incidents, pop, coords, 2015, 2016, -2)


def spots(df):
    return sorted((r.neighbourhood_name, r.total_incidents) for r in df.collect())


def test_hotspots_rank_before_locating(city):
    incidents, _, coords = city
    assert spots(hotspots.crime_hotspots(incidents, coords, 2015, 2016, "Assault", 2)) == [("ALDER", 120)]


def test_hotspots_tie_at_cut_and_zero_coordinates(city):
    incidents, _, coords = city
    df = hotspots.crime_hotspots(incidents, coords, 2015, 2016, "Assault", 4)
    assert spots(df) == [("ALDER", 120), ("BIRCH", 49), ("CEDAR", 49), ("IVY", 60)]
    marks = {r.neighbourhood_name: r for r in markers.hotspot_markers(df).collect()}
    assert {k: v.radius for k, v in marks.items()} == {"ALDER": 90.0, "IVY": 45.0, "BIRCH": 0.0, "CEDAR": 0.0}
    centre = {(r.center_latitude, r.center_longitude) for r in marks.values()}
    assert centre == {(40.125, -85.125)}
    assert marks["ALDER"].label == "ALDER <br> 120 "


def test_hotspots_null_total_ranks_last(city):
    incidents, _, coords = city
    df = hotspots.crime_hotspots(incidents, coords, 2015, 2016, "Assault", 8)
    assert spots(df) == sorted(
        [("ALDER", 120), ("IVY", 60), ("BIRCH", 49), ("CEDAR", 49), ("FIR", 5), ("DOGWOOD", 2), ("ELM", None)],
        key=lambda t: (t[0], t[1] or 0),
    )


def test_hotspot_candidates_places(city):
    incidents, _, _ = city
    got = {
        r.neighbourhood_name: r.place
        for r in hotspots.hotspot_candidates(incidents, 2015, 2016, "Assault", 4).collect()
    }
    assert got == {"ALDER": 1, "HAZEL": 2, "IVY": 3, "BIRCH": 4, "CEDAR": 4}


def ranking(df):
    return [(r.neighbourhood_name, r.crime_type, round(r.ratio, 6) if r.ratio is not None else None) for r in df.collect()]


def test_rate_ranking_cut_then_locate(city):
    incidents, pop, coords = city
    df = rates.crime_rate_ranking(incidents, pop, coords, 2015, 2016, 3)
    assert sorted(ranking(df)) == [("BIRCH", "Assault", 0.196), ("DOGWOOD", "Robbery", 0.4)]


def test_rate_ranking_all(city):
    incidents, pop, coords = city
    df = rates.crime_rate_ranking(incidents, pop, coords, 2015, 2016, 99)
    assert sorted(ranking(df), key=lambda t: t[0]) == [
        ("ALDER", "Assault", 0.15),
        ("BIRCH", "Assault", 0.196),
        ("CEDAR", "Assault", 0.098),
        ("DOGWOOD", "Robbery", 0.4),
        ("ELM", "Assault", None),
        ("IVY", "Assault", 0.03),
    ]


def test_rate_markers_label_and_radius(city):
    incidents, pop, coords = city
    df = markers.rate_markers(rates.crime_rate_ranking(incidents, pop, coords, 2015, 2016, 99))
    got = {r.neighbourhood_name: r for r in df.collect()}
    assert got["DOGWOOD"].label == "DOGWOOD <br> Robbery <br> 0.400000"
    assert got["DOGWOOD"].radius == pytest.approx(600.0)
    assert got["ELM"].label == "ELM <br> Assault <br> " and got["ELM"].radius is None
    assert got["ALDER"].zoom == 11 and got["ALDER"].center_latitude == 53.5444


def test_monthly_profile_by_year(city):
    incidents, _, _ = city
    rows = monthly.monthly_profile_by_year(incidents, 2015, 2016, "Assault").collect()
    assert len(rows) == 24
    got = {(r.year, r.month): r.i_c for r in rows if r.i_c}
    assert got == {(2015, 1): 1, (2015, 3): 1, (2015, 5): 1, (2015, 12): 2,
                   (2016, 1): 2, (2016, 3): 1, (2016, 5): 1}
    assert [(r.year, r.month) for r in rows][:3] == [(2015, 1), (2015, 2), (2015, 3)]
