"""Rules the reports share: exact matching, NULLs, duplicates and ties."""

import pytest

from cityscope.functions.expressions import fixed_decimals, floor_div, spelling_key, stepped_radius
from cityscope.plans import hotspots, markers, monthly, population, quality, rates


def test_crime_type_is_a_literal_quotes_included(make_tables):
    # Invented records for the test.
    incidents, _, _ = make_tables(
        incidents=[
            ("A", 2015, 1, "Driver's Licence Offence", 3),
            ("A", 2015, 2, "Driver's Licence Offence' OR '1'='1", 4),
            ("A", 2015, 3, "Other", 5),
        ]
    )
    got = monthly.type_month_counts(incidents, 2015, 2015, "Driver's Licence Offence").collect()
    assert [(r.month, r.records, r.incidents) for r in got] == [(1, 1, 3)]


def test_names_and_types_compare_exactly(make_tables):
    incidents, _, coords = make_tables(
        incidents=[
            ("ALDER", 2015, 1, "Assault", 5),
            ("Alder", 2015, 1, "Assault", 7),
            (" ALDER", 2015, 1, "Assault", 9),
            ("ALDER", 2015, 1, "ASSAULT", 11),
            ("ALDER", 2015, 1, "Assault ", 13),
        ],
        coordinates=[("ALDER", 1.0, 2.0)],
    )
    totals = {r.neighbourhood_name: r.total_incidents
              for r in hotspots.type_incident_totals(incidents, 2015, 2015, "Assault").collect()}
    assert totals == {"ALDER": 5, "Alder": 7, " ALDER": 9}
    spots = hotspots.crime_hotspots(incidents, coords, 2015, 2015, "Assault", 1).collect()
    assert spots == []  # " ALDER" wins and has no location row


def test_null_names_group_but_never_join(make_tables):
    incidents, pop, coords = make_tables(
        incidents=[(None, 2015, 1, "Assault", 50), (None, 2015, 2, "Assault", 50), ("B", 2015, 1, "Assault", 1)],
        population=[(None, 10, 0, 0), ("B", 10, 0, 0)],
        coordinates=[(None, 1.0, 1.0), ("B", 2.0, 2.0)],
    )
    totals = {r.neighbourhood_name: r.total_incidents
              for r in hotspots.type_incident_totals(incidents, 2015, 2015, "Assault").collect()}
    assert totals == {None: 100, "B": 1}
    assert hotspots.crime_hotspots(incidents, coords, 2015, 2015, "Assault", 1).collect() == []
    assert [r.neighbourhood_name for r in rates.per_capita_rates(incidents, pop, 2015, 2015).collect()] == ["B"]
    unmatched = quality.unmatched_crime_neighbourhoods(incidents, pop, coords).collect()
    assert [(r.neighbourhood_name, r.has_population, r.has_coordinates, r.records) for r in unmatched] == [
        (None, False, False, 2)
    ]


def test_duplicate_names_multiply_or_choose(make_tables):
    incidents, pop, coords = make_tables(
        incidents=[("A", 2015, 1, "Assault", 10)],
        population=[("A", 100, 0, 0), ("A", 300, 0, 0), ("A", 0, 0, 0), ("A", 300, 0, 0)],
        coordinates=[("A", 1.0, 1.0), ("A", 1.5, 1.0)],
    )
    # The rate uses the largest non-zero census total.
    got = rates.per_capita_rates(incidents, pop, 2015, 2015).collect()
    assert [(r.population_count, r.ratio) for r in got] == [(300, pytest.approx(10 / 300))]
    # The population ranking pairs every census row with every location row.
    assert population.located_population(pop, coords).count() == 6
    # Both location rows of a winner are kept.
    assert rates.crime_rate_ranking(incidents, pop, coords, 2015, 2015, 1).count() == 2
    dup = {(r.table_name, r.rows, r.distinct_rows)
           for r in quality.duplicate_neighbourhood_keys(pop, coords).collect()}
    assert dup == {("population", 4, 3), ("coordinates", 2, 2)}


def test_negative_population_total_counts_for_rates_not_extremes(make_tables):
    incidents, pop, coords = make_tables(
        incidents=[("A", 2015, 1, "Assault", 10)],
        population=[("A", -50, 0, 0)],
        coordinates=[("A", 1.0, 1.0)],
    )
    assert [r.population_count for r in population.resident_population(pop).collect()] == [-50]
    assert [r.ratio for r in rates.per_capita_rates(incidents, pop, 2015, 2015).collect()] == [-0.2]
    assert population.population_extremes(pop, coords, 3).count() == 0


def test_rate_cut_breaks_ratio_ties_by_name(make_tables):
    incidents, pop, coords = make_tables(
        incidents=[("C", 2015, 1, "X", 10), ("B", 2015, 1, "X", 10), ("A", 2015, 1, "X", 5)],
        population=[("A", 100, 0, 0), ("B", 100, 0, 0), ("C", 100, 0, 0)],
        coordinates=[("A", 1.0, 1.0), ("B", 1.0, 1.0), ("C", 1.0, 1.0)],
    )
    got = rates.rate_candidates(incidents, pop, 2015, 2015, 1).collect()
    assert [r.neighbourhood_name for r in got] == ["B"]


def test_dominant_type_ordering(make_tables):
    incidents, _, _ = make_tables(
        incidents=[
            ("A", 2015, 1, None, 9),
            ("A", 2015, 1, "Theft", 9),
            ("A", 2015, 1, "Arson", None),
            ("B", 2015, 1, None, 9),
            ("B", 2015, 1, "Theft", 4),
            ("C", 2015, 1, "Méfait", 3),
            ("C", 2015, 1, "Zebra", 3),
            ("D", 2015, 1, "Arson", None),
        ]
    )
    got = {r.neighbourhood_name: (r.crime_type, r.total_incidents)
           for r in rates.dominant_crime_type(incidents, 2015, 2015).collect()}
    # A tie goes to a named type before NULL; code-point order puts 'M' before 'Z'.
    assert got == {"A": ("Theft", 9), "B": (None, 9), "C": ("Méfait", 3), "D": ("Arson", None)}


def test_expressions(spark):
    df = spark.createDataFrame([(1 / 128, -1, 49, 50, -51)], "r double, a long, b long, c long, d long")
    row = df.select(
        fixed_decimals("r").alias("text"),
        floor_div("a", 50).alias("fa"),
        stepped_radius("b").alias("rb"),
        stepped_radius("c").alias("rc"),
        stepped_radius("d").alias("rd"),
    ).first()
    assert row.text == "0.007813"
    assert (row.fa, row.rb, row.rc, row.rd) == (-1, 0.0, 45.0, -90.0)


def test_small_ratio_label_has_no_exponent(make_tables):
    incidents, pop, coords = make_tables(
        incidents=[("A", 2015, 1, "X", 1)],
        population=[("A", 2000, 0, 0)],
        coordinates=[("A", 1.0, 1.0)],
    )
    ranking = rates.crime_rate_ranking(incidents, pop, coords, 2015, 2015, 1)
    assert markers.rate_markers(ranking).first().label == "A <br> X <br> 0.000500"


def test_empty_hotspots_give_no_markers_and_null_centre(make_tables):
    incidents, _, coords = make_tables(incidents=[("A", 2015, 1, "X", 1)], coordinates=[("A", 1.0, 1.0)])
    spots = hotspots.crime_hotspots(incidents, coords, 2015, 2015, "Y", 3)
    assert markers.hotspot_markers(spots).count() == 0
    assert hotspots.hotspot_centroid(spots).collect()[0].asDict() == {
        "center_latitude": None, "center_longitude": None}


def test_population_markers_map_limit_cuts_ties(make_tables):
    _, pop, coords = make_tables(
        population=[("A", 10, 0, 0), ("B", 10, 0, 0), ("C", 20, 0, 0)],
        coordinates=[("A", 1.0, 1.0), ("B", 1.0, 1.0), ("C", 1.0, 1.0)],
    )
    ext = population.population_extremes(pop, coords, 1)
    full = markers.population_markers(ext)
    cut = markers.population_markers(ext, limit=1)
    assert full.count() == 3
    assert sorted((r.side, r.neighbourhood_name) for r in cut.collect()) == [("least", "A"), ("most", "C")]


def test_results_do_not_depend_on_partitioning(make_tables):
    import edge_tables as E

    incidents, pop, coords = make_tables(E.INCIDENTS, E.POPULATION, E.COORDINATES)
    base = sorted(map(tuple, rates.neighbourhood_crime_profile(incidents, pop, coords, 2015, 2016).collect()))
    spread = sorted(map(tuple, rates.neighbourhood_crime_profile(
        incidents.repartition(7), pop.repartition(3), coords.repartition(5), 2015, 2016).collect()))
    assert base == spread


def test_spelling_matches_recover_names(make_tables):
    decomposed = "E\u0301COLE PARK"  # made-up name: E followed by a combining acute accent
    incidents, pop, coords = make_tables(
        incidents=[
            (decomposed, 2015, 1, "X", 4),
            ("  Maple   Ridge ", 2015, 1, "X", 2),
            ("MAPLE RIDGE", 2015, 1, "X", 1),
            ("NOWHERE", 2015, 1, "X", 1),
        ],
        population=[("ÉCOLE PARK", 1, 0, 0), ("MAPLE RIDGE", 1, 0, 0)],
        coordinates=[("MAPLE RIDGE", 1.0, 1.0)],
    )
    got = sorted(
        (r.neighbourhood_name, r.table_name, r.matched_name, r.records)
        for r in quality.name_spelling_matches(incidents, pop, coords).collect()
    )
    assert got == [
        ("  Maple   Ridge ", "coordinates", "MAPLE RIDGE", 1),
        ("  Maple   Ridge ", "population", "MAPLE RIDGE", 1),
        (decomposed, "population", "ÉCOLE PARK", 1),
    ]


def test_crime_type_spellings_group_variants(make_tables):
    incidents, _, _ = make_tables(
        incidents=[
            ("A", 2015, 1, "Méfait", 1),
            ("A", 2015, 1, "Méfait", 2),
            ("A", 2015, 1, " ASSAULT", 3),
            ("A", 2015, 1, "Assault", None),
            ("A", 2015, 1, None, 9),
        ]
    )
    got = sorted(tuple(r) for r in quality.crime_type_spellings(incidents, 2015, 2015).collect())
    assert got == sorted([
        ("méfait", "Méfait", 1, 1, 2),
        ("méfait", "Méfait", 1, 2, 2),
        ("assault", " ASSAULT", 1, 3, 2),
        ("assault", "Assault", 0, None, 2),
    ])


def test_report_size_beyond_limit_range_keeps_everything(make_tables):
    import edge_tables as E

    incidents, pop, coords = make_tables(E.INCIDENTS, E.POPULATION, E.COORDINATES)
    huge = 10**12
    assert hotspots.crime_hotspots(incidents, coords, 2015, 2016, "Assault", huge).count() == 7
    assert hotspots.hotspot_candidates(incidents, 2015, 2016, "Assault", huge).count() == 8
    assert rates.rate_candidates(incidents, pop, 2015, 2016, huge).count() == 7
    assert population.population_extremes(pop, coords, huge).count() == 10


def test_rate_ranking_with_ties_keeps_the_tie(make_tables):
    incidents, pop, coords = make_tables(
        incidents=[("C", 2015, 1, "X", 10), ("B", 2015, 1, "X", 10), ("A", 2015, 1, "X", 5)],
        population=[("A", 100, 0, 0), ("B", 100, 0, 0), ("C", 100, 0, 0)],
        coordinates=[("A", 1.0, 1.0), ("B", 1.0, 1.0), ("C", 1.0, 1.0)],
    )
    got = rates.crime_rate_ranking_with_ties(incidents, pop, coords, 2015, 2015, 1).collect()
    assert sorted((r.neighbourhood_name, r.place) for r in got) == [("B", 1), ("C", 1)]
    got = rates.crime_rate_ranking_with_ties(incidents, pop, coords, 2015, 2015, 2).collect()
    assert sorted((r.neighbourhood_name, r.place) for r in got) == [("B", 1), ("C", 1)]
    got = rates.crime_rate_ranking_with_ties(incidents, pop, coords, 2015, 2015, 3).collect()
    assert sorted((r.neighbourhood_name, r.place) for r in got) == [("A", 3), ("B", 1), ("C", 1)]


def test_hotspots_any_spelling_pool_variants(make_tables):
    incidents, _, coords = make_tables(
        incidents=[
            ("A", 2015, 1, "Assault", 3),
            ("A", 2015, 1, " ASSAULT", 4),
            ("B", 2015, 1, "assault ", 5),
            ("B", 2015, 1, "Robbery", 50),
            ("C", 2015, 1, "Méfait", 1),
            ("C", 2015, 1, "Me\u0301fait", 9),  # made-up record: E followed by a combining accent
        ],
        coordinates=[("A", 1.0, 1.0), ("B", 2.0, 2.0), ("C", 3.0, 3.0)],
    )
    got = sorted((r.neighbourhood_name, r.total_incidents)
                 for r in hotspots.crime_hotspots_any_spelling(incidents, coords, 2015, 2015, "assault", 5).collect())
    assert got == [("A", 7), ("B", 5)]
    got = [(r.neighbourhood_name, r.total_incidents)
           for r in hotspots.crime_hotspots_any_spelling(incidents, coords, 2015, 2015, "MÉFAIT", 1).collect()]
    assert got == [("C", 10)]


def test_spelling_key_ignores_tabs_around_a_type(spark):
    df = spark.createDataFrame([("\tAssault\n",), (" assault",), ("As  sault",)], "t string")
    assert [r[0] for r in df.select(spelling_key("t")).collect()] == ["ASSAULT", "ASSAULT", "AS SAULT"]


def test_floor_division_is_exact_for_large_values(spark):
    values = [2**62 + 49, -(2**62) - 1, 2**55 + 1, -50, -51]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert [r[0] for r in df.select(floor_div("v", 50)).collect()] == [v // 50 for v in values]
