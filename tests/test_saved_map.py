"""A saved legacy population map: ten markers, five
per side, whose sides, positions, totals and radii the report must reproduce."""

from cityscope.plans import markers, population

# The saved markers: side, name, latitude, longitude, total, radius.
SAVED_MARKERS = [
    ("least", "WEIR INDUSTRIAL", 53.50807597, -113.4161185, 70, 77.0),
    ("least", "EDGEMONT", 53.47125013, -113.6717408, 115, 126.50000000000001),
    ("least", "WINTERBURN INDUSTRIAL AREA WEST", 53.56947823, -113.7006312, 136, 149.60000000000002),
    ("least", "STARLING", 53.59757869, -113.6545389, 179, 196.9),
    ("least", "MAPLE", 53.47784688, -113.3551182, 309, 339.90000000000003),
    ("most", "SUMMERSIDE", 53.41761616, -113.4601568, 11314, 1131.4),
    ("most", "GARNEAU", 53.5194394, -113.514911, 9942, 994.2),
    ("most", "QUEEN MARY PARK", 53.55333581, -113.5201277, 7225, 722.5),
    ("most", "BOYLE STREET", 53.54903594, -113.478967, 6913, 691.3000000000001),
    ("most", "CUMBERLAND", 53.61063495, -113.5501312, 6439, 643.9000000000001),
]


def test_population_markers_match_saved_map(make_tables):
    _, pop, coords = make_tables(
        population=[(name, total, 0, 0) for _, name, _, _, total, _ in SAVED_MARKERS],
        coordinates=[(name, lat, lon) for _, name, lat, lon, _, _ in SAVED_MARKERS],
    )
    extremes = population.population_extremes(pop, coords, 5)
    got = sorted(
        (r.side, r.neighbourhood_name, r.latitude, r.longitude, r.radius, r.color, r.fill_color,
         r.center_latitude, r.center_longitude, r.zoom, " ".join(r.label.split()))
        for r in markers.population_markers(extremes).collect()
    )
    style = {"least": ("green", "blue"), "most": ("crimson", "red")}
    expected = sorted(
        (side, name, lat, lon, radius, *style[side], 53.5444, -113.323, 11, f"{name} {total}")
        for side, name, lat, lon, total, radius in SAVED_MARKERS
    )
    assert got == expected
