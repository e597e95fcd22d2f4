"""A small invented city whose answers are derived by hand.

The rows plant ties at cuts, NULL counts and totals, zero and missing
coordinates, an out-of-range month, a neighbourhood without a census row and
one without a location row. Years 2015 to 2016 are the range of interest.
"""

INCIDENTS = [
    ("ALDER", 2014, 1, "Assault", 999),
    ("ALDER", 2015, 1, "Assault", 70),
    ("ALDER", 2016, 1, "Assault", 50),
    ("ALDER", 2016, 2, "Robbery", 30),
    ("BIRCH", 2015, 3, "Assault", 49),
    ("BIRCH", 2015, 3, "Robbery", 49),
    ("CEDAR", 2016, 3, "Assault", 49),
    ("CEDAR", 2016, 9, "Arson", None),
    ("CEDAR", 2017, 6, "Assault", 999),
    ("DOGWOOD", 2015, 5, "Assault", 1),
    ("DOGWOOD", 2016, 5, "Assault", 1),
    ("DOGWOOD", 2016, 7, "Robbery", 38),
    ("ELM", 2015, 8, "Assault", None),
    ("FIR", 2015, 12, "Assault", 5),
    ("GINKGO", 2015, 13, "Robbery", 7),
    ("HAZEL", 2016, 1, "Assault", 100),
    ("IVY", 2015, 12, "Assault", 60),
    ("JUNIPER", 2016, 4, "Robbery", 500),
]

POPULATION = [
    ("ALDER", 900, 80, 20),
    ("BIRCH", 400, 50, 50),
    ("CEDAR", 450, 25, 25),
    ("DOGWOOD", 80, 10, 10),
    ("ELM", 100, 0, 0),
    ("FIR", 0, 0, 0),
    ("GINKGO", 300, None, 5),
    ("HAZEL", 40, 5, 5),
    ("IVY", 1900, 50, 50),
]

COORDINATES = [
    ("ALDER", 53.5, -113.5),
    ("BIRCH", 53.625, -113.25),
    ("CEDAR", 53.375, -113.75),
    ("DOGWOOD", 53.75, -113.375),
    ("ELM", 53.25, -113.625),
    ("FIR", 53.5, -113.125),
    ("GINKGO", 53.125, -113.875),
    ("IVY", 0.0, 0.0),
    ("JUNIPER", 53.875, -113.0),
]
