"""cityscope: crime, census and location reports on Spark.

The package answers four questions about a city's neighbourhoods -- how one
crime type spreads over the months, which neighbourhoods are the most and the
least populous, where one crime type concentrates, and where crime per
resident is highest -- plus the intermediate tables, marker tables and data
quality checks those reports are made of. Every report is a lazy DataFrame
built from the operators in :mod:`cityscope.operators`; nothing is collected
to the driver.
"""

from cityscope.schemas import COORDINATES, CRIME_INCIDENTS, POPULATION, TABLE_SCHEMAS

__all__ = ["COORDINATES", "CRIME_INCIDENTS", "POPULATION", "TABLE_SCHEMAS"]
