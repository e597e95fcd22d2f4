"""Declared schemas of the three input tables.

Every column is nullable and no key is enforced; the neighbourhood name is the
only link between the tables.
"""

from pyspark.sql import types as T

KEY = "neighbourhood_name"

CRIME_INCIDENTS = T.StructType(
    [
        T.StructField("neighbourhood_name", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("crime_type", T.StringType(), True),
        T.StructField("incidents_count", T.LongType(), True),
    ]
)

POPULATION = T.StructType(
    [
        T.StructField("neighbourhood_name", T.StringType(), True),
        T.StructField("canadian_citizen", T.LongType(), True),
        T.StructField("non_canadian_citizen", T.LongType(), True),
        T.StructField("no_response", T.LongType(), True),
    ]
)

COORDINATES = T.StructType(
    [
        T.StructField("neighbourhood_name", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

# The nightly feed: one row is one delivery of a numbered count record.
CRIME_DELIVERIES = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        *CRIME_INCIDENTS.fields,
    ]
)

# The census columns whose sum is a neighbourhood's resident total.
CENSUS_COLUMNS = ("canadian_citizen", "non_canadian_citizen", "no_response")

TABLE_SCHEMAS = {
    "crime_incidents": CRIME_INCIDENTS,
    "population": POPULATION,
    "coordinates": COORDINATES,
}
