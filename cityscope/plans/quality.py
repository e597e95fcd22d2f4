"""Data checks that explain what the reports lose or multiply.

The reports match names exactly; these tables show which crime names find no
census or location row, which names repeat in the dimensions, and which
crime-type spellings exist to choose from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityscope.functions.expressions import spelling_key
from cityscope.operators.filters import filter_year_range
from cityscope.operators.joins import flag_presence
from cityscope.schemas import KEY


def crime_type_totals(incidents: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Records (non-NULL counts) and incidents per exact crime-type value."""
    rows = filter_year_range(incidents, start_year, end_year)
    return rows.groupBy("crime_type").agg(
        F.count("incidents_count").alias("records"),
        F.sum("incidents_count").alias("incidents"),
    )


def unmatched_crime_neighbourhoods(
    incidents: DataFrame, population: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Crime names (NULL included) lacking an exactly equal census or location
    name, with the records and incidents the reports lose to the mismatch.

    The fact table is aggregated per name first, so the two lookups join one
    row per name however skewed the records are.
    """
    per_name = incidents.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("records"), F.sum("incidents_count").alias("incidents")
    )
    flagged = flag_presence(per_name, population, KEY, "has_population")
    flagged = flag_presence(flagged, coordinates, KEY, "has_coordinates")
    return flagged.where(~(F.col("has_population") & F.col("has_coordinates"))).select(
        KEY, "has_population", "has_coordinates", "records", "incidents"
    )


def _repeated_names(df: DataFrame, table_name: str) -> DataFrame:
    """Names occurring in more than one row, with row and distinct-row counts.

    Identical rows are collapsed by a grouping on every column (NULL equal to
    NULL), then counted per name -- two ordinary aggregations instead of a
    distinct count.
    """
    named = df.where(F.col(KEY).isNotNull())
    per_row = named.groupBy(*named.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_name = per_row.groupBy(KEY).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_name.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), KEY, "rows", "distinct_rows"
    )


def duplicate_neighbourhood_keys(population: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Names repeated within the census or the location table."""
    return _repeated_names(population, "population").unionByName(
        _repeated_names(coordinates, "coordinates")
    )


# Reference SQL for the crime-type catalogue.
CRIME_TYPE_TOTALS_SQL = """
SELECT crime_type, CAST(count(incidents_count) AS BIGINT) AS records,
       CAST(sum(incidents_count) AS BIGINT) AS incidents
FROM crime_incidents WHERE year BETWEEN {start_year} AND {end_year}
GROUP BY crime_type
"""

# Reference SQL for crime names without census or location rows.
UNMATCHED_CRIME_NEIGHBOURHOODS_SQL = """
WITH per_name AS (
    SELECT neighbourhood_name, count(*) AS records, sum(incidents_count) AS incidents
    FROM crime_incidents GROUP BY neighbourhood_name
),
flagged AS (
    SELECT neighbourhood_name,
           EXISTS (SELECT 1 FROM population p WHERE p.neighbourhood_name = per_name.neighbourhood_name)
               AS has_population,
           EXISTS (SELECT 1 FROM coordinates c WHERE c.neighbourhood_name = per_name.neighbourhood_name)
               AS has_coordinates,
           records, incidents
    FROM per_name
)
SELECT neighbourhood_name, has_population, has_coordinates,
       CAST(records AS BIGINT) AS records, CAST(incidents AS BIGINT) AS incidents
FROM flagged WHERE NOT (has_population AND has_coordinates)
"""

# Reference SQL for names repeated in the census or location table.
DUPLICATE_NEIGHBOURHOOD_KEYS_SQL = """
SELECT 'population' AS table_name, neighbourhood_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (canadian_citizen, non_canadian_citizen, no_response)) AS BIGINT) AS distinct_rows
FROM population WHERE neighbourhood_name IS NOT NULL
GROUP BY neighbourhood_name HAVING count(*) > 1
UNION ALL
SELECT 'coordinates', neighbourhood_name,
       CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (latitude, longitude)) AS BIGINT)
FROM coordinates WHERE neighbourhood_name IS NOT NULL
GROUP BY neighbourhood_name HAVING count(*) > 1
"""


def name_spelling_matches(
    incidents: DataFrame, population: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Crime names with no exactly equal name in a dimension that do match one
    there once spelling noise is ignored (see :func:`spelling_key`), with the
    records and incidents the reports would recover.

    One row per crime name, table and matching dimension name. The fact table
    is reduced to one row per name and flagged for exact matches (left joins
    against distinct dimension names) before the spelling key is computed, on
    the unmatched names only; one join on the key then covers both tables.
    """
    per_name = (
        incidents.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("records"), F.sum("incidents_count").alias("incidents"))
    )
    flagged = flag_presence(per_name, population, KEY, "has_population")
    flagged = flag_presence(flagged, coordinates, KEY, "has_coordinates")
    missing = flagged.where(~(F.col("has_population") & F.col("has_coordinates"))).withColumn(
        "_key", spelling_key(KEY)
    )
    names = [
        dim.select(F.lit(table_name).alias("table_name"), F.col(KEY).alias("matched_name"))
        .where(F.col("matched_name").isNotNull())
        .distinct()
        for table_name, dim in (("population", population), ("coordinates", coordinates))
    ]
    keyed = names[0].unionByName(names[1]).withColumn("_key", spelling_key("matched_name"))
    lacking = ((F.col("table_name") == "population") & ~F.col("has_population")) | (
        (F.col("table_name") == "coordinates") & ~F.col("has_coordinates")
    )
    return (
        missing.join(keyed, on="_key", how="inner")
        .where(lacking)
        .select(KEY, "table_name", "matched_name", "records", "incidents")
    )


def crime_type_spellings(incidents: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Crime-type values grouped by a spelling key that ignores Unicode form,
    outer and repeated spaces and case, with each value's records and
    incidents and the number of values sharing its key -- the spellings a
    type-specific report would treat as different types.

    The key is computed on the per-type totals (one row per type value); the
    variant count is a window over the key, whose groups are the few spellings
    of one type.
    """
    totals = crime_type_totals(incidents, start_year, end_year).where(
        F.col("crime_type").isNotNull()
    )
    keyed = totals.withColumn("type_key", spelling_key("crime_type", fold="lower"))
    return keyed.select(
        "type_key",
        "crime_type",
        "records",
        "incidents",
        F.count(F.lit(1)).over(Window.partitionBy("type_key")).alias("spellings"),
    )


_DUCK_NAME_KEY = "upper(trim(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g'), ' '))"

# Reference SQL (DuckDB) for names that match a dimension only after normalising spelling.
NAME_SPELLING_MATCHES_SQL = f"""
WITH per_name AS (
    SELECT neighbourhood_name, count(*) AS records, sum(incidents_count) AS incidents
    FROM crime_incidents WHERE neighbourhood_name IS NOT NULL GROUP BY neighbourhood_name
),
dims AS (
    SELECT DISTINCT 'population' AS table_name, neighbourhood_name FROM population
    WHERE neighbourhood_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'coordinates', neighbourhood_name FROM coordinates
    WHERE neighbourhood_name IS NOT NULL
)
SELECT p.neighbourhood_name, d.table_name, d.neighbourhood_name AS matched_name,
       CAST(p.records AS BIGINT) AS records, CAST(p.incidents AS BIGINT) AS incidents
FROM per_name p JOIN dims d
  ON {_DUCK_NAME_KEY.format(c="p.neighbourhood_name")} = {_DUCK_NAME_KEY.format(c="d.neighbourhood_name")}
WHERE NOT EXISTS (
    SELECT 1 FROM dims e WHERE e.table_name = d.table_name AND e.neighbourhood_name = p.neighbourhood_name
)
"""

# Reference SQL (DuckDB) for crime-type spelling variants.
CRIME_TYPE_SPELLINGS_SQL = """
WITH totals AS (
    SELECT crime_type, count(incidents_count) AS records, sum(incidents_count) AS incidents,
           lower(trim(regexp_replace(nfc_normalize(crime_type), '\\s+', ' ', 'g'), ' ')) AS type_key
    FROM crime_incidents
    WHERE year BETWEEN {start_year} AND {end_year} AND crime_type IS NOT NULL
    GROUP BY crime_type
)
SELECT type_key, crime_type, CAST(records AS BIGINT) AS records, CAST(incidents AS BIGINT) AS incidents,
       CAST(count(*) OVER (PARTITION BY type_key) AS BIGINT) AS spellings
FROM totals
"""
