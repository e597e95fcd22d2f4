"""Monthly profile of one crime type, and the month tables around it.

The profile pools the years of a range and gives one row per month value that
occurs (NULL, 0 and 13 included) plus a zero row for each month 1 to 12 that
has no record, so the series always covers the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.operators.filters import filter_category, filter_year_range
from cityscope.operators.joins import missing_keys
from cityscope.operators.sets import with_domain_keys

MEASURES = ("count", "sum")


def calendar_months(spark: SparkSession) -> DataFrame:
    """Months 1 to 12 as an INT column ``month``."""
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"))


def incident_rows_for_type(
    incidents: DataFrame, start_year: int, end_year: int, crime_type: str
) -> DataFrame:
    """The raw count records of one crime type within a year range, unchanged.

    Both predicates reach the Parquet scan as pushed filters; on a table
    partitioned by year the range also prunes partitions.
    """
    rows = filter_category(incidents, "crime_type", crime_type)
    return filter_year_range(rows, start_year, end_year)


def monthly_profile(
    incidents: DataFrame,
    start_year: int,
    end_year: int,
    crime_type: str,
    measure: str = "count",
    fill_label: str | None = None,
) -> DataFrame:
    """Records (``measure="count"``) or incidents (``"sum"``) per calendar month.

    ``i_c`` counts the records whose ``incidents_count`` is not NULL, or sums
    those counts; a filled month and a month of only NULL counts give 0. Every
    row is labelled with ``crime_type``, unless ``fill_label`` is given, which
    then labels the filled months instead.

    Plan: one filtered scan feeds a single aggregation together with twelve
    placeholder rows, so the gaps are filled without a join.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, got {measure!r}")
    rows = incident_rows_for_type(incidents, start_year, end_year, crime_type).select(
        "month", F.col("incidents_count").alias("_v"), F.lit(True).alias("_seen")
    )
    spark = incidents.sparkSession
    rows = with_domain_keys(rows, calendar_months(spark), "month", {"_v": None, "_seen": False})
    value = F.count("_v") if measure == "count" else F.coalesce(F.sum("_v"), F.lit(0))
    per_month = rows.groupBy("month").agg(
        value.cast("long").alias("i_c"), F.max("_seen").alias("_seen")
    )
    label = F.lit(crime_type)
    if fill_label is not None:
        label = F.when(F.col("_seen"), label).otherwise(F.lit(fill_label))
    return per_month.select("month", label.alias("crime_type"), "i_c").orderBy(
        F.asc_nulls_last("month")
    )


def year_calendar(spark: SparkSession, start_year: int, end_year: int) -> DataFrame:
    """Every (year, month) of the inclusive year range, months 1 to 12, made by
    generators; empty for a reversed range."""
    if end_year < start_year:
        return spark.range(0).select(
            F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month")
        )
    years = spark.range(1).select(
        F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year")
    )
    return years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))


def monthly_profile_by_year(
    incidents: DataFrame, start_year: int, end_year: int, crime_type: str
) -> DataFrame:
    """Records of one type per year and month of the range -- the monthly
    profile without pooling the years. Every year of the range gets months 1
    to 12 (0 where it has no record) plus any other month value it has (NULL,
    0, 13); ordered by year, then month with NULL last."""
    rows = incident_rows_for_type(incidents, start_year, end_year, crime_type).select(
        "year", "month", F.col("incidents_count").alias("_v")
    )
    spark = incidents.sparkSession
    calendar = year_calendar(spark, start_year, end_year).select(
        "year", "month", F.lit(None).cast("long").alias("_v")
    )
    counted = rows.unionByName(calendar).groupBy("year", "month").agg(
        F.count("_v").alias("i_c")
    )
    return counted.select("year", "month", F.lit(crime_type).alias("crime_type"), "i_c").orderBy(
        "year", F.asc_nulls_last("month")
    )


def type_month_counts(
    incidents: DataFrame, start_year: int, end_year: int, crime_type: str
) -> DataFrame:
    """Records and incidents per month value that has records (no filling)."""
    rows = incident_rows_for_type(incidents, start_year, end_year, crime_type)
    return rows.groupBy("month").agg(
        F.count("incidents_count").alias("records"),
        F.sum("incidents_count").alias("incidents"),
    )


def absent_months(
    incidents: DataFrame, start_year: int, end_year: int, crime_type: str
) -> DataFrame:
    """The months 1 to 12 without any record of the type in the range.

    A record with a NULL count still makes its month present.
    """
    rows = incident_rows_for_type(incidents, start_year, end_year, crime_type)
    return missing_keys(calendar_months(incidents.sparkSession), rows, "month")


def monthly_profile_all_types(
    incidents: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """The filled record profile of every non-NULL crime type in one pass.

    Records are counted per (type, month); a second aggregation gathers each
    type's observed months -- a short list, one entry per distinct month value
    -- and array functions add a zero entry for each calendar month the type
    lacks before the list is exploded back into rows. One scan, no join and
    no cross product.
    """
    rows = filter_year_range(incidents, start_year, end_year).where(
        F.col("crime_type").isNotNull()
    )
    counted = rows.groupBy("crime_type", "month").agg(
        F.count("incidents_count").alias("i_c")
    )

    def entry(month, count):
        return F.struct(month.alias("month"), count.alias("i_c"))

    per_type = counted.groupBy("crime_type").agg(
        F.collect_list(entry(F.col("month"), F.col("i_c"))).alias("seen")
    )
    gaps = F.transform(
        F.filter(
            F.sequence(F.lit(1), F.lit(12)),
            lambda m: ~F.exists("seen", lambda s: s["month"].eqNullSafe(m)),
        ),
        lambda m: entry(m, F.lit(0).cast("long")),
    )
    return per_type.select(
        "crime_type", F.explode(F.concat("seen", gaps)).alias("_e")
    ).select("crime_type", F.col("_e.month").alias("month"), F.col("_e.i_c").alias("i_c"))


_MATCHING = """
    SELECT * FROM crime_incidents
    WHERE crime_type = {crime_type} AND year BETWEEN {start_year} AND {end_year}
"""

# Reference SQL for the record profile: counts per month value plus zero rows
# for the calendar months without records.
MONTHLY_PROFILE_SQL = f"""
WITH matching AS ({_MATCHING}),
counted AS (SELECT month, count(incidents_count) AS i_c FROM matching GROUP BY month),
calendar AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT CAST(month AS INTEGER) AS month, {{crime_type}} AS crime_type, CAST(i_c AS BIGINT) AS i_c
FROM (
    SELECT month, i_c FROM counted
    UNION ALL
    SELECT month, 0 FROM calendar
    WHERE month NOT IN (SELECT month FROM counted WHERE month IS NOT NULL)
)
ORDER BY month NULLS LAST
"""

# Reference SQL for the incident profile (sum of counts, 0 when nothing to sum).
MONTHLY_PROFILE_SUM_SQL = f"""
WITH matching AS ({_MATCHING}),
summed AS (SELECT month, coalesce(sum(incidents_count), 0) AS i_c FROM matching GROUP BY month),
calendar AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT CAST(month AS INTEGER) AS month, {{crime_type}} AS crime_type, CAST(i_c AS BIGINT) AS i_c
FROM (
    SELECT month, i_c FROM summed
    UNION ALL
    SELECT month, 0 FROM calendar
    WHERE month NOT IN (SELECT month FROM summed WHERE month IS NOT NULL)
)
ORDER BY month NULLS LAST
"""

# Reference SQL for the record profile whose filled months carry a fixed label.
MONTHLY_PROFILE_LEGACY_LABEL_SQL = f"""
WITH matching AS ({_MATCHING}),
counted AS (SELECT month, count(incidents_count) AS i_c FROM matching GROUP BY month),
calendar AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT CAST(month AS INTEGER) AS month, crime_type, CAST(i_c AS BIGINT) AS i_c
FROM (
    SELECT month, {{crime_type}} AS crime_type, i_c FROM counted
    UNION ALL
    SELECT month, 'Homicide', 0 FROM calendar
    WHERE month NOT IN (SELECT month FROM counted WHERE month IS NOT NULL)
)
ORDER BY month NULLS LAST
"""

# Reference SQL for the record profile per year and month.
MONTHLY_PROFILE_BY_YEAR_SQL = f"""
WITH matching AS ({_MATCHING}),
counted AS (SELECT year, month, count(incidents_count) AS i_c FROM matching GROUP BY year, month),
calendar AS (
    SELECT CAST(y.range AS INTEGER) AS year, CAST(m.range AS INTEGER) AS month
    FROM range({{start_year}}, {{end_year}} + 1) y, range(1, 13) m
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       {{crime_type}} AS crime_type, CAST(i_c AS BIGINT) AS i_c
FROM (
    SELECT year, month, i_c FROM counted
    UNION ALL
    SELECT c.year, c.month, 0 FROM calendar c
    WHERE NOT EXISTS (SELECT 1 FROM counted k WHERE k.year = c.year AND k.month = c.month)
)
ORDER BY year, month NULLS LAST
"""

# Reference SQL for the raw records of one type in a year range.
INCIDENT_ROWS_FOR_TYPE_SQL = f"""
SELECT neighbourhood_name, year, month, crime_type, incidents_count FROM ({_MATCHING})
"""

# Reference SQL for records and incidents per month value present.
TYPE_MONTH_COUNTS_SQL = f"""
SELECT CAST(month AS INTEGER) AS month,
       CAST(count(incidents_count) AS BIGINT) AS records,
       CAST(sum(incidents_count) AS BIGINT) AS incidents
FROM ({_MATCHING}) GROUP BY month
"""

# Reference SQL for the calendar months with no record of the type.
ABSENT_MONTHS_SQL = f"""
SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)
WHERE range NOT IN (SELECT month FROM ({_MATCHING}) WHERE month IS NOT NULL)
"""

# Reference SQL for the filled record profile of every type.
MONTHLY_PROFILE_ALL_TYPES_SQL = """
WITH in_range AS (
    SELECT * FROM crime_incidents
    WHERE year BETWEEN {start_year} AND {end_year} AND crime_type IS NOT NULL
),
counted AS (
    SELECT crime_type, month, count(incidents_count) AS i_c FROM in_range GROUP BY crime_type, month
),
types AS (SELECT DISTINCT crime_type FROM in_range),
calendar AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT crime_type, CAST(month AS INTEGER) AS month, CAST(i_c AS BIGINT) AS i_c FROM counted
UNION ALL
SELECT t.crime_type, c.month, CAST(0 AS BIGINT)
FROM types t, calendar c
WHERE NOT EXISTS (
    SELECT 1 FROM counted k WHERE k.crime_type = t.crime_type AND k.month = c.month
)
"""
