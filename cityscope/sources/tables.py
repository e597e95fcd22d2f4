"""Typed scans of the input tables.

A scan reads a table, checks that every declared column is present and can be
read as its declared type, and returns exactly the declared columns in declared
order. Extra source columns are ignored, so Catalyst prunes them from the scan.
Only lossless widenings are accepted (for example INT read as BIGINT); anything
else fails before a single row is read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityscope.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it in an unreadable type."""


# Source types that convert to the declared type without losing information.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    T.IntegerType: (T.ByteType, T.ShortType, T.IntegerType),
    T.DoubleType: (T.ByteType, T.ShortType, T.IntegerType, T.FloatType, T.DoubleType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
}


def _readable(source: T.DataType, declared: T.DataType) -> bool:
    allowed = _WIDENINGS.get(type(declared))
    if allowed is None:
        return source == declared
    return isinstance(source, allowed)


def conform(
    df: DataFrame,
    schema: T.StructType,
    source: str = "table",
) -> DataFrame:
    """Return ``df`` restricted to ``schema``'s columns, cast to the declared types.

    Raises :class:`SchemaMismatch` when a declared column is missing or has a
    type that cannot be read losslessly as the declared one. Column names are
    matched case-insensitively, as Spark resolves identifiers.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    problems = []
    for field in schema.fields:
        found = present.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
            continue
        if not _readable(found.dataType, field.dataType):
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
            continue
        col = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))
    return df.select(*columns)


def scan_table(
    spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet"
) -> DataFrame:
    """Read the table at ``path`` and conform it to ``schema``.

    A missing path fails at once (Spark raises ``PATH_NOT_FOUND``). The scan is
    lazy: filters and the column selection of later steps reach the reader.
    """
    return conform(spark.read.format(format).load(path), schema, source=path)


def check_every_file(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` if any Parquet file under ``path`` lacks a
    declared column or holds it in an unreadable type.

    A reader takes a column that a file lacks for NULL, so one distributed scan
    finds the files in which a column has no value at all; only their own
    schemas are then looked at, one by one."""
    read = conform(spark.read.parquet(path), schema, source=path)
    present = [F.max(F.col(f"`{c}`").isNotNull()).alias(c) for c in schema.fieldNames()]
    by_file = read.withColumn("_file", F.input_file_name()).groupBy("_file").agg(*present)
    missing = ~F.least(*[F.col(f"`{c}`") for c in schema.fieldNames()])
    for row in by_file.where(missing).select("_file").toLocalIterator():
        found = spark.read.option("basePath", path).parquet(row["_file"])
        conform(found, schema, source=row["_file"])


def read_tables(
    spark: SparkSession, paths: Mapping[str, str], format: str = "parquet"
) -> dict[str, DataFrame]:
    """Scan each named input table (``crime_incidents``, ``population``,
    ``coordinates``) from its path under its declared schema."""
    return {
        name: scan_table(spark, path, TABLE_SCHEMAS[name], format=format)
        for name, path in paths.items()
    }
