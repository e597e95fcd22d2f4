"""Ingest jobs: raw tables to typed tables.

An ingest reads a raw table, checks its declared columns and types before a
single byte is written, and stores every row unchanged -- no trimming, case
folding, deduplication or filtering. The crime records are partitioned by
year, so the reports' year-range predicates prune whole directories; NULL
years get a partition of their own.

The rows are written to a folder of the run and renamed into place only when
complete, so a failing source leaves the earlier copy readable and overlapping
runs leave one whole copy. The earlier copy is set aside next to the target.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityscope.schemas import TABLE_SCHEMAS
from cityscope.sinks import remove_folder, replace_folder, restore_folder
from cityscope.sources.tables import check_every_file, conform, scan_table

# Partition columns of the stored tables.
PARTITIONING = {"crime_incidents": ["year"], "population": [], "coordinates": []}

# Order of the rows inside each written file. It groups equal crime types into
# the same Parquet row groups, so the reports' ``crime_type = ...`` predicates
# skip row groups by their min/max statistics. It is a sort within each task -- no shuffle.
FILE_ORDER = {
    "crime_incidents": ["crime_type"],
    "population": [],
    "coordinates": [],
}


# Most rows of one file of a partitioned table, few enough to be sorted in memory.
FILE_ROWS = 1_000_000

# Partition values whose files are merged by one Spark job.
MERGED_AT_ONCE = 100


@contextlib.contextmanager
def _settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings ``spark.sql.<name>`` for the writes of a block."""
    names = {f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _write_partitioned(
    df: DataFrame, folder: str, schema: T.StructType, partition_by: list[str], order_by: list[str]
) -> None:
    """Write ``df`` to ``folder`` with few files per partition value: one for a
    small value, several of like size for a large one.

    Every task first writes its rows as they come, one file per value it meets.
    The files of each value are then read together and written in order. Parquet
    holds a row in a fraction of the bytes that a shuffle of rows would move."""
    spark = df.sparkSession
    pieces = f"{folder}-pieces"
    try:
        # Files of all values stay open side by side, so that no task has to sort its rows.
        with _settings(spark, maxConcurrentOutputFileWriters="100"):
            df.write.option("maxRecordsPerFile", FILE_ROWS).partitionBy(*partition_by).parquet(pieces)
        written = read_stored(spark, pieces, schema)
        # Parquet's second reader takes row counts from the files' footers and reads no rows for them.
        with _settings(spark, sources_useV1SourceList="", parquet_aggregatePushdown="true"):
            counted = read_stored(spark, pieces, schema).groupBy(*partition_by).agg(F.count("*").alias("n_rows"))
            values = counted.collect()
        with _settings(spark, files_maxPartitionBytes="16m"):
            for start in range(0, max(len(values), 1), MERGED_AT_ONCE):
                merged = written.limit(0)
                for value in values[start : start + MERGED_AT_ONCE]:
                    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(value[c]) for c in partition_by])
                    merged = merged.unionAll(written.where(same).coalesce(-(-value["n_rows"] // FILE_ROWS)))
                merged = merged.sortWithinPartitions(*partition_by, *order_by)
                merged.write.mode("append").partitionBy(*partition_by).parquet(folder)
    finally:
        remove_folder(spark, pieces)


def store_table(
    df: DataFrame,
    target: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` (already conformed to ``schema``) to ``target``, replacing
    any earlier copy, and return the stored table read back."""
    spark = df.sparkSession
    restore_folder(spark, target)
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    if partition_by:
        _write_partitioned(df, staging, schema, partition_by, order_by or [])
    else:
        if order_by:
            df = df.sortWithinPartitions(*order_by)
        df.write.mode("errorifexists").parquet(staging)
    replace_folder(spark, staging, target)
    return read_stored(spark, target, schema)


def read_stored(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read a stored typed table in declared column order (partition columns
    come back typed from the schema, not inferred from directory names)."""
    stored = spark.read.schema(schema).parquet(target)
    return stored.select(*schema.fieldNames())


def ingest_table(
    spark: SparkSession, name: str, source: str, target: str, format: str = "parquet"
) -> DataFrame:
    """Ingest input table ``name`` from ``source`` into ``target``."""
    schema = TABLE_SCHEMAS[name]
    df = scan_table(spark, source, schema, format=format)
    if format == "parquet":
        check_every_file(spark, source, schema)
    return store_table(df, target, schema, PARTITIONING[name], FILE_ORDER[name])


def ingest_frame(df: DataFrame, name: str, target: str) -> DataFrame:
    """Ingest an already loaded frame of input table ``name`` into ``target``."""
    schema = TABLE_SCHEMAS[name]
    return store_table(
        conform(df, schema, source=name), target, schema, PARTITIONING[name], FILE_ORDER[name]
    )
