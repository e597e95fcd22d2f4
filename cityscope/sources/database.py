"""Ingest of the application's single SQLite database file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityscope.schemas import TABLE_SCHEMAS
from cityscope.sources.ingest import ingest_frame
from cityscope.sources.sqlite import SQLiteDataSource


def register_sqlite(spark: SparkSession) -> None:
    spark.dataSource.register(SQLiteDataSource)


def read_database_table(
    spark: SparkSession, path: str, table: str, partitions: int = 8
) -> DataFrame:
    """One table of the database file, read in ``partitions`` rowid ranges
    and typed by its declared schema."""
    register_sqlite(spark)
    return (
        spark.read.format("sqlite")
        .schema(TABLE_SCHEMAS[table])
        .option("path", path)
        .option("table", table)
        .option("partitions", str(partitions))
        .load()
    )


def ingest_database_file(
    spark: SparkSession, path: str, target_root: str, partitions: int = 8
) -> dict[str, DataFrame]:
    """Read the three tables from the database file in parallel and store
    each as a typed table under ``target_root/<table>``; returns the stored
    tables."""
    return {
        table: ingest_frame(
            read_database_table(spark, path, table, partitions), table, f"{target_root}/{table}"
        )
        for table in TABLE_SCHEMAS
    }
