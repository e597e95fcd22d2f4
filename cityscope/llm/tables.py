"""Reading corpus tables, and cutting long plans at a stored copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityscope.session import shared_folder

# White space of the word rule: space, tab, line feed, vertical tab, form
# feed and carriage return. Every other character belongs to a word.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder that all
    executors share, so that later steps and lost executors read it back
    instead of computing it again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
