"""Saving report results as numbered runs.

Each run of a report lands in its own directory ``<root>/<report>/run=<k>``.
The rows are first written to a staging directory of this run; only a complete
write is renamed into place, under a number claimed atomically, so a run is
stored whole or not at all and an earlier run is never overwritten.
"""

from __future__ import annotations

import contextlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

RUN_PREFIX = "run="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def rename_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target``; False if ``target`` exists. Nothing is
    ever replaced or moved into an existing folder. A missing ``source`` is an
    error, so that callers who try again don't do so for ever."""
    sc, jvm = spark.sparkContext, spark.sparkContext._jvm
    old, new = _path(spark, source), _path(spark, target)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(old.toUri(), sc._jsc.hadoopConfiguration())
    no_options = sc._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(old, new, no_options)
        return True
    except Py4JJavaError as error:
        kind = error.java_exception.getClass().getSimpleName()
        if kind == "FileAlreadyExistsException":
            return False
        if kind == "FileNotFoundException":
            raise FileNotFoundError(source) from error
        raise


def replace_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Put the complete folder ``staged`` in the place of ``target``.

    The earlier copy is set aside as ``<target>.replaced-<id>`` and left there for
    the owner to remove. Of overlapping calls, the last one's copy stays whole."""
    while not rename_new(spark, staged, target):
        with contextlib.suppress(FileNotFoundError):  # another call has set it aside
            rename_new(spark, target, f"{target}.replaced-{uuid.uuid4().hex}")


def restore_folder(spark: SparkSession, target: str) -> None:
    """Undo a replacement that stopped half-way: if ``target`` is gone, the copy
    last set aside takes its place again."""
    fs, path = _fs(spark, target)
    if not fs.exists(path):
        aside = fs.globStatus(_path(spark, f"{target}.replaced-*")) or []
        for status in sorted(aside, key=lambda s: -s.getModificationTime())[:1]:
            with contextlib.suppress(FileNotFoundError):  # restored by another call
                rename_new(spark, status.getPath().toString(), target)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove ``folder`` if it exists. Only for folders that the caller has made."""
    fs, path = _fs(spark, folder)
    if fs.exists(path):
        fs.delete(path, True)


def existing_runs(spark: SparkSession, root: str, report: str) -> list[int]:
    """Run numbers of ``report`` under ``root`` that are stored or claimed."""
    numbers = set()
    for folder in (f"{root}/{report}", f"{root}/{report}/_claims"):
        fs, path = _fs(spark, folder)
        for status in fs.listStatus(path) if fs.exists(path) else ():
            name = status.getPath().getName()
            if name.startswith(RUN_PREFIX) and name[len(RUN_PREFIX):].isdigit():
                numbers.add(int(name[len(RUN_PREFIX):]))
    return sorted(numbers)


def _claim(spark: SparkSession, root: str, report: str) -> int:
    """Atomically claim the next free run number (create-if-absent marker)."""
    fs, claims = _fs(spark, f"{root}/{report}/_claims")
    fs.mkdirs(claims)
    k = max(existing_runs(spark, root, report), default=0) + 1
    while not fs.createNewFile(_path(spark, f"{root}/{report}/_claims/{RUN_PREFIX}{k}")):
        k += 1
    return k


def save_run(df: DataFrame, root: str, report: str, format: str = "parquet") -> str:
    """Store ``df`` as a new numbered run of ``report`` and return its path."""
    spark = df.sparkSession
    staging = f"{root}/{report}/_staging-{uuid.uuid4().hex}"
    try:
        df.write.format(format).mode("errorifexists").save(staging)
        while True:
            k = _claim(spark, root, report)
            final = f"{root}/{report}/{RUN_PREFIX}{k}"
            if rename_new(spark, staging, final):
                return final
    finally:
        # Only this call's own staging directory is ever removed.
        remove_folder(spark, staging)


def read_run(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    return spark.read.format(format).load(path)
