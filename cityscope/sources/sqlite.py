"""Parallel reader for tables in a SQLite database file.

Legacy deployments keep the three tables in one SQLite database file. This
Python data source (format ``"sqlite"``) reads such a table on the executors:
the driver only asks SQLite for the table's rowid bounds and splits them into
ranges; every task then opens the file read-only and reads its own range.
The file must sit on storage every executor can read.

SQLite does not enforce column types, so each value is converted to the
declared type; a value that cannot be read as that type fails the read
instead of being silently changed.

    spark.dataSource.register(SQLiteDataSource)
    df = (spark.read.format("sqlite").schema(POPULATION)
          .option("path", db).option("table", "population")
          .option("partitions", 64).load())
"""

from __future__ import annotations

import math
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

BATCH_ROWS = 8192


def _quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _connect(path: str) -> sqlite3.Connection:
    # Read-only: the reader never creates or changes the database file.
    return sqlite3.connect(f"file:{quote(path)}?mode=ro", uri=True)


def _to_int(value: object) -> int | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, str):
        return int(value)
    raise ValueError(f"cannot read {value!r} as an integer")


def _to_float(value: object) -> float | None:
    if value is None:
        return None
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    if isinstance(value, str):
        return float(value)
    raise ValueError(f"cannot read {value!r} as a double")


def _to_str(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bytes):
        return value.decode("utf-8")
    raise ValueError(f"cannot read {value!r} as text")


_CONVERTERS = {
    T.IntegerType: _to_int,
    T.LongType: _to_int,
    T.DoubleType: _to_float,
    T.StringType: _to_str,
}

_ARROW_TYPES = {
    T.IntegerType: pa.int32(),
    T.LongType: pa.int64(),
    T.DoubleType: pa.float64(),
    T.StringType: pa.string(),
}


def _column(values: tuple, kind: type) -> pa.Array:
    """One batch column as an Arrow array of the declared type. Values that
    SQLite already holds in that type convert in one call; a column mixing
    storage classes falls back to checking each value."""
    arrow_type = _ARROW_TYPES[kind]
    try:
        if _CONVERTERS[kind] is _to_int and any(isinstance(v, float) for v in values):
            raise TypeError("a conversion in one call would drop fractions")
        return pa.array(values, type=arrow_type)
    except (pa.ArrowInvalid, pa.ArrowTypeError, TypeError, OverflowError):
        return pa.array([_CONVERTERS[kind](v) for v in values], type=arrow_type)


@dataclass
class RowidRange(InputPartition):
    """Rows with ``first <= rowid <= last``."""

    first: int
    last: int


class SQLiteReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema = schema
        self.path = options["path"]
        self.table = options["table"]
        self.partitions_wanted = max(1, int(options.get("partitions", "8")))
        for field in schema.fields:
            if type(field.dataType) not in _CONVERTERS:
                raise ValueError(f"unsupported column type {field.dataType}")

    def partitions(self) -> list[RowidRange]:
        with closing(_connect(self.path)) as con:
            low, high = con.execute(
                f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}"
            ).fetchone()
        if low is None:
            return [RowidRange(1, 0)]
        width = math.ceil((high - low + 1) / self.partitions_wanted)
        return [
            RowidRange(start, min(start + width - 1, high))
            for start in range(low, high + 1, width)
        ]

    def read(self, partition: RowidRange) -> Iterator[pa.RecordBatch]:
        fields = self.schema.fields
        kinds = [type(f.dataType) for f in fields]
        names = [f.name for f in fields]
        columns = ", ".join(_quote(name) for name in names)
        sql = (
            f"SELECT {columns} FROM {_quote(self.table)} "
            "WHERE rowid BETWEEN ? AND ? ORDER BY rowid"
        )
        con = _connect(self.path)
        try:
            cursor = con.execute(sql, (partition.first, partition.last))
            while True:
                rows = cursor.fetchmany(BATCH_ROWS)
                if not rows:
                    break
                arrays = [_column(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)
        finally:
            con.close()


class SQLiteDataSource(DataSource):
    """``spark.read.format("sqlite")``: options ``path``, ``table`` and
    ``partitions``; the schema must be given with ``.schema(...)``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self):
        raise ValueError("the sqlite source needs an explicit schema: .schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return SQLiteReader(schema, self.options)
