"""Reading the input tables: typed Parquet scans, ingest jobs and the SQLite reader."""

from cityscope.sources.tables import SchemaMismatch, conform, read_tables, scan_table

__all__ = ["SchemaMismatch", "conform", "read_tables", "scan_table"]
