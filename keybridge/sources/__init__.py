"""Readers and writers: CSV exports, workbooks, Parquet tables and JDBC targets."""

from keybridge.sources.csv import MissingColumns, audit_csv, read_csv, write_csv
from keybridge.sources.tables import LoadResult, append, read_table, replace, write_conformed

__all__ = [
    "LoadResult",
    "MissingColumns",
    "append",
    "audit_csv",
    "read_csv",
    "read_table",
    "replace",
    "write_conformed",
    "write_csv",
]
