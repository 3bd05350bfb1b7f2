"""Catalog sources (Parquet folders, JDBC) and sinks (new targets only)."""

from shelfmend.sources.catalog import (
    AUTHOR_BOOK_SCHEMA,
    AUTHORS_SCHEMA,
    BOOK_SUBJECT_SCHEMA,
    CATALOG_SCHEMAS,
    SUBJECTS_SCHEMA,
    Catalog,
    JdbcSource,
    SchemaMismatchError,
    read_catalog,
    read_table,
    table_path,
)
from shelfmend.sources.sinks import SourceOverwriteError, check_target, write_audit, write_table

__all__ = [
    "AUTHORS_SCHEMA",
    "AUTHOR_BOOK_SCHEMA",
    "BOOK_SUBJECT_SCHEMA",
    "CATALOG_SCHEMAS",
    "SUBJECTS_SCHEMA",
    "Catalog",
    "JdbcSource",
    "SchemaMismatchError",
    "SourceOverwriteError",
    "check_target",
    "read_catalog",
    "read_table",
    "table_path",
    "write_audit",
    "write_table",
]
