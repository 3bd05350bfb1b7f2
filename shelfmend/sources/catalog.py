"""Reading catalog tables with declared schemas.

Tables are read with a fixed schema instead of an inferred one, so a source
that drifts (a column renamed or retyped) fails at read time rather than
producing a silently different result. Parquet is the default; a JDBC source
(the catalog's home in a relational database) is read in parallel slices of its
id column.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUTHORS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("normalized_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

AUTHOR_BOOK_SCHEMA = T.StructType(
    [
        T.StructField("author_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
    ]
)

SUBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

BOOK_SUBJECT_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
    ]
)

NEW_BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("import_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("headings", T.ArrayType(T.StringType())),
    ]
)

NEW_AUTHORS_SCHEMA = T.StructType([f for f in AUTHORS_SCHEMA if f.name != "normalized_name"])

CATALOG_SCHEMAS = {
    "authors": AUTHORS_SCHEMA,
    "author_book": AUTHOR_BOOK_SCHEMA,
    "subjects": SUBJECTS_SCHEMA,
    "book_subject": BOOK_SUBJECT_SCHEMA,
}

DELIVERY_SCHEMAS = {
    "new_authors": NEW_AUTHORS_SCHEMA,
    "new_author_book": AUTHOR_BOOK_SCHEMA,
    "new_books": NEW_BOOKS_SCHEMA,
}

# Columns that a table may lack: they are read as NULL.
OPTIONAL_COLUMNS = {"normalized_name"}


class SchemaMismatchError(ValueError):
    """Raised when a stored table lacks a declared column or holds it in another type."""


@dataclass(frozen=True)
class JdbcSource:
    """A catalog held in a relational database reachable over JDBC.

    ``partition_bounds`` maps a table to (column, lower, upper): Spark then reads
    ``num_partitions`` slices of that column in parallel instead of one stream.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 8
    fetch_size: int = 10_000
    partition_bounds: dict[str, tuple[str, int, int]] = field(default_factory=dict)


#: Where a job reads its tables.
Source = str | dict[str, str] | JdbcSource


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``hdfs://`` intact."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def table_path(catalog: str | dict[str, str], table: str) -> str:
    """Location of a table: ``<table>.parquet`` in a catalog folder, or as a published version lists it."""
    return join_path(catalog, f"{table}.parquet") if isinstance(catalog, str) else catalog[table]


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read one catalog table with its declared schema.

    ``source`` is a folder of ``<table>.parquet`` files, a dict of table paths (such as the tables
    of a published version) or a ``JdbcSource``. The files' own columns
    are compared with the declared ones first: read with a schema, a renamed column would be all NULL.
    """
    schema = (CATALOG_SCHEMAS | DELIVERY_SCHEMAS)[table]
    if isinstance(source, JdbcSource):
        return _read_jdbc(spark, source, table, schema)
    path = table_path(source, table)
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def check_schema(stored: T.StructType, declared: T.StructType, path: str) -> None:
    """Refuse a table without a declared column, or with another type in it."""
    types = {f.name: f.dataType.simpleString() for f in stored}
    wrong = [
        f"{f.name} is {types.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
        for f in declared
        if types.get(f.name) != f.dataType.simpleString() and not (f.name in OPTIONAL_COLUMNS and f.name not in types)
    ]
    if wrong:
        raise SchemaMismatchError(f"{path}: {'; '.join(wrong)}")


def _read_jdbc(spark: SparkSession, source: JdbcSource, table: str, schema: T.StructType) -> DataFrame:
    reader = (
        spark.read.format("jdbc")
        .option("url", source.url)
        .option("dbtable", table)
        .option("fetchsize", str(source.fetch_size))
        .option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    )
    for key, value in source.properties.items():
        reader = reader.option(key, value)
    if table in source.partition_bounds:
        column, lower, upper = source.partition_bounds[table]
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(source.num_partitions))
        )
    return reader.load().select(*[f.name for f in schema])


@dataclass(frozen=True)
class Catalog:
    """The four catalog tables."""

    authors: DataFrame
    author_book: DataFrame
    subjects: DataFrame
    book_subject: DataFrame


def read_catalog(spark: SparkSession, source: Source) -> Catalog:
    """Read all four catalog tables from ``source``."""
    return Catalog(**{name: read_table(spark, source, name) for name in CATALOG_SCHEMAS})


def read_names(spark: SparkSession, source: Source) -> Catalog:
    """All four catalog tables without the dates of authors and subjects, for reports that only need names."""
    given, dates = read_catalog(spark, source), ("created_at", "updated_at")
    return Catalog(given.authors.drop(*dates), given.author_book, given.subjects.drop(*dates), given.book_subject)
