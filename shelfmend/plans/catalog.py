"""Catalog-wide checks, profiles, estimates and snapshots.

These read the four tables as given, before either job, to validate links,
profile the raw data for run logs, plan skew handling and take snapshots.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.operators import profile as P
from shelfmend.operators import sketches as K
from shelfmend.plans.authors import author_key_backfill, author_link_counts
from shelfmend.session import checkpoint_dir
from shelfmend.sources.catalog import CATALOG_SCHEMAS, Source, join_path, read_table
from shelfmend.sources.sinks import write_table


def _read(spark: SparkSession, source: Source, table: str) -> DataFrame:
    return read_table(spark, source, table)


def orphan_links(spark: SparkSession, source: Source) -> DataFrame:
    """Link targets that no author or subject has, with their row and book counts."""
    authors = _read(spark, source, "authors")
    subjects = _read(spark, source, "subjects")
    return P.orphan_targets(_read(spark, source, "author_book"), "author_id", authors, "author_book").unionByName(
        P.orphan_targets(_read(spark, source, "book_subject"), "subject_id", subjects, "book_subject")
    )


def _quarantine_tagged(spark: SparkSession, source: Source) -> dict[str, tuple[DataFrame, str]]:
    return {
        "author_book": (
            P.quarantine_reason(_read(spark, source, "author_book"), "author_id", _read(spark, source, "authors")),
            "author_id",
        ),
        "book_subject": (
            P.quarantine_reason(_read(spark, source, "book_subject"), "subject_id", _read(spark, source, "subjects")),
            "subject_id",
        ),
    }


def link_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Per link table and reason (null book, null target, orphan): rows and distinct pairs."""
    authors = P.quarantine_counts(
        _read(spark, source, "author_book"), "author_id", _read(spark, source, "authors"), "author_book"
    )
    subjects = P.quarantine_counts(
        _read(spark, source, "book_subject"), "subject_id", _read(spark, source, "subjects"), "book_subject"
    )
    return authors.unionByName(subjects)


class CountMismatchError(RuntimeError):
    """Raised when written rows do not add up to the rows read."""


def run_link_quarantine(spark: SparkSession, source: Source, target_dir: str) -> dict[str, str]:
    """Write the clean and quarantined rows of both link tables and check nothing is lost."""
    out = {}
    for table, (tagged, _) in _quarantine_tagged(spark, source).items():
        clean_path = join_path(target_dir, f"{table}_clean")
        held_path = join_path(target_dir, f"{table}_quarantine")
        write_table(tagged.filter(F.col("reason").isNull()).drop("reason"), clean_path)
        write_table(tagged.filter(F.col("reason").isNotNull()), held_path)
        written = spark.read.parquet(clean_path).count() + spark.read.parquet(held_path).count()
        expected = _read(spark, source, table).count()
        if written != expected:
            raise CountMismatchError(f"{table}: wrote {written} rows, read {expected}")
        out[f"{table}_clean"], out[f"{table}_quarantine"] = clean_path, held_path
    return out


def catalog_profile(spark: SparkSession, source: Source) -> DataFrame:
    """One-row profile of the raw catalog for run logs."""
    return P.catalog_profile(*(_read(spark, source, t) for t in CATALOG_SCHEMAS))


def book_link_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Per book, its author and subject links and distinct targets."""
    return P.book_link_profile(_read(spark, source, "author_book"), _read(spark, source, "book_subject"))


def approx_distinct_author_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Estimated number of distinct author keys (authors left after a merge), NULL keys exact."""
    return K.distinct_estimate(author_key_backfill(spark, source), "normalized_name")


def approx_author_link_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate p50/p90/p99 of book links per author, and the exact maximum."""
    return K.quantiles(author_link_counts(spark, source), "book_count")


def approx_top_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """The 20 subject ids with the most links, to plan skew handling."""
    return K.heavy_hitters(_read(spark, source, "book_subject"), "subject_id", top=20)


def approx_distinct_books(spark: SparkSession, source: Source) -> DataFrame:
    """Estimated distinct books across both link tables, and those without author links."""
    return K.distinct_books(_read(spark, source, "author_book"), _read(spark, source, "book_subject"))


def snapshot_catalog(spark: SparkSession, source: Source, target_dir: str) -> DataFrame:
    """Copy the four tables into Parquet snapshots and report the rows written.

    Each table is read with its declared schema and written under ``target_dir``;
    the run fails if a snapshot's row count differs from its source.
    """
    rows = []
    for table in CATALOG_SCHEMAS:
        df = _read(spark, source, table)
        target = join_path(target_dir, table)
        write_table(df, target)
        written = spark.read.schema(CATALOG_SCHEMAS[table]).parquet(target).count()
        expected = df.count()
        if written != expected:
            raise CountMismatchError(f"{table}: snapshot has {written} rows, source {expected}")
        rows.append((table, written))
    return spark.createDataFrame(rows, "table_name string, rows long")


SNAPSHOT_DIR_CONF = "shelfmend.snapshot.dir"


def catalog_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Snapshot the catalog into a new folder and report the rows written per table.

    The folder is ``<shelfmend.snapshot.dir>/<run id>``; when that setting is absent
    it lies under the cluster's shared checkpoint folder.
    """
    base = spark.conf.get(SNAPSHOT_DIR_CONF, None)
    if not base:
        shared = checkpoint_dir(spark)
        if not shared:
            raise ValueError(f"set {SNAPSHOT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        base = join_path(shared, "snapshots")
    return snapshot_catalog(spark, source, join_path(base, uuid.uuid4().hex))


# ---------------------------------------------------------------- result SQL
# Standard SQL over tables named authors, author_book, subjects and book_subject,
# stating what the reports above return.

ORPHAN_LINKS_SQL = """
SELECT 'author_book' AS link_table, l.author_id AS target_id, count(*) AS n_rows,
       count(DISTINCT l.book_id) AS n_books
FROM author_book l
WHERE l.author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM authors a WHERE a.id = l.author_id)
GROUP BY l.author_id
UNION ALL
SELECT 'book_subject', l.subject_id, count(*), count(DISTINCT l.book_id)
FROM book_subject l
WHERE l.subject_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subjects s WHERE s.id = l.subject_id)
GROUP BY l.subject_id
"""

LINK_QUARANTINE_SQL = """
WITH tagged AS (
  SELECT 'author_book' AS link_table, book_id, author_id AS target,
         CASE WHEN book_id IS NULL THEN 'null_book'
              WHEN author_id IS NULL THEN 'null_target'
              WHEN NOT EXISTS (SELECT 1 FROM authors a WHERE a.id = l.author_id) THEN 'orphan' END AS reason
  FROM author_book l
  UNION ALL
  SELECT 'book_subject', book_id, subject_id,
         CASE WHEN book_id IS NULL THEN 'null_book'
              WHEN subject_id IS NULL THEN 'null_target'
              WHEN NOT EXISTS (SELECT 1 FROM subjects s WHERE s.id = l.subject_id) THEN 'orphan' END
  FROM book_subject l
), pairs AS (
  SELECT link_table, reason, count(*) AS n_pairs
  FROM (SELECT DISTINCT link_table, reason, book_id, target FROM tagged WHERE reason IS NOT NULL) d
  GROUP BY link_table, reason
)
SELECT t.link_table, t.reason, count(*) AS n_rows, any_value(p.n_pairs) AS n_pairs
FROM tagged t JOIN pairs p ON p.link_table = t.link_table AND p.reason = t.reason
GROUP BY t.link_table, t.reason
"""

CATALOG_PROFILE_SQL = """
SELECT
  (SELECT count(*) FROM authors) AS authors_rows,
  (SELECT count(*) FROM authors WHERE name IS NULL) AS authors_null_name,
  (SELECT count(*) FROM subjects) AS subjects_rows,
  (SELECT count(*) FROM subjects
    WHERE strpos(name, '--') > 0 OR strpos(name, '->') > 0 OR strpos(name, ' / ') > 0) AS subject_compounds,
  (SELECT count(*) FROM author_book) AS author_links,
  (SELECT count(*) FROM book_subject) AS subject_links,
  (SELECT count(*) FROM author_book)
    - (SELECT count(*) FROM (SELECT DISTINCT author_id, book_id FROM author_book) d) AS author_link_repeats,
  (SELECT count(*) FROM book_subject)
    - (SELECT count(*) FROM (SELECT DISTINCT book_id, subject_id FROM book_subject) d) AS subject_link_repeats,
  (SELECT count(*) FROM author_book l WHERE author_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM authors a WHERE a.id = l.author_id)) AS author_link_orphans,
  (SELECT count(*) FROM book_subject l WHERE subject_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM subjects s WHERE s.id = l.subject_id)) AS subject_link_orphans,
  (SELECT count(DISTINCT book_id) FROM (
     SELECT book_id FROM author_book UNION ALL SELECT book_id FROM book_subject) b) AS books,
  CAST(COALESCE(
    (SELECT max(n) FROM (SELECT count(*) AS n FROM book_subject WHERE subject_id IS NOT NULL GROUP BY subject_id) c)
      / NULLIF((SELECT count(*) FROM book_subject), 0), 0) AS DOUBLE) AS top_subject_share
"""

BOOK_LINK_PROFILE_SQL = """
SELECT book_id,
       CAST(sum(a) AS BIGINT) AS author_links, count(DISTINCT author_id) AS authors,
       CAST(sum(s) AS BIGINT) AS subject_links, count(DISTINCT subject_id) AS subjects
FROM (
  SELECT book_id, author_id, CAST(NULL AS BIGINT) AS subject_id, 1 AS a, 0 AS s FROM author_book
  UNION ALL
  SELECT book_id, CAST(NULL AS BIGINT), subject_id, 0, 1 FROM book_subject
) l
WHERE book_id IS NOT NULL
GROUP BY book_id
"""

TOP_SUBJECT_IDS_SQL = """
SELECT subject_id, count(*) AS est_count
FROM book_subject WHERE subject_id IS NOT NULL
GROUP BY subject_id
ORDER BY est_count DESC, subject_id
LIMIT 20
"""
