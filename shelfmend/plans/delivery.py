"""Deliveries of new authors, links and books, merged into a catalog that was already cleaned.

A delivery is three tables: ``new_authors`` (new rows, and corrected ones under the ids of old rows),
``new_author_book`` and ``new_books`` (headings as text). Authors are merged with those that the catalog
holds, headings are filed under its labels, and the search index learns only of the books whose record changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.operators.merge import AUTHOR_COLUMNS, repoint_links
from shelfmend.plans.authors import AUTHOR_OUTPUT, UpsertResult, merge_authors, upsert_merge
from shelfmend.plans.cleanup import add_headings, file_headings
from shelfmend.plans.subjects import normalize_labels
from shelfmend.session import store
from shelfmend.sources.catalog import CATALOG_SCHEMAS, DELIVERY_SCHEMAS, Catalog, Source, read_catalog, read_names, read_table
from shelfmend.sources.versions import Version, latest_version, publish


def _read_delivery(spark: SparkSession, source: Source) -> tuple[DataFrame, ...]:
    """``new_authors``, ``new_author_book`` and ``new_books``; a table without a declared column is refused."""
    return tuple(read_table(spark, source, name) for name in DELIVERY_SCHEMAS)


def author_merge_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """The authors that remain after a delivery is merged into the merged catalog."""
    merged = merge_authors(read_table(spark, source, "authors"), read_table(spark, source, "author_book"))
    new_authors, new_links, _ = _read_delivery(spark, source)
    result = upsert_merge(merged.entities, merged.links, new_authors, new_links, merged.merge_map)
    return result.authors.select(*AUTHOR_OUTPUT)


def _names(links: DataFrame, named: DataFrame, link: str) -> DataFrame:
    """Each link's book and the name it points at, NULL where there is none."""
    return links.join(named.select(F.col("id").alias(link), "name"), link, "left")


def touched_books(links: DataFrame, after: UpsertResult, new_authors: DataFrame, new_links: DataFrame, new_books: DataFrame) -> DataFrame:
    """The ``book_id`` values whose record a delivery may change; all other books stay as they are.

    They are the delivered books, those of delivered links, and those that ``links``, the author links before,
    give to an author who was delivered again or is merged now.
    """
    authors = new_authors.select(F.col("id").alias("author_id")).union(after.merge_map.select(AUTHOR_COLUMNS.duplicate)).distinct()
    books = links.join(authors, "author_id", "left_semi").select("book_id")
    return books.union(new_links.select("book_id")).union(new_books.select("book_id")).where("book_id IS NOT NULL").distinct()


def record_changes(
    before: Catalog, books: DataFrame, after: UpsertResult, filed: DataFrame, new_books: DataFrame, touched: DataFrame
) -> DataFrame:
    """Search index records that a delivery adds or changes: ``book_id``, ``change``, ``authors`` and ``subjects``.

    ``books`` holds further ``book_id`` values that had a record before, with or without names. Only ``touched``
    books are looked at: all their names of both states meet in one shuffle by book. Subjects only ever join
    a book, so their links are read once.
    """

    def near(links: DataFrame) -> DataFrame:
        return links.join(touched, "book_id", "left_semi")

    nothing = F.lit(None).cast("string").alias("name")
    parts = {
        "old_authors": _names(near(before.author_book), before.authors, "author_id"),
        "authors": _names(near(after.links), after.authors, "author_id"),
        "old_subjects": _names(near(before.book_subject), before.subjects, "subject_id"),
        "new_subjects": filed,
        "old_books": near(books).select("book_id", nothing),
        "new_books": new_books.select("book_id", nothing),
    }
    rows = None
    for part, named in parts.items():
        tagged = named.select("book_id", F.lit(part).alias("part"), "name")
        rows = tagged if rows is None else rows.union(tagged)
    part = F.col("part")
    lists = [F.sort_array(F.collect_set(F.when(part == p, F.col("name")))).alias(p) for p in parts if not p.endswith("books")]
    records = rows.where("book_id IS NOT NULL").repartition("book_id").groupBy("book_id").agg(F.max(part.startswith("old")).alias("known"), *lists)
    subjects = F.sort_array(F.array_union("old_subjects", "new_subjects"))
    differs = (F.col("authors") != F.col("old_authors")) | (subjects != F.col("old_subjects"))
    change = F.when(~F.col("known"), "add").when(differs, "replace")
    return records.select("book_id", change.alias("change"), "authors", subjects.alias("subjects")).where("change IS NOT NULL")


def catalog_delivery_job(spark: SparkSession, source: Source) -> DataFrame:
    """Search index records that a delivery adds to the cleaned catalog or changes in it."""
    new_authors, new_links, new_books = _read_delivery(spark, source)
    given = read_names(spark, source)
    merged = merge_authors(given.authors, given.author_book)
    links = store(merged.links)
    after = upsert_merge(merged.entities, links, new_authors, new_links, merged.merge_map)
    touched = store(touched_books(links, after, new_authors, new_links, new_books))
    subject_links = store(given.book_subject.join(touched, "book_id", "left_semi"))
    job = normalize_labels(given.subjects, subject_links)
    cleaned = Catalog(merged.entities, links, job.labels, store(job.links_out))
    filed = store(file_headings(new_books, cleaned.subjects, cleaned.book_subject))
    # Links of labels that split into nothing are gone, but their books had a record.
    return record_changes(cleaned, subject_links, after, filed, new_books, touched)


def run_delivery(spark: SparkSession, delivery: Source, target: str) -> Version:
    """Merge ``delivery`` into the latest version of ``target``, which a cleanup published.

    The next version holds the updated catalog tables, the merge map with all removed authors so far, and
    ``changed_books``, the records to send to the search index. Links have no key, so a delivery that
    comes twice counts twice; one that failed left nothing behind and can be given again.
    """
    new_authors, new_links, new_books = _read_delivery(spark, delivery)
    version = latest_version(spark, target)
    if version is None or not {*CATALOG_SCHEMAS, "authors_map"} <= version.tables.keys():
        raise ValueError(f"{target} holds no cleaned catalog")
    catalog = read_catalog(spark, version.tables)
    earlier_map = spark.read.parquet(version.tables["authors_map"])
    after = upsert_merge(catalog.authors, catalog.author_book, new_authors, new_links, earlier_map)
    filed = store(file_headings(new_books, catalog.subjects, catalog.book_subject))
    subjects, book_subject, mark = add_headings(catalog.subjects, catalog.book_subject, filed, version.highest_subject_id)
    # Authors removed earlier follow their survivor if that was merged now; those delivered again are authors again.
    moved = earlier_map.join(new_authors.select(F.col("id").alias(AUTHOR_COLUMNS.duplicate)), AUTHOR_COLUMNS.duplicate, "left_anti")
    moved = repoint_links(moved.withColumnRenamed(AUTHOR_COLUMNS.main, AUTHOR_COLUMNS.link), after.merge_map)
    touched = store(touched_books(catalog.author_book, after, new_authors, new_links, new_books))
    tables = {
        "authors": after.authors.select(*AUTHOR_OUTPUT),
        "author_book": after.links,
        "authors_map": moved.withColumnRenamed(AUTHOR_COLUMNS.link, AUTHOR_COLUMNS.main).unionByName(after.merge_map),
        "subjects": subjects,
        "book_subject": book_subject,
        "changed_books": record_changes(catalog, catalog.book_subject, after, filed, new_books, touched),
    }
    return publish(spark, tables, target, mark)
