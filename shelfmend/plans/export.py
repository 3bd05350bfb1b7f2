"""The cleaned catalog for other systems: records for a search index, and changes for the database it came from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.operators.merge import repoint_links
from shelfmend.operators.split import relink
from shelfmend.plans.authors import merge_authors
from shelfmend.plans.subjects import final_labels, normalize_labels
from shelfmend.session import store
from shelfmend.sources.catalog import CATALOG_SCHEMAS, Catalog, Source, read_catalog, read_names
from shelfmend.sources.versions import Version, publish


def book_records(authors: DataFrame, author_book: DataFrame, subject_names: DataFrame, book_subject: DataFrame) -> DataFrame:
    """One row per non-null ``book_id`` of the links: its sorted distinct ``authors`` and ``subjects``.

    ``subject_names`` (subject_id, names) lists what each link of ``book_subject`` stands for. Links go to their
    book's partition before they are grouped: few of them repeat, so combining them earlier would only cost memory.
    """
    writers = author_book.where("book_id IS NOT NULL").join(authors.select(F.col("id").alias("author_id"), "name"), "author_id", "left")
    labels = book_subject.where("book_id IS NOT NULL").join(subject_names, "subject_id", "left")
    rows = writers.select("book_id", F.col("name").alias("author"), F.lit(None).cast("array<string>").alias("names")).union(
        labels.select("book_id", F.lit(None).cast("string"), "names")
    )
    subjects = F.array_distinct(F.flatten(F.collect_set("names")))
    lists = [F.sort_array(F.collect_set("author")).alias("authors"), F.sort_array(subjects).alias("subjects")]
    return rows.repartition("book_id").groupBy("book_id").agg(*lists)


def book_catalog_export(spark: SparkSession, source: Source) -> DataFrame:
    """One record per book for a search index: the names of its merged authors and of its final subjects."""
    given = read_names(spark, source)
    merged = merge_authors(given.authors, given.author_book)
    job = normalize_labels(given.subjects, given.book_subject)
    names = final_labels(given.subjects, job).groupBy("subject_id").agg(F.collect_set("name").alias("names"))
    return book_records(merged.entities, merged.links, store(names), given.book_subject)


def run_book_export(spark: SparkSession, source: Source, target: str) -> Version:
    """Publish the search index records in ``target`` as table ``books``."""
    return publish(spark, {"books": book_catalog_export(spark, source)}, target)


def row_changes(given: DataFrame, cleaned: DataFrame, table: str) -> DataFrame:
    """Rows of a table with ids that were deleted, inserted or renamed."""
    old = given.select("id", F.col("name").alias("old"), F.lit(True).alias("was"))
    new = cleaned.select("id", F.col("name").alias("new"), F.lit(True).alias("now"))
    action = F.when(F.col("now").isNull(), "delete").when(F.col("was").isNull(), "insert").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    changes = old.join(new, "id", "full").withColumn("action", action).where("action IS NOT NULL")
    return changes.selectExpr(f"'{table}' AS table_name", "action", "id", "CAST(NULL AS BIGINT) AS book_id", "new AS name", "1L AS copies")


def link_changes(given: DataFrame, cleaned: DataFrame, table: str, link: str) -> DataFrame:
    """Pairs that a link table holds more or less often than before. One grouping counts both tables."""
    both = cleaned.select(link, "book_id", F.lit(1).alias("n")).union(given.select(link, "book_id", F.lit(-1)))
    return _counted_changes(both.groupBy(link, "book_id").agg(F.sum("n").alias("n")), table, link)


def _counted_changes(counts: DataFrame, table: str, link: str) -> DataFrame:
    return counts.where("n <> 0").selectExpr(
        f"'{table}' AS table_name", "IF(n > 0, 'insert', 'delete') AS action", f"{link} AS id", "book_id", "CAST(NULL AS STRING) AS name", "abs(n) AS copies"
    )


def moved_link_changes(given: DataFrame, ids: DataFrame, moved: Callable[[DataFrame], DataFrame], table: str, link: str) -> DataFrame:
    """What ``link_changes`` finds between ``given`` and ``moved(given)``, where ``moved`` depends on the link's id alone.

    One link for each of ``ids``, those that may change, shows what becomes of all links to that id. Links
    to other ids stay and need no count. Changes are spread out only where the links of a book meet.
    """
    one = ids.select(F.col("id").alias(link), F.col("id").alias("book_id")).distinct()
    signed = F.struct(F.col("id"), F.when(F.col("action") == "insert", F.col("copies")).otherwise(-F.col("copies")).alias("n"))
    steps = link_changes(one, moved(one), table, link).groupBy(F.col("book_id").alias(link)).agg(F.collect_list(signed).alias("steps"))
    rows = given.join(store(steps), link).select("book_id", "steps").repartition("book_id").select("book_id", F.inline("steps"))
    return _counted_changes(rows.groupBy("id", "book_id").agg(F.sum("n").alias("n")), table, "id")


def apply_row_changes(given: DataFrame, changes: DataFrame) -> DataFrame:
    """``given`` (id, name) after ``changes`` of its table."""
    changed = changes.select("id", "action", F.col("name").alias("new"))
    renamed = F.when(F.col("action").isNull(), F.col("name")).otherwise(F.col("new"))
    return given.join(changed, "id", "full").where("NOT action <=> 'delete'").select("id", renamed.alias("name"))


def apply_link_changes(given: DataFrame, changes: DataFrame, link: str) -> DataFrame:
    """``given`` links after ``changes`` of their table."""
    signed = changes.selectExpr(f"id AS {link}", "book_id", "IF(action = 'insert', copies, -copies) AS n")
    counts = given.select(link, "book_id", F.lit(1).alias("n")).union(signed).groupBy(link, "book_id").agg(F.sum("n").alias("n"))
    return counts.where("n > 0").select(link, "book_id", F.explode(F.sequence(F.lit(1), F.col("n")))).select(link, "book_id")


def cleaned_catalog(given: Catalog) -> Catalog:
    """All four tables after the author job and the subject job."""
    merged = merge_authors(given.authors, given.author_book)
    job = normalize_labels(given.subjects, given.book_subject)
    return Catalog(merged.entities, merged.links, job.labels, job.links_out)


def catalog_changes(given: Catalog, cleaned: Catalog) -> DataFrame:
    """All row changes that turn one catalog into the other."""
    return (
        row_changes(given.authors, cleaned.authors, "authors")
        .union(row_changes(given.subjects, cleaned.subjects, "subjects"))
        .union(link_changes(given.author_book, cleaned.author_book, "author_book", "author_id"))
        .union(link_changes(given.book_subject, cleaned.book_subject, "book_subject", "subject_id"))
    )


def catalog_write_back(spark: SparkSession, source: Source) -> DataFrame:
    """Every row change that turns the stored catalog into the cleaned one, to update a database in place."""
    given = read_names(spark, source)
    merged = merge_authors(given.authors, given.author_book)
    job = normalize_labels(given.subjects, given.book_subject)
    gone, split = merged.merge_map.select(F.col("duplicate_id").alias("id")), job.cascade.id_map.select(F.col("old_id").alias("id"))
    return (
        row_changes(given.authors, merged.entities, "authors")
        .union(row_changes(given.subjects, job.labels, "subjects"))
        .union(moved_link_changes(given.author_book, gone, lambda links: repoint_links(links, merged.merge_map), "author_book", "author_id"))
        .union(moved_link_changes(given.book_subject, split, lambda links: relink(links, job.cascade.id_map), "book_subject", "subject_id"))
    )


class ChangesDifferError(RuntimeError):
    """Raised when the listed changes do not lead to the cleaned tables."""


def run_write_back(spark: SparkSession, source: Source, target: str) -> Version:
    """Publish the changes in ``target`` as table ``changes``, after applying them to the given tables as a trial."""
    given = read_catalog(spark, source)
    cleaned = cleaned_catalog(given)
    changes = store(catalog_changes(given, cleaned))
    own = {name: changes.where(F.col("table_name") == name) for name in CATALOG_SCHEMAS}
    after = Catalog(
        apply_row_changes(given.authors, own["authors"]),
        apply_link_changes(given.author_book, own["author_book"], "author_id"),
        apply_row_changes(given.subjects, own["subjects"]),
        apply_link_changes(given.book_subject, own["book_subject"], "subject_id"),
    )
    left = catalog_changes(after, cleaned).first()
    if left is not None:
        raise ChangesDifferError(f"the changes leave out {left}")
    return publish(spark, {"changes": changes}, target)
