"""The author job and the subject job over one catalog, and its upkeep with new books.

Every run publishes all tables that it changed as one version (see ``shelfmend.sources.versions``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.functions.labels import CLEAN_STEPS, PROPOSALS, SEPARATORS, split_pieces
from shelfmend.operators.ranking import assign_sequential_ids
from shelfmend.operators.split import highest_id, name_lookup
from shelfmend.plans.authors import author_tables, merge_authors
from shelfmend.plans.subjects import normalize_labels
from shelfmend.session import checkpoint_dir, store
from shelfmend.sources.catalog import Source, join_path, read_table
from shelfmend.sources.versions import Version, latest_version, publish

COUNTED_TABLES = ("authors", "author_book", "subjects", "book_subject", "authors_duplicates", "authors_main")


def run_cleanup(spark: SparkSession, source: Source, target: str, split_initials: bool = False, guard: bool = True) -> Version:
    """Merge authors, clean and split subject labels, and publish the result of both in ``target``."""
    earlier = latest_version(spark, target)
    merged = merge_authors(read_table(spark, source, "authors"), read_table(spark, source, "author_book"), split_initials=split_initials)
    labels, links = read_table(spark, source, "subjects"), read_table(spark, source, "book_subject")
    job = normalize_labels(labels, links, guard=guard, mark=earlier.highest_subject_id if earlier else None)
    tables = {**author_tables(merged), "subjects": job.labels, "book_subject": job.links_out, "subject_id_map": job.cascade.id_map}
    return publish(spark, tables, target, job.cascade.mark)


def _row_counts(spark: SparkSession, run: int, version: Version) -> DataFrame:
    counts = [
        spark.read.parquet(version.tables[name]).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(run).alias("run"), F.lit(name).alias("table_name"), "n_rows"
        )
        for name in COUNTED_TABLES
    ]
    return reduce(DataFrame.union, counts)


def catalog_cleanup_job(spark: SparkSession, source: Source) -> DataFrame:
    """Rows in each table after a cleanup, and after another one of its result.

    The second run shows what a scheduled cleanup still finds: usually no duplicates, so its audits are empty.
    """
    target = join_path(checkpoint_dir(spark), "cleanup", spark.sql("SELECT uuid()").first()[0])
    first = run_cleanup(spark, source, target)
    second = run_cleanup(spark, first.tables, target)
    return _row_counts(spark, 1, first).union(_row_counts(spark, 2, second))


# ---------------------------------------------------------------- new books


def heading_names(new_books: DataFrame) -> DataFrame:
    """The label names (book_id, name) that delivered headings stand for: tidied, then split on each separator."""
    name = F.col("name")
    names = new_books.where("book_id IS NOT NULL").select("book_id", F.explode("headings").alias("name")).where("name IS NOT NULL")
    for step in CLEAN_STEPS:
        names = names.withColumn("name", F.coalesce(PROPOSALS[step](name), name))
    for separator in SEPARATORS:
        pieces = F.when(name.contains(separator), split_pieces(name, separator)).otherwise(F.array(name))
        names = names.select("book_id", F.explode(pieces).alias("name"))
    return names.distinct()


def file_headings(new_books: DataFrame, labels: DataFrame, links: DataFrame) -> DataFrame:
    """``book_id``, ``name``, ``subject_id`` (NULL for a new name) and ``is_linked`` for all delivered headings."""
    lookup = store(name_lookup(labels))
    found = store(heading_names(new_books).join(lookup, "name", "left").where("name <> '' OR subject_id IS NOT NULL"))
    known = links.select("book_id", "subject_id").join(found.select("book_id", "subject_id"), ["book_id", "subject_id"], "left_semi")
    linked = known.distinct().withColumn("linked", F.lit(True))
    filed = found.join(linked, ["book_id", "subject_id"], "left")
    return filed.select("book_id", "name", "subject_id", F.coalesce("linked", F.lit(False)).alias("is_linked"))


def subject_import_job(spark: SparkSession, source: Source) -> DataFrame:
    """The headings of newly delivered books, filed under the labels of the cleaned catalog."""
    job = normalize_labels(read_table(spark, source, "subjects"), read_table(spark, source, "book_subject"))
    return file_headings(read_table(spark, source, "new_books"), job.labels, store(job.links_out))


def add_headings(labels: DataFrame, links: DataFrame, filed: DataFrame, mark: int = 0) -> tuple[DataFrame, DataFrame, int]:
    """Labels and links with what ``filed`` (from ``file_headings``) adds, and the highest label id after it.

    New names get ids above ``mark`` and above those of all labels.
    """
    names = filed.where("subject_id IS NULL").select("name").distinct()
    mark = max(mark, highest_id(labels))
    added, count = assign_sequential_ids(names, [F.col("name")], start=mark)
    added = store(added)
    new_links = filed.where("NOT is_linked").join(added.select("name", "id"), "name", "left")
    new_links = new_links.select("book_id", F.coalesce("subject_id", "id").alias("subject_id"))
    return labels.unionByName(added, allowMissingColumns=True), links.unionByName(new_links), mark + count


def run_subject_import(spark: SparkSession, delivery: Source, target: str) -> Version:
    """File the ``new_books`` of ``delivery`` in the latest version of ``target``, which a subject job published.

    Each new name becomes a label, and each book gets the links that it lacks. Filing the same delivery
    again adds nothing.
    """
    catalog = latest_version(spark, target)
    if catalog is None:
        raise ValueError(f"{target} holds no published catalog")
    labels, links = read_table(spark, catalog.tables, "subjects"), read_table(spark, catalog.tables, "book_subject")
    filed = store(file_headings(read_table(spark, delivery, "new_books"), labels, links))
    subjects, book_subject, mark = add_headings(labels, links, filed, catalog.highest_subject_id)
    return publish(spark, {"subjects": subjects, "book_subject": book_subject}, target, mark)
