"""Lists for editors who look after an author merge: what it may have missed, and what it may have got wrong.

Each public function takes ``(spark, catalog)`` and returns a DataFrame. Nothing is merged here.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmend.operators.merge import AUTHOR_COLUMNS, MergeResult, merge_by_key
from shelfmend.operators.similar_keys import count_shared, initials_pairs, single_edit_pairs
from shelfmend.plans.authors import keyed_authors, merge_authors
from shelfmend.plans.subjects import final_labels, normalize_labels
from shelfmend.session import store
from shelfmend.sources.catalog import Source, read_names, read_table


def _merged_by_name(spark: SparkSession, source: Source) -> tuple[MergeResult, DataFrame]:
    """The author merge with every key computed from its name, and the remaining ids with their keys."""
    keyed = keyed_authors(read_table(spark, source, "authors").select("id", "name"), key_source="computed").drop("name")
    # Nothing here lists names, so keys stand in for them.
    columns = replace(AUTHOR_COLUMNS, name=AUTHOR_COLUMNS.key)
    result = merge_by_key(keyed, read_table(spark, source, "author_book"), columns)
    return result, store(result.entities.select("id", F.col("normalized_name").alias("key")))


def author_typo_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Remaining authors whose keys are one typing error apart, with the number of books they share."""
    result, keys = _merged_by_name(spark, source)
    pairs = store(single_edit_pairs(keys))
    return count_shared(pairs, result.links, "id_a", "id_b", "author_id", "book_id", "shared_books").select(
        "id_a", "id_b", "key_a", "key_b", "shared_books"
    )


def author_initials_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Remaining authors known by initials, with the full names they may stand for.

    ``full_names`` counts those of one short name: an editor can settle a single one quickly.
    """
    result, keys = _merged_by_name(spark, source)
    pairs = store(initials_pairs(keys))
    counted = count_shared(pairs, result.links, "short_id", "full_id", "author_id", "book_id", "shared_books")
    per_short = F.count(F.lit(1)).over(Window.partitionBy("short_id"))
    return counted.select("short_id", "full_id", per_short.alias("full_names"), "shared_books")


def author_merge_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """What each merged-away author has in common with its survivor: books, co-authors and subjects.

    A pair that shares none of them may be two people of one name.
    """
    given = read_names(spark, source)
    merged = merge_authors(given.authors, given.author_book)
    job = normalize_labels(given.subjects, given.book_subject)
    pairs = merged.merge_map
    main = F.col("main_author_id").alias("main")
    owners = pairs.select(F.col("duplicate_id").alias("author_id"), main).union(pairs.select("main_author_id", main).distinct())
    owned = given.author_book.where("book_id IS NOT NULL").join(owners, "author_id").select("main", F.col("author_id").alias("owner"), "book_id")
    books = store(owned.distinct())
    left = merged.entities.select(F.col("id").alias("author_id"))
    authors = merged.links.join(left, "author_id", "left_semi").select("book_id", F.col("author_id").alias("item"))
    # A survivor is on all of its own books and on its duplicates', so it isn't a co-author of either.
    coauthors = books.join(authors, "book_id").where("item <> main")
    labels = store(final_labels(given.subjects, job).groupBy("subject_id").agg(F.collect_set("id").alias("items")))
    # Labels of a link are listed in one row until its book's authors are found.
    subjects = books.join(given.book_subject.join(labels, "subject_id"), "book_id").select("main", "owner", F.explode("items").alias("item"))
    counts = [
        books.where("owner <> main").groupBy(F.col("owner").alias("duplicate_id")).agg(F.count(F.lit(1)).alias("duplicate_books")),
        _shared_with_main(books.withColumnRenamed("book_id", "item"), "shared_books"),
        _shared_with_main(coauthors, "shared_coauthors"),
        _shared_with_main(subjects, "shared_subjects"),
    ]
    evidence = pairs
    for count in counts:
        evidence = evidence.join(count, "duplicate_id", "left")
    names = ["duplicate_books", "shared_books", "shared_coauthors", "shared_subjects"]
    return evidence.select("duplicate_id", "main_author_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names])


def _shared_with_main(items: DataFrame, name: str) -> DataFrame:
    """Per ``duplicate_id``, how many distinct ``item`` values ``items`` (main, owner, item) gives to it and to its ``main``.

    All that is compared for one item of one survivor meets in a single shuffle.
    """
    met = items.select("main", "owner", "item").repartition("main", "item").distinct()
    has_main = F.max(F.col("owner") == F.col("main")).over(Window.partitionBy("main", "item"))
    both = met.withColumn("has_main", has_main).where("has_main AND owner <> main")
    return both.groupBy(F.col("owner").alias("duplicate_id")).agg(F.count(F.lit(1)).alias(name))
