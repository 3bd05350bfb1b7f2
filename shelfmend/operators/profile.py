"""Validating and profiling catalog tables.

Link tables have no key and may repeat rows, hold NULLs or point at deleted
entities. Every report here starts from one grouping of a link table by its
(book, target) pair, with the row count of each pair and whether its target
exists. Repeats, orphans, distinct books and distinct targets all derive from
those pair counts, so each link table is scanned and shuffled once per report,
and no distinct aggregate (which would copy every row once per distinct column)
is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmend.functions.labels import SEPARATORS


#: Links that one task groups, on average.
LINKS_PER_TASK = 250_000


def by_pair(links: DataFrame, link_col: str, rows: int | None = None) -> DataFrame:
    """Links with the rows of each (book_id, target) pair in one partition.

    Few links repeat. Grouped where they were read, they would fill a hash table with nearly every row of a
    file slice. Here the number of partitions follows that of the links (about ``rows``; counted when not
    given), so that a larger table makes more tasks, not larger ones.
    """
    rows = links.count() if rows is None else rows
    return links.repartition(rows // LINKS_PER_TASK + 1, "book_id", link_col)


def distinct_pairs(links: DataFrame, link_col: str, rows: int | None = None) -> DataFrame:
    """Each (book_id, target) pair once, NULLs comparing equal. ``rows``: about how many links there are, if known."""
    return by_pair(links, link_col, rows).dropDuplicates(["book_id", link_col])


def link_pairs(links: DataFrame, link_col: str, entities: DataFrame | None = None) -> DataFrame:
    """Each distinct (book_id, target) pair with its row count ``n`` (NULLs form pairs too).

    With ``entities``, ``known`` tells whether a non-NULL target is an entity id.
    The pairs are fewer than the rows where rows repeat, and the existence check
    joins the pairs, not the raw rows.
    """
    pairs = by_pair(links, link_col).groupBy("book_id", link_col).agg(F.count(F.lit(1)).alias("n"))
    if entities is None:
        return pairs
    ids = entities.select(F.col("id").alias("_id")).withColumn("_hit", F.lit(True))
    joined = pairs.join(ids, pairs[link_col] == ids["_id"], "left")
    return joined.withColumn("known", F.coalesce(F.col("_hit"), F.lit(False))).drop("_id", "_hit")


def orphan_targets(links: DataFrame, link_col: str, entities: DataFrame, table: str) -> DataFrame:
    """Per target id that no entity has: link rows and distinct non-NULL books."""
    pairs = link_pairs(links.filter(F.col(link_col).isNotNull()), link_col, entities).filter(~F.col("known"))
    return pairs.groupBy(F.col(link_col).alias("target_id")).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count("book_id").alias("n_books"),
    ).select(F.lit(table).alias("link_table"), "target_id", "n_rows", "n_books")


def quarantine_reason(links: DataFrame, link_col: str, entities: DataFrame) -> DataFrame:
    """Links with ``reason``: null_book, null_target, orphan, or NULL for usable rows."""
    ids = entities.select(F.col("id").alias("_id")).withColumn("_hit", F.lit(True))
    tagged = links.join(ids, links[link_col] == ids["_id"], "left")
    reason = (
        F.when(F.col("book_id").isNull(), F.lit("null_book"))
        .when(F.col(link_col).isNull(), F.lit("null_target"))
        .when(F.col("_hit").isNull(), F.lit("orphan"))
    )
    return tagged.withColumn("reason", reason).drop("_id", "_hit")


def quarantine_counts(links: DataFrame, link_col: str, entities: DataFrame, table: str) -> DataFrame:
    """Per reason: rows and distinct (book, target) pairs, NULLs comparing equal."""
    reason = (
        F.when(F.col("book_id").isNull(), F.lit("null_book"))
        .when(F.col(link_col).isNull(), F.lit("null_target"))
        .when(~F.col("known"), F.lit("orphan"))
    )
    pairs = link_pairs(links, link_col, entities).withColumn("reason", reason)
    return (
        pairs.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_pairs"))
        .select(F.lit(table).alias("link_table"), "reason", "n_rows", "n_pairs")
    )


def book_link_profile(author_book: DataFrame, book_subject: DataFrame) -> DataFrame:
    """Per non-NULL book: author links, distinct authors, subject links, distinct subjects.

    The (book, target) pair counts of both tables are stacked and grouped by book
    once: a pair adds its rows to the links and one to the distinct targets (when
    the target is not NULL). Partial aggregation keeps a hot book cheap.
    """
    zero = F.lit(0).cast("long")

    def pair_rows(links: DataFrame, link_col: str, rows: str, targets: str) -> DataFrame:
        pairs = link_pairs(links.filter(F.col("book_id").isNotNull()), link_col)
        figures = {
            "author_links": zero, "authors": zero, "subject_links": zero, "subjects": zero,
            rows: F.col("n").cast("long"), targets: F.col(link_col).isNotNull().cast("long"),
        }
        return pairs.select("book_id", *[value.alias(name) for name, value in figures.items()])

    stacked = pair_rows(author_book, "author_id", "author_links", "authors").unionByName(
        pair_rows(book_subject, "subject_id", "subject_links", "subjects")
    )
    return stacked.groupBy("book_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("author_links", "authors", "subject_links", "subjects")]
    )


def _tagged(pairs: DataFrame, link_col: str, tag: str) -> DataFrame:
    """Pair counts of one link table as (book_id, _table, n, _orphan)."""
    orphan = F.col(link_col).isNotNull() & ~F.col("known")
    return pairs.select("book_id", F.lit(tag).alias("_table"), "n", orphan.alias("_orphan"))


def _per_table(tag: str) -> list[Column]:
    """Per-book sums of one link table: its rows, distinct pairs and orphan rows."""
    mine = F.col("_table") == F.lit(tag)
    return [
        F.sum(F.when(mine, F.col("n")).otherwise(0)).alias(f"{tag}_links"),
        F.count_if(mine).alias(f"_{tag}_pairs"),
        F.sum(F.when(mine & F.col("_orphan"), F.col("n")).otherwise(0)).alias(f"{tag}_link_orphans"),
    ]


def catalog_profile(authors: DataFrame, author_book: DataFrame, subjects: DataFrame, book_subject: DataFrame) -> DataFrame:
    """One row profiling the raw catalog: sizes, NULLs, repeats, orphans, compounds, hot share.

    Each dimension table is aggregated once. The pair counts of both link tables
    are grouped by book in one shuffle: link rows, distinct pairs and orphan rows
    are sums, so their totals over the per-book rows equal the totals over the
    pairs, and the same per-book rows count the distinct books. The hottest
    subject comes from one grouping of the subject pairs by subject id. The
    four one-row results are stacked and pivoted into one row.
    """
    is_compound = F.lit(False)
    for sep in SEPARATORS:
        is_compound = is_compound | F.coalesce(F.col("name").contains(sep), F.lit(False))
    author_pairs = link_pairs(author_book, "author_id", authors)
    subject_pairs = link_pairs(book_subject, "subject_id", subjects)
    per_book = (
        _tagged(author_pairs, "author_id", "author")
        .unionByName(_tagged(subject_pairs, "subject_id", "subject"))
        .groupBy("book_id")
        .agg(*_per_table("author"), *_per_table("subject"))
    )
    links = per_book.agg(
        F.count("book_id").alias("books"),
        *[F.sum(c).alias(c) for t in ("author", "subject") for c in (f"{t}_links", f"_{t}_pairs", f"{t}_link_orphans")],
    ).select(
        "books",
        "author_links",
        "subject_links",
        (F.col("author_links") - F.col("_author_pairs")).alias("author_link_repeats"),
        (F.col("subject_links") - F.col("_subject_pairs")).alias("subject_link_repeats"),
        "author_link_orphans",
        "subject_link_orphans",
    )
    hottest = (
        subject_pairs.filter(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(F.sum("n").alias("n"))
        .agg(F.max("n").alias("top_subject_share"))
    )
    author_figures = authors.agg(
        F.count(F.lit(1)).alias("authors_rows"), F.count_if(F.col("name").isNull()).alias("authors_null_name")
    )
    subject_figures = subjects.agg(
        F.count(F.lit(1)).alias("subjects_rows"), F.count_if(is_compound).alias("subject_compounds")
    )
    columns = [
        ("authors_rows", "long"),
        ("authors_null_name", "long"),
        ("subjects_rows", "long"),
        ("subject_compounds", "long"),
        ("author_links", "long"),
        ("subject_links", "long"),
        ("author_link_repeats", "long"),
        ("subject_link_repeats", "long"),
        ("author_link_orphans", "long"),
        ("subject_link_orphans", "long"),
        ("books", "long"),
        ("top_subject_share", "double"),
    ]
    stacked = None
    for part in (author_figures, subject_figures, links, hottest):
        rows = part.select([F.col(c).cast("double").alias(c) for c in part.columns]).unpivot(
            [], part.columns, "metric", "value"
        )
        stacked = rows if stacked is None else stacked.unionByName(rows)
    names = [n for n, _ in columns]
    wide = stacked.groupBy().pivot("metric", names).agg(F.first("value"))
    report = wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast(t).alias(n) for n, t in columns])
    share = F.when(F.col("subject_links") > 0, F.col("top_subject_share") / F.col("subject_links")).otherwise(
        F.lit(0.0)
    )
    return report.withColumn("top_subject_share", share.cast("double"))
