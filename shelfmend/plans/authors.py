"""Author jobs and reports over a catalog folder.

Each public function takes ``(spark, catalog)`` where ``catalog`` is a folder of
Parquet tables (or a ``JdbcSource``) and returns a DataFrame. ``run_author_merge``
is the whole job with its writes.

The author job: give every author a match key (keeping keys a stopped run already
stored), keep one author per key (the one with the most book links, ties to the
lowest id), repoint book links to it, delete the others and keep two audit tables
(the duplicate groups with their spellings, and the survivor of each group).
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmend.operators import keys as K
from shelfmend.operators import merge as M
from shelfmend.operators.profile import distinct_pairs
from shelfmend.session import materialize
from shelfmend.sources.catalog import Source, read_table
from shelfmend.sources.sinks import write_table
from shelfmend.sources.versions import publish

AUTHOR_OUTPUT = ["id", "name", "created_at", "updated_at"]


def _authors(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "authors")


def _links(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "author_book")


# ---------------------------------------------------------------- keys


def author_match_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Every author with the match key of its current name (stored keys ignored)."""
    authors = _authors(spark, source).select("id", "name")
    return K.with_match_key(authors, key_col="match_key")


def author_match_keys_split_initials(spark: SparkSession, source: Source) -> DataFrame:
    """Match keys with glued initials split first, so 'JRR' keys like 'J R R'."""
    authors = _authors(spark, source).select("id", "name")
    return K.with_match_key(authors, key_col="match_key", split_initials=True)


def author_key_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Keys as a resumed key run leaves them: stored keys kept, missing ones computed."""
    authors = _authors(spark, source).select("id", "name", "normalized_name")
    return K.backfill_match_key(authors)


def unkeyed_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Authors a restarted key run still has to key: those with no stored key."""
    return K.unkeyed(_authors(spark, source)).select("id", "name")


def stale_author_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Stored keys that no longer match the key of the author's current name."""
    return K.stale_keys(_authors(spark, source))


def author_name_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Authors whose names cannot be matched (NULL or no word), listed before a merge."""
    return K.name_issues(_authors(spark, source))


# ---------------------------------------------------------------- merge steps


def keyed_authors(
    authors: DataFrame, key_source: str = "backfill", split_initials: bool = False, collation: str | None = None
) -> DataFrame:
    """Authors with the ``normalized_name`` key the merge groups on.

    ``key_source``: ``backfill`` keeps stored keys and computes missing ones,
    ``stored`` uses stored keys only, ``computed`` recomputes every key.
    ``collation`` (e.g. ``UNICODE_CI_AI``) gives keys that are equal under it one spelling.
    """
    if key_source == "backfill":
        keyed = K.backfill_match_key(authors, split_initials=split_initials)
    elif key_source == "stored":
        keyed = authors
    elif key_source == "computed":
        keyed = K.with_match_key(authors, key_col="normalized_name", split_initials=split_initials)
    else:
        raise ValueError(f"unknown key source {key_source!r}")
    return K.unify_keys(keyed, collation) if collation else keyed


def merge_authors(
    authors: DataFrame,
    links: DataFrame,
    key_source: str = "backfill",
    split_initials: bool = False,
    collation: str | None = None,
) -> M.MergeResult:
    """One author merge run over ``authors`` and ``author_book``."""
    keyed = keyed_authors(authors, key_source, split_initials, collation)
    return M.merge_by_key(keyed, links, M.AUTHOR_COLUMNS)


def _merged(spark: SparkSession, source: Source, **options) -> M.MergeResult:
    return merge_authors(_authors(spark, source), _links(spark, source), **options)


def author_link_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Book links per author (0 when none): the measure that picks survivors."""
    keyed = keyed_authors(_authors(spark, source).select("id", "name", "normalized_name"))
    return M.link_counts(keyed, _links(spark, source)).select("id", "normalized_name", "book_count")


def author_candidate_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Authors ranked within their key: most links first, lowest id breaking ties."""
    counted = author_link_counts(spark, source)
    return M.rank_candidates(counted).select("id", "normalized_name", "book_count", "rn")


def author_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Audit: each key held by two or more authors, with all their spellings."""
    keyed = keyed_authors(_authors(spark, source).select("id", "name", "normalized_name"))
    return M.duplicate_groups(keyed)


def author_survivors(spark: SparkSession, source: Source) -> DataFrame:
    """Audit: the surviving author of every duplicate group."""
    return _merged(spark, source).survivors


def author_merge_map(spark: SparkSession, source: Source) -> DataFrame:
    """Every duplicate author and the survivor it merges into."""
    return _merged(spark, source).merge_map


def author_merge_job(spark: SparkSession, source: Source) -> DataFrame:
    """The authors left after the merge, with their own columns and no key column."""
    return _merged(spark, source).entities.select(*AUTHOR_OUTPUT)


def merged_author_links(spark: SparkSession, source: Source) -> DataFrame:
    """author_book after the merge: links of merged-away authors point at survivors."""
    return _merged(spark, source).links.select("author_id", "book_id")


def merged_author_links_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Repointed author links with each author-book pair kept once."""
    return distinct_pairs(merged_author_links(spark, source), "author_id", _links(spark, source).count())


def author_merge_split_initials(spark: SparkSession, source: Source) -> DataFrame:
    """The author merge with glued initials split when computing missing keys."""
    return _merged(spark, source, split_initials=True).entities.select(*AUTHOR_OUTPUT)


def merge_by_stored_keys(spark: SparkSession, source: Source) -> DataFrame:
    """The author merge on stored keys only; authors without a stored key never merge."""
    result = _merged(spark, source, key_source="stored")
    return result.entities.select("id", "name", "normalized_name", "created_at", "updated_at")


def author_merge_ci(spark: SparkSession, source: Source) -> DataFrame:
    """The author merge with keys compared case- and accent-insensitively.

    Keys equal under the ``UNICODE_CI_AI`` collation form one group, so for
    example ``stanisław lem`` and ``stanislaw lem`` merge. Stored keys are kept.
    """
    return _merged(spark, source, collation="UNICODE_CI_AI").entities.select(*AUTHOR_OUTPUT)


def author_merge_ci_links(spark: SparkSession, source: Source) -> DataFrame:
    """author_book after the case- and accent-insensitive merge."""
    authors = _authors(spark, source).select("id", "name", "normalized_name")
    return merge_authors(authors, _links(spark, source), collation="UNICODE_CI_AI").links.select("author_id", "book_id")


# ---------------------------------------------------------------- reports


def _metric_row(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).withColumn("metric", F.lit(name))


def _one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Combine one-value aggregates into a single row, one column per metric."""
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    wide = stacked.groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def author_merge_summary(spark: SparkSession, source: Source) -> DataFrame:
    """One row of counts describing an author merge run, for run logs."""
    result = _merged(spark, source)
    links = _links(spark, source)
    repointed = result.merge_map.join(
        result.counted.select(F.col("id").alias("duplicate_id"), "book_count"), "duplicate_id"
    )
    names = [
        "authors_in",
        "links_in",
        "duplicate_groups",
        "authors_without_links",
        "tie_broken_groups",
        "authors_merged_away",
        "links_repointed",
        "authors_out",
    ]
    parts = [
        _metric_row(result.counted, "authors_in", F.count(F.lit(1))),
        _metric_row(links, "links_in", F.count(F.lit(1))),
        _metric_row(result.choice, "duplicate_groups", F.count(F.lit(1))),
        _metric_row(result.counted, "authors_without_links", F.count_if(F.col("book_count") == 0)),
        _metric_row(result.choice, "tie_broken_groups", F.count_if(F.col("tie_broken"))),
        _metric_row(result.merge_map, "authors_merged_away", F.count(F.lit(1))),
        _metric_row(repointed, "links_repointed", F.coalesce(F.sum("book_count"), F.lit(0))),
        _metric_row(result.entities, "authors_out", F.count(F.lit(1))),
    ]
    return _one_row(parts, names)


def author_aliases(spark: SparkSession, source: Source) -> DataFrame:
    """For each survivor, the ids and spellings merged into it (ascending id)."""
    result = _merged(spark, source)
    names = result.counted.select(F.col("id").alias("duplicate_id"), F.col("name").alias("alias_name"))
    aliases = (
        result.merge_map.join(names, "duplicate_id")
        .groupBy("main_author_id")
        .agg(F.sort_array(F.collect_list(F.struct("duplicate_id", "alias_name"))).alias("_aliases"))
    )
    main_names = result.counted.select(F.col("id").alias("main_author_id"), F.col("name").alias("main_name"))
    return aliases.join(main_names, "main_author_id").select(
        "main_author_id",
        "main_name",
        F.col("_aliases.duplicate_id").alias("alias_ids"),
        F.col("_aliases.alias_name").alias("alias_names"),
    )


def _counts_after_merge(counted: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Link counts of the remaining authors over the repointed links.

    Repointing moves every link of a duplicate to its survivor, so a survivor's
    new count is its own plus its duplicates' counts. This is worked out on the
    author table instead of counting the (much larger) link table again.
    """
    gained = (
        merge_map.join(counted.select(F.col("id").alias("duplicate_id"), "book_count"), "duplicate_id")
        .groupBy(F.col("main_author_id").alias("id"))
        .agg(F.sum("book_count").alias("_gained"))
    )
    remaining = counted.join(merge_map.select(F.col("duplicate_id").alias("id")), "id", "left_anti")
    return remaining.join(gained, "id", "left").withColumn(
        "book_count", (F.col("book_count") + F.coalesce(F.col("_gained"), F.lit(0))).cast("long")
    ).drop("_gained")


def top_authors_after_merge(spark: SparkSession, source: Source, top: int = 100) -> DataFrame:
    """The surviving authors with the most book links after the merge (top 100)."""
    result = _merged(spark, source)
    counts = _counts_after_merge(result.counted, result.merge_map)
    order = [F.col("link_count").desc(), F.col("id").asc()]
    best = counts.select("id", "name", F.col("book_count").alias("link_count")).orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "id", "name", "link_count"
    )


# ---------------------------------------------------------------- repeated runs


@dataclass(frozen=True)
class StableMerge:
    authors: DataFrame  # remaining authors, input columns
    links: DataFrame  # links repointed through every round
    rounds: int


def merge_until_stable(authors: DataFrame, links: DataFrame) -> StableMerge:
    """Re-run the merge on its own output until a round finds no duplicate group.

    Round 1 is the normal job (stored keys kept). Later rounds key every author
    from its name and count links as the previous round left them. Counts and the
    merge map are carried on the author table round to round; the link table is
    repointed once at the end through the composed map. From the second round on, keys come from
    names that no round changes, so the rounds always end.
    """
    first = merge_authors(authors, links)
    total_map = first.merge_map
    current = _counts_after_merge(first.counted, first.merge_map).drop("normalized_name")
    rounds = 1
    merged = not total_map.isEmpty()
    while merged:
        rounds += 1
        counted = materialize(K.with_match_key(current, key_col="normalized_name"))
        choice = materialize(M.survivor_choice(counted))
        if choice.isEmpty():
            break
        step_map = materialize(M.merge_map(counted, choice))
        current = _counts_after_merge(counted, step_map).drop("normalized_name")
        chained = M.repoint_links(
            total_map.withColumnRenamed("main_author_id", "author_id"), step_map
        ).withColumnRenamed("author_id", "main_author_id")
        total_map = materialize(chained.unionByName(step_map))
    columns = [c for c in authors.columns if c != "normalized_name"]
    return StableMerge(current.select(*columns), M.repoint_links(links, total_map), rounds)


def author_merge_until_stable(spark: SparkSession, source: Source) -> DataFrame:
    """Authors left once repeated merge runs find no more duplicates, with the round count."""
    result = merge_until_stable(_authors(spark, source), _links(spark, source))
    return result.authors.select(*AUTHOR_OUTPUT).withColumn("rounds", F.lit(result.rounds).cast("int"))


# ---------------------------------------------------------------- incremental merge


@dataclass(frozen=True)
class UpsertResult:
    authors: DataFrame  # the catalog after the batch is merged in, input columns
    links: DataFrame  # catalog and batch links, repointed
    merge_map: DataFrame  # duplicate_id -> main_author_id for this batch
    survivors: DataFrame  # survivor of every group the batch touched


def upsert_merge(
    catalog_authors: DataFrame,
    catalog_links: DataFrame,
    batch_authors: DataFrame,
    batch_links: DataFrame,
    earlier_map: DataFrame | None = None,
    split_initials: bool = False,
) -> UpsertResult:
    """Merge a new batch of authors and links into a catalog that was already merged.

    A batch author whose id the catalog holds replaces that row, and is keyed by its
    new name. ``earlier_map`` is the merge map of the catalog's own merge: batch links
    to authors that it removed go to their survivors. If the batch brings such an author
    again, it is an author of its own from then on and takes the batch's links to it;
    its older links stay with the survivor.

    Only keys that the batch brings are regrouped: catalog authors holding one of
    them and the batch authors are ranked together by their links in the catalog
    plus the batch (a batch author may take over as survivor), the others merge
    into the survivor, and all links are repointed. Groups the batch does not
    touch were settled by the earlier merge and are left alone, so the work grows
    with the batch and the touched groups, plus one pass over the links.
    Stored keys in either table are kept; missing ones are computed.
    """
    batch_ids = batch_authors.select("id")
    keyed_catalog = K.backfill_match_key(catalog_authors.join(batch_ids, "id", "left_anti"), split_initials=split_initials)
    keyed_batch = K.backfill_match_key(batch_authors, split_initials=split_initials)
    keyed_batch = materialize(keyed_batch.select(*keyed_catalog.columns))
    touched = keyed_batch.filter(F.col("normalized_name").isNotNull()).select("normalized_name").distinct()
    affected = keyed_catalog.join(touched, "normalized_name", "left_semi")
    candidates = materialize(affected.unionByName(keyed_batch))
    if earlier_map is not None:
        earlier_map = earlier_map.join(batch_ids, earlier_map["duplicate_id"] == batch_ids["id"], "left_anti")
        batch_links = M.repoint_links(batch_links, earlier_map)
    links = catalog_links.unionByName(batch_links)
    result = M.merge_by_key(candidates, links)
    return UpsertResult(
        authors=M.drop_merged(keyed_catalog.unionByName(keyed_batch), result.merge_map),
        links=M.repoint_links(links, result.merge_map),
        merge_map=result.merge_map,
        survivors=result.survivors,
    )


# ---------------------------------------------------------------- the job with its writes


def run_author_merge(
    spark: SparkSession, source: Source, target_dir: str, split_initials: bool = False
) -> dict[str, str]:
    """Run the author job and publish its tables in ``target_dir``; return the path of each.

    They are ``authors`` (survivors without the key column), ``author_book`` (repointed), ``authors_map``,
    and the audits ``authors_duplicates`` and ``authors_main``, which replace those of the run before.
    """
    tables = author_tables(_merged(spark, source, split_initials=split_initials))
    return publish(spark, tables, target_dir).paths(tables)


def author_tables(result: M.MergeResult) -> dict[str, DataFrame]:
    """The tables that an author merge leaves, by name."""
    return {
        "authors": result.entities.select(*AUTHOR_OUTPUT),
        "author_book": result.links,
        "authors_map": result.merge_map,
        "authors_duplicates": result.duplicates,
        "authors_main": result.survivors,
    }


def run_key_backfill(spark: SparkSession, source: Source, target: str) -> str:
    """Resume a key run and write the authors with their ``normalized_name`` keys."""
    write_table(K.backfill_match_key(_authors(spark, source)), target)
    return target


# ---------------------------------------------------------------- result SQL
# Standard SQL over the table named authors, for the query SQL can state exactly
# (match keys need Unicode normalization that SQL engines do not share).

UNKEYED_AUTHORS_SQL = "SELECT id, name FROM authors WHERE normalized_name IS NULL"
