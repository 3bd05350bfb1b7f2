"""Merging duplicate entities that share a match key.

The merge keeps one entity per key, the one with the most link rows (ties go to
the lowest id), repoints the links of the others to it and removes them. The
entity and link column names are parameters, so the same steps merge authors
(``author_book.author_id``) and subject labels (``book_subject.subject_id``).

Scale notes. Link tables are the large side and are skewed (a few entities hold
a large share of all links), and one key may hold a large share of all entities
(every wordless name shares the empty key). So:

* link rows are counted per entity *before* any join (partial aggregation), and
  the counts are joined to entities one-to-one;
* the survivor and the tie flag come from two aggregations, never a window over
  a key, so a hot key is combined map-side instead of landing in one task;
* the list of spellings is built only for the audit table; the merge itself
  depends only on counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmend.operators.ranking import rank_within_groups
from shelfmend.session import store

NAMES_SEPARATOR = "|||"


@dataclass(frozen=True)
class MergeColumns:
    """Column names of one entity table and the link table pointing at it."""

    id: str = "id"
    name: str = "name"
    key: str = "normalized_name"
    link: str = "author_id"
    count: str = "book_count"
    main: str = "main_author_id"
    duplicate: str = "duplicate_id"


AUTHOR_COLUMNS = MergeColumns()
SUBJECT_COLUMNS = MergeColumns(
    link="subject_id", count="link_count", main="main_subject_id", duplicate="duplicate_id"
)


def link_counts(keyed: DataFrame, links: DataFrame, cols: MergeColumns = AUTHOR_COLUMNS) -> DataFrame:
    """Every entity with the number of link rows pointing at it (0 when none).

    Repeated link rows each count, and so do rows with a NULL book. Links with a
    NULL or unknown entity id count for nobody.
    """
    per_entity = (
        links.filter(F.col(cols.link).isNotNull())
        .groupBy(F.col(cols.link).alias(cols.id))
        .agg(F.count(F.lit(1)).alias(cols.count))
    )
    return keyed.join(per_entity, cols.id, "left").withColumn(
        cols.count, F.coalesce(F.col(cols.count), F.lit(0)).cast("long")
    )


def duplicate_groups(
    keyed: DataFrame, cols: MergeColumns = AUTHOR_COLUMNS, groups: DataFrame | None = None
) -> DataFrame:
    """Audit rows: every non-NULL key held by two or more entities, with their names.

    ``names`` joins the names in id order with ``|||``; NULL names are skipped (``""`` if all are),
    equal names are all kept. NULL keys never appear. ``groups``, when given,
    holds the keys already known to have two or more members (such as the
    survivor choice); rows of other keys are dropped by a semi join before the
    names are gathered, so single-member keys never reach the aggregation.
    """
    names = F.expr(
        f"listagg(`{cols.name}`, '{NAMES_SEPARATOR}') WITHIN GROUP (ORDER BY `{cols.id}`)"
    )
    rows = keyed.filter(F.col(cols.key).isNotNull())
    if groups is not None:
        rows = rows.join(groups.select(cols.key), cols.key, "left_semi")
    return (
        rows.groupBy(cols.key)
        .agg(F.count(F.lit(1)).alias("_members"), F.coalesce(names, F.lit("")).alias("names"))
        .filter(F.col("_members") > 1)
        .select(cols.key, "names")
    )


def survivor_choice(counted: DataFrame, cols: MergeColumns = AUTHOR_COLUMNS) -> DataFrame:
    """Per key held by two or more entities: the survivor and whether a tie decided it.

    First (key, count) groups are combined, keeping their size and lowest id; then
    per key the group with the highest count wins and its lowest id survives. A tie
    is two or more entities sharing that highest count.
    """
    by_count = (
        counted.filter(F.col(cols.key).isNotNull())
        .groupBy(cols.key, cols.count)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(cols.id).alias("_min_id"))
    )
    per_key = by_count.groupBy(cols.key).agg(
        F.sum("_n").alias("members"),
        F.max(F.struct(F.col(cols.count), F.col("_n"), F.col("_min_id"))).alias("_top"),
    )
    return per_key.filter(F.col("members") > 1).select(
        cols.key,
        F.col("_top._min_id").alias(cols.main),
        F.col("members").cast("long").alias("members"),
        (F.col("_top._n") > 1).alias("tie_broken"),
    )


def survivors(counted: DataFrame, cols: MergeColumns = AUTHOR_COLUMNS) -> DataFrame:
    """Audit rows naming the surviving entity of every duplicate group."""
    return survivor_choice(counted, cols).select(cols.key, cols.main)


def rank_candidates(counted: DataFrame, cols: MergeColumns = AUTHOR_COLUMNS) -> DataFrame:
    """Rank entities within each key: most links first, lowest id breaking ties.

    NULL keys are ranked together as one group. Hot keys are split across tasks.
    """
    return rank_within_groups(
        counted, cols.key, [F.col(cols.count).desc(), F.col(cols.id).asc()], rank_col="rn"
    )


def merge_map(keyed: DataFrame, chosen: DataFrame, cols: MergeColumns = AUTHOR_COLUMNS) -> DataFrame:
    """One row per duplicate: its id and the survivor it merges into.

    Survivors map to nobody, so the map needs no chaining.
    """
    members = keyed.filter(F.col(cols.key).isNotNull()).select(cols.id, cols.key)
    return (
        members.join(chosen.select(cols.key, cols.main), cols.key)
        .filter(F.col(cols.id) != F.col(cols.main))
        .select(F.col(cols.id).alias(cols.duplicate), F.col(cols.main))
    )


def repoint_links(links: DataFrame, mapping: DataFrame, cols: MergeColumns = AUTHOR_COLUMNS) -> DataFrame:
    """Links with duplicate ids replaced by their survivor; row count unchanged.

    NULL and unknown ids are kept. Repeated rows stay and new repeats may appear.
    """
    lookup = mapping.select(F.col(cols.duplicate).alias("_dup"), F.col(cols.main).alias("_main"))
    joined = links.join(lookup, links[cols.link] == lookup["_dup"], "left")
    return joined.withColumn(cols.link, F.coalesce(F.col("_main"), F.col(cols.link))).select(*links.columns)


def drop_merged(entities: DataFrame, mapping: DataFrame, cols: MergeColumns = AUTHOR_COLUMNS) -> DataFrame:
    """Entities that are not merged away; survivors keep their own columns."""
    gone = mapping.select(F.col(cols.duplicate).alias(cols.id))
    return entities.join(gone, cols.id, "left_anti")


@dataclass(frozen=True)
class MergeResult:
    """Everything one merge run produces."""

    counted: DataFrame  # every input entity with its key and link count
    entities: DataFrame  # remaining entities, input columns (the key column included)
    links: DataFrame  # links repointed to survivors
    duplicates: DataFrame  # audit: key, names
    survivors: DataFrame  # audit: key, main id
    merge_map: DataFrame  # duplicate id, main id
    choice: DataFrame  # key, main id, members, tie_broken


def merge_by_key(keyed: DataFrame, links: DataFrame, cols: MergeColumns = AUTHOR_COLUMNS) -> MergeResult:
    """Merge entities that already carry a key in ``cols.key``.

    The counted entities, the survivor choice and the merge map are each reused
    several times, so they are stored once instead of being recomputed. The
    stored survivor table and map are counted and broadcast when small, so
    entities are matched to survivors and links repointed where they lie,
    instead of being shuffled on a key or id that may be hot. Larger ones use a
    shuffle join, which adaptive execution splits where one key is skewed.
    """
    counted = store(link_counts(keyed, links, cols))
    choice = store(survivor_choice(counted, cols))
    mapping = store(merge_map(counted, choice, cols))
    remaining = drop_merged(counted, mapping, cols).drop(cols.count)
    return MergeResult(
        counted=counted,
        entities=remaining,
        links=repoint_links(links, mapping, cols),
        duplicates=duplicate_groups(counted, cols, groups=choice),
        survivors=choice.select(cols.key, cols.main),
        merge_map=mapping,
        choice=choice,
    )
