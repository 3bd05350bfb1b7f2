"""Catalog work over tables that keep receiving rows.

Each function turns streaming DataFrames into the streaming result of one job
step; ``shelfmend.plans.streams`` starts them against a catalog folder. Row-wise
steps (keys, pieces, relinking through a fixed map) are plain streaming
projections and stream-static joins. Running counts are streaming aggregations.
Survivor choice builds on one of those: a running key and link count per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmend.operators import merge as M
from shelfmend.operators.keys import backfill_match_key, with_match_key
from shelfmend.operators.split import compound_labels, explode_pieces, relink
from shelfmend.session import materialize


def keyed_authors(authors: DataFrame) -> DataFrame:
    """Each arriving author with the match key of its name (id, name, match_key)."""
    return with_match_key(authors.select("id", "name"), key_col="match_key")


def running_link_counts(links: DataFrame, link_col: str, count_col: str) -> DataFrame:
    """Running number of link rows per non-NULL target id (repeats and NULL books count)."""
    return links.filter(F.col(link_col).isNotNull()).groupBy(link_col).agg(F.count(F.lit(1)).alias(count_col))


def arriving_pieces(subjects: DataFrame, separator: str = "--") -> DataFrame:
    """Cleaned, distinct pieces of each arriving compound label (id, position, piece)."""
    return explode_pieces(compound_labels(subjects, separator), separator).withColumnRenamed("compound_id", "id")


def repointed_links(links: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Arriving author links repointed through a fixed merge map (a stream-static join)."""
    return M.repoint_links(links, materialize(merge_map)).select("author_id", "book_id")


def relinked_subject_links(links: DataFrame, id_map: DataFrame) -> DataFrame:
    """Arriving subject links rewritten through a fixed subject id map (a stream-static join)."""
    return relink(links, materialize(id_map)).select("book_id", "subject_id")


def grouped_names(authors: DataFrame) -> DataFrame:
    """Running membership of each non-NULL backfilled key: member count and (id, name) pairs."""
    keyed = backfill_match_key(authors.select("id", "name", "normalized_name"))
    return (
        keyed.filter(F.col("normalized_name").isNotNull())
        .groupBy("normalized_name")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.collect_list(F.struct("id", "name")).alias("_members"),
        )
    )


def names_of_group(batch: DataFrame) -> DataFrame:
    """Turn running membership rows into audit rows (names by id, NULL names skipped)."""
    ordered = F.sort_array(F.col("_members"))
    named = F.filter(ordered, lambda m: m["name"].isNotNull())
    return batch.select(
        "normalized_name",
        F.array_join(F.transform(named, lambda m: m["name"]), M.NAMES_SEPARATOR).alias("names"),
        F.col("members").cast("long").alias("members"),
    )


def member_totals(keyed: DataFrame, links: DataFrame, cols: M.MergeColumns) -> DataFrame:
    """Running key and link count of every id seen in either stream: the id, the key and the count column.

    Entities and links feed one aggregation, so links may come before the entity that they point at. Its
    state lies in the checkpoint: a restarted stream goes on from there and counts no row twice.
    """
    members = keyed.select(cols.id, cols.key, F.lit(0).alias("links"))
    pointing = links.where(F.col(cols.link).isNotNull()).select(
        F.col(cols.link).alias(cols.id), F.lit(None).cast("string").alias(cols.key), F.lit(1).alias("links")
    )
    totals = members.unionByName(pointing).groupBy(cols.id)
    return totals.agg(F.max(cols.key).alias(cols.key), F.sum("links").cast("long").alias(cols.count))
