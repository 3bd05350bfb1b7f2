"""Streaming jobs over a catalog folder, run until the available rows are processed.

Each function runs a stream over the catalog's table files with an available-now
trigger and returns the result table as a batch DataFrame. Where the session sets
``shelfmend.stream.dir``, results and checkpoints stay there under the names of the
stream and the catalog, and the next call goes on from them: files that it has
processed are not read again. Without that setting every call starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfmend.operators import merge as M
from shelfmend.operators.keys import backfill_match_key, with_match_key
from shelfmend.plans.authors import author_merge_map
from shelfmend.plans.subjects import subject_id_map
from shelfmend.sources.catalog import join_path
from shelfmend.streaming import catalog_streams as CS
from shelfmend.streaming.runtime import (
    latest_per_key,
    read_or_empty,
    run_folder,
    start_append,
    start_updates,
    stream_table,
)

KEYS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("match_key", T.StringType())]
)
PIECES_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("position", T.IntegerType()), T.StructField("piece", T.StringType())]
)
AUTHOR_LINK_SCHEMA = T.StructType([T.StructField("author_id", T.LongType()), T.StructField("book_id", T.LongType())])
SUBJECT_LINK_SCHEMA = T.StructType([T.StructField("book_id", T.LongType()), T.StructField("subject_id", T.LongType())])


def _append_run(spark: SparkSession, catalog: str, name: str, stream: DataFrame, schema: T.StructType) -> DataFrame:
    folder = run_folder(spark, name, catalog)
    out = join_path(folder, "out")
    start_append(stream, out, join_path(folder, "checkpoint")).awaitTermination()
    return read_or_empty(spark, out, schema)


def stream_author_match_keys(spark: SparkSession, catalog: str) -> DataFrame:
    """Key authors as they arrive; the result holds every author with its match key."""
    stream = CS.keyed_authors(stream_table(spark, catalog, "authors"))
    return _append_run(spark, catalog, "author_match_keys", stream, KEYS_SCHEMA)


def stream_subject_pieces(spark: SparkSession, catalog: str) -> DataFrame:
    """Break compound labels into cleaned '--' pieces as labels arrive."""
    stream = CS.arriving_pieces(stream_table(spark, catalog, "subjects"))
    return _append_run(spark, catalog, "subject_pieces", stream, PIECES_SCHEMA)


def stream_merged_author_links(spark: SparkSession, catalog: str) -> DataFrame:
    """Repoint arriving author links through the merge map of the complete catalog."""
    stream = CS.repointed_links(stream_table(spark, catalog, "author_book"), author_merge_map(spark, catalog))
    return _append_run(spark, catalog, "merged_author_links", stream, AUTHOR_LINK_SCHEMA)


def stream_subject_relink(spark: SparkSession, catalog: str) -> DataFrame:
    """Relink arriving subject links through the subject id map of the complete labels."""
    stream = CS.relinked_subject_links(stream_table(spark, catalog, "book_subject"), subject_id_map(spark, catalog))
    return _append_run(spark, catalog, "subject_relink", stream, SUBJECT_LINK_SCHEMA)


def stream_author_link_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Running count of book links per author id as link rows arrive."""
    return _running_counts(spark, catalog, "author_link_counts", "author_book", "author_id", "book_count")


def stream_subject_link_counts(spark: SparkSession, catalog: str) -> DataFrame:
    """Running count of book links per subject id as link rows arrive."""
    return _running_counts(spark, catalog, "subject_link_counts", "book_subject", "subject_id", "link_count")


def _running_counts(spark: SparkSession, catalog: str, name: str, table: str, link_col: str, count_col: str) -> DataFrame:
    folder = run_folder(spark, name, catalog)
    out = join_path(folder, "out")
    stream = CS.running_link_counts(stream_table(spark, catalog, table), link_col, count_col)
    start_updates(stream, out, join_path(folder, "checkpoint")).awaitTermination()
    schema = T.StructType([T.StructField(link_col, T.LongType()), T.StructField(count_col, T.LongType())])
    return latest_per_key(spark, out, [link_col], schema)


def stream_author_duplicate_groups(spark: SparkSession, catalog: str) -> DataFrame:
    """Keep the duplicate-author audit table current while authors arrive."""
    folder = run_folder(spark, "author_duplicate_groups", catalog)
    out = join_path(folder, "out")
    stream = CS.grouped_names(stream_table(spark, catalog, "authors"))
    start_updates(stream, out, join_path(folder, "checkpoint"), prepare=CS.names_of_group).awaitTermination()
    schema = T.StructType(
        [
            T.StructField("normalized_name", T.StringType()),
            T.StructField("names", T.StringType()),
            T.StructField("members", T.LongType()),
        ]
    )
    groups = latest_per_key(spark, out, ["normalized_name"], schema)
    return groups.filter("members > 1").select("normalized_name", "names")


def stream_author_survivors(spark: SparkSession, catalog: str) -> DataFrame:
    """Keep the survivor of every duplicate-author group current as authors and links arrive."""
    authors = stream_table(spark, catalog, "authors").select("id", "name", "normalized_name")
    return _running_survivors(spark, catalog, "author_survivors", backfill_match_key(authors), "author_book", M.AUTHOR_COLUMNS)


def stream_subject_survivors(spark: SparkSession, catalog: str) -> DataFrame:
    """Keep the survivor of every group of labels that share a match key current as labels and links arrive."""
    labels = with_match_key(stream_table(spark, catalog, "subjects").select("id", "name"), key_col="normalized_name")
    return _running_survivors(spark, catalog, "subject_survivors", labels, "book_subject", M.SUBJECT_COLUMNS)


def _running_survivors(
    spark: SparkSession, catalog: str, name: str, keyed: DataFrame, link_table: str, cols: M.MergeColumns
) -> DataFrame:
    """Each batch writes the totals of the ids that it touched; survivors follow from the newest total of every id."""
    folder = run_folder(spark, name, catalog)
    out = join_path(folder, "out")
    totals = CS.member_totals(keyed, stream_table(spark, catalog, link_table), cols)
    start_updates(totals, out, join_path(folder, "checkpoint")).awaitTermination()
    return M.survivors(latest_per_key(spark, out, [cols.id], totals.schema), cols)
