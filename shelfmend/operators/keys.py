"""Keying entities: computing, backfilling and auditing match keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmend.functions.match_key import add_match_key
from shelfmend.session import store


def with_match_key(
    entities: DataFrame,
    name_col: str = "name",
    key_col: str = "match_key",
    split_initials: bool = False,
) -> DataFrame:
    """Add ``key_col``, the match key of ``name_col``, to every row."""
    return add_match_key(entities, F.col(name_col), key_col, split_initials)


def backfill_match_key(
    entities: DataFrame,
    name_col: str = "name",
    key_col: str = "normalized_name",
    split_initials: bool = False,
) -> DataFrame:
    """Finish an interrupted key run: keep stored keys, compute only the missing ones.

    A stored key is trusted as is, even when empty or stale. The column is added
    when absent. Names of rows that already have a key never reach the key
    function (they are passed as NULL), so a resumed run does only the rest.
    """
    if key_col not in entities.columns:
        entities = entities.withColumn(key_col, F.lit(None).cast("string"))
    stored = F.col(key_col)
    pending_name = F.when(stored.isNull(), F.col(name_col))
    computed = "_" + key_col + "_computed"
    keyed = add_match_key(entities, pending_name, computed, split_initials)
    return keyed.withColumn(key_col, F.coalesce(stored, F.col(computed))).drop(computed)


def unify_keys(entities: DataFrame, collation: str, key_col: str = "normalized_name") -> DataFrame:
    """Give keys that are equal under ``collation`` one spelling, so that later steps compare plain strings.

    Sorting by a collation compares slowly. Under the ``UNICODE`` collations, keys of small ASCII letters,
    digits and inner spaces only equal each other when they are identical, so only other keys are sorted.
    Each group of these then looks for the one such key that may equal it, in a join that sorts nothing.
    """
    entities = store(entities)
    keys = entities.select(F.col(key_col).alias("_key")).where("_key IS NOT NULL").distinct()
    special = F.col("_key").rlike(r"[^a-z0-9 ]| \z") if collation.startswith("UNICODE") else F.lit(True)
    group = Window.partitionBy(F.collate("_key", collation))
    grouped = store(keys.where(special).select("_key", F.min("_key").over(group).alias("_first")))
    firsts = grouped.select("_first").distinct().hint("shuffle_hash")
    plain = keys.where(~special).withColumnRenamed("_key", "_plain")
    equal = firsts.join(plain, F.collate("_first", collation) == F.collate("_plain", collation))
    spelling = F.coalesce("_plain", "_first").alias("_spelling")
    respelled = store(grouped.join(equal, "_first", "left").select("_key", spelling).where("_key <> _spelling"))
    joined = entities.join(respelled, F.col(key_col) == F.col("_key"), "left")
    return joined.withColumn(key_col, F.coalesce("_spelling", key_col)).select(*entities.columns)


def unkeyed(entities: DataFrame, key_col: str = "normalized_name") -> DataFrame:
    """Rows a restarted key run still has to process: those with no stored key."""
    return entities.filter(F.col(key_col).isNull())


def stale_keys(
    entities: DataFrame,
    name_col: str = "name",
    key_col: str = "normalized_name",
    id_col: str = "id",
) -> DataFrame:
    """Stored keys that differ (exactly) from the key the current name would get."""
    stored = entities.filter(F.col(key_col).isNotNull()).select(
        id_col, name_col, F.col(key_col).alias("stored_key")
    )
    return add_match_key(stored, F.col(name_col), "computed_key").filter(
        ~F.col("stored_key").eqNullSafe(F.col("computed_key"))
    )


def name_issues(entities: DataFrame, name_col: str = "name", id_col: str = "id") -> DataFrame:
    """Rows whose names cannot be matched: NULL (``null_name``) or without any word (``no_words``).

    A merge would fold all of the ``no_words`` rows into one entity, since they
    share the empty key.
    """
    keyed = add_match_key(entities.select(id_col, name_col), F.col(name_col), "_key")
    issue = F.when(F.col(name_col).isNull(), F.lit("null_name")).when(F.col("_key") == F.lit(""), F.lit("no_words"))
    return keyed.select(id_col, name_col, issue.alias("issue")).filter(F.col("issue").isNotNull())
