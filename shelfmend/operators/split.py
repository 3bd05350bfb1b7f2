"""Splitting compound subject labels and relinking their books.

A compound label holds a separator (``History--France``). A split pass on one
separator replaces every compound by labels for its cleaned pieces: a piece
reuses the label that already has exactly its name (the highest id when several
do), otherwise a new label is created, one per distinct name in the pass, with
ids continuing above the highest id ever seen. Compounds are removed even when
no book links them. Every link to a compound becomes one link per resolved piece.

The passes run over the label table only. Each pass yields a relation
``compound -> piece ids``; the relations are composed into one map
``old id -> (new id, copies)`` and the (much larger) link table is rewritten
once, with a single join, however many passes ran. ``copies`` counts the routes
by which one old link reaches a new label (a piece of a piece may reach the same
label twice), so a link repeated k times fans out k times, as the passes would.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmend.functions.labels import SEPARATORS, split_pieces
from shelfmend.operators.ranking import assign_sequential_ids
from shelfmend.session import store


def compound_labels(labels: DataFrame, separator: str) -> DataFrame:
    """Labels whose name contains ``separator`` as an exact substring."""
    return labels.filter(F.col("name").contains(separator))


def explode_pieces(compounds: DataFrame, separator: str) -> DataFrame:
    """One row per distinct cleaned piece: compound_id, position (int), piece.

    Positions count pieces after repeats are dropped; empty pieces are kept.
    """
    return compounds.select(
        F.col("id").alias("compound_id"),
        F.posexplode(split_pieces(F.col("name"), separator)).alias("position", "piece"),
    ).withColumn("position", F.col("position").cast("int"))


def name_lookup(labels: DataFrame) -> DataFrame:
    """Each label name with the highest id holding it (name, subject_id)."""
    return (
        labels.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max("id").alias("subject_id"))
    )


def resolve_pieces(pieces: DataFrame, labels: DataFrame) -> DataFrame:
    """Pieces with the id of the existing label of the same name (NULL when none).

    The lookup is stored first. A join right on top of its grouping would have to keep all pieces of one
    name in one task; joined to a stored table, a name that many compounds hold is spread over several.
    """
    lookup = store(name_lookup(labels).withColumnRenamed("name", "piece"))
    return pieces.join(lookup, "piece", "left")


def add_missing_labels(resolved: DataFrame, mark: int) -> tuple[DataFrame, int]:
    """New labels (id, name) for non-empty pieces no label has, and how many there are.

    Ids are ``mark + 1, mark + 2, ...`` in order of the first (compound id,
    position) where each name occurs, so they do not depend on partitioning.
    """
    missing = (
        resolved.filter(F.col("subject_id").isNull() & (F.col("piece") != F.lit("")))
        .groupBy(F.col("piece").alias("name"))
        .agg(F.min(F.struct("compound_id", "position")).alias("_first"))
    )
    ordered, count = assign_sequential_ids(
        missing, [F.col("_first.compound_id"), F.col("_first.position")], start=mark, id_col="id"
    )
    return ordered.select("id", "name"), count


@dataclass(frozen=True)
class SplitPass:
    """One split pass over the labels."""

    separator: str
    compounds: DataFrame  # id, name of the labels split (and removed) by the pass
    pieces: DataFrame  # compound_id, position, piece, subject_id, is_new
    new_labels: DataFrame  # id, name
    labels: DataFrame  # labels after the pass, input columns
    relation: DataFrame  # compound_id, piece_id (NULL when the compound resolved no piece)
    mark: int  # highest id seen once the pass is done


def split_pass(labels: DataFrame, separator: str, mark: int) -> SplitPass:
    """Split every label on ``separator`` (see the module notes).

    The resolved pieces (with the ids of new labels) are stored once; the new
    labels, the compound relation and the next label table are read from them.
    """
    compounds = compound_labels(labels, separator).select("id", "name")
    resolved = store(resolve_pieces(explode_pieces(compounds, separator), labels))
    numbered, new_count = add_missing_labels(resolved, mark)
    lookup_new = numbered.select(F.col("name").alias("piece"), F.col("id").alias("_new_id"))
    pieces = store(
        resolved.join(lookup_new, "piece", "left").select(
            "compound_id",
            "position",
            "piece",
            F.coalesce(F.col("subject_id"), F.col("_new_id")).alias("subject_id"),
            F.col("_new_id").isNotNull().alias("is_new"),
        )
    )
    new_labels = pieces.filter(F.col("is_new")).select(F.col("subject_id").alias("id"), F.col("piece").alias("name"))
    new_labels = new_labels.dropDuplicates(["id"])
    relation = compounds.select(F.col("id").alias("compound_id")).join(
        pieces.filter(F.col("subject_id").isNotNull()).select("compound_id", F.col("subject_id").alias("piece_id")),
        "compound_id",
        "left",
    )
    kept = labels.join(compounds.select("id"), "id", "left_anti")
    after = kept.unionByName(new_labels, allowMissingColumns=True).select(*labels.columns)
    return SplitPass(separator, compounds, pieces, new_labels, after, relation, mark + new_count)


def highest_id(labels: DataFrame) -> int:
    """The highest label id (0 for an empty table)."""
    return labels.agg(F.max("id")).first()[0] or 0


def compose_id_map(id_map: DataFrame | None, step: SplitPass, input_ids: DataFrame) -> DataFrame:
    """Extend ``old_id -> (new_id, copies)`` by one pass.

    Routes ending on a compound of the pass move on to its pieces (or end, with
    copies 0, when it resolved none); input labels split for the first time start
    a route of their own.
    """
    relation = step.relation.select("compound_id", "piece_id")
    compound_ids = step.compounds.select(F.col("id").alias("compound_id"))
    fresh = (
        compound_ids.join(input_ids.select(F.col("id").alias("compound_id")), "compound_id", "left_semi")
        .join(relation, "compound_id")
        .select(F.col("compound_id").alias("old_id"), F.col("piece_id").alias("new_id"), F.lit(1).cast("long").alias("copies"))
    )
    if id_map is not None:
        ends_on_compound = id_map.join(compound_ids, id_map["new_id"] == compound_ids["compound_id"], "left_semi")
        stays = id_map.join(compound_ids, id_map["new_id"] == compound_ids["compound_id"], "left_anti")
        moved = ends_on_compound.join(relation, ends_on_compound["new_id"] == relation["compound_id"]).select(
            "old_id", F.col("piece_id").alias("new_id"), "copies"
        )
        fresh = fresh.unionByName(stays).unionByName(moved)
    combined = fresh.withColumn("copies", F.when(F.col("new_id").isNull(), F.lit(0)).otherwise(F.col("copies")))
    return store(combined.groupBy("old_id", "new_id").agg(F.sum("copies").cast("long").alias("copies")))


def settle_id_map(id_map: DataFrame) -> DataFrame:
    """Drop dead routes; an old id whose routes all died keeps one (old, NULL, 0) row."""
    live = id_map.filter(F.col("new_id").isNotNull() & (F.col("copies") > 0))
    dead = id_map.select("old_id").distinct().join(live.select("old_id"), "old_id", "left_anti")
    return live.unionByName(
        dead.select("old_id", F.lit(None).cast("long").alias("new_id"), F.lit(0).cast("long").alias("copies"))
    )


@dataclass(frozen=True)
class Cascade:
    """The outcome of the split passes."""

    labels: DataFrame  # final labels
    passes: list[SplitPass]
    maps: list[DataFrame]  # settled id map after each pass (changed old ids only)
    mark: int

    @property
    def id_map(self) -> DataFrame:
        return self.maps[-1]


def split_labels(labels: DataFrame, separators=SEPARATORS, mark: int | None = None) -> Cascade:
    """Run one split pass per separator, each on the labels the previous one left."""
    mark = highest_id(labels) if mark is None else max(mark, highest_id(labels))
    input_ids = labels.select("id")
    current, passes, maps, id_map = labels, [], [], None
    for separator in separators:
        step = split_pass(current, separator, mark)
        current = store(step.labels)
        mark = step.mark
        id_map = compose_id_map(id_map, step, input_ids)
        passes.append(step)
        maps.append(settle_id_map(id_map))
    return Cascade(current, passes, maps, mark)


def relink(links: DataFrame, id_map: DataFrame, link_col: str = "subject_id") -> DataFrame:
    """Rewrite links through a settled id map in one join.

    Links to a mapped id become ``copies`` links to each new id, or vanish when the
    id maps to nothing. Other links (unmapped, NULL or unknown ids) pass unchanged.
    """
    fan = id_map.select(
        F.col("old_id").alias("_old"),
        F.col("new_id").alias("_new"),
        F.explode(
            F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int"))).otherwise(F.array(F.lit(0)))
        ).alias("_copy"),
    ).drop("_copy")
    fan = store(fan)
    joined = links.join(fan, links[link_col] == fan["_old"], "left")
    kept = joined.filter(F.col("_old").isNull() | F.col("_new").isNotNull())
    return kept.withColumn(link_col, F.coalesce(F.col("_new"), F.col(link_col))).select(*links.columns)


def full_id_map(labels: DataFrame, id_map: DataFrame) -> DataFrame:
    """Every input label id with the final ids its links end on; untouched ids map to themselves."""
    unchanged = labels.select(F.col("id").alias("old_id")).join(id_map.select("old_id"), "old_id", "left_anti")
    return id_map.unionByName(
        unchanged.select("old_id", F.col("old_id").alias("new_id"), F.lit(1).cast("long").alias("copies"))
    )


def resume_split(
    labels: DataFrame, journal: DataFrame, stopped_at: str = SEPARATORS[0], separators=SEPARATORS
) -> Cascade:
    """Finish split passes that stopped partway through the pass on ``stopped_at``.

    ``journal`` (compound_id) lists the compounds whose piece links the stopped run has written. It must be
    written together with those links, as tables of one published version are: the links alone can't tell
    a piece link that the split made from one that the book had before. Listed compounds that are still in
    ``labels`` lose their old links and gain nothing; all others are split as usual, and so are later passes.
    """
    mark = highest_id(labels)
    input_ids = labels.select("id")
    current, passes, maps, id_map = labels, [], [], None
    for separator in separators:
        step = split_pass(current, separator, mark)
        if separator == stopped_at:
            done = journal.select("compound_id", F.lit(True).alias("_done")).distinct()
            piece = F.when(F.col("_done").isNull(), F.col("piece_id")).alias("piece_id")
            relation = step.relation.join(done, "compound_id", "left").select("compound_id", piece).distinct()
            step = replace(step, relation=relation)
        current = store(step.labels)
        mark = step.mark
        id_map = compose_id_map(id_map, step, input_ids)
        passes.append(step)
        maps.append(settle_id_map(id_map))
    return Cascade(current, passes, maps, mark)
