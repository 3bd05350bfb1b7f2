"""Tidying subject labels with guarded renames.

Each cleaning step proposes a new name for some labels. With the guard on
(catalogs whose label names must stay unique), a proposal is skipped when its
new name is already the name of some label at the start of the step, and among
equal proposals only the lowest id is applied. A skipped label is not merged;
later steps still apply to it. The guard is one aggregation over the current
names and the proposed names together, grouped by name, followed by one join
back to the labels on id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmend.functions.labels import CLEAN_STEPS, PROPOSALS
from shelfmend.session import store


@dataclass(frozen=True)
class RenameStep:
    """The outcome of one cleaning step."""

    step: str
    labels: DataFrame  # all labels after the step
    applied: DataFrame  # id, name, proposed_name of renames made
    skipped: DataFrame  # id, name, proposed_name of renames the guard refused


def guarded_rename(
    labels: DataFrame,
    propose: Callable[[Column], Column],
    step: str,
    guard: bool = True,
    id_col: str = "id",
    name_col: str = "name",
) -> RenameStep:
    """Apply the proposals of ``propose`` to ``labels``; see the module notes for the guard."""
    proposals = labels.select(
        F.col(id_col), F.col(name_col), propose(F.col(name_col)).alias("proposed_name")
    ).filter(F.col("proposed_name").isNotNull())
    if guard:
        # One grouping by name decides every proposal: a name held by some label
        # is taken; otherwise the lowest id proposing it wins. The aggregates
        # combine map-side, so a name claimed by many rows stays cheap.
        id_type = labels.schema[id_col].dataType
        claims = labels.filter(F.col(name_col).isNotNull()).select(
            F.col(name_col).alias("_name"), F.lit(None).cast(id_type).alias("_claim"), F.lit(True).alias("_taken")
        ).unionByName(
            proposals.select(F.col("proposed_name").alias("_name"), F.col(id_col).alias("_claim"),
                             F.lit(False).alias("_taken"))
        )
        winners = (
            claims.groupBy("_name")
            .agg(F.max("_taken").alias("_taken"), F.min("_claim").alias(id_col))
            .filter(~F.col("_taken") & F.col(id_col).isNotNull())
            .select(id_col, F.col("_name").alias("proposed_name"))
        )
        applied = proposals.join(winners, [id_col, "proposed_name"], "left_semi")
        skipped = proposals.join(winners.select(id_col), id_col, "left_anti")
        new_names = winners
    else:
        applied = proposals
        skipped = proposals.limit(0)
        new_names = proposals.select(id_col, "proposed_name")
    renamed = labels.join(new_names.select(id_col, F.col("proposed_name").alias("_new")), id_col, "left")
    renamed = renamed.withColumn(name_col, F.coalesce(F.col("_new"), F.col(name_col))).select(*labels.columns)
    return RenameStep(step, renamed, applied, skipped)


def trim_labels(labels: DataFrame, guard: bool = True) -> RenameStep:
    """Strip leading and trailing U+0020 (other whitespace stays)."""
    return guarded_rename(labels, PROPOSALS["trim"], "trim", guard)


def capitalize_labels(labels: DataFrame, guard: bool = True) -> RenameStep:
    """Upper-case a first character a-z; the rest is unchanged."""
    return guarded_rename(labels, PROPOSALS["capitalize"], "capitalize", guard)


def strip_label_period(labels: DataFrame, guard: bool = True) -> RenameStep:
    """Remove exactly one trailing period."""
    return guarded_rename(labels, PROPOSALS["strip_period"], "strip_period", guard)


@dataclass(frozen=True)
class CleanResult:
    labels: DataFrame
    steps: list[RenameStep]


def clean_labels(labels: DataFrame, guard: bool = True) -> CleanResult:
    """Trim, capitalize, then remove one period; each step guarded against the names at its start.

    The label table is stored after each step, so every step reads fixed names
    and the plan does not grow with the number of steps.
    """
    steps = []
    current = labels
    for step in CLEAN_STEPS:
        result = guarded_rename(current, PROPOSALS[step], step, guard)
        current = store(result.labels)
        steps.append(RenameStep(step, current, result.applied, result.skipped))
    return CleanResult(current, steps)


def clean_collisions(result: CleanResult) -> DataFrame:
    """Every rename the guards refused: step, id, name at the step's start, proposed name."""
    parts = [s.skipped.select(F.lit(s.step).alias("step"), "id", "name", "proposed_name") for s in result.steps]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
