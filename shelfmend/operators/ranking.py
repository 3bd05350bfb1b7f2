"""Ordered numbering that stays balanced when one group holds most rows.

Two operations need a position in a sort order:

* ``assign_sequential_ids``: number rows ``start + 1, start + 2, ...`` in a total
  order (new label ids). An unpartitioned ``row_number`` would run in one task.
* ``rank_within_groups``: ``row_number`` within each group in a given order
  (candidate ranks within a match key). ``Window.partitionBy(group)`` would put a
  whole group, possibly a third of the table, into one task.

Both range-partition the rows on the full sort order, so a hot group is spread
over many partitions of similar size, and number the rows inside each partition.
Only one small record per partition (its row count and boundary keys) is brought
to the driver to work out per-partition offsets, as ``zipWithIndex`` does; the
offsets go back to the executors as a broadcast of at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmend.session import materialize

_PART = "_part"
_POS = "_pos"


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sort_into_ranges(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order``, stored so positions are stable.

    Each row gets ``_part`` (its range partition) and ``_pos`` (its place inside that
    partition, from 0). The explicit partition count keeps adaptive execution from
    regrouping the ranges. The sorted rows are checkpointed: the per-partition
    sizes and the numbering are two reads that must see the same partitions.
    """
    n = _partition_count(df, num_partitions)
    ordered = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    part = F.spark_partition_id()
    return ordered.withColumn(_PART, part).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    )


def assign_sequential_ids(
    df: DataFrame,
    order: Sequence[Column],
    start: int,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order``; return it with the row count.

    ``order`` must be a total order over the rows, so the ids do not depend on how
    the input is partitioned.
    """
    ordered = sort_into_ranges(df, order, num_partitions)
    sizes = sorted(
        (row[_PART], row["n"]) for row in ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for part, n in sizes:
        offsets.append((part, running))
        running += n
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    numbered = ordered.join(F.broadcast(offset_df), _PART).withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.col(_POS) + F.lit(1)).cast("long")
    )
    return numbered.drop(_PART, _POS, "_offset"), running


def rank_within_groups(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column],
    rank_col: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1, 2, ... within each value of ``group_col``, following ``order``.

    NULL group values form one group of their own. ``order`` must break all ties
    within a group. A group spanning several range partitions is numbered in each
    partition separately, then shifted by the rows it holds in earlier partitions.
    """
    group = F.col(group_col)
    ordered = sort_into_ranges(df, [group.asc_nulls_first(), *order], num_partitions)
    local = ordered.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(_PART, group_col).orderBy(_POS)).cast("long")
    )
    summary = (
        local.groupBy(_PART)
        .agg(
            F.min(F.struct(_POS, group_col)).alias("first"),
            F.max(F.struct(_POS, group_col, rank_col)).alias("last"),
            F.count(F.lit(1)).alias("n"),
        )
        .collect()
    )
    carries = []
    run_key, run_len, have_run = None, 0, False
    for row in sorted(summary, key=lambda r: r[_PART]):
        first_key, last_key = row["first"][group_col], row["last"][group_col]
        carry = run_len if have_run and first_key == run_key else 0
        if carry:
            carries.append((row[_PART], first_key, carry))
        if first_key == last_key:  # rows are sorted, so the whole partition is one group
            run_len = carry + row["n"]
        else:
            run_len = row["last"][rank_col]
        run_key, have_run = last_key, True
    if not carries:
        return local.drop(_PART, _POS)
    key_type = df.schema[group_col].dataType.simpleString()
    carry_df = df.sparkSession.createDataFrame(carries, f"_part int, _carry_key {key_type}, _carry long")
    shifted = local.join(F.broadcast(carry_df), _PART, "left").withColumn(
        rank_col,
        F.when(
            F.col("_carry").isNotNull() & group.eqNullSafe(F.col("_carry_key")), F.col(rank_col) + F.col("_carry")
        ).otherwise(F.col(rank_col)),
    )
    return shifted.drop(_PART, _POS, "_carry_key", "_carry")
