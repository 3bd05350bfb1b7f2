"""Estimates that plan a run without a full grouping of the big tables.

Distinct counts use mergeable sketches (HLL for one set, theta sketches where a
set difference is needed). Each task builds a fixed-size sketch and only the
sketches are shuffled, so the cost does not grow with the number of distinct
values. Quantiles use ``percentile_approx`` (rank error 1/accuracy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^16 registers: relative standard error about 0.4%.
HLL_LG_K = 16
# 2^18 retained hashes: the estimate is exact below that many distinct values.
THETA_LG_K = 18
PERCENTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, col: str) -> DataFrame:
    """One row: estimated distinct non-NULL values of ``col`` and the exact NULL count."""
    return df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double").alias("distinct_keys"),
        F.count_if(F.col(col).isNull()).cast("long").alias("null_keys"),
    )


def quantiles(df: DataFrame, col: str, percents=(0.5, 0.9, 0.99)) -> DataFrame:
    """One row: approximate percentiles of ``col`` (named pNN) and its exact maximum."""
    approx = F.percentile_approx(F.col(col), list(percents), PERCENTILE_ACCURACY)
    names = [f"p{round(p * 100)}" for p in percents]
    row = df.agg(approx.alias("_q"), F.max(col).alias("_max"))
    return row.select(
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)], F.col("_max").cast("long").alias("max")
    )


def heavy_hitters(df: DataFrame, col: str, top: int = 20, count_col: str = "est_count") -> DataFrame:
    """The ``top`` most frequent non-NULL values of ``col`` with their counts.

    Counts are combined map-side, so only one partial count per value and task is
    shuffled, and the top rows are picked per task before the final merge.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(col).asc()).limit(top)


def distinct_books(author_book: DataFrame, book_subject: DataFrame) -> DataFrame:
    """One row: estimated distinct books over both link tables, and those with no author link."""
    stacked = author_book.select("book_id", F.lit(True).alias("_author")).unionByName(
        book_subject.select("book_id", F.lit(False).alias("_author"))
    )
    sketches = stacked.agg(
        F.theta_sketch_agg(F.when(F.col("_author"), F.col("book_id")), THETA_LG_K).alias("_ab"),
        F.theta_sketch_agg(F.when(~F.col("_author"), F.col("book_id")), THETA_LG_K).alias("_bs"),
    )
    return sketches.select(
        F.theta_sketch_estimate(F.theta_union("_ab", "_bs", THETA_LG_K)).cast("double").alias("books"),
        F.theta_sketch_estimate(F.theta_difference("_bs", "_ab")).cast("double").alias("books_without_authors"),
    )
