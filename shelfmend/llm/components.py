"""Connected components of links, as a table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmend.session import store


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (id, comp) after joining those that ``links`` (a, b: ids) connect.

    Each round sends every component to the one among itself and its neighbours that has most links, so
    that stars, the usual shape, go in one. A new hash in each round decides between equals, which keeps
    chains short. The rounds end when no link between two components is left.
    """
    ends = components.select(F.col("id").alias("a"), F.col("comp").alias("x"))
    others = components.select(F.col("id").alias("b"), F.col("comp").alias("y"))
    edges = store(links.join(ends, "a").join(others, "b").where("x <> y").select("x", "y").distinct())
    turn = 0
    while not edges.isEmpty():
        turn += 1
        moves = _moves(edges, turn)
        moved = moves.select(F.col("x").alias("comp"), "to")
        components = components.join(moved, "comp", "left").select("id", F.coalesce("to", "comp").alias("comp"))
        left, right = (moves.select(F.col("x").alias(c), F.col("to").alias(c + "2")) for c in ("x", "y"))
        ahead = edges.join(left, "x").join(right, "y").where("x2 <> y2")
        edges = store(ahead.select(F.col("x2").alias("x"), F.col("y2").alias("y")).distinct())
    return store(components) if turn else components


def _moves(edges: DataFrame, turn: int) -> DataFrame:
    """Where each component ``x`` that has links goes ``to`` in this round."""

    def order(links: Column, c: str) -> Column:
        return F.struct((-links).alias("links"), F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("c"))

    both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
    links = both.groupBy(F.col("x").alias("y")).agg(F.count(F.lit(1)).alias("links"))
    best = both.join(links, "y").groupBy("x").agg(F.min(order(F.col("links"), "y")).alias("m"), F.count(F.lit(1)).alias("own"))
    return best.select("x", F.least("m", order(F.col("own"), "x"))["c"].alias("to"))
