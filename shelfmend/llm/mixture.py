"""Mix the sources of a corpus to target weights.

The words of each source are packed, document after document, into blocks of a fixed
length. The mix is a list of slots, each of which takes one block:

1. ``source_targets`` gives every source its number of words.
2. ``draw_slots`` splits the slots of each source over groups of output shards by a multinomial
   draw, then over the shards of each group by another, and sends each slot through a pseudorandom permutation of the source's block
   numbers. A source is used up before any of its blocks comes again.
3. ``mix_pieces`` joins slots and blocks by source and block number: which words of which
   document stand where. ``mix_documents`` cuts their text out and puts it in that order.

Draws and permutations depend only on the seed, the source and its size, so a rerun, also of a
single lost task, gives the same mix. One small row for each source is handled in one task; all
else is spread over blocks, so a source with most of the words is as well divided as any.

Defined results for odd input: a null text has no words and is never taken; a null source is a
source of its own, after all others; rows that are equal in every column stand in the mix as often
as they occur; clashing names of other columns do not matter; an empty table gives an empty mix.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmend.session import store

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\x0c\r"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
#: Shards whose slots are drawn together, after the number of slots of each such group.
GROUP_SHARDS = 8
SEED = 17

#: Documents whose positions in a source are added up in one group.
_GROUP_ROWS = 20_000


def _words(text: Column) -> Column:
    """The words of a text, each with the white space after it."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.expr("CAST(array() AS array<string>)")).otherwise(
        F.split(trimmed, f"(?<=[{SPACE}])(?=[^{SPACE}])")
    )


def _row_key(documents: DataFrame) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns])


def document_sizes(documents: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``source`` and ``size`` in words."""
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    gaps = F.length(trimmed) - F.length(F.regexp_replace(trimmed, f"[{SPACE}]([{SPACE}]*)", "$1"))
    size = F.when(trimmed == "", 0).otherwise(gaps + 1).cast("long")
    return documents.select(_row_key(documents).alias("row_key"), "doc_id", "source", size.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source: ``source_no``, ``source``, ``source_size`` and ``target``, in words.

    Sources in code point order, null last, have ``weights`` in turn and share ``share`` of all words.
    No target passes ``MOST_REPEATS`` times the source's size; what is cut off goes to the others by
    weight. All targets below their limit therefore are the same multiple of their weight, and that
    multiple is found by going through the sources in the order in which they reach their limits.
    """
    every = Window.orderBy("source_no")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    limits = numbered.select("*", weight.alias("weight"), (F.col("source_size") * MOST_REPEATS).cast("double").alias("most"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    multiple = (F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    tried = limits.withColumn("multiple", multiple)
    fits = F.when(F.col("multiple") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "source_no", "multiple"))
    common = F.min(fits).over(everything)["multiple"]
    target = F.least("most", F.coalesce(common * F.col("weight"), F.col("most")))
    return tried.select("source_no", "source", "source_size", target.alias("target"))


def pack(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sizes`` with ``source_no``, ``source_size``, ``target`` and ``first``, the place of its first word in the source.

    Documents are numbered within groups, and groups within their source.
    """
    known = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    groups = max(1, sizes.count() // _GROUP_ROWS)
    rows = known.withColumn("grp", F.pmod(F.xxhash64("row_key"), F.lit(groups)))
    starts = rows.groupBy("source_no", "grp").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source_no").orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("source_no", "grp", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source_no", "grp").orderBy("row_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("size").over(within)).join(starts, ["source_no", "grp"])
    return placed.withColumn("first", F.col("start") + F.col("upto") - F.col("size")).drop("grp", "start", "upto")


def permute(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to n - 1: a four-round Feistel network over the next power of
    four, gone through again by each number that lands at n or above."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.default_rng([seed, n]).integers(1, 1 << 63, 4, dtype=np.uint64) | np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * key >> np.uint64(33)) & low
        return left << np.uint64(half) | right

    out = once(index.astype(np.uint64))
    while (outside := out >= n).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def draw_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """One row per slot: ``shard``, ``place`` in it, ``source_no``, ``block`` and ``take``, the words taken from it.

    Each use of a source goes through its full blocks in another order and then takes the short last one.
    The last slot of a source takes only the words that are missing to its target.
    """
    total = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(total / block_words / SHARD_SLOTS))

    groups = -(-shards // GROUP_SHARDS)
    # The last group may hold fewer shards.
    sizes = np.minimum(GROUP_SHARDS, shards - GROUP_SHARDS * np.arange(groups))

    def group_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                blocks = -(-s.source_size // block_words)
                uses, rest = divmod(round(s.target), max(s.source_size, 1))
                slots = uses * blocks + -(-rest // block_words)
                draw = np.random.default_rng([seed, s.source_no]).multinomial(slots, sizes / shards)
                yield pd.DataFrame(
                    {"source_no": s.source_no, "source_size": s.source_size, "wanted": round(s.target), "grp": range(groups),
                     "slot": np.cumsum(draw) - draw, "slots": draw}
                )

    def blocks_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                if not s.slots:
                    continue
                members = min(GROUP_SHARDS, shards - GROUP_SHARDS * s.grp)
                draw = np.random.default_rng([seed, s.source_no, s.grp]).multinomial(s.slots, [1 / members] * members)
                shard = np.repeat(GROUP_SHARDS * s.grp + np.arange(members), draw)
                full, blocks = s.source_size // block_words, -(-s.source_size // block_words)
                use, k = np.divmod(np.arange(s.slot, s.slot + s.slots), blocks)
                block = k.copy()
                for u in np.unique(use):
                    mine = (use == u) & (k < full)
                    if mine.any():
                        block[mine] = permute(k[mine], full, zlib.crc32(b"%d %d %d" % (seed, s.source_no, u)))
                take = np.minimum(block_words, s.wanted - use * s.source_size - k * block_words)
                yield pd.DataFrame({"shard": shard, "source_no": s.source_no, "block": block, "take": take})

    counts = sources.select("source_no", "source_size", "target").mapInPandas(
        group_counts, "source_no long, source_size long, wanted long, grp long, slot long, slots long"
    )
    # A given number of partitions: the few rows here become many, which adaptive execution can't foresee.
    tasks = min(groups, int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    drawn = counts.repartition(tasks, "grp").mapInPandas(blocks_of, "shard long, source_no long, block long, take long")
    place = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64("source_no", "block", "take"), "source_no", "block", "take"))
    return drawn.select("shard", place.alias("place"), "source_no", "block", "take")


def mix_pieces(packed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Join slots and blocks: ``shard``, ``place``, ``row_key``, ``source_no``, ``first`` and the words from ``begin`` (``words`` of them)."""
    last = F.floor((F.col("first") + F.col("size") - 1) / block_words)
    blocks = packed.where("size > 0").select(
        "row_key", "source_no", "first", "size", F.explode(F.sequence(F.floor(F.col("first") / block_words), last)).alias("block")
    )
    start = F.col("block") * block_words
    begin = F.greatest("first", start)
    end = F.least(F.col("first") + F.col("size"), start + F.col("take"))
    return (
        blocks.join(slots, ["source_no", "block"])
        .select("shard", "place", "row_key", "source_no", "first", (begin - F.col("first")).alias("begin"), (end - begin).alias("words"))
        .where("words > 0")
    )


def mixing_report(documents: DataFrame) -> DataFrame:
    """What the mix takes of every document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words."""
    sizes = store(document_sizes(documents))
    sources = store(source_targets(sizes))
    packed = store(pack(sizes, sources))
    taken = mix_pieces(packed, store(draw_slots(sources))).groupBy("source_no", "first").agg(F.sum("words").alias("taken"))
    some = packed.where("size > 0").join(taken, ["source_no", "first"], "left")
    none = packed.where("size = 0").withColumn("taken", F.lit(0))
    return some.unionByName(none, allowMissingColumns=True).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix as rows of ``documents``: each holds the words that one slot takes from one document.

    ``text`` is cut to them and ``n_chars``, where there is such a column, follows; the other columns
    are those of the document. Each partition, and so each file written from it, holds whole shards one
    after the other, and their rows in the order of their places.
    """
    sizes = store(document_sizes(documents))
    sources = store(source_targets(sizes))
    pieces = mix_pieces(pack(sizes, sources), store(draw_slots(sources)))
    wanted = pieces.groupBy("row_key").agg(F.collect_list(F.struct("shard", "place", "first", "begin", "words")).alias("pieces"))
    keyed = documents.select(_row_key(documents).alias("row_key"), F.struct("*").alias("row")).dropDuplicates(["row_key"])
    parts = keyed.join(wanted, "row_key").select("row", "pieces", _words(F.col("row.text")).alias("parts"))

    def cut(piece: Column) -> Column:
        text = F.array_join(F.slice("parts", (piece["begin"] + 1).cast("int"), piece["words"].cast("int")), "")
        return F.struct(*[piece[c].alias(c) for c in ("shard", "place", "first")], text.alias("text"))

    texts = parts.select("row", F.explode(F.transform("pieces", cut)).alias("piece"))
    # Only the columns of the result go with the pieces, not the whole text of their document.
    others = F.struct(*[F.col(f"row.`{c}`").alias(c) for c in documents.columns if c not in ("text", "n_chars")])
    ordered = (
        texts.select("piece.*", others.alias("row")).repartition("shard").sortWithinPartitions("shard", "place", "first")
    )
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return ordered.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns])


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents in ``folder`` takes of each."""
    return mixing_report(spark.read.parquet(f"{folder}/documents.parquet"))
