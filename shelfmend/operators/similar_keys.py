"""Pairs of keys that one typing error, or one abbreviation, turns into each other.

Comparing every two keys is out of the question, so both searches join on something that
the two keys of a pair must have in common, and check the pairs found that way exactly.

* One edit: keys that differ in one character are equal once it is removed from both, at the same
  place; a key with one character more is equal to the other once it is removed. Every key gives one hash for
  itself and one for each character left out. These come from running sums over the characters, so
  a key of thousands of characters costs no more per character than a short one.
* Initials: a key and the fuller one that it abbreviates have as many words, beginning with the same
  characters, and the fuller one holds every whole word of the other, its longest among them.

Pairs may grow faster than keys do. So pairs are moved as seldom as possible, and what they are
looked up in is cut down first to what can matter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmend.session import store

# Ship this module's functions to the Python workers by value, as for the match key.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each key (``at`` -1), and of what is left without the character at each place.

    A string's hash is the sum of its characters, each times a power of an odd base by its place.
    Leaving one out moves those after it one power down. ``first`` is false within a run of equal
    characters, where leaving out either gives the same text.
    """
    for batch in batches:
        points = [np.frombuffer(key.encode("utf-32-le"), np.uint32) for key in batch["key"].to_pylist()]
        sizes = np.array([len(p) for p in points], dtype=np.int64)
        powers = np.ones(sizes.max(initial=0) + 1, dtype=np.uint64)
        powers[1:] = np.uint64(_BASE)
        powers = np.multiply.accumulate(powers)
        text = np.concatenate([*points, np.zeros(0, np.uint32)])
        starts = np.cumsum(sizes) - sizes
        key = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(text)) - starts[key]
        upto = np.concatenate([[np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _SPREAD * powers[at])])
        whole = upto[starts + sizes] - upto[starts]
        before = upto[:-1] - upto[starts[key]]
        after = upto[(starts + sizes)[key]] - upto[1:]
        first = np.ones(len(text), dtype=bool)
        first[1:] = (text[1:] != text[:-1]) | (at[1:] == 0)
        places = np.concatenate([np.full(len(sizes), -1), at]).astype(np.int32)
        # 48 bits tell nearly all texts apart, and take less room: pairs are compared by their keys in the end.
        hashes = (np.concatenate([whole, before + after * np.uint64(_INVERSE)]) >> np.uint64(16)).view(np.int64)
        ids = batch["id"].take(pa.array(np.concatenate([np.arange(len(sizes)), key])))
        firsts = np.concatenate([np.ones(len(sizes), dtype=bool), first])
        yield pa.RecordBatch.from_arrays([ids, pa.array(places), pa.array(hashes), pa.array(firsts)], ["id", "at", "h", "first"])


def single_edit_pairs(keyed: DataFrame) -> DataFrame:
    """``id_a`` < ``id_b`` with ``key_a`` and ``key_b`` for all rows (id, key) whose keys are one edit apart.

    An edit inserts, removes or replaces one code point. Null keys pair with nothing.
    """
    keys = keyed.select("id", "key").where(F.col("key").isNotNull())
    hashes = keys.mapInArrow(_shortened, "id long, at int, h long, first boolean")
    # Most hashes occur once and pair with nothing: one shuffle finds them, and only the others are kept.
    hashes = store(hashes.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("h"))).where("n > 1").drop("n"))
    one = hashes.select(F.col("id").alias("a"), "at", "h", "first")
    other = hashes.select(F.col("id").alias("b"), "at", "h")
    replaced = one.where("at >= 0").join(other.where("at >= 0"), ["h", "at"]).where("a < b").select("a", "b")
    removed = one.where("at >= 0 AND first").join(other.where("at < 0").drop("at"), "h")
    removed = removed.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    near = with_keys(store(replaced.union(removed).distinct()), keys)
    return near.where(F.levenshtein("key_a", "key_b", 1) == 1)


def with_keys(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs (a, b) as ``id_a``, ``id_b``, ``key_a``, ``key_b``."""
    for end in ("a", "b"):
        pairs = pairs.join(keys.select(F.col("id").alias(end), F.col("key").alias(f"key_{end}")), end)
    return pairs.select(F.col("a").alias("id_a"), F.col("b").alias("id_b"), "key_a", "key_b")


def _numbered(words: Column) -> Column:
    """Sorted words, each with its number among equal ones, so that sets of them compare like lists with repeats."""
    return F.transform(words, lambda word, i: F.concat_ws(" ", word, i - F.array_position(words, word)))


def _word(numbered: Column) -> Column:
    return F.substring_index(numbered, " ", 1)


def initials_pairs(keyed: DataFrame) -> DataFrame:
    """``short_id`` and ``full_id`` of rows (id, key) where the second key spells out initials in the first.

    Words that both keys hold are set aside; one of them has two or more characters. What is left of
    the short key are single letters, at least one, and of the full key longer words that begin with them.
    """
    words = F.sort_array(F.filter(F.split("key", " "), lambda w: w != ""))
    split = keyed.where(F.col("key").isNotNull()).select("id", words.alias("words"))
    begins = F.array_join(F.sort_array(F.transform("words", lambda w: F.substring(w, 1, 1))), "")
    has_initial = F.exists("words", lambda w: w.rlike(r"^\p{L}$")).alias("has_initial")
    whole = F.filter(F.array_distinct("words"), lambda w: F.length(w) > 1).alias("whole")
    known = store(split.select("id", begins.alias("begins"), has_initial, whole, _numbered(F.col("words")).alias("numbered")))
    # One bit for each whole word. The full key holds all those of the short one, so any of them finds the pair: the
    # longest one does, once. Bits rule out most others before the words of both keys are brought together.
    bits = F.expr("aggregate(whole, 0L, (bits, w) -> bits | shiftleft(1L, CAST(xxhash64(w) & 63 AS INT)))")
    longest = F.array_max(F.transform("whole", lambda w: F.struct(F.length(w).alias("size"), w.alias("word"))))["word"]
    short = known.where(F.col("has_initial") & (F.size("whole") > 0))
    short = short.select("begins", longest.alias("word"), F.col("id").alias("short_id"), bits.alias("needs"), F.col("numbered").alias("s"))
    full = known.select("begins", F.explode("whole").alias("word"), F.col("id").alias("full_id"), bits.alias("has"))
    pairs = short.join(full, ["begins", "word"]).where("short_id <> full_id AND needs & has = needs")
    pairs = pairs.select("short_id", "full_id", "s").join(known.select(F.col("id").alias("full_id"), F.col("numbered").alias("f")), "full_id")
    rest = pairs.select("short_id", "full_id", F.array_except("s", "f").alias("s"), F.array_except("f", "s").alias("f"))
    fits = (
        (F.size("s") > 0)
        & F.forall("s", lambda w: _word(w).rlike(r"^\p{L}$"))
        & F.forall("f", lambda w: F.length(_word(w)) > 1)
        & (F.sort_array(F.transform("s", _word)) == F.sort_array(F.transform("f", lambda w: F.substring(w, 1, 1))))
    )
    return rest.where(fits).select("short_id", "full_id")


def count_shared(pairs: DataFrame, members: DataFrame, a: str, b: str, owner: str, item: str, name: str) -> DataFrame:
    """``pairs`` with ``name``: how many distinct non-null ``item`` values ``members`` gives to both ``a`` and ``b``."""
    ends = pairs.select(F.col(a).alias(owner)).union(pairs.select(F.col(b).alias(owner))).distinct()
    items = store(members.where(F.col(item).isNotNull()).join(ends, owner, "left_semi").select(owner, item).distinct())
    # An item of one owner is shared by no pair. The few others, and then the counts, are looked up where the pairs lie.
    several = items.groupBy(item).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    items = store(items.join(several, item, "left_semi").select(owner, item))
    of_a = items.select(F.col(owner).alias(a), item)
    of_b = items.select(F.col(owner).alias(b), item)
    shared = store(pairs.select(a, b).join(of_a, a).join(of_b, [b, item]).groupBy(a, b).agg(F.count(F.lit(1)).alias(name)))
    return pairs.join(shared, [a, b], "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))
