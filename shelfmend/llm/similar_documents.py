"""Groups of near duplicates: documents whose sets of word shingles overlap by four fifths or more.

An exact Jaccard join by vertical partitioning. The order of all shingles is cut into fragments;
each fragment counts separately which of its shingles occur in several sets, and the parts are put
together per set. That leaves little to compare:

* Equal sets are one set from the start.
* A set can only be similar to another if four fifths of its shingles occur elsewhere.
* Sorted from rare to common, two similar sets share one of their first shingles (the first fifth,
  less those that occur nowhere else), so only sets that share such a shingle are compared.

``link_sets`` then needs the groups, not every link: it first compares each set with one or a few
others that it shares such a shingle with, and in the end every two that are still in different
groups. No link between groups is missed, and a large group of near copies costs a few comparisons
per set instead of all pairs.

Shingles are hashes of 40 bits and the fragment's number; fragments grow in number with the corpus.
Texts are read in parts of a few megabytes, and every table but the fragments is smaller than the texts.

Defined results for odd input: A-Z counts as a-z; a text with fewer words than a shingle is one
shingle; a null text and one without words are similar to nothing; repeated rows are similar to
each other; other columns do not matter; an empty table gives an empty result. Rows that share a
``doc_id`` are in one result row each. A null ``doc_id`` is never the lowest of a group with others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmend.llm.components import merge_components
from shelfmend.llm.packing import lists, pack, read_texts_in_small_batches, unpack
from shelfmend.session import store

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
#: Shingles in a fragment, on average: a task holds one fragment at a time.
FRAGMENT_SHINGLES = 4_000_000
#: Bytes of text that are hashed at once.
PART_BYTES = 1 << 17
#: Bits of a shingle within its fragment, and of the fragment's number.
LOW_BITS, FRAGMENT_BITS = 40, 17


def _random_words(n: int) -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 63, n, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of words, each the sum of its bytes' values times powers by place in the word."""
    values = _random_words(256 + 1)
    # White space before the first word belongs to no word.
    data, starts, ends = data[starts[0] :], starts - starts[0], ends - starts[0]
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    longest = int((ends - starts).max())
    powers = np.cumprod(np.full(longest + 1, values[256]), dtype=np.uint64)
    inside = place < np.repeat(ends - starts, np.diff(np.append(starts, len(data))))
    terms = np.where(inside, values[data] * powers[np.minimum(place, longest)], np.uint64(0))
    return _mix(np.add.reduceat(terms, starts) + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, dtype=bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    factors = _random_words(words + 1)
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART_BYTES, side="right")) - 1)
        bounds = offsets[at : upto + 1] - offsets[at]
        data = lower[everything[offsets[at] : offsets[upto]]]
        at = upto
        gap = np.ones(len(data) + 1, dtype=bool)
        gap[:-1] = space[data]
        first = np.zeros(len(data) + 1, dtype=bool)
        first[bounds] = True
        starts = np.flatnonzero(~gap[:-1] & (np.concatenate([[True], gap[:-2]]) | first[:-1])) if len(data) else np.empty(0, np.int64)
        if not len(starts):
            yield from (np.empty(0, np.uint64) for _ in range(len(bounds) - 1))
            continue
        ends = np.flatnonzero(~gap[:-1] & (gap[1:] | first[1:])) + 1
        hashes = _hash_words(data, starts, ends)
        shingles = np.full(len(hashes), factors[words])
        for i in range(words):
            shingles[: len(hashes) - i] += hashes[i:] * factors[i]
        shingles = _mix(shingles)
        word_bounds = np.searchsorted(starts, bounds)
        for a, b in zip(word_bounds[:-1], word_bounds[1:], strict=True):
            if b - a >= words:
                yield np.unique(shingles[a : b - words + 1])
            elif b > a:
                yield _mix(np.sum(hashes[a:b] * factors[: b - a], keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)


def _set_key(shingles: np.ndarray) -> int:
    return int(_mix(_mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64, keepdims=True)).astype(np.int64)[0])


def document_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (size of its set) and ``id`` of the set, null if it is empty."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_key(s) if len(s) else None) for s in shingle_sets(batch.column(1))]
            sizes, keys = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n", "id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, n long, id long")


def comparable_sets(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """``id``, ``n``, ``shingles`` held by other sets too, and how many ``first`` ones of them to look for partners by.

    Only sets that can be similar to another. The numbers that stand for shingles sort from rare to
    common ones, alike for all sets.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0
    fragments = min(1 << FRAGMENT_BITS, 1 + total // FRAGMENT_SHINGLES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sets to packed fragments: set ids, their sizes, their shingles in the fragment, and five bytes for each of these."""
        seen: set[int] = set()
        ids: list[int] = []
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            sizes = np.array([len(s) for s in held])
            shingles = np.concatenate(held)
            owner = np.repeat(np.arange(len(held)), sizes)
            fragment = ((shingles >> np.uint64(LOW_BITS)) * np.uint64(fragments) >> np.uint64(64 - LOW_BITS)).astype(np.int64)
            order = np.argsort(fragment, kind="stable")
            owner, fragment = owner[order], fragment[order]
            low = shingles[order].view(np.uint8).reshape(-1, 8)[:, : LOW_BITS // 8]
            bounds = np.searchsorted(fragment, np.arange(fragments + 1))
            rows = []
            for f in np.flatnonzero(np.diff(bounds)):
                a, b = bounds[f], bounds[f + 1]
                owners, counts = np.unique(owner[a:b], return_counts=True)
                heads = np.array([np.array(ids, np.int64)[owners], sizes[owners], counts]).T
                rows.append((f, heads.tobytes(), low[a:b].tobytes()))
            kinds = (pa.int32(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["part", "heads", "low"])

        pending = 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                key = _set_key(shingles) if len(shingles) else None
                if key is None or key in seen:
                    continue
                seen.add(key)
                ids.append(key)
                held.append(shingles)
                pending += len(shingles)
                if pending >= FRAGMENT_SHINGLES // 4:
                    yield packed()
                    ids.clear()
                    held.clear()
                    pending = 0
        if held:
            yield packed()

    def count(group: pa.Table) -> pa.Table:
        """One fragment: which shingles occur in several sets, and in how many (as a power of two)."""
        fragment = group.column("part")[0].as_py()
        ids, sizes, counts = unpack(group, "heads").reshape(-1, 3).T
        packed = unpack(group, "low", np.uint8).reshape(-1, LOW_BITS // 8)
        low = np.zeros((len(packed), 8), dtype=np.uint8)
        low[:, : LOW_BITS // 8] = packed
        shingle = low.view(np.int64).ravel()
        order = np.argsort(shingle, kind="stable")
        shingle, head = shingle[order], np.repeat(np.arange(len(ids)), counts)[order]
        same = shingle[1:] == shingle[:-1]
        several = np.append(same, False) | np.append(False, same)
        shingle, head = shingle[several], head[several]
        # Copies of one set met in different tasks are one set.
        order = np.lexsort((ids[head], shingle))
        shingle, head = shingle[order], head[order]
        new = (np.diff(shingle, prepend=-1) != 0) | (np.diff(ids[head], prepend=0) != 0)
        shingle, head = shingle[new], head[new]
        _, size = np.unique(shingle, return_counts=True)
        sets = np.repeat(size, size)
        level = np.frexp(sets.astype(np.float64))[1].astype(np.int64)
        code = (level << (LOW_BITS + FRAGMENT_BITS)) | (fragment << LOW_BITS) | shingle
        code, head = code[sets > 1], head[sets > 1]
        return pa.Table.from_batches([pack(ids[head] % fragments, ids=ids[head], sizes=sizes[head].astype(np.int32), codes=code)])

    def assemble(group: pa.Table) -> pa.Table:
        """The shingles of each set from all fragments, for sets that have enough of them."""
        ids, sizes, codes = unpack(group, "ids"), unpack(group, "sizes", np.int32), unpack(group, "codes")
        order = np.lexsort((codes, ids))
        ids, sizes, codes = ids[order], sizes[order].astype(np.int64), codes[order]
        _, start, held = np.unique(ids, return_index=True, return_counts=True)
        n = sizes[start]
        # The first of all its shingles that a similar set must meet, less those that no other set holds.
        first = n - -(-4 * n // 5) + 1 - (n - held)
        chosen = np.repeat(first > 0, held)
        ids, (shingles,) = lists(ids[chosen], codes[chosen])
        return pa.table(
            {"id": pa.array(ids, pa.int64()), "n": n[first > 0], "shingles": shingles, "first": pa.array(first[first > 0], pa.int32())}
        )

    parts = documents.select("text").mapInArrow(cut, "part int, heads binary, low binary")
    counted = parts.groupBy("part").applyInArrow(count, "part int, ids binary, sizes binary, codes binary")
    return counted.groupBy("part").applyInArrow(assemble, "id long, n long, shingles array<long>, first int")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets overlap by four fifths or more."""
    one = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    other = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(one, "a").join(other, "b").where(100 * shared >= 80 * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def link_sets(sets: DataFrame) -> DataFrame:
    """``id`` and ``comp``: the group of each of ``comparable_sets``."""
    held = F.posexplode(F.slice("shingles", F.lit(1), F.col("first"))).alias("place", "shingle")
    # What a set can share at most with one that has this shingle as the first in common.
    first = sets.select("id", "n", "first", F.size("shingles").alias("most"), held).withColumn("most", F.col("most") - F.col("place"))
    same = Window.partitionBy("shingle")

    # Each set with the one that it most often meets as the leader of a shingle's sets: that with
    # the fewest shingles of its own, which copies are usually made from.
    leader = F.max(F.struct("first", "id")).over(same)["id"]
    met = first.select("id", leader.alias("other")).where("id <> other").groupBy("id", "other").count()
    pairs = met.groupBy("id").agg(F.max(F.struct("count", "other"))["other"].alias("b")).select(F.col("id").alias("a"), "b")
    components = merge_components(store(sets.select("id", F.col("id").alias("comp"))), _similar(pairs, sets))

    def apart(components: DataFrame) -> DataFrame:
        """Occurrences of shingles that several groups hold, with the shingle's ``largest`` group and a ``drawn`` member of it."""
        held = first.join(components, "id").withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("shingle", "comp")))
        drawn = F.max(F.struct("size", "comp", F.xxhash64("id", "shingle").alias("h"), "id")).over(same)
        known = held.select("*", drawn.alias("top"), F.min("comp").over(same).alias("low"), F.max("comp").over(same).alias("high"))
        return known.where("low <> high").select("shingle", "id", "n", "most", "comp", F.col("top.comp").alias("largest"), F.col("top.id").alias("drawn"))

    # Each set outside a shingle's largest group with some member of it, another one for each shingle.
    pairs = apart(components).where("comp <> largest").select(F.col("id").alias("a"), F.col("drawn").alias("b")).distinct()
    components = merge_components(components, _similar(pairs, sets))

    # Every two that share a shingle and are still apart. A shingle's largest group is on one side only.
    rows = store(apart(components))
    rest = rows.where("comp <> largest").select("shingle", F.col("id").alias("id2"), *[F.col(c).alias(c + "2") for c in ("comp", "n", "most")])
    # An overlap of four fifths of the union is one of four ninths of both sizes.
    close = (F.col("comp") != F.col("comp2")) & (9 * F.least("most", "most2") >= 4 * (F.col("n") + F.col("n2")))
    pairs = rows.join(rest, "shingle").where(close).select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
    return merge_components(components, _similar(pairs, sets))


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the lowest id of the documents that links lead to."""
    return _groups(documents.select(F.col("doc_id").cast("long"), "text"))


def _groups(documents: DataFrame) -> DataFrame:
    """``similar_groups`` for a ``doc_id`` of any type that has an order."""
    read_texts_in_small_batches(documents)
    sets = store(document_sets(documents))
    components = link_sets(store(comparable_sets(documents, sets)))
    lowest = sets.where("id IS NOT NULL").groupBy("id").agg(F.min("doc_id").alias("lowest"))
    groups = lowest.join(components, "id", "left").withColumn("comp", F.coalesce("comp", "id"))
    of_group = groups.groupBy("comp").agg(F.min("lowest").alias("component_id"))
    of_set = groups.join(of_group, "comp").select("id", "component_id")
    return sets.join(of_set, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` from each group, that with the lowest ``doc_id``, and all rows without words.

    Null ids come last. Among rows that share an id, a hash of all their columns decides.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns])
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), row_hash.alias("hash"))
    keyed = documents.select(key.alias("key"), F.struct("*").alias("row"))
    first = _groups(keyed.select(F.col("key").alias("doc_id"), "row.text")).where("doc_id = component_id")
    kept = store(first.groupBy(F.col("doc_id").alias("key")).agg((F.sum(F.sign("n_shingles")) > 1).alias("repeated")))
    # Rows that are equal in every column share a key. They are few or none, and only they are compared again.
    repeated = store(kept.where("repeated").select("key"))
    rows = keyed.join(kept.where("NOT repeated"), "key", "left_semi").unionByName(
        keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    )
    return rows.select(*[F.col(f"row.`{c}`") for c in documents.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among the documents in ``folder``."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
