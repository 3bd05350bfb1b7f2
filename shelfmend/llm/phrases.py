"""Phrases whose words stand together more often than chance would have it, for each language.

Counting goes by prefix-free parsing, so that text which occurs many times is looked at once:

1. ``parse_chunks`` cuts every text wherever a window of ``LONGEST - 1`` symbols (words and breaks)
   has a certain hash. Cuts depend on content alone, so copies and shared passages fall into equal
   chunks. A chunk ends with the window that begins the next one.
2. The distinct chunks with their frequencies are the dictionary.
3. N-grams are counted in the dictionary, weighted by frequency. One that begins in the last window
   of a chunk belongs to the next chunk and is counted there only.

A phrase occurs ``min_count`` times only if all its words, pairs and triples do. So words are counted first,
then pairs of frequent words, then triples of frequent pairs, then what frequent triples make up. Each length
is counted once, by its text. What was frequent sets bits in a filter of fixed size for the next step. A filter
may let rarer phrases through, which their exact count removes. It never holds a frequent one back, whatever
the size of the corpus.

Defined results for odd input: a null text holds nothing; a null language is ``und``; rows that repeat
count each time; other columns do not matter; an empty table gives no phrases.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmend.llm.packing import read_texts_in_small_batches
from shelfmend.session import store

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COUNT = 100
LONGEST = 5
COVERED_PERCENT = 100
TOP = 2000

#: Symbols in a chunk, on average.
CHUNK_SYMBOLS = 64

#: The frequent words, pairs or triples of a corpus set bits in this many 64-bit numbers, 8 MB in all.
FILTER_SLOTS = 1 << 20

_OVERLAP = LONGEST - 1
_BREAK = b"\xff"
_CASE_AND_BREAKS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10
)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _mix(*parts: np.ndarray) -> np.ndarray:
    """One well spread hash of 40 bits, or a few more, of up to four columns of numbers."""
    h = sum(part.astype(np.uint64) * factor for part, factor in zip(parts, _FACTORS, strict=False))
    h = (h ^ (h >> np.uint64(32))) * _FACTORS[3]
    return h >> np.uint64(24)


def chunks_of(text: bytes) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, symbols joined by spaces, with the number of words that each counts."""
    symbols = text.translate(_CASE_AND_BREAKS).replace(_BREAK, b" \xff ").split()
    n = len(symbols)
    symbols += [_BREAK] * _OVERLAP
    hashes = np.fromiter(map(crc32, symbols), np.uint32, len(symbols))
    windows = _mix(*(hashes[i : n + i] for i in range(_OVERLAP)))
    cuts = np.flatnonzero(windows % np.uint64(CHUNK_SYMBOLS) == 0)
    for start, end in pairwise([0, *cuts[cuts > 0].tolist(), n]):
        own = symbols[start:end]
        yield b" ".join(symbols[start : end + _OVERLAP]).replace(_BREAK, b"\n"), len(own) - own.count(_BREAK)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter[tuple[str, bytes, int]] = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            for chunk, words in chunks_of(text):
                if words:
                    found[lang, chunk, words] += 1
        langs, chunks, words = zip(*found, strict=True) if found else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(chunks, pa.binary()).cast(pa.string())]
        columns += [pa.array(words, pa.int64()), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "words", "n"])


def parse_chunks(documents: DataFrame) -> DataFrame:
    """The dictionary: ``lang``, ``chunk``, its own ``words``, and ``n``, how often it occurs."""
    read_texts_in_small_batches(documents)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parsed = texts.mapInArrow(_parse, "lang string, chunk string, words long, n long")
    return parsed.groupBy("lang", "chunk", "words").agg(F.sum("n").alias("n"))


def _codes(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(crc32, values.cast(pa.binary()).to_pylist()), np.uint32, len(values))


def _place(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number in a filter, and the bit in it, that belong to each hash."""
    return (hashes >> np.uint64(20)).astype(np.int64), hashes >> np.uint64(14) & np.uint64(63)


class _Symbols:
    """The symbols of a batch of chunks as numbers, with the starts that count and their weights."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        lists = pc.split_pattern(batch["chunk"], " ")
        symbols = lists.flatten().dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        ends = lists.offsets.to_numpy()[1:] - lists.offsets.to_numpy()[0]
        sizes = np.diff(ends, prepend=0)
        self.vocabulary, self.langs = symbols.dictionary, langs.dictionary
        self.ids = symbols.indices.to_numpy().astype(np.int64)
        self.chunk = np.repeat(np.arange(len(sizes)), sizes)
        self.lang = langs.indices.to_numpy().astype(np.int64)[self.chunk]
        self.weight = batch["n"].to_numpy()[self.chunk]
        self.own = np.arange(len(self.ids)) < (ends - _OVERLAP)[self.chunk]
        self.word = self.ids != self.vocabulary.index("\n").as_py()

        self.code, self.lang_code = _codes(self.vocabulary)[self.ids], _codes(self.langs)[self.lang]

    def hashes(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words that begin at each place, with their language."""
        n = len(self.ids) - length + 1
        return _mix(self.lang_code[:n], *(self.code[i : n + i] for i in range(length)))

    def whole(self, length: int) -> np.ndarray:
        """Whether ``length`` words without a break begin at each place."""
        n = len(self.ids) - length + 1
        return np.logical_and.reduce([self.word[i : n + i] for i in range(length)])

    def passing(self, length: int, known: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words that begin at each place may be frequent."""
        slots, bits = _place(self.hashes(length))
        return self.whole(length) & (known[slots] >> bits & np.uint64(1)).astype(bool)


def _sum_by(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands in an order of equal keys, and the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.diff(keys[order], prepend=keys[order][:1] - 1))
    return order[firsts], np.add.reduceat(weights[order], firsts) if len(firsts) else weights[:0]


def _count_phrases(lengths: range, shorter: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases of these lengths, given the filter for one word less than the first of them."""
    known = lengths[0] - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            symbols = _Symbols(batch)
            size = len(symbols.vocabulary)
            frequent = symbols.word if shorter is None else symbols.passing(known, shorter.value)
            starts = np.flatnonzero(frequent & symbols.own[: len(frequent)])
            if known:
                starts = starts[frequent[starts + 1]]
            keys = symbols.lang[starts]
            for length in range(1, lengths[-1] + 1):
                if length > lengths[0]:
                    longer = frequent[starts + length - known]
                    keys, starts = keys[longer], starts[longer]
                if length > 2:  # the numbers of a language and two words fit 64 bits
                    keys = np.unique(keys, return_inverse=True)[1]
                keys = keys * size + symbols.ids[starts + length - 1]
                if length in lengths:
                    firsts, sums = _sum_by(keys, symbols.weight[starts])
                    at = starts[firsts]
                    parts = [symbols.vocabulary.take(pa.array(symbols.ids[at + i])) for i in range(length)]
                    phrase = pc.binary_join_element_wise(*parts, " ")
                    lang = symbols.langs.take(pa.array(symbols.lang[at]))
                    yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(sums)], ["lang", "phrase", "n"])

    return count


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place in a filter of each phrase; all have the same length."""
    for batch in filter(len, batches):
        words = _codes(pc.split_pattern(batch["phrase"], " ").flatten()).reshape(len(batch), -1)
        slots, bits = _place(_mix(_codes(batch["lang"]), *words.T))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array((np.uint64(1) << bits).view(np.int64))], ["slot", "bits"])


def _filter(phrases: DataFrame) -> Broadcast:
    """The filter that these phrases pass, all of one length."""
    bits = phrases.select("lang", "phrase").mapInArrow(_set_bits, "slot long, bits long")
    slots = bits.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    known = np.zeros(FILTER_SLOTS, dtype=np.uint64)
    known[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return phrases.sparkSession.sparkContext.broadcast(known)


def phrase_counts(chunks: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all phrases of 1 to ``LONGEST`` words that occur ``min_count`` times."""
    found, shorter = [], None
    for lengths in (range(1, 2), range(2, 3), range(3, 4), range(4, LONGEST + 1)):
        if found:
            shorter = _filter(found[-1])
        counted = chunks.select("lang", "chunk", "n").mapInArrow(_count_phrases(lengths, shorter), "lang string, phrase string, n long")
        found.append(store(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)))
    return reduce(DataFrame.union, found)


def collocations(
    documents: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of 2 to ``LONGEST`` words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the phrase's frequency, and ``n`` the number of words in its language. Cutting it in two
    parts with frequencies ``l`` and ``r`` gives 1000 * a * n / (l * r), rounded down; the cut with the
    lowest score counts. A phrase inside a longer one with at least ``covered_percent`` of its frequency
    is left out.
    """
    chunks = store(parse_chunks(documents))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    counts = store(phrase_counts(chunks, min_count))
    split = counts.withColumn("w", F.split("phrase", " ")).where(F.size("w") > 1)
    scored = split.join(_lowest_cuts(split, counts, totals), ["lang", "phrase"])
    kept = scored.join(_longer(split), ["lang", "phrase"], "left")
    kept = kept.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("f") * covered_percent))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def _lowest_cuts(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``l``, ``r``, ``n`` and ``score`` of the lowest-scoring cut of each phrase."""
    cuts = phrases.select("lang", "phrase", "f", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "f", "k",
        F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"),
    )
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    whole = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in ("f", "n", "l", "r")}
    score = F.expr(f"(CAST({whole['f']} * {whole['n']} AS DECIMAL(34, 0)) * 1000) DIV ({whole['l']} * {whole['r']})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n"))
    return cuts.join(totals, "lang").groupBy("lang", "phrase").agg(lowest.alias("cut")).select("lang", "phrase", "cut.*").drop("k")


def _longer(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the highest frequency of those."""
    sizes = F.explode(F.sequence(F.lit(2), F.size("w") - 1))
    inside = phrases.where(F.size("w") > 2).select("lang", "f", "w", sizes.alias("m"))
    places = F.explode(F.sequence(F.lit(1), F.size("w") - F.col("m") + 1))
    inside = inside.select("lang", "f", "w", "m", places.alias("at"))
    part = F.array_join(F.slice("w", F.col("at"), F.col("m")), " ")
    return inside.groupBy("lang", part.alias("phrase")).agg(F.max("f").alias("longer"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents in ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
