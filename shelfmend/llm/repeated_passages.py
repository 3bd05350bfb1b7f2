"""Remove passages that stand earlier in the corpus: every byte of a string of 100 bytes seen before.

Suffixes of all texts that agree in their first 100 bytes have to meet. Polynomial prefix hashes give
the hash of any stretch of a text at once, and the work goes from coarse to fine:

1. Each string of 100 bytes has an anchor, the run of ``ANCHOR_BYTES`` inside it with the lowest hash, so
   equal strings have equal anchors. Neighbouring strings share an anchor; they form a stretch.
   ``anchor_stretches`` finds about one for every 35 bytes.
2. ``match_stretches`` gathers stretches by anchor. Those equal to an earlier one are repeated as
   a whole. Of the others, only stretches whose anchor also stands in different surroundings are left.
3. For these, ``sort_suffixes`` sorts the suffixes by the hash of their first 100 bytes. Neighbours with
   the same hash are compared byte by byte, so a collision removes nothing.

Copies of a whole text or passage never go beyond step 2, with a few bytes for each stretch.
What is repeated is judged on the input, not on what is left of it.

Defined results for odd input: a null text is empty; texts shorter than 100 bytes keep everything; of
repeated rows the later ``doc_id`` loses its text; ties cannot occur, as ``doc_id`` must be unique and not
null; other columns do not matter; an empty table gives an empty result. Bytes are removed even inside
a character, so what is kept is binary.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.llm.packing import lists, pack, read_texts_in_small_batches, unpack
from shelfmend.session import store

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_BYTES = 100
ANCHOR_BYTES = 32
#: Bytes of text that are hashed at once.
PART_BYTES = 1 << 17
#: Bytes of text whose stretches meet in one task, and stretches whose suffixes are sorted in one.
FRAGMENT_BYTES = 8_000_000
FRAGMENT_STRETCHES = 30_000
#: Texts that are cut or put together at once.
BATCH_TEXTS = 500

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Hashes:
    """Prefix hashes of a byte string: the hash of any part of it in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        if len(_powers.get("up", ())) <= len(data):
            n = max(len(data) + 1, PART_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, _U(base))
                steps[0] = 1
                _powers[name] = np.cumprod(steps, dtype=_U)
            _powers["values"] = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=_U)
        self.prefix = np.zeros(len(data) + 1, dtype=_U)
        np.cumsum(_powers["values"][data] * _powers["up"][: len(data)], out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.prefix[end] - self.prefix[start]) * _powers["down"][start])


def _parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in parts of about ``PART_BYTES``: number of the first text, bytes, and where each text begins and ends in them."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART_BYTES, side="right")) - 1)
        yield at, everything[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at]
        at = upto


def anchor_stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of strings with one anchor in the texts between ``bounds``: the text's number, the places in it of
    the first and last string, the anchor's hash, and a hash of all that the strings cover."""
    none = np.empty(0, np.int64)
    if len(data) < LEAST_BYTES:
        return none, none, none, none.astype(_U), none.astype(_U)
    hashes = Hashes(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    grams = hashes.of(at, at + ANCHOR_BYTES)
    lowest = (grams & _U(0xFFFFFFFF00000000)) | at.astype(_U)
    width, reach = LEAST_BYTES - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if width > reach:
        lowest = np.minimum(lowest[: reach - width], lowest[width - reach :])
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(lowest)]
    string = np.flatnonzero(np.arange(len(lowest)) + LEAST_BYTES <= ends)
    if not len(string):
        return none, none, none, none.astype(_U), none.astype(_U)
    anchor = (lowest[string] & _U(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, last, anchor = string[new], string[np.append(new[1:], len(string)) - 1], anchor[new]
    covered = _mix(hashes.of(first, last + LEAST_BYTES) + (anchor - first).astype(_U) * _U(_BASE) + (last - first).astype(_U))
    text = np.searchsorted(bounds, first, side="right") - 1
    return text, first - bounds[text], last - bounds[text], grams[anchor], covered


def _low_bytes(numbers: np.ndarray, n: int) -> np.ndarray:
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1)[:, :n]


def _numbers(packed: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(packed), 8), dtype=np.uint8)
    wide[:, : packed.shape[1]] = packed
    return wide.view(np.int64).ravel()


def _fragment(anchor: np.ndarray, fragments: int) -> np.ndarray:
    return ((anchor >> _U(40)) * _U(fragments) >> _U(24)).astype(np.int64)


def _list(numbers: pa.ListScalar) -> list[int]:
    return numbers.values.to_numpy(zero_copy_only=False).tolist() if numbers.is_valid else []


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BATCH_TEXTS):
            yield batch.slice(at, BATCH_TEXTS)
        pa.default_memory_pool().release_unused()


def match_stretches(documents: DataFrame, fragments: int) -> DataFrame:
    """Stretches that meet another one with the same anchor, packed by document: ``docs``, the places of their ``firsts``
    and ``lasts`` strings, and ``anchors``, -1 for a stretch equal to an earlier one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            held = []
            for at, data, bounds in _parts(batch.column(1)):
                text, *rest = anchor_stretches(data, bounds)
                held.append((ids[at + text], *rest))
            doc, first, last, anchor, covered = (np.concatenate(x) for x in zip(*held, strict=True)) if held else [np.empty(0)] * 5
            if not len(doc):
                continue
            fragment = _fragment(anchor, fragments)
            order = np.argsort(fragment, kind="stable")
            body = np.hstack(
                [_low_bytes(anchor, 5), _low_bytes(covered, 7), _low_bytes(first, 4), _low_bytes(last - first, 1)]
            )[order]
            doc = doc[order]
            bounds = np.searchsorted(fragment[order], np.arange(fragments + 1))
            rows = []
            for f in np.flatnonzero(np.diff(bounds)):
                a, b = bounds[f], bounds[f + 1]
                runs = np.flatnonzero(np.diff(doc[a:b], prepend=doc[a] - 1))
                rows.append((f, doc[a:b][runs].tobytes(), np.diff(np.append(runs, b - a)).astype(np.int32).tobytes(), body[a:b].tobytes()))
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["part", "docs", "counts", "body"]
            )

    def match(group: pa.Table) -> pa.Table:
        body = unpack(group, "body", np.uint8).reshape(-1, 17)
        doc = np.repeat(unpack(group, "docs"), unpack(group, "counts", np.int32))
        anchor, covered, first, length = (_numbers(body[:, a:b]) for a, b in ((0, 5), (5, 12), (12, 16), (16, 17)))
        order = np.argsort(anchor, kind="stable")
        same = anchor[order[1:]] == anchor[order[:-1]]
        order = order[np.append(same, False) | np.append(False, same)]
        order = order[np.lexsort((first[order], doc[order], covered[order], anchor[order]))]
        doc, anchor, covered, first, last = doc[order], anchor[order], covered[order], first[order], (first + length)[order]
        new_anchor = np.diff(anchor, prepend=-1) != 0
        new = new_anchor | (np.diff(covered, prepend=-1) != 0)
        group_no = np.cumsum(new_anchor)
        kinds = np.bincount(group_no[new], minlength=1)
        told = ~new | (kinds[group_no] > 1)
        packed = pack(
            doc[told] % fragments,
            docs=doc[told],
            firsts=first[told].astype(np.int32),
            lasts=last[told].astype(np.int32),
            anchors=np.where(new, anchor, -1)[told],
        )
        return pa.Table.from_batches([packed])

    packed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "part int, docs binary, counts binary, body binary")
    return packed.groupBy("part").applyInArrow(match, "part int, docs binary, firsts binary, lasts binary, anchors binary")


def _by_document(stretches: DataFrame, repeated: bool) -> DataFrame:
    """The ``repeated`` or the open stretches of each document: ``doc_id``, ``firsts``, ``lasts`` and ``anchors``."""

    def gather(group: pa.Table) -> pa.Table:
        docs, anchors = unpack(group, "docs"), unpack(group, "anchors")
        chosen = np.flatnonzero((anchors == -1) == repeated)
        chosen = chosen[np.argsort(docs[chosen], kind="stable")]
        columns = [unpack(group, name, np.int32)[chosen] for name in ("firsts", "lasts")]
        ids, (firsts, lasts, kinds) = lists(docs[chosen], *columns, anchors[chosen])
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "firsts": firsts, "lasts": lasts, "anchors": kinds})

    return stretches.groupBy("part").applyInArrow(gather, "doc_id long, firsts array<int>, lasts array<int>, anchors array<long>")


def repeated_suffixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Which ``suffixes`` (places in ``data``, from early to late) begin with the same 100 bytes as an earlier one."""
    key = Hashes(data).of(suffixes, suffixes + LEAST_BYTES)
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order][1:] == key[order][:-1]) + 1
    repeated = np.zeros(len(suffixes), dtype=bool)
    repeated[order[same]] = True
    span = np.arange(LEAST_BYTES)
    for at in range(0, len(same), 50_000):
        some = same[at : at + 50_000]
        one, other = suffixes[order[some]], suffixes[order[some - 1]]
        for i in some[(data[one[:, None] + span] != data[other[:, None] + span]).any(axis=1)]:
            # Different strings under one hash: look at all of that hash by their bytes.
            alike = np.sort(order[key[order] == key[order[i]]])
            seen: set[bytes] = set()
            for j in alike:
                string = data[suffixes[j] : suffixes[j] + LEAST_BYTES].tobytes()
                repeated[j] = string in seen
                seen.add(string)
    return repeated


def sort_suffixes(documents: DataFrame, stretches: DataFrame, fragments: int) -> DataFrame:
    """Runs of strings in open ``stretches`` that stand in an earlier one too, packed by document like the repeated stretches."""
    asked = store(_by_document(stretches, repeated=False))
    total = asked.agg(F.sum(F.size("firsts"))).first()[0] or 0
    parts = 1 + total // FRAGMENT_STRETCHES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of each open stretch, packed by its anchor."""
        for batch in _slices(batches):
            rows: dict[int, list] = {}
            for doc, text, firsts, lasts, anchors in zip(*map(list, batch.columns), strict=True):
                data = text.as_py().encode()
                places = (np.array(anchors.values) * parts >> 40).tolist()
                for part, first, last in zip(places, _list(firsts), _list(lasts), strict=True):
                    rows.setdefault(part, []).append((doc.as_py(), first, last, data[first : last + LEAST_BYTES]))
            packed = []
            for part, found in rows.items():
                docs, firsts, lasts, texts = zip(*found, strict=True)
                packed.append((part, np.array([docs, firsts, lasts], np.int64).T.tobytes(), b"".join(texts)))
            if packed:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*packed, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    ["part", "places", "data"],
                )

    def compare(group: pa.Table) -> pa.Table:
        doc, first, last = unpack(group, "places").reshape(-1, 3).T
        data = unpack(group, "data", np.uint8)
        counts = last - first + 1
        begins = np.cumsum(counts + LEAST_BYTES - 1) - (counts + LEAST_BYTES - 1)
        order = np.lexsort((first, doc))
        doc, first, counts, begins = doc[order], first[order], counts[order], begins[order]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        repeated = repeated_suffixes(data, np.repeat(begins, counts) + step)
        doc, place = np.repeat(doc, counts)[repeated], (np.repeat(first, counts) + step)[repeated]
        new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(place, prepend=-9) != 1))
        ends = place[np.append(new[1:], len(place)) - 1] if len(place) else place
        doc = doc[new]
        packed = pack(
            doc % fragments, docs=doc, firsts=place[new].astype(np.int32), lasts=ends.astype(np.int32), anchors=np.full(len(doc), -1)
        )
        return pa.Table.from_batches([packed])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(asked, "doc_id")
    packed = texts.select("doc_id", "text", "firsts", "lasts", "anchors").mapInArrow(cut, "part int, places binary, data binary")
    return packed.groupBy("part").applyInArrow(compare, "part int, docs binary, firsts binary, lasts binary, anchors binary")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that are left), ``n_bytes``, ``n_removed`` and ``n_spans``, the runs removed."""
    read_texts_in_small_batches(documents)
    documents = documents.select("doc_id", "text")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = 1 + total // FRAGMENT_BYTES
    stretches = store(match_stretches(documents, fragments))
    ranges = _by_document(stretches.unionByName(sort_suffixes(documents, stretches, fragments)), repeated=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for doc, text, firsts, lasts in zip(*map(list, batch.columns), strict=True):
                data = (text.as_py() or "").encode()
                kept, at, spans = [], 0, 0
                for start, last in sorted(zip(_list(firsts), _list(lasts), strict=True)):
                    if start > at or not spans:
                        kept.append(data[at:start])
                        spans += 1
                    at = max(at, last + LEAST_BYTES)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((doc.as_py(), left, len(data), len(data) - len(left), spans))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    joined = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ranges, "doc_id", "left")
    return joined.select("doc_id", "text", "firsts", "lasts").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the documents in ``folder`` without repeated passages: counts, and a digest of the bytes kept."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
