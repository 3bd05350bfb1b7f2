"""Byte-level BPE: texts to token ids and back.

A text is cut by a split pattern, and each piece is merged on its own: the adjacent pair
whose joined bytes have the lowest rank, leftmost first, becomes one token until no pair
has a rank. A segment tree over the byte positions of the piece holds the lowest pair
rank with its position, so the next merge is at the root and each merge changes the few
leaves of its live neighbours in logarithmic time. Pieces repeat, so each task remembers
the ids of those that it has merged, up to a fixed number.

The rank file (a few hundred kilobytes, lines of base64 bytes and rank) is read where the
job is started and travels to the tasks with the function.

Defined results for odd input: a null text encodes like an empty one, to no ids; null ids
decode to no bytes; ids that the ranks do not hold are skipped. Both are functions of one
column, so repeated rows, ties and other columns do not matter, and empty tables stay empty.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.llm.packing import read_texts_in_small_batches

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the published rank files expect a text to be cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Merged pieces that a worker remembers, and texts that it encodes at once.
REMEMBERED_PIECES = 250_000
TEXTS_AT_ONCE = 500


def read_rank_file(path: str | None = None) -> bytes:
    """The content of a rank file; by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def _made() -> dict:
    """What a Python worker has made from a rank file. It hangs on ``sys`` because every task brings this
    module's functions anew, while the worker and the pieces that it has merged stay."""
    return vars(sys).setdefault("_byte_level_bpe", {})


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes to rank."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece, merged with a segment tree over its byte positions."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    shift = n.bit_length()
    mask = (1 << shift) - 1
    none = 1 << 62
    rank_of = ranks.get
    # Part i covers piece[i:after[i]]; leaf i holds the rank of joining it with the next part, then i.
    after, before = list(range(1, n + 2)), list(range(-1, n))
    tree = [none] * (2 * leaves)
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank << shift | i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] != none:
        i = tree[1] & mask
        gone = after[i]
        middle = after[i] = after[gone]
        before[middle] = i
        changed = [(gone, none)]
        for start, middle in ((i, middle), (before[i], i)):
            if start >= 0:
                rank = rank_of(piece[start : after[middle]]) if middle < n else None
                changed.append((start, none if rank is None else rank << shift | start))
        for start, value in changed:
            node = leaves + start
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class ShortPieces:
    """Merges many short pieces at once: the same segment trees, side by side in numpy arrays."""

    WIDTH = 32
    BLOCK = 8_192
    NONE = np.int64(1 << 62)

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes = np.array([ranks.get(bytes([b]), 0) for b in range(256)], dtype=np.int64)
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        # An open hash table from two tokens to their joint rank.
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys, self.ranks = np.full(1 << self.bits, -1, dtype=np.int64), np.full(1 << self.bits, self.NONE)
        keys, ranks_ = np.array(list(pairs), dtype=np.int64), np.array(list(pairs.values()), dtype=np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.ranks[slot[placed]] = ranks_[placed]
            keys, ranks_, slot = keys[~placed], ranks_[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        slot = self._slot(keys)
        found = self.keys[slot]
        ranks = np.where(found == keys, self.ranks[slot], self.NONE)
        rest = np.flatnonzero((found != keys) & (found != -1))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[rest]]
            hit = found == keys[rest]
            ranks[rest[hit]] = self.ranks[slot[rest[hit]]]
            rest = rest[~hit & (found != -1)]
        return ranks

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has; none has more than ``WIDTH`` bytes."""
        width, count = 1 << (max(map(len, pieces)) - 1).bit_length(), len(pieces)
        shift = width.bit_length() - 1
        data = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), dtype=np.uint8).reshape(count, width).T
        size = np.array([len(p) for p in pieces])
        place = np.arange(width)[:, None]
        live = place < size
        # Position i of piece p is entry i * count + p of these arrays, and node k of its tree entry k * count + p.
        token = self.bytes[data].ravel()
        after, before = (np.repeat(place + step, count, axis=1).ravel() for step in (1, -1))
        tree = np.full((2 * width, count), self.NONE)
        both = live[1:].ravel()
        first = token[: (width - 1) * count][both]
        ranks = self.rank(first, token[count:][both])
        leaves = np.full((width - 1) * count, self.NONE)
        leaves[both] = np.where(ranks == self.NONE, ranks, ranks << shift | np.repeat(place[:-1], count, axis=1).ravel()[both])
        tree[width:-1] = leaves.reshape(width - 1, count)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])
        tree, live = tree.ravel(), live.ravel()
        piece = np.arange(count)
        while True:
            lowest = tree[count + piece]
            going = lowest != self.NONE
            piece, lowest = piece[going], lowest[going]
            if not len(piece):
                break
            i, merged = lowest & (width - 1), lowest >> shift
            at = i * count + piece
            gone = after[at]
            beyond = after[gone * count + piece]
            live[gone * count + piece] = False
            after[at], token[at] = beyond, merged
            tree[(width + gone) * count + piece] = self.NONE
            tree[(width + i) * count + piece] = self.NONE
            more = np.flatnonzero(beyond < size[piece])
            next_at = beyond[more] * count + piece[more]
            before[next_at] = i[more]
            left = np.flatnonzero(before[at] >= 0)
            previous = before[at][left]
            starts = np.concatenate([i[more], previous])
            owner = np.concatenate([piece[more], piece[left]])
            ranks = self.rank(
                np.concatenate([merged[more], token[previous * count + piece[left]]]), np.concatenate([token[next_at], merged[left]])
            )
            tree[(width + starts) * count + owner] = np.where(ranks == self.NONE, ranks, ranks << shift | starts)
            for leaf, p in ((gone, piece), (i, piece), (previous, piece[left])):
                node = width + leaf
                for _ in range(shift):
                    node = node >> 1
                    below = 2 * node * count + p
                    tree[node * count + p] = np.minimum(tree[below], tree[below + count])
        live = live.reshape(width, count).T
        return token.reshape(width, count).T[live].astype(np.int32), live.sum(axis=1)


def text_encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to the ids of all, one after another, and where each text's ids begin and end."""
    ranks = parse_ranks(rank_file)
    short = ShortPieces(ranks)
    cut = regex.compile(pattern).findall
    known: dict[str, int] = {}
    # Piece number k has counts[k] ids, from ids[starts[k]] on.
    ids, counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        nonlocal ids, counts
        if len(known) > REMEMBERED_PIECES:
            known.clear()
            ids, counts = ids[:0], counts[:0]
        pieces = [cut(text) for text in texts]
        missing = sorted([(len(data := p.encode()), p, data) for p in set(chain.from_iterable(pieces)).difference(known)])
        few = next((i for i, m in enumerate(missing) if m[0] > short.WIDTH), len(missing))
        merged = [short.merge([m[2] for m in missing[at : min(at + short.BLOCK, few)]]) for at in range(0, few, short.BLOCK)]
        for _, _, data in missing[few:]:
            long = np.array(merge_piece(data, ranks), np.int32)
            merged.append((long, np.array([len(long)])))
        known.update(zip([m[1] for m in missing], range(len(counts), len(counts) + len(missing)), strict=True))
        ids = np.concatenate([ids, *[m[0] for m in merged]])
        counts = np.concatenate([counts, *[m[1] for m in merged]])
        # Long pieces come last and are forgotten again below, with their ids.
        kept = len(counts) - (len(missing) - few)
        starts = np.cumsum(counts) - counts
        number = np.fromiter(map(known.__getitem__, chain.from_iterable(pieces)), dtype=np.int64)
        sizes = counts[number]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        found = ids[np.repeat(starts[number] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.cumsum([0, *map(len, pieces)])]
        for _, p, _ in missing[few:]:
            del known[p]
        ids, counts = ids[: len(ids) - counts[kept:].sum()], counts[:kept]
        return found, bounds

    return encode


def _encode(texts: pa.Array, rank_file: bytes, pattern: str) -> pa.ListArray:
    key = (rank_file, pattern)
    encoder = _made().get(key) or _made().setdefault(key, text_encoder(rank_file, pattern))
    ids, ends = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        found, bounds = encoder([text or "" for text in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
        ids.append(found)
        ends.append(bounds[1:] + ends[-1][-1])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(ids)))


def _decode(batch: pa.ListArray, rank_file: bytes) -> pa.Array:
    if rank_file not in _made():
        _made()[rank_file] = {rank: token for token, rank in parse_ranks(rank_file).items()}
    tokens = _made()[rank_file]
    ids = (row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else () for row in batch)
    return pa.array([b"".join([tokens.get(i, b"") for i in row]) for row in ids], pa.binary())


def encode_text(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids (array of int) of a text column."""
    encode = F.arrow_udf(lambda texts: _encode(texts, rank_file, pattern), "array<int>")
    # Otherwise the planner would encode once for each expression that uses the ids.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of token ids stands for."""
    return F.arrow_udf(lambda batch: _decode(batch, rank_file), "binary")(ids)


def encode_and_decode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of the ``ids`` of a text and the bytes ``decoded`` from them, made by one Python worker."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, rank_file, pattern)
        return pa.StructArray.from_arrays([ids, _decode(ids, rank_file)], ["ids", "decoded"])

    return F.arrow_udf(both, "ids array<int>, decoded binary").asNondeterministic()(text)


def encode_documents(documents: DataFrame, rank_file: bytes, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of the input as one struct) and the ``ids`` of its text."""
    read_texts_in_small_batches(documents)
    return documents.select(F.struct("*").alias("row"), encode_text(F.col(text_col), rank_file).alias("ids"))


def token_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode and decode every text: token count and digests of the ids and of the decoded bytes."""
    read_texts_in_small_batches(documents)
    coded = documents.select("doc_id", encode_and_decode(F.col("text"), rank_file).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Token digests of every document in ``folder``."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_rank_file(rank_path))
