"""Token ids of a corpus as files of equal-length sequences that training reads without copying.

A file is an Arrow file of record batches. Each row is one sequence:

* ``ids``: a fixed-size list of token ids, 16 bits wide if the vocabulary allows;
* ``mask``: a fixed-size list of booleans, false only in the padding at the end of a file;
* ``doc_ids`` and ``ends``: the documents that end in this sequence, and the places after their end ids.

All rows but the last batch's have equal size, so a reader that maps the file into memory finds sequence i
in batch i // BATCH_SEQUENCES, and its ids are a view of the file.

Documents follow one another in ascending id order, through a file and from file to file. Each task writes
the file of one range of ids, under a name of its own, and reports it in one row. Only rows of tasks that
Spark takes as finished get into the stored list of files, so a lost or repeated task leaves at most a file
that nobody reads.

Each worker process keeps one encoder, as a broadcast value, with the pieces of text that it has met: the
tokenizer treats each piece apart, so they are encoded once for many tasks.

Defined results for odd input: a null or empty text holds the end id alone; documents without id come first;
documents that share an id stand in no fixed order; other columns do not matter; an empty table gives no files.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmend.llm.packing import read_texts_in_small_batches
from shelfmend.session import checkpoint_dir, store

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE = 2048
BATCH_SEQUENCES = 256
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"

_WHITE = "\t-\r \x85\xa0"


def _pieces(letters: str, numbers: str, white: str) -> str:
    """What a byte-level tokenizer encodes apart: endings, words, numbers, signs and white space."""
    signs = f"[^{white}{letters}{numbers}]"
    return f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?{signs}+|[{white}]+(?![^{white}])|[{white}]+"


#: For any text, and the same for texts whose characters all lie below U+0100, which is faster.
PIECES = regex.compile(_pieces(r"\p{L}", r"\p{N}", _WHITE + "\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
LATIN_PIECES = re.compile(_pieces("A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", _WHITE))

_MOST_PIECES = 1 << 20
_DOCUMENTS_AT_ONCE = 256

Batches = Iterator[pa.RecordBatch]


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer's JSON file, by default ``VOCABULARY`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def split_pieces(text: str) -> list[str]:
    """The pieces of a text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return PIECES.findall(text)
    return LATIN_PIECES.findall(text)


class PieceEncoder:
    """Encodes texts piece by piece and remembers pieces, up to a fixed number."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.width = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        (self.newline,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = list(map(split_pieces, texts))
        new = set(chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(new) > _MOST_PIECES:
            self.known = {}
            new = set(chain.from_iterable(split))
        self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), dtype=self.width) for pieces in split]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces in one call, a line each; those of white space alone by themselves."""
        blank = {piece for piece in pieces if piece.isspace()}
        lines = list(pieces - blank)
        for text, parts in [("\n".join(lines), lines), *((piece, [piece]) for piece in blank)]:
            (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(found.ids, dtype=self.width)
            cuts = np.flatnonzero(ids == self.newline) if parts is lines else np.zeros(0, np.int64)
            flat, size = ids.tobytes(), ids.itemsize
            starts, ends = [0, *((cuts + 1) * size).tolist()], [*(cuts * size).tolist(), len(flat)]
            if parts:
                self.known.update((piece, flat[a:b]) for piece, a, b in zip(parts, starts, ends, strict=True))


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class SequenceFile:
    """Writes documents to one file, sequence by sequence."""

    def __init__(self, sink: pa.NativeFile, width: type, length: int) -> None:
        self.length, self.width = length, width
        ids, mask = pa.list_(pa.from_numpy_dtype(width), length), pa.list_(pa.bool_(), length)
        self.schema = pa.schema({"ids": ids, "mask": mask, "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int32())})
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.docs: list[int | None] = []
        self.ends: list[int] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append one document; write all full batches."""
        self.waiting.append(ids)
        self.size += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.size)
        if self.size >= self.length * BATCH_SEQUENCES:
            self._write(self.size // (self.length * BATCH_SEQUENCES) * BATCH_SEQUENCES)

    def close(self) -> None:
        """Write what is left, the last sequence padded."""
        if self.size:
            self._write(-(-self.size // self.length))
        self.writer.close()

    def _write(self, sequences: int) -> None:
        flat = np.concatenate(self.waiting)
        used = min(len(flat), sequences * self.length)
        ids = np.zeros(sequences * self.length, dtype=self.width)
        ids[:used] = flat[:used]
        ends = np.array(self.ends, dtype=np.int64)
        done = int(np.searchsorted(ends, used, side="right"))
        row = (ends[:done] - 1) // self.length
        cuts = pa.array(np.searchsorted(row, np.arange(sequences + 1)).astype(np.int32))
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < used), self.length),
            pa.ListArray.from_arrays(cuts, pa.array(self.docs[:done], pa.int64())),
            pa.ListArray.from_arrays(cuts, pa.array((ends[:done] - row * self.length).astype(np.int32))),
        ]
        table = pa.Table.from_arrays(columns, schema=self.schema)
        self.writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
        self.waiting, self.size = [flat[used:]], len(flat) - used
        self.docs, self.ends = self.docs[done:], (ends[done:] - used).tolist()


def _write_files(folder: str, encoders: Broadcast, length: int, end_id: int) -> Callable[[Batches], Batches]:
    def write(batches: Batches) -> Batches:
        encoder: PieceEncoder = encoders.value
        part, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.arrow"
        system, inner = open_folder(path)
        documents = tokens = 0
        end = np.array([end_id], dtype=encoder.width)
        with system.open_output_stream(inner) as sink:
            file = SequenceFile(sink, encoder.width, length)
            for batch in batches:
                for at in range(0, len(batch), _DOCUMENTS_AT_ONCE):
                    few = batch.slice(at, _DOCUMENTS_AT_ONCE)
                    for doc_id, ids in zip(few["doc_id"].to_pylist(), encoder.encode(few["text"].to_pylist()), strict=True):
                        file.add(doc_id, np.concatenate([ids, end]))
                        documents, tokens = documents + 1, tokens + len(ids) + 1
            file.close()
        if documents:
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [documents], "tokens": [tokens]})
        else:
            system.delete_file(inner)

    return write


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE, end_id: int = END_ID
) -> DataFrame:
    """Write all documents to new files in ``folder`` and return the list of files.

    One row per file, in the order of their documents: ``path``, its number of ``documents`` and ``tokens``,
    and ``start``, the tokens in all files before it. ``tokenizer`` is the text of a tokenizer's JSON file.
    """
    read_texts_in_small_batches(documents)
    system, inner = open_folder(folder)
    system.create_dir(inner, recursive=True)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spread = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    encoders = documents.sparkSession.sparkContext.broadcast(PieceEncoder(tokenizer))
    written = spread.mapInArrow(_write_files(folder, encoders, length, end_id), "part long, path string, documents long, tokens long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = store(written)
    return files.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_file(path: str) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """The documents of one file, each as views of its ids in one or more batches."""
    system, inner = open_folder(path)
    source = pa.memory_map(inner) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(inner)
    with source, pa.ipc.open_file(source) as file:
        begun: list[np.ndarray] = []
        for batch in map(file.get_batch, range(file.num_record_batches)):
            ids, length = batch["ids"].flatten().to_numpy(), batch["ids"].type.list_size
            rows = np.repeat(np.arange(len(batch)), batch["ends"].value_lengths().to_numpy())
            at = 0
            for doc_id, end in zip(batch["doc_ids"].flatten().to_pylist(), rows * length + batch["ends"].flatten().to_numpy(), strict=True):
                yield doc_id, [*begun, ids[at:end]]
                begun, at = [], end
            begun.append(ids[at:])


def _read_digests(batches: Batches) -> Batches:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
            rows = []
            for doc_id, parts in read_file(path):
                crc = 0
                for part in parts:
                    crc = zlib.crc32(part.astype("<u4"), crc)
                size = sum(map(len, parts))
                rows.append((doc_id, start, size, crc))
                start += size
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def file_digests(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, read from its file, one task a file."""
    tasks = files.select("path", "start").coalesce(1).repartition(max(1, files.count()))
    return tasks.mapInArrow(_read_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in ``folder`` to token files in the shared folder, and read them back."""
    target = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    return file_digests(write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, read_tokenizer()))
