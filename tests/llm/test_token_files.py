"""Token files against the tokenizer itself, on texts that the test makes up."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfmend.llm.token_files import BATCH_SEQUENCES, file_digests, read_file, read_tokenizer, write_token_files


def _texts():
    draw = random.Random(2)
    signs = ["word", " the", "  ", "\n", "\n\n ", "'s", "'", "don't", " 42", "½", "...", "é", "中文", "\U0001f600", "\t", "\xa0", "\x1c", "\x85", "\u2003", "²", "_", "\x00", "<|endoftext|>"]
    latin = [sign for sign in signs if max(sign) < "\u0100"]
    texts = ["".join(draw.choices(kind, k=draw.randint(1, 60))) for _ in range(300) for kind in (signs, latin)]
    return [None, "", " ", "<|endoftext|>", *texts, "long text of words " * 3000, "x" * 5000]


def _expected(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for _, text in sorted(rows)]
    starts = [0, *accumulate(map(len, ids))]
    return [
        (doc, start, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for (doc, _), start, x in zip(sorted(rows), starts, ids, strict=False)
    ]


def test_equals_the_tokenizer(spark, tmp_path):
    rows = [(7 * i - 50, text) for i, text in enumerate(_texts())]
    mixed = random.Random(1).sample(rows, len(rows))
    documents = spark.createDataFrame([(*r, "other") for r in mixed], "doc_id long, text string, path string").repartition(5)
    for length in (16, 2048):
        files = write_token_files(documents, f"{tmp_path}/{length}", read_tokenizer(), length)
        assert sorted(map(tuple, file_digests(files).collect())) == _expected(rows)


def test_sequences_are_views_of_the_file(spark, tmp_path):
    documents = spark.createDataFrame([(1, "some words " * 9000), (2, None)], "doc_id long, text string").coalesce(1)
    files = write_token_files(documents, str(tmp_path), read_tokenizer(), 16).orderBy("start").collect()
    for row in files:
        with pa.memory_map(row.path) as source:
            mapped = pa.total_allocated_bytes()
            file = pa.ipc.open_file(source)
            batches = [file.get_batch(i) for i in range(file.num_record_batches)]
            assert all(len(batch) == BATCH_SEQUENCES for batch in batches[:-1])
            ids = [batch["ids"].flatten().to_numpy(zero_copy_only=True) for batch in batches]
            assert pa.total_allocated_bytes() - mapped < 4096
            masks = np.concatenate([batch["mask"].flatten().to_numpy(zero_copy_only=False) for batch in batches])
            assert masks.sum() == row.tokens and masks[: row.tokens].all()
            whole = np.concatenate(ids)[masks]
        parts = [np.concatenate(parts) for _, parts in read_file(row.path)]
        assert np.concatenate(parts).tolist() == whole.tolist()
    assert sum(row.documents for row in files) == 2


def test_repeated_and_missing_ids_and_no_documents(spark, tmp_path):
    rows = [(None, "a"), (None, "b c"), (3, "a"), (3, "a")]
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_path}/odd", read_tokenizer())
    found = sorted((r.start, r.doc_id, r.n_tokens) for r in file_digests(files).collect())
    assert [doc for _, doc, _ in found] == [None, None, 3, 3]
    assert sorted(n for *_, n in found) == [2, 2, 2, 3]
    none = write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", read_tokenizer())
    assert file_digests(none).collect() == []
