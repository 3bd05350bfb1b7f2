"""Streams: results equal the batch jobs, and a restart neither drops nor repeats rows."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from shelfmend.plans import authors as A
from shelfmend.plans import streams as ST
from shelfmend.plans import subjects as S
from shelfmend.sources.catalog import read_table
from shelfmend.streaming import catalog_streams as CS
from shelfmend.streaming.runtime import STREAM_DIR_CONF, latest_per_key, start_append, start_updates, stream_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "stream,batch",
    [
        (ST.stream_author_match_keys, A.author_match_keys),
        (ST.stream_subject_pieces, S.subject_pieces),
        (ST.stream_merged_author_links, A.merged_author_links),
        (ST.stream_author_duplicate_groups, A.author_duplicate_groups),
        (ST.stream_author_survivors, A.author_survivors),
        (ST.stream_subject_survivors, lambda *a: S.subject_merge_audit(*a).select("normalized_name", "main_subject_id")),
    ],
)
def test_stream_equals_batch(spark, small_catalog, stream, batch):
    assert _bag(stream(spark, small_catalog)) == _bag(batch(spark, small_catalog))


def test_subject_relink_equals_job_links(spark, small_catalog):
    assert _bag(ST.stream_subject_relink(spark, small_catalog)) == _bag(S.subject_normalize_links(spark, small_catalog))


def test_running_counts_equal_grouped_counts(spark, small_catalog):
    links = read_table(spark, small_catalog, "author_book")
    expected = _bag(links.filter("author_id is not null").groupBy("author_id").count())
    assert _bag(ST.stream_author_link_counts(spark, small_catalog)) == expected


def _write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` files appended one by one to ``folder``."""
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    spark = df.sparkSession
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_counts_resume_from_checkpoint(spark, small_catalog):
    links = read_table(spark, small_catalog, "author_book")
    rows = links.collect()
    half = len(rows) // 2
    work = tempfile.mkdtemp(prefix="stream-restart-")
    table = f"{work}/catalog/author_book.parquet"
    first, second = spark.createDataFrame(rows[:half], links.schema), spark.createDataFrame(rows[half:], links.schema)
    _write_parts(first, table, 2)

    def run():
        stream = CS.running_link_counts(stream_table(spark, f"{work}/catalog", "author_book", 1), "author_id", "n")
        start_updates(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()

    run()
    _write_parts(second, table, 2)
    run()  # the same checkpoint: only the new files are read
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("author_id", T.LongType()), T.StructField("n", T.LongType())])
    got = _bag(latest_per_key(spark, f"{work}/out", ["author_id"], schema))
    assert got == _bag(links.filter("author_id is not null").groupBy("author_id").count())


def test_keys_resume_without_repeats(spark, small_catalog):
    authors = read_table(spark, small_catalog, "authors")
    rows = authors.collect()
    work = tempfile.mkdtemp(prefix="stream-keys-")
    table = f"{work}/catalog/authors.parquet"
    _write_parts(spark.createDataFrame(rows[:500], authors.schema), table, 2)

    def run():
        stream = CS.keyed_authors(stream_table(spark, f"{work}/catalog", "authors", 1))
        start_append(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()

    run()
    _write_parts(spark.createDataFrame(rows[500:], authors.schema), table, 3)
    run()
    got = spark.read.parquet(f"{work}/out")
    assert got.count() == len(rows)
    assert _bag(got.select("id", "name", "match_key")) == _bag(A.author_match_keys(spark, small_catalog))


def test_a_later_call_goes_on_with_new_files(spark, small_catalog, tmp_path):
    """Labels and links arrive in turns, links first; every call reads what came since the one before."""
    catalog = f"{tmp_path}/catalog"
    tables = {name: read_table(spark, small_catalog, name) for name in ("subjects", "book_subject")}
    parts = {name: df.randomSplit([0.4, 0.6], 3) for name, df in tables.items()}
    parts["subjects"][0].limit(0).write.parquet(f"{catalog}/subjects.parquet")
    spark.conf.set(STREAM_DIR_CONF, f"{tmp_path}/streams")
    try:
        for name, part in (("book_subject", 0), ("subjects", 0), ("book_subject", 1), ("subjects", 1)):
            parts[name][part].write.mode("append").parquet(f"{catalog}/{name}.parquet")
            survivors = _bag(ST.stream_subject_survivors(spark, catalog))
        counts = _bag(ST.stream_subject_link_counts(spark, catalog))
        assert _bag(ST.stream_subject_link_counts(spark, catalog)) == counts
    finally:
        spark.conf.unset(STREAM_DIR_CONF)
    assert survivors == _bag(S.subject_merge_audit(spark, small_catalog).select("normalized_name", "main_subject_id"))
    epochs = [p for p in tmp_path.glob("streams/subject_survivors/*/out/epoch=*")]
    assert len(epochs) == 4


def test_names_are_folded_once(spark):
    authors = spark.createDataFrame([(1, "Élan", None), (2, "Elan", None), (3, None, None)], "id long, name string, normalized_name string")
    groups = CS.grouped_names(authors)
    assert groups._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.normalized_name, r.members) for r in groups.collect()] == [("elan", 2)]
