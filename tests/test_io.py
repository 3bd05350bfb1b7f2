"""Reading with declared schemas, writing to new targets, snapshots and job writes."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from shelfmend.plans import authors as A
from shelfmend.plans import catalog as K
from shelfmend.plans import subjects as S
from shelfmend.sources import SchemaMismatchError, SourceOverwriteError, read_catalog, read_table, write_table
from shelfmend.sources.catalog import AUTHORS_SCHEMA, join_path


def test_join_path_keeps_uri_schemes():
    assert join_path("hdfs://nn:8020/data/", "authors") == "hdfs://nn:8020/data/authors"
    assert join_path("/data", "a", "b.parquet") == "/data/a/b.parquet"


def test_declared_schemas(spark, small_catalog):
    tables = read_catalog(spark, small_catalog)
    assert tables.authors.schema == AUTHORS_SCHEMA
    assert tables.book_subject.columns == ["book_id", "subject_id"]


def test_writing_over_a_source_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    target = f"{folder}/authors"
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(target)
    df = spark.read.parquet(target)
    with pytest.raises(SourceOverwriteError):
        write_table(df, target, mode="overwrite")
    assert spark.read.parquet(target).count() == 1


def test_snapshot_round_trip(spark):
    # Made-up rows for the test: a long name, non-Latin text, NULLs and microsecond timestamps.
    folder = tempfile.mkdtemp(prefix="snap-")
    stamp = dt.datetime(2020, 5, 17, 3, 4, 5, 123456)
    authors = spark.createDataFrame(
        [(1, "x" * 20000, None, stamp, None), (2, "村上・春樹", "k", None, stamp), (3, None, None, None, None)],
        AUTHORS_SCHEMA,
    )
    authors.write.parquet(f"{folder}/src/authors.parquet")
    for table, schema in (("author_book", "author_id long, book_id long"),
                          ("subjects", "id long, name string, created_at timestamp, updated_at timestamp"),
                          ("book_subject", "book_id long, subject_id long")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/src/{table}.parquet")
    report = {r["table_name"]: r["rows"] for r in K.snapshot_catalog(spark, f"{folder}/src", f"{folder}/snap").collect()}
    assert report == {"authors": 3, "author_book": 0, "subjects": 0, "book_subject": 0}
    copied = spark.read.schema(AUTHORS_SCHEMA).parquet(f"{folder}/snap/authors")
    assert sorted(map(tuple, copied.collect()), key=lambda r: r[0]) == sorted(map(tuple, authors.collect()), key=lambda r: r[0])


def test_author_job_writes_all_outputs(spark, small_catalog):
    target = tempfile.mkdtemp(prefix="author-job-")
    out = A.run_author_merge(spark, small_catalog, f"{target}/run")
    written = spark.read.parquet(out["authors"])
    assert "normalized_name" not in written.columns
    assert written.count() == A.author_merge_job(spark, small_catalog).count()
    assert spark.read.parquet(out["author_book"]).count() == read_table(spark, small_catalog, "author_book").count()
    assert spark.read.parquet(out["authors_main"]).count() == spark.read.parquet(out["authors_duplicates"]).count()


def test_subject_job_writes_labels_and_links(spark, small_catalog):
    target = tempfile.mkdtemp(prefix="subject-job-")
    out = S.run_subject_job(spark, small_catalog, f"{target}/run")
    links = Counter(tuple(r) for r in spark.read.parquet(out["book_subject"]).collect())
    assert links == Counter(tuple(r) for r in S.subject_normalize_links(spark, small_catalog).collect())


def test_renamed_or_retyped_column_stops_the_read(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "author_id long, book long").write.parquet(f"{tmp_path}/author_book.parquet")
    with pytest.raises(SchemaMismatchError, match="book_id is missing"):
        read_table(spark, str(tmp_path), "author_book")
    spark.createDataFrame([(1, "2")], "subject_id long, book_id string").write.parquet(f"{tmp_path}/book_subject.parquet")
    with pytest.raises(SchemaMismatchError, match="book_id is string"):
        read_table(spark, str(tmp_path), "book_subject")
    spark.createDataFrame([(1, "a", None, None)], "id long, name string, created_at timestamp, updated_at timestamp").write.parquet(
        f"{tmp_path}/authors.parquet"
    )
    assert read_table(spark, str(tmp_path), "authors").first()["normalized_name"] is None


def test_quarantine_run_keeps_every_row(spark, small_catalog):
    target = tempfile.mkdtemp(prefix="quarantine-")
    out = K.run_link_quarantine(spark, small_catalog, f"{target}/run")
    for table in ("author_book", "book_subject"):
        clean = spark.read.parquet(out[f"{table}_clean"])
        held = spark.read.parquet(out[f"{table}_quarantine"])
        source = read_table(spark, small_catalog, table)
        assert Counter(map(tuple, clean.collect())) + Counter(map(tuple, held.drop("reason").collect())) == Counter(
            map(tuple, source.collect())
        )
