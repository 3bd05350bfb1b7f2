"""Whole cleanups, imports of new books, the search index export and the changes for a database."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfmend.__main__ import main
from shelfmend.plans import authors as A
from shelfmend.plans import subjects as S
from shelfmend.plans.cleanup import catalog_cleanup_job, file_headings, run_subject_import
from shelfmend.plans.export import book_catalog_export, run_write_back
from shelfmend.sources.catalog import read_table
from shelfmend.sources.versions import latest_version


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_cleanup_counts_both_runs(spark, small_catalog):
    rows = {(r.run, r.table_name): r.n_rows for r in catalog_cleanup_job(spark, small_catalog).collect()}
    assert len(rows) == 12
    assert rows[1, "authors"] == A.author_merge_job(spark, small_catalog).count()
    assert rows[1, "authors_duplicates"] == rows[1, "authors_main"] == A.author_survivors(spark, small_catalog).count() > 0
    assert rows[2, "authors_duplicates"] == rows[2, "authors_main"] < rows[1, "authors_main"]
    assert rows[1, "author_book"] == rows[2, "author_book"] == read_table(spark, small_catalog, "author_book").count()


def test_commands_publish_versions_and_replace_audits(spark, tmp_path):
    # Made-up catalog: two spellings of one author, and a compound label.
    catalog, target = f"{tmp_path}/catalog", f"{tmp_path}/cleaned"
    dates = "created_at timestamp, updated_at timestamp"
    spark.createDataFrame([(1, "Lee, Ann", None, None), (2, "Ann Lee", None, None)], f"id long, name string, {dates}").write.parquet(f"{catalog}/authors.parquet")
    spark.createDataFrame([(2, 7), (2, 8), (1, 7)], "author_id long, book_id long").write.parquet(f"{catalog}/author_book.parquet")
    spark.createDataFrame([(5, "Art--maps", None, None)], f"id long, name string, {dates}").write.parquet(f"{catalog}/subjects.parquet")
    spark.createDataFrame([(7, 5)], "book_id long, subject_id long").write.parquet(f"{catalog}/book_subject.parquet")
    main(["cleanup", catalog, target])
    first = latest_version(spark, target)
    assert [tuple(r) for r in spark.read.parquet(first.tables["authors_main"]).collect()] == [("ann lee", 2)]
    assert (first.number, first.highest_subject_id) == (1, 7)
    main(["cleanup", target, target])
    second = latest_version(spark, target)
    assert second.number == 2
    assert spark.read.parquet(second.tables["authors_main"]).count() == 0
    assert _bag(spark.read.parquet(second.tables["subjects"]).select("id", "name")) == Counter([(6, "Art"), (7, "Maps")])

    headings = [(1, 7, ["maps.", " Art -- Old things", None]), (2, 9, ["--"]), (3, None, ["Art"]), (4, 8, None), (5, 9, ["old things"])]
    spark.createDataFrame(headings, "import_id long, book_id long, headings array<string>").write.parquet(f"{catalog}/new_books.parquet")
    third = run_subject_import(spark, catalog, target)
    labels = {r.id: r.name for r in spark.read.parquet(third.tables["subjects"]).collect()}
    assert labels == {6: "Art", 7: "Maps", 8: "Old things"}
    links = _bag(spark.read.parquet(third.tables["book_subject"]).select("book_id", "subject_id"))
    assert links == Counter([(7, 6), (7, 7), (7, 8), (9, 8)])
    fourth = run_subject_import(spark, catalog, target)
    assert _bag(spark.read.parquet(fourth.tables["book_subject"]).select("book_id", "subject_id")) == links
    assert fourth.highest_subject_id == 8


def test_filed_headings(spark):
    labels = spark.createDataFrame([(1, "Art"), (2, "Art"), (3, ""), (4, "A b")], "id long, name string")
    links = spark.createDataFrame([(7, 2), (7, 2), (8, 1), (None, None)], "book_id long, subject_id long")
    rows = [(1, 7, ["art.", "Art", "a->B / c--"]), (2, 8, [" art ", "a b"]), (3, 8, ["art"])]
    books = spark.createDataFrame(rows, "import_id long, book_id long, headings array<string>")
    assert _bag(file_headings(books, labels, links)) == Counter(
        [(7, "Art", 2, True), (7, "A", None, False), (7, "B", None, False), (7, "C", None, False), (7, "", 3, False), (8, "Art", 2, False), (8, "A b", 4, False)]
    )


@pytest.mark.parametrize("name", ["sf0.001"])
def test_export_equals_plain_sets(spark, data_root, name):
    folder = str(data_root / name)
    records = {r.book_id: (r.authors, r.subjects) for r in book_catalog_export(spark, folder).collect()}
    job = S.normalize_labels(read_table(spark, folder, "subjects"), read_table(spark, folder, "book_subject"))
    names = {r.id: r.name for r in A.author_merge_job(spark, folder).collect()}, {r.id: r.name for r in job.labels.collect()}
    links = A.merged_author_links(spark, folder).collect(), [(s, b) for b, s in job.links_out.select("book_id", "subject_id").collect()]
    given = {b for _, b in links[0]} | {r.book_id for r in read_table(spark, folder, "book_subject").collect()}
    expected = {b: (set(), set()) for b in given if b is not None}
    for kind in (0, 1):
        for target, book in links[kind]:
            if book is not None and names[kind].get(target) is not None:
                expected[book][kind].add(names[kind][target])
    assert records == {b: tuple(sorted(part, key=lambda n: n.encode()) for part in parts) for b, parts in expected.items()}


def test_changes_lead_to_the_cleaned_catalog(spark, small_catalog, tmp_path):
    published = run_write_back(spark, small_catalog, str(tmp_path))
    changes = spark.read.parquet(published.tables["changes"])
    actions = {(r.table_name, r.action) for r in changes.select("table_name", "action").distinct().collect()}
    assert {("authors", "delete"), ("subjects", "update"), ("subjects", "insert"), ("book_subject", "insert")} <= actions
    assert changes.groupBy("table_name", "id", "book_id").count().where("count > 1").count() == 0
