"""Merging delivered authors, links and books into a cleaned catalog."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shelfmend.__main__ import main
from shelfmend.plans.authors import merge_authors, upsert_merge
from shelfmend.plans.cleanup import subject_import_job
from shelfmend.plans.delivery import author_merge_upsert, catalog_delivery_job, run_delivery
from shelfmend.plans.subjects import normalize_labels
from shelfmend.sources.catalog import SchemaMismatchError, read_table
from shelfmend.sources.versions import latest_version
from tests import models

DATES = "created_at timestamp, updated_at timestamp"
TABLES = {
    "authors": f"id long, name string, {DATES}",
    "author_book": "author_id long, book_id long",
    "subjects": f"id long, name string, {DATES}",
    "book_subject": "book_id long, subject_id long",
    "new_authors": f"id long, name string, {DATES}",
    "new_author_book": "author_id long, book_id long",
    "new_books": "import_id long, book_id long, headings array<string>",
}


def _write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def _names_of(links, names):
    """{book: set of names}; every book of ``links`` is there."""
    found = defaultdict(set)
    for target, book in links:
        found[book] |= {names[target]} if names.get(target) is not None else set()
    return found


def _merged_twice(spark, folder):
    """Names and links before and after the delivery, merged row by row."""
    rows = read_table(spark, folder, "authors").collect()
    links = [tuple(r) for r in read_table(spark, folder, "author_book").collect()]
    names = {r.id: r.name for r in rows}
    keys = {r.id: models.key(r.name) if r.normalized_name is None else r.normalized_name for r in rows}
    _, gone, links, _ = models.merge(names, links, keys)
    before = {i: n for i, n in names.items() if i not in gone}, links
    delivered = {r.id: r.name for r in read_table(spark, folder, "new_authors").collect()}
    names = before[0] | delivered
    keys |= {i: models.key(n) for i, n in delivered.items()}
    new_links = [tuple(r) for r in read_table(spark, folder, "new_author_book").collect()]
    links = links + [(a if a in delivered else gone.get(a, a), b) for a, b in new_links]
    _, gone, links, _ = models.merge(names, links, keys)
    return before, ({i: n for i, n in names.items() if i not in gone}, links)


@pytest.mark.parametrize("catalog", ["sf0.001", "odd"])
def test_delivery_equals_row_by_row_merge(spark, data_root, catalog):
    folder = str(data_root / catalog)
    (old_names, old_links), (new_names, new_links) = _merged_twice(spark, folder)
    assert {r.id: r.name for r in author_merge_upsert(spark, folder).collect()} == new_names

    given = read_table(spark, folder, "book_subject")
    job = normalize_labels(read_table(spark, folder, "subjects"), given)
    labels = {r.id: r.name for r in job.labels.collect()}
    subjects = _names_of([(r.subject_id, r.book_id) for r in job.links_out.collect()], labels)
    authors_before, authors_after = _names_of(old_links, old_names), _names_of(new_links, new_names)
    books_before = authors_before.keys() | {r.book_id for r in given.collect()}
    filed = defaultdict(set)
    for row in subject_import_job(spark, folder).collect():
        filed[row.book_id].add(row.name)
    books_after = books_before | authors_after.keys() | {r.book_id for r in read_table(spark, folder, "new_books").collect()}
    expected = {}
    for book in books_after - {None}:
        record = authors_after[book], subjects[book] | filed[book]
        if book not in books_before or record != (authors_before[book], subjects[book]):
            lists = [sorted(part, key=lambda name: name.encode()) for part in record]
            expected[book] = ("replace" if book in books_before else "add", *lists)
    changed = {r.book_id: (r.change, r.authors, r.subjects) for r in catalog_delivery_job(spark, folder).collect()}
    assert changed == expected
    assert {change for change, *_ in changed.values()} == {"add", "replace"}


def test_delivery_updates_the_published_catalog(spark, tmp_path):
    # Made-up catalog: author 2 is merged into 1. The delivery corrects 3, brings another Ann Lee with more books, and links 2.
    catalog, target = f"{tmp_path}/catalog", f"{tmp_path}/cleaned"
    _write(
        spark,
        catalog,
        authors=[(1, "Ann Lee", None, None), (2, "Lee, Ann", None, None), (3, "Bo Ray", None, None)],
        author_book=[(1, 7), (1, 8), (2, 9), (3, 9)],
        subjects=[(5, "Art", None, None)],
        book_subject=[(7, 5), (10, 5)],
        new_authors=[(3, "Bo Rey", None, None), (20, "ANN LEE", None, None)],
        new_author_book=[(20, b) for b in (11, 12, 13, 14, 15)] + [(2, 10), (None, 16)],
        new_books=[(1, 7, ["art--maps"]), (2, 17, None), (3, None, ["Art"])],
    )
    main(["cleanup", catalog, target])
    main(["deliver", catalog, target])
    tables = latest_version(spark, target).tables

    def read(name, *columns):
        return sorted(tuple(r) for r in spark.read.parquet(tables[name]).select(*columns).collect())

    assert read("authors", "id", "name") == [(3, "Bo Rey"), (20, "ANN LEE")]
    assert read("authors_map", "duplicate_id", "main_author_id") == [(1, 20), (2, 20)]
    assert read("subjects", "id", "name") == [(5, "Art"), (6, "Maps")]
    assert read("book_subject", "book_id", "subject_id") == [(7, 5), (7, 6), (10, 5)]
    lee = ["ANN LEE"]
    assert read("changed_books", "book_id", "change", "authors", "subjects") == [
        (7, "replace", lee, ["Art", "Maps"]),
        (8, "replace", lee, []),
        (9, "replace", ["ANN LEE", "Bo Rey"], []),
        (10, "replace", lee, ["Art"]),
        *[(book, "add", lee, []) for book in (11, 12, 13, 14, 15)],
        (16, "add", [], []),
        (17, "add", [], []),
    ]


def test_removed_author_delivered_again_stands_alone(spark):
    authors = spark.createDataFrame([(1, "Ann Lee", None, None), (2, "Lee, Ann", None, None)], TABLES["authors"])
    merged = merge_authors(authors, spark.createDataFrame([(1, 7), (1, 8), (2, 9)], TABLES["author_book"]))
    again = spark.createDataFrame([(2, "Cy Dow", None, None)], TABLES["new_authors"])
    result = upsert_merge(merged.entities, merged.links, again, spark.createDataFrame([(2, 10)], TABLES["new_author_book"]), merged.merge_map)
    assert sorted((r.id, r.name) for r in result.authors.collect()) == [(1, "Ann Lee"), (2, "Cy Dow")]
    assert sorted(tuple(r) for r in result.links.collect()) == [(1, 7), (1, 8), (1, 9), (2, 10)]


def test_delivery_without_a_column_writes_nothing(spark, tmp_path):
    delivery, target = f"{tmp_path}/delivery", f"{tmp_path}/cleaned"
    _write(spark, delivery, new_authors=[], new_books=[])
    spark.createDataFrame([], "author long, book_id long").write.parquet(f"{delivery}/new_author_book.parquet")
    with pytest.raises(SchemaMismatchError):
        run_delivery(spark, delivery, target)
    assert latest_version(spark, target) is None
