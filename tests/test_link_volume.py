"""Jobs over link tables move and keep few rows: only links that matter, and grouped only once a shuffle has spread them."""

from __future__ import annotations

import pytest

from shelfmend.operators import profile as P
from shelfmend.operators.merge import repoint_links
from shelfmend.operators.profile import book_link_profile, distinct_pairs, link_pairs
from shelfmend.plans.authors import merge_authors, upsert_merge
from shelfmend.plans.delivery import touched_books
from shelfmend.plans.export import book_records, link_changes, moved_link_changes
from shelfmend.plans.subjects import final_labels, normalize_labels

AUTHORS = "id long, name string"
AUTHOR_BOOK = "author_id long, book_id long"
BOOK_SUBJECT = "book_id long, subject_id long"


def _grouped_where_read(df):
    """Whether rows are grouped below the first shuffle, in the task that read them."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan.rsplit("Exchange", 1)[1]


@pytest.fixture(scope="module")
def subject_links(spark):
    return spark.createDataFrame([(7, 1), (7, 1), (8, 2), (None, 1), (None, 1), (9, None)], BOOK_SUBJECT)


def test_pairs_are_grouped_after_the_shuffle(subject_links):
    pairs = link_pairs(subject_links, "subject_id")
    assert not _grouped_where_read(pairs)
    assert {tuple(r) for r in pairs.collect()} == {(7, 1, 2), (8, 2, 1), (None, 1, 2), (9, None, 1)}


def test_distinct_pairs_are_grouped_after_the_shuffle(subject_links):
    once = distinct_pairs(subject_links, "subject_id")
    assert not _grouped_where_read(once)
    assert sorted(once.collect(), key=str) == sorted(subject_links.distinct().collect(), key=str)


def test_labels_are_named_once_for_each_id(spark, subject_links):
    subjects = spark.createDataFrame([(1, "art--maps"), (2, "Maps"), (3, "Law"), (4, "--")], "id long, name string")
    found = final_labels(subjects, normalize_labels(subjects, subject_links))
    # Id 5 is new: a link that pointed at nothing under that id gets the new label, too.
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, "Maps"), (1, 5, "Art"), (2, 2, "Maps"), (3, 3, "Law"), (5, 5, "Art")]


def test_records_are_grouped_after_the_shuffle(spark, subject_links):
    authors, links = spark.createDataFrame([(1, "Ann Lee")], AUTHORS), spark.createDataFrame([(1, 7), (1, 7), (5, 10)], AUTHOR_BOOK)
    names = spark.createDataFrame([(1, ["Maps", "Art"]), (2, ["Art"])], "subject_id long, names array<string>")
    records = book_records(authors, links, names, subject_links)
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("Exchange hashpartitioning(book_id", 1)[1]
    assert sorted(tuple(r) for r in records.collect()) == [(7, ["Ann Lee"], ["Art", "Maps"]), (8, [], ["Art"]), (9, [], []), (10, [], [])]


def test_delivery_looks_at_touched_books_only(spark):
    # Made-up catalog: author 3 is corrected, 20 takes over from 1, and nothing happens to 4.
    authors = spark.createDataFrame([(1, "Ann Lee", None), (3, "Bo Ray", None), (4, "Cy Dow", None)], f"{AUTHORS}, normalized_name string")
    merged = merge_authors(authors, spark.createDataFrame([(1, 7), (3, 8), (4, 9), (3, None)], AUTHOR_BOOK))
    new_authors = spark.createDataFrame([(3, "Bo Rey"), (20, "Lee, Ann")], AUTHORS)
    new_links = spark.createDataFrame([(20, 11), (20, 12), (None, 13)], AUTHOR_BOOK)
    after = upsert_merge(merged.entities, merged.links, new_authors, new_links, merged.merge_map)
    new_books = spark.createDataFrame([(14,), (None,)], "book_id long")
    touched = touched_books(merged.links, after, new_authors, new_links, new_books)
    assert sorted(r.book_id for r in touched.collect()) == [7, 8, 11, 12, 13, 14]


def test_changes_follow_from_moved_ids(spark):
    links = spark.createDataFrame([(1, 7), (2, 7), (2, 7), (2, None), (3, 8), (None, 8)], AUTHOR_BOOK)
    merge_map = spark.createDataFrame([(2, 1)], "duplicate_id long, main_author_id long")

    def moved(given):
        return repoint_links(given, merge_map)

    found = moved_link_changes(links, merge_map.selectExpr("duplicate_id AS id"), moved, "author_book", "author_id")
    expected = link_changes(links, moved(links), "author_book", "author_id")
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    assert found.count() == 4


def test_book_profile_groups_after_the_shuffle(spark, subject_links):
    profile = book_link_profile(spark.createDataFrame([(1, 7), (1, 7), (None, 10)], AUTHOR_BOOK), subject_links)
    assert not _grouped_where_read(profile)
    assert sorted(tuple(r) for r in profile.collect()) == [(7, 2, 1, 2, 1), (8, 0, 0, 1, 1), (9, 0, 0, 1, 0), (10, 1, 0, 0, 0)]


def test_more_links_make_more_tasks(spark, subject_links, monkeypatch):
    monkeypatch.setattr(P, "LINKS_PER_TASK", 2)
    assert link_pairs(subject_links, "subject_id").rdd.getNumPartitions() == 4
    assert distinct_pairs(subject_links, "subject_id", rows=40).rdd.getNumPartitions() == 21
