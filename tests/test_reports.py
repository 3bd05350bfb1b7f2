"""Key audits, merge reports, label merges and estimates against brute-force models."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfmend.plans import authors as A
from shelfmend.plans import catalog as K
from shelfmend.plans import subjects as S
from shelfmend.sources.catalog import read_table
from tests import models


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def catalog(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def tables(spark, catalog):
    authors = read_table(spark, catalog, "authors").collect()
    links = [tuple(r) for r in read_table(spark, catalog, "author_book").collect()]
    return authors, links


def test_name_issues(spark, catalog, tables):
    authors, _ = tables
    expected = {}
    for r in authors:
        if r["name"] is None:
            expected[r["id"]] = "null_name"
        elif models.key(r["name"]) == "":
            expected[r["id"]] = "no_words"
    got = {r["id"]: r["issue"] for r in A.author_name_issues(spark, catalog).collect()}
    assert got == expected


def test_stale_keys(spark, catalog, tables):
    authors, _ = tables
    expected = {r["id"] for r in authors if r["normalized_name"] is not None and r["normalized_name"] != models.key(r["name"])}
    assert {r["id"] for r in A.stale_author_keys(spark, catalog).collect()} == expected


def _merged_model(tables, split_initials=False):
    authors, links = tables
    names = {r["id"]: r["name"] for r in authors}
    keys = {
        r["id"]: r["normalized_name"] if r["normalized_name"] is not None else models.key(r["name"], split_initials)
        for r in authors
    }
    return names, links, models.merge(names, links, keys)


def test_split_initials_merge(spark, catalog, tables):
    names, _, (_, mapping, _, _) = _merged_model(tables, split_initials=True)
    got = {r["id"] for r in A.author_merge_split_initials(spark, catalog).collect()}
    assert got == set(names) - set(mapping)


def test_aliases(spark, catalog, tables):
    names, _, (_, mapping, _, _) = _merged_model(tables)
    expected = {}
    for dup, main in mapping.items():
        expected.setdefault(main, []).append(dup)
    got = {r["main_author_id"]: (r["main_name"], r["alias_ids"], r["alias_names"]) for r in A.author_aliases(spark, catalog).collect()}
    assert set(got) == set(expected)
    for main, (main_name, ids, alias_names) in got.items():
        assert main_name == names[main]
        assert ids == sorted(expected[main])
        assert alias_names == [names[i] for i in ids]


def test_top_authors_after_merge(spark, catalog, tables):
    names, _, (_, mapping, out_links, _) = _merged_model(tables)
    counts = Counter(a for a, _ in out_links if a in names and a not in mapping)
    ranked = sorted((i for i in names if i not in mapping), key=lambda i: (-counts[i], i))[:100]
    got = [(r["rank"], r["id"], r["link_count"]) for r in A.top_authors_after_merge(spark, catalog).orderBy("rank").collect()]
    assert got == [(n + 1, i, counts[i]) for n, i in enumerate(ranked)]


def test_distinct_links(spark, catalog, tables):
    _, _, (_, _, out_links, _) = _merged_model(tables)
    got = [tuple(r) for r in A.merged_author_links_distinct(spark, catalog).collect()]
    assert sorted(got, key=repr) == sorted(set(out_links), key=repr)


def test_case_insensitive_merge_merges_at_least_as_much(spark, catalog):
    exact = {r["id"] for r in A.author_merge_job(spark, catalog).collect()}
    folded = {r["id"] for r in A.author_merge_ci(spark, catalog).collect()}
    assert folded <= exact


def test_subject_merge_by_key(spark, catalog):
    labels = {r["id"]: r["name"] for r in read_table(spark, catalog, "subjects").collect()}
    links = [(r["subject_id"], r["book_id"]) for r in read_table(spark, catalog, "book_subject").collect()]
    keys = {i: models.key(n) for i, n in labels.items()}
    _, mapping, out_links, _ = models.merge(labels, links, keys)
    assert {r["id"] for r in S.subject_merge_by_key(spark, catalog).collect()} == set(labels) - set(mapping)
    got = Counter((r["subject_id"], r["book_id"]) for r in S.subject_merge_by_key_links(spark, catalog).collect())
    assert got == Counter(out_links)


def test_estimates_within_bounds(spark, catalog, tables):
    authors, links = tables
    keys = [r["normalized_name"] if r["normalized_name"] is not None else models.key(r["name"]) for r in authors]
    row = K.approx_distinct_author_keys(spark, catalog).collect()[0]
    exact = len({k for k in keys if k is not None})
    assert abs(row["distinct_keys"] - exact) <= 0.03 * exact
    assert row["null_keys"] == sum(k is None for k in keys)

    subject_links = [tuple(r) for r in read_table(spark, catalog, "book_subject").collect()]
    author_books = {b for _, b in links if b is not None}
    subject_books = {b for b, _ in subject_links if b is not None}
    row = K.approx_distinct_books(spark, catalog).collect()[0]
    books = len(author_books | subject_books)
    assert abs(row["books"] - books) <= 0.03 * books
    without = len(subject_books - author_books)
    assert abs(row["books_without_authors"] - without) <= 0.03 * without + 0.005 * books

    counts = Counter(a for a, _ in links if a is not None)
    values = sorted(counts[r["id"]] for r in authors)
    row = K.approx_author_link_quantiles(spark, catalog).collect()[0]
    assert row["max"] == values[-1]
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
        hi = values[min(len(values) - 1, int((q + 0.01) * len(values)))]
        assert lo <= row[name] <= hi


def test_summary_matches_job(spark, catalog):
    job_rows = {r["seq"]: r for r in S.subject_normalize_summary(spark, catalog).collect()}
    links = S.subject_normalize_links(spark, catalog).count()
    assert job_rows[6]["links_after"] == links
    rerun = {r["seq"]: r for r in S.subject_job_rerun(spark, catalog).collect()}
    assert [rerun[i]["applied"] for i in (4, 5, 6)] == [0, 0, 0]
    assert all(rerun[i]["links_after"] == links for i in (4, 5, 6))


def _scans_of(df, table):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count(f"/{table}.parquet]")


def test_profiles_scan_each_link_table_at_most_twice(spark, data_root):
    """Pruning must not split the shared pair counts into one copy per figure."""
    folder = str(data_root / "sf0.001")
    profile = K.catalog_profile(spark, folder)
    books = K.book_link_profile(spark, folder)
    assert _scans_of(profile, "author_book") == 1
    assert 1 <= _scans_of(profile, "book_subject") <= 2
    assert _scans_of(books, "author_book") == 1
    assert _scans_of(books, "book_subject") == 1
