"""Review lists against every pair of the remaining authors."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from shelfmend.operators import similar_keys
from shelfmend.operators.similar_keys import initials_pairs, single_edit_pairs
from shelfmend.plans import authors as A
from shelfmend.plans import review as R
from shelfmend.plans import subjects as S
from shelfmend.sources.catalog import read_table


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[at + 1 :] if len(a) == len(b) else a[at:]) == b[at + 1 :]


def _spells_out(short, full):
    s, f = Counter(short.split()), Counter(full.split())
    common, s, f = s & f, s - f, f - s
    letters = all(len(w) == 1 and w.isalpha() for w in s)
    longer = all(len(w) > 1 for w in f)
    return bool(s) and letters and longer and any(len(w) > 1 for w in common) and sorted(s.elements()) == sorted(w[0] for w in f.elements())


KEYS = ["", "a", "b", "ab", "ba", "aab", "aaab", "abc", "a b", "lee", "lee j", "lee john", "j lee r", "john lee r", "lee r robert",
        "j j lee", "jack jim lee", "jack j lee", "中", "中村", "\U0001f600a", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "3 lee", "30 lee"]


def test_pairs_of_made_up_keys(spark):
    table = spark.createDataFrame([*enumerate(KEYS), (99, None)], "id long, key string").repartition(3)
    got = {(r.id_a, r.id_b) for r in single_edit_pairs(table).collect()}
    assert got == {(i, j) for i, j in combinations(range(len(KEYS)), 2) if _one_edit(KEYS[i], KEYS[j])}
    got = {tuple(r) for r in initials_pairs(table).collect()}
    assert got == {(i, j) for i, a in enumerate(KEYS) for j, b in enumerate(KEYS) if _spells_out(a, b)}
    assert len(got) > 3


def test_only_shared_hashes_are_kept(spark, monkeypatch):
    kept = []

    def store(df):
        kept.append(df.count())
        return df

    monkeypatch.setattr(similar_keys, "store", store)
    table = spark.createDataFrame([(1, "ana le"), (2, "bo ray"), (3, "cy dow")], "id long, key string")
    assert single_edit_pairs(table).collect() == []
    assert kept == [0, 0]


def test_initials_find_each_pair_once(spark):
    keys = ["anderson brown j", "anderson brown john", "anderson barry john", "brown j j", "brown jack john"]
    pairs = initials_pairs(spark.createDataFrame([*enumerate(keys)], "id long, key string"))
    assert "Aggregate" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, pairs.collect())) == [(0, 1), (3, 4)]


@pytest.fixture(scope="module")
def catalog(small_catalog):
    return small_catalog


@pytest.fixture(scope="module")
def merged(spark, catalog):
    """Keys of the remaining authors by id, and the books of each."""
    result = A.merge_authors(read_table(spark, catalog, "authors"), read_table(spark, catalog, "author_book"), key_source="computed")
    books = {}
    for author, book in result.links.collect():
        if book is not None:
            books.setdefault(author, set()).add(book)
    return {r.id: r.normalized_name for r in result.entities.collect() if r.normalized_name is not None}, books


def test_typo_candidates_equal_all_pairs(spark, catalog, merged):
    keys, books = merged
    near = [(a, b) for a, b in combinations(sorted(keys), 2) if abs(len(keys[a]) - len(keys[b])) < 2 and _one_edit(keys[a], keys[b])]
    expected = sorted((a, b, keys[a], keys[b], len(books.get(a, set()) & books.get(b, set()))) for a, b in near)
    assert sorted(map(tuple, R.author_typo_candidates(spark, catalog).collect())) == expected


def test_initials_candidates_equal_all_pairs(spark, catalog, merged):
    keys, books = merged
    short = [i for i in keys if any(len(w) == 1 for w in keys[i].split())]
    pairs = [(a, b) for a in short for b in keys if _spells_out(keys[a], keys[b])]
    number = Counter(a for a, _ in pairs)
    expected = sorted((a, b, number[a], len(books.get(a, set()) & books.get(b, set()))) for a, b in pairs)
    assert sorted(map(tuple, R.author_initials_candidates(spark, catalog).collect())) == expected


def test_merge_evidence_equals_plain_sets(spark, catalog):
    def by(rows):
        found = {}
        for key, value in rows:
            found.setdefault(key, set()).add(value)
        return found

    own = by((a, b) for a, b in read_table(spark, catalog, "author_book").collect() if b is not None)
    left = {r.id for r in A.author_merge_job(spark, catalog).collect()}
    authors = by((b, a) for a, b in A.merged_author_links(spark, catalog).collect() if a in left)
    job = S.normalize_labels(read_table(spark, catalog, "subjects"), read_table(spark, catalog, "book_subject"))
    labels = {r.id for r in job.labels.collect()}
    subjects = by((b, s) for b, s in job.links_out.select("book_id", "subject_id").collect() if s in labels)
    expected = []
    for duplicate, main in A.author_merge_map(spark, catalog).collect():
        a, b = own.get(duplicate, set()), own.get(main, set())
        shared = [len(set().union(*map(of.get, a & of.keys())) & set().union(*map(of.get, b & of.keys())) - skip)
                  for of, skip in ((authors, {main}), (subjects, set()))]
        expected.append((duplicate, main, len(a), len(a & b), *shared))
    assert sorted(map(tuple, R.author_merge_evidence(spark, catalog).collect())) == sorted(expected)
