"""Author merge: a hand-checked case and brute-force checks on whole catalogs."""

from __future__ import annotations

from collections import Counter
from itertools import product
from string import ascii_lowercase, digits

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmend.plans import authors as A
from shelfmend.sources.catalog import read_table
from tests import models

AUTHORS = [
    (1, "J.R.R. Tolkien"),
    (2, "Tolkien, J. R. R."),
    (3, "JRR Tolkien"),
    (4, "Gabriel García Márquez"),
    (5, "Marquez, Gabriel Garcia"),
    (6, "Émile Zola"),
    (7, "Emile Zola"),
    (8, "???"),
    (9, "..."),
    (10, "Ann Lee"),
    (11, "LEE, ANN"),
]
LINKS = [(1, 100), (2, 100), (2, 101), (3, 102), (4, 103), (5, 104), (6, 105), (10, 106), (11, 107), (11, 107), (99, 108)]


@pytest.fixture(scope="module")
def merged(spark):
    authors = spark.createDataFrame(AUTHORS, "id long, name string")
    links = spark.createDataFrame(LINKS, "author_id long, book_id long")
    return A.merge_authors(authors, links)


def test_duplicate_groups(merged):
    got = sorted(tuple(r) for r in merged.duplicates.collect())
    assert got == [
        ("", "???|||..."),
        ("ann lee", "Ann Lee|||LEE, ANN"),
        ("gabriel garcia marquez", "Gabriel García Márquez|||Marquez, Gabriel Garcia"),
        ("j r r tolkien", "J.R.R. Tolkien|||Tolkien, J. R. R."),
    ]


def test_survivors_and_map(merged):
    assert sorted(tuple(r) for r in merged.survivors.collect()) == [
        ("", 8), ("ann lee", 11), ("gabriel garcia marquez", 4), ("j r r tolkien", 2)
    ]
    assert sorted(tuple(r) for r in merged.merge_map.collect()) == [(1, 2), (5, 4), (9, 8), (10, 11)]


def test_entities_and_links(merged):
    assert sorted(r["id"] for r in merged.entities.collect()) == [2, 3, 4, 6, 7, 8, 11]
    got = Counter(tuple(r) for r in merged.links.select("author_id", "book_id").collect())
    assert got == Counter([(2, 100), (2, 100), (2, 101), (3, 102), (4, 103), (4, 104), (6, 105), (11, 106),
                           (11, 107), (11, 107), (99, 108)])


def test_candidate_ranks(spark, merged):
    from shelfmend.operators.merge import rank_candidates

    got = {r["id"]: (r["book_count"], r["rn"]) for r in rank_candidates(merged.counted).collect()}
    assert got == {1: (1, 2), 2: (2, 1), 3: (1, 1), 4: (1, 1), 5: (1, 2), 6: (1, 1), 7: (0, 1), 8: (0, 1),
                   9: (0, 2), 10: (1, 2), 11: (2, 1)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def catalog(request, data_root):
    return str(data_root / request.param)


def _model(spark, catalog, key_source="backfill"):
    authors = read_table(spark, catalog, "authors").select("id", "name", "normalized_name").collect()
    links = [tuple(r) for r in read_table(spark, catalog, "author_book").collect()]
    names = {r["id"]: r["name"] for r in authors}
    if key_source == "backfill":
        keys = {r["id"]: r["normalized_name"] if r["normalized_name"] is not None else models.key(r["name"])
                for r in authors}
    else:
        keys = {r["id"]: r["normalized_name"] for r in authors}
    return names, links, keys, models.merge(names, links, keys)


def test_merge_matches_brute_force(spark, catalog):
    names, links, keys, (survivors, mapping, out_links, dup_names) = _model(spark, catalog)
    assert dict(tuple(r) for r in A.author_survivors(spark, catalog).collect()) == survivors
    assert dict(tuple(r) for r in A.author_merge_map(spark, catalog).collect()) == mapping
    assert dict(tuple(r) for r in A.author_duplicate_groups(spark, catalog).collect()) == dup_names
    got_links = Counter((r["author_id"], r["book_id"]) for r in A.merged_author_links(spark, catalog).collect())
    assert got_links == Counter(out_links)
    remaining = {r["id"] for r in A.author_merge_job(spark, catalog).collect()}
    assert remaining == set(names) - set(mapping)


def test_ranks_match_brute_force(spark, catalog):
    names, links, keys, _ = _model(spark, catalog)
    counts = Counter(a for a, _ in links if a is not None)
    groups = {}
    for i in names:
        groups.setdefault(keys[i], []).append(i)
    expected = {}
    for members in groups.values():
        for rn, i in enumerate(sorted(members, key=lambda i: (-counts[i], i)), start=1):
            expected[i] = rn
    got = {r["id"]: r["rn"] for r in A.author_candidate_ranks(spark, catalog).collect()}
    assert got == expected


def test_ranks_do_not_depend_on_partitioning(spark):
    from shelfmend.operators.ranking import rank_within_groups

    # One hot group of 500 rows spread across many range partitions, plus small ones.
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", i % 11) for i in range(1, 1500)]
    rows.append((2000, None, 1))
    rows.append((2001, None, 5))
    df = spark.createDataFrame(rows, "id long, k string, c long")
    order = [F.col("c").desc(), F.col("id").asc()]
    results = [
        {r["id"]: r["rn"] for r in rank_within_groups(df, "k", order, num_partitions=n).collect()}
        for n in (1, 7, 23)
    ]
    assert results[0] == results[1] == results[2]
    assert results[0][2001] == 1 and results[0][2000] == 2


def test_stored_key_merge_matches_brute_force(spark, catalog):
    names, links, keys, (survivors, mapping, _, _) = _model(spark, catalog, key_source="stored")
    remaining = {r["id"] for r in A.merge_by_stored_keys(spark, catalog).collect()}
    assert remaining == set(names) - set(mapping)


def test_summary_is_consistent(spark, catalog):
    names, links, keys, (survivors, mapping, _, _) = _model(spark, catalog)
    row = A.author_merge_summary(spark, catalog).collect()[0].asDict()
    assert row["authors_in"] == len(names)
    assert row["links_in"] == len(links)
    assert row["duplicate_groups"] == len(survivors)
    assert row["authors_merged_away"] == len(mapping)
    assert row["links_repointed"] == sum(1 for a, _ in links if a in mapping)
    assert row["authors_out"] == len(names) - len(mapping)


def test_until_stable_leaves_no_shared_keys(spark, catalog):
    out = A.author_merge_until_stable(spark, catalog)
    rows = out.collect()
    keys = [models.key(r["name"]) for r in rows]
    non_null = [k for k in keys if k is not None]
    assert len(non_null) == len(set(non_null))
    assert len({r["rounds"] for r in rows}) == 1 and rows[0]["rounds"] >= 2


def test_keys_equal_under_a_collation_get_one_spelling(spark):
    keys = ["strasse", "straße", "STRASSE", "дым", "ДЫМ", "дым", "a b", "ab", "", "\u00ad", "É", "è", None, None, "lee ann"]
    authors = spark.createDataFrame([(i, "x", k) for i, k in enumerate(keys)], "id long, name string, normalized_name string")
    links = spark.createDataFrame([(1, 7)], "author_id long, book_id long")
    merged = A.merge_authors(authors, links, key_source="stored", collation="UNICODE_CI_AI")
    assert merged.counted.schema["normalized_name"].dataType == T.StringType()
    assert sorted(map(tuple, merged.merge_map.collect())) == [(0, 1), (2, 1), (4, 3), (5, 3), (9, 8), (11, 10)]


def test_plain_keys_differ_under_the_collation(spark):
    texts = ["".join(p) for p in product(ascii_lowercase + digits + " ", repeat=2)]
    folded = spark.createDataFrame([(t,) for t in texts], "key string").select(F.collate("key", "UNICODE_CI_AI").alias("key"))
    assert folded.distinct().count() == len(texts)
