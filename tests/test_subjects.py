"""Subject cleaning and splitting: hand-checked cases and brute-force checks."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfmend.operators import clean as C
from shelfmend.operators import split as S
from shelfmend.plans import subjects as P
from shelfmend.sources.catalog import read_table
from tests import models

# id, name, result with the guard, result without it
CLEAN_CASES = [
    (1, "History", "History", "History"),
    (2, " History ", " History ", "History"),
    (3, "history.", "History.", "History"),
    (4, " art", "Art", "Art"),
    (5, "art ", "Art ", "Art"),
    (6, "élan", "élan", "élan"),
    (7, "etc...", "Etc..", "Etc.."),
    (8, "Maps .", "Maps ", "Maps "),
    (9, "\tpoetry", "\tpoetry", "\tpoetry"),
    (10, "world War II", "World War II", "World War II"),
    (11, ".", "", ""),
    (12, "Law..", "Law..", "Law."),
    (13, "Law.", "Law", "Law"),
    (14, None, None, None),
]


def _labels(spark, rows):
    return spark.createDataFrame(rows, "id long, name string")


def _links(spark, rows):
    return spark.createDataFrame(rows, "book_id long, subject_id long")


@pytest.mark.parametrize("guard,column", [(True, 2), (False, 3)])
def test_clean_cases(spark, guard, column):
    labels = _labels(spark, [(c[0], c[1]) for c in CLEAN_CASES])
    got = {r["id"]: r["name"] for r in C.clean_labels(labels, guard=guard).labels.collect()}
    assert got == {c[0]: c[column] for c in CLEAN_CASES}


def test_collisions_report(spark):
    labels = _labels(spark, [(c[0], c[1]) for c in CLEAN_CASES])
    got = sorted(tuple(r) for r in C.clean_collisions(C.clean_labels(labels)).collect())
    assert got == [
        ("strip_period", 3, "History.", "History"),
        ("strip_period", 12, "Law..", "Law."),
        ("trim", 2, " History ", "History"),
        ("trim", 5, "art ", "art"),
    ]


def test_cascade_case(spark):
    labels = _labels(spark, [(1, "History"), (2, "United States--History"), (3, "Fiction--FICTION.--"),
                             (4, "Art--Europe->France / Paris"), (5, "Maps. -- Atlases"), (6, "--"),
                             (7, "A-->b"), (8, "X / --y")])
    links = _links(spark, [(100, 1), (100, 2), (101, 2), (102, 3), (103, 4), (104, 6), (105, 7)])
    cascade = S.split_labels(labels)
    assert sorted(tuple(r) for r in cascade.labels.collect()) == [
        (1, "History"), (9, "United states"), (10, "Fiction"), (11, "Art"), (13, "Maps."), (14, "Atlases"),
        (15, "A"), (16, ">b"), (17, "X /"), (18, "Y"), (19, "Europe"), (21, "France"), (22, "Paris"),
    ]
    got = Counter(tuple(r) for r in S.relink(links, cascade.id_map).collect())
    assert got == Counter([(100, 1), (100, 1), (100, 9), (101, 1), (101, 9), (102, 10), (103, 11), (103, 19),
                           (103, 21), (103, 22), (105, 15), (105, 16)])


def test_piece_cases(spark):
    """Worked out by hand: periods, white space and case of pieces, and repeats among them. Periods before a space stay."""
    cases = {
        "history.. -- ART. --\u00a0maps\t": ["History..", "Art.", "Maps"],
        "a--A.--b": ["A", "B"],
        "--": [""],
        ".x.--\u01c6ungla": [".x", "\u01c5ungla"],
        "\u00c9LAN VITAL--\u039f\u0394\u039f\u03a3": ["\u00c9lan vital", "\u039f\u03b4\u03bf\u03c2"],
    }
    assert models.pieces(list(cases), "--") == list(cases.values())


def test_resume_keeps_links_that_books_had_before(spark):
    """Compound 3 is written, 4 is not, though its only book has all of its pieces already."""
    labels = _labels(spark, [(1, "Art"), (2, "Maps"), (3, "Art--Maps"), (4, "Maps--Art")])
    links = _links(spark, [(7, 3), (7, 1), (7, 2), (8, 4), (8, 1), (8, 2)])
    journal = spark.createDataFrame([(3,)], "compound_id long")
    final_labels, final_links = P.resume_subject_split(labels, links, journal)
    assert sorted(tuple(r) for r in final_labels.collect()) == [(1, "Art"), (2, "Maps")]
    got = Counter(tuple(r) for r in final_links.collect())
    assert got == Counter([(7, 1), (7, 2), (8, 1), (8, 1), (8, 2), (8, 2)])


def test_lookup_corner_cases(spark):
    labels = _labels(spark, [(1, ""), (2, "Art"), (3, "Art"), (4, "art--")])
    links = _links(spark, [(100, 4)])
    cascade = S.split_labels(labels)
    assert sorted(tuple(r) for r in cascade.labels.collect()) == [(1, ""), (2, "Art"), (3, "Art")]
    assert sorted(tuple(r) for r in S.relink(links, cascade.id_map).collect()) == [(100, 1), (100, 3)]


def test_new_ids_do_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    from shelfmend.operators.ranking import assign_sequential_ids

    rows = [(f"n{i}", i // 3, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, c long, p int")
    order = [F.col("c"), F.col("p")]
    runs = [{r["name"]: r["id"] for r in assign_sequential_ids(df, order, 40, num_partitions=n)[0].collect()} for n in (1, 5, 16)]
    assert runs[0] == runs[1] == runs[2]
    assert sorted(runs[0].values()) == list(range(41, 341))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def catalog(request, data_root):
    return str(data_root / request.param)


def _tables(spark, catalog):
    labels = {r["id"]: r["name"] for r in read_table(spark, catalog, "subjects").collect()}
    links = [tuple(r) for r in read_table(spark, catalog, "book_subject").collect()]
    return labels, links


def test_clean_matches_brute_force(spark, catalog):
    labels, _ = _tables(spark, catalog)
    got = {r["id"]: r["name"] for r in P.subject_clean(spark, catalog).collect()}
    assert got == models.clean(labels)
    got = {r["id"]: r["name"] for r in P.subject_clean_unguarded(spark, catalog).collect()}
    assert got == models.clean(labels, guard=False)


def test_one_pass_matches_brute_force(spark, catalog):
    labels, links = _tables(spark, catalog)
    out, out_links, _, _ = models.split_pass(labels, links, "--", max(labels))
    assert {r["id"]: r["name"] for r in P.subject_split_one_separator(spark, catalog).collect()} == out
    assert Counter(tuple(r) for r in P.split_subject_links(spark, catalog).collect()) == Counter(out_links)


def test_cascade_matches_brute_force(spark, catalog):
    labels, links = _tables(spark, catalog)
    out, out_links, retired = models.cascade(labels, links)
    assert {r["id"]: r["name"] for r in P.subject_split_cascade(spark, catalog).collect()} == out
    got_links = Counter(tuple(r) for r in P.subject_split_cascade_links(spark, catalog).collect())
    assert got_links == Counter(out_links)
    assert sorted((r["separator"], r["id"]) for r in P.retired_subjects(spark, catalog).collect()) == sorted(retired)


def test_job_matches_brute_force(spark, catalog):
    labels, links = _tables(spark, catalog)
    out, out_links, _ = models.cascade(models.clean(labels), links)
    job = P.normalize_labels(read_table(spark, catalog, "subjects"), read_table(spark, catalog, "book_subject"))
    assert {r["id"]: r["name"] for r in job.labels.collect()} == out
    assert Counter((r["book_id"], r["subject_id"]) for r in job.links_out.collect()) == Counter(out_links)
    for name in out.values():
        assert name is None or not any(sep in name for sep in models.SEPARATORS)
    summary = {r["seq"]: r.asDict() for r in P.job_summary(job).collect()}
    assert summary[6]["links_after"] == len(out_links)
    assert [summary[i]["step"] for i in range(1, 7)] == ["trim", "capitalize", "strip_period", "split --",
                                                         "split ->", "split  / "]


def test_id_map_reproduces_links(spark, catalog):
    labels, links = _tables(spark, catalog)
    _, out_links, _ = models.cascade(models.clean(labels), links)
    id_map = {}
    for r in P.subject_id_map(spark, catalog).collect():
        id_map.setdefault(r["old_id"], []).append((r["new_id"], r["copies"]))
    assert set(id_map) == set(labels)
    rebuilt = []
    for b, s in links:
        if s not in id_map:
            rebuilt.append((b, s))
            continue
        for new, copies in id_map[s]:
            rebuilt.extend([(b, new)] * copies)
    assert Counter(rebuilt) == Counter(out_links)
