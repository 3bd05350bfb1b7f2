"""Queries compared with the SQL that states their result, run in DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from shelfmend.plans import authors as A
from shelfmend.plans import catalog as K
from shelfmend.plans import subjects as S

TABLES = ("authors", "author_book", "subjects", "book_subject")

CASES = {
    "subject_trim": (S.subject_trim, S.SUBJECT_TRIM_SQL),
    "subject_capitalize": (S.subject_capitalize, S.SUBJECT_CAPITALIZE_SQL),
    "subject_strip_period": (S.subject_strip_period, S.SUBJECT_STRIP_PERIOD_SQL),
    "subject_clean": (S.subject_clean, S.SUBJECT_CLEAN_SQL),
    "subject_clean_unguarded": (S.subject_clean_unguarded, S.SUBJECT_CLEAN_UNGUARDED_SQL),
    "subject_clean_collisions": (S.subject_clean_collisions, S.SUBJECT_CLEAN_COLLISIONS_SQL),
    "compound_subjects": (S.compound_subjects, S.COMPOUND_SUBJECTS_SQL),
    "subject_link_counts": (S.subject_link_counts, S.SUBJECT_LINK_COUNTS_SQL),
    "top_subjects_by_links": (S.top_subjects_by_links, S.TOP_SUBJECTS_BY_LINKS_SQL),
    "unkeyed_authors": (A.unkeyed_authors, A.UNKEYED_AUTHORS_SQL),
    "orphan_links": (K.orphan_links, K.ORPHAN_LINKS_SQL),
    "link_quarantine": (K.link_quarantine, K.LINK_QUARANTINE_SQL),
    "catalog_profile": (K.catalog_profile, K.CATALOG_PROFILE_SQL),
    "book_link_profile": (K.book_link_profile, K.BOOK_LINK_PROFILE_SQL),
    "approx_top_subjects": (K.approx_top_subjects, K.TOP_SUBJECT_IDS_SQL),
}


def _normalize(rows):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def catalog(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(catalog):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{catalog}/{table}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, catalog, duck, name):
    query, sql = CASES[name]
    df = query(spark, catalog)
    expected = duck.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert _normalize(got) == _normalize(expected)
    assert len(df.columns) == len(duck.execute(sql).description)
