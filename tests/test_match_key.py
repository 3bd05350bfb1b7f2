"""Match keys: hand-checked cases for every keying step and its Unicode corners."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
import unicodedata
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmend.functions.match_key import folded_words
from shelfmend.operators.keys import backfill_match_key, with_match_key
from tests import models

# (name, expected key, what the case pins)
KEY_CASES = [
    ("J.R.R. Tolkien", "j r r tolkien", "punctuation becomes a space; repeated words stay"),
    ("Tolkien, J. R. R.", "j r r tolkien", "word order is ignored"),
    ("JRR Tolkien", "jrr tolkien", "glued initials stay glued by default"),
    ("  Ursula\tK.  Le Guin ", "guin k le ursula", "whitespace collapses"),
    ("Gabriel Garc\u00eda M\u00e1rquez", "gabriel garcia marquez", "accents fold"),
    ("\u00c9mile Zola", "zola emile", "words sort before accents fold"),
    ("Emile Zola", "emile zola", "so this key differs from the one above"),
    ("Garci\u0301a", "a garci", "a decomposed accent splits the word"),
    ("O'Brien-Smith", "brien o smith", "apostrophe and hyphen split"),
    ("a_b 10 2", "10 2 a_b", "underscore and digits stay; sort is textual"),
    ("???", "", "punctuation alone gives the empty key"),
    ("", "", "empty input"),
    ("Stanis\u0142aw Lem", "lem stanis\u0142aw", "letters with no decomposition stay"),
    ("\u041b\u0435\u0432 \u0422\u043e\u043b\u0441\u0442\u043e\u0439", "\u043b\u0435\u0432 \u0442\u043e\u043b\u0441\u0442\u043e\u0438", "Cyrillic short i loses its breve"),
    ("\u6751\u4e0a\u30fb\u6625\u6a39", "\u6625\u6a39 \u6751\u4e0a", "CJK stays; code-point order"),
    ("\u0645\u064f\u060c", "\u0645\u060c", "Arabic vowel mark goes, Arabic comma stays"),
    ("\u0130pek", "i pek", "lower-casing emits a combining dot, which splits the word"),
    ("\ufb01n", "fin", "compatibility ligature"),
    ("\u210cans", "Hans", "NFKD runs last and can bring back upper case"),
    ("a\u001fb\u00a0c", "a b c", "U+001F and no-break space are whitespace"),
    ("\uff28\uff45\uff4c\uff4c\uff4f", "hello", "full-width letters"),
    (None, None, "NULL name gives a NULL key"),
]


def key_of_names(spark, names, split_initials=False):
    rows = [(i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id long, name string")
    out = with_match_key(df, split_initials=split_initials).orderBy("id").collect()
    return [r["match_key"] for r in out]


def test_key_cases(spark):
    got = key_of_names(spark, [c[0] for c in KEY_CASES])
    for (name, expected, why), key in zip(KEY_CASES, got):
        assert key == expected, f"{name!r}: {why}"


def test_split_initials(spark):
    names = ["JRR Lee", "J.R.R. Lee", "McKay", "jrr lee", None]
    got = key_of_names(spark, names, split_initials=True)
    assert got == ["j lee r r", "j lee r r", "kay mc", "jrr lee", None]


ALPHABET = st.sampled_from(
    list("abcXYZ .,-'_09\t")
    + ["\u00a0", "\u001f", "\u00e9", "\u0301", "\u0142", "\u0130", "\u00df", "\ufb01", "\u0416"]
    + ["\u0439", "\u0451", "\u0645", "\u064f", "\u6751", "\u30fb", "\u03a9", "\u03c2", "\u2160"]
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=20))
def test_key_matches_brute_force(spark, names):
    got = key_of_names(spark, names)
    assert got == [models.key(n) for n in names]


def test_backfill_keeps_stored_keys(spark):
    df = spark.createDataFrame(
        [(1, "Lee, Ann", None), (2, "Lee, Ann", "stale"), (3, "Lee, Ann", ""), (4, None, None)],
        "id long, name string, normalized_name string",
    )
    got = {r["id"]: r["normalized_name"] for r in backfill_match_key(df).collect()}
    assert got == {1: "ann lee", 2: "stale", 3: "", 4: None}


def test_backfill_adds_missing_column(spark):
    df = spark.createDataFrame([(1, "Ann Lee")], "id long, name string")
    assert backfill_match_key(df).collect()[0]["normalized_name"] == "ann lee"


@pytest.mark.parametrize("name", ["Anonymous", "ANONYMOUS", "anonymous "])
def test_case_and_space_variants_share_a_key(spark, name):
    assert key_of_names(spark, [name]) == ["anonymous"]


def test_keys_run_where_workers_lack_the_package(tmp_path):
    """The accent fold runs in Python workers; they must not need the package on their path."""
    repo = Path(__file__).resolve().parent.parent
    script = tmp_path / "keys.py"
    script.write_text(
        textwrap.dedent(
            f"""
            import sys
            sys.path.insert(0, {str(repo)!r})
            from pyspark.sql import SparkSession
            from shelfmend.operators.keys import with_match_key
            spark = (
                SparkSession.builder.master("local[2]")
                .config("spark.ui.enabled", "false")
                .config("spark.sql.execution.arrow.pyspark.enabled", "true")
                .getOrCreate()
            )
            df = spark.createDataFrame([(1, "\u00c9mile Zola"), (2, "\ufb01ne Art")], "id long, name string")
            print("|".join(r["match_key"] for r in with_match_key(df).orderBy("id").collect()))
            """
        )
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-3000:]
    assert done.stdout.strip().splitlines()[-1] == "zola emile|art fine"


def test_every_assigned_letter_and_number_is_kept(spark):
    codes = [c for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Cs", "Co")]
    frame = spark.createDataFrame([(c, f"a{chr(c)}b") for c in codes], "code int, name string")
    parted = {r.code for r in frame.where(folded_words(F.col("name")).contains(" ")).collect()}
    blocks = [range(0x0400, 0x0500), range(0x0600, 0x0700), range(0x4E00, 0xA000)]  # kept whole
    expected = {c for c in codes if unicodedata.category(chr(c))[0] not in "LN" and chr(c) != "_" and not any(c in b for b in blocks)}
    # A dotted capital I is lower-cased to an i and a mark, which parts words.
    assert parted == expected | {0x130}
