"""The author match key as a Spark column expression.

A match key lets spellings of one name compare equal: word order, case,
punctuation, spacing and accents are folded away. It is built in this order:

1. (optional) put a space between an ASCII letter and a following ASCII capital,
   found on the original name, so glued initials ``JRR`` key like ``J R R``;
2. full Unicode lower-casing of the whole name;
3. every character that is not a letter or number (categories L and N), an
   underscore, whitespace, or in the Cyrillic, Arabic or CJK blocks becomes a space;
4. split on whitespace (Unicode White_Space plus U+001C-U+001F), dropping empty words;
5. sort the words by code point, keeping repeats, and join them with one space;
6. NFKD, then drop every character whose canonical combining class is not zero.

Steps 1-5 are JVM expressions inside whole-stage codegen. Step 6 has no Spark
built-in, so it runs as one Arrow-batched pandas UDF, and only on rows that hold
a non-ASCII character: NFKD leaves ASCII unchanged and ASCII has no combining
marks, so ASCII keys skip Python entirely (they reach the UDF as NULL).

Because the steps run in this order, a key may hold capitals (NFKD of ``ℌ``) and a
decomposed accent splits its word. Keying is therefore not idempotent.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace as Python's str.isspace sees it: Unicode White_Space plus the
# information separators U+001C-U+001F.
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"

# Letters and numbers of Unicode 15.1 that \p{L} and \p{N} miss in Java 17, which knows an older version.
NEWER_LETTERS = (
    "0870-0887 0889-088E 08B5-08B5 08C8-08C9 0C5D-0C5D 0CDD-0CDD 170D-170D 171F-171F 1B4C-1B4C 2C2F-2C2F 2C5F-2C5F "
    "9FFD-9FFF A7C0-A7C1 A7D0-A7D1 A7D3-A7D3 A7D5-A7D9 A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595 "
    "10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC 10780-10785 10787-107B0 107B2-107BA 10F70-10F81 11071-11072 "
    "11075-11075 1123F-11240 11740-11746 11AB0-11ABF 11F02-11F02 11F04-11F10 11F12-11F33 11F50-11F59 12F90-12FF0 "
    "1342F-1342F 13441-13446 16A70-16ABE 16AC0-16AC9 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132-1B132 "
    "1B155-1B155 1D2C0-1D2D3 1DF00-1DF1E 1DF25-1DF2A 1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E4F0-1E4F9 1E7E0-1E7E6 "
    "1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D 31350-323AF"
)

# Characters that survive step 3: letters, numbers, underscore, whitespace and the
# Cyrillic (U+0400-U+04FF), Arabic (U+0600-U+06FF) and CJK (U+4E00-U+9FFF) blocks.
KEPT_CLASS = (
    r"\p{L}\p{N}_" + WHITESPACE_CLASS + r"\x{0400}-\x{04FF}\x{0600}-\x{06FF}\x{4E00}-\x{9FFF}"
    # Most characters lie below all of these and need no look at each range.
    + r"[\x{0870}-\x{323AF}&&[" + re.sub(r"(\w+)-(\w+) ?", r"\\x{\1}-\\x{\2}", NEWER_LETTERS) + "]]"
)

# A position after an ASCII letter and before an ASCII capital (glued initials).
GLUED_INITIALS = r"(?<=[a-zA-Z])(?=[A-Z])"

NON_ASCII = r"[^\x{00}-\x{7F}]"


# Every character with a combining class, mapped to nothing for str.translate.
COMBINING_MARKS = dict.fromkeys(filter(lambda code: unicodedata.combining(chr(code)), range(sys.maxunicode + 1)))


def fold_compatibility_texts(texts: pd.Series) -> pd.Series:
    """NFKD, then drop characters with a non-zero canonical combining class; nulls stay."""
    return texts.str.normalize("NFKD").str.translate(COMBINING_MARKS)


# Ship this module's functions to the Python workers by value, so executors
# whose path lacks the package (no --py-files) can still run the fold.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _fold_udf(texts: pd.Series) -> pd.Series:
    return fold_compatibility_texts(texts) if texts.notna().any() else texts


# Spark copies a deterministic function into every filter on its result, and each copy starts a Python worker of its own.
_fold_udf = _fold_udf.asNondeterministic()


def fold_compatibility(col: Column) -> Column:
    """Step 6 as a column: NFKD and combining-mark removal, Python only for non-ASCII."""
    return F.coalesce(_fold_udf(F.when(col.rlike(NON_ASCII), col)), col)


def sorted_words(col: Column) -> Column:
    """Steps 4-5: whitespace-split words, sorted by code point and joined by one space."""
    words = F.split(col, "[" + WHITESPACE_CLASS + "]+")
    words = F.filter(words, lambda w: w != F.lit(""))
    return F.array_join(F.sort_array(words), " ")


def folded_words(name: Column, split_initials: bool = False) -> Column:
    """Steps 1-5: the sorted, space-joined words of ``name`` before compatibility folding."""
    text = name
    if split_initials:
        text = F.regexp_replace(text, GLUED_INITIALS, " ")
    text = F.lower(text)
    text = F.regexp_replace(text, "[^" + KEPT_CLASS + "]", " ")
    return sorted_words(text)


def match_key(name: Column, split_initials: bool = False) -> Column:
    """The match key of ``name``; NULL for a NULL name, ``""`` for a name with no words."""
    return fold_compatibility(folded_words(name, split_initials))


def add_match_key(df: DataFrame, name: Column, key_col: str, split_initials: bool = False) -> DataFrame:
    """Add ``key_col``, the match key of ``name``.

    The words are computed in their own projection and folded in the next one, so
    the regular expressions run once per row rather than once for the UDF input
    and again for the ASCII fallback.
    """
    words = "_" + key_col + "_words"
    staged = df.withColumn(words, folded_words(name, split_initials))
    return staged.withColumn(key_col, fold_compatibility(F.col(words))).drop(words)
