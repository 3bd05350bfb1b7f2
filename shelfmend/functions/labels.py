"""Column expressions for subject labels: cleaning proposals and split pieces.

Each cleaning function returns the *proposed* new name, or NULL when the row gets
no proposal. Whether a proposal is applied (the uniqueness guard) is decided by
``shelfmend.operators.clean``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmend.functions.match_key import WHITESPACE_CLASS

# The separators the split job works through, in this order.
SEPARATORS = ("--", "->", " / ")

# Names of the three cleaning steps, in the order they run.
CLEAN_STEPS = ("trim", "capitalize", "strip_period")


def _rest_from(col: Column, start: int) -> Column:
    """Characters of ``col`` from 1-based position ``start`` to the end."""
    return F.substr(col, F.lit(start), F.greatest(F.length(col), F.lit(0)) + F.lit(1))


def trim_proposal(name: Column) -> Column:
    """Leading and trailing U+0020 removed, for names that start or end with one.

    Tabs, no-break spaces and other whitespace stay.
    """
    starts_or_ends = name.startswith(" ") | name.endswith(" ")
    return F.when(starts_or_ends, F.btrim(name, F.lit(" ")))


def capitalize_proposal(name: Column) -> Column:
    """The first character upper-cased, for names whose first character is ASCII a-z."""
    first = F.substr(name, F.lit(1), F.lit(1))
    return F.when(
        first.rlike("^[a-z]$"),
        F.concat(F.upper(first), _rest_from(name, 2)),
    )


def strip_period_proposal(name: Column) -> Column:
    """The name without its last character, for names ending in '.' (one period goes)."""
    return F.when(name.endswith("."), F.substr(name, F.lit(1), F.length(name) - F.lit(1)))


PROPOSALS = {
    "trim": trim_proposal,
    "capitalize": capitalize_proposal,
    "strip_period": strip_period_proposal,
}


def clean_piece(piece: Column) -> Column:
    """Tidy one piece of a split label.

    All trailing periods go, then leading and trailing whitespace (Unicode
    White_Space plus U+001C-U+001F), then the first character is title-cased and
    the rest lower-cased with full Unicode mappings. The rest is lower-cased as part
    of the whole piece so that context-sensitive mappings (final sigma) see it all;
    the first character's lower-cased form is skipped by its length.
    """
    text = F.regexp_replace(piece, r"\.+\z", "")
    text = F.regexp_replace(text, r"\A[" + WHITESPACE_CLASS + r"]+|[" + WHITESPACE_CLASS + r"]+\z", "")
    first = F.substr(text, F.lit(1), F.lit(1))
    lowered = F.lower(text)
    rest = F.substr(lowered, F.length(F.lower(first)) + F.lit(1), F.length(lowered) + F.lit(1))
    return F.concat(F.initcap(first), rest)


def split_pieces(name: Column, separator: str) -> Column:
    """The cleaned, distinct pieces of ``name`` split on ``separator``, in first-seen order.

    Empty pieces are kept (they may still resolve to an existing empty label).
    """
    parts = F.split(name, r"\Q" + separator + r"\E", -1)
    return F.array_distinct(F.transform(parts, clean_piece))
