"""Document fingerprints that show whether texts are equal and, if not, where they differ.

A fingerprint is a Merkle tree over a text: the root stands for the whole, below it are
sections (parted by empty lines), paragraphs (lines) and clauses. A node's digest is made
from those of its children, so two texts are equal if their roots are, and an edit changes only
the branch above it.

The fingerprint is one string: the root digest in full, then the clause digests in short form,
with ``/`` between sections and ``,`` between paragraphs. ``likeness`` counts the clauses that two
fingerprints share; ``differing_branches`` names the paragraphs whose branches differ.

Defined results for odd input: a null text has the fingerprint of the empty one, whose likeness
to itself is 1 and to any other 0; a null fingerprint is like nothing. All are functions of single
values, so repeated rows, ties and other columns do not matter, and empty tables stay empty.
"""

from __future__ import annotations

import base64
import re
import sys
from collections import Counter
from hashlib import blake2b

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

# Ship this module's functions to the Python workers by value (see functions.match_key).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A clause has 24 to 120 characters and ends before the first word that starts with one of these
#: letters, so that the clauses after an inserted word soon are the same again.
CLAUSE = r"[\s\S]{24,120}?\s(?=[a-iA-I])|[\s\S]{1,120}"
#: Bytes of a node's digest, and of a clause digest in the fingerprint (a multiple of 3: no padding).
NODE_BYTES = 16
SHORT_BYTES = 3
SHORT_CHARS = SHORT_BYTES // 3 * 4


def fingerprint_text(text: str) -> str:
    """The fingerprint of one text."""

    def node(kind: bytes, children: list[bytes]) -> bytes:
        return blake2b(b"".join(children), digest_size=NODE_BYTES, person=kind).digest()

    clauses = re.compile(CLAUSE).findall
    section_digests, sections = [], []
    for section in re.split(r"\n(?=\n)", text):
        paragraph_digests, paragraphs = [], []
        for paragraph in section.split("\n"):
            leaves = [blake2b(c.encode(), digest_size=NODE_BYTES).digest() for c in clauses(paragraph)]
            paragraph_digests.append(node(b"paragraph", leaves))
            paragraphs.append(base64.b64encode(b"".join([leaf[:SHORT_BYTES] for leaf in leaves]), b"-_").decode())
        section_digests.append(node(b"section", paragraph_digests))
        sections.append(",".join(paragraphs))
    return node(b"text", section_digests).hex() + ":" + "/".join(sections)


def _clauses(fingerprint: str) -> Counter:
    tree = re.split("[/,]", fingerprint.partition(":")[2])
    return Counter(p[i : i + SHORT_CHARS] for p in tree for i in range(0, len(p), SHORT_CHARS))


def fingerprint_likeness(a: str | None, b: str | None) -> float:
    """Twice the shared clauses over all clauses of both, 1 for equal roots and below 1 for others."""
    if a is None or b is None:
        return 0.0
    root = 2 * NODE_BYTES
    if a[:root] == b[:root]:
        return 1.0
    one, other = _clauses(a), _clauses(b)
    total = one.total() + other.total()
    shared = 2 * (one & other).total()
    return min(shared, total - 1) / total if shared else 0.0


def differing_branches(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) of each paragraph that differs between two fingerprinted texts, counted from 0."""
    if a == b:
        return []
    one, other = (x.partition(":")[2].split("/") for x in (a, b))
    found = []
    for s in range(max(len(one), len(other))):
        left, right = (x[s].split(",") if s < len(x) else [] for x in (one, other))
        found += [(s, p) for p in range(max(len(left), len(right))) if left[p : p + 1] != right[p : p + 1]]
    return found


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_text(t.as_py() or "") for t in texts], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([fingerprint_likeness(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.float64())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""
    return _fingerprint(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1."""
    return _likeness(a, b)
