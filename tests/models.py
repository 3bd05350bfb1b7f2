"""Brute-force Python models of the jobs, used to check the Spark results.

They follow the written rules one row at a time with plain Python and pandas,
which only works for small tables.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfmend.functions.labels import split_pieces
from shelfmend.functions.match_key import fold_compatibility_texts

SEPARATORS = ("--", "->", " / ")
BLOCKS = ((0x0400, 0x04FF), (0x0600, 0x06FF), (0x4E00, 0x9FFF))  # Cyrillic, Arabic, CJK


def key(name, split_initials=False):
    """The match key by its written rules, one character at a time."""
    if name is None:
        return None
    spaced = ""
    for at, char in enumerate(name):
        glued = at > 0 and name[at - 1].isascii() and name[at - 1].isalpha() and "A" <= char <= "Z"
        spaced += " " + char if split_initials and glued else char
    words, word = [], ""
    for char in spaced.lower() + " ":
        in_block = any(low <= ord(char) <= high for low, high in BLOCKS)
        if char == "_" or in_block or unicodedata.category(char)[0] in "LN":
            word += char
        elif word:
            words.append(word)
            word = ""
    return fold_compatibility_texts(pd.Series([" ".join(sorted(words))]))[0]


def merge(authors, links, keys):
    """authors: {id: name}; links: list of (author_id, book_id); keys: {id: key}.

    Returns (survivors {key: id}, merge map {dup: main}, repointed links, names {key: str}).
    """
    counts = Counter(a for a, _ in links if a is not None)
    groups = defaultdict(list)
    for i in authors:
        if keys[i] is not None:
            groups[keys[i]].append(i)
    survivors, mapping, names = {}, {}, {}
    for k, members in groups.items():
        if len(members) < 2:
            continue
        best = sorted(members, key=lambda i: (-counts[i], i))[0]
        survivors[k] = best
        names[k] = "|||".join(authors[i] for i in sorted(members) if authors[i] is not None)
        for i in members:
            if i != best:
                mapping[i] = best
    out_links = [(mapping.get(a, a), b) for a, b in links]
    return survivors, mapping, out_links, names


def pieces(names, sep):
    """The pieces of each name, as the library cleans them; worked-out cases in the tests pin those rules."""
    rows = SparkSession.active().createDataFrame(list(enumerate(names)), "at int, name string")
    return [row[1] for row in sorted(rows.select("at", split_pieces(F.col("name"), sep)).collect())]


def guarded(labels, propose, guard=True):
    """labels: {id: name}; propose(name) -> new name or None. Returns (new labels, skipped)."""
    taken = set(n for n in labels.values() if n is not None)
    proposals = {i: propose(n) for i, n in labels.items() if n is not None and propose(n) is not None}
    out, skipped = dict(labels), []
    claimed = set()
    for i in sorted(proposals):
        new = proposals[i]
        if guard and (new in taken or new in claimed):
            skipped.append((i, labels[i], new))
            continue
        claimed.add(new)
        out[i] = new
    return out, skipped


def trim(n):
    return n.strip(" ") if n.startswith(" ") or n.endswith(" ") else None


def capitalize(n):
    return n[0].upper() + n[1:] if n[:1] and "a" <= n[0] <= "z" else None


def strip_period(n):
    return n[:-1] if n.endswith(".") else None


def clean(labels, guard=True):
    for step in (trim, capitalize, strip_period):
        labels, _ = guarded(labels, step, guard)
    return labels


def split_pass(labels, links, sep, mark):
    """One split pass. labels {id: name}; links list of (book, subject). Returns new state."""
    compounds = sorted(i for i, n in labels.items() if n is not None and sep in n)
    by_name = {}
    for i, n in labels.items():
        if n is not None:
            by_name[n] = max(i, by_name.get(n, i))
    first_seen = {}
    resolved = {}
    for c, parts in zip(compounds, pieces([labels[c] for c in compounds], sep), strict=True):
        for pos, p in enumerate(parts):
            if p in by_name:
                resolved.setdefault(c, []).append(by_name[p])
            elif p != "":
                first_seen.setdefault(p, (c, pos))
                resolved.setdefault(c, []).append(p)
    new_ids = {}
    for rank, (p, _) in enumerate(sorted(first_seen.items(), key=lambda kv: kv[1]), start=1):
        new_ids[p] = mark + rank
    for c in resolved:
        resolved[c] = [new_ids.get(x, x) if isinstance(x, str) else x for x in resolved[c]]
    out = {i: n for i, n in labels.items() if i not in set(compounds)}
    out.update({i: p for p, i in new_ids.items()})
    comp = set(compounds)
    out_links = []
    for b, s in links:
        if s in comp:
            out_links.extend((b, p) for p in resolved.get(s, []))
        else:
            out_links.append((b, s))
    return out, out_links, mark + len(new_ids), compounds


def cascade(labels, links):
    mark = max(labels) if labels else 0
    retired = []
    for sep in SEPARATORS:
        labels, links, mark, compounds = split_pass(labels, links, sep, mark)
        retired.extend((sep, c) for c in compounds)
    return labels, links, retired
