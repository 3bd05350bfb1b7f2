"""Collocations against a plain count of every phrase, on texts that the test makes up."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfmend.llm.phrases import collocations, parse_chunks, phrase_counts


def _plain(rows, min_count, covered, top):
    counts, words_in = {}, Counter()
    for _, text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", small):
            words = re.findall("[^ \t]+", piece)
            words_in[lang or "und"] += len(words)
            found.update(tuple(words[i : i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    out = []
    for lang, found in counts.items():
        n, frequent = words_in[lang], {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        cover = Counter()
        for p, a in frequent.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                cover[inner] = max(cover[inner], a)
        scored = []
        for p, a in frequent.items():
            if p in cover and 100 * cover[p] >= covered * a:
                continue
            cuts = [(1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


def _rows():
    draw = random.Random(5)
    words = ["the", "The", "of", "élan", "ÉLAN", "a\x1cb", "no\xa0break", "x", "<y>", "z'z"] + [f"w{i}" for i in range(30)]
    texts = [None, "", " \t\n", "...", "one", "a " * 300, "Of the? Of the! of\tthe", "and so on, and so on " * 9]
    for _ in range(60):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", " \t", ", ", ".\n"]) for _ in range(draw.randint(1, 400)))
        texts += [text] * draw.choice([1, 1, 5])
    passage = " ".join(draw.choice(words) for _ in range(150))
    texts += [t + " " + passage for t in texts[10:30]]
    return [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]


def test_equals_plain_count(spark):
    rows = _rows()
    documents = spark.createDataFrame(rows, "chunk long, text string, lang string").repartition(7)
    for min_count, covered, top in ((9, 100, 2000), (5, 60, 40)):
        got = collocations(documents, min_count, covered, top)
        expected = _plain(rows, min_count, covered, top)
        assert sorted(map(tuple, got.collect())) == expected
        assert len(expected) > 60


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_each_phrase_is_counted_in_one_step(spark, monkeypatch):
    documents = spark.createDataFrame([("one two three four five", "en")] * 20, "text string, lang string")
    chunks = parse_chunks(documents).coalesce(1)
    steps, run = [], type(chunks).mapInArrow

    def watched(*args, **kwargs):
        steps.append(run(*args, **kwargs))
        return steps[-1]

    monkeypatch.setattr(type(chunks), "mapInArrow", watched)
    assert phrase_counts(chunks, 20).count() == 15
    assert sum(step.count() for step in steps if "n" in step.columns) == 15
