"""Every corpus operator against a plain model, on small rows that the tests make up, odd ones included."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmend.llm import bpe, chat, main_text, merkle, mixture, personal_data, quality, repeated_passages, similar_documents, url_rules

WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string"


def _texts() -> list[str | None]:
    """Invented prose with near copies, shared passages, repeats, nothing, and one long word."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioustrnél", k=draw.randint(1, 8))) for _ in range(400)]
    prose = [" ".join(draw.choices(words, k=draw.randint(60, 150))) for _ in range(12)]
    near = []
    for text in prose[:6]:
        for changes in (1, 3, 9):
            parts = text.split(" ")
            for at in draw.sample(range(len(parts)), changes):
                parts[at] = draw.choice(words)
            near.append(" ".join(parts))
    odd = [None, "", " \n\t", "one two", "One TWO", "a" * 900, prose[0], prose[0], prose[1][:300] + "\n" + prose[2][:300]]
    return prose + near + odd


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in enumerate(_texts())}


def test_bpe_equals_tiktoken_and_decodes(documents, texts):
    import tiktoken

    rank_file = bpe.read_rank_file()
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(rank_file), special_tokens={})
    rows = bpe.encode_documents(documents, rank_file).select("row.doc_id", "ids", bpe.decode_ids("ids", rank_file)).collect()
    assert len(rows) == len(texts)
    for doc, ids, decoded in rows:
        assert ids == known.encode_ordinary(texts[doc])
        assert bytes(decoded) == texts[doc].encode()


def test_groups_equal_all_pairs(documents, texts):
    def shingles(text):
        words = WORD.findall(text.lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = similar_documents.similar_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}


def test_white_space_before_the_first_word_changes_no_set(spark):
    text = "one two three four five six"
    (plain,), (led,) = (similar_documents.shingle_sets(pa.array([t])) for t in (text, "\n " + text))
    assert plain.tolist() == led.tolist()
    rows = similar_documents.similar_groups(spark.createDataFrame([(1, "\n " + text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 1)]


def test_one_row_of_each_group_is_kept(spark):
    one, other, third = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(None, one, "x"), (None, other, "x"), (7, other, "x"), (5, third, "x"), (5, third, "x"), (5, third, "y"), (5, one + " more", "z")]
    rows += [(None, None, "x"), (None, None, "x"), (8, " ", "x")]
    kept = similar_documents.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    found = sorted((r.doc_id or 0, r.text or "") for r in kept)
    assert found == sorted([(5, one + " more"), (7, other), (5, third), (0, ""), (0, ""), (8, " ")])


def test_removed_bytes_equal_a_scan_of_all_strings(documents, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = set()
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone.update(range(at, at + 100))
            seen.add(string)
        expected[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    rows = repeated_passages.remove_repeats(documents).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected


def test_mix_meets_targets(documents, texts):
    rows = mixture.mixing_report(documents).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    assert all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, abs=1)
    assert sorted(rows) == sorted(mixture.mixing_report(documents).collect())
    assert all(r.text in texts[r.doc_id] and r.row == "clash" for r in mixture.mix_documents(documents).collect())


def test_mix_stands_by_shard_and_place(documents, monkeypatch):
    monkeypatch.setattr(mixture, "SHARD_SLOTS", 4)
    sizes = mixture.document_sizes(documents)
    sources = mixture.source_targets(sizes)
    pieces = mixture.mix_pieces(mixture.pack(sizes, sources), mixture.draw_slots(sources)).orderBy("shard", "place", "first").collect()
    shards = {p.shard: [q.words for q in pieces if q.shard == p.shard] for p in pieces}
    found = [len(WORD.findall(r.text)) for r in mixture.mix_documents(documents).collect()]
    assert len(shards) > 1 and len(found) == len(pieces)
    assert all(any(found[at : at + len(words)] == words for at in range(len(found))) for words in shards.values())


def test_fingerprints_show_equality_and_edits():
    text = "\n".join(f"Paragraph {i} says something about number {i} and what comes after." for i in range(9))
    edited = text.replace("number 4", "number five")
    one, other = merkle.fingerprint_text(text), merkle.fingerprint_text(edited)
    assert one == merkle.fingerprint_text(text) != other
    assert merkle.differing_branches(one, other) == [(0, 4)]
    assert merkle.fingerprint_likeness(one, one) == 1 > merkle.fingerprint_likeness(one, other) > 0.6
    assert merkle.fingerprint_likeness(one, merkle.fingerprint_text("")) == merkle.fingerprint_likeness(one, None) == 0


def test_statistics_and_spans(spark):
    # Made up: no such people, addresses or cards.
    text = "Mail a.b@c.example or call +49 (30) 1234567, card 4111 1111 1111 1111, host 10.0.0.1, not 999.1.1.1.\n" * 2
    frame = spark.createDataFrame([(1, text, "en", "s", "x"), (2, None, None, None, None)], SCHEMA)
    spans = {r.doc_id: r for r in personal_data.span_digests(frame).collect()}
    assert (spans[1].n_email, spans[1].n_ip, spans[1].n_card, spans[1].n_phone, spans[2].spans) == (2, 2, 2, 2, "")
    redacted = {r.doc_id: r.text for r in personal_data.redact(frame).collect()}
    assert redacted[1].startswith("Mail [EMAIL] or call [PHONE], card [CARD], host [IP], not 999") and redacted[2] is None
    verdicts = {r.doc_id: r for r in quality.quality_verdicts(frame).collect()}
    assert verdicts[1].n_dup_lines == 1 and verdicts[1].n_repeat_words == verdicts[1].n_words == len(WORD.findall(text))
    assert not verdicts[1].kept and not verdicts[2].kept


def test_outliers_are_mostly_those_labelled_bad(spark, data_root):
    folder = data_root / "sf0.1"
    verdicts = quality.quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet")).where("NOT base_failed")
    labelled = verdicts.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    shares = {r.quality: r.rejected for r in labelled.groupBy("quality").agg(F.avg((~F.col("kept")).cast("int")).alias("rejected")).collect()}
    assert shares[1] < 0.001 and shares[0] > 0.7


def test_chat_reads_back(spark):
    # Made-up turns that quote the control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nhi"), (1, 1, "assistant", r"<\|x|> ok"), (2, 0, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(frame)
    rows = {r[0]: r for r in formatted.select("conv_id", chat.read_turns(formatted.formatted), chat.learned_text(formatted.segments), "order_ok").collect()}
    assert [tuple(t) for t in rows[1][1]] == [t[2:] for t in turns[:2]] and rows[1][2] == r"<\|x|> ok" and rows[1].order_ok
    assert [tuple(t) for t in rows[2][1]] == [("", "")] and not rows[2].order_ok


def test_main_text_of_a_page_that_marks_nothing(spark):
    story = "A long sentence of the story, which goes on for quite a while. " * 3
    # Made-up pages: the model learns from marked ones.
    marked = f"<body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Title</h1><p>{story}<p>{story}</article><footer>&copy; us</footer>"
    model = main_text.train(spark.createDataFrame([(marked + f"<!--{i}-->",) for i in range(50)], "html string"))
    page = f"<div class=menu><a href=x>Home</a></div><div><h1>A &amp; B</h1><p>{story}<p>two<br>lines</div><div id=comments><p>{story}</div>"
    assert main_text.extract(page, model) == f"A & B\n\n{story.strip()}\n\ntwo lines"
    assert main_text.extract("", model) == ""


def test_main_text_keeps_what_an_article_links(spark):
    # Made-up pages, whose articles hold no links where the model learns.
    story = "A long sentence of the story, which goes on for quite a while. "
    marked = f"<body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Title</h1><p>{story}<p>{story}</article><footer>us</footer>"
    trained = main_text.train(spark.createDataFrame([(marked + f"<!--{i}-->",) for i in range(50)] + [(marked,)] * 50, "html string"))
    untrained = main_text.train(spark.createDataFrame([(None,), ("",), ("<p>x",)], "html string"))
    article = f"<article><h1><a href=x>Linked title</a></h1><p>See <a href=x>this longer report</a>.<p>{story}</article>"
    comments = "<div id=comments><article class=comment><p>I disagree.</p></article></div>"
    for model in (trained, untrained):
        for body in ("<body>", "<body class='has-sidebar'>", "<body class=sidebar><form class='no-comments'>", "<my-page class='login modal'>"):
            page = f"{body}<nav><a href=x>Home</a></nav>{article}{comments}<footer>us</footer>"
            assert main_text.extract(page, model) == f"Linked title\n\nSee this longer report.\n\n{story.strip()}"


def test_encoder_forgets_long_pieces():
    # Invented text without spaces, whose pieces are long and never come again.
    encode = bpe.text_encoder(bpe.read_rank_file())
    held = dict(zip(encode.__code__.co_freevars, encode.__closure__, strict=True))
    for at in range(3):
        encode(["".join(chr(0x4E00 + (at * 7919 + i * i) % 20000) for i in range(3000)), "some words"])
        assert len(held["counts"].cell_contents) == len(held["known"].cell_contents) == 2
        assert len(held["ids"].cell_contents) == held["counts"].cell_contents.sum()


def test_url_rules(spark):
    urls = ["http://A.org/x?q", "https://example.org/es/1", "http://b.com/de/2#t", "nothing", None, "http://c.net/es/4", "http://c.net/en/4"]
    urls += [f"http://h{i}.example.org/{'es' if i % 2 else 'en'}/2{i}" for i in range(200)]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").take(7)
    assert [r.rule for r in rows] == ["org/", "example.org/es/", "com/de/", None, None, None, None]
    assert [r.verdict for r in rows] == ["allow", "block", "block", "allow", "allow", "block", "allow"]
    assert (rows[0].host, rows[0].path, rows[4].host) == ("a.org", "/x", "")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    steps = (mixture.mix_documents, mixture.mixing_report, similar_documents.similar_groups, repeated_passages.remove_repeats, quality.quality_verdicts)
    assert all(step(empty).count() == 0 for step in steps)
