"""Token rules on URLs that the test makes up."""

from __future__ import annotations

from shelfmend.llm.url_rules import judge_urls


def test_tokens_at_the_end_of_long_urls_count(spark):
    parts = "/".join(f"part{c}" for c in "abcdefghijklmnopqrst")
    rows = [f"http://site{i}.com/{parts}/de/x" if i % 3 == 0 else f"http://site{i}.com/{lang}/x" for i in range(90) for lang in ("de", "fr")]
    labelled = [url for url in rows if url.split("/")[3] in ("de", "fr")]
    judged = [f"http://a.net/{parts}/de/q", "http://a.net/de/q", f"http://a.net/{parts}/fr/q", "http://a.net/", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(judged + labelled)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert [verdicts[i] for i in range(len(judged))] == ["block", "block", "allow", "allow", "allow", "allow"]


def test_many_equal_long_urls_can_be_mined(spark):
    long = "http://x.com/de/" + "/".join(f"{a}{b}" for a in "abcdef" for b in "uvwxyz")
    pages = spark.createDataFrame([(i, long if i % 2 else "http://x.com/fr/") for i in range(60)], "page_id long, url string")
    assert judge_urls(pages).where("verdict = 'block'").count() == 30
