"""Judge URLs by a list of host and path rules, and by token rules mined from labelled URLs.

``listed_rule`` finds the longest listed rule that covers a URL. For URLs that none covers,
``mine_token_rules`` learns from labelled ones: Spark's FP-growth finds combinations of URL tokens
(parts of the host name, parts of the path) that are frequent among them, and those that mostly come
with the label ``block`` become rules. ``match_token_rules`` looks up each token of a URL in an
inverted index from the rarest token of each rule to the rule.

A mined rule covers at least ``LEAST_SUPPORT`` of the labelled URLs, and ``LEAST_URLS`` of them. Of a labelled
URL with more than ``MOST_TOKENS`` tokens that are as frequent, the most frequent ones are mined. So the number of
rules has a bound that does not grow with the input, and the index is a constant of the plan. URLs are matched by
all their tokens.

Defined results for odd input: a null URL, or one without ``://``, has an empty host and path, no
tokens and no rule, and is allowed; URLs are judged one by one, so repeated rows get equal verdicts
and other columns do not matter; without labelled URLs no rules are mined, and an empty table gives
an empty result.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
LEAST_SUPPORT = 0.002
LEAST_URLS = 10
LEAST_CONFIDENCE = 0.8
MOST_TOKENS = 12


@dataclass(frozen=True)
class ListedRule:
    """A verdict for a host and all its subdomains, on paths that start with ``path``."""

    host: str
    path: str
    verdict: str


LISTED_RULES = (
    ListedRule("org", "/", ALLOW),
    ListedRule("example.org", "/es/", BLOCK),
    ListedRule("example.org", "/en/1", BLOCK),
    ListedRule("com", "/fr/", ALLOW),
    ListedRule("com", "/de/", BLOCK),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: tuple[ListedRule, ...] = LISTED_RULES) -> Column:
    """The longest rule (``rule``, ``verdict``) that covers a host and path, or null."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: ``name.`` for parts of the host name, ``/name`` for those of the path.

    Parts without a letter say nothing about other URLs and are left out.
    """
    names = F.transform(F.split(host, r"\."), lambda x: F.concat(x, F.lit(".")))
    parts = F.transform(F.split(path, r"[/.]"), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.filter(F.concat(names, parts), lambda x: x.rlike(r"\p{L}")))


def _constant(value: dict, kind: str) -> Column:
    """A map of a size that does not grow with the input, as a constant of the plan."""
    return F.from_json(F.lit(json.dumps(value)), f"map<string,{kind}>")


def frequent_tokens(tokens: Column, frequency: dict[str, int]) -> Column:
    """The tokens that ``frequency`` holds, the ``MOST_TOKENS`` most frequent ones at most."""
    ranks = {token: rank for rank, token in enumerate(sorted(frequency, key=lambda t: (-frequency[t], t)))}
    ranked = F.transform(tokens, lambda t: F.struct(F.try_element_at(_constant(ranks, "int"), t).alias("rank"), t.alias("token")))
    known = F.sort_array(F.filter(ranked, lambda t: t["rank"].isNotNull()))
    return F.transform(F.slice(known, 1, MOST_TOKENS), lambda t: t["token"])


def mine_token_rules(
    labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE
) -> list[dict]:
    """Token combinations that mean ``block``, mined from rows of ``tokens`` and ``verdict``.

    Each rule has its ``tokens``, rarest first, and its ``confidence``. A rule is left out if one with
    fewer of the same tokens is as sure.
    """
    label = "= "
    labelled_urls = labelled.count()
    if labelled_urls < LEAST_URLS:
        return []
    least_support = max(least_support, LEAST_URLS / labelled_urls)
    counts = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
    frequency = dict(counts.where(F.col("count") >= least_support * labelled_urls).collect())
    tokens = frequent_tokens(F.col("tokens"), frequency)
    items = labelled.select(F.concat(tokens, F.array(F.concat(F.lit(label), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0] == label + BLOCK).select("antecedent", "confidence").collect()
    rules: list[dict] = []
    for tokens, confidence in sorted(map(tuple, found), key=lambda r: (len(r[0]), sorted(r[0]))):
        if not any(set(r["tokens"]) < set(tokens) and r["confidence"] >= confidence for r in rules):
            rules.append({"tokens": sorted(tokens, key=lambda t: (frequency[t], t)), "confidence": confidence})
    return rules


def match_token_rules(tokens: Column, rules: list[dict]) -> Column:
    """The surest rule (``confidence``, ``tokens``) whose tokens a URL has, or null."""
    index: dict[str, list[dict]] = {}
    for rule in rules:
        index.setdefault(rule["tokens"][0], []).append({"confidence": rule["confidence"], "tokens": rule["tokens"]})
    by_token = _constant(index, "array<struct<confidence:double,tokens:array<string>>>")
    proposed = F.flatten(F.filter(F.transform(tokens, lambda t: F.try_element_at(by_token, t)), lambda r: r.isNotNull()))
    return F.array_max(F.filter(proposed, lambda r: F.size(F.array_except(r["tokens"], tokens)) == 0))


def judge_urls(pages: DataFrame, rules: tuple[ListedRule, ...] = LISTED_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the listed ``rule`` if any, and the ``verdict`` on every url.

    The URLs that listed rules cover are the labelled ones from which token rules for the others are
    mined. ``token_rule`` holds the tokens of the mined rule that blocks a URL.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).select(
        "*", listed_rule(F.col("host"), F.col("path"), rules).alias("listed"), url_tokens(F.col("host"), F.col("path")).alias("tokens")
    )
    mined = mine_token_rules(urls.where("listed IS NOT NULL").select("tokens", "listed.verdict"))
    judged = urls.withColumn("mined", F.when(F.col("listed").isNull(), match_token_rules(F.col("tokens"), mined)))
    return judged.select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", F.when(F.col("mined").isNotNull(), BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("token_rule"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages in ``folder``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
