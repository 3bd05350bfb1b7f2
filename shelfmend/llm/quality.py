"""Quality rules: fixed limits on text statistics, then outliers among texts of one kind.

``text_statistics`` counts words, symbols and repetition in whole texts. A document fails
outright when it is very short or mostly repeats itself. The others are compared with the
documents of the same language and source: a minimum-covariance-determinant estimate gives
the centre and spread of the well-behaved three quarters of each group, and a document too
far from it, by Mahalanobis distance, is rejected.

Everything runs as column expressions and grouped aggregates. Texts are read once; the
statistics, a few numbers per document, are stored before the estimate goes over them
several times. Groups of any size are aggregated in parts before their rows meet.

Defined results for odd input: a null text has no words and fails; null languages and
sources form groups of their own; repeated rows count as often as they occur and get equal
verdicts; other columns are not used (``quality_verdicts``) or pass through untouched
(``keep_good_documents``); an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmend.session import store

SPACE = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5

#: Transformed statistics that are compared within a group, and the least standard deviation
#: that each is taken to have, so that groups of alike texts do not reject slight differences.
FEATURES = {
    "word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.15),
    "symbols": ("sqrt(n_symbols / (n_words + 1))", 0.12),
    "repeated_lines": ("sqrt(n_dup_lines / (n_lines + 1))", 0.15),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 1))", 0.12),
}
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 3
#: Documents that the least standard deviations weigh as much as, in the spread of a group.
PRIOR_DOCUMENTS = 50
#: Squared distance at which a document is rejected: chi-squared with one degree of freedom for each of the four
#: features, passed by 1 in 10^5 documents that are like the rest of their group.
MOST_DISTANCE = 28.47

_SALTS = 32


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.expr("CAST(array() AS array<string>)")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every whole text.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_lines`` (lines with a word)
    and ``n_dup_lines`` of them that equal an earlier one; ``n_repeat_words``: words inside a run of
    three words that the text holds twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id",
        "lang",
        "source",
        _words(F.col("text")).alias("words"),
        F.length(F.regexp_replace("text", f"[{SPACE}]+", "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    runs = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
        ),
    )
    counted = split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        runs.alias("runs"),
    )
    # Only texts with a repeated run go on to find where its occurrences are: sorted by hash, equal
    # runs are neighbours.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = counted.withColumn(
        "runs", F.when(repeats, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    places = F.filter(
        F.transform(
            "runs",
            lambda run, j: F.when(
                (run["h"] == F.get("runs", j - 1)["h"]) | (run["h"] == F.get("runs", j + 1)["h"]), run["i"]
            ),
        ),
        lambda i: i.isNotNull(),
    )
    placed = ordered.withColumn("runs", F.sort_array(places))
    # Each run covers three words, or fewer when the next one starts inside it.
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, i: F.struct(
            (acc["n"] + i + 3 - F.greatest(i, acc["upto"])).alias("n"), (i + 3).alias("upto")
        ),
        lambda acc: acc["n"],
    )
    return placed.select(
        "doc_id",
        "lang",
        "source",
        *[F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")],
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join one row of ``groups`` to each of ``rows`` by ``grp``, a group's rows dealt over ``_SALTS`` tasks."""
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int"))
    copies = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return dealt.join(copies, ["grp", "salt"]).drop("salt")


def _with_factor(groups: DataFrame, names: list[str]) -> DataFrame:
    """``groups`` with the Cholesky factor ``f_*`` of their covariance matrix in place of the covariances ``c_*``.

    Each entry is a column of its own that the next ones refer to. Written out in full, they would make
    plans that fill the memory of the driver.
    """
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{b}_{a}")
            for c in names[:j]:
                rest = rest - F.col(f"f_{a}_{c}") * F.col(f"f_{b}_{c}")
            entry = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"f_{b}_{b}")
            groups = groups.withColumn(f"f_{a}_{b}", entry)
    return groups.drop(*[f"c_{b}_{a}" for i, a in enumerate(names) for b in names[: i + 1]])


def _squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance from the group's ``m_*`` centre: forward substitution with the factor ``f_*``."""
    scaled: list[Column] = []
    for a in names:
        gap = F.col(a) - F.col(f"m_{a}")
        for c, z in zip(names, scaled, strict=False):
            gap = gap - F.col(f"f_{a}_{c}") * z
        scaled.append(gap / F.col(f"f_{a}_{a}"))
    total = F.lit(0.0)
    for z in scaled:
        total = total + z * z
    return total


def _moments(names: list[str]) -> list[Column]:
    """Centre and covariances of a group, drawn to the least deviations where it has few documents."""
    n = F.count(F.lit(1))
    out = [F.avg(a).alias(f"m_{a}") for a in names]
    for i, b in enumerate(names):
        for a in names[: i + 1]:
            least = FEATURES[a][1] ** 2 if a == b else 0.0
            shrunk = (F.covar_pop(a, b) * n + F.lit(least * PRIOR_DOCUMENTS)) / (n + PRIOR_DOCUMENTS)
            out.append((shrunk + F.lit(least)).alias(f"c_{a}_{b}"))
    return out


def group_estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """Robust centre of each ``grp`` and factor of its covariances: concentration steps from its medians.

    Each step keeps the nearest ``CORE_SHARE`` of a group and estimates anew from them, which
    never raises the determinant of the covariance matrix.
    """
    start = [F.percentile_approx(a, 0.5).alias(f"m_{a}") for a in names]
    spread = [
        F.lit(FEATURES[a][1] ** 2 if a == b else 0.0).alias(f"c_{a}_{b}") for i, b in enumerate(names) for a in names[: i + 1]
    ]
    groups = store(_with_factor(rows.groupBy("grp").agg(*start).select("*", *spread), names))
    for _ in range(CONCENTRATION_STEPS):
        far = _with_group(rows, groups).select("grp", "doc_id", *names, _squared_distance(names).alias("far"))
        core = far.groupBy("grp").agg(F.percentile_approx("far", CORE_SHARE).alias("most"))
        kept = _with_group(far, core).where(F.col("far") <= F.col("most"))
        groups = store(_with_factor(kept.groupBy("grp").agg(*_moments(names)), names))
    return groups


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """``text_statistics`` with ``base_failed``, ``distance`` (null if failed) and ``kept``."""
    stats = store(text_statistics(documents))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = stats.withColumn("base_failed", failed).withColumn("grp", F.struct("lang", "source").cast("string"))
    rows = judged.where(~F.col("base_failed")).select(
        "*", *[F.expr(value).cast("double").alias(name) for name, (value, _) in FEATURES.items()]
    )
    names = list(FEATURES)
    distance = _with_group(rows, group_estimates(rows, names)).select(
        *judged.columns, _squared_distance(names).alias("distance")
    )
    out = distance.unionByName(judged.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return out.withColumn("kept", F.coalesce(F.col("distance") <= MOST_DISTANCE, F.lit(False))).drop("grp", "lang", "source")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` has a kept row, with all their columns."""
    kept = quality_verdicts(documents).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdicts of all documents in ``folder``."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
