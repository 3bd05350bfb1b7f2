"""Personal data in texts: spans found by patterns, confirmed by checksums, scored by context.

Patterns propose spans. Validators confirm them: number ranges of IP addresses,
Luhn for payment cards, digit counts of phone numbers, mod-97 for bank accounts.
Words near a span then raise its score; kinds whose pattern alone says little
need such a word to count. Everything runs as column expressions.

``start`` and ``end`` count code points from 0, end exclusive. Spans of one kind never
overlap; spans of two kinds may.

Defined results for odd input: a null text counts as empty and has no spans; other
columns of the input, whatever their names, pass through untouched by ``redact`` and
do not matter to ``find_spans``; each row is judged alone, so repeated rows and ids give
repeated results, and an empty table an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a short pattern or string that any text with such a span holds, so that
    most texts skip ``pattern``. ``confirm`` judges a matched string. ``base`` is the score of
    a confirmed span and ``context`` the words that add ``CONTEXT_BONUS`` when they stand within
    ``CONTEXT_CHARS`` before it.
    """

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    base: float
    context: str


CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """The Luhn checksum of a string of digits."""
    total = F.aggregate(
        F.split(F.reverse(digits), ""),
        F.struct(F.lit(0).alias("sum"), F.lit(1).alias("times")),
        lambda acc, d: F.struct(
            (
                acc["sum"]
                + F.when(d.cast("int") * acc["times"] > 9, d.cast("int") * acc["times"] - 9).otherwise(
                    d.cast("int") * acc["times"]
                )
            ).alias("sum"),
            (F.lit(3) - acc["times"]).alias("times"),
        ),
        lambda acc: acc["sum"],
    )
    return total % 10 == 0


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(16, 19), luhn_valid(digits)).otherwise(False)


def mod97_valid(account: Column) -> Column:
    """The mod-97 checksum of an account number: first four characters moved to the end, A = 10 to Z = 35."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda acc, c: F.when(c.between("0", "9"), (acc * 10 + F.ascii(c) - 48) % 97).otherwise(
            (acc * 100 + F.ascii(c) - 55) % 97
        ),
    )
    return rest == 1


# A quantifier ending in ++ never gives back what it took. Nothing follows these that could use it,
# so matches are the same, and very long runs need no deep recursion. The look-behinds keep a search
# from starting again inside a run that has failed from its start.
BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        "@",
        lambda m: F.lit(True),
        0.9,
        "mail|contact|kontakt|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        lambda m: m.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
        0.6,
        "ip|host|server|address|adresse|servidor|serveur",
    ),
    Kind(
        "card",
        # Runs that can't hold 16 digits are not worth a match.
        r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+",
        "",
        _card,
        0.7,
        "card|visa|karte|tarjeta|carte",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda m: F.length(_digits(m)).between(8, 15),
        0.6,
        "phone|tel|call|fax|mobil|tél",
    ),
)
OTHER_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "",
        mod97_valid,
        0.6,
        "iban|account|konto|cuenta|compte",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "-",
        lambda m: F.lit(True),
        0.3,
        "ssn|social security",
    ),
)
KINDS = BASE_KINDS + OTHER_KINDS


def _match_spans(text: Column, gaps: Column, matches: Column, kind: Kind) -> Column:
    """Spans of the confirmed matches, placed by adding up the lengths of gaps and matches."""
    placed = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match")),
        F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int,match:string>>)").alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(x["match"].isNull(), acc["out"])
            .otherwise(
                F.array_append(
                    acc["out"],
                    F.struct(
                        (acc["at"] + F.length(x["gap"])).alias("start"),
                        (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                        x["match"].alias("match"),
                    ),
                )
            )
            .alias("out"),
        ),
        lambda acc: acc["out"],
    )
    confirmed = F.filter(placed, lambda s: kind.confirm(s["match"]))

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substr(text, first + 1, s["start"] - first)
        bonus = F.when(before.rlike(f"(?i)(?<![a-z])(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), (F.lit(kind.base) + bonus).alias("score")
        )

    return F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= LEAST_SCORE)


def find_spans(texts: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``row`` (all columns of the input as one struct) and ``spans``, ordered by kind as listed, then start."""
    frame = texts.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    has_digits = F.col("text").rlike("[0-9]")
    none = F.expr("CAST(array() AS array<string>)")
    frame = frame.select(
        "*",
        *[
            F.when(
                F.contains("text", F.lit(k.hint)) & (F.lit(k.name == "email") | has_digits),
                F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)),
            )
            .otherwise(none)
            .alias(k.name)
            for k in kinds
        ],
    )
    no_spans = F.expr(f"CAST(array() AS {SPANS_TYPE})")
    spans = [
        F.when(
            F.size(k.name) > 0, _match_spans(F.col("text"), F.split("text", k.pattern, -1), F.col(k.name), k)
        ).otherwise(no_spans)
        for k in kinds
    ]
    return frame.select("row", F.concat(*spans).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The input with every span in ``text_col`` replaced by its kind in brackets, as ``[EMAIL]``.

    Where spans overlap, the first one's kind stands for the whole stretch. A null text stays null.
    """
    found = find_spans(texts, text_col).select("row", F.col(f"row.`{text_col}`").alias("text"), "spans")
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))

    def cut(acc: Column, s: Column) -> Column:
        end = -s["end"]
        piece = F.when(
            s["start"] >= acc["at"],
            F.concat(F.substr("text", acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")),
        ).otherwise("")
        return F.struct(F.greatest(acc["at"], end).alias("at"), F.array_append(acc["out"], piece).alias("out"))

    redacted = F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("out")),
        cut,
        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substr("text", acc["at"] + 1)),
    )
    new_text = F.when(F.size("spans") > 0, redacted).otherwise(F.col("text"))
    return found.select("row", new_text.alias("new")).select(
        *[F.col("new").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in texts.columns]
    )


def span_digests(texts: DataFrame) -> DataFrame:
    """``doc_id``, the number of spans of each base kind, a digest of the base spans, and all spans."""
    found = find_spans(texts.select("doc_id", "text")).select("row.doc_id", "spans")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*[k.name for k in BASE_KINDS]))
    return found.select(
        "doc_id",
        *[number(k.name) for k in BASE_KINDS],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of ``folder``."""
    return span_digests(spark.read.parquet(f"{folder}/documents.parquet"))
