"""Conversations as training text, with a loss flag for every stretch of it.

A ``ChatTemplate`` declares the marks around a turn, the roles whose text is
learned, and the turn orders that are allowed, as the transitions of a
finite-state machine over roles. Everything runs as column expressions.

A turn becomes ``<|im_start|>role\\n`` + text + ``<|im_end|>\\n``. Texts may hold the
marks themselves; they are escaped by a backslash after the ``<`` of each ``<|``
(one more where some are there already), which ``read_turns`` takes away again.

Defined results for odd input: a null text or role counts as empty; turns come in
the order of ``turn``, then role, then text, nulls first, and repeated rows stay;
rows without a ``conv_id`` form one conversation; a conversation whose roles break
the order is formatted all the same, with ``order_ok`` false. Other columns of the
input are not used. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, learned roles, and allowed turn orders.

    ``turn_open`` and ``turn_close`` must start with ``<|``. ``transitions`` holds
    (state, role, next state); a conversation is in order if its roles lead from
    ``start`` to one of the ``final`` states.
    """

    turn_open: str = "<|im_start|>"
    turn_close: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    final: tuple[str, ...] = ("answered",)
    transitions: tuple[tuple[str, str, str], ...] = (
        ("start", "system", "instructed"),
        ("start", "user", "asked"),
        ("instructed", "user", "asked"),
        ("asked", "assistant", "answered"),
        ("answered", "user", "asked"),
    )


CHATML = ChatTemplate()


def escape_text(text: Column) -> Column:
    """Put one more backslash between the ``<`` and ``|`` of every mark-like string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    """Undo ``escape_text``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on one line: percent-encode line ends, ``<`` and ``%``."""
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for char, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    """The state that the roles of ``turns`` lead to, or null once no transition fits."""
    steps = F.create_map(
        *[F.lit(x) for state, role, after in template.transitions for x in (f"{state}\n{role}", after)]
    )
    return F.aggregate(
        turns,
        F.lit(template.start),
        lambda state, turn: F.try_element_at(steps, F.concat(state, F.lit("\n"), turn["role"])),
    )


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``segments``, ``order_ok``.

    ``segments`` (text, loss) split ``formatted`` into stretches with one loss flag
    each; only texts of ``loss_roles`` carry it. A conversation is one value of the
    result, so its turns are gathered into one row.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    gathered = conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.turn_open), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
                segment(escape_text(t["text"]), t["role"].isin(*template.loss_roles)),
                segment(F.lit(template.turn_close), F.lit(False)),
            ),
        )
    )
    state = _final_state(F.col("turns"), template)
    return gathered.select(
        "conv_id",
        segments.alias("segments"),
        F.coalesce(state.isin(*template.final), F.lit(False)).alias("order_ok"),
    ).select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments",
        "order_ok",
    )


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    parts = F.split(formatted, re.escape(template.turn_close), -1)
    bodies = F.transform(
        F.slice(parts, 1, F.size(parts) - 1), lambda p: F.substr(p, F.lit(len(template.turn_open) + 1))
    )

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            _unescape_role(role).alias("role"), unescape_text(F.substr(body, F.length(role) + 2)).alias("text")
        )

    return F.transform(bodies, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape_text(s["text"])), "")


def conversation_digests(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format conversations and read them back: counts and digests per ``conv_id``.

    The digests cover what a reader of the output gets: role, line end, text, line
    end of each turn, and the learned text.
    """
    read = format_conversations(conversations, template).select(
        "conv_id",
        "order_ok",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "order_ok",
    )
