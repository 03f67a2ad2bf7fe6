"""Conversations as training text with a loss mask, from a declarative template.

A template names how a turn opens and closes, which roles bear loss and which
role may follow which.  The output of a conversation is a list of text segments,
each with a loss flag.  A text can't fake a turn: wherever it holds ``<``, any
backslashes and ``|``, one more backslash is put in, and reading takes it out
again.  Roles are written percent-encoded, so they can't end a turn's first line.

Only Spark's own functions are used.  Turns of a conversation are ordered by
turn, then role, then text.  Missing texts and roles count as empty.  Turns in
an order that the template does not allow are formatted all the same; the column
``well_formed`` is false then.  Rows without a conversation id form one
conversation.  An empty table gives an empty result.  Other columns are not
read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written. ``follows`` lists, for each role, those that may come next; "" is the start."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    with_loss: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss), well_formed and state, the last role."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: _segments(t, template)))
    state = F.aggregate("turns", F.lit(""), lambda s, t: _next_state(s, t["role"], template))
    return turns.select("conv_id", pieces.alias("segments"), (state != "invalid").alias("well_formed"), state.alias("state"))


def _next_state(state: Column, role: Column, template: Template) -> Column:
    """The machine's next state: the role just read, or "invalid" for good."""
    allowed = F.lit(False)
    for before, after in template.follows.items():
        allowed = allowed | (state == before) & role.isin(*after)
    return F.when(allowed, role).otherwise("invalid")


def _segments(turn: Column, template: Template) -> Column:
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    opening = F.concat(F.lit(template.opening), F.url_encode(turn["role"]), F.lit(template.after_role))
    return F.array(piece(opening, F.lit(False)), piece(escape(turn["text"]), turn["role"].isin(*template.with_loss)), piece(F.lit(template.closing + template.after_turn), F.lit(False)))


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Columns conv_id, turns (role, text), loss_texts and formatted, read from formatted segments alone; well_formed is handed on."""
    quoted = "".join("\\" + c if not c.isalnum() and c != "_" and ord(c) > 32 else c for c in template.opening)
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    parts = formatted.select("conv_id", "segments", "well_formed", whole.alias("formatted"))
    cut = F.split("formatted", quoted)
    written = F.slice(cut, F.lit(2), F.size(cut) - 1)
    ending = len(template.closing + template.after_turn)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, template.after_role, 1)
        body = F.substring(part, F.length(head) + len(template.after_role) + 1, F.length(part) - F.length(head) - len(template.after_role) - ending)
        return F.struct(F.url_decode(head).alias("role"), unescape(body).alias("text"))

    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return parts.select("conv_id", F.transform(written, turn).alias("turns"), loss.alias("loss_texts"), "formatted", "well_formed")


def chat_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Sizes and hashes of every formatted conversation, as read back from its text, and whether its roles take turns as they should."""
    formatted = format_chats(conversations, template)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read_back(formatted, template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "well_formed",
    )
