"""Cheapest repair of conversations whose turns are missing, repeated, blank, cut short or out of order.

A sound conversation is empty, or has an optional system turn and then one or more
pairs of a user's and an assistant's turn; roles are told by their first letter.
Repair keeps a turn (K), gives it the role that is due (R), deletes it (D) or
inserts an empty turn of the role that is due (I).  Blank and repeated turns must
go; a turn cut short costs extra unless it goes.

Edits are arcs of a lattice of turns and states, and a repair is a shortest path
through it.  An auction finds it: every node has a price, a path grows along arcs
that its prices make cheapest, and shrinks where a price must rise first.  Origins
are taken from the last turn to the first, so each finds the prices behind it
settled.  Then every arc that costs what prices say lies on a cheapest repair, and
following the least letter among them gives the first in alphabetical order.

Turns are shuffled by conversation and sorted, and their texts pass a task as a
stream.  What a task holds grows by some 100 bytes for each turn of its longest
conversation, whose edits are one value of the result.

Turns are taken by turn (missing first), role and text.  Missing roles and texts
count as one space.  Rows without a conversation id form one conversation.  An
empty table gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: States: nothing yet, and after a turn of the system, the user or the assistant.
START, AFTER = 0, {"s": 1, "u": 2, "a": 3}
#: The role that is due in each state.
DUE = ("user", "user", "assistant", "user")
WHITE = r"\x20\x09-\x0D"
#: Rows, and characters, of one batch of results.
ROWS, CHARACTERS = 4096, 1 << 24
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, its faults, the cost and edits of its repair, and the repaired text's hash.

    ``turns`` has conv_id, turn, role and text.  Faults are the turns missing
    between the first and the last (gaps), blank, duplicate and truncated turns
    (each counted once, in this order) and neighbours whose roles may not follow
    each other (illegal).  Conversations that only ``conversations`` names are
    empty.
    """
    found = _in_order(turns).mapInArrow(_audits, f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, cost long, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    blank = {c: F.lit(0) for c in (*COUNTS, "cost")} | {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    named = conversations.select(F.col("conv_id").cast("long").alias("named")).distinct()
    both = named.join(found, F.col("named").eqNullSafe(F.col("conv_id")), "left")
    return both.select(F.col("named").alias("conv_id"), *(F.coalesce(c, other).alias(c) for c, other in blank.items()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, turn (from 0), role, text and edit (K, R or I)."""
    return _in_order(turns).mapInArrow(_repaired, "conv_id long, turn long, role string, text string, edit string")


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns sorted by conversation and place; at place 0 stand a conversation's faults, and a letter for each turn as its text."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(by_turn).cast("long"))
    initial, seen = F.substring("role", 1, 1), F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    blank = ~F.col("text").rlike(f"[^{WHITE}]")
    fault = F.when(blank, "blank").when(seen > 1, "duplicate").when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated")
    pair = F.concat(F.lag(initial).over(by_turn), initial)
    judged = placed.select(
        "conv_id", "turn", "place", fault.alias("fault"), initial.alias("initial"), (~pair.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(by_turn))).alias("new"),
    )
    faults = [F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)) - F.count_if("new"), *(F.count_if(F.col("fault") == f) for f in COUNTS[1:4]), F.count_if("illegal")]
    letters = F.sort_array(F.collect_list(F.struct("place", _letter("fault", "initial").alias("letter"))))
    heads = judged.groupBy("conv_id").agg(F.array(*faults).alias("faults"), F.array_join(letters["letter"], "").alias("text"))
    body = placed.select("conv_id", "place", "role", "text", F.lit(None).cast("array<long>").alias("faults"))
    return heads.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), "text", "faults").union(body).repartition("conv_id").sortWithinPartitions("conv_id", "place")


def _letter(fault: str, initial: str) -> Column:
    """A turn as the lattice sees it: D must go; s, u, a or - is its role, in upper case (or +) if it is cut short."""
    role, cut = F.when(F.col(initial).isin(*AFTER), F.col(initial)).otherwise("-"), F.col(fault) == "truncated"
    return F.when(F.col(fault).isin("blank", "duplicate"), "D").when(cut, F.translate(F.upper(role), "-", "+")).otherwise(role)


def _arcs(letters: str, node: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next node of all that may happen at a node, in order of their letters; node 4 * turn + state."""
    turn, state = divmod(node, 4)
    due = AFTER[DUE[state][0]]
    if turn == len(letters):
        if state in (START, AFTER["a"]):
            yield "", 0, 4 * turn + 4
        yield "I", INSERT, 4 * turn + due
        return
    letter = letters[turn]
    yield "D", DELETE, node + 4
    yield "I", INSERT, 4 * turn + due
    if letter != "D":
        extra = CUT_SHORT if letter in "SUA+" else 0
        kept = AFTER.get(letter.lower())
        if kept == due or kept == AFTER["s"] and state == START:
            yield "K", extra, 4 * turn + 4 + kept
        yield "R", RELABEL + extra, 4 * turn + 4 + due


@lru_cache(1 << 14)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several, the first in alphabetical order."""
    end = 4 * len(letters) + 4
    price = array("q", bytes(8 * (end + 1)))
    for origin in range(end - 1, -1, -1):
        path = [origin]
        while path[-1] <= origin:
            node = path[-1]
            cost, after = min((cost + price[after], after) for _, cost, after in _arcs(letters, node))
            if price[node] < cost:
                price[node] = cost
                path = path[:-1] or path
            else:
                path.append(after)
    node, edits = 0, []
    while node != end:
        edit, node = next((e, after) for e, cost, after in _arcs(letters, node) if price[node] == cost + price[after])
        edits.append(edit)
    return price[0], "".join(edits)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, tuple | None, tuple | None]]:
    """For each conversation its id with faults, cost and edits, then its id with each repaired turn (role, text, edit)."""
    conversation, edits, at, state = None, "", 0, START
    for batch in batches:
        for conv_id, place, role, text, faults in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            while edits[at : at + 1] == "I":  # before this turn, or at the end of the conversation before it
                yield conversation, None, (DUE[state], "", "I")
                state, at = AFTER[DUE[state][0]], at + 1
            if place == 0:
                cost, edits = cheapest_edits(text)
                conversation, at, state = conv_id, 0, START
                yield conv_id, (*faults, cost, edits), None
                continue
            edit, at = edits[at], at + 1
            if edit != "D":
                role = role if edit == "K" else DUE[state]
                state = AFTER[role[0]]
                yield conv_id, None, (role, text, edit)
    for edit in edits[at:]:
        yield conversation, None, (DUE[state], "", edit)
        state = AFTER[DUE[state][0]]


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, rows, head, digest, joint = ["conv_id", *COUNTS, "cost", "audit", "repaired_sha256"], [], None, hashlib.sha256(), ""
    for conv_id, about, turn in _edited(batches):
        if turn:
            digest.update(f"{joint}{turn[0]}:{turn[1]}".encode())
            joint = "\n"
            continue
        if head:
            rows.append((*head, digest.hexdigest()))
        head, digest, joint = (conv_id, *about), hashlib.sha256(), ""
        if len(rows) == ROWS:
            yield _batch(rows, names)
            rows = []
    if head:
        yield _batch([*rows, (*head, digest.hexdigest())], names)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, rows, size, place = ["conv_id", "turn", "role", "text", "edit"], [], 0, 0
    for conv_id, about, turn in _edited(batches):
        if about:
            place = 0
            continue
        rows.append((conv_id, place, *turn))
        place, size = place + 1, size + len(turn[1])
        if len(rows) == ROWS or size > CHARACTERS:
            yield _batch(rows, names)
            rows, size = [], 0
    if rows:
        yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows with whole numbers and texts; only the id may be missing."""
    columns = [pa.array(c, pa.string() if isinstance(c[0], str) else pa.int64()) for c in zip(*rows, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=names)
