"""Repaired conversations against a search of all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

from aerowx.llm.conversation_repair import audit_conversations, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, faults string, letter string"


def _search(rows: list[tuple[str, bool, bool]]) -> tuple[int, str, tuple]:
    """Cheapest edits of (role, must go, cut short) by trying everything, up to two inserted turns in a row."""

    @cache
    def best(at: int, made: str, inserted: int) -> tuple[int, str, tuple]:
        found = [(0, "", ())] if at == len(rows) and made in ("", "a") else []
        due = "assistant" if made == "u" else "user"

        def then(edit, cost, step, role, text=None):
            rest = best(at + step, role[0] if role else made, inserted + 1 if edit == "I" else 0)
            found.append((cost + rest[0], edit + rest[1], ((role, text), *rest[2]) if role else rest[2]))

        if inserted < 2:
            then("I", 3, 0, due)
        if at < len(rows):
            role, gone, cut = rows[at]
            then("D", 4, 1, "")
            if not gone:
                then("R", 3 + 3 * cut, 1, due, at)
                if role[:1] == due[0] or role[:1] == "s" and made == "":
                    then("K", 3 * cut, 1, role, at)
        return min(found, key=lambda f: f[:2], default=(10**9, "", ()))

    return best(0, "", 0)


def _expected(turns: list[tuple]) -> tuple:
    rows = sorted(((t is not None, t or 0), r or " ", x or " ") if x != "" else ((t is not None, t or 0), r or " ", "") for _, t, r, x in turns)
    numbers, seen, judged, faults = [t[1] for t, _, _ in rows if t[0]], set(), [], []
    for _, role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
        judged.append((role, faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, edits, kept = _search(judged)
    said = "\n".join(f"{role}:{'' if at is None else rows[at][2]}" for role, at in kept)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256(said.encode()).hexdigest()


def _turns() -> list[tuple]:
    draw = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!  \n", "So", " \t", "", None, "What?", "a\nb. ", "Well.", "Ah!"]
    out = []
    for conv in [None, *range(120)]:
        for k in range(draw.randrange(1, 9)):
            role = draw.choice(roles) if draw.random() < 0.3 else roles[k % 2]
            out.append((conv, draw.choice([k, k, k, None, k + 2, -3]), role, draw.choice(texts)))
    return out


def test_equal_to_a_search_of_all_edits(spark):
    turns = _turns()
    given = spark.createDataFrame([(*t, "x", "y", "z") for t in turns], SCHEMA)
    named = spark.createDataFrame([(500,), (None,), *((i,) for i in range(120))], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in audit_conversations(given, named).collect()}
    for conv in [None, *range(120)]:
        assert found[conv] == _expected([t for t in turns if t[0] == conv]), conv
    assert found[500] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(found) == 122
    said = {}
    for r in sorted(repair_conversations(given).collect(), key=lambda r: r["turn"]):
        said.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert all(hashlib.sha256("\n".join(said.get(c, [])).encode()).hexdigest() == found[c][-1] for c in found)
    assert all(re.fullmatch("(s?(ua)+)?", "".join(t[0] for t in lines)) for lines in said.values())


def test_all_short_conversations():
    roles = {"s": "system", "u": "user", "a": "assistant", "-": "tool"}
    for size in range(5):
        for letters in itertools.product("suaSUA-+D", repeat=size):
            rows = [(roles.get(x.lower(), "tool"), x == "D", x in "SUA+") for x in letters]
            assert cheapest_edits("".join(letters)) == _search(rows)[:2], letters


def test_long_conversation_and_no_rows(spark):
    long = [(1, k, ("user", "assistant")[k % 2], f"{k} " * 50 + ".") for k in range(20_000)]
    given = spark.createDataFrame([(*t, "x", "y", "z") for t in [*long, (1, 30_000, "user", "x" * 3_000_000)]], SCHEMA)
    row = audit_conversations(given).first()
    assert (row["gaps"], row["truncated"], row["cost"], row["audit"]) == (10_000, 1, 4, "K" * 20_000 + "D")
    assert audit_conversations(given.limit(0), given.limit(0)).collect() == []
    assert repair_conversations(given.limit(0)).collect() == []
