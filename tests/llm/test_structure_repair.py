from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from civicpulse.llm.structure_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
_GAPS = ["", "u", "a", "ua", "au"]


def every_repair(turns: str) -> tuple[int, str]:
    """The best of all repairs with at most two new turns at a place."""
    best = (1 << 30, "")
    for edits in product("DKua", repeat=len(turns)):
        cost = sum({"D": 3, "K": 0}.get(e, 2) + (e != "D" and t.isupper()) for e, t in zip(edits, turns))
        if cost > best[0] or any(t == "x" and e != "D" for e, t in zip(edits, turns)):
            continue
        for gaps in product(_GAPS, repeat=len(turns) + 1):
            roles, audit = gaps[0], "I" * len(gaps[0])
            for edit, turn, gap in zip(edits, turns, gaps[1:]):
                roles += {"D": "", "K": turn.lower()}.get(edit, edit) + gap
                audit += (edit if edit in "DK" else "R") + "I" * len(gap)
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost + 2 * sum(map(len, gaps)), audit))
    return best


def test_edits_are_the_first_of_the_cheapest():
    for size in range(4):
        for turns in product("suaoUAx" if size < 3 else "suaAx", repeat=size):
            assert cheapest_edits("".join(turns)) == every_repair("".join(turns)), turns


def test_long_conversations_cost_what_their_parts_cost():
    assert cheapest_edits("s" + "ua" * 5000) == (0, "K" * 10001)
    cost, audit = cheapest_edits("uax" * 3000)
    assert (cost, audit) == (9000, "KKD" * 3000)


def expected(turns: list[tuple]) -> tuple:
    """Faults of one conversation and the digest of its repair, by rereading all earlier turns."""
    faults, codes, seen = [], "", set()
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        letter = role[0] if role[:1] in ("s", "u", "a") and role else "o"
        codes += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit = cheapest_edits(codes)
    length = sum(e != "D" for e in audit)
    roles = ["user", "assistant"] * (length // 2)
    if length % 2:
        roles = ["system", *roles]
    lines, left = [], iter(turns)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            due = roles[len(lines)]
            lines.append(f"{role if edit == 'K' else due}:{text}")
    initials = [role[:1] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_conversations_equal_a_plain_repair(spark):
    """Invented turns with nulls, repeats, missing numbers, unknown roles and one very long conversation."""
    rng = random.Random(5)
    rows = []
    for conv_id in range(120):
        for turn in range(rng.choice([1, 2, 5, 9]) if conv_id else 4000):
            role = rng.choice(["user", "assistant", "system", "tool", "", None]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            text = rng.choice(["Yes.", "No! \n", "é\U0001f600", "", None, " \t", "a\nb?", "\x0c.\x1f", f"number {turn}.", f"cut {turn}"])
            if rng.random() > 0.1:
                rows.append((conv_id, turn if turn else rng.choice([None, 0]), role, text, "x"))
    rows += [(500, None, "user", "Only one.", None), (None, 1, "user", "No conversation.", None)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(turns, spark.createDataFrame([(i,) for i in [*range(120), 500, 501, None]], "conv_id long")).collect()}
    by_id: dict = {i: [] for i in [*range(120), 500, 501]}
    for conv_id, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        by_id[conv_id].append((turn, role or "", text or ""))
    assert got == {i: expected(t) for i, t in by_id.items()}
    assert got[501] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 1, "user", "Hello.", None), (1, 1, "user", "Hello.", None), (1, 2, "assistant", "Yes.", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in repair_conversations(turns).collect()] == [(1, *expected([(r[1], r[2], r[3]) for r in rows]))]
    assert repair_conversations(turns.limit(0)).collect() == []
