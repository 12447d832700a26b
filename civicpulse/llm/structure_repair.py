"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation may begin with a system turn and goes on with pairs of a user and an assistant turn. The
cheapest edits that lead there come from a dynamic program over a conversation's turns. Its backward pass keeps
cost vectors only at every square-root-th turn; walking forward, each block's vectors are computed again, and the
edit that comes first in ASCII order is taken wherever several are on a cheapest path.

The program sees one character for each turn. Texts are shuffled once and stream past the finished edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELABEL_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 2, 3, 2, 1
_NEVER = 1 << 40

#: What may follow: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: State after a new user or assistant turn.
_SPOKEN = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_END = (0, _NEVER, INSERT_COST, 0)


def _edits(turn: str) -> list[list[tuple[str, int, int]]]:
    """For each state, what can be done with a turn: (edit, its cost, next state), in ASCII order.

    A turn is `s`, `u`, `a` or `o` for its role, in upper case if it is cut off, or `x` if it has to go.
    """
    found = []
    for state in range(4):
        options = [("D", DELETE_COST, state)]
        if turn != "x":
            extra = CUT_OFF_COST if turn.isupper() else 0
            if (state, turn.lower()) in _KEPT:
                options.append(("K", extra, _KEPT[state, turn.lower()]))
            options.append(("R", RELABEL_COST + extra, _SPOKEN[state]))
        found.append(options)
    return found


_OPTIONS = {turn: _edits(turn) for turn in "suaoSUAOx"}


def _with_inserts(own: list[int]) -> tuple[int, ...]:
    user, assistant = min(own[_USER], own[_ASSISTANT] + INSERT_COST), min(own[_ASSISTANT], own[_USER] + INSERT_COST)
    return min(own[_START], user + INSERT_COST), min(own[_SYSTEM], user + INSERT_COST), user, assistant


def _before(turn: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state before a turn, given those after it."""
    return _with_inserts([min(cost + costs[to] for _, cost, to in options) for options in _OPTIONS[turn]])


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, the ASCII-least of several.

    K keeps a turn, R gives it the role that is due, D deletes it, and I inserts an empty one.
    """
    size, block = len(turns), max(1, isqrt(len(turns)))
    end = _with_inserts([0, _NEVER, _NEVER, 0])
    costs, checkpoints = end, {size: end}
    for at in range(size - 1, -1, -1):
        costs = _before(turns[at], costs)
        if at % block == 0:
            checkpoints[at] = costs
    total, state, letters = costs[_START], _START, []
    for begin in range(0, size, block):
        stop = min(begin + block, size)
        after = [checkpoints[stop]]
        for at in range(stop - 1, begin, -1):
            after.append(_before(turns[at], after[-1]))
        here = checkpoints[begin]
        for turn in turns[begin:stop]:
            following = after.pop()
            while True:
                letter, to = next(
                    ((letter, to) for letter, cost, to in _by_letter(turn, state) if cost + (here if letter == "I" else following)[to] == here[state])
                )
                letters.append(letter)
                state = to
                if letter != "I":
                    break
            here = following
    while end[state]:
        letters.append("I")
        state = _SPOKEN[state]
    return total, "".join(letters)


def _by_letter(turn: str, state: int) -> list[tuple[str, int, int]]:
    return _CHOICES[turn][state]


_CHOICES = {turn: [sorted([*options, ("I", INSERT_COST, _SPOKEN[state])]) for state, options in enumerate(by_state)] for turn, by_state in _OPTIONS.items()}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each conversation from its string of turns."""
    for batch in batches:
        found = [cheapest_edits(turns) for turns in batch["turns"].to_pylist()]
        yield pa.record_batch({
            **{name: batch[name] for name in batch.schema.names if name != "turns"},
            "cost": pa.array([cost for cost, _ in found], pa.int64()),
            "audit": pa.array([edits for _, edits in found], pa.string()),
        })


class _Repaired:
    """Applies the edits of one conversation to its turns as they come, and digests the result."""

    def __init__(self, audit: str):
        self._audit, self._at, self._state = audit, 0, _START
        self._digest, self._empty = hashlib.sha256(), True

    def _write(self, role: str, text: str) -> None:
        self._digest.update(f"{'' if self._empty else chr(10)}{role}:{text}".encode())
        self._empty = False

    def _inserts(self) -> None:
        while self._audit[self._at : self._at + 1] == "I":
            self._at += 1
            self._state = _SPOKEN[self._state]
            self._write(_ROLES[self._state], "")

    def turn(self, role: str, text: str) -> None:
        self._inserts()
        edit = self._audit[self._at]
        self._at += 1
        if edit == "K":
            self._state = _KEPT[self._state, role[0]]
            self._write(role, text)
        elif edit == "R":
            self._state = _SPOKEN[self._state]
            self._write(_ROLES[self._state], text)

    def sha256(self) -> str:
        self._inserts()
        return self._digest.hexdigest()


def _digest_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's figures come first, then its turns in order; returns the figures with the digest."""
    figures, repaired = None, None
    for batch in batches:
        names = [n for n in batch.schema.names if n not in ("turn", "role", "key", "text")]
        done = []
        audits, roles, texts = (batch[n].to_pylist() for n in ("audit", "role", "text"))
        for row, audit in enumerate(audits):
            if audit is None:
                repaired.turn(roles[row], texts[row])
                continue
            if repaired:
                done.append((figures, repaired.sha256()))
            figures, repaired = batch.slice(row, 1).select(names), _Repaired(audit)
        if done:
            yield _finished(done)
    if repaired:
        yield _finished([(figures, repaired.sha256())])


def _finished(done: list[tuple[pa.RecordBatch, str]]) -> pa.RecordBatch:
    rows = pa.Table.from_batches([row for row, _ in done]).combine_chunks()
    return rows.append_column("repaired_sha256", pa.array([digest for _, digest in done])).to_batches()[0]


def _faults(turns: DataFrame) -> DataFrame:
    """One narrow row per turn: its order, role initial and first fault."""
    words = r"[^\x20\x09-\x0D]"
    own = turns.select(
        "conv_id", "turn", "role", "key", F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(words)).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"),
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "key")
    same = Window.partitionBy("conv_id", "role", "key").orderBy("turn")
    fault = F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate").when(F.col("open"), "truncated")
    return own.withColumn("fault", fault).withColumns({"place": F.row_number().over(ordered), "previous": F.lag("initial").over(ordered)})


def _letter() -> Column:
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): its faults, the cheapest repair and what that leaves.

    Returns conv_id; gaps, the missing numbers between the smallest and largest turn; blank, duplicate and truncated,
    the turns of which that is the first fault (no visible character; role and text seen earlier; last visible
    character not one of `.!?`); illegal, the neighbours whose role initials are not su, ua or au; cost and audit, see
    `cheapest_edits`; and repaired_sha256, of the repaired turns as `role:text` lines.

    Turns are ordered by `turn`, null first, then by role and by the text's digest. A null role or text counts as
    empty, so a turn without text is blank. `conversations` may add ids without any turn; they have zeros, an empty
    audit and the digest of nothing. Rows without a conv_id are left out, further columns are ignored. One task holds
    one character per turn of a conversation for the edits, and never more than one batch of its texts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.unhex(F.md5(text.cast("binary"))).alias("key"), text.alias("text"),
    )
    rows = _faults(turns)
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    pair = F.concat("previous", "initial")
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", _letter().alias("letter"))))), lambda t: t["letter"]), "").alias("turns"),
    )
    figures = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    stream = found.mapInArrow(_repair, figures).unionByName(turns, allowMissingColumns=True)
    stream = stream.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "key")
    return stream.mapInArrow(_digest_repaired, figures + ", repaired_sha256 string")
