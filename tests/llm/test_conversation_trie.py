from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from civicpulse.llm.conversation_trie import DoubleArrayTrie, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def expected(rows: list[tuple], ids: list[int]) -> list[tuple]:
    """All nodes by listing every beginning of every conversation."""
    turns: dict = {i: [] for i in ids}
    for conv_id, _, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(conv_id, []).append((role or "", text or ""))
    members, below = defaultdict(list), defaultdict(list)
    for conv_id in sorted(turns):
        for depth in range(len(turns[conv_id]) + 1):
            members[tuple(turns[conv_id][:depth])].append(conv_id)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    parents = {node[:-1] for node in members if node}
    found = []
    for node, inside in members.items():
        ends = ",".join(str(i) for i in inside if len(turns[i]) == len(node))
        found.append((
            inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), sum(len(n) == len(node) + 1 for n in below[node]),
            sum(n not in parents for n in below[node]), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def made_up_rows() -> tuple[list[tuple], list[int]]:
    """Invented conversations over few texts, so that many share their beginnings; a third are copies of one."""
    rng = random.Random(3)
    rows = []
    for conv_id in range(300):
        if conv_id % 3 == 0:
            said = ["hi", "ho", "bye"]
        else:
            said = [rng.choice(["hi", "ho", "bye", "", None, "é\U0001f600", f"only {conv_id}"]) for _ in range(rng.choice([0, 1, 2, 3, 5, 40]))]
        rows += [(conv_id, turn or None, rng.choice(["user", None]) if turn == 7 else "user", text, "x") for turn, text in enumerate(said)]
    rows += [(301, 1, "user", "again", None)] * 3 + [(None, 1, "user", "no conversation", None), (302, 0, "user", "long " * 50_000, None)]
    return rows, [*range(310), -5]


@pytest.mark.parametrize("shard_items", [1, 1 << 18])
def test_nodes_equal_those_of_listed_beginnings(spark, shard_items):
    rows, ids = made_up_rows()
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7", "spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, value in settings.items():
        spark.conf.set(k, value)
    try:
        turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
        got = prefix_trie(turns, spark.createDataFrame([(i,) for i in [*ids, 1, None]], "conv_id long"), shard_items).collect()
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)
    assert sorted(map(tuple, got), key=str) == expected(rows, ids)


def test_no_conversations_have_no_nodes_and_one_without_turns_has_a_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).collect() == []
    only = prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert list(map(tuple, only)) == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]


def test_double_array_keeps_all_transitions_apart_and_stays_small():
    rng = np.random.default_rng(1)
    trie, known = DoubleArrayTrie(4), {}
    states = np.zeros(1, dtype=np.int64)
    for _ in range(12):
        pairs = np.unique(np.concatenate([states * 5000 + rng.integers(0, 5000, len(states)), rng.choice(states, 400) * 5000 + rng.integers(0, 5000, 400)]))
        slots = trie.add(pairs // 5000, pairs % 5000)
        assert not set(slots.tolist()) & set(known.values())
        known |= {pair: slot for pair, slot in zip(pairs.tolist(), slots.tolist())}
        states = slots
    pairs = np.array(list(known))
    assert (trie.step(pairs // 5000, pairs % 5000) == np.array(list(known.values()))).all()
    assert trie.top < 3 * len(known) + 4 * 5000
    with pytest.raises(KeyError):
        trie.step(states[-1:], np.array([1]))
