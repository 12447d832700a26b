"""Shared beginnings of conversations, as the nodes of a prefix tree.

Conversations become sequences of turn digests, are sorted by them and cut into shards of neighbours. Each shard is
packed into a double-array trie over its own dense turn numbers: turn `c` leads from state `s` to `BASE[s] + c`,
whose CHECK is `s`. Nodes that reach beyond their shard are few, as they lie on its first or last path; their
figures are sums over shards, so Spark merges them globally.

Texts never leave the first task that reads them. Copies of one conversation, and conversations with a common
beginning, spread over as many shards as they need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.session import ensure_checkpoint_dir, scratch_dir

_KEY_BYTES = 16
#: Turns and conversations of one shard; the batch that reaches it is added whole.
SHARD_ITEMS = 1 << 18
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_FREE = -1
#: Gaps that are tried for a state with several children before these go behind all others.
_TRIES = 1024

_FOUND = (
    "node binary, parent binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>"
)
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class DoubleArrayTrie:
    """BASE and CHECK arrays that grow level by level; state 0 is the root."""

    def __init__(self, size: int):
        self.base = np.zeros(size, dtype=np.int64)
        self.check = np.full(size, _FREE, dtype=np.int64)
        self.check[0] = 0
        self.top, self._low = 1, 1

    def _reserve(self, top: int) -> None:
        if top > len(self.check):
            more = max(top, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, _FREE, dtype=np.int64)])

    def _gaps(self, count: int) -> np.ndarray:
        """Some of the earliest free slots before the end."""
        while True:
            end = min(self.top, self._low + 2 * count + _TRIES)
            found = self._low + np.flatnonzero(self.check[self._low : end] == _FREE)[:count]
            if len(found) or end == self.top:
                return found
            self._low = end

    def _place(self, state: int, codes: np.ndarray) -> None:
        """Give a state its ascending codes: where the first fits an early gap and so do the others, or at the end."""
        self._reserve(self.top + int(codes[-1] - codes[0]) + 1)
        starts = self._gaps(_TRIES)
        for code in codes[1:]:
            starts = starts[self.check[starts + (code - codes[0])] == _FREE]
        start = int(starts[0]) if len(starts) else self.top
        slots = start + codes - codes[0]
        self.base[state] = start - codes[0]
        self.check[slots] = state
        self.top = max(self.top, int(slots[-1]) + 1)

    def add(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Add different (state, code) pairs in ascending order, all children of a state at once; returns their slots."""
        begins = np.flatnonzero(np.r_[True, states[1:] != states[:-1]])
        sizes = np.diff(np.r_[begins, len(states)])
        for begin, size in zip(begins[sizes > 1], sizes[sizes > 1]):
            self._place(int(states[begin]), codes[begin : begin + size])
        single = begins[sizes == 1]
        if len(single):  # these fit anywhere: the earliest gaps, then the end
            slots = self._gaps(len(single))
            rest = len(single) - len(slots)
            self._reserve(self.top + rest)
            slots = np.r_[slots, self.top + np.arange(rest)]
            self.base[states[single]] = slots - codes[single]
            self.check[slots] = states[single]
            self.top += rest
        return self.step(states, codes)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Follow one turn from each state; the transitions have to exist."""
        slots = self.base[states] + codes
        if (self.check[slots] != states).any():
            raise KeyError("no such transition")
        return slots


def _shard_nodes(ids: np.ndarray, offsets: np.ndarray, keys: np.ndarray, chars: np.ndarray, before: int, after: int) -> dict[str, list]:
    """The nodes of one shard of sorted conversations.

    `before` and `after` are the turns that its first and last conversation share with their neighbours in other
    shards, -1 where there is none. Nodes that reach over these borders get a digest of their path; their figures
    count only what begins in this shard.
    """
    lengths = np.diff(offsets)
    turns, first_at, codes = np.unique(keys, return_index=True, return_inverse=True)
    trie = DoubleArrayTrie(len(turns) + len(keys) + 2)
    ends = np.zeros(len(ids), dtype=np.int64)
    active, levels = np.flatnonzero(lengths > 0), []
    states = np.zeros(len(active), dtype=np.int64)
    edges = {0: [0], len(ids) - 1: [0]}
    while len(active):
        code = codes[offsets[active] + len(levels)]
        pairs = np.unique(states * len(turns) + code)
        levels.append(trie.add(pairs // len(turns), pairs % len(turns)))
        states = trie.step(states, code)
        ends[active] = states
        for row, at in ((0, 0), (len(ids) - 1, -1)):
            if active[at] == row and row in edges and len(edges[row]) == len(levels):
                edges[row].append(int(states[at]))
        going = lengths[active] > len(levels)
        active, states = active[going], states[going]

    size = trie.top
    parent, code = trie.check[:size], np.zeros(size, dtype=np.int64)
    nodes = np.concatenate([np.zeros(1, dtype=np.int64), *levels])
    depth = np.repeat(np.arange(len(levels) + 1), [1, *map(len, levels)])
    code[nodes[1:]] = nodes[1:] - trie.base[parent[nodes[1:]]]
    length = chars[first_at][code] if len(turns) else np.zeros(size, dtype=np.int64)
    length[0] = 0
    begun, goes_on = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    begun[edges[0][: before + 1]] = True
    goes_on[edges[len(ids) - 1][: after + 1]] = True

    members = np.bincount(ends, minlength=size)
    smallest = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(smallest, ends, ids)
    children, leaves, saved = (np.zeros(size, dtype=np.int64) for _ in range(3))
    childless = np.ones(size, dtype=bool)
    childless[parent[nodes[1:]]] = False
    for level in [*reversed(levels), np.zeros(1, dtype=np.int64)]:
        leaves[level] += childless[level] & ~goes_on[level]
        saved[level] += (members[level] - ~begun[level]) * length[level]
        if level[0]:
            above = parent[level]
            for values, of in ((members, members), (leaves, leaves), (saved, saved), (children, ~begun)):
                np.add.at(values, above, of[level])
            np.minimum.at(smallest, above, smallest[level])

    shared = begun | goes_on
    names = {}
    for row, reach in ((0, before), (len(ids) - 1, after)):
        path = hashlib.md5(usedforsecurity=False)
        for d, slot in enumerate(edges[row][: reach + 1]):
            if d:
                path.update(keys[offsets[row] + d - 1].ljust(_KEY_BYTES, b"\0"))
            names[slot] = path.digest()
    digests, lists = {}, {}
    cuts = np.flatnonzero(np.r_[True, ends[1:] != ends[:-1], True])
    for begin, end in zip(cuts[:-1], cuts[1:]):
        slot, group = int(ends[begin]), ids[begin:end].tolist()
        if slot in names:
            lists[slot] = group
        else:
            digests[slot] = hashlib.sha256(",".join(map(str, group)).encode()).hexdigest()
    above = parent[nodes]
    whole = ~shared[above] & (nodes > 0)
    return {
        "node": [names.get(n) for n in nodes.tolist()],
        "parent": [names.get(p) if n else None for n, p in zip(nodes.tolist(), above.tolist())],
        "parent_conv_id": pa.array(smallest[above], mask=~whole),
        "conv_id": smallest[nodes],
        "depth": depth,
        "n_convs": members[nodes],
        "n_children": children[nodes],
        "n_leaves": leaves[nodes],
        "saved_tokens": saved[nodes],
        "ends_sha256": [None if n in names else digests.get(n, _NO_ENDS) for n in nodes.tolist()],
        "ends": pa.array([lists.get(n) for n in nodes.tolist()], pa.list_(pa.int64())),
    }


def _shared_turns(one: bytes, other: bytes) -> int:
    a, b = (np.frombuffer(x, dtype=f"S{_KEY_BYTES}") for x in (one, other))
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held, items = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            items += batch.num_rows + len(batch["chars"].flatten())
        if items >= size:
            yield pa.Table.from_batches(held).combine_chunks()
            held, items = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _trie_nodes(borders: dict[int, tuple[int, int]], shard_items: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("node", pa.binary()), ("parent", pa.binary()), *((n, pa.int64()) for n in ("parent_conv_id", "conv_id", "depth", *_SUMS)),
            ("ends_sha256", pa.string()), ("ends", pa.list_(pa.int64())),
        ])
        shards = _shards(batches, shard_items)
        shard, before = next(shards, None), None
        while shard is not None:
            part, following = shard["part"][0].as_py(), next(shards, None)
            paths = shard["path"].chunk(0)
            before = borders[part][0] if before is None else before
            after = borders[part][1] if following is None else _shared_turns(paths[-1].as_py(), following["path"][0].as_py())
            chars = shard["chars"].chunk(0)
            keys = np.frombuffer(b"".join(paths.to_pylist()), dtype=f"S{_KEY_BYTES}")
            offsets = np.r_[0, np.cumsum([len(p) // _KEY_BYTES for p in paths.to_pylist()])].astype(np.int64)
            found = _shard_nodes(shard["conv_id"].to_numpy(), offsets, keys, chars.flatten().to_numpy().astype(np.int64), before, after)
            yield from pa.table(found, schema=schema).to_batches(max_chunksize=10_000)
            shard, before = following, after

    return run


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's sorted conversation ids; the ids stream through, only the running digest is held."""
    node, digest = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.record_batch({"node": pa.array([node], pa.binary()), "sha256": [digest.hexdigest()]})

    for batch in batches:
        for name, ids in zip(*_runs(batch)):
            if name != node:
                if node is not None:
                    yield done()
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
    if node is not None:
        yield done()


def _runs(batch: pa.RecordBatch) -> tuple[list[bytes], list[list[int]]]:
    names, ids = batch["node"].to_pylist(), batch["id"].to_pylist()
    cuts = [i for i in range(len(names)) if not i or names[i] != names[i - 1]]
    return [names[i] for i in cuts], [ids[i:j] for i, j in zip(cuts, [*cuts[1:], len(ids)])]


def _sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation in the order of its turns' digests: part, conv_id, path, chars."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn").isNotNull(), "turn", role.alias("role"), key.alias("key"), F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("item"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("item", F.lit(None).cast(rows.schema["item"].dataType)))
    items = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    paths = items.select("conv_id", F.unhex(F.array_join("items.key", "")).alias("path"), F.col("items.chars").alias("chars"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.withColumn("part", F.spark_partition_id())


def _borders(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns each partition's first and last conversation share with their neighbours outside; -1 for none."""
    ends = paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    following = F.lead("first").over(Window.orderBy("part"))
    turns = F.least(F.length("last"), F.length("next")) / _KEY_BYTES
    same = F.expr(f"transform(sequence(1, int(turns)), i -> substring(last, i * {_KEY_BYTES} - {_KEY_BYTES - 1}, {_KEY_BYTES}) = substring(next, i * {_KEY_BYTES} - {_KEY_BYTES - 1}, {_KEY_BYTES}))")
    differs = F.array_position(same, False)
    shared = F.when(F.col("next").isNull(), -1).when(F.col("turns") < 1, 0).when(differs == 0, F.col("turns")).otherwise(differs - 1)
    rows = ends.withColumn("next", following).withColumn("turns", turns).select("part", shared.cast("int").alias("shared")).orderBy("part").collect()
    return {row.part: (before, row.shared) for row, before in zip(rows, [-1, *(r.shared for r in rows)])}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_items: int = SHARD_ITEMS) -> DataFrame:
    """One row per distinct beginning of the conversations in (conv_id, turn, role, text).

    A node of depth d stands for the first d turns of its members; the root, of depth 0, has every conversation.
    Returns conv_id (the smallest member), depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (childless nodes at or below it), saved_tokens (characters that storing each node once saves, at or below it)
    and ends_sha256 (of the sorted ids of members that end here, joined by commas).

    Turns are ordered by `turn`, null first, then by role and by the text's digest; a null role or text counts as
    empty. Repeated rows are turns of their own. `conversations` may add ids without any turn. Rows without a
    conv_id are left out, further columns are ignored, and without conversations there are no nodes. One task holds
    the digests of a conversation's turns, never their texts. A shard has about `shard_items` turns and conversations.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    paths = _sorted_paths(turns, conversations).checkpoint()
    place = scratch_dir(spark, "trie-nodes")
    paths.mapInArrow(_trie_nodes(_borders(paths), shard_items), _FOUND).write.parquet(place)
    found = spark.read.schema(_FOUND).parquet(place)

    split = found.where("node IS NOT NULL")
    ids = split.select("node", F.explode("ends").alias("id")).repartition("node").sortWithinPartitions("node", "id")
    digests = ids.mapInArrow(_hash_ends, "node binary, sha256 string")
    merged = split.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), *(F.sum(c).alias(c) for c in _SUMS)
    )
    ended = merged.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("sha256", F.lit(_NO_ENDS)))
    nodes = found.where("node IS NULL").drop("node", "ends").unionByName(ended.drop("node", "sha256"), allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), *_SUMS, "ends_sha256"
    )
