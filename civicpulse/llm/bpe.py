"""Byte-pair encoding and decoding of whole texts.

Each piece of a text has a segment tree over the ranks of its adjacent pairs. The root names the
leftmost pair of the lowest rank; merging it changes three leaves, and their ancestors follow. Trees of
many pieces are worked through side by side in numpy, one merge of each at a time.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.wordwise import Encoded, TextEncoder

_NONE = np.iinfo(np.int64).max
_PLACE_BITS = 24
#: Leaves of all trees that are built side by side.
_LEAVES = 1 << 17


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairs:
    """Vocabulary and merges of a byte-level tokenizer whose words end in a suffix."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        self.last = np.array([vocabulary[c + end] for c in characters], dtype=np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        names = vocabulary | {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.tokens = [""] * (max(names.values()) + 1)
        for token, number in names.items():
            self.tokens[number] = token

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where the pair can't be merged (an id of -1 marks an end)."""
        pair = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self._keys, pair), len(self._keys) - 1)
        return np.where((self._keys[at] == pair) & (left >= 0) & (right >= 0), self._ranks[at], -1)

    def encode(self, pieces: list[str]) -> Encoded:
        """All ids in one array, and the number of ids of each piece."""
        data = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        sizes = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        order, parts, counts = np.argsort(sizes, kind="stable"), [], np.zeros(len(data), dtype=np.int64)
        for size in np.unique(sizes).tolist():
            group = order[sizes[order] == size]
            step = max(1, _LEAVES // size)
            for chosen in (group[i : i + step] for i in range(0, len(group), step)):
                ids, counts[chosen] = self._merge_all([data[i] for i in chosen.tolist()], lengths[chosen], size)
                parts.append(ids)
        # from the order of sizes back to the order given
        ids, ends = np.concatenate(parts), np.cumsum(counts[order])
        begin = np.zeros(len(data), dtype=np.int64)
        begin[order] = ends - counts[order]
        to = np.cumsum(counts)
        return ids[np.repeat(begin - (to - counts), counts) + np.arange(len(ids))], counts

    def _merge_all(self, data: list[bytes], lengths: np.ndarray, size: int) -> Encoded:
        count, place = len(data), np.arange(size)
        filled = place < lengths[:, None]
        ids = np.full((count, size + 2), -1, dtype=np.int64)  # two more places, for neighbours that are missing
        ids[:, :size][filled] = self.inner[np.frombuffer(b"".join(data), dtype=np.uint8)]
        rows = np.arange(count)
        ids[rows, lengths - 1] = self.last[[d[-1] for d in data]]
        after = np.broadcast_to(np.append(place + 1, [size, size]), (count, size + 2)).copy()
        before = np.broadcast_to(np.append(place - 1, [size, size]), (count, size + 2)).copy()
        before[:, 0] = size + 1

        tree = np.full((count, 2 * size), _NONE, dtype=np.int64)
        ranks = self._rank(ids[:, :size], ids[:, 1 : size + 1])
        tree[:, size:] = np.where(ranks >= 0, ranks << _PLACE_BITS | place, _NONE)
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def update(rows: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
            node = at + size
            tree[rows, node] = values
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def leaf(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank = self._rank(ids[rows, at], ids[rows, after[rows, at]])
            return np.where(rank >= 0, rank << _PLACE_BITS | at, _NONE)

        rows = rows[tree[:, 1] != _NONE]
        while len(rows):
            best = tree[rows, 1]
            at = best & ((1 << _PLACE_BITS) - 1)
            gone = after[rows, at]
            ids[rows, at] = self._merged[best >> _PLACE_BITS]
            ids[rows, gone] = -1
            beyond = after[rows, gone]
            after[rows, at] = beyond
            before[rows, beyond] = at
            update(rows, gone, np.full(len(rows), _NONE))
            update(rows, at, leaf(rows, at))
            left = before[rows, at]
            has_left = left < size
            if has_left.any():
                update(rows[has_left], left[has_left], leaf(rows[has_left], left[has_left]))
            rows = rows[tree[rows, 1] != _NONE]
        kept = ids[:, :size] >= 0
        return ids[:, :size][kept].astype(np.uint32), kept.sum(axis=1)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings with a space between them, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _coder(tokenizer_json: str) -> tuple[TextEncoder, BytePairs]:
    """One encoder for a process, which keeps its memory from batch to batch."""
    pairs = BytePairs(tokenizer_json)
    return TextEncoder(tokenizer_json, pairs.encode), pairs


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("ids", pa.large_binary()), ("decoded", pa.large_string()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", *, keep: bool = False) -> DataFrame:
    """Token ids of whole texts and the text that they decode to.

    Returns one row per input row: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256. With `keep` also ids (those bytes) and decoded. The file of the
    tokenizer is read on the driver and sent to the tasks.

    A null or empty text has no tokens. Repeated rows and missing ids are kept as they are; other columns
    are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = _SCHEMA.names if keep else [n for n in _SCHEMA.names if n not in ("ids", "decoded")]

    def work(batches):
        encoder, pairs = _coder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder([t or "" for t in part.column("text").to_pylist()])
                raw = [x.astype("<u4").tobytes() for x in ids]
                decoded = [pairs.decode(x) for x in ids]
                columns = {
                    "doc_id": part.column("id"), "ids": raw, "decoded": decoded, "n_tokens": [len(x) for x in ids],
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in raw], "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded],
                }
                yield pa.RecordBatch.from_arrays([pa.array(columns[n], _SCHEMA.field(n).type) if n != "doc_id" else columns[n] for n in names], names)

    kinds = {"doc_id": "long", "n_tokens": "long", "ids": "binary"}
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(work, ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names))
