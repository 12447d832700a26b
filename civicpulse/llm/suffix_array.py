"""Removal of repeated byte strings with suffix arrays.

Spans of text that may repeat meet by a shared anchor. There a suffix array finds the equal strings:
only suffixes smaller than their successors are sorted directly, the others are put in order by scanning
the buckets of first bytes, and common prefixes of neighbours show the repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicpulse.llm.arrays import SliceHasher, byte_values, pieces, text_bytes
from civicpulse.llm.repeats import (
    SPAN_SCHEMA,
    by_document,
    covered,
    identified,
    packed_texts,
    settle,
    single_windows,
    span_batches,
    spans_of,
    unpack,
)

#: Bytes of spans that one suffix array takes; anchors never share a span with another array.
ARRAY_BYTES = 1 << 18
#: Spans of an anchor that has more than this are cut again by longer anchors; where that leaves as many,
#: Spark compares their windows one by one.
CROWD = 1000
_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())]
)
_FOUND = pa.schema([("id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first `depth` bytes at least."""
    size = len(text)
    codes = np.frombuffer(text, dtype=np.uint8).astype(np.int16)
    follows = np.append(codes[1:], -1)
    changes = np.flatnonzero(codes != follows)
    run_end = changes[np.searchsorted(changes, np.arange(size))]
    rising = follows[run_end] > codes  # smaller than its successor

    direct = np.array(sorted(np.flatnonzero(rising).tolist(), key=lambda i: text[i : i + depth]), dtype=np.int64)
    direct_by_byte = np.split(direct, np.searchsorted(codes[direct], np.arange(1, 256)))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def hand_on(found: np.ndarray, byte: int) -> np.ndarray:
        """Put the falling predecessors into their buckets in this order; return those of this bucket."""
        before = found[found > 0] - 1
        before = before[~rising[before]]
        if not len(before):
            return before
        first = codes[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        here = before[:0]
        for part in np.split(before, cuts):
            if codes[part[0]] == byte:
                here = part
            else:
                induced[codes[part[0]]].append(part)
        return here

    hand_on(np.array([size]), -1)  # the last suffix has the empty one as its successor
    result = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        while len(wave):
            result.append(wave)
            wave = hand_on(wave, byte)
        if len(direct_by_byte[byte]):
            result.append(direct_by_byte[byte])
            hand_on(direct_by_byte[byte], byte)
    return np.concatenate(result) if result else direct


def shares_prefix(text: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """For each suffix but the first: whether its first `width` bytes are those of the one before."""
    left, right = order[:-1], order[1:]
    same = np.zeros(len(right), dtype=bool)
    alive = np.flatnonzero(np.maximum(left, right) + width <= len(text))
    if not len(alive):
        return same
    step = 8 if width >= 8 else 1
    values = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, step)).view(np.uint64 if step == 8 else np.uint8).ravel()
    for at in [*range(0, width - step, step), width - step]:
        alive = alive[values[left[alive] + at] == values[right[alive] + at]]
    same[alive] = True
    return same


def _spans(data: np.ndarray, offsets: np.ndarray, width: int, reach: int) -> tuple[np.ndarray, ...]:
    """Text index, start in the text, number of windows, anchor and content of all spans."""
    hashes = SliceHasher(byte_values()[data])
    grams = np.append(hashes.fixed(reach), np.full(min(reach - 1, len(data)), (1 << 64) - 1, dtype=np.uint64))
    doc, start, windows, anchor = spans_of(grams, grams, offsets, width, reach)
    return doc, start - offsets[doc], windows, anchor, hashes(start, start + windows + width - 1).view(np.int64)


def _find_spans(width: int):
    def find(batches):
        for batch in batches:
            ids, parts = batch.column("id").to_numpy(zero_copy_only=False), []
            for at, data, offsets in pieces(*text_bytes(batch.column("text"))):
                if len(data) >= width:
                    doc, start, windows, anchor, content = _spans(data, offsets, width, max(1, width // 6))
                    parts.append((anchor, content, ids[at + doc], start, windows))
            yield span_batches(parts)

    return find


def _split_spans(width: int):
    """The spans asked for, cut anew by anchors that reach over three quarters of a window."""

    def split(batches):
        for batch in batches:
            parts = []
            for id_, text, spans in zip(batch.column("id").to_pylist(), unpack(batch.column("packed")), batch.column("spans")):
                begin, count = (spans.values.field(k).to_numpy().astype(np.int64) for k in (1, 2))
                strings = [text[a:b] for a, b in zip(begin.tolist(), (begin + count + width - 1).tolist())]
                data, offsets = np.frombuffer(b"".join(strings), dtype=np.uint8), np.cumsum([0, *map(len, strings)])
                if len(data) >= width:
                    string, start, windows, anchor, content = _spans(data, offsets, width, max(1, width * 3 // 4))
                    parts.append((anchor, content, np.full(len(start), id_), begin[string] + start, windows))
            yield span_batches(parts)

    return split


def _take_strings(width: int):
    """The bytes of the spans asked for."""

    def take(batches):
        for batch in batches:
            rows = [
                (s["anchor"], id_, s["start"], text[s["start"] : s["start"] + s["windows"] + width - 1])
                for id_, text, spans in zip(batch.column("id").to_pylist(), unpack(batch.column("packed")), batch.column("spans").to_pylist())
                for s in spans
            ]
            types = {"anchor": pa.int64(), "id": pa.int64(), "start": pa.int32(), "string": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], list(types))

    return take


def _repeated_in(rows: list[tuple[int, int, int, bytes]], width: int, keep_first: bool) -> list[tuple[int, int, int]]:
    """Runs of windows that occur at two places at least among the strings: id, first window, number.

    With `keep_first` the first place of each window is left out; the strings are in order of id and start.
    """
    text = b"".join(r[3] for r in rows)
    if len(rows) < 2:
        return []
    lengths = np.array([len(r[3]) for r in rows])
    begin = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(rows)), lengths)
    inside = np.arange(len(text)) <= (begin + lengths - width)[row]
    order = suffix_array(text, width)
    group = np.append(0, np.cumsum(~shares_prefix(np.frombuffer(text, dtype=np.uint8), order, width)))
    order, group = order[inside[order]], group[inside[order]]
    repeated = np.zeros(len(text) + 1, dtype=bool)
    again = np.bincount(group)[group] > 1
    if keep_first:
        first = np.full(len(text), len(text))
        np.minimum.at(first, group, order)
        again &= order != first[group]
    repeated[order[again]] = True
    edges = np.flatnonzero(np.diff(np.append(0, repeated.astype(np.int8))))
    starts, ends = edges[::2], edges[1::2]
    found = []
    for a, b in zip(starts.tolist(), ends.tolist()):
        while a < b:  # a run of windows may go on in the next string
            k = int(row[a])
            stop = min(b, int(begin[k] + lengths[k]))
            found.append((rows[k][1], rows[k][2] + a - int(begin[k]), stop - a))
            a = stop
    return found


def _match_strings(width: int, array_bytes: int, keep_first: bool):
    """For strings in the order of their anchors: suffix arrays over whole anchors, some at a time."""

    def match(batches):
        held: list[tuple[int, int, int, bytes]] = []
        size, found = 0, []
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in ("anchor", "id", "start", "string"))):
                if held and row[:3] == held[-1][:3]:
                    continue  # a document that is given twice
                if size >= array_bytes and row[0] != held[-1][0]:
                    found += _repeated_in(held, width, keep_first)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t.type) for k, t in enumerate(_FOUND)], schema=_FOUND)
            found = []
        found = _repeated_in(held, width, keep_first)
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t.type) for k, t in enumerate(_FOUND)], schema=_FOUND)

    return match


def _cut(width: int):
    def cut(batches):
        for batch in batches:
            rows = []
            for id_, text, spans in zip(batch.column("id").to_pylist(), unpack(batch.column("packed")), batch.column("spans")):
                removed = runs = 0
                kept = text
                if spans.is_valid and text:
                    begin, windows = (spans.values.field(k).to_numpy().astype(np.int64) for k in range(2))
                    gone = covered(len(text), begin, begin + windows + width - 1)
                    removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                rows.append((id_, len(text), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t.type) for k, t in enumerate(_RESULT)], schema=_RESULT)

    return cut


def drop_repeated_bytes(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = False) -> DataFrame:
    """Remove every byte covered by a `width`-byte string that also starts at another place.

    Texts are compared as UTF-8 bytes; strings never cross documents, and all their occurrences go, the
    first included. With `keep_first` only strings that also start earlier count (in a document with a smaller
    id, or before in the same one), so that one copy stays. Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 and kept (the remaining bytes, which may begin or end inside a character).

    A null text counts as empty. Rows given twice count once and both get the same result. Texts without
    an id are returned whole. Other columns are ignored.
    """
    docs = identified(docs, id_col, text_col)
    spans = settle(docs.where("id IS NOT NULL").mapInArrow(_find_spans(width), SPAN_SCHEMA)).checkpoint()
    texts = packed_texts(docs)

    def asked_for(spans: DataFrame) -> DataFrame:
        return texts.join(by_document(spans, "anchor", "start", "windows"), "id")

    unclear, few = "mixed AND NOT earlier", F.col("crowd") <= CROWD
    finer = settle(asked_for(spans.where(unclear).where(~few)).mapInArrow(_split_spans(width), SPAN_SCHEMA)).checkpoint()
    matched = (
        asked_for(spans.unionByName(finer).where(unclear).where(few))
        .mapInArrow(_take_strings(width), "anchor long, id long, start int, string binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id", "start")
        .mapInArrow(_match_strings(width, ARRAY_BYTES, keep_first), "id long, start int, windows int")
    )
    single = settle(asked_for(finer.where(unclear).where(~few)).mapInArrow(single_windows(lambda text: byte_values()[text], width), SPAN_SCHEMA))
    found = [x.where("earlier" if keep_first else "shared").select("id", "start", "windows") for x in (spans, finer, single)]
    gone = matched.unionByName(found[0]).unionByName(found[1]).unionByName(found[2])
    return texts.join(by_document(gone, "start", "windows"), "id", "left").mapInArrow(
        _cut(width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


@F.pandas_udf(StringType())
def whole_characters(texts: pd.Series) -> pd.Series:
    """UTF-8 bytes as text, without characters that were cut in part."""
    return texts.map(lambda text: None if text is None else bytes(text).decode("utf-8", "ignore"))
