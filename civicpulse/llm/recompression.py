"""Removal of repeated word sequences by recompression.

Each round replaces runs of one symbol, then pairs whose first symbol falls in one half of all names
and whose second falls in the other, by new symbols. A new name is a hash of what it replaces, so every
task gives the same name to the same words and no table of names has to be shared. Inside equal word
sequences all symbols are equal but for a few at the borders; the span of words that a symbol's making
depended on is carried along. A window's anchor is its highest symbol that depends on nothing outside
the window. Documents that share a window therefore share the anchor, and meet by it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.arrays import SliceHasher, byte_values, mix, pieces, text_bytes, word_slices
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

ROUNDS = 2
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("kept_text", pa.string())])


class Symbols:
    """A level of the recompressed documents: names, and the words [low, high) each one depends on.

    `loose` symbols depend on a document's border and are never anchors.
    """

    def __init__(self, name, doc, low, high, loose):
        self.name, self.doc, self.low, self.high, self.loose = name, doc, low, high, loose

    def _next_to(self, begin: np.ndarray, end: np.ndarray, left: np.ndarray, right: np.ndarray, name: np.ndarray) -> Symbols:
        """Symbols over [begin, end) of this level that also depend on the neighbours asked for."""
        low, high, loose = self.low[begin], self.high[end - 1], np.logical_or.reduceat(self.loose, begin)
        before, after = np.maximum(begin - 1, 0), np.minimum(end, len(self.name) - 1)
        outside_left = (begin == 0) | (self.doc[before] != self.doc[begin])
        outside_right = (end == len(self.name)) | (self.doc[after] != self.doc[begin])
        low = np.where(left & ~outside_left, np.minimum(low, self.low[before]), low)
        high = np.where(right & ~outside_right, np.maximum(high, self.high[after]), high)
        loose = loose | (left & (outside_left | self.loose[before])) | (right & (outside_right | self.loose[after]))
        return Symbols(name, self.doc[begin], low, high, loose)

    def runs(self) -> Symbols:
        """Each run of one symbol becomes one symbol."""
        new = np.ones(len(self.name), dtype=bool)
        new[1:] = (self.name[1:] != self.name[:-1]) | (self.doc[1:] != self.doc[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(self.name))
        length = (end - begin).astype(np.uint64)
        name = np.where(length > 1, mix(self.name[begin] + length), self.name[begin])
        always = np.ones(len(begin), dtype=bool)
        return self._next_to(begin, end, always, always, name)

    def pairs(self) -> Symbols:
        """Each symbol of the left half followed by one of the right half becomes one symbol."""
        right_half = (self.name >> np.uint64(63)).astype(bool)
        second = np.zeros(len(self.name), dtype=bool)
        second[1:] = right_half[1:] & ~right_half[:-1] & (self.doc[1:] == self.doc[:-1])
        begin = np.flatnonzero(~second)
        end = np.append(begin[1:], len(self.name))
        paired = end - begin == 2
        name = np.where(paired, mix(self.name[begin] * np.uint64(3) + self.name[end - 1]), self.name[begin])
        return self._next_to(begin, end, ~paired & right_half[begin], ~paired & ~right_half[begin], name)


def symbol_ranks(words: np.ndarray, first: np.ndarray, reach: int) -> np.ndarray:
    """For each word the name of the highest symbol that depends on it and up to `reach` words in all.

    Names of higher levels rank before those of lower ones.
    """
    level = Symbols(
        words, np.repeat(np.arange(len(first) - 1), np.diff(first)), np.arange(len(words)), np.arange(1, len(words) + 1), np.zeros(len(words), dtype=bool)
    )
    best = np.uint64(ROUNDS << 62 & (1 << 64) - 1) | (words >> np.uint64(2))
    for done in range(1, ROUNDS + 1):
        level = level.runs().pairs()
        usable = ~level.loose & (level.high - level.low <= reach)
        np.minimum.at(best, level.low[usable], np.uint64((ROUNDS - done) << 62) | (level.name[usable] >> np.uint64(2)))
    return best


def _read(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = word_slices(data, offsets)
    return SliceHasher(byte_values()[data])(starts, ends), starts, ends, first


def _words_of(text: np.ndarray) -> np.ndarray:
    return _read(text, np.array([0, len(text)]))[0]


def _find_spans(window: int):
    def find(batches):
        for batch in batches:
            ids, parts = batch.column("id").to_numpy(zero_copy_only=False), []
            for at, data, offsets in pieces(*text_bytes(batch.column("text"))):
                words, _, _, first = _read(data, offsets)
                if len(words) < window:
                    continue
                reach = max(1, window // 2)
                slices = SliceHasher(words)
                names = np.append(slices.fixed(reach), words[: reach - 1])  # no anchor is so near the end
                doc, start, windows, anchor = spans_of(symbol_ranks(words, first, reach), names, first, window, reach)
                content = slices(start, start + windows + window - 1)
                parts.append((anchor, content.view(np.int64), ids[at + doc], start - first[doc], windows))
            yield span_batches(parts)

    return find


def _cut(window: int):
    def cut(batches):
        for batch in batches:
            rows = []
            for id_, text, spans in zip(batch.column("id").to_pylist(), unpack(batch.column("packed")), batch.column("spans")):
                data = np.frombuffer(text, dtype=np.uint8)
                starts, ends, _ = word_slices(data, np.array([0, len(data)]))
                gone = np.zeros(len(starts), dtype=bool)
                if spans.is_valid and len(starts):
                    begin, windows = (spans.values.field(k).to_numpy().astype(np.int64) for k in range(2))
                    gone = covered(len(starts), begin, begin + windows + window - 1)
                kept = b" ".join([text[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist())])
                rows.append((id_, len(starts), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*rows), _RESULT)] if rows else [pa.array([], t.type) for t in _RESULT], schema=_RESULT)

    return cut


def drop_repeated_words(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the words of every `window`-word sequence that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document. Words are separated
    by ASCII white space and compared as they are; sequences never cross documents. Returns one row per
    input row: doc_id, n_words, n_removed, kept_sha256 and kept_text (kept words joined by one space).

    A null or empty text has no words. Rows given twice count once and both get the same result. Texts
    without an id are returned whole. Other columns are ignored.
    """
    docs = identified(docs, id_col, text_col)
    spans = settle(docs.where("id IS NOT NULL").mapInArrow(_find_spans(window), SPAN_SCHEMA)).checkpoint()
    unclear = by_document(spans.where("mixed AND NOT earlier"), "anchor", "start", "windows")
    texts = packed_texts(docs)
    single = settle(texts.join(unclear, "id").mapInArrow(single_windows(_words_of, window), SPAN_SCHEMA))
    gone = by_document(spans.where("earlier").unionByName(single.where("earlier")), "start", "windows")
    return texts.join(gone, "id", "left").mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
