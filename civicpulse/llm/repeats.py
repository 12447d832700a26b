"""Repeated windows across documents: the Spark steps that removal of repeated words and bytes share.

A window is a run of fixed length. Consecutive windows with the same anchor (a content-derived value
that equal windows share) form one span, so that a few percent of the windows' number travel. Spans
meet by anchor. Equal spans settle all their windows at once; only where one anchor has different
spans are single windows compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.arrays import SliceHasher, sliding_min

SPAN_SCHEMA = "anchor long, content long, id long, start int, windows int, copies int"
_SPAN_ARROW = pa.schema(
    [("anchor", pa.int64()), ("content", pa.int64()), ("id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("copies", pa.int32())]
)
#: The low bits of a rank give way to its position, for ties; positions recur after so many.
_PLACES = 1 << 24
PACKED_SCHEMA = "id long, packed binary"


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns in use, under names of their own."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def packed_texts(docs: DataFrame) -> DataFrame:
    """(id, packed): texts compressed before they are shuffled; a null text is packed as empty."""

    def pack(batches):
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).fill_null(b"")
            packed = pa.array([press.compress(t.as_buffer()) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed], ["id", "packed"])

    return docs.mapInArrow(pack, PACKED_SCHEMA)


def unpack(column: pa.Array) -> list[bytes]:
    open_ = zstandard.ZstdDecompressor()
    return [open_.decompress(t.as_buffer()) for t in column]


def spans_of(ranks: np.ndarray, names: np.ndarray, first: np.ndarray, width: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: document index, first window, number of windows, the anchor.

    `ranks` has a content-derived value for every position of the joined documents, which depends on no
    more than `reach` positions from there, and `names` a hash of those positions; `first` has the documents'
    first positions and the total. A window's anchor is the name at the leftmost position of the least rank
    that depends on nothing outside the window. So equal windows have equal anchors at equal distances, and
    no span holds two equal windows.
    """
    lengths = np.diff(first)
    empty = np.zeros(0, dtype=np.int64)
    if len(ranks) < width:
        return empty, empty, empty, empty
    place = np.arange(len(ranks), dtype=np.uint64) & np.uint64(_PLACES - 1)
    marks = sliding_min((ranks & ~np.uint64(_PLACES - 1)) | place, width - reach + 1)[: len(ranks) - width + 1]
    new = np.ones(len(marks), dtype=bool)
    new[1:] = marks[1:] != marks[:-1]
    new[first[:-1][first[:-1] < len(marks)]] = True
    closed = np.zeros(len(marks), dtype=bool)  # windows that would cross into the next document
    for begin, end in zip(np.maximum(first[1:] - width + 1, first[:-1]).tolist(), first[1:].tolist()):
        closed[begin:end] = True
    new[1:] |= closed[1:] != closed[:-1]
    begin = np.flatnonzero(new)
    windows = np.diff(np.append(begin, len(marks)))
    keep = ~closed[begin]
    begin, windows = begin[keep], windows[keep]
    at = begin + ((marks[begin] - begin.astype(np.uint64)) & np.uint64(_PLACES - 1)).astype(np.int64)
    return np.repeat(np.arange(len(lengths)), lengths)[begin], begin, windows, names[at].view(np.int64)


def span_batches(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One batch's spans, with copies inside the batch settled before the shuffle.

    Of equal spans the first stays, with their number; the others become rows with no copies, whose
    anchor is spread over all partitions.
    """
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * 5
    anchor, content, ids, start, windows = columns
    order = np.lexsort((start, ids, content, anchor))
    anchor, content, ids, start, windows = (x[order] for x in (anchor, content, ids, start, windows))
    same = np.zeros(len(anchor), dtype=bool)
    same[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
    again = np.zeros(len(anchor), dtype=bool)  # the same place, from a row that is given twice
    again[1:] = same[1:] & (ids[1:] == ids[:-1]) & (start[1:] == start[:-1])
    keep = ~again
    anchor, content, ids, start, windows, same = (x[keep] for x in (anchor, content, ids, start, windows, same))
    begin = np.flatnonzero(~same)
    copies = np.zeros(len(anchor), dtype=np.int32)
    copies[begin] = np.diff(np.append(begin, len(anchor)))
    spread = np.where(same, anchor ^ (ids.astype(np.int64) * 0x5851F42D4C957F2D + start), anchor)
    return pa.RecordBatch.from_arrays(
        [pa.array(x.astype(t)) for x, t in ((spread, np.int64), (content, np.int64), (ids, np.int64), (start, np.int32), (windows, np.int32), (copies, np.int32))],
        schema=_SPAN_ARROW,
    )


def settle(spans: DataFrame) -> DataFrame:
    """Spans with `earlier` (the same content starts before), `shared` (it starts elsewhere too) and
    `mixed` (the anchor also has other contents, so that single windows must be compared); `crowd` is the
    number of spans with the anchor.

    Spans that are alone with their anchor are dropped. Rows that a batch has settled pass through.
    """
    by_anchor = Window.partitionBy("anchor", "settled")
    ordered = by_anchor.orderBy("content", "id", "start")

    def same_content(at) -> Column:
        """The neighbouring row has this content at another place (not the same row given twice)."""
        place = at("id").over(ordered).eqNullSafe(F.col("id")) & at("start").over(ordered).eqNullSafe(F.col("start"))
        return F.coalesce((at("content").over(ordered) == F.col("content")) & ~place, F.lit(False))

    return (
        spans.withColumn("settled", F.col("copies") == 0)
        .withColumn("before", same_content(F.lag))
        .withColumn("after", same_content(F.lead))
        .withColumn("mixed", ~F.col("settled") & (F.min("content").over(by_anchor) != F.max("content").over(by_anchor)))
        .select(
            "anchor", "id", "start", "windows",
            (F.col("settled") | F.col("before")).alias("earlier"),
            (F.col("settled") | (F.col("copies") > 1) | F.col("before") | F.col("after")).alias("shared"),
            "mixed",
            F.count("*").over(by_anchor).alias("crowd"),
        )
        .where("earlier OR shared OR mixed")
    )


def single_windows(content_of, width: int):
    """For mapInArrow: every window of the spans asked for as a span of its own.

    `content_of` gives a text's comparable values. A window's anchor includes its content, so only equal
    windows meet.
    """

    def find(batches):
        for batch in batches:
            parts = []
            for id_, text, spans in zip(batch.column("id").to_pylist(), unpack(batch.column("packed")), batch.column("spans")):
                values = content_of(np.frombuffer(text, dtype=np.uint8))
                if len(values) < width:
                    continue
                anchor, start, count = (spans.values.field(k).to_numpy() for k in range(3))
                at = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                inside = at <= len(values) - width
                at, anchor = at[inside], np.repeat(anchor, count)[inside]
                content = SliceHasher(values).fixed(width)[at].view(np.int64)
                parts.append((anchor ^ (content >> 7), content, np.full(len(at), id_), at, np.ones(len(at), dtype=np.int64)))
            yield span_batches(parts)

    return find


def by_document(spans: DataFrame, *columns: str) -> DataFrame:
    """(id, spans): the spans of each document in one array, at most as long as its text."""
    return spans.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("spans"))


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` positions lie in any of the half-open intervals."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, np.minimum(starts, size), 1)
    np.add.at(steps, np.minimum(ends, size), -1)
    return np.cumsum(steps[:-1]) > 0
