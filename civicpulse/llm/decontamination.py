"""Benchmark items inside documents, found by edit distance over words.

Every window of a document that is as long as an item is looked up among the items of that length. A
random walk embeds word sequences so that few edits become few differing places (the CGK embedding);
samples of those places are hashed, repeatedly, and windows that agree with an item in any sample are
compared with it. Before that, windows are left out that can't be near any item: with too few words around
them that occur in items, or without a run of words that the allowed edits must leave whole.

Many deletions carry the walks of a long item too far apart for a certain find. So runs of words lead to items as
well: the edits can't touch more than so many runs of an item, and one more than these, its rarest, are looked up.
At least one of them is whole in every copy that counts, however many items hold it.

Inserted and deleted words make a copy longer or shorter than its item. The comparison therefore looks for
the nearest stretch of any length in the window and as many words on either side as may be edited.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.arrays import SliceHasher, byte_values, mix, pieces, text_bytes

#: Items with fewer words are no evidence of a leak.
LEAST_WORDS = 5
TARGET_RECALL = 0.99
#: Places in each sample, and the share of places in which an edited copy is taken to agree.
_PLACES, _AGREEMENT, _WALKS = 3, 0.45, 3
#: Items that runs of words lead to at once; more take several turns.
_LED_TO = 500_000
#: Bytes of documents that are searched together.
_SEARCHED = 4 << 20
#: Characters of benchmark text that are sent to the tasks at once; a larger table takes several passes.
_ITEM_CHARACTERS = 16 << 20

#: Letters and digits in lower case; zero separates words. Bytes of longer characters stay.
_FOLD = np.zeros(256, dtype=np.uint8)
_FOLD[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_FOLD[ord("0") : ord("9") + 1] = range(ord("0"), ord("9") + 1)
_FOLD[0x80:] = range(0x80, 0x100)


def folded_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of letters and digits, and each document's first word (and the total).

    Case does not count, in ASCII and in the two-byte Latin letters from À to Þ.
    """
    folded = _FOLD[data]
    if len(data) > 1:
        upper = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        folded[1:][upper] += 0x20
    border = np.zeros(len(folded) + 1, dtype=bool)
    border[offsets] = True
    inside = np.zeros(len(folded) + 2, dtype=bool)
    inside[1:-1] = folded != 0
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    return SliceHasher(byte_values()[folded])(starts, ends), np.searchsorted(starts, offsets)


def allowed_edits(length: int, similarity: float) -> int:
    return math.floor((1 - similarity) * length + 1e-9)


def unbroken_run(length: int, edits: int) -> int:
    """Words in a row that so many edits leave untouched somewhere in an item, at least."""
    return -(-(length - edits) // (edits + 1))


def signatures(windows: np.ndarray) -> np.ndarray:
    """Hashes of sampled places of the embedded rows, one column for each repetition.

    A walk reads a row from its start and writes the word under it at every step; a random bit of the
    step and the word says whether it moves on. After an edit two walks soon fall into step again.
    """
    rows, length = windows.shape
    steps = 2 * length
    repeats = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - _AGREEMENT**_PLACES))
    places = np.random.default_rng(length).integers(0, steps, (repeats, _PLACES))
    found = np.zeros((rows, repeats), dtype=np.uint64)
    padded = np.append(windows, np.zeros((rows, 1), dtype=np.uint64), axis=1)
    every = np.arange(rows)
    for walk in range(_WALKS):
        seen, at = np.empty((steps, rows), dtype=np.uint64), np.zeros(rows, dtype=np.int64)
        for step in range(steps):
            word = seen[step] = padded[every, at]
            moves = (word * np.uint64(2 * (step * _WALKS + walk) + 0x9E3779B97F4A7C15)) >> np.uint64(63)
            at = np.minimum(at + moves.astype(np.int64), length)
        for r in range(walk, repeats, _WALKS):
            for place in places[r]:
                found[:, r] = found[:, r] * np.uint64(0x9E3779B97F4A7C15) + seen[place]
    return mix(found + np.arange(repeats, dtype=np.uint64))


def nearest_stretches(items: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word-level edit distance of each item to the nearest stretch of its region, and where that starts.

    Words of the region before and after the stretch are free. Of equally near stretches the first counts.
    """
    rows, width = regions.shape
    edit = width + 1  # distance and start in one number
    steps = np.arange(width + 1) * edit
    line = np.broadcast_to(np.arange(width + 1), (rows, width + 1))
    for k in range(items.shape[1]):
        best = line + edit
        best[:, 1:] = np.minimum(best[:, 1:], line[:, :-1] + edit * (items[:, k, None] != regions))
        line = np.minimum.accumulate(best - steps, axis=1) + steps  # insertions
    return np.divmod(line.min(axis=1), edit)


def _slices(words: np.ndarray, start: np.ndarray, width: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """So many words from each start; zero for places that aren't from `low` to below `high`."""
    at = start[:, None] + np.arange(width)
    return np.where((at >= low[:, None]) & (at < high[:, None]), words[np.clip(at, 0, len(words) - 1)], np.uint64(0))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted known ones."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _lookup(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each value and of each place where the sorted known ones equal it."""
    left = np.searchsorted(known, values, side="left")
    hits = np.searchsorted(known, values, side="right") - left
    return np.repeat(np.arange(len(values)), hits), np.repeat(left - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())


def _portions(known: np.ndarray, values: np.ndarray, most: int) -> list[np.ndarray]:
    """Indices of the values in parts that equal about `most` of the sorted known ones each."""
    hits = np.cumsum(np.searchsorted(known, values, side="right") - np.searchsorted(known, values, side="left"))
    return np.split(np.arange(len(values)), np.searchsorted(hits, np.arange(most, hits[-1], most))) if len(hits) else []


def rarest_runs(runs: np.ndarray, number: int) -> np.ndarray:
    """Column numbers of the runs in each row that occur least often in all rows."""
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    return np.argsort(counts[which].reshape(runs.shape), axis=1, kind="stable")[:, :number]


def _runs(words: np.ndarray, run: int) -> np.ndarray:
    """A hash of each `run` words in a row, by the first one."""
    if len(words) < run:
        return words[:0]
    found = words[: len(words) - run + 1]
    for k in range(1, run):
        found = mix(found) + words[k : len(words) - run + 1 + k]
    return found


class Items:
    """Benchmark items by length, with the signatures of each."""

    def __init__(self, ids: list[int], texts: list[str], similarity: float):
        words, first = folded_words(*text_bytes(pa.array(texts, pa.large_string())))
        lengths = np.diff(first)
        self.similarity, self.vocabulary = similarity, np.unique(words)
        self.by_length: dict[int, tuple[np.ndarray, ...]] = {}
        for length in np.unique(lengths[lengths >= LEAST_WORDS]).tolist():
            chosen = np.flatnonzero(lengths == length)
            rows = words[first[chosen][:, None] + np.arange(length)]
            keys = signatures(rows)
            order = np.argsort(keys.ravel(), kind="stable")
            edits = allowed_edits(length, similarity)
            run = max(1, min(3, unbroken_run(length, edits)))
            runs = np.stack([_runs(row, run) for row in rows])
            offsets = rarest_runs(runs, edits * run + 1)  # an edit touches as many runs as one has words, at most
            leading = np.take_along_axis(runs, offsets, axis=1).ravel()
            places = (np.arange(len(rows))[:, None] * length + offsets).ravel()
            by_run = np.argsort(leading, kind="stable")
            self.by_length[length] = (np.array(ids)[chosen], rows, keys.ravel()[order], order // keys.shape[1], run, np.unique(runs), leading[by_run], places[by_run])
        sizes = {x[4] for x in self.by_length.values()}
        self.runs = {run: np.unique(np.concatenate([x[5] for x in self.by_length.values() if x[4] == run])) for run in sizes}

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document index, item id, first word and distance of all stretches near enough to an item."""
        parts = []
        known = np.append(0, np.cumsum(_among(words, self.vocabulary)))
        begins, hashes = {}, {}
        for run, runs in self.runs.items():
            at = np.flatnonzero(known[run:] - known[:-run] == run) if len(words) >= run else known[:0]
            found = _runs(words, run)[at]
            among = _among(found, runs)
            begins[run], hashes[run] = at[among], found[among]
        for length, (ids, rows, keys, owner, run, runs, leading, places) in self.by_length.items():
            edits = allowed_edits(length, self.similarity)

            def promising(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
                low, high = np.maximum(start - edits, first[doc]), np.minimum(start + length + edits, first[doc + 1])
                return np.flatnonzero(known[high] - known[low] >= length - edits)

            def compare(item: np.ndarray, doc: np.ndarray, start: np.ndarray) -> None:
                for part in np.array_split(np.arange(len(item)), 1 + len(item) // 5_000):
                    of, begin, low = item[part], start[part] - edits, first[doc[part]]
                    regions = _slices(words, begin, length + 2 * edits, low, first[doc[part] + 1])
                    distance, skipped = nearest_stretches(rows[of], regions)
                    near = distance <= edits
                    parts.append((doc[part][near], ids[of][near], np.maximum(begin + skipped, low)[near], distance[near]))

            among = _among(hashes[run], runs)
            shared = begins[run][among]
            doc = np.searchsorted(first, shared, side="right") - 1

            values = hashes[run][among]
            for part in _portions(leading, values, _LED_TO):
                at, place = _lookup(leading, values[part])
                item, offset = np.divmod(places[place], length)
                item, of, start = np.unique(np.stack([item, doc[part[at]], shared[part[at]] - offset]), axis=1)
                some = promising(of, start)
                compare(item[some], of[some], start[some])

            # the windows that hold one of these runs; where words were deleted they reach beyond the document
            apart = 2 * edits  # added for each document, so that no two have windows with the same number
            start = shared[:, None] - np.arange(length - run + 1)
            inside = (start >= first[doc][:, None] - edits) & (start <= first[doc + 1][:, None] - length + edits)
            number = np.unique((start + apart * doc[:, None])[inside])
            doc = np.searchsorted(first[:-1] + apart * np.arange(len(first) - 1) - edits, number, side="right") - 1
            start = number - apart * doc
            for some in np.array_split(promising(doc, start), 1 + len(start) // 20_000):
                if not len(some):
                    continue
                own = signatures(_slices(words, start[some], length, first[doc[some]], first[doc[some] + 1]))
                at, place = _lookup(keys, own.ravel())
                window, item = np.unique(np.stack([at // own.shape[1], owner[place]]), axis=1)
                compare(item, doc[some[window]], start[some[window]])
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else tuple(np.zeros(0, dtype=np.int64) for _ in range(4))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id, item_id, distance, first_word.

    A document holds an item if some stretch of it, of any length, is at most (1 - similarity) edits for each
    word of the item away. The row tells the nearest stretch. Words are letters and digits without regard to case. Items of fewer
    than five words, null texts and rows without an id match nothing; repeated rows count once. Other columns
    are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("string").alias("text")).where("item IS NOT NULL AND text IS NOT NULL").distinct()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // _ITEM_CHARACTERS
    found = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()  # at most about _ITEM_CHARACTERS
        part = _search(docs, Items([r.item for r in rows], [r.text for r in rows], similarity))
        found = part if found is None else found.unionByName(part)
    nearest = F.min(F.struct("distance", "first_word")).alias("nearest")
    return found.groupBy("doc_id", "item_id").agg(nearest).select("doc_id", "item_id", "nearest.distance", "nearest.first_word")


def _search(docs: DataFrame, items: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches):
        names = ["doc_id", "item_id", "distance", "first_word"]
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for at, data, offsets in pieces(*text_bytes(batch.column("text")), _SEARCHED):
                words, first = folded_words(data, offsets)
                doc, item, start, distance = shared.value.find(words, first)
                columns = (ids[at + doc], item, distance, start - first[doc])
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names)

    return docs.mapInArrow(search, "doc_id long, item_id long, distance long, first_word long")
