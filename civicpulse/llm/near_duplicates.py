"""Near-duplicate documents by bottom-k sketches.

One hash function orders all shingles. A document's sketch is the lower end of its hashed set, cut into
runs at fixed hash values; an inverted list has the documents that agree on a whole run. Sets that are
similar enough agree on some run almost surely. The smallest ones may differ in one shingle only, and have exact
keys for that. Members of a list
become candidates, the sketch of their union estimates the similarity, and the full sets decide.

Equal sets are one class from the start, so groups of copies cost no comparisons. Every list is read
twice to form groups. First a document is compared with the member that meets the most others in all its lists: copies
of one text differ less from that text than from each other. Then it is compared with its neighbours, where
these are still in other groups. There a list is in the order of the runs that follow, so that documents
which agree on several runs in a row are neighbours.

Documents that share a list but are still in different groups are then joined on their rarest shingles.
Two similar sets must have one of these in common, so no link between groups is left out, however long the
lists are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.arrays import SliceHasher, byte_values, mix, pieces, text_bytes, word_slices
from civicpulse.llm.components import components
from civicpulse.llm.repeats import identified, packed_texts, unpack
from civicpulse.llm.workspace import Workspace, in_place

SHINGLE = 5
#: Most runs that a sketch has, and the hashes that a run of a large set holds on average.
RUNS, RUN_LENGTH = 40, 8
#: Neighbours in a list that each member is compared with if they are of other groups. What they miss is joined exactly.
NEIGHBOURS = 1
#: Hashes kept for the estimate, and the similarity below the threshold that it still lets through.
ESTIMATE_HASHES, ESTIMATE_MARGIN = 64, 0.2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each document's shingles; of all its words where they are fewer."""
    starts, ends, first = word_slices(data, offsets)
    words = SliceHasher(byte_values()[_LOWER[data]])(starts, ends)
    count = np.diff(first)
    doc = np.repeat(np.arange(len(count)), np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0))
    number = np.arange(len(doc)) - np.searchsorted(doc, doc)
    begin = first[doc] + number
    hashes = SliceHasher(words)(begin, np.minimum(begin + SHINGLE, first[doc + 1]))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    keep = np.ones(len(doc), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return np.split(hashes[keep], np.searchsorted(doc[keep], np.arange(1, len(count)))) if len(count) else []


def run_keys(hashes: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of the inverted lists of a set: one for each run of its sketch, within its class of sizes.

    Sizes are in classes that grow by half. A set is in its own class and in that of the largest set it
    can be similar to, so similar sets have a class in common, where their runs are cut alike.

    Sets so small that similar ones differ in one hash at most also have a key for the whole set and one for
    what is left without each hash.
    """
    size = len(hashes)
    classes = {int(np.log(n) / np.log(1.5) + 1e-9) for n in (size, size / similarity)}
    values, keys = SliceHasher(hashes), []
    for number in classes:
        largest = 1.5 ** (number + 1)
        runs = int(largest * (1 / similarity - 1)) + 1  # more than the hashes that two similar sets differ in
        width = min(1 / runs, 1.0) if runs <= RUNS else max(1 / runs, RUN_LENGTH / largest)
        for shift in (0.0, 0.5) if runs < 8 else (0.0,):  # a few runs may be empty: cut small sets twice
            edges = (np.arange(min(runs, RUNS) + 1) + shift) * width
            at = np.searchsorted(hashes, (np.minimum(edges, 1 - 2**-53) * 2.0**64).astype(np.uint64))
            at[-1] = size if edges[-1] >= 1 - 1e-9 else at[-1]
            at[0] = 0
            full = np.flatnonzero(np.diff(at))
            keys.append(mix(values(at[full], at[full + 1]) + (full + 1000 * number + int(shift * 2) * 500).astype(np.uint64)))
    if size * (1 - similarity) < 2:
        whole = hashes.sum(dtype=np.uint64)
        keys.append(mix(np.append(whole, whole - hashes if size - 1 >= similarity * size - 1e-9 else hashes[:0])))
    return np.concatenate(keys).view(np.int64)


_SKETCH = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()), ("low", pa.binary()), ("keys", pa.list_(pa.int64()))])


def _sketch(similarity: float):
    def sketch(batches):
        for batch in batches:
            ids = batch.column("id")
            for at, data, offsets in pieces(*text_bytes(batch.column("text"))):
                sets = shingle_sets(data, offsets)
                columns = [
                    ids.slice(at, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([(s[:ESTIMATE_HASHES] >> np.uint64(32)).astype("<u4").tobytes() for s in sets], pa.binary()),
                    pa.array([run_keys(s, similarity) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=_SKETCH)

    return sketch


def _candidates(similarity: float, neighbours: int):
    """Pairs of different groups from lists that arrive in order: each member with the first and the last ones."""

    def pair(batches):
        held = np.zeros((4, 0), dtype=np.int64)
        head = np.zeros((4, 1), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(k).to_numpy() for k in ("key", "id", "n", "in_group")])], axis=1)
            key, found = rows[0], []
            for back in range(1, neighbours + 1):
                here = np.arange(max(back, held.shape[1]), len(key))
                here = here[key[here] == key[here - back]]
                found.append(np.concatenate([rows[1:, here - back], rows[1:, here]]))
            new = np.append(True, key[1:] != key[:-1])
            begin = np.flatnonzero(new)[np.cumsum(new) - 1]
            far = np.arange(held.shape[1], len(key))
            first = np.where((key[far] == head[0]) & (begin[far] == 0), head[1:], rows[1:, begin[far]])
            found.append(np.concatenate([first, rows[1:, far]]))
            if len(key):
                if key[-1] != head[0, 0] or begin[-1] > 0:
                    head = rows[:, begin[-1] : begin[-1] + 1]
                held = rows[:, len(key) - min(neighbours, len(key)) :]
            a, n, in_a, b, m, in_b = np.concatenate(found, axis=1)
            good = (in_a != in_b) & (np.minimum(n, m) >= similarity * np.maximum(n, m) - 1e-9)
            pairs = np.unique(np.stack([np.minimum(a, b)[good], np.maximum(a, b)[good]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return pair


def _estimate(similarity: float):
    """Pairs whose similarity may be high enough by the sketch of their union; with the estimate."""

    def estimate(batches):
        for batch in batches:
            values = []
            for one, other in zip(batch.column("low_a"), batch.column("low_b")):
                x, y = (np.frombuffer(v.as_buffer(), dtype="<u4") for v in (one, other))
                both = np.sort(np.concatenate([x, y]))
                again = np.append(both[1:] == both[:-1], False)
                union = np.flatnonzero(np.append(True, both[1:] != both[:-1]))[:ESTIMATE_HASHES]
                values.append(again[union].mean())
            values = np.array(values)
            good = pa.array(values >= similarity - ESTIMATE_MARGIN)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(good), batch.column("b").filter(good), pa.array(values).filter(good)], ["a", "b", "estimate"])

    return estimate


def _shingles():
    def read(batches):
        for batch in batches:
            for id_, text in zip(batch.column("id"), unpack(batch.column("packed"))):
                hashes = shingle_sets(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))[0].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), id_.as_py())), pa.array(hashes)], ["id", "shingle"])

    return read


def sharing_rare_shingles(shingles: DataFrame, members: DataFrame, percent: int, space: Workspace) -> DataFrame:
    """Pairs of members (id, n, in_group) of different groups, with all whose sets are similar enough.

    All sets are put in one order, rare shingles first. The first shingle that two similar sets have in common
    is then near the start of both, as too few shingles would be left to share after a later place.
    """
    seen = shingles.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    rows = shingles.join(seen, "shingle").join(members, "id")
    own = Window.partitionBy("id")
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("seen", "shingle")) + 1  # from this place on
    rows = space.write(rows.withColumn("left", left).where(f"100 * left >= {percent} * n").select("shingle", "id", "n", "in_group", "left"))
    # one member of each pair is outside the shingle's largest group
    sizes = rows.groupBy("shingle", "in_group").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("size", "in_group")).alias("most"), F.count("*").alias("groups")).where("groups > 1")
    fewer = rows.join(largest, "shingle").where("in_group <> most.in_group").alias("x")
    enough = F.expr(f"x.in_group <> y.in_group AND {100 + percent} * least(x.left, y.left) >= {percent} * (x.n + y.n)")
    pairs = fewer.join(rows.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & enough)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _verify(percent: int):
    """Pairs whose full sets, built from both packed texts, are similar enough."""

    def verify(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = unpack(batch.column("packed_a")) + unpack(batch.column("packed_b"))
                offsets = np.cumsum([0, *map(len, texts)])
                sets = shingle_sets(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets)
                linked = []
                for x, y in zip(sets, sets[batch.num_rows :]):
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                    linked.append(100 * shared >= percent * (len(both) - shared))
                good = pa.array(linked, pa.bool_())
                yield pa.RecordBatch.from_arrays([batch.column("a").filter(good), batch.column("b").filter(good)], ["a", "b"])

    return verify


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(side), F.col(name).alias(f"{name}_{side}")), side)
    return pairs


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of `percent` or more.

    Words are separated by ASCII white space; A to Z count as lower case. A text of fewer than five words
    has all its words as its only shingle. Returns one row per input row: doc_id, n_shingles, component_id
    (the smallest id that links lead to) and kept (whether it is that document).

    A null text or one without words has no shingles and is linked with nothing. Rows given twice have
    equal results, so both are kept or neither; rows without an id have no component and are kept. Other
    columns are ignored.
    """
    docs = identified(docs, id_col, text_col)
    with Workspace(docs.sparkSession) as space:
        return _grouped(docs, percent, space)


def _grouped(docs: DataFrame, percent: int, space: Workspace) -> DataFrame:
    similarity = percent / 100
    sketches = space.write(docs.mapInArrow(_sketch(similarity), "id long, n long, digest binary, low binary, keys array<long>"))
    sets = sketches.where("n > 0 AND id IS NOT NULL")
    classes = space.write(sets.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    first = space.write(sets.join(classes.select("id"), "id").dropDuplicates(["id"]).select("id", "n", "low", "keys"))
    # every comparison of full sets joins its pairs to these texts, which stay where they are
    texts = in_place(packed_texts(docs), "id", first.select("id"))

    def likely(members: DataFrame, places: list[str], neighbours: int) -> DataFrame:
        """Pairs of different groups that share a list and are similar by the sketch of their union."""
        lists = members.select("*", F.posexplode("keys").alias("at", "key")).selectExpr("key", "id", "n", "in_group", *places)
        lists = lists.repartition("key").sortWithinPartitions("key", *lists.columns[4:], "id")
        return estimated(lists.mapInArrow(_candidates(similarity, neighbours), "a long, b long").distinct())

    def estimated(pairs: DataFrame) -> DataFrame:
        return space.write(_with_both(pairs, first, "low").mapInArrow(_estimate(similarity), "a long, b long, estimate double").select("a", "b"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        return _with_both(pairs, texts, "packed").mapInArrow(_verify(percent), "a long, b long")

    def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
        """The group of every set after the links have joined some."""
        for side in ("a", "b"):
            links = links.join(groups.select(F.col("id").alias(side), F.col("in_group").alias(f"in_{side}")), side)
        joined = components(links.select(F.col("in_a").alias("a"), F.col("in_b").alias("b")), space)
        into = joined.select(F.col("id").alias("in_group"), "component")
        following = space.write(groups.join(into, "in_group", "left").select("id", F.coalesce("component", "in_group").alias("in_group")))
        space.drop(joined, groups)
        return following

    keys = first.select(F.explode("keys").alias("key"), "id")
    crowds = keys.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    met = keys.join(crowds, "key").groupBy("id").agg((-F.sum("crowd")).alias("apart"))
    central = likely(first.join(met, "id").withColumn("in_group", F.col("id")), ["apart"], 0)
    groups = merged(first.select("id", F.col("id").alias("in_group")), linked(central))

    following = [f"keys[(at + {k}) % size(keys)] AS next_{k}" for k in (1, 2, 3)]
    near = likely(first.join(groups, "id"), following, NEIGHBOURS)
    groups = merged(groups, linked(near.join(central, ["a", "b"], "left_anti")))

    lists = keys.join(groups, "id").groupBy("key").agg(F.min("in_group").alias("one"), F.max("in_group").alias("other"))
    apart = keys.join(lists.where("one <> other"), "key").select("id").distinct()
    members = space.write(first.select("id", "n").join(groups, "id").join(apart, "id"))
    shingles = space.write(texts.join(members, "id", "left_semi").mapInArrow(_shingles(), "id long, shingle long"))
    rest = estimated(sharing_rare_shingles(shingles, members, percent, space))
    groups = merged(groups, linked(rest.join(central.unionByName(near), ["a", "b"], "left_anti")))
    space.drop(first, central, near, members, shingles, rest)

    found = classes.join(groups, "id").select("digest", F.col("in_group").alias("component"))
    return sketches.select("id", "n", "digest").join(found, "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
