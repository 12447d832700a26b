"""Toxicity scores by non-negative learning from positive and unlabelled texts.

Only confirmed toxic texts are examples of a class; all others are unlabelled and may hold toxic ones.
Their risk as clean texts is corrected by the share of toxic texts (the class prior), and never counts as
less than nothing. The classifier is linear over hashed words and word beginnings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.arrays import SliceHasher, byte_values, pieces, text_bytes

FEATURE_BITS = 18
#: At most so many toxic and unlabelled texts go into training, drawn by a hash of the text's id.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3000, 9000
#: Length of the word beginnings that are features next to whole words.
_BEGINNING = 5
_LEAST_CONTRAST = 0.7

#: Letters and digits in lower case; zero separates words. Bytes of longer characters stay.
_WORD_BYTES = np.zeros(256, dtype=np.uint8)
for _first, _last in (("a", "z"), ("0", "9")):
    _WORD_BYTES[ord(_first) : ord(_last) + 1] = range(ord(_first), ord(_last) + 1)
_WORD_BYTES[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_WORD_BYTES[0x80:] = range(0x80, 0x100)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document index and hashed feature, once for each feature that a document has."""
    folded = _WORD_BYTES[data]
    inside = np.zeros(len(folded) + 2, dtype=bool)
    inside[1:-1] = folded != 0
    border = np.zeros(len(folded) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    doc = np.searchsorted(offsets, starts, side="right") - 1
    hashes = SliceHasher(byte_values()[folded])
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    long_ = ends - starts > _BEGINNING
    found = [hashes(starts, ends) & mask, hashes(starts[long_], starts[long_] + _BEGINNING) >> np.uint64(40) & mask]
    keys = np.unique(np.concatenate([doc, doc[long_]]) << FEATURE_BITS | np.concatenate(found).astype(np.int64))
    return keys >> FEATURE_BITS, keys & int(mask)


def _rows_of(texts: pa.Array) -> list[tuple[int, np.ndarray]]:
    """Features of each text, by its place in the column."""
    found = []
    for at, data, offsets in pieces(*text_bytes(texts)):
        doc, feature = features(data, offsets)
        count = len(offsets) - 1
        found += zip(range(at, at + count), np.split(feature, np.searchsorted(doc, np.arange(1, count))))
    return found


def _contrast(toxic: np.ndarray, others: np.ndarray, toxic_rows: int, other_rows: int) -> np.ndarray:
    """How much more often each feature is in toxic texts, as a smoothed log ratio; weak ones are zero.

    Three more toxic texts with the feature on either side keep rare features from looking telling.
    """
    doubt = 3 / toxic_rows
    ratio = np.log((toxic / toxic_rows + doubt) / (others / other_rows + doubt))
    return np.where(np.abs(ratio) >= _LEAST_CONTRAST, ratio, 0.0)


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.02, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative risk with the logistic loss (Adam).

    Features are scaled by their contrast between the two samples, so telling ones are cheap to use.
    """
    rows = [*toxic, *unlabelled]
    size = 1 << FEATURE_BITS
    columns = np.concatenate(rows)
    index = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    positive = np.arange(len(rows)) < len(toxic)
    sides = [np.bincount(columns[positive[index] == side], minlength=size) for side in (True, False)]
    contrast = _contrast(*sides, len(toxic), len(unlabelled))
    used = np.flatnonzero(contrast)
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    index, columns = index[place[columns] >= 0], place[columns][place[columns] >= 0]
    scale = contrast[used]
    weights, bias = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    mean, spread = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(index, (weights * scale)[columns], minlength=len(rows)) + bias
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        slope = np.where(positive, -prior * chance / len(toxic), chance / len(unlabelled))  # of the risk as clean texts
        if clean_risk < 0:
            slope = -slope  # the correction: walk back instead of fitting the clean texts any closer
        else:
            slope[positive] += prior * (chance[positive] - 1) / len(toxic)
        gradient = np.append(np.bincount(columns, slope[index], minlength=len(used)) * scale + penalty * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    result = np.zeros(size)
    result[used] = weights * scale
    return result, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[np.ndarray, float]:
    """Train on documents that have labels: toxic ones as examples, a mixture of all as unlabelled texts.

    The class prior is the share of toxic labels. Both samples are bounded. Without a toxic and another
    text every document gets the prior as its score.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL").dropDuplicates(["id"])
    total, share = labels.agg(F.count("*"), F.avg((F.col("toxic") == 1).cast("int"))).first()
    prior = min(max(share or 0.0, 1e-3), 0.5)
    toxic = labels.where("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(TOXIC_SAMPLE)
    mixed = labels.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(UNLABELLED_SAMPLE).withColumn("toxic", F.lit(0))
    chosen = toxic.unionByName(mixed)

    def read(batches):
        for batch in batches:
            toxic = batch.column("toxic")
            for at, found in _rows_of(batch.column("text")):
                yield pa.RecordBatch.from_arrays([toxic.slice(at, 1), pa.array([found.astype("<i4").tobytes()], pa.binary())], ["toxic", "found"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("toxic", "text").mapInArrow(read, "toxic int, found binary").collect()
    sides = [[np.frombuffer(r.found, dtype="<i4") for r in rows if (r.toxic == 1) == side] for side in (True, False)]
    if not all(sides):
        return np.zeros(1 << FEATURE_BITS), float(np.log(prior / (1 - prior)))
    return train(*sides, prior)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from `threshold` on) of every whole text.

    A null or empty text has no features and is scored by the intercept alone. Repeated rows and missing
    ids are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        weights, bias = shared.value
        for batch in batches:
            margins = np.full(batch.num_rows, bias)
            for at, data, offsets in pieces(*text_bytes(batch.column("text"))):
                doc, feature = features(data, offsets)
                margins[at : at + len(offsets) - 1] += np.bincount(doc, weights[feature], minlength=len(offsets) - 1)
            scores = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(score, "doc_id long, score double, predicted int")
