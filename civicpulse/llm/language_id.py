"""Language identification by rank-order profiles.

A profile lists the most frequent n-grams of a language in order. A text belongs to the language whose
order its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.arrays import pieces, text_bytes

PROFILE_SIZE = 400
#: Counts of n-grams that a task holds before it adds up those of the same n-gram.
HELD_COUNTS = 1 << 20
#: Texts that are lower-cased at once.
LOWERED_TEXTS = 500
UNKNOWN = "und"
#: Texts with a lower score are in no known language. Of 3,358 texts held out from the profiles none scored
#: below 0.43; sentences in four languages without a profile scored 0.28 at most.
LEAST_SCORE = 0.35

#: Bytes as n-grams see them: letters and the bytes of longer characters stay, all else separates words.
_SYMBOLS = np.full(256, ord(" "), dtype=np.uint8)
_SYMBOLS[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
_SYMBOLS[0x80:] = range(0x80, 0x100)


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document index, n-gram and count for all n-grams of one to three bytes of lower-cased texts.

    Runs of separators count as one space, and n-grams with a space inside are left out.
    """
    symbols = _SYMBOLS[data]
    doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(offsets))
    space = symbols == ord(" ")
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    symbols, doc, space = symbols[keep].astype(np.int64), doc[keep], space[keep]
    keys = [(doc << 24 | symbols)[~space]]
    for n in (2, 3):
        if len(symbols) < n:
            continue
        count = len(symbols) - n + 1
        gram = symbols[:count].copy()
        for k in range(1, n):
            gram = gram << 8 | symbols[k : k + count]
        good = doc[:count] == doc[n - 1 :]
        if n == 3:
            good &= ~space[1:-1]
        keys.append((doc[:count] << 24 | gram)[good])
    joined = np.sort(np.concatenate(keys))
    begin = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])) if len(joined) else np.zeros(0, dtype=np.int64)
    return joined[begin] >> 24, joined[begin] & 0xFFFFFF, np.diff(np.append(begin, len(joined)))


def _lower_pieces(texts: pa.Array):
    """Number of the first text, bytes and offsets of lower-cased texts, a few hundred at a time to hold few copies."""
    for begin in range(0, len(texts), LOWERED_TEXTS):
        lower = pa.array([t.lower() if t else "" for t in texts.slice(begin, LOWERED_TEXTS).to_pylist()], pa.large_string())
        for at, data, offsets in pieces(*text_bytes(lower)):
            yield begin + at, data, offsets


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    found, index = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(index, np.concatenate(counts), minlength=len(found)).astype(np.int64)


def fit_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams in order, counted over all texts that have a language."""

    def count(batches):
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            names, index = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
            keys, totals, held = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], 0
            for at, data, offsets in _lower_pieces(batch.column("text")):
                doc, gram, n = gram_counts(data, offsets)
                keys.append(index[at + doc].astype(np.int64) << 24 | gram)
                totals.append(n)
                held += len(n)
                if held >= HELD_COUNTS:
                    (key, total), held = _added_up(keys, totals), 0
                    keys, totals = [key], [total]
            key, total = _added_up(keys, totals)
            lang = pa.DictionaryArray.from_arrays(pa.array(key >> 24, pa.int32()), pa.array(names, pa.string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([lang, pa.array(key & 0xFFFFFF, pa.int32()), pa.array(total, pa.int64())], ["lang", "gram", "n"])

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in best.orderBy("lang", "rank").collect():  # PROFILE_SIZE rows for each language
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def out_of_place(doc: np.ndarray, gram: np.ndarray, count: np.ndarray, documents: int, profiles: list[np.ndarray]) -> np.ndarray:
    """Distance of each document to each profile, from 0 (the same order) to 1 (nothing in common)."""
    order = np.lexsort((gram, -count, doc))
    doc, gram = doc[order], gram[order]
    first = np.searchsorted(doc, np.arange(documents))
    rank = np.arange(len(doc)) - first[doc]
    top = rank < PROFILE_SIZE
    doc, gram, rank = doc[top], gram[top], rank[top]
    size = np.maximum(np.bincount(doc, minlength=documents), 1)
    distances = np.empty((documents, len(profiles)))
    for k, profile in enumerate(profiles):
        by_gram = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile[by_gram], gram), len(profile) - 1)
        place = np.where(profile[by_gram][at] == gram, by_gram[at], -1)
        apart = np.where(place >= 0, np.minimum(np.abs(place - rank), PROFILE_SIZE), PROFILE_SIZE)
        distances[:, k] = np.bincount(doc, apart, minlength=documents) / size / PROFILE_SIZE
    return distances


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `lang_score` to the documents; columns that have these names are replaced.

    The score is 1 less the distance to the nearest profile; of equally near languages the first by name
    wins. A text that is null or has no letter is `und` with score 0, and so is every text without profiles.
    """
    names = sorted(profiles)
    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]

    def predict(batches):
        for batch in batches:
            texts = batch.column("__text")
            best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
            for at, data, offsets in _lower_pieces(texts):
                count = len(offsets) - 1
                distances = out_of_place(*gram_counts(data, offsets), count, [profiles[n] for n in names]) if names else np.ones((count, 1))
                best[at : at + count], score[at : at + count] = distances.argmin(axis=1), 1 - distances.min(axis=1)
            known = np.array([bool(names and t and any(map(str.isalpha, t))) for t in (text.as_py() for text in texts)], dtype=bool)
            lang = [names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0))], [*rest, "lang_pred", "lang_score"])

    chosen = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(text_col).cast("string").alias("__text"))
    schema = docs.select(*[F.col(f"`{c}`") for c in rest]).schema.add("lang_pred", "string").add("lang_score", "double")
    return chosen.mapInArrow(predict, schema)
