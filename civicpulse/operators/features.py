"""Training data for the agency classifier: text, temporal split, rare labels, sample, terms.

The classifier reads only the complaint text (normalised type and descriptor) and predicts the
agency recorded for the request. Evaluation is temporal: the most recent months are held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "OTHER"
TEST_MONTHS = 2
RARE_LABEL_MIN = 1000
SAMPLE_SIZE = 300_000
SAMPLE_SEED = 42
MIN_DF = 5

# The sample's last hash is searched in steps of this many bits, until a range has this many rows.
RANGE_BITS = 16
RANGE_ROWS = 10_000

# Tokens: maximal runs of two or more Unicode letters, digits or underscores of lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


#: Columns of the clean layer that training reads.
TEXT_FIELDS = ["unique_key", "month", "agency", "complaint_type_norm", "descriptor_norm"]


def training_text(clean: DataFrame) -> DataFrame:
    """Rows usable for training: a recorded agency (not normalised) and non-empty text."""
    text = F.trim(F.concat_ws(" ", F.col("complaint_type_norm"), F.col("descriptor_norm")))
    return (
        clean.where(F.col("agency").isNotNull() & (F.col("agency") != ""))
        .withColumn("text", text)
        .where(F.col("text") != "")
        .select("unique_key", "month", "agency", "text")
    )


def latest_months(df: DataFrame, k: int = TEST_MONTHS) -> list[str]:
    """The ``k`` greatest distinct month values (a handful of values, read on the driver)."""
    rows = df.select("month").where(F.col("month").isNotNull()).distinct().orderBy(F.col("month").desc()).limit(k)
    return sorted(r["month"] for r in rows.collect())


def temporal_split(df: DataFrame, test_months: list[str]) -> DataFrame:
    """Tag rows 'test' in the held-out months and 'train' otherwise."""
    is_test = F.col("month").isin(test_months) if test_months else F.lit(False)
    return df.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def kept_labels(split_df: DataFrame, min_rows: int = RARE_LABEL_MIN) -> list[str]:
    """Agencies with at least ``min_rows`` training rows, sorted (one value per agency)."""
    counts = (
        split_df.where(F.col("split") == "train")
        .groupBy("agency")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_rows)
    )
    return sorted(r["agency"] for r in counts.collect())


def collapse_rare(split_df: DataFrame, kept: list[str]) -> DataFrame:
    """label is the agency when kept, else OTHER, in both splits."""
    is_kept = F.col("agency").isin(kept) if kept else F.lit(False)
    return split_df.withColumns(
        {"kept": is_kept, "label": F.when(is_kept, F.col("agency")).otherwise(F.lit(OTHER))}
    )


def _sample_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("unique_key"))


def exact_sample(train: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniform without replacement, repeatable for a seed; keys have to be unique.

    The rows with the ``n`` smallest seeded hashes of their keys. The n-th smallest is found by counting rows per range
    of hashes, then within the range it falls into. The sample is a filter, so its rows stay spread over their tasks.
    """
    wanted, bits, border = n, 0, None
    h = _sample_hash(seed)
    while True:
        inside = train if border is None else train.where(F.shiftrightunsigned(h, 64 - bits) == border)
        bits += RANGE_BITS
        counts = inside.groupBy(F.shiftrightunsigned(h, 64 - bits).alias("range")).agg(F.count(F.lit(1)).alias("n")).orderBy("range").collect()
        for row in counts:
            border = row["range"]
            if wanted <= row["n"]:
                break
            wanted -= row["n"]
        else:
            return train
        if row["n"] <= RANGE_ROWS or bits + RANGE_BITS >= 64:
            break
    prefix = F.shiftrightunsigned(h, 64 - bits)
    last = train.where(prefix == border).select(h.alias("h"), "unique_key").orderBy("h", "unique_key").limit(wanted).orderBy(F.desc("h"), F.desc("unique_key")).first()
    if last is None:
        return train.where(prefix < border)
    return train.where((prefix < border) | ((prefix == border) & (F.struct(h, F.col("unique_key")) <= F.struct(F.lit(last["h"]), F.lit(last["unique_key"])))))


def terms_expr(text: Column) -> Column:
    """Unigrams and adjacent-token bigrams of lower-cased text."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    bigrams = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - 1),
        lambda i: F.concat(F.element_at(tokens, i), F.lit(" "), F.element_at(tokens, i + 1)),
    )
    return F.when(F.size(tokens) >= 2, F.concat(tokens, bigrams)).otherwise(tokens)


def vocabulary(rows: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """Terms in at least ``min_df`` rows, with df and smoothed idf = ln((1+N)/(1+df)) + 1.

    Requests repeat the same texts, so terms are taken from each distinct text once and weighted by its rows.
    """
    texts = rows.groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    n_rows = rows.count()
    per_text = texts.select("n", F.explode(F.array_distinct(terms_expr(F.col("text")))).alias("term"))
    df = per_text.groupBy("term").agg(F.sum("n").alias("df")).where(F.col("df") >= min_df)
    return df.select(
        "term",
        (F.size(F.split("term", " "))).cast("bigint").alias("n_words"),
        "df",
        (F.log((F.lit(1.0) + n_rows) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


def tfidf(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """(row, term, tf, weight): tf times idf, L2-normalised per row; vocabulary terms only.

    Weights are computed for each distinct text and joined to its rows.
    """
    terms = rows.select("text").distinct().select("text", F.explode(terms_expr(F.col("text"))).alias("term"))
    tf = terms.groupBy("text", "term").agg(F.count(F.lit(1)).alias("tf")).join(vocab.select("term", "idf"), "term")
    raw = F.col("tf") * F.col("idf")
    texts = tf.groupBy("text").agg(F.collect_list(F.struct("term", "tf", raw.alias("raw"))).alias("terms"), F.sqrt(F.sum(raw * raw)).alias("norm"))
    weighted = texts.select("text", F.transform("terms", lambda t: F.struct(t["term"].alias("term"), t["tf"].alias("tf"), (t["raw"] / F.col("norm")).alias("weight"))).alias("terms"))
    return rows.select("unique_key", "text").join(weighted, "text").select("unique_key", F.inline("terms"))


def routing_ambiguity(training: DataFrame, min_rows: int = 20, max_top_share: float = 0.95) -> DataFrame:
    """Texts with at least ``min_rows`` rows whose most frequent agency holds under ``max_top_share``."""
    per_pair = training.groupBy("text", "agency").agg(F.count(F.lit(1)).alias("n"))
    per_text = per_pair.groupBy("text").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("agencies"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("agency"))).alias("top"),
    )
    out = per_text.select(
        "text",
        "rows",
        "agencies",
        F.col("top.agency").alias("top_agency"),
        (-F.col("top.neg_n") / F.col("rows")).alias("top_share"),
    )
    return out.where((F.col("rows") >= min_rows) & (F.col("top_share") < max_top_share))
