"""From raw documents to token ids: the stages of the corpus pipeline in order.

Each stage takes the documents that the one before has kept, and an empty table gives an empty one. A null text counts
as empty. Ids should be unique: rows that repeat one are kept, dropped or changed alike. `run` writes the documents after every stage,
so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.bpe import encode_and_decode
from civicpulse.llm.decontamination import find_leaks
from civicpulse.llm.language_id import LEAST_SCORE, UNKNOWN, fit_profiles, predict_languages
from civicpulse.llm.near_duplicates import near_duplicates
from civicpulse.llm.queries import word_tokenizer
from civicpulse.llm.suffix_array import drop_repeated_bytes, whole_characters
from civicpulse.session import ensure_checkpoint_dir, scratch_dir, send_small_batches
from civicpulse.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject texts that are in none of the corpus's languages or have no letters; set `lang` to the predicted one."""
    ensure_checkpoint_dir(spark)
    send_small_batches(spark)
    found = predict_languages(docs, fit_profiles(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_SCORE))
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80 percent of its 5-word shingles."""
    ensure_checkpoint_dir(spark)
    send_small_batches(spark)
    dropped = near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut 200-byte strings that also occur earlier out of the texts; one copy of each and every document stay."""
    ensure_checkpoint_dir(spark)
    send_small_batches(spark)
    left = drop_repeated_bytes(docs, keep_first=True).where("n_removed > 0").dropDuplicates(["doc_id"])
    cut = docs.join(left.select("doc_id", whole_characters("kept").alias("left")), "doc_id", "left")
    text = F.coalesce("left", "text")
    return cut.withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    send_small_batches(spark)
    leaks = find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the text they decode to."""
    send_small_batches(spark)
    return encode_and_decode(docs, word_tokenizer(), keep=True).drop("decoded")


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES[:-1]:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
