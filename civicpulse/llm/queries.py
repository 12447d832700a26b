"""The text operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.bpe import encode_and_decode
from civicpulse.llm.decontamination import find_leaks
from civicpulse.llm.fingerprints import compare_with_edits
from civicpulse.llm.language_id import fit_profiles, predict_languages
from civicpulse.llm.near_duplicates import near_duplicates
from civicpulse.llm.recompression import drop_repeated_words
from civicpulse.llm.suffix_array import drop_repeated_bytes
from civicpulse.llm.token_files import read_token_shards, write_token_shards
from civicpulse.llm.toxicity import fit_toxicity, score_toxicity
from civicpulse.llm.url_filters import judge_urls
from civicpulse.llm.warc import page_captures, read_captures, write_pages
from civicpulse.session import ensure_checkpoint_dir, scratch_dir
from civicpulse.sources.tables import table_path

#: Which hosts and paths to take into the corpus: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Each page's URL split up and judged by the rules above.
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 2, 's') AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), fitting AS (
    SELECT DISTINCT host, path, rule_host || rule_path AS rule, verdict
    FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
), best AS (
    SELECT host, path, max_by(rule, length(rule)) AS rule, max_by(verdict, length(rule)) AS verdict FROM fitting GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN best USING (host, path)
"""


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(data_dir, name))


def word_tokenizer() -> str:
    """The file of the lower-casing tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 20-word sequences that start earlier in the corpus."""
    return drop_repeated_words(_read(spark, data_dir, "documents")).drop("kept_text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that also start elsewhere."""
    return drop_repeated_bytes(_read(spark, data_dir, "documents")).drop("kept")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as they come back from binary token files: place, length and checksum of their ids."""
    path = scratch_dir(spark, "token-shards")
    dictionary = write_token_shards(_read(spark, data_dir, "documents"), path, word_tokenizer(), end_id=1)
    return read_token_shards(spark, path, dictionary).drop("ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of each document's token ids and of the text they decode to."""
    return encode_and_decode(_read(spark, data_dir, "documents"), word_tokenizer())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 5-word shingles, and the one to keep of each."""
    return near_duplicates(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item with at most a fifth of its words edited."""
    return find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages as they come back from web archives: length and digest of the payload, and what repeats."""
    path = scratch_dir(spark, "warc")
    write_pages(_read(spark, data_dir, "pages"), path, "2025-01-01T00:00:00Z")
    return page_captures(read_captures(spark, path, keep_payload=False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from the profiles."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = fit_profiles(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; the labels of a quarter of the documents are held out from training."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they and the next document's are."""
    return compare_with_edits(_read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_read(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
