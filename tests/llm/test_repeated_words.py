"""Removal of repeated word sequences against a plain search over all windows."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from civicpulse.llm.recompression import drop_repeated_words

SCHEMA = "doc_id long, text string"


def plain(rows, window):
    first_at, words = {}, {}
    for doc_id, text in sorted(rows):
        words[doc_id] = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for i in range(len(words[doc_id]) - window + 1):
            first_at.setdefault(tuple(words[doc_id][i : i + window]), (doc_id, i))
    found = {}
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first_at[tuple(own[i : i + window])] < (doc_id, i):
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        found[doc_id] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return found


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in df.collect()}


def test_equals_the_plain_search(spark, shared_texts):
    rows = [(i * 3, text) for i, text in enumerate(shared_texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for window in (20, 6):
        expected = plain(rows, window)
        assert sum(removed for _, removed, _ in expected.values()) > 500
        assert result(drop_repeated_words(docs, window)) == expected


def test_repeated_rows_clashing_columns_and_missing_ids(spark, shared_texts):
    rows = [(i, text) for i, text in enumerate(shared_texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    odd = docs.unionByName(docs.where("doc_id < 9")).unionByName(spark.createDataFrame([(None, shared_texts[0])], SCHEMA))
    odd = odd.withColumns({"id": F.lit("x"), "spans": F.lit(1), "packed": F.lit(None), "content": F.lit(2)})
    got = drop_repeated_words(odd).collect()
    assert len(got) == len(rows) + 10
    expected = plain(rows, 20)
    assert all((r.n_words, r.n_removed, r.kept_sha256) == expected[r.doc_id] for r in got if r.doc_id is not None)
    assert [r.n_removed for r in got if r.doc_id is None] == [0]


def test_empty_table(spark):
    assert drop_repeated_words(spark.createDataFrame([], SCHEMA)).collect() == []
