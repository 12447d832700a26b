"""Fingerprints against texts edited in Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from civicpulse.llm import fingerprints
from civicpulse.llm.fingerprints import changed_sections, compare_with_edits, fingerprint, likeness

SCHEMA = "doc_id long, text string"


def test_edited_texts_and_likeness(spark, shared_texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "_PER_BUCKET", 7)
    rows = [((i * 37) % 1009 - 50, text) for i, text in enumerate(shared_texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.doc_id: r for r in compare_with_edits(docs.selectExpr("*", "0 AS id", "1 AS print")).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    prints = {}
    for (doc_id, text), (next_id, after) in zip(order, order[1:] + order[:1]):
        text, after, row = text or "", after or "", got[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert (row.near_next == 1) == (text == after)
        assert 0 <= row.near_next <= 1 and (len(text) < 300 or row.near_edited > 0 or len(set(text)) < 3)
    assert len(set(prints.values())) == len(prints) and len(got) == len(rows)


def test_changed_branches_show_where_the_edit_is(spark):
    text = "\n".join(f"paragraph {i}" for i in range(64))
    row = spark.createDataFrame([(text, text.replace("paragraph 20\n", "another\n"))], "a string, b string")
    row = row.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    assert row.select(changed_sections(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("b"))).first()[:] == ([1], 63 / 64)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], SCHEMA)
    assert compare_with_edits(docs).count() == 4
    assert compare_with_edits(docs.limit(0)).collect() == []


def test_ids_may_be_hashes_or_lie_far_off(spark):
    largest = 2**63 - 1
    for ids in ([-largest - 1, 0, 4 * 10**18, largest], [*range(5000), largest]):
        docs = spark.createDataFrame([(i, f"text {i}") for i in ids], SCHEMA)
        linked = fingerprints.with_next(docs.select(F.col("doc_id").alias("id"), "text", F.lit("").alias("print")))
        following = dict(zip(ids, [ids[-1], *ids[:-1]]))
        assert {r.id: r.next_text for r in linked.collect()} == {i: f"text {n}" for i, n in following.items()}
