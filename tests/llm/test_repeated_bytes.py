"""Removal of repeated byte strings, and the suffix array, against plain searches."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from civicpulse.llm import suffix_array as module
from civicpulse.llm.suffix_array import drop_repeated_bytes, shares_prefix, suffix_array

SCHEMA = "doc_id long, text string"


def plain(rows, width, keep_first=False):
    places = defaultdict(set)
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    for doc_id, text in texts.items():
        for i in range(len(text) - width + 1):
            places[text[i : i + width]].add((doc_id, i))
    first = {string: min(at) for string, at in places.items()}
    found = {}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            same = places[text[i : i + width]]
            if len(same) > 1 and not (keep_first and (doc_id, i) == first[text[i : i + width]]):
                gone[i : i + width] = b"\1" * width
        runs = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        kept = bytes(x for x, out in zip(text, gone) if not out)
        found[doc_id] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return found


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


def test_suffix_array_equals_sorting_all_suffixes():
    rng = random.Random(3)
    for letters, size in (("a", 40), ("ab", 300), ("abcd", 500), ("\0\xff", 64), ("ab", 1), ("", 0)):
        text = "".join(rng.choices(letters, k=size)).encode("latin1") if size else b""
        order = suffix_array(text, len(text) + 1)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        for width in (3, 11):
            expected = [len(text[a : a + width]) == width and text[a : a + width] == text[b : b + width] for a, b in zip(order, order[1:])]
            assert shares_prefix(np.frombuffer(text, dtype=np.uint8), order, width).tolist() == expected


@pytest.mark.parametrize("crowd", [module.CROWD, 1])
def test_equals_the_plain_search(spark, shared_texts, monkeypatch, crowd):
    monkeypatch.setattr(module, "CROWD", crowd)
    monkeypatch.setattr(module, "ARRAY_BYTES", 3000)
    rows = [(i * 3, text) for i, text in enumerate(shared_texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = plain(rows, 200)
    assert sum(x[1] for x in expected.values()) > 5000
    assert result(drop_repeated_bytes(docs)) == expected
    assert result(drop_repeated_bytes(docs, 30)) == plain(rows, 30)
    for width in (30, 200):
        assert result(drop_repeated_bytes(docs, width, keep_first=True)) == plain(rows, width, keep_first=True)


def test_repeated_rows_missing_ids_and_empty_table(spark, shared_texts):
    rows = [(i, text) for i, text in enumerate(shared_texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    odd = docs.unionByName(docs.where("doc_id < 9")).unionByName(spark.createDataFrame([(None, shared_texts[0])], SCHEMA))
    got = drop_repeated_bytes(odd.selectExpr("*", "1 AS id", "2 AS start")).collect()
    assert len(got) == len(rows) + 10
    expected = plain(rows, 200)
    assert all((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id] for r in got if r.doc_id is not None)
    assert drop_repeated_bytes(docs.limit(0)).collect() == []
