"""Benchmark items in documents against the edit distance to every stretch of words."""

from __future__ import annotations

import random

from civicpulse.llm.decontamination import allowed_edits, find_leaks


def nearest(item, words):
    """Edit distance of the item to the nearest stretch of the words."""
    line = [0] * (len(words) + 1)
    for wanted in item:
        above, line = line, [line[0] + 1]
        for k, word in enumerate(words):
            line.append(min(above[k] + (word != wanted), above[k + 1] + 1, line[k] + 1))
    return min(line)


def found(spark, items, docs):
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(docs)], "doc_id long, text string")
    return find_leaks(table, benchmark).collect()


def test_inserted_and_deleted_words_cost_one_edit_each(spark):
    item = [f"w{k}" for k in range(20)]
    before, after = [f"a{k}" for k in range(30)], [f"b{k}" for k in range(30)]
    longer, shorter = [*item[:10], "x", "y", "z", *item[10:]], [*item[:8], *item[11:]]
    docs = [[*before, *longer, *after], [*before, *shorter, *after], shorter, longer, [*before, *item[:8], *item[13:], *after]]
    got = sorted((r.doc_id, r.distance, r.first_word) for r in found(spark, [item], docs))
    assert got == [(0, 3, 30), (1, 3, 30), (2, 3, 0), (3, 3, 0)]


def test_equals_comparing_every_stretch(spark):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(400)]
    items = [rng.choices(vocabulary, k=size) for size in (5, 7, 10, 16, 25, 40, 60) * 3]
    docs = []
    for item in items * 3:
        words = list(item)
        for _ in range(allowed_edits(len(item), 0.8) + rng.randint(-1, 1)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
        docs.append([*rng.choices(vocabulary, k=rng.choice((0, 20))), *words, *rng.choices(vocabulary, k=rng.choice((0, 20)))])
    distances = {(d, i): nearest(item, words) for d, words in enumerate(docs) for i, item in enumerate(items)}
    expected = {k: v for k, v in distances.items() if v <= allowed_edits(len(items[k[1]]), 0.8)}
    assert {(r.doc_id, r.item_id): r.distance for r in found(spark, items, docs)} == expected


def test_many_near_equal_items_are_all_found(spark):
    """Made-up items that share nearly all their runs of words, in copies with as many deletions as count."""
    rng = random.Random(5)
    base = [f"w{k}" for k in range(100)]
    items = [[*base[: 2 * i], f"own{i}", *base[2 * i + 1 :]] for i in range(40)]
    docs = []
    for item in items[::2]:
        gone = set(rng.sample(range(len(item)), 18))
        docs.append([f"a{len(docs)}", *(word for k, word in enumerate(item) if k not in gone), "b"])
    expected = {(d, i) for d, words in enumerate(docs) for i, item in enumerate(items) if nearest(item, words) <= 20}
    assert len(expected) == 800
    assert {(r.doc_id, r.item_id) for r in found(spark, items, docs)} == expected


def test_odd_rows(spark):
    """Null, empty and very long texts, repeated rows, missing ids, clashing column names and empty tables."""
    item = "one two three four five six seven"
    benchmark = spark.createDataFrame([(1, item, "x"), (1, item, "y"), (None, item, ""), (2, None, ""), (3, "", ""), (4, "one two", "")], "item_id long, text string, doc_id string")
    rows = [(1, item, 5), (1, item, 5), (2, None, 0), (3, "", 0), (None, item, 0), (4, "word " * 300_000 + item.upper(), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    assert sorted(tuple(r) for r in find_leaks(docs, benchmark).collect()) == [(1, 1, 0, 0), (4, 1, 0, 300_000)]
    assert find_leaks(docs.limit(0), benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0
