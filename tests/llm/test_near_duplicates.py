"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from civicpulse.llm import near_duplicates as module
from civicpulse.llm.components import components
from civicpulse.llm.near_duplicates import near_duplicates, run_keys, sharing_rare_shingles
from civicpulse.llm.workspace import Workspace

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def grouped(rows, linked):
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(rows):
        for j, b in rows[:k]:
            if linked(a, b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in rows}


def edited_families(seed=5):
    """Invented texts of 3 to 600 words with copies that differ in a few words, near the threshold."""
    rng = random.Random(seed)
    texts = []
    for size in (3, 5, 6, 8, 10, 12, 14, 20, 30, 50, 80, 150, 300, 600) * 3:
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts.append(" ".join(base))
        for _ in range(5):
            words = list(base)
            for _ in range(rng.randint(0, 1 + size // 40)):
                at = rng.randrange(len(words))
                words[at : at + rng.randint(0, 1)] = [f"x{rng.randrange(10**6)}"]
            texts.append(" ".join(words[rng.randint(0, 1) :]).upper() if rng.random() < 0.2 else " ".join(words[: len(words) - rng.randint(0, 1)]))
    return texts


def test_equals_comparing_all_pairs(spark, shared_texts):
    rows = [(i * 3 % 1009, text) for i, text in enumerate([*edited_families(), *shared_texts])]
    sets = [(i, shingles(text)) for i, text in rows]
    expected = grouped(sets, lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b))
    assert len(set(expected.values())) < len(rows) - 100
    docs = spark.createDataFrame([*rows, rows[0], (None, "a b")], SCHEMA).selectExpr("*", "1 AS id", "2 AS digest").repartition(4)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    size = {i: len(s) for i, s in sets}
    wrong = [(r, expected[r.doc_id]) for r in got if r.doc_id is not None and (r.component_id, r.n_shingles) != (expected[r.doc_id], size[r.doc_id])]
    assert not wrong
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    expected = grouped([(i, i) for i in sorted({x for link in links for x in link if link[0] != link[1]})], lambda a, b: (a, b) in links or (b, a) in links)
    with Workspace(spark) as space:
        assert {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long"), space).collect()} == expected


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_links_do_not_depend_on_the_number_of_neighbours(spark, monkeypatch):
    """Made-up texts from a template with six places, each filled in one of four ways."""
    monkeypatch.setattr(module, "NEIGHBOURS", 0)
    rng = random.Random(8)
    template = [[f"t{k}_{i}" for i in range(17)] for k in range(6)]
    filled = [[[f"f{k}_{way}_{i}" for i in range(6)] for way in range(4)] for k in range(6)]
    rows = [(i, " ".join(w for k in range(6) for w in template[k] + rng.choice(filled[k]))) for i in range(400)]
    expected = grouped([(i, shingles(text)) for i, text in rows], lambda a, b: 100 * len(a & b) >= 85 * len(a | b))
    assert 20 < len(set(expected.values())) < 380
    assert {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_no_pair_is_lost_in_a_large_family(spark):
    """Sets built from shared parts: all have much in common, and few pairs are similar enough."""
    rng = random.Random(6)
    parts = [[rng.getrandbits(62) for _ in range(4)] for _ in range(40)]
    common = [rng.getrandbits(62) for _ in range(80)]
    sets = [{*common, *(x for part in rng.sample(parts, 6) for x in part)} for _ in range(600)]
    rows = spark.createDataFrame([(i, x) for i, s in enumerate(sets) for x in s], "id long, shingle long")
    members = spark.createDataFrame([(i, len(s), i % 150) for i, s in enumerate(sets)], "id long, n long, in_group long")
    similar = {(i, j) for j in range(600) for i in range(j) if i % 150 != j % 150 and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    with Workspace(spark) as space:
        got = {(r.a, r.b) for r in sharing_rare_shingles(rows, members, 85, space).collect()}
    assert len(similar) > 300 and similar <= got


def test_small_sets_that_differ_in_one_shingle_share_a_key():
    rng = np.random.default_rng(3)
    for size in range(7, 14):
        for _ in range(1500):
            larger = np.sort(rng.integers(0, 2**64, size, dtype=np.uint64))
            smaller = np.delete(larger, rng.integers(size))
            assert np.intersect1d(run_keys(larger, 0.85), run_keys(smaller, 0.85)).size
