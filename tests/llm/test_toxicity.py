"""Toxicity scores on invented texts: accuracy on rows whose labels were not used."""

from __future__ import annotations

import random

from civicpulse.llm.toxicity import fit_toxicity, score_toxicity


def test_held_out_toxic_texts_score_higher(spark):
    rng = random.Random(8)
    mild, harsh = [f"calm{i}" for i in range(200)], [f"rude{i}" for i in range(12)]  # stand-ins for harmless and toxic words
    docs, labels = [], []
    for i in range(900):
        toxic = i % 9 == 0
        docs.append((i, " ".join(rng.choices(mild, k=40) + (rng.choices(harsh, k=8) if toxic else []))))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    docs += [(5000, None), (5001, ""), (5002, "calm1 " * 20_000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = fit_toxicity(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: (r.score, r.predicted) for r in score_toxicity(table, model).collect()}
    assert len(found) == len(docs) and all(0 <= score <= 1 for score, _ in found.values())
    held_out = [i for i in range(900) if i % 2]
    right = sum(found[i][1] == (i % 9 == 0) for i in held_out)
    assert right >= 0.95 * len(held_out)
    assert {found[i][1] for i in (5000, 5001, 5002)} == {0}
