"""Language profiles on invented texts: held-out accuracy, and what has no language."""

from __future__ import annotations

import random

from civicpulse.llm.language_id import UNKNOWN, fit_profiles, predict_languages


def test_held_out_texts_get_their_language_and_texts_without_letters_none(spark):
    rng = random.Random(6)
    # Made-up languages: words of syllables that the others use less.
    syllables = {"xa": ["ka", "ti", "mo", "ren"], "xb": ["sch", "ung", "der", "ti"], "xc": ["é", "ou", "que", "mo"]}
    rows = []
    for i in range(240):
        lang = rng.choice(list(syllables))
        rows.append((i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.choice([3, 40]))), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = fit_profiles(docs.where("doc_id % 3 <> 1"))
    odd = [None, "", "½ ² ③", "12 _ !", "\U0001f600"]
    texts = docs.where("doc_id % 3 = 1").select("doc_id", "text").unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in predict_languages(texts, profiles).collect()}
    assert all(found[1000 + i][0] == UNKNOWN for i in range(len(odd)))
    right = sum(found[i][0] == lang for i, _, lang in rows if i % 3 == 1)
    assert right >= 0.97 * sum(i % 3 == 1 for i, _, _ in rows)
    assert all(0 <= score <= 1 for _, score in found.values())
