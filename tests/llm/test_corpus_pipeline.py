"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "made up", len(text)) for i, (text, lang) in enumerate(rows)], SCHEMA)


def test_near_copies_from_80_percent_on_are_dropped(spark):
    words = [f"w{k}" for k in range(104)]
    # 100 shingles; ten or twelve other words at the end leave 90 or 88 of them: 82 and 79 percent of the union
    texts = [words, [*words[:94], *(f"x{k}" for k in range(10))], [*words[:92], *(f"y{k}" for k in range(12))]]
    kept = corpus_pipeline.keep_one_of_each_group(spark, table(spark, [(" ".join(t), "en") for t in texts]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_language_stage_rejects_other_languages_and_sets_the_predicted_one(spark):
    rng = random.Random(4)
    english = "the and that with this have from they would there their what about which when make like time just know people into year your good some could them other than then now look only come over think also back after work first well even want because these give most".split()
    german = "der die und das nicht mit sich auch auf für eine wird sind noch werden nach einer durch wurde über einen haben schon wenn kann mehr zwischen immer gegen vom können wieder ihre unter dieser jahre zwei seine müssen ohne während möchte größer straße".split()
    # Made-up texts of common words; the last ones have no label or a wrong one, or are in another language.
    rows = [(" ".join(rng.choices(words, k=60)), lang) for words, lang in ((english, "en"), (german, "de")) for _ in range(30)]
    rows += [(" ".join(rng.choices(english, k=60)), None), (" ".join(rng.choices(german, k=60)), "en")]
    rows += [("Это обычный русский текст, который не относится ни к одному из выученных языков", None), ("Tämä on tavallinen suomenkielinen teksti, joka ei kuulu mihinkään opituista kielistä", None), ("12 34 !!", "en")]
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, table(spark, rows), "").collect()}
    assert kept == {i: "en" if i < 30 or i == 60 else "de" for i in range(62)}


def test_long_texts_reach_python_in_small_batches(spark):
    """Made-up texts of 20 kB: hundreds at once would fill the memory of a worker."""

    def sizes(batches):
        yield from (pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]}) for batch in batches)

    docs = spark.range(0, 600, 1, 1).selectExpr("id AS doc_id", "repeat('made up ', 2500) AS text", "'en' AS lang")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    received = [r[0] for r in kept.mapInArrow(sizes, "bytes long").collect()]
    assert sum(received) > 10e6 and max(received) < 3e6


def test_passages_leaks_and_token_ids_on_small_tables(spark, tmp_path):
    """Invented texts: two share a passage that begins inside a character, one holds a benchmark item."""
    rng = random.Random(9)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, item = words(60), words(30)
    texts = [f"é{passage} {words(20)}", f"ũ{passage} {words(20)}", f"{words(20)} {item} {words(20)}", words(30), "", None]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert len(cut) == len(texts) and cut[3].text == texts[3] and cut[4].text == ""
    assert cut[0].text == texts[0] and passage not in cut[1].text  # one copy stays in the corpus
    assert all("�" not in r.text and r.n_chars == len(r.text) for r in cut.values() if r.text)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 3, 4, 5]
    encoded = {r.doc_id: r.n_tokens for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert encoded[3] > 30 and encoded[4] == encoded[5] == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
