"""The classifier from fit to saved version, the training job and its evaluation, on invented requests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from civicpulse.operators import classifier
from civicpulse.plans.training import run_training

SUBJECTS = {"DOT": ["STREET LIGHT OUT", "POTHOLE"], "NYPD": ["LOUD MUSIC", "BLOCKED DRIVEWAY"], "HPD": ["NO HEAT", "MOLD"]}


def requests(count: int = 600) -> list[tuple]:
    """Made-up requests; every tenth goes to another agency than its text suggests."""
    rng = random.Random(2)
    rows = []
    for i in range(count):
        agency = rng.choice(list(SUBJECTS))
        text = rng.choice(SUBJECTS[agency]) + rng.choice(["", " AGAIN", " AT NIGHT"])
        label = rng.choice(list(SUBJECTS)) if i % 10 == 0 else agency
        rows.append((str(i), text, label, "test" if i % 5 == 0 else "train"))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(requests(), "unique_key string, text string, label string, split string").cache()


def test_fitted_coefficients_minimise_the_row_level_objective(spark, labelled):
    """Moving any single coefficient a little never lowers the objective, computed row by row in plain Python."""
    train = labelled.where("split = 'train'")
    model = classifier.fit(train)
    found = {(r["label"], r["term"]): r["coefficient"] for r in classifier.coefficients(spark, model).collect()}
    features = model.transform(train).count(), model.stages[3].vocabulary
    assert features[0] == train.count() and {t for _, t in found} == {*features[1], "<intercept>"}

    rows = [(text.lower().split(), label) for _, text, label, split in requests() if split == "train"]
    texts = [words + [f"{a} {b}" for a, b in zip(words, words[1:])] for words, _ in rows]
    df = {t: sum(t in terms for terms in texts) for t in features[1]}
    vectors = []
    for terms in texts:
        raw = {t: terms.count(t) * (math.log((1 + len(rows)) / (1 + df[t])) + 1) for t in set(terms) if t in df}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        vectors.append({**{t: v / norm for t, v in raw.items()}, "<intercept>": 1.0})

    def objective(coefficients: dict) -> float:
        loss = 0.0
        for vector, (_, label) in zip(vectors, rows):
            scores = {k: sum(coefficients[k, t] * v for t, v in vector.items()) for k in SUBJECTS}
            loss += math.log(sum(map(math.exp, scores.values()))) - scores[label]
        return loss + 0.5 * sum(v * v for (_, t), v in coefficients.items() if t != "<intercept>")

    least = objective(found)
    for key in random.Random(1).sample(sorted(found), 12):
        for change in (-0.3, 0.3):
            assert objective({**found, key: found[key] + change}) > least * (1 - 1e-5)


def test_saved_model_predicts_alike_and_null_text_gets_a_label(spark, labelled, tmp_path):
    model = classifier.fit(labelled.where("split = 'train'"))
    loaded = classifier.load(classifier.save(model, str(tmp_path), "version"))
    odd = spark.createDataFrame([("a", ""), ("b", "never seen"), ("c", "x" * 5000)], "unique_key string, text string")
    rows = labelled.select("unique_key", "text").unionByName(odd)
    before, after = (dict(classifier.predict(m, rows).select("unique_key", "predicted").collect()) for m in (model, loaded))
    assert before == after and len(before) == rows.count()
    assert set(before.values()) <= set(SUBJECTS)


def test_training_job_reports_what_its_saved_version_predicts(spark, labelled, tmp_path):
    report, model, path = run_training(spark, labelled, ["202501"], list(SUBJECTS), str(tmp_path / "models"), str(tmp_path / "reports"))
    summary = report.first()
    test = classifier.predict(classifier.load(path), labelled.where("split = 'test'"))
    right = test.where(F.col("label") == F.col("predicted")).count()
    assert (summary["test_rows"], summary["accuracy"]) == (test.count(), round(right / test.count(), 4))
    assert (summary["train_rows_sampled"], summary["train_rows_available"]) == (480, 480)
    versions = spark.read.parquet(str(tmp_path / "models" / "_versions")).collect()
    assert [v["model_file"] for v in versions] == [summary["model_file"]] and path.endswith(summary["model_file"])


def test_training_needs_rows_and_two_labels(spark, labelled, tmp_path):
    for rows, message in ((labelled.where("split = 'test'"), "no training rows"), (labelled.where("label = 'HPD'"), "at least two")):
        with pytest.raises(ValueError, match=message):
            run_training(spark, rows, [], [], str(tmp_path / "models"), str(tmp_path / "reports"))
    assert not (tmp_path / "models").exists()


def test_fitting_merges_no_partitions_of_an_aggregate(spark, monkeypatch):
    """A task that reads many partitions of an aggregate one after the other keeps the memory of all."""
    import pytest

    from civicpulse.operators import classifier

    class Stop(Exception):
        pass

    def look(train, *settings):
        raise Stop(train._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(classifier, "minimise", look)
    sample = spark.createDataFrame([(f"noise street {i % 9}", "AB"[i % 2]) for i in range(90)], "text string, label string")
    with pytest.raises(Stop) as stopped:
        classifier.fit(sample)
    assert "Coalesce " not in str(stopped.value)
