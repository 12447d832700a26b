"""Operators that keep heavy keys balanced, restart safety of incremental validation, and the
exactness of the classifier's solver."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpulse.operators.skew import hot_keys, join_split_hot
from civicpulse.plans.validation import read_incremental_clean, validate_new
from civicpulse.schema import RAW_FIELDS


def test_split_join_equals_plain_join(spark):
    many = spark.createDataFrame([("hot", i) for i in range(200)] + [(f"k{i}", i) for i in range(20)] + [("lonely", 1)], "k string, v int")
    one = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(20)], "k string, tag string")
    counts = many.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    assert [r["k"] for r in hot_keys(counts, "k", "n", 0.1).collect()] == ["hot"]
    split = sorted(map(tuple, join_split_hot(many, one, "k", counts, "n", "left", 0.1).select("k", "v", "tag").collect()), key=repr)
    plain = sorted(map(tuple, many.join(one, "k", "left").select("k", "v", "tag").collect()), key=repr)
    assert split == plain


SCHEMA = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", month string, source_file string, row_pos bigint, landed_at timestamp_ntz"


def _rows(file, landed, keys):
    out = []
    for pos, key in enumerate(keys):
        fields = dict(unique_key=key, created_date="2025-08-01T09:00:00.000", closed_date=None, agency="PD",
                      complaint_type="Noise", descriptor="Loud", borough="CENTRAL", incident_zip="00501", city="Town",
                      status="Open", latitude="40.7", longitude="-73.9")
        out.append(tuple(fields[f] for f in RAW_FIELDS) + ("202508", file, pos, landed))
    return out


def test_incremental_validation_redoes_an_uncommitted_run(spark):
    # Made-up landed files: an early pull, then a re-pull repeating key 2 and adding key 3.
    first = _rows("311_202508_a.json", dt.datetime(2025, 8, 20), ["1", "2"])
    second = _rows("311_202508_b.json", dt.datetime(2025, 9, 20), ["2", "3"])
    state = tempfile.mkdtemp(prefix="incr-")
    validate_new(spark, spark.createDataFrame(first, SCHEMA), state, "2025-11-21 00:00:00")
    # A stopped run leaves output under the next run id but no commit record.
    stray = spark.createDataFrame([("9",)], "unique_key string")
    stray.write.mode("overwrite").parquet(f"{state}/clean/run=2")
    assert {r["unique_key"] for r in read_incremental_clean(spark, state).collect()} == {"1", "2"}
    both = spark.createDataFrame(first + second, SCHEMA)
    done = validate_new(spark, both, state, "2025-11-21 00:00:00")
    assert done["files"] == ["311_202508_b.json"]
    clean = read_incremental_clean(spark, state).select("unique_key", "source_file").collect()
    assert sorted(map(tuple, clean)) == [("1", "311_202508_a.json"), ("2", "311_202508_a.json"), ("3", "311_202508_b.json")]
    assert validate_new(spark, both, state, "2025-11-21 00:00:00")["files"] == []


@pytest.mark.parametrize("partitions", [1, 4])
def test_classifier_reaches_the_minimum_over_any_partitions(spark, partitions):
    from pyspark.ml.linalg import Vectors

    from civicpulse.operators.logistic import minimise

    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        x = np.where(rng.random(30) < 0.1, rng.random(30), 0) if i else np.zeros(30)
        vector = Vectors.dense(x.tolist()) if i % 7 == 0 else Vectors.sparse(30, np.flatnonzero(x).tolist(), x[x > 0].tolist())
        rows.append((vector, float(int(x[:10].sum() > 0.4) + int(x[10:20].sum() > 0.6)), float(rng.integers(1, 500))))
    coef, intercept, value = minimise(spark.createDataFrame(rows, ["features", "label", "weight"]).repartition(partitions), 3, 30)
    x, y, w = np.array([r[0].toArray() for r in rows]), np.array([int(r[1]) for r in rows]), np.array([r[2] for r in rows])

    def objective(coef, intercept):
        z = x @ coef.T + intercept
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        r = (p - np.eye(3)[y]) * w[:, None]
        return -(w * np.log(p[np.arange(len(y)), y])).sum() + 0.5 * (coef**2).sum(), r.T @ x + coef, r.sum(axis=0), p

    assert np.isclose(objective(coef, intercept)[0], value)
    # plain Newton steps with the whole Hessian go on from there and gain next to nothing
    best_coef, best_intercept = coef.copy(), intercept.copy()
    ones = np.hstack([x, np.ones((len(x), 1))])
    for _ in range(20):
        _, by_coef, by_intercept, p = objective(best_coef, best_intercept)
        inner = (p[:, :, None] * np.eye(3) - p[:, :, None] * p[:, None, :]) * w[:, None, None]
        hessian = np.einsum("nab,ni,nj->aibj", inner, ones, ones).reshape(93, 93) + np.diag(np.tile([1.0] * 30 + [0.0], 3))
        step = np.linalg.lstsq(hessian, -np.hstack([by_coef, by_intercept[:, None]]).ravel(), rcond=1e-12)[0].reshape(3, 31)
        best_coef, best_intercept = best_coef + step[:, :30], best_intercept + step[:, 30]
    best = objective(best_coef, best_intercept)[0]
    assert best <= value <= best * 1.0001


@pytest.mark.parametrize("range_rows", [1, 10_000])
def test_sample_has_exactly_the_wanted_rows_and_no_shuffle(spark, monkeypatch, range_rows):
    from civicpulse.operators import features

    monkeypatch.setattr(features, "RANGE_ROWS", range_rows)
    train = spark.range(5000).select(F.col("id").cast("string").alias("unique_key"), (F.col("id") % 2).alias("label"))
    smaller: set = set()
    for n in (0, 1, 777, 4999, 5000, 9000):
        sample = features.exact_sample(train, n, 42)
        keys = {r["unique_key"] for r in sample.collect()}
        assert len(keys) == min(n, 5000) and keys >= smaller  # a larger sample of one seed holds the smaller ones
        assert "Exchange" not in sample._jdf.queryExecution().toString()
        smaller = keys
    assert features.exact_sample(train.limit(0), 5, 42).count() == 0
    halves = features.exact_sample(train, 777, 42).groupBy("label").count().collect()
    assert all(abs(r["count"] - 388) < 60 for r in halves)


def test_landed_rows_are_dealt_over_small_tasks(spark):
    from civicpulse.operators.skew import in_small_tasks

    rows = spark.range(1000).selectExpr("'one file' AS source_file", "id AS row_pos").coalesce(1)
    sizes = [len(part) for part in in_small_tasks(rows, rows=100).rdd.glom().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200


def test_keys_already_scored_are_merged_and_not_held_in_a_hash_table(spark):
    from civicpulse.operators.serving import unscored

    clean = spark.createDataFrame([("1",), ("2",), ("3",)], "unique_key string")
    scored = spark.createDataFrame([("1", "a"), ("2", "b"), ("1", "a")], "unique_key string, model_file string")
    left = unscored(clean, scored, "a")
    assert sorted(r[0] for r in left.collect()) == ["2", "3"]
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
