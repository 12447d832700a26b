"""Text features, sampling, metrics and the ordered-numbering operators."""

import math

from pyspark.sql import functions as F

from civicpulse.operators import evaluation as E
from civicpulse.operators import features as FE
from civicpulse.operators import ingestion as I


def test_terms_example(spark):
    df = spark.createDataFrame([("NOISE - LOUD N/A",)], "text string")
    terms = df.select(FE.terms_expr(F.col("text")).alias("t")).first()["t"]
    assert sorted(terms) == sorted(["noise", "loud", "noise loud"])


def test_vocabulary_idf(spark):
    rows = [(f"k{i}", "AAA BBB" if i < 6 else "CCC", "X") for i in range(10)]
    df = spark.createDataFrame(rows, "unique_key string, text string, label string")
    vocab = {r["term"]: r for r in FE.vocabulary(df, 5).collect()}
    assert set(vocab) == {"aaa", "bbb", "aaa bbb", "ccc"} - {"ccc"}
    assert math.isclose(vocab["aaa"]["idf"], math.log(11 / 7) + 1)
    weights = FE.tfidf(df, FE.vocabulary(df, 5)).groupBy("unique_key").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert all(math.isclose(r["s"], 1.0) for r in weights.collect())


def test_exact_sample_size_and_repeatability(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("unique_key"), F.lit("t").alias("text"))
    a = FE.exact_sample(df, 1234, 42)
    b = FE.exact_sample(df.repartition(5), 1234, 42)
    ka = sorted(r[0] for r in a.select("unique_key").collect())
    assert len(ka) == 1234 and len(set(ka)) == 1234
    assert ka == sorted(r[0] for r in b.select("unique_key").collect())
    assert FE.exact_sample(df, 10_000, 42).count() == 5000


def test_collapse_rare(spark):
    rows = [(f"a{i}", "202401", "A", "t", "train") for i in range(1000)]
    rows += [(f"b{i}", "202401", "B", "t", "train") for i in range(999)]
    rows += [("c0", "202403", "C", "t", "test")]
    df = spark.createDataFrame(rows, "unique_key string, month string, agency string, text string, split string")
    kept = FE.kept_labels(df, 1000)
    assert kept == ["A"]
    labels = {r["agency"]: r["label"] for r in FE.collapse_rare(df, kept).select("agency", "label").distinct().collect()}
    assert labels == {"A": "A", "B": "OTHER", "C": "OTHER"}


def test_metrics_example(spark):
    pairs = spark.createDataFrame([("A", "A"), ("A", "A"), ("A", "A"), ("B", "A")], "label string, predicted string")
    s = E.summary(E.confusion(pairs)).first()
    assert (s["test_rows"], s["accuracy"], s["macro_f1"], s["weighted_f1"]) == (4, 0.75, 0.4286, 0.6429)
    per = {r["label"]: r for r in E.per_class(E.confusion(pairs)).collect()}
    assert per["B"]["precision"] == 0.0 and per["B"]["f1"] == 0.0 and per["B"]["support"] == 1


def test_month_windows(spark):
    got = [tuple(r) for r in I.month_windows(spark, "2024-11-15 00:00:00", "2025-02-01 00:00:00").orderBy("month").collect()]
    assert [g[0] for g in got] == ["202411", "202412", "202501"]
    assert str(got[0][1]) == "2024-11-15 00:00:00" and str(got[0][2]) == "2024-12-01 00:00:00"
    assert str(got[-1][2]) == "2025-02-01 00:00:00"


def test_paging_four_rows_page_size_two(spark):
    df = spark.createDataFrame([(k,) for k in ["d", "b", "a", "c"]], "unique_key string")
    got = [tuple(r) for r in I.paged(df, 2).orderBy("unique_key").collect()]
    assert got == [("a", 0, 0), ("b", 0, 1), ("c", 1, 0), ("d", 1, 1)]
