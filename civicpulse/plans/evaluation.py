"""Holdout evaluation of stored predictions: summary metrics, per-class report, confusion table.

Truth is the collapsed label of each held-out row; the prediction is the stored one of a given
model version (latest scored_at, then greatest value), or '<none>' when the key has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import evaluation as E
from civicpulse.plans.training import _TEXT_CTES_SQL, labelled
from civicpulse.sources import tables

EVALUATED_MODEL = "agency_model_20251121T020503Z.joblib"


def holdout_pairs(
    spark: SparkSession, data_dir: str, model_file: str = EVALUATED_MODEL, with_text: bool = False
) -> DataFrame:
    """(label, predicted[, text]) of every held-out row under one stored model version."""
    rows, _, _ = labelled(spark, data_dir)
    test = rows.where(F.col("split") == "test").select("unique_key", "label", "text")
    preds = E.latest_predictions(tables.agency_predictions(spark, data_dir), model_file)
    # One prediction per key on both sides: an ordinary key-balanced join.
    joined = test.join(preds.select("unique_key", "predicted_agency"), "unique_key", "left")
    cols = ["label", F.coalesce("predicted_agency", F.lit(E.MISSING)).alias("predicted")]
    return joined.select(*cols, *(["text"] if with_text else []))


def holdout_metrics_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro F1 and weighted F1 of one stored model version on the holdout."""
    return E.summary(E.confusion(holdout_pairs(spark, data_dir)))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per label of the holdout evaluation."""
    return E.per_class(E.confusion(holdout_pairs(spark, data_dir)))


def confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows per (true label, predicted label) pair."""
    return E.confusion(holdout_pairs(spark, data_dir))


_PAIRS_CTES_SQL = f"""{_TEXT_CTES_SQL},
pred AS (
    SELECT unique_key, predicted_agency FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY scored_at DESC, predicted_agency DESC) AS r
        FROM agency_predictions WHERE model_file = '{EVALUATED_MODEL}'
    ) WHERE r = 1
),
pairs AS (
    SELECT l.label, coalesce(p.predicted_agency, '<none>') AS predicted
    FROM labelled l LEFT JOIN pred p ON l.unique_key = p.unique_key WHERE l.split = 'test'
),
conf AS (SELECT label, predicted, count(*) AS n FROM pairs GROUP BY 1, 2),
lab AS (SELECT label AS k FROM conf UNION SELECT predicted FROM conf),
cls AS (
    SELECT k AS label,
           coalesce((SELECT sum(n) FROM conf WHERE label = k AND predicted = k), 0)::DOUBLE AS correct,
           coalesce((SELECT sum(n) FROM conf WHERE label = k), 0) AS support,
           coalesce((SELECT sum(n) FROM conf WHERE predicted = k), 0) AS predicted_n
    FROM lab
),
pr AS (
    SELECT label, CASE WHEN predicted_n = 0 THEN 0.0 ELSE correct / predicted_n::DOUBLE END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE correct / support::DOUBLE END AS recall, support, correct
    FROM cls
),
f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2.0 * precision * recall / (precision + recall) END AS f1
    FROM pr
)"""

CONFUSION_TABLE_SQL = f"WITH {_PAIRS_CTES_SQL}\nSELECT label, predicted, n FROM conf"

PER_CLASS_REPORT_SQL = f"WITH {_PAIRS_CTES_SQL}\nSELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f"

HOLDOUT_METRICS_FROM_PREDICTIONS_SQL = f"""WITH {_PAIRS_CTES_SQL}
SELECT CAST(sum(support) AS BIGINT) AS test_rows, round(sum(correct) / sum(support)::DOUBLE, 4) AS accuracy,
       round(avg(f1), 4) AS macro_f1, round(sum(f1 * support) / sum(support)::DOUBLE, 4) AS weighted_f1
FROM f
"""


def confusion_texts_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three texts carrying most rows of each confused (label, predicted) holdout pair."""
    return E.confusion_texts(holdout_pairs(spark, data_dir, with_text=True), 3)


CONFUSION_TEXTS_BY_PAIR_SQL = f"""WITH {_TEXT_CTES_SQL},
pred AS (
    SELECT unique_key, predicted_agency FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY scored_at DESC, predicted_agency DESC) AS r
        FROM agency_predictions WHERE model_file = '{EVALUATED_MODEL}'
    ) WHERE r = 1
),
pt AS (
    SELECT l.label, coalesce(p.predicted_agency, '<none>') AS predicted, l.text
    FROM labelled l LEFT JOIN pred p ON l.unique_key = p.unique_key WHERE l.split = 'test'
),
c AS (SELECT label, predicted, text, count(*) AS n FROM pt WHERE label <> predicted GROUP BY 1, 2, 3),
r AS (
    SELECT *, sum(n) OVER (PARTITION BY label, predicted) AS pair_rows,
           row_number() OVER (PARTITION BY label, predicted ORDER BY n DESC, text) AS rank FROM c
)
SELECT label, predicted, pair_rows, CAST(rank AS BIGINT) AS rank, text, n FROM r WHERE rank <= 3
"""
