"""Classifier queries and the training job.

The training job labels clean rows (text, temporal split, rare agencies collapsed), draws the
exact-size sample, fits the MLlib pipeline, evaluates it on the held-out months, saves it under a
UTC-stamped version name and writes the enrichment report under the same stamp.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.operators import classifier as C
from civicpulse.operators import evaluation as E
from civicpulse.operators import features as FE
from civicpulse.plans.common import CLEAN_CTES_SQL, clean_layer
from civicpulse.session import ensure_checkpoint_dir, scratch_dir
from civicpulse.sources import reports

MODEL_PREFIX = "agency_model_"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of the clean layer, stored by columns: several small decisions read one or two of them each."""
    path = scratch_dir(spark, "training-text")
    FE.training_text(clean_layer(spark, data_dir, *FE.TEXT_FIELDS)).write.parquet(path)
    return spark.read.parquet(path)


def labelled(spark: SparkSession, data_dir: str, min_rows: int = FE.RARE_LABEL_MIN):
    """(rows with split, label and kept; test months; kept agencies)."""
    rows = training_rows(spark, data_dir)
    months = FE.latest_months(rows, FE.TEST_MONTHS)
    split = FE.temporal_split(rows, months)
    kept = FE.kept_labels(split, min_rows)
    return FE.collapse_rare(split, kept), months, kept


def training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text feature and label source: clean rows with an agency and non-empty text."""
    return FE.training_text(clean_layer(spark, data_dir, *FE.TEXT_FIELDS))


_TEXT_CTES_SQL = f"""{CLEAN_CTES_SQL},
tt AS (
    SELECT unique_key, month, agency, trim(complaint_type_norm || ' ' || descriptor_norm) AS text
    FROM clean WHERE agency IS NOT NULL AND agency <> ''
),
training AS (SELECT * FROM tt WHERE text <> ''),
test_months AS (SELECT DISTINCT month FROM training WHERE month IS NOT NULL ORDER BY month DESC LIMIT 2),
split AS (
    SELECT t.*, CASE WHEN t.month IN (SELECT month FROM test_months) THEN 'test' ELSE 'train' END AS split
    FROM training t
),
kept AS (SELECT agency FROM split WHERE split = 'train' GROUP BY agency HAVING count(*) >= 1000),
labelled AS (
    SELECT s.*, s.agency IN (SELECT agency FROM kept) AS kept,
           CASE WHEN s.agency IN (SELECT agency FROM kept) THEN s.agency ELSE 'OTHER' END AS label
    FROM split s
)"""

TRAINING_TEXT_SQL = f"WITH {_TEXT_CTES_SQL}\nSELECT unique_key, month, agency, text FROM training"


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most recent months are the test set, everything earlier trains."""
    rows = training_rows(spark, data_dir)
    return FE.temporal_split(rows, FE.latest_months(rows)).select("unique_key", "month", "split")


TEMPORAL_SPLIT_SQL = f"WITH {_TEXT_CTES_SQL}\nSELECT unique_key, month, split FROM split"


def collapse_rare_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agencies with fewer than 1,000 training rows become OTHER in both splits."""
    rows, _, _ = labelled(spark, data_dir)
    return rows.select("unique_key", "split", "agency", "label", "kept")


COLLAPSE_RARE_AGENCIES_SQL = f"WITH {_TEXT_CTES_SQL}\nSELECT unique_key, split, agency, label, kept FROM labelled"


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = labelled(spark, data_dir)
    return rows.where(F.col("split") == "train")


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-size uniform sample of the training split (key, text, label)."""
    return FE.exact_sample(_train(spark, data_dir).select("unique_key", "text", "label"), FE.SAMPLE_SIZE, FE.SAMPLE_SEED)


def exact_size_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly min(300,000, training rows) training rows drawn uniformly, seed 42."""
    return training_sample(spark, data_dir).select("unique_key", "label")


# Exact while the training split has at most 300,000 rows: then the sample is the whole split.
EXACT_SIZE_TRAINING_SAMPLE_SQL = f"WITH {_TEXT_CTES_SQL}\nSELECT unique_key, label FROM labelled WHERE split = 'train'"


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram vocabulary of the training sample with df and smoothed idf."""
    return FE.vocabulary(training_sample(spark, data_dir), FE.MIN_DF)


_TERMS_CTES_SQL = f"""{_TEXT_CTES_SQL},
fit_rows AS (SELECT unique_key, text, regexp_extract_all(lower(text), '{FE.TOKEN_PATTERN}') AS toks FROM labelled WHERE split = 'train'),
row_terms AS (
    SELECT unique_key, toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) AS terms FROM fit_rows
),
vocab AS (
    SELECT term, CAST(len(string_split(term, ' ')) AS BIGINT) AS n_words, count(*) AS df,
           ln((1 + (SELECT count(*) FROM fit_rows))::DOUBLE / (1 + count(*))::DOUBLE) + 1 AS idf
    FROM (SELECT DISTINCT unique_key, unnest(terms) AS term FROM row_terms)
    GROUP BY term HAVING count(*) >= 5
)"""

NGRAM_VOCABULARY_SQL = f"WITH {_TERMS_CTES_SQL}\nSELECT term, n_words, df, idf FROM vocab"


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training-sample row and vocabulary term: count and L2-normalised TF-IDF weight."""
    sample = training_sample(spark, data_dir).checkpoint(eager=True)
    return FE.tfidf(sample, FE.vocabulary(sample, FE.MIN_DF))


TFIDF_WEIGHTS_SQL = f"""WITH {_TERMS_CTES_SQL},
tf AS (
    SELECT unique_key, term, count(*) AS tf FROM (SELECT unique_key, unnest(terms) AS term FROM row_terms) GROUP BY 1, 2
),
w AS (SELECT tf.unique_key, tf.term, tf.tf, tf.tf * v.idf AS raw FROM tf JOIN vocab v ON tf.term = v.term)
SELECT unique_key, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY unique_key)) AS weight FROM w
"""


def routing_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint texts routed to several agencies, with the top agency's share."""
    return FE.routing_ambiguity(training_text(spark, data_dir))


ROUTING_AMBIGUITY_SQL = f"""WITH {_TEXT_CTES_SQL},
p AS (SELECT text, agency, count(*) AS n FROM training GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY text ORDER BY n DESC, agency ASC) AS rk,
             sum(n) OVER (PARTITION BY text) AS rows, count(*) OVER (PARTITION BY text) AS agencies FROM p)
SELECT text, CAST(rows AS BIGINT) AS rows, CAST(agencies AS BIGINT) AS agencies, agency AS top_agency,
       n::DOUBLE / rows::DOUBLE AS top_share
FROM r WHERE rk = 1 AND rows >= 20 AND n::DOUBLE / rows::DOUBLE < 0.95
"""


# --------------------------------------------------------------------------------------------
# Model fitting, evaluation and the training job
# --------------------------------------------------------------------------------------------

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("train_rows_sampled", T.LongType()),
        T.StructField("train_rows_available", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("test_months", T.ArrayType(T.StringType())),
        T.StructField("classes_kept", T.ArrayType(T.StringType())),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("macro_f1", T.DoubleType()),
        T.StructField("model_file", T.StringType()),
    ]
)


def evaluate(model: PipelineModel, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summary, per-class) of the model's predictions on labelled test rows, each distinct text predicted once."""
    ensure_checkpoint_dir(test.sparkSession)
    texts = test.groupBy("text", "label").agg(F.count(F.lit(1)).alias("n"))
    conf = C.predict(model, texts).groupBy("label", "predicted").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    return E.summary(conf), E.per_class(conf)


def run_training(
    spark: SparkSession,
    rows: DataFrame,
    test_months: list[str],
    kept: list[str],
    model_dir: str,
    report_dir: str,
    sample_size: int = FE.SAMPLE_SIZE,
    seed: int = FE.SAMPLE_SEED,
    min_df: int = FE.MIN_DF,
    max_iter: int = C.MAX_ITER,
    rare_label_min: int = FE.RARE_LABEL_MIN,
) -> tuple[DataFrame, PipelineModel, str]:
    """Fit, evaluate, save. Returns (one-row report, model, saved path).

    The saved version is also recorded in ``<model_dir>/_versions`` (name, time, settings, path),
    the table the serving side picks its model from.

    Fails with a clear error, saving nothing, when training is empty or has a single label.
    """
    ensure_checkpoint_dir(spark)
    train = rows.where(F.col("split") == "train").select("unique_key", "text", "label")
    available = train.count()
    if available == 0:
        raise ValueError("no training rows: the temporal split left every row in the test months")
    sample = FE.exact_sample(train, sample_size, seed).checkpoint(eager=True)
    sampled = sample.count()
    model = C.fit(sample, min_df=min_df, max_iter=max_iter)
    summary, classes = evaluate(model, rows.where(F.col("split") == "test"))
    s = summary.first()
    now = _dt.datetime.now(_dt.timezone.utc)
    name = MODEL_PREFIX + reports.stamp(now)
    path = C.save(model, model_dir, name)
    versions = spark.createDataFrame(
        [(name, now.replace(tzinfo=None), sample_size, min_df, max_iter, rare_label_min, sorted(test_months), path)],
        "model_file string, saved_at timestamp_ntz, sample_cap bigint, min_df bigint, max_iter bigint, "
        "rare_label_min bigint, test_months array<string>, path string",
    )
    versions.coalesce(1).write.mode("append").parquet(f"{model_dir.rstrip('/')}/_versions")
    row = (sampled, available, s["test_rows"], sorted(test_months), sorted(kept), s["accuracy"], s["macro_f1"], name)
    report = spark.createDataFrame([row], REPORT_SCHEMA)
    per_class = reports.keyed_map(classes, "label", ["precision", "recall", "f1", "support"], "per_class")
    full = report.withColumn("_one", F.lit(1)).join(per_class.withColumn("_one", F.lit(1)), "_one").drop("_one")
    reports.write_report(spark, full.withColumn("run_at", F.lit(now.strftime("%Y-%m-%d %H:%M:%S"))), report_dir, "enrichment", reports.stamp(now))
    return report, model, path


def model_registry(spark: SparkSession, data_dir: str) -> str:
    """Model folder for models trained from ``data_dir`` in this session's shared folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/model-registry-{digest}"


_TRAINED: dict[tuple[str, str], tuple[DataFrame, str]] = {}


def train_agency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job; returns its run report."""
    rows, months, kept = labelled(spark, data_dir)
    registry = model_registry(spark, data_dir)
    report, _, path = run_training(spark, rows, months, kept, f"{registry}/models", f"{registry}/reports")
    _TRAINED[(spark.sparkContext.applicationId, data_dir)] = (report, path)
    return report


def trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of a model trained from ``data_dir`` in this session, training one if needed."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _TRAINED:
        train_agency_model(spark, data_dir)
    return _TRAINED[key][1]


def save_versioned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model; list what the saved version holds (stage by stage)."""
    path = trained_model_path(spark, data_dir)
    model = C.load(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    rows = [(name, i, type(s).__name__) for i, s in enumerate(model.stages)]
    return spark.createDataFrame(rows, "model_file string, stage bigint, stage_class string")


def fit_agency_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the classifier fitted on the training sample (plus intercepts)."""
    sample = training_sample(spark, data_dir).checkpoint(eager=True)
    return C.coefficients(spark, C.fit(sample))


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted agency of every held-out row from its text alone."""
    rows, _, _ = labelled(spark, data_dir)
    model = C.load(trained_model_path(spark, data_dir))
    test = rows.where(F.col("split") == "test")
    return C.predict(model, test).select("unique_key", "month", "label", "predicted")


def classifier_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-memory versus reloaded predictions of the saved model on the holdout rows."""
    rows, months, kept = labelled(spark, data_dir)
    registry = model_registry(spark, data_dir)
    _, model, path = run_training(spark, rows, months, kept, f"{registry}/models", f"{registry}/reports")
    test = rows.where(F.col("split") == "test").select("unique_key", "text")
    before = C.predict(model, test).select("unique_key", F.col("predicted").alias("before"))
    after = C.predict(C.load(path), test).select("unique_key", F.col("predicted").alias("after"))
    return before.join(after, "unique_key").withColumn("same", F.col("before") == F.col("after"))


ROLLING_SKIP = 3


def rolling_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all earlier months and test on the next, for every month but the first three."""
    rows = training_rows(spark, data_dir)
    months = sorted(r["month"] for r in rows.select("month").distinct().collect() if r["month"] is not None)
    out = []
    for m in months[ROLLING_SKIP:]:
        split = rows.where(F.col("month") <= m).withColumn(
            "split", F.when(F.col("month") == m, F.lit("test")).otherwise(F.lit("train"))
        )
        kept = FE.kept_labels(split, FE.RARE_LABEL_MIN)
        lab = FE.collapse_rare(split, kept)
        train = lab.where(F.col("split") == "train").select("unique_key", "text", "label")
        sample = FE.exact_sample(train, FE.SAMPLE_SIZE, FE.SAMPLE_SEED).checkpoint(eager=True)
        test = lab.where(F.col("split") == "test")
        labels = [r["label"] for r in sample.select("label").distinct().limit(2).collect()]
        if len(labels) == 1:
            # A single training label: the fitted model is the constant prediction of it.
            pairs = test.select("label", F.lit(labels[0]).alias("predicted"))
            summary = E.summary(E.confusion(pairs))
        else:
            summary, _ = evaluate(C.fit(sample), test)
        s = summary.first()
        out.append((m, train.count(), s["test_rows"], s["accuracy"], s["macro_f1"]))
    schema = "month string, train_rows bigint, test_rows bigint, accuracy double, macro_f1 double"
    return spark.createDataFrame(out, schema)
