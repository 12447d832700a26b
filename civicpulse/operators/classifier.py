"""The agency classifier as an MLlib pipeline: TF-IDF over uni- and bigrams, multinomial LR.

Feature stages reproduce the usual smoothed TF-IDF: term counts over a vocabulary of terms found
in at least ``min_df`` training rows, times ``ln((1+N)/(1+df)) + 1``, L2-normalised per row.
MLlib's ``IDF`` stage lacks the ``+ 1``, so the idf vector, computed from the vocabulary's
document frequencies, becomes an ``ElementwiseProduct`` stage. The classifier minimises the summed log-loss plus half the squared norm
of the coefficients (C = 1, intercepts not penalised, features not rescaled); in MLlib's
averaged form that is ``regParam = 1 / n`` with ``standardization=False``.

Everything is saved as one ``PipelineModel`` of standard stages, so a reload needs no code.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    NGram,
    Normalizer,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.features import MIN_DF, TOKEN_PATTERN, vocabulary
from civicpulse.operators.logistic import minimise

MAX_ITER = 1000
# Distinct (text, label) rows of one partition; each optimiser pass is one Spark job over the partitions.
ROWS_PER_PARTITION = 200_000


def _feature_stages():
    return [
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True, minTokenLength=2),
        NGram(n=2, inputCol="_tokens", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_tokens, _bigrams) AS _terms FROM __THIS__"),
    ]


def fit(sample: DataFrame, min_df: int = MIN_DF, max_iter: int = MAX_ITER, c: float = 1.0) -> PipelineModel:
    """Fit features and classifier on ``sample`` (columns text, label).

    Requests repeat the same few complaint texts, so the classifier is fitted on distinct
    (text, label) pairs weighted by their row count: the weighted log-loss equals the row-level
    sum exactly, and the penalty uses the row count, so the optimum is the same while every
    optimiser pass reads far fewer rows. The vocabulary and idf come from row-level document
    frequencies of the sample.

    The optimum comes from ``logistic.minimise``, whose sums are taken in tasks. The MLlib model is then
    fitted with its coefficients pinned to it by equal lower and upper bounds, which yields a standard
    model. MLlib's own optimiser stops well above the minimum: it rescales rare terms badly.
    """
    n = sample.count()
    if n == 0:
        raise ValueError("no training rows: cannot fit the agency classifier")
    labels = sample.select("label").distinct().count()
    if labels < 2:
        raise ValueError(f"training data has {labels} distinct label(s); at least two are needed")
    vocab = vocabulary(sample.select("text"), min_df).orderBy(F.col("df").desc(), F.col("term")).collect()
    terms = [r["term"] for r in vocab]
    idf = [r["idf"] for r in vocab]
    front = _feature_stages()
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="_terms", outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol="features")
    featurize = PipelineModel(stages=[*front, cv, scale, norm])
    grouped = sample.groupBy("text", "label").agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    # dealt anew: a task that merged the partitions of the aggregate would hold the hash tables of all of them
    grouped = grouped.repartition(grouped.count() // ROWS_PER_PARTITION + 1)
    indexer = StringIndexer(inputCol="label", outputCol="_label_idx", stringOrderType="alphabetAsc").fit(grouped)
    train = indexer.transform(featurize.transform(grouped)).select("features", "_label_idx", "_weight").persist()
    k, d = len(indexer.labels), len(terms)
    try:
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="_label_idx",
            weightCol="_weight",
            predictionCol="_pred_idx",
            probabilityCol="_probability",
            rawPredictionCol="_raw",
            family="multinomial",
            maxIter=max_iter,
            regParam=1.0 / (c * n),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            tol=1e-9,
        )
        coef, intercept, _ = minimise(train, k, d, c, max_iter)
        pinned = DenseMatrix(k, d, coef.flatten(order="F").tolist())
        lr = lr.setLowerBoundsOnCoefficients(pinned).setUpperBoundsOnCoefficients(pinned)
        lr = lr.setLowerBoundsOnIntercepts(DenseVector(intercept)).setUpperBoundsOnIntercepts(DenseVector(intercept))
        lr_model = lr.fit(train)
    finally:
        train.unpersist()
    to_label = IndexToString(inputCol="_pred_idx", outputCol="predicted", labels=indexer.labels)
    drop = SQLTransformer(
        statement="SELECT * EXCEPT (_tokens, _bigrams, _terms, _tf, _tfidf, features, _raw, _probability, _pred_idx) FROM __THIS__"
    )
    return PipelineModel(stages=[*front, cv, scale, norm, lr_model, to_label, drop])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted``: the most probable class for each row's text (no shuffle)."""
    return model.transform(rows)


def coefficients(spark, model: PipelineModel) -> DataFrame:
    """(label, term, coefficient) rows plus one '<intercept>' row per label.

    The coefficient matrix is part of the fitted model and already lives on the driver; it is
    handed to Spark as one columnar (Arrow) batch rather than row by row.
    """
    import numpy as np
    import pandas as pd

    cv = next(s for s in model.stages if s.__class__.__name__ == "CountVectorizerModel")
    lr = next(s for s in model.stages if s.__class__.__name__ == "LogisticRegressionModel")
    labels = np.array(labels_of(model), dtype=object)
    vocab = np.array(list(cv.vocabulary) + ["<intercept>"], dtype=object)
    matrix = np.hstack([lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()[:, None]])
    frame = pd.DataFrame(
        {
            "label": np.repeat(labels, len(vocab)),
            "term": np.tile(vocab, len(labels)),
            "coefficient": matrix.ravel().astype(float),
        }
    )
    return spark.createDataFrame(frame, "label string, term string, coefficient double")


def save(model: PipelineModel, model_dir: str, name: str) -> str:
    path = f"{model_dir.rstrip('/')}/{name}"
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def labels_of(model: PipelineModel) -> list[str]:
    to_label = next(s for s in model.stages if s.__class__.__name__ == "IndexToString")
    return list(to_label.getLabels())


def with_text(rows: DataFrame) -> DataFrame:
    """Scoring text of a clean row: normalised type, one space, normalised descriptor, trimmed."""
    return rows.withColumn("text", F.trim(F.concat_ws(" ", "complaint_type_norm", "descriptor_norm")))
