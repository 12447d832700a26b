"""Classification metrics from (label, predicted) rows, computed as small aggregates.

All metrics come from the confusion table (one row per occurring label pair). Precision, recall
and F1 are 0 where undefined. Macro F1 averages over every label seen in truth or predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = "<none>"


def confusion(pairs: DataFrame) -> DataFrame:
    """Row count per (label, predicted) pair that occurs."""
    return pairs.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def per_class(conf: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label occurring in truth or predictions."""
    return _per_class(conf).drop("correct")


def _per_class(conf: DataFrame) -> DataFrame:
    truth = conf.groupBy(F.col("label").alias("k")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n"))).alias("correct")
    )
    pred = conf.groupBy(F.col("predicted").alias("k")).agg(F.sum("n").alias("predicted_n"))
    both = truth.join(pred, "k", "full_outer")
    support = F.coalesce("support", F.lit(0)).cast("bigint")
    correct = F.coalesce("correct", F.lit(0)).cast("double")
    p = F.coalesce(F.try_divide(correct, F.col("predicted_n").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(correct, support.cast("double")), F.lit(0.0))
    out = both.select(
        F.col("k").alias("label"), p.alias("precision"), r.alias("recall"), support.alias("support"), correct.alias("correct")
    )
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return out.withColumn("f1", f1).select("label", "precision", "recall", "f1", "support", "correct")


def summary(conf: DataFrame, places: int = 4) -> DataFrame:
    """test_rows, accuracy, macro_f1 and weighted_f1, rounded halves away from zero."""
    totals = _per_class(conf).agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.sum("correct").alias("correct"),
        F.avg("f1").alias("macro"),
        F.sum(F.col("f1") * F.col("support")).alias("wsum"),
    )

    def rate(n: str):
        return F.coalesce(F.try_divide(F.col(n), F.col("test_rows").cast("double")), F.lit(0.0))

    return totals.select(
        "test_rows",
        F.round(rate("correct"), places).alias("accuracy"),
        F.round(F.coalesce(F.col("macro"), F.lit(0.0)), places).alias("macro_f1"),
        F.round(rate("wsum"), places).alias("weighted_f1"),
    )


def latest_predictions(predictions: DataFrame, model_file: str | None = None) -> DataFrame:
    """One prediction per (model_file, key): latest scored_at, then greatest predicted_agency."""
    p = predictions if model_file is None else predictions.where(F.col("model_file") == model_file)
    best = F.max(F.struct("scored_at", "predicted_agency"))
    return p.groupBy("model_file", "unique_key").agg(best.alias("b")).select(
        "model_file", "unique_key", F.col("b.predicted_agency").alias("predicted_agency")
    )


def confusion_texts(pairs_with_text: DataFrame, per_pair: int = 3) -> DataFrame:
    """For each confused (label, predicted) pair, the texts carrying most of its rows.

    Rows are first counted per (label, predicted, text) -- one row per distinct text of a pair --
    and only those counts are ranked within each pair. A top-k report: ``per_pair`` texts a pair.
    """
    from pyspark.sql import Window

    confused = pairs_with_text.where(F.col("label") != F.col("predicted"))
    counts = confused.groupBy("label", "predicted", "text").agg(F.count(F.lit(1)).alias("n"))
    pair_total = Window.partitionBy("label", "predicted")
    ranked = counts.withColumns(
        {
            "pair_rows": F.sum("n").over(pair_total),
            "rank": F.row_number().over(pair_total.orderBy(F.col("n").desc(), F.col("text"))).cast("bigint"),
        }
    )
    return ranked.where(F.col("rank") <= per_pair).select("label", "predicted", "pair_rows", "rank", "text", "n")
