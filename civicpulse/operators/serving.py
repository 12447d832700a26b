"""Serving: the model to serve, batch and incremental scoring, the enriched view and its reports.

Predictions live in their own table, one model version per table build, tagged with the model
that produced them; they are joined to the clean requests at query time and never overwrite
source values.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.numeric import pct
from civicpulse.operators import classifier as C
from civicpulse.operators.evaluation import latest_predictions


#: Columns of the clean layer that scoring reads.
SCORED_FIELDS = ["unique_key", "complaint_type_norm", "descriptor_norm"]


def latest_version(model_versions: DataFrame) -> DataFrame:
    """The version whose name sorts last (names carry a sortable UTC stamp); error when none."""
    top = model_versions.orderBy(F.col("model_file").desc()).limit(1)
    if top.count() == 0:
        raise FileNotFoundError("no saved model version: train a model before serving")
    return top


def served_predictions(predictions: DataFrame, model_file: str) -> DataFrame:
    """One stored prediction per key of the served version (latest scored_at, greatest value)."""
    return latest_predictions(predictions, model_file)


def enriched_view(clean: DataFrame, predictions: DataFrame) -> DataFrame:
    """Clean rows left-joined to one prediction per key; prediction_matches is NULL-propagating.

    Both sides hold at most one row per key, so the join is balanced on the key.
    """
    p = predictions.select("unique_key", "predicted_agency", "model_file")
    return clean.join(p, "unique_key", "left").withColumn(
        "prediction_matches", F.col("agency") == F.col("predicted_agency")
    )


def agreement_by_agency(enriched: DataFrame, k: int = 10) -> DataFrame:
    """For the ``k`` largest recorded agencies: rows and percent of matching predictions."""
    hit = F.when(F.col("prediction_matches"), F.lit(1.0)).otherwise(F.lit(0.0))
    per_agency = enriched.groupBy("agency").agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("_hits"))
    order = [F.col("n").desc(), F.col("agency").asc_nulls_last()]
    top = per_agency.orderBy(*order).limit(k)
    return top.select(
        "agency", "n", F.round(pct("_hits", "n"), 2).alias("pct_match")
    )


def version_agreement(predictions: DataFrame, model_files: list[str]) -> DataFrame:
    """Per ordered pair of versions (a < b): shared keys, agreeing keys and percent agreeing.

    Each key's predictions are gathered into one small map (one entry per version), and every
    pair is then a pair of conditional counts in a single aggregate -- no per-key pair rows.
    """
    latest = latest_predictions(predictions)
    per_key = latest.groupBy("unique_key").agg(
        F.map_from_entries(F.collect_list(F.struct("model_file", "predicted_agency"))).alias("m")
    )
    pairs = [(a, b) for i, a in enumerate(sorted(model_files)) for b in sorted(model_files)[i + 1:]]
    if not pairs:
        return per_key.sparkSession.createDataFrame(
            [], "model_a string, model_b string, shared_keys bigint, agree bigint, pct_agree double"
        )
    aggs = []
    for i, (a, b) in enumerate(pairs):
        pa, pb = F.col("m")[a], F.col("m")[b]
        both = pa.isNotNull() & pb.isNotNull()
        aggs += [F.count_if(both).alias(f"s{i}"), F.count_if(both & (pa == pb)).alias(f"a{i}")]
    wide = per_key.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("model_a"),
            F.lit(b).alias("model_b"),
            F.col(f"s{i}").alias("shared_keys"),
            F.col(f"a{i}").alias("agree"),
            F.round(pct(f"a{i}", f"s{i}"), 2).alias("pct_agree"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def coverage(predictions: DataFrame, clean_keys: DataFrame) -> DataFrame:
    """Per stored version: rows, repeated rows, covered, missing and orphan keys."""
    per_key = predictions.groupBy("model_file", "unique_key").agg(F.count(F.lit(1)).alias("c"))
    keys = clean_keys.select("unique_key").withColumn("_clean", F.lit(True))
    n_clean = keys.count()
    tagged = per_key.join(keys, "unique_key", "left")
    return tagged.groupBy("model_file").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.sum(F.col("c") - 1).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("_clean").isNotNull()).alias("covered"),
        (F.lit(n_clean) - F.count_if(F.col("_clean").isNotNull())).cast("bigint").alias("missing"),
        F.count_if(F.col("_clean").isNull()).alias("orphans"),
    )


def score(model: PipelineModel, model_file: str, clean: DataFrame) -> DataFrame:
    """Predicted agency for every given clean row, tagged with the model name (a narrow map)."""
    rows = C.with_text(clean.select(SCORED_FIELDS))
    return C.predict(model, rows).select(
        "unique_key", F.col("predicted").alias("predicted_agency"), F.lit(model_file).alias("model_file")
    )


def unscored(clean: DataFrame, predictions: DataFrame, model_file: str) -> DataFrame:
    """Clean rows that have no prediction from ``model_file`` yet.

    Keys are merged in sorted order: a small file can hold so many that a hash table of all would fill a task.
    """
    done = predictions.where(F.col("model_file") == model_file).select("unique_key")
    return clean.join(done.hint("merge"), "unique_key", "left_anti")


def agreement_by_month(clean: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per stored version and creation month: scored requests and the share matching the agency.

    Each version's latest prediction per key is joined to the clean rows (one row per key on both
    sides); a NULL agency counts as a miss.
    """
    latest = latest_predictions(predictions)
    rows = clean.select("unique_key", "agency", F.date_format("created_date", "yyyy-MM").alias("month"))
    joined = latest.join(rows, "unique_key")
    hit = F.when(F.col("agency") == F.col("predicted_agency"), F.lit(1.0)).otherwise(F.lit(0.0))
    return joined.groupBy("model_file", "month").agg(
        F.count(F.lit(1)).alias("scored"), F.round(F.lit(100.0) * F.avg(hit), 2).alias("pct_match")
    )
