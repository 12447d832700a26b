"""Serving queries and the serving job.

The serving job exposes three relations to Spark SQL: ``requests`` (the clean layer),
``predictions`` (one model version, rebuilt by scoring every clean request) and
``requests_enriched`` (their left join). Rerunning it replaces the predictions table and
re-registers the same relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators import classifier as C
from civicpulse.operators import serving as S
from civicpulse.plans.common import CLEAN_CTES_SQL, REPORT_AS_OF, clean_layer
from civicpulse.plans.training import model_registry, trained_model_path
from civicpulse.session import scratch_dir
from civicpulse.sources import tables, versioned

VIEW_COLUMNS = ["unique_key", "month", "agency", "complaint_type_norm", "predicted_agency", "model_file", "prediction_matches"]


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model version to serve: greatest name; an error when there is none."""
    return S.latest_version(tables.model_versions(spark, data_dir)).select("model_file", "saved_at")


LATEST_MODEL_VERSION_SQL = "SELECT model_file, saved_at FROM model_versions ORDER BY model_file DESC LIMIT 1"


def _served_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    name = S.latest_version(tables.model_versions(spark, data_dir)).first()["model_file"]
    return S.served_predictions(tables.agency_predictions(spark, data_dir), name)


def enriched_requests_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean requests joined to the served version's stored predictions."""
    clean = clean_layer(spark, data_dir, "unique_key", "month", "agency", "complaint_type_norm")
    return S.enriched_view(clean, _served_stored(spark, data_dir)).select(*VIEW_COLUMNS)


_ENRICHED_CTES_SQL = f"""{CLEAN_CTES_SQL},
served AS (SELECT model_file FROM model_versions ORDER BY model_file DESC LIMIT 1),
pred AS (
    SELECT unique_key, predicted_agency, model_file FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY scored_at DESC, predicted_agency DESC) AS r
        FROM agency_predictions WHERE model_file = (SELECT model_file FROM served)
    ) WHERE r = 1
),
enriched AS (
    SELECT c.*, p.predicted_agency, p.model_file, c.agency = p.predicted_agency AS prediction_matches
    FROM clean c LEFT JOIN pred p ON c.unique_key = p.unique_key
)"""

ENRICHED_REQUESTS_VIEW_SQL = f"WITH {_ENRICHED_CTES_SQL}\nSELECT {', '.join(VIEW_COLUMNS)} FROM enriched"


def model_agreement_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the served prediction matches the recorded agency, ten largest agencies."""
    enriched = S.enriched_view(
        clean_layer(spark, data_dir, "unique_key", "agency"), _served_stored(spark, data_dir)
    )
    return S.agreement_by_agency(enriched, 10)


MODEL_AGREEMENT_BY_AGENCY_SQL = f"""WITH {_ENRICHED_CTES_SQL}
SELECT agency, count(*) AS n,
       round(100.0::DOUBLE * (sum(CASE WHEN prediction_matches THEN 1.0 ELSE 0.0 END)::DOUBLE / count(*)::DOUBLE), 2) AS pct_match
FROM enriched GROUP BY agency ORDER BY n DESC, agency ASC NULLS LAST LIMIT 10
"""


def model_version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement between stored prediction sets of different versions on shared keys."""
    predictions = tables.agency_predictions(spark, data_dir)
    # One value per stored version: a handful.
    names = [r["model_file"] for r in predictions.select("model_file").distinct().collect()]
    return S.version_agreement(predictions, names)


MODEL_VERSION_AGREEMENT_SQL = """
WITH p AS (
    SELECT model_file, unique_key, predicted_agency FROM (
        SELECT *, row_number() OVER (PARTITION BY model_file, unique_key ORDER BY scored_at DESC, predicted_agency DESC) AS r
        FROM agency_predictions
    ) WHERE r = 1
),
models AS (SELECT DISTINCT model_file FROM agency_predictions),
pairs AS (SELECT a.model_file AS model_a, b.model_file AS model_b FROM models a JOIN models b ON a.model_file < b.model_file),
shared AS (
    SELECT pa.model_file AS model_a, pb.model_file AS model_b, count(*) AS shared_keys,
           count(*) FILTER (WHERE pa.predicted_agency = pb.predicted_agency) AS agree
    FROM p pa JOIN p pb ON pa.unique_key = pb.unique_key AND pa.model_file < pb.model_file
    GROUP BY 1, 2
)
SELECT pairs.model_a, pairs.model_b, coalesce(shared_keys, 0) AS shared_keys, coalesce(agree, 0) AS agree,
       round(100.0::DOUBLE * (agree::DOUBLE / nullif(shared_keys, 0)::DOUBLE), 2) AS pct_agree
FROM pairs LEFT JOIN shared USING (model_a, model_b)
"""


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored prediction set checked against the clean keys."""
    return S.coverage(tables.agency_predictions(spark, data_dir), clean_layer(spark, data_dir, "unique_key"))


PREDICTION_COVERAGE_SQL = f"""WITH {CLEAN_CTES_SQL},
k AS (SELECT model_file, unique_key, count(*) AS c FROM agency_predictions GROUP BY 1, 2)
SELECT model_file, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE unique_key IN (SELECT unique_key FROM clean)) AS covered,
       (SELECT count(*) FROM clean) - count(*) FILTER (WHERE unique_key IN (SELECT unique_key FROM clean)) AS missing,
       count(*) FILTER (WHERE unique_key NOT IN (SELECT unique_key FROM clean)) AS orphans
FROM k GROUP BY model_file
"""


# --------------------------------------------------------------------------------------------
# Scoring and the serving job
# --------------------------------------------------------------------------------------------


def served_model(spark: SparkSession, model_dir: str):
    """(name, model) of the latest version recorded in ``<model_dir>/_versions``."""
    versions = spark.read.parquet(f"{model_dir.rstrip('/')}/_versions")
    top = S.latest_version(versions).first()
    return top["model_file"], C.load(top["path"])


def build_serving(spark: SparkSession, clean_path: str, model_dir: str, predictions_path: str, name: str | None = None) -> dict:
    """Register ``requests``, rebuild ``predictions`` with the latest model, define the view.

    The predictions table is replaced by one commit, so readers see the old or the new predictions as a whole.
    ``name`` is the version that predictions are stored under, if not the model's own. Returns the row counts of requests and predictions.
    """
    from civicpulse.plans.validation import read_clean_layer

    requests = read_clean_layer(spark, clean_path)
    requests.createOrReplaceTempView("requests")
    saved_as, model = served_model(spark, model_dir)
    name = name or saved_as
    versioned.replace_table(S.score(model, name, requests), predictions_path)
    predictions = versioned.read_table(spark, predictions_path)
    predictions.createOrReplaceTempView("predictions")
    S.enriched_view(requests, predictions).createOrReplaceTempView("requests_enriched")
    return {"requests": requests.count(), "predictions": predictions.count(), "model_file": name}


def _served_name(spark: SparkSession, data_dir: str) -> str:
    return S.latest_version(tables.model_versions(spark, data_dir)).first()["model_file"]


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    trained_model_path(spark, data_dir)
    return f"{model_registry(spark, data_dir)}/models"


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean request scored by the latest trained model; replaces the predictions table."""
    name, (_, model) = _served_name(spark, data_dir), served_model(spark, _model_dir(spark, data_dir))
    path = f"{model_registry(spark, data_dir)}/predictions"
    versioned.replace_table(S.score(model, name, clean_layer(spark, data_dir, *S.SCORED_FIELDS)), path)
    return versioned.read_table(spark, path)


def build_serving_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole serving job; returns the enriched view."""
    from civicpulse.plans.validation import run_validation

    work = scratch_dir(spark, "serving")
    run_validation(spark, tables.raw_requests(spark, data_dir), f"{work}/clean", f"{work}/reports", REPORT_AS_OF)
    build_serving(spark, f"{work}/clean", _model_dir(spark, data_dir), f"{work}/predictions", _served_name(spark, data_dir))
    return spark.table("requests_enriched").select(*VIEW_COLUMNS)


def score_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append predictions of the served model for clean keys it has not scored yet."""
    table = scratch_dir(spark, "predictions")
    versioned.replace_table(tables.agency_predictions(spark, data_dir).select("unique_key", "predicted_agency", "model_file"), table)
    name, (_, model) = _served_name(spark, data_dir), served_model(spark, _model_dir(spark, data_dir))
    clean = clean_layer(spark, data_dir, *S.SCORED_FIELDS)
    return append_new_predictions(spark, table, clean, model, name)


def append_new_predictions(spark: SparkSession, table: str, clean: DataFrame, model, name: str) -> DataFrame:
    """Score the clean rows without a prediction from ``name`` and append them to ``table``.

    Returns the appended rows. Each run re-reads the table, so a rerun after a stop skips keys
    that an earlier (committed) append already scored.
    """
    existing = versioned.read_table(spark, table)
    return versioned.append_table(S.score(model, name, S.unscored(clean, existing, name)), table)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run a read-only query over the registered relations.

    The text is wrapped as a subquery, which Spark only accepts for queries, so commands (DDL,
    inserts) are rejected before anything runs. This guards against accidents, not attacks.
    """
    # on a line of its own the bracket also closes a text that ends in a comment
    return spark.sql(f"SELECT * FROM (\n{text.strip().rstrip(';')}\n) AS q")


# A user's question over the served relations: agreement of predictions by complaint type.
ADHOC_EXAMPLE = """
SELECT complaint_type_norm, count(*) AS n,
       round(avg(CASE WHEN prediction_matches THEN 1.0 ELSE 0.0 END) * 100, 2) AS pct_match
FROM requests_enriched
GROUP BY complaint_type_norm
ORDER BY n DESC, complaint_type_norm
"""


def register_stored_relations(spark: SparkSession, data_dir: str) -> None:
    """Register requests, predictions (served stored version) and requests_enriched."""
    clean = clean_layer(spark, data_dir)
    predictions = _served_stored(spark, data_dir)
    clean.createOrReplaceTempView("requests")
    predictions.createOrReplaceTempView("predictions")
    S.enriched_view(clean, predictions).createOrReplaceTempView("requests_enriched")


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's read-only SQL over the served relations (here: agreement by complaint type)."""
    register_stored_relations(spark, data_dir)
    return run_sql(spark, ADHOC_EXAMPLE)


def prediction_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each stored model version's predictions match the recorded agency, month by month."""
    clean = clean_layer(spark, data_dir, "unique_key", "agency", "created_date")
    return S.agreement_by_month(clean, tables.agency_predictions(spark, data_dir))


PREDICTION_ACCURACY_BY_MONTH_SQL = f"""WITH {CLEAN_CTES_SQL},
p AS (
    SELECT model_file, unique_key, predicted_agency FROM (
        SELECT *, row_number() OVER (PARTITION BY model_file, unique_key ORDER BY scored_at DESC, predicted_agency DESC) AS r
        FROM agency_predictions
    ) WHERE r = 1
)
SELECT p.model_file, strftime(c.created_date, '%Y-%m') AS month, count(*) AS scored,
       round(100.0::DOUBLE * avg(CASE WHEN c.agency = p.predicted_agency THEN 1.0 ELSE 0.0 END)::DOUBLE, 2) AS pct_match
FROM p JOIN clean c ON p.unique_key = c.unique_key
GROUP BY 1, 2
"""
