"""Jobs that write: versioned tables, rebuilt months, serving and incremental scoring, on invented requests."""

from __future__ import annotations

import pytest

from civicpulse.operators import classifier
from civicpulse.plans.serving import append_new_predictions, build_serving, run_sql
from civicpulse.plans.validation import read_clean_layer, rebuild_months, run_validation
from civicpulse.schema import RAW_FIELDS
from civicpulse.sources import versioned

AS_OF = "2025-11-21 00:00:00"
SCHEMA = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", month string, source_file string, row_pos bigint"


def landed(month: str, stamp: int, keys: list[str], created: str | None = None, status: str = "Open") -> list[tuple]:
    """Made-up raw rows of one landed file."""
    file = f"311_{month}_2025120{stamp}T000000Z.json"
    rows = []
    for i, key in enumerate(keys):
        noise = i % 2 == 0
        values = dict.fromkeys(RAW_FIELDS) | {
            "unique_key": key, "created_date": created or f"{month[:4]}-{month[4:]}-10T08:00:00.000", "status": status,
            "agency": "NYPD" if noise else "DOT", "complaint_type": "Noise" if noise else "Pothole", "descriptor": "Loud Music" if noise else "Deep",
        }
        rows.append((*(values[f] for f in RAW_FIELDS), month, file, i))
    return rows


def keys_by_month(df) -> dict:
    found: dict = {}
    for row in df.collect():
        found.setdefault(row["month"], set()).add(row["unique_key"])
    return found


def test_versioned_table_shows_whole_writes_only(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        versioned.read_table(spark, path)
    rows = lambda *r: spark.createDataFrame(list(r), "month string, v int")
    read = lambda: sorted(map(tuple, versioned.read_table(spark, path).collect()), key=str)
    versioned.replace_table(rows(("a", 1), ("b", 2), (None, 3)), path, "month")
    assert read() == [("a", 1), ("b", 2), (None, 3)]
    # a write that stopped before its commit
    rows(("a", 9)).write.partitionBy("month").parquet(f"{path}/data/stopped")
    assert read() == [("a", 1), ("b", 2), (None, 3)]
    versioned.replace_partitions(rows(("b", 4), ("c", 5)), path, ["a", "b"])  # a loses its rows, c isn't asked for
    assert read() == [("b", 4), (None, 3)]
    assert list(map(tuple, versioned.append_table(rows(("b", 6)), path).collect())) == [("b", 6)]
    versioned.replace_partitions(rows(), path, ["b"])
    assert read() == [(None, 3)]
    versioned.replace_table(rows(), path, "month")
    assert read() == [] and versioned.read_table(spark, path).columns == ["month", "v"]


def test_rebuilt_months_replace_their_rows_and_report_entries(spark, tmp_path):
    clean, reports = str(tmp_path / "clean"), str(tmp_path / "reports")
    first = landed("202501", 1, ["1", "2"]) + landed("202502", 1, ["3", "4"]) + landed("202503", 1, ["5"])
    run_validation(spark, spark.createDataFrame(first, SCHEMA), clean, reports, AS_OF)
    assert keys_by_month(read_clean_layer(spark, clean)) == {"202501": {"1", "2"}, "202502": {"3", "4"}, "202503": {"5"}}
    # pulled again: January now holds one more request, and nothing of February can be parsed any more
    again = landed("202501", 1, ["1", "2"]) + landed("202501", 2, ["1", "6"]) + landed("202502", 1, ["3", "4"], "no time") + landed("202503", 1, ["5", "7"])
    path = rebuild_months(spark, spark.createDataFrame(again, SCHEMA), clean, reports, ["202501", "202502"], AS_OF)
    assert keys_by_month(read_clean_layer(spark, clean)) == {"202501": {"1", "2", "6"}, "202503": {"5"}}
    report = spark.read.json(path).first()
    files = report["files"].asDict(recursive=True)
    assert {name: (f["rows_in"], f["rows_out"]) for name, f in files.items()} == {
        "311_202501_20251201T000000Z.json": (2, 2), "311_202501_20251202T000000Z.json": (2, 1), "311_202502_20251201T000000Z.json": (2, 0), "311_202503_20251201T000000Z.json": (1, 1),
    }
    assert (report["totals"]["files"], report["totals"]["rows_out"], report["totals"]["dropped_duplicate_unique_key"]) == (4, 4, 1)


@pytest.fixture(scope="module")
def model(spark):
    texts = [("NOISE LOUD MUSIC", "NYPD"), ("POTHOLE DEEP", "DOT")] * 10
    return classifier.fit(spark.createDataFrame(texts, "text string, label string"))


def test_serving_job_replaces_predictions_and_can_run_again(spark, model, tmp_path):
    clean, models, predictions = (str(tmp_path / n) for n in ("clean", "models", "predictions"))
    run_validation(spark, spark.createDataFrame(landed("202501", 1, ["1", "2", "3"]), SCHEMA), clean, str(tmp_path / "reports"), AS_OF)
    for name in ("agency_model_1", "agency_model_2"):
        saved = [(name, classifier.save(model, models, name))]
        spark.createDataFrame(saved, "model_file string, path string").write.mode("append").parquet(f"{models}/_versions")
        for _ in range(2):
            assert build_serving(spark, clean, models, predictions) == {"requests": 3, "predictions": 3, "model_file": name}
    got = run_sql(spark, "SELECT unique_key, predicted_agency, model_file, prediction_matches FROM requests_enriched ORDER BY 1").collect()
    assert list(map(tuple, got)) == [(k, a, "agency_model_2", True) for k, a in (("1", "NYPD"), ("2", "DOT"), ("3", "NYPD"))]


def test_only_requests_without_a_prediction_are_scored(spark, model, tmp_path):
    table = str(tmp_path / "predictions")
    versioned.replace_table(spark.createDataFrame([("1", "HPD", "new"), ("2", "HPD", "old")], "unique_key string, predicted_agency string, model_file string"), table)
    clean = spark.createDataFrame([("1", "NOISE", ""), ("2", "NOISE", ""), ("3", "", "")], "unique_key string, complaint_type_norm string, descriptor_norm string")
    added = append_new_predictions(spark, table, clean, model, "new")
    assert {r["unique_key"] for r in added.collect()} == {"2", "3"}
    assert append_new_predictions(spark, table, clean, model, "new").count() == 0
    assert versioned.read_table(spark, table).count() == 4
