"""Properties over the shipped tables and generated text."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicpulse.functions import normalize_text
from civicpulse.operators import ingestion as I
from civicpulse.plans import common, serving, training

# White space as Python's str.split() sees it, plus visible characters whose case mapping is the
# same in Python and Java.
SPACES = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0        　"
VISIBLE = "abcXYZ019-/&.éÜñ"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=SPACES + VISIBLE, max_size=25), min_size=1, max_size=20))
def test_normalize_matches_python_split_join_upper(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_text(F.col("v"))).collect()]
    assert got == [" ".join(v.split()).upper() for v in values]


def test_month_windows_tile_the_range(spark):
    rows = I.month_windows(spark, "2024-11-20 07:30:00", "2026-02-01 00:00:00").orderBy("window_start").collect()
    assert str(rows[0]["window_start"]) == "2024-11-20 07:30:00"
    assert str(rows[-1]["window_end"]) == "2026-02-01 00:00:00"
    for a, b in zip(rows, rows[1:]):
        assert a["window_end"] == b["window_start"]
    assert len({r["month"] for r in rows}) == len(rows) == 15


def test_splits_are_disjoint_and_cover_the_training_text(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows, months, _ = training.labelled(spark, data_dir)
    total = training.training_text(spark, data_dir).count()
    by_split = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_split["train"] + by_split["test"] == total
    test_months = {r["month"] for r in rows.where("split = 'test'").select("month").distinct().collect()}
    assert test_months == set(months) and len(months) == 2
    assert rows.where("split = 'train'").where(F.col("month").isin(months)).count() == 0


def test_enriched_view_keeps_the_row_count(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    clean = common.clean_layer(spark, data_dir).count()
    view = serving.enriched_requests_view(spark, data_dir)
    assert view.count() == clean
    assert view.select("unique_key").distinct().count() == clean


def test_quality_history_runs_add_up_to_the_clean_layer(spark, data_root):
    from civicpulse.plans import validation

    data_dir = os.path.join(data_root, "sf0.01")
    history = validation.quality_report_history(spark, data_dir).orderBy("run").collect()
    assert len(history) == 2
    assert sum(r["rows_out"] for r in history) == common.clean_layer(spark, data_dir).count()
    monthly = common.monthly(spark, data_dir).count()
    assert sum(r["rows_in"] for r in history) == monthly
