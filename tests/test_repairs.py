"""Small cases with expected rows worked out by hand: rounding, late arrivals, ad hoc SQL, stream state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicpulse.functions.numeric import pct, round_half_up
from civicpulse.plans.serving import run_sql
from civicpulse.schema import RAW_FIELDS
from civicpulse.session import scratch_dir
from civicpulse.sources.tables import if_present
from civicpulse.streaming.monitoring import _write_result, latest_table


def landed(spark, rows):
    """Made-up raw rows from (key, status, month, file, position, hour of landing)."""
    given = {"unique_key": 0, "status": 1, "created_date": None}
    values = [
        tuple("2025-08-01T00:00:00.000" if f == "created_date" else r[given[f]] if f in given else None for f in RAW_FIELDS) + r[2:5] + (f"2025-09-01 {r[5]:02d}:00:00",)
        for r in rows
    ]
    schema = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", month string, source_file string, row_pos long, landed_at string"
    return spark.createDataFrame(values, schema).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_exact_halves_of_percentages_round_up(spark):
    df = spark.createDataFrame([(23, 160), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(round_half_up(pct("a", "b"), 2)).collect()] == [14.38, None]


def test_any_read_only_text_runs_and_commands_do_not(spark):
    for text in ("SELECT 1 AS a -- a comment", "-- first\nSELECT 1 AS a;", "VALUES (1)", "FROM range(1, 2) SELECT id"):
        assert run_sql(spark, text).first()[0] == 1
    with pytest.raises(Exception, match="(?i)syntax"):
        run_sql(spark, "DROP TABLE requests")


def test_an_empty_newest_result_replaces_the_one_before(spark):
    table = scratch_dir(spark, "drift")
    result = spark.createDataFrame([("Noise",)], "complaint_type string")
    _write_result(result, table, 0)
    assert latest_table(spark, table).count() == 1
    _write_result(result.limit(0), table, 1)
    assert latest_table(spark, table).collect() == []


def test_only_a_missing_path_means_no_state(spark):
    assert if_present(lambda: spark.read.parquet(scratch_dir(spark, "nothing"))) is None
    with pytest.raises(Exception, match="no_such_column"):
        if_present(lambda: spark.range(1).select("no_such_column"))
