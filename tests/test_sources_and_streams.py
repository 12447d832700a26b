"""Landing format round trip, the keep-first stream with a restart, and the current-state merge."""

import datetime as dt
import tempfile

import pytest
from civicpulse.schema import RAW_FIELDS
from civicpulse.streaming import ingest as SI

SCHEMA = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", month string, source_file string, row_pos bigint, landed_at timestamp_ntz"


def _rows(file, landed, keys, status="Open"):
    out = []
    for pos, key in enumerate(keys):
        fields = dict(unique_key=key, created_date="2025-08-01T09:00:00.000", closed_date=None, agency="PD",
                      complaint_type="Noise", descriptor="", borough=None, incident_zip="00501", city="Town",
                      status=status, latitude="40.7", longitude="-73.9")
        out.append(tuple(fields[f] for f in RAW_FIELDS) + (file[4:10], file, pos, landed))
    return out


# Made-up landed files: a first pull, a re-pull repeating a key with a new status, and a sample.
FIRST = _rows("311_202508_a.json", dt.datetime(2025, 9, 1), ["1", "2", "2", None])
SECOND = _rows("311_202508_b.json", dt.datetime(2025, 10, 1), ["2", "3"], status="Closed")
SAMPLE = _rows("311_sample_x.json", dt.datetime(2025, 10, 2), ["9"])


def test_keep_first_stream_restarts_without_loss_or_repeats(spark):
    landing = tempfile.mkdtemp(prefix="land-")
    state, ckpt = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="ckpt-")
    once = {"availableNow": True}
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    SI.start_keep_first(SI.landing_stream(spark, landing), state, ckpt, "2025-11-21 00:00:00", once).awaitTermination()
    spark.createDataFrame(SECOND + SAMPLE, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    SI.start_keep_first(SI.landing_stream(spark, landing), state, ckpt, "2025-11-21 00:00:00", once).awaitTermination()
    accepted = {(r["unique_key"], r["source_file"]) for r in SI.accepted_rows(spark, state).collect()}
    assert accepted == {("1", "311_202508_a.json"), ("2", "311_202508_a.json"), ("3", "311_202508_b.json")}
    stats = {r["source_file"]: r for r in SI.file_stats(spark, state).collect()}
    assert stats["311_202508_a.json"]["dropped_duplicate_unique_key"] == 1
    assert stats["311_202508_b.json"]["dropped_duplicate_unique_key"] == 1
    assert stats["311_202508_a.json"]["dropped_missing_unique_key"] == 1


def test_remote_source_pages_each_window_until_a_short_page(spark):
    from civicpulse.sources import remote

    def make_fetch():
        # Made-up upstream records for the test: four in March, none in April.
        store = {"2025-03": [{"unique_key": k, "created_date": f"2025-03-0{i + 1}T00:00:00.000"} for i, k in enumerate("abcd")]}

        def fetch(url, params, token=None):
            month = params["$where"].split("created_date >= '")[1][:7]
            rows = store.get(month, [])
            start, size = int(params["$offset"]), int(params["$limit"])
            return rows[start : start + size]

        return fetch

    windows = [("202503", "2025-03-01 00:00:00", "2025-04-01 00:00:00"), ("202504", "2025-04-01 00:00:00", "2025-05-01 00:00:00")]
    df = remote.read_windows(spark, windows, make_fetch(), page_size=2, pause_seconds=0)
    got = sorted((r["month"], r["unique_key"], r["row_pos"]) for r in df.collect())
    assert got == [("202503", "a", 0), ("202503", "b", 1), ("202503", "c", 2), ("202503", "d", 3)]
    assert df.rdd.getNumPartitions() == 2


def test_keep_first_stream_with_several_files_per_batch(spark):
    landing = tempfile.mkdtemp(prefix="land-")
    state, ckpt = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="ckpt-")
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    stream = SI.landing_stream(spark, landing, files_per_trigger=2)
    SI.start_keep_first(stream, state, ckpt, "2025-11-21 00:00:00", {"availableNow": True}).awaitTermination()
    accepted = {(r["unique_key"], r["source_file"]) for r in SI.accepted_rows(spark, state).collect()}
    assert accepted == {("1", "311_202508_a.json"), ("2", "311_202508_a.json"), ("3", "311_202508_b.json")}
    stats = {r["source_file"]: r["dropped_duplicate_unique_key"] for r in SI.file_stats(spark, state).collect()}
    assert stats == {"311_202508_a.json": 1, "311_202508_b.json": 1}


def test_keep_first_stream_reads_and_keeps_only_the_named_columns(spark):
    landing = tempfile.mkdtemp(prefix="land-")
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    found = []
    for columns in (SI.ACCEPTED_COLUMNS, ["created_date"]):
        state, ckpt = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="ckpt-")
        stream = SI.landing_stream(spark, landing)
        query = SI.start_keep_first(stream, state, ckpt, "2025-11-21 00:00:00", {"availableNow": True}, columns)
        query.awaitTermination()
        accepted = spark.read.parquet(f"{state}/accepted").drop("batch_id")
        assert accepted.columns == columns
        found.append((sorted(accepted.select("created_date").collect()), sorted(SI.file_stats(spark, state).collect())))
    assert found[0] == found[1] and len(found[0][0]) == 3


def test_sliding_windows_add_up_daily_counts(spark):
    from civicpulse.streaming.monitoring import daily_volume, sliding_volume

    times = ["2025-01-01 00:00:00", "2025-01-01 23:59:59", "2025-01-02 12:00:00", "2025-03-05 01:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("CAST(t AS timestamp_ntz) AS created_date")
    found = {str(r["window"]["start"])[:10]: r["requests"] for r in sliding_volume(daily_volume(rows)).collect()}
    assert len(found) == 31 + 30 and sum(found.values()) == 30 * len(times)
    assert (found["2024-12-03"], found["2025-01-01"], found["2025-01-02"]) == (2, 3, 1)
