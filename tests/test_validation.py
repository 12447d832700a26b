"""Validation policy on hand-built rows, including every ordering trap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicpulse.operators import validation as V
from civicpulse.schema import RAW_FIELDS

AS_OF = "2025-09-15 00:00:00"


def _row(file, pos, key, created="2025-08-01T09:00:00.000", closed=None, borough="CENTRAL",
         descriptor="Loud Music", lat="40.7", lon="-73.9"):
    fields = dict(unique_key=key, created_date=created, closed_date=closed, agency="PD",
                  complaint_type="Noise", descriptor=descriptor, borough=borough, incident_zip="00501",
                  city="Town", status="Open", latitude=lat, longitude=lon)
    return tuple(fields[f] for f in RAW_FIELDS) + ("202508", file, pos)


# Made-up raw rows for the test: two landed files with one defect each.
ROWS = [
    _row("A", 0, "1"),
    _row("A", 1, "1"),
    _row("A", 2, None, created=None),
    _row("A", 3, "2", created="garbage"),
    _row("B", 0, "2"),
    _row("B", 1, "3", borough=" unspecified ", descriptor=None),
    _row("B", 2, "4", created="2025-08-01T09:00:01.000", closed="2025-08-01T09:00:00.000"),
    _row("B", 3, "5", closed="garbage"),
    _row("B", 4, "6", lat="40.4", lon="-73.6"),
    _row("B", 5, "7", lat="0", lon="0"),
    _row("B", 6, "8", lat="NaN"),
    _row("B", 7, "9", created="2030-01-01T00:00:00.000", closed="2030-01-02T00:00:00.000"),
    _row("B", 8, ""),
]

SCHEMA = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", month string, source_file string, row_pos bigint"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def judged(rows):
    return V.judge(V.first_copies(rows), AS_OF).cache()


def test_stats_of_rows_without_flags_hold_the_other_counters(rows, judged):
    counters = ["source_file", "rows_in", *V.DROP_COUNTERS, "rows_out"]
    bare = V.quality_stats(rows, judged.select("source_file", "created_date", "closed_date"))
    assert not set(V.FLAGS) & set(bare.columns)
    assert sorted(bare.select(counters).collect()) == sorted(V.quality_stats(rows, judged).select(counters).collect())


def test_totals(rows, judged):
    t = V.quality_totals(V.quality_stats(rows, judged)).first().asDict()
    assert t["files"] == 2
    assert t["rows_in"] == 13
    assert t["dropped_missing_unique_key"] == 1
    assert t["dropped_missing_created_date"] == 1
    assert t["dropped_duplicate_unique_key"] == 2
    assert t["dropped_unparseable_created_date"] == 1
    assert t["rows_out"] == 9


def test_claimed_key_is_lost_when_first_row_is_unparseable(judged):
    keys = {r["unique_key"] for r in V.clean_rows(judged).collect()}
    assert "2" not in keys
    assert "" in keys  # empty is not missing
    assert keys == {"1", "3", "4", "5", "6", "7", "8", "9", ""}


def test_flags(judged):
    flags = {r["unique_key"]: r for r in V.clean_rows(judged).collect()}
    assert flags["3"]["flag_sentinel_borough"] and flags["3"]["flag_missing_descriptor"]
    assert flags["4"]["flag_closed_before_created"]
    assert flags["5"]["closed_date"] is None and not flags["5"]["flag_closed_before_created"]
    assert not flags["6"]["flag_out_of_bounds_coords"] and not flags["6"]["flag_missing_coords"]
    assert flags["7"]["flag_out_of_bounds_coords"] and not flags["7"]["flag_missing_coords"]
    assert flags["8"]["flag_missing_coords"] and not flags["8"]["flag_out_of_bounds_coords"]
    assert flags["9"]["flag_future_created"]
    clean_flags = [r[f] for r in flags.values() for f in V.FLAGS]
    assert None not in clean_flags


def test_law_rows_in_minus_out(rows, judged):
    for r in V.quality_stats(rows, judged).collect():
        both = rows.where((F.col("source_file") == r["source_file"]) & F.col("unique_key").isNull() & F.col("created_date").isNull()).count()
        drops = sum(r[c] for c in V.DROP_COUNTERS)
        assert r["rows_in"] - r["rows_out"] == drops - both


def test_rejects_name_the_claiming_row(rows, judged):
    rej = {(r["source_file"], r["row_pos"]): r for r in V.rejects(rows, judged).collect()}
    assert rej[("A", 1)]["reason"] == "duplicate_unique_key"
    assert (rej[("A", 1)]["kept_source_file"], rej[("A", 1)]["kept_row_pos"]) == ("A", 0)
    assert (rej[("B", 0)]["kept_source_file"], rej[("B", 0)]["kept_row_pos"]) == ("A", 3)
    assert rej[("A", 2)]["reason"] == "missing_unique_key"
    assert rej[("A", 3)]["reason"] == "unparseable_created_date"
    assert len(rej) + V.clean_rows(judged).count() == len(ROWS)


def test_keys_unique_and_results_survive_repartitioning(spark):
    again = [r[:-2] + ("C" + r[-2], r[-1]) for r in ROWS]
    rows = spark.createDataFrame(ROWS + again, SCHEMA)
    a = sorted(map(tuple, V.validate(rows, AS_OF).collect()))
    b = sorted(map(tuple, V.validate(rows.repartition(7), AS_OF).collect()))
    assert a == b
    keys = [r[0] for r in a]
    assert len(keys) == len(set(keys))


def test_flag_future_uses_as_of(spark):
    rows = spark.createDataFrame([_row("A", 0, "1", created="2025-09-15T00:00:01.000")], SCHEMA)
    later = V.validate(rows, dt.datetime(2025, 9, 16)).first()
    earlier = V.validate(rows, AS_OF).first()
    assert not later["flag_future_created"] and earlier["flag_future_created"]
