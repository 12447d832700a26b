"""Monitoring thresholds and edge cases on hand-built rows."""

import datetime as dt


from civicpulse.operators import monitoring as M


def test_drift_thresholds(spark):
    cases = [
        ("a", 9.9, 1.2, True),
        ("b", 4.0, 5.0, True),
        ("c", 20.0, 22.0, False),
        ("d", 0.01, 0.26, False),
        ("e", 0.0, 1.0, True),
        ("f", 0.0, 0.9, False),
        ("g", 2.0, 0.0, True),
    ]
    shares = spark.createDataFrame([c[:3] for c in cases], "complaint_type string, baseline_share_pct double, recent_share_pct double")
    got = {r["complaint_type"] for r in M.category_drift(shares).collect()}
    assert got == {c[0] for c in cases if c[3]}
    ranks = [r["complaint_type"] for r in M.category_drift(shares).orderBy("rank").collect()]
    assert ranks[0] == "a"


def test_empty_baseline_gives_zero_change(spark):
    rows = [(dt.datetime(2024, 1, d), "X", False, False, False, False) for d in range(1, 20)]
    clean = spark.createDataFrame(rows, "created_date timestamp_ntz, complaint_type_norm string, flag_sentinel_borough boolean, "
                                  "flag_missing_descriptor boolean, flag_missing_coords boolean, flag_closed_before_created boolean")
    cutoff = M.recent_cutoff(clean)
    vol = M.volume_check(clean, cutoff).first()
    assert vol["baseline_rows"] == 0 and vol["change_fraction"] == 0.0 and not vol["volume_alert"]
    rates = {r["flag"]: r for r in M.flag_rates(clean, cutoff).collect()}
    assert all(r["baseline_pct"] == 0.0 for r in rates.values())
    shares = {r["complaint_type"]: r for r in M.category_shares(clean, cutoff).collect()}
    assert shares["X"]["recent_share_pct"] == 100.0 and shares["X"]["baseline_share_pct"] == 0.0


def test_cutoff_keeps_time_of_day(spark):
    clean = spark.createDataFrame([(dt.datetime(2025, 3, 31, 17, 5, 6),)], "created_date timestamp_ntz")
    assert M.recent_cutoff(clean) == dt.datetime(2025, 3, 1, 17, 5, 6)


def test_empty_table_is_an_error(spark):
    import pytest

    clean = spark.createDataFrame([], "created_date timestamp_ntz")
    with pytest.raises(ValueError):
        M.recent_cutoff(clean)


def test_monthly_volume_first_change_is_null(spark):
    rows = [(dt.datetime(2025, 1, 5),), (dt.datetime(2025, 1, 6),), (dt.datetime(2025, 3, 1),)]
    clean = spark.createDataFrame(rows, "created_date timestamp_ntz")
    got = [tuple(r) for r in M.monthly_volume(clean).orderBy("month").collect()]
    assert got == [("2025-01", 2, None), ("2025-03", 1, -1)]


def test_closure_hours_match_exact_quantiles(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(3000):
        created = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i)
        hours = rng.expovariate(1 / 30.0)
        closed = created + dt.timedelta(hours=hours)
        agency = "BIG" if i % 3 else None
        rows.append((agency, created, closed, False))
    rows.append(("BIG", dt.datetime(2025, 2, 1), dt.datetime(2025, 1, 1), True))  # closed before created
    rows.append(("BIG", dt.datetime(2025, 2, 1), None, False))  # still open
    clean = spark.createDataFrame(rows, "agency string, created_date timestamp_ntz, closed_date timestamp_ntz, flag_closed_before_created boolean")
    got = {r["agency"]: r for r in M.closure_hours_by_agency(clean).collect()}
    for agency in ["BIG", None]:
        values = sorted(
            (c - a).total_seconds() / 3600 for g, a, c, f in rows if g == agency and c is not None and not f
        )
        assert got[agency]["closed_rows"] == len(values)
        for q, col in [(0.5, "median_hours"), (0.9, "p90_hours")]:
            exact = values[int(q * (len(values) - 1))]
            rank = sum(v <= got[agency][col] for v in values) / len(values)
            assert abs(rank - q) <= 0.01, (agency, col, got[agency][col], exact)
