"""Monitoring queries and the monitoring job.

The monitor reads only the columns it needs from the clean rows (creation time, complaint type and
the flags), materialises that narrow projection once, places one cutoff from the data and runs all
checks against it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.operators import monitoring as M
from civicpulse.plans.common import CLEAN_CTES_SQL, REPORT_AS_OF, clean_layer
from civicpulse.schema import FLAGS, MONITORED_FLAGS
from civicpulse.session import ensure_checkpoint_dir
from civicpulse.sources import reports

MONITOR_COLUMNS = ["created_date", "complaint_type_norm", *FLAGS]


def monitor_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow projection of the clean layer every check reads, checkpointed once."""
    ensure_checkpoint_dir(spark)
    return clean_layer(spark, data_dir, *MONITOR_COLUMNS).checkpoint(eager=True)


def recent_window_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start of the trailing 30-day window: newest creation time minus 30 days."""
    clean = clean_layer(spark, data_dir, "created_date")
    return clean.agg((F.max("created_date") - F.expr("INTERVAL 30 DAYS")).alias("cutoff"))


_CUT_SQL = "cut AS (SELECT max(created_date) - INTERVAL 30 DAY AS cutoff, min(created_date) AS oldest FROM clean)"

RECENT_WINDOW_CUTOFF_SQL = f"WITH {CLEAN_CTES_SQL}, {_CUT_SQL}\nSELECT cutoff FROM cut"


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest creation time and its age in days at the report time."""
    return M.freshness(clean_layer(spark, data_dir, "created_date"), REPORT_AS_OF)


FRESHNESS_SQL = f"""
WITH {CLEAN_CTES_SQL}
SELECT max(created_date) AS newest_record,
       round((epoch_us(TIMESTAMP '{REPORT_AS_OF}') - epoch_us(max(created_date)))::DOUBLE / 86400000000.0, 2) AS age_days
FROM clean
"""


def volume_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent versus baseline daily request rate, alerting on a 25% relative change."""
    clean = monitor_input(spark, data_dir)
    return M.volume_check(clean, M.recent_cutoff(clean)).select(
        "recent_daily_rate", "baseline_daily_rate", "change_fraction", F.col("volume_alert").alias("alert")
    )


_VOLUME_CTES_SQL = f"""{CLEAN_CTES_SQL}, {_CUT_SQL},
counts AS (
    SELECT count(*) FILTER (WHERE c.created_date >= cut.cutoff) AS r,
           count(*) FILTER (WHERE c.created_date < cut.cutoff) AS b,
           greatest(date_diff('day', CAST(cut.oldest AS DATE), CAST(cut.cutoff AS DATE)), 1) AS days
    FROM clean c, cut GROUP BY cut.cutoff, cut.oldest
),
rates AS (SELECT r, b, r::DOUBLE / 30.0::DOUBLE AS rr, b::DOUBLE / days::DOUBLE AS br FROM counts),
vol AS (SELECT r, b, rr, br, CASE WHEN br = 0 THEN 0.0 ELSE (rr - br) / br END AS change FROM rates)"""

VOLUME_ALERT_SQL = f"""
WITH {_VOLUME_CTES_SQL}
SELECT CAST(round_even(rr, 0) AS BIGINT) AS recent_daily_rate, CAST(round_even(br, 0) AS BIGINT) AS baseline_daily_rate,
       round(change, 4) AS change_fraction, abs(change) >= 0.25 AS alert
FROM vol
"""


def flag_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and baseline percentages of the four monitored quality flags."""
    clean = monitor_input(spark, data_dir)
    return M.flag_rates(clean, M.recent_cutoff(clean))


FLAG_RATE_COMPARISON_SQL = f"""
WITH {CLEAN_CTES_SQL}, {_CUT_SQL},
w AS (SELECT c.*, c.created_date >= cut.cutoff AS recent FROM clean c, cut),
long AS (
    SELECT recent, 'flag_sentinel_borough' AS flag, flag_sentinel_borough AS v FROM w
    UNION ALL SELECT recent, 'flag_missing_descriptor', flag_missing_descriptor FROM w
    UNION ALL SELECT recent, 'flag_missing_coords', flag_missing_coords FROM w
    UNION ALL SELECT recent, 'flag_closed_before_created', flag_closed_before_created FROM w
)
SELECT flag,
       coalesce(round(100.0::DOUBLE * ((count(*) FILTER (WHERE recent AND v))::DOUBLE / nullif(count(*) FILTER (WHERE recent), 0)::DOUBLE), 3), 0.0) AS recent_pct,
       coalesce(round(100.0::DOUBLE * ((count(*) FILTER (WHERE NOT recent AND v))::DOUBLE / nullif(count(*) FILTER (WHERE NOT recent), 0)::DOUBLE), 3), 0.0) AS baseline_pct
FROM long GROUP BY flag
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalised complaint type's share of the recent window and of the baseline."""
    clean = monitor_input(spark, data_dir)
    return M.category_shares(clean, M.recent_cutoff(clean))


_SHARES_CTES_SQL = f"""{CLEAN_CTES_SQL}, {_CUT_SQL},
counts AS (
    SELECT complaint_type_norm AS complaint_type,
           count(*) FILTER (WHERE c.created_date >= cut.cutoff) AS r,
           count(*) FILTER (WHERE c.created_date < cut.cutoff) AS b
    FROM clean c, cut GROUP BY complaint_type_norm
),
tot AS (SELECT sum(r) AS rt, sum(b) AS bt FROM counts),
shares AS (
    SELECT complaint_type,
           CASE WHEN tot.bt = 0 THEN 0.0 ELSE round(100.0::DOUBLE * b::DOUBLE / tot.bt::DOUBLE, 3) END AS baseline_share_pct,
           CASE WHEN tot.rt = 0 THEN 0.0 ELSE round(100.0::DOUBLE * r::DOUBLE / tot.rt::DOUBLE, 3) END AS recent_share_pct
    FROM counts, tot
)"""

CATEGORY_SHARES_SQL = f"WITH {_SHARES_CTES_SQL}\nSELECT complaint_type, baseline_share_pct, recent_share_pct FROM shares"

_DRIFT_SQL = """
drift AS (
    SELECT complaint_type, baseline_share_pct, recent_share_pct, recent_share_pct - baseline_share_pct AS change
    FROM shares
    WHERE abs(recent_share_pct - baseline_share_pct) >= 1.0
      AND (baseline_share_pct = 0 OR abs(recent_share_pct - baseline_share_pct) / baseline_share_pct >= 0.25)
)"""

CATEGORY_DRIFT_SQL = f"""
WITH {_SHARES_CTES_SQL}, {_DRIFT_SQL}
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, complaint_type ASC) AS BIGINT) AS rank,
       complaint_type, baseline_share_pct, recent_share_pct, round(change, 3) AS change_points
FROM drift
"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint types whose share moved at least one point and a quarter of their baseline."""
    clean = monitor_input(spark, data_dir)
    return M.category_drift(M.category_shares(clean, M.recent_cutoff(clean)))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per calendar month of creation with the change from the previous month present."""
    return M.monthly_volume(clean_layer(spark, data_dir, "created_date"))


MONTHLY_VOLUME_SQL = f"""
WITH {CLEAN_CTES_SQL},
m AS (SELECT strftime(created_date, '%Y-%m') AS month, count(*) AS complaints FROM clean GROUP BY 1)
SELECT month, complaints, complaints - lag(complaints) OVER (ORDER BY month) AS change_vs_prev FROM m
"""


def top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent normalised complaint types."""
    return M.top_categories(clean_layer(spark, data_dir, "complaint_type_norm"), 10)


TOP_COMPLAINT_TYPES_SQL = f"""
WITH {CLEAN_CTES_SQL},
c AS (SELECT complaint_type_norm, count(*) AS n FROM clean GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, complaint_type_norm) AS BIGINT) AS rank, complaint_type_norm, n
FROM c ORDER BY n DESC, complaint_type_norm LIMIT 10
"""


def type_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each normalised complaint type."""
    return M.type_share_by_month(clean_layer(spark, data_dir, "created_date", "complaint_type_norm"))


TYPE_SHARE_BY_MONTH_SQL = f"""
WITH {CLEAN_CTES_SQL},
c AS (SELECT strftime(created_date, '%Y-%m') AS month, complaint_type_norm, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT month, complaint_type_norm, n,
       round(100.0::DOUBLE * (n::DOUBLE / (sum(n) OVER (PARTITION BY month))::DOUBLE), 3) AS share_pct
FROM c
"""


def flag_rates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of each soft-failure flag per calendar month of creation."""
    return M.flag_rates_by_month(clean_layer(spark, data_dir, "created_date", *FLAGS))


FLAG_RATES_BY_MONTH_SQL = f"""
WITH {CLEAN_CTES_SQL}
SELECT strftime(created_date, '%Y-%m') AS month, count(*) AS rows,
""" + ",\n".join(
    f"       round(100.0::DOUBLE * ((count(*) FILTER (WHERE {f}))::DOUBLE / count(*)::DOUBLE), 3) AS {f.replace('flag_', 'pct_')}"
    for f in FLAGS
) + "\nFROM clean GROUP BY 1"


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("recent_window_start", T.TimestampNTZType()),
        T.StructField("newest_record", T.TimestampNTZType()),
        T.StructField("age_days", T.DoubleType()),
        T.StructField("recent_daily_rate", T.LongType()),
        T.StructField("baseline_daily_rate", T.LongType()),
        T.StructField("change_fraction", T.DoubleType()),
        T.StructField("volume_alert", T.BooleanType()),
        T.StructField(
            "quality",
            T.MapType(
                T.StringType(),
                T.StructType([T.StructField("recent_pct", T.DoubleType()), T.StructField("baseline_pct", T.DoubleType())]),
            ),
        ),
        T.StructField(
            "drift",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("complaint_type", T.StringType()),
                        T.StructField("baseline_share_pct", T.DoubleType()),
                        T.StructField("recent_share_pct", T.DoubleType()),
                        T.StructField("change_points", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


def monitor_report(spark: SparkSession, clean: DataFrame, as_of) -> DataFrame:
    """One observability row: cutoff, freshness, volume, flag rates and drift, one shared cutoff.

    Each check is one aggregate over the (already narrow) clean rows; only their small results --
    one row each, four flags, one row per drifting type -- are assembled into the report.
    """
    newest = M.newest_created(clean)
    if newest is None:
        raise ValueError("the clean layer is empty: nothing to monitor")
    cutoff = newest - _dt.timedelta(days=M.RECENT_DAYS)
    fresh = M.freshness(clean, as_of).first()
    vol = M.volume_check(clean, cutoff).first()
    flags = M.flag_rates(clean, cutoff, MONITORED_FLAGS).collect()
    drift = M.category_drift(M.category_shares(clean, cutoff)).orderBy("rank").collect()
    row = (
        cutoff,
        fresh["newest_record"],
        fresh["age_days"],
        vol["recent_daily_rate"],
        vol["baseline_daily_rate"],
        vol["change_fraction"],
        vol["volume_alert"],
        {r["flag"]: (r["recent_pct"], r["baseline_pct"]) for r in flags},
        [(r["complaint_type"], r["baseline_share_pct"], r["recent_share_pct"], r["change_points"]) for r in drift],
    )
    return spark.createDataFrame([row], REPORT_SCHEMA)


def run_monitoring(spark: SparkSession, clean: DataFrame, report_dir: str, as_of=None) -> tuple[DataFrame, str]:
    """Monitoring job: build the observability report, write it as one JSON document, return both."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    report = monitor_report(spark, clean, as_of)
    run_at = _dt.datetime.now(_dt.timezone.utc)
    stamped = report.withColumn("run_at", F.lit(run_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    path = reports.write_report(spark, stamped, report_dir, "observability", reports.stamp(run_at))
    return report, path


def run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitoring job over the clean layer, at the report time."""
    from civicpulse.session import scratch_dir

    report, _ = run_monitoring(spark, monitor_input(spark, data_dir), scratch_dir(spark, "reports"), REPORT_AS_OF)
    return report


BACKFILL_FIRST_DAY = "2025-02-01"
BACKFILL_LAST_DAY = "2025-11-20"


def monitor_backfill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor replayed for each day as if only earlier data existed."""
    from civicpulse.operators.backfill import daily_replay

    return daily_replay(monitor_input(spark, data_dir), BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


MONITOR_BACKFILL_DAILY_SQL = f"""
WITH {CLEAN_CTES_SQL},
days AS (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '{BACKFILL_FIRST_DAY}', DATE '{BACKFILL_LAST_DAY}', INTERVAL 1 DAY) t(g)),
cut AS (
    SELECT d, max(created_date) - INTERVAL 30 DAY AS cutoff, min(created_date) AS oldest
    FROM days JOIN clean ON clean.created_date < CAST(d AS TIMESTAMP) GROUP BY d
),
tc AS (
    SELECT cut.d, c.complaint_type_norm AS t,
           count(*) FILTER (WHERE c.created_date >= cut.cutoff) AS r, count(*) FILTER (WHERE c.created_date < cut.cutoff) AS b
    FROM cut JOIN clean c ON c.created_date < CAST(cut.d AS TIMESTAMP) GROUP BY 1, 2
),
tot AS (SELECT d, sum(r) AS rt, sum(b) AS bt FROM tc GROUP BY d),
sh AS (
    SELECT tc.d, t, CASE WHEN bt = 0 THEN 0.0 ELSE round(100.0::DOUBLE * b::DOUBLE / bt::DOUBLE, 3) END AS bs,
           CASE WHEN rt = 0 THEN 0.0 ELSE round(100.0::DOUBLE * r::DOUBLE / rt::DOUBLE, 3) END AS rs
    FROM tc JOIN tot USING (d)
),
dr AS (
    SELECT d, list(t ORDER BY abs(rs - bs) DESC, t ASC) AS types FROM sh
    WHERE abs(rs - bs) >= 1.0 AND (bs = 0 OR abs(rs - bs) / bs >= 0.25) GROUP BY d
),
vol AS (
    SELECT cut.d, tot.rt, tot.bt, tot.rt::DOUBLE / 30.0::DOUBLE AS rr,
           tot.bt::DOUBLE / greatest(date_diff('day', CAST(cut.oldest AS DATE), CAST(cut.cutoff AS DATE)), 1)::DOUBLE AS br
    FROM cut JOIN tot USING (d)
)
SELECT vol.d AS as_of_date, CAST(rt AS BIGINT) AS recent_rows, CAST(bt AS BIGINT) AS baseline_rows,
       round(CASE WHEN br = 0 THEN 0.0 ELSE (rr - br) / br END, 4) AS change_fraction,
       abs(CASE WHEN br = 0 THEN 0.0 ELSE (rr - br) / br END) >= 0.25 AS volume_alert,
       coalesce(dr.types, []) AS drifting_types
FROM vol LEFT JOIN dr USING (d)
"""


def closure_time_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each recorded agency takes to close requests (median and 90th percentile hours)."""
    cols = ["agency", "created_date", "closed_date", "flag_closed_before_created"]
    return M.closure_hours_by_agency(clean_layer(spark, data_dir, *cols))


def agency_workload_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each recorded agency's requests come from: requests per month, agency and borough."""
    return M.workload_by_borough(clean_layer(spark, data_dir, "created_date", "agency", "borough_norm"))


AGENCY_WORKLOAD_BY_BOROUGH_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT strftime(created_date, '%Y-%m') AS month, agency, borough_norm, count(*) AS requests
FROM clean GROUP BY 1, 2, 3
"""
