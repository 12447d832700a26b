"""Ingestion queries: what to pull, how the pulls went, and the record source they page through."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import ingestion as I
from civicpulse.plans.common import RAW_FIELDS_SQL, sql_ts
from civicpulse.schema import RAW_FIELDS
from civicpulse.sources import remote, tables
from civicpulse.sources.landing import land_raw
from civicpulse.sources.landing_writer import land
from civicpulse.sources.reports import stamp

PLAN_START = "2024-11-20 00:00:00"
PLAN_END = "2026-02-01 00:00:00"
PLAN_REPULL = ["202503"]

PULL_WINDOW = ("2025-08-01 00:00:00", "2025-09-01 00:00:00")
PAGE_SIZE = 1000


def landing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month windows that still need pulling, given the fetch log and months to pull again."""
    windows = I.month_windows(spark, PLAN_START, PLAN_END)
    landed = I.landed_months(tables.fetch_log(spark, data_dir))
    return I.landing_plan(windows, landed, PLAN_REPULL)


LANDING_PLAN_SQL = f"""
WITH m AS (
    SELECT CAST(g AS TIMESTAMP) AS m FROM generate_series(date_trunc('month', TIMESTAMP '{PLAN_START}'),
           TIMESTAMP '{PLAN_END}', INTERVAL 1 MONTH) t(g)
),
w AS (
    SELECT strftime(m, '%Y%m') AS month, greatest(m, TIMESTAMP '{PLAN_START}') AS window_start,
           least(m + INTERVAL 1 MONTH, TIMESTAMP '{PLAN_END}') AS window_end
    FROM m WHERE m < TIMESTAMP '{PLAN_END}'
),
landed AS (SELECT DISTINCT month FROM fetch_log WHERE source_file IS NOT NULL AND http_status = 200)
SELECT month, window_start, window_end,
       CASE WHEN month IN ({', '.join(repr(m) for m in PLAN_REPULL)}) THEN 'repull' ELSE 'missing' END AS reason
FROM w
WHERE month IN ({', '.join(repr(m) for m in PLAN_REPULL)}) OR month NOT IN (SELECT month FROM landed WHERE month IS NOT NULL)
"""


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pull attempt summarised page by page."""
    return I.page_audit(tables.fetch_log(spark, data_dir))


_AUDIT_CTES_SQL = """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, source_file, page_offset
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS r
    FROM fetch_log WHERE http_status = 200
),
ok AS (
    SELECT month, source_file, count(DISTINCT page_offset) AS pages_ok, count(*) - count(DISTINCT page_offset) AS repeats,
           sum(rows_returned) FILTER (WHERE r = 1) AS rows_fetched
    FROM ranked GROUP BY 1, 2
),
allr AS (
    SELECT month, source_file, count(*) FILTER (WHERE http_status <> 200) AS pages_failed,
           coalesce(bool_or(http_status = 200 AND rows_returned < page_size), false) AS complete,
           min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
    FROM fetch_log GROUP BY 1, 2
),
audit AS (
    SELECT a.month, a.source_file, CAST(coalesce(o.pages_ok, 0) AS BIGINT) AS pages_ok,
           CAST(a.pages_failed AS BIGINT) AS pages_failed, CAST(coalesce(o.repeats, 0) AS BIGINT) AS repeat_fetches,
           CAST(coalesce(o.rows_fetched, 0) AS BIGINT) AS rows_fetched, a.complete, a.first_fetch, a.last_fetch
    FROM allr a LEFT JOIN ok o
      ON a.month IS NOT DISTINCT FROM o.month AND a.source_file IS NOT DISTINCT FROM o.source_file
)"""

PAGE_FETCH_AUDIT_SQL = f"WITH {_AUDIT_CTES_SQL}\nSELECT * FROM audit"


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each landed file should hold by its page fetches versus rows it holds."""
    audit = I.page_audit(tables.fetch_log(spark, data_dir))
    return I.reconcile(audit, tables.raw_requests(spark, data_dir).select("source_file"))


LANDING_RECONCILIATION_SQL = f"""WITH {_AUDIT_CTES_SQL},
f AS (SELECT source_file, sum(rows_fetched) AS n FROM audit WHERE source_file IS NOT NULL GROUP BY 1),
l AS (SELECT source_file, count(*) AS n FROM raw_requests GROUP BY 1)
SELECT coalesce(f.source_file, l.source_file) AS source_file, CAST(coalesce(f.n, 0) AS BIGINT) AS rows_fetched,
       CAST(coalesce(l.n, 0) AS BIGINT) AS rows_landed, CAST(coalesce(l.n, 0) - coalesce(f.n, 0) AS BIGINT) AS diff,
       coalesce(l.n, 0) = coalesce(f.n, 0) AS matches
FROM f FULL OUTER JOIN l ON f.source_file = l.source_file
"""


def windowed_paged_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of one creation window in key order, with its page and position."""
    records = I.source_records(tables.raw_requests(spark, data_dir))
    window = I.window_records(records, *PULL_WINDOW)
    return I.paged(window, PAGE_SIZE).select(*RAW_FIELDS, "page", "pos_in_page")


_SOURCE_SQL = """
src AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY landed_at DESC, source_file DESC, row_pos DESC) AS r
        FROM raw_requests WHERE unique_key IS NOT NULL
    ) WHERE r = 1
)"""

WINDOWED_PAGED_PULL_SQL = f"""
WITH {_SOURCE_SQL},
w AS (
    SELECT {RAW_FIELDS_SQL}, row_number() OVER (ORDER BY unique_key) - 1 AS rk FROM src
    WHERE {sql_ts('created_date')} >= TIMESTAMP '{PULL_WINDOW[0]}' AND {sql_ts('created_date')} < TIMESTAMP '{PULL_WINDOW[1]}'
)
SELECT {RAW_FIELDS_SQL}, CAST(rk // {PAGE_SIZE} AS BIGINT) AS page, CAST(rk % {PAGE_SIZE} AS BIGINT) AS pos_in_page FROM w
"""

PREVIEW_SIZE = 5


def pull_sample(spark: SparkSession, records: DataFrame, landing_dir: str, n: int = PREVIEW_SIZE) -> DataFrame:
    """Land the ``n`` newest records unchanged as a separate sample file; return their preview."""
    top = I.newest(records, n).checkpoint(eager=True)
    land_raw(top.withColumn("row_pos", F.col("rank") - 1).drop("rank"), landing_dir, f"311_sample_{stamp()}.json")
    return I.preview(top)


def latest_records_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest records of the source with five display fields, landed as a sample file."""
    from civicpulse.session import ensure_checkpoint_dir, scratch_dir

    ensure_checkpoint_dir(spark)
    records = I.source_records(tables.raw_requests(spark, data_dir))
    return pull_sample(spark, records, scratch_dir(spark, "landing"), PREVIEW_SIZE)


LATEST_RECORDS_PREVIEW_SQL = f"""
WITH {_SOURCE_SQL},
o AS (
    SELECT *, row_number() OVER (ORDER BY {sql_ts('created_date')} DESC NULLS LAST, unique_key ASC) AS rank FROM src
)
SELECT CAST(rank AS BIGINT) AS rank, unique_key, coalesce(created_date, '<missing>') AS created_date,
       coalesce(agency, '<missing>') AS agency, coalesce(complaint_type, '<missing>') AS complaint_type,
       coalesce(descriptor, '<missing>') AS descriptor, coalesce(borough, '<missing>') AS borough
FROM o WHERE rank <= {PREVIEW_SIZE}
"""


# --------------------------------------------------------------------------------------------
# The ingestion job
# --------------------------------------------------------------------------------------------


def trailing_year(today, days: int = 365):
    """[midnight of ``today`` minus ``days`` days, midnight of ``today``)."""
    if isinstance(today, str):
        today = _dt.datetime.fromisoformat(today)
    end = today.replace(hour=0, minute=0, second=0, microsecond=0)
    return end - _dt.timedelta(days=days), end


MANIFEST_SCHEMA = "month string, source_file string, rows bigint, landed_at timestamp_ntz"


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame | None:
    """The landed files and their row counts, as the commits of their writes recorded them."""
    return tables.if_present(lambda: spark.read.schema(MANIFEST_SCHEMA).json(manifest_dir))


def pending_windows(
    spark: SparkSession, start, end, manifest_dir: str, fetch_log: DataFrame | None = None, repull=None
) -> DataFrame:
    """Month windows of ``[start, end)`` still to pull: not landed per fetch log or manifest, or repulled."""
    windows = I.month_windows(spark, start, end)
    landed = spark.createDataFrame([], "month string")
    if fetch_log is not None:
        landed = landed.unionByName(I.landed_months(fetch_log))
    manifest = read_manifest(spark, manifest_dir)
    if manifest is not None:
        landed = landed.unionByName(manifest.select("month"))
    return I.landing_plan(windows, landed.distinct(), repull)


def ingest(
    spark: SparkSession,
    start,
    end,
    landing_dir: str,
    manifest_dir: str,
    fetch_log: DataFrame | None = None,
    repull: list[str] | None = None,
    fetch=None,
    max_parallel_windows: int = 4,
    **source_options,
) -> DataFrame:
    """Pull every month window of ``[start, end)`` not landed yet and land each month raw.

    A month is landed when the fetch log shows a successful page written to a file, or when the manifest records it.
    The tasks that fetch pages also write them, and the commit of that write records the months with their row
    counts, so every page is fetched once and an interrupted run resumes with the months still missing. At most
    ``max_parallel_windows`` windows are fetched at once. Returns the manifest rows written by this run.
    """
    plan = pending_windows(spark, start, end, manifest_dir, fetch_log, repull).orderBy("month").collect()
    names = []
    for i in range(0, len(plan), max_parallel_windows):
        windows = [(r["month"], f"{r['window_start']:%Y-%m-%d %H:%M:%S}", f"{r['window_end']:%Y-%m-%d %H:%M:%S}") for r in plan[i : i + max_parallel_windows]]
        now = _dt.datetime.now(_dt.timezone.utc)
        files = {f"311_{month}_{stamp(now)}.json": month for month, _, _ in windows}
        records = remote.read_windows(spark, windows, fetch, **source_options)
        named = records.withColumn("source_file", F.concat(F.lit("311_"), F.col("month"), F.lit(f"_{stamp(now)}.json")))
        land(named, landing_dir, manifest_dir, files, f"{now:%Y-%m-%d %H:%M:%S}")
        names += files
    if not names:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return read_manifest(spark, manifest_dir).where(F.col("source_file").isin(names))
