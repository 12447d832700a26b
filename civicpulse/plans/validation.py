"""Validation queries and the validation job.

The job finds the first copy of each key once (persisted, since the clean write, the per-file statistics and the
quarantine all read it) and writes:

* the clean layer, a versioned table partitioned by ``month``, replacing all of it;
* the quarantine of rejected rows beside it;
* a quality report: per-file counters and run totals, stamped with the run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions import lenient_timestamp
from civicpulse.operators import validation as V
from civicpulse.plans.common import CLEAN_CTES_SQL, REPORT_AS_OF, RAW_FIELDS_SQL, clean_layer, monthly, sql_norm, sql_num, sql_ts
from civicpulse.schema import FLAGS, NORMALIZED_FIELDS, RAW_FIELDS
from civicpulse.sources import raw as R
from civicpulse.sources import reports, tables, versioned


def read_raw_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pulls of the raw layer, fields exactly as landed, with lineage."""
    return monthly(spark, data_dir)


READ_RAW_MONTHLY_SQL = f"""
SELECT {RAW_FIELDS_SQL}, month, source_file, row_pos
FROM raw_requests WHERE starts_with(source_file, '311_2')
"""


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient parse of both timestamps and both coordinates of every monthly raw row."""
    return V.coerce_types(monthly(spark, data_dir)).select(
        "source_file", "row_pos", "unique_key", "created_date", "closed_date", "latitude", "longitude"
    )


COERCE_TYPES_SQL = f"""
SELECT source_file, row_pos, unique_key, {sql_ts('created_date')} AS created_date,
       {sql_ts('closed_date')} AS closed_date, {sql_num('latitude')} AS latitude,
       {sql_num('longitude')} AS longitude
FROM raw_requests WHERE starts_with(source_file, '311_2')
"""


def normalize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised copies of the five text fields of every monthly raw row."""
    return V.normalize_columns(monthly(spark, data_dir)).select(
        "source_file", "row_pos", *[f"{c}_norm" for c in NORMALIZED_FIELDS]
    )


NORMALIZE_TEXT_COLUMNS_SQL = f"""
SELECT source_file, row_pos, {sql_norm('complaint_type')} AS complaint_type_norm,
       {sql_norm('descriptor')} AS descriptor_norm, {sql_norm('borough')} AS borough_norm,
       {sql_norm('city')} AS city_norm, {sql_norm('status')} AS status_norm
FROM raw_requests WHERE starts_with(source_file, '311_2')
"""


def keep_first_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first landed copy of each key, with the number of later copies dropped."""
    rows = monthly(spark, data_dir).select("unique_key", "created_date", "source_file", "row_pos", "month")
    return V.first_copies(rows).select("unique_key", "source_file", "row_pos", "month", (F.col("copies") - 1).alias("copies_dropped"))


KEEP_FIRST_DEDUP_SQL = """
WITH eligible AS (
    SELECT unique_key, source_file, row_pos, month,
           row_number() OVER (PARTITION BY unique_key ORDER BY source_file, row_pos) AS rn,
           count(*) OVER (PARTITION BY unique_key) AS n
    FROM raw_requests
    WHERE starts_with(source_file, '311_2') AND unique_key IS NOT NULL AND created_date IS NOT NULL
)
SELECT unique_key, source_file, row_pos, month, CAST(n - 1 AS BIGINT) AS copies_dropped
FROM eligible WHERE rn = 1
"""


def validate_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation job over the whole raw layer at the report time; returns the written clean layer.

    The job writes the clean layer (partitioned by month, replaced as a whole) and the quality
    report (per-file counters and totals) under a fresh folder of the session's shared folder.
    """
    written = _validated(spark, data_dir)
    return read_clean_layer(spark, written["clean_path"]).select(*V.CLEAN_COLUMNS)


def _validated(spark: SparkSession, data_dir: str) -> dict:
    from civicpulse.session import scratch_dir
    from civicpulse.sources import tables

    work = scratch_dir(spark, "validation")
    raw = tables.raw_requests(spark, data_dir)
    return run_validation(spark, raw, f"{work}/clean", f"{work}/reports", REPORT_AS_OF, quarantine=False)


CLEAN_SELECT_SQL = """
unique_key, created_date, closed_date, agency, complaint_type, descriptor, borough, incident_zip, city,
status, latitude, longitude, complaint_type_norm, descriptor_norm, borough_norm, city_norm, status_norm,
flag_sentinel_borough, flag_missing_descriptor, flag_future_created, flag_closed_before_created,
flag_missing_coords, flag_out_of_bounds_coords, month"""

VALIDATE_RAW_LAYER_SQL = f"WITH {CLEAN_CTES_SQL}\nSELECT {CLEAN_SELECT_SQL} FROM clean"


def soft_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six soft-failure flags of every clean row."""
    return clean_layer(spark, data_dir, "unique_key", *FLAGS)


SOFT_QUALITY_FLAGS_SQL = f"WITH {CLEAN_CTES_SQL}\nSELECT unique_key, {', '.join(FLAGS)} FROM clean"


def quality_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counters of every monthly raw file."""
    rows = monthly(spark, data_dir)
    return V.quality_stats(rows, V.judge(V.first_copies(rows), REPORT_AS_OF))


_FLAG_COUNTS_SQL = ", ".join(f"count(*) FILTER (WHERE c.{f}) AS {f}" for f in FLAGS)

QUALITY_STATS_PER_FILE_SQL = f"""
WITH {CLEAN_CTES_SQL},
ranked AS (
    SELECT m.source_file, m.row_pos, m.unique_key IS NULL AS missing_key, m.created_date IS NULL AS missing_created,
           e.rn
    FROM monthly m LEFT JOIN eligible e ON m.source_file = e.source_file AND m.row_pos = e.row_pos
),
per_file AS (
    SELECT source_file,
           count(*) AS rows_in,
           count(*) FILTER (WHERE missing_key) AS dropped_missing_unique_key,
           count(*) FILTER (WHERE missing_created) AS dropped_missing_created_date,
           count(*) FILTER (WHERE rn > 1) AS dropped_duplicate_unique_key
    FROM ranked GROUP BY source_file
),
unparseable AS (
    SELECT source_file, count(*) AS n FROM typed WHERE created_date IS NULL GROUP BY source_file
),
clean_counts AS (
    SELECT c.source_file, count(*) AS rows_out, {_FLAG_COUNTS_SQL},
           count(*) FILTER (WHERE c.closed_date IS NULL) AS null_closed
    FROM clean c GROUP BY c.source_file
)
SELECT p.source_file, p.rows_in, p.dropped_missing_unique_key, p.dropped_missing_created_date,
       p.dropped_duplicate_unique_key, CAST(coalesce(u.n, 0) AS BIGINT) AS dropped_unparseable_created_date,
       CAST(coalesce(k.rows_out, 0) AS BIGINT) AS rows_out,
       {', '.join(f'CAST(coalesce(k.{f}, 0) AS BIGINT) AS {f}' for f in FLAGS)},
       round(100.0::DOUBLE * (k.null_closed::DOUBLE / nullif(k.rows_out, 0)::DOUBLE), 2) AS pct_null_closed_date
FROM per_file p
LEFT JOIN unparseable u ON p.source_file = u.source_file
LEFT JOIN clean_counts k ON p.source_file = k.source_file
"""


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run totals of the per-file validation counters."""
    return V.quality_totals(quality_stats_per_file(spark, data_dir))


QUALITY_TOTALS_SQL = f"""
WITH stats AS ({QUALITY_STATS_PER_FILE_SQL})
SELECT CAST(count(*) AS BIGINT) AS files,
       {', '.join(f'CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}' for c in V.STATS_COLUMNS)}
FROM stats
"""


def validation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped monthly raw row with its reason and, for duplicates, the claiming row.

    The rows are written to the quarantine location beside the clean layer and read back.
    """
    from civicpulse.session import scratch_dir
    from civicpulse.sources import tables

    path = f"{scratch_dir(spark, 'validation')}/clean_rejects"
    return spark.read.parquet(write_quarantine(spark, tables.raw_requests(spark, data_dir), path, REPORT_AS_OF))


VALIDATION_REJECTS_SQL = f"""
WITH {CLEAN_CTES_SQL},
firsts AS (SELECT unique_key, source_file AS kept_source_file, row_pos AS kept_row_pos FROM eligible WHERE rn = 1)
SELECT m.source_file, m.row_pos, m.unique_key, m.created_date,
       CASE WHEN m.unique_key IS NULL THEN 'missing_unique_key'
            WHEN m.created_date IS NULL THEN 'missing_created_date'
            WHEN e.rn > 1 THEN 'duplicate_unique_key'
            ELSE 'unparseable_created_date' END AS reason,
       CASE WHEN e.rn > 1 THEN f.kept_source_file END AS kept_source_file,
       CASE WHEN e.rn > 1 THEN f.kept_row_pos END AS kept_row_pos
FROM monthly m
LEFT JOIN eligible e ON m.source_file = e.source_file AND m.row_pos = e.row_pos
LEFT JOIN firsts f ON e.unique_key = f.unique_key
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.source_file = m.source_file AND c.row_pos = m.row_pos)
"""


def by_month_files(clean: DataFrame, months_per_year: int = 12) -> DataFrame:
    """Cluster rows for a month-partitioned write: each month is spread over hash buckets of the key.

    Repartitioning by month alone would send a whole month through one task; with
    ``shuffle partitions / 12`` buckets a month is written by that many tasks, one file each.
    """
    partitions = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, partitions // months_per_year)
    bucket = F.pmod(F.xxhash64("unique_key"), F.lit(buckets))
    return clean.repartition(partitions, "month", bucket)


def write_quarantine(spark: SparkSession, raw: DataFrame, quarantine_path: str, as_of=None) -> str:
    """Write every rejected monthly raw row, with its reason and claiming row, to ``quarantine_path``."""
    rows = R.read_raw_monthly(raw)
    judged = _claims(rows, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        V.rejects(rows, judged).write.mode("overwrite").parquet(quarantine_path)
    finally:
        judged.unpersist()
    return quarantine_path


def _claims(rows: DataFrame, as_of) -> DataFrame:
    """What the quarantine needs of each key's first copy: its place, its copies and whether its time parsed."""
    rows = rows.select("unique_key", "created_date", "source_file", "row_pos")
    return V.first_copies(rows).withColumn("created_date", lenient_timestamp("created_date"))


def read_clean_layer(spark: SparkSession, clean_path: str) -> DataFrame:
    """The written clean layer as of its newest commit."""
    return versioned.read_table(spark, clean_path)


def run_validation(
    spark: SparkSession,
    raw: DataFrame,
    clean_path: str,
    report_dir: str,
    as_of=None,
    quarantine_path: str | None = None,
    quarantine: bool = True,
) -> dict:
    """Validate the whole raw layer into a clean layer, a quarantine and a quality report.

    The clean layer is replaced as a whole (a month without survivors must not keep stale rows).
    The quarantine is written beside it unless ``quarantine`` is False. Returns the written paths.
    """
    rows = R.read_raw_monthly(raw)
    judged = V.judge(V.first_copies(rows), as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        versioned.replace_table(by_month_files(V.clean_rows(judged, ["source_file", "row_pos"])), clean_path, "month")
        quarantine_path = quarantine_path or clean_path.rstrip("/") + "_rejects"
        if quarantine:
            V.rejects(rows, judged).write.mode("overwrite").parquet(quarantine_path)
        path = _write_quality(spark, V.quality_stats(rows, judged), report_dir)
    finally:
        judged.unpersist()
    return {"report_path": path, "clean_path": clean_path, "quarantine_path": quarantine_path}


def _write_quality(spark: SparkSession, stats: DataFrame, report_dir: str) -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    run = f"{reports.stamp(now)}-{now.microsecond:06d}"
    return reports.write_report(spark, reports.quality_report(stats, V.STATS_COLUMNS, run_at=now), report_dir, "quality", run)


# --------------------------------------------------------------------------------------------
# Rebuilding chosen months after forced re-pulls
# --------------------------------------------------------------------------------------------

REBUILD_MONTHS = ["202503", "202507"]
REBUILD_COLUMNS = ["unique_key", "month", "created_date", "closed_date", "agency", "complaint_type_norm", "status_norm"]


def rebuild_months(
    spark: SparkSession, raw: DataFrame, clean_path: str, report_dir: str, months: list[str], as_of=None
) -> str:
    """Rewrite only ``months`` of the clean layer from all of their files, keep-first over everything.

    Keep-first still covers every monthly file, so keys claimed in other months stay claimed. The chosen months are
    replaced in one commit, and one without survivors ends up empty; other months stay as they are. The quality
    report is written anew with the counters of the rebuilt files; those of other files are taken over.
    """
    rows = R.read_raw_monthly(raw)
    # rows of other months only claim their keys, so the rest of their fields stays behind
    chosen = F.col("month").isin(months)
    claims = rows.withColumns({f: F.when(chosen, F.col(f)) for f in RAW_FIELDS if f not in ("unique_key", "created_date")})
    judged = V.judge(V.first_copies(claims), as_of).where(chosen).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        versioned.replace_partitions(by_month_files(V.clean_rows(judged, ["source_file", "row_pos"])), clean_path, months)
        stats = V.quality_stats(rows.where(F.col("month").isin(months)), judged)
        earlier = reports.latest_file_stats(spark, report_dir, [c for c in stats.columns if c != "source_file"])
        if earlier is not None:
            rebuilt = F.coalesce(F.substring("source_file", 5, 6).isin(months), F.lit(False))
            stats = stats.unionByName(earlier.where(~rebuilt))
        return _write_quality(spark, stats, report_dir)
    finally:
        judged.unpersist()


def repull_month_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate everything, then rebuild the re-pulled months; returns their clean rows."""
    from civicpulse.session import scratch_dir
    from civicpulse.sources import tables

    work = scratch_dir(spark, "rebuild")
    raw = tables.raw_requests(spark, data_dir)
    run_validation(spark, raw, f"{work}/clean", f"{work}/reports", REPORT_AS_OF)
    rebuild_months(spark, raw, f"{work}/clean", f"{work}/reports", REBUILD_MONTHS, REPORT_AS_OF)
    return read_clean_layer(spark, f"{work}/clean").where(F.col("month").isin(REBUILD_MONTHS)).select(*REBUILD_COLUMNS)


REPULL_MONTH_REBUILD_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT {', '.join(REBUILD_COLUMNS)} FROM clean WHERE month IN ({', '.join(repr(m) for m in REBUILD_MONTHS)})
"""


# --------------------------------------------------------------------------------------------
# Incremental validation of newly landed files
# --------------------------------------------------------------------------------------------

INCREMENTAL_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type_norm",
    "descriptor_norm",
    "borough_norm",
    "month",
    "source_file",
]


def _incremental_commits(spark: SparkSession, state_path: str):
    schema = "seq long, watermark string, files array<string>"
    commits = tables.if_present(lambda: spark.read.schema(schema).json(f"{state_path}/_commits"))
    return None if commits is None else commits.orderBy(F.col("seq").desc()).first()


def read_incremental_clean(spark: SparkSession, state_path: str) -> DataFrame:
    """The clean layer as of the last committed run (uncommitted runs are invisible)."""
    last = _incremental_commits(spark, state_path)
    if last is None:
        raise FileNotFoundError("no committed validation run yet")
    return spark.read.parquet(f"{state_path}/clean").where(F.col("run") <= last["seq"])


def validate_new(spark: SparkSession, raw: DataFrame, state_path: str, as_of=None) -> dict:
    """Validate only monthly files landed since the last committed run.

    Files at or after the committed ``landed_at`` watermark that were not committed before are new.
    Keys claimed by earlier runs stay claimed. Outputs of run ``n`` (clean rows, claims, per-file
    counters) are written under ``run=n`` and become visible when the commit record for ``n`` is
    written last, so a run stopped midway is redone from scratch by the next run.
    """
    last = _incremental_commits(spark, state_path)
    seq = 0 if last is None else last["seq"]
    done = [] if last is None else list(last["files"])
    watermark = None if last is None else last["watermark"]
    monthly = R.monthly_rows(raw)
    if watermark is not None:
        monthly = monthly.where(F.col("landed_at") >= F.lit(watermark).cast("timestamp_ntz"))
    # The file inventory: one entry per landed pull.
    landed = monthly.groupBy("source_file").agg(F.max("landed_at").alias("t")).collect()
    new = {r["source_file"]: r["t"] for r in landed if r["source_file"] not in set(done)}
    if not new:
        return {"run": seq, "files": [], "watermark": watermark}
    run = seq + 1
    rows = R.read_raw_monthly(monthly.where(F.col("source_file").isin(list(new))))
    firsts = V.first_copies(rows)
    if last is not None:
        claimed = spark.read.parquet(f"{state_path}/claims").where(F.col("run") <= seq).select("unique_key")
        firsts = firsts.join(claimed, "unique_key", "left_anti")
    judged = V.judge(firsts, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged.select("unique_key").write.mode("overwrite").parquet(f"{state_path}/claims/run={run}")
        V.clean_rows(judged, ["source_file", "row_pos"]).write.mode("overwrite").parquet(f"{state_path}/clean/run={run}")
        report = reports.quality_report(V.quality_stats(rows, judged), V.STATS_COLUMNS, run_at=_dt.datetime.now(_dt.timezone.utc))
        reports.write_report(spark, report, f"{state_path}/reports", "quality", f"run-{run:06d}")
    finally:
        judged.unpersist()
    new_watermark = max(new.values()).strftime("%Y-%m-%d %H:%M:%S.%f")
    if watermark is not None and watermark > new_watermark:
        new_watermark = watermark
    commit = spark.createDataFrame(
        [(run, new_watermark, done + sorted(new))], "seq long, watermark string, files array<string>"
    )
    commit.coalesce(1).write.mode("append").json(f"{state_path}/_commits")
    return {"run": run, "files": sorted(new), "watermark": new_watermark}


INCREMENTAL_SPLIT_AT = "2025-09-01 00:00:00"


def validate_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental validation: files landed before a point in time first, then the rest."""
    from civicpulse.session import scratch_dir
    from civicpulse.sources import tables

    state = scratch_dir(spark, "incremental")
    raw = tables.raw_requests(spark, data_dir)
    validate_new(spark, raw.where(F.col("landed_at") < F.lit(INCREMENTAL_SPLIT_AT).cast("timestamp_ntz")), state, REPORT_AS_OF)
    validate_new(spark, raw, state, REPORT_AS_OF)
    validate_new(spark, raw, state, REPORT_AS_OF)  # nothing new: a no-op
    return read_incremental_clean(spark, state).select(*INCREMENTAL_COLUMNS)


VALIDATE_NEW_FILES_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT {', '.join(INCREMENTAL_COLUMNS)} FROM clean
"""


def read_quality_history(spark: SparkSession, report_dir: str) -> DataFrame:
    """Run totals of every quality report under ``report_dir``, one row per run, oldest first."""
    totals = [f"totals.{c}" for c in ["files", *V.STATS_COLUMNS]]
    reports_df = spark.read.json(f"{report_dir.rstrip('/')}/quality/*")
    run = F.regexp_extract(F.col("_metadata.file_path"), r"/quality/([^/]+)/", 1)
    return reports_df.select(run.alias("run"), F.col("run_at").cast("timestamp_ntz").alias("run_at"), *totals)


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality totals of successive incremental validation runs (files landed before a point, then the rest)."""
    from civicpulse.session import scratch_dir
    from civicpulse.sources import tables

    state = scratch_dir(spark, "incremental")
    raw = tables.raw_requests(spark, data_dir)
    validate_new(spark, raw.where(F.col("landed_at") < F.lit(INCREMENTAL_SPLIT_AT).cast("timestamp_ntz")), state, REPORT_AS_OF)
    validate_new(spark, raw, state, REPORT_AS_OF)
    return read_quality_history(spark, f"{state}/reports")
