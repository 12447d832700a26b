"""Shared inputs of the queries: the clean layer and its SQL statement of record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.parse import NUMBER_PATTERN, TIMESTAMP_PATTERN
from civicpulse.functions.text import WHITESPACE_CLASS
from civicpulse.operators import validation as V
from civicpulse.sources import raw as R
from civicpulse.sources import tables

# Reference time of the reports over the shipped tables (zone-less).
REPORT_AS_OF = "2025-11-21 00:00:00"


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.read_raw_monthly(tables.raw_requests(spark, data_dir))


def clean_layer(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean rows of the validation job over the whole raw layer, or only these columns of them."""
    wanted = list(columns or V.CLEAN_COLUMNS)
    firsts = V.first_copies(monthly(spark, data_dir).select(V.landed_fields(wanted)))
    return V.judge(firsts, REPORT_AS_OF).where(F.col("created_date").isNotNull()).select(wanted)


# ---------------------------------------------------------------------------------------------
# SQL building blocks (DuckDB dialect) used by the statements of record in the query modules.
# ---------------------------------------------------------------------------------------------


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def sql_norm(x: str) -> str:
    return f"upper(trim(regexp_replace(coalesce({x}, ''), '{WHITESPACE_CLASS}+', ' ', 'g')))"


def sql_ts(x: str) -> str:
    s = sql_strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{TIMESTAMP_PATTERN}') "
        f"THEN try_cast(substr({s}, 1, 26) AS TIMESTAMP) END)"
    )


def sql_num(x: str) -> str:
    s = sql_strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN}') AND isfinite(try_cast({s} AS DOUBLE)) "
        f"THEN try_cast({s} AS DOUBLE) END)"
    )


def sql_sentinel(x: str) -> str:
    return f"(lower({x}) IN ('unspecified', 'n/a', 'na', 'none', ''))"


RAW_FIELDS_SQL = (
    "unique_key, created_date, closed_date, agency, complaint_type, descriptor, borough, "
    "incident_zip, city, status, latitude, longitude"
)

# Common table expressions: monthly rows, keep-first, typed, clean (as_of 2025-11-21).
CLEAN_CTES_SQL = f"""
monthly AS (
    SELECT {RAW_FIELDS_SQL}, month, source_file, row_pos, landed_at
    FROM raw_requests WHERE starts_with(source_file, '311_2')
),
eligible AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY source_file, row_pos) AS rn
    FROM monthly WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
),
typed AS (
    SELECT unique_key, {sql_ts('created_date')} AS created_date, {sql_ts('closed_date')} AS closed_date,
           agency, complaint_type, descriptor, borough, incident_zip, city, status,
           {sql_num('latitude')} AS latitude, {sql_num('longitude')} AS longitude,
           month, source_file, row_pos, landed_at
    FROM eligible WHERE rn = 1
),
normed AS (
    SELECT *, {sql_norm('complaint_type')} AS complaint_type_norm, {sql_norm('descriptor')} AS descriptor_norm,
           {sql_norm('borough')} AS borough_norm, {sql_norm('city')} AS city_norm, {sql_norm('status')} AS status_norm
    FROM typed WHERE created_date IS NOT NULL
),
clean AS (
    SELECT *,
        {sql_sentinel('borough_norm')} AS flag_sentinel_borough,
        {sql_sentinel('descriptor_norm')} AS flag_missing_descriptor,
        coalesce(created_date > TIMESTAMP '{REPORT_AS_OF}', false) AS flag_future_created,
        coalesce(closed_date IS NOT NULL AND closed_date < created_date, false) AS flag_closed_before_created,
        (latitude IS NULL OR longitude IS NULL) AS flag_missing_coords,
        (latitude IS NOT NULL AND longitude IS NOT NULL
            AND NOT (latitude BETWEEN 40.4 AND 41.0 AND longitude BETWEEN -74.3 AND -73.6)) AS flag_out_of_bounds_coords
    FROM normed
)"""
