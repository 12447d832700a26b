"""Queries about the source: what its files hold, and what has changed there since they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators import source_audit as A
from civicpulse.plans.common import sql_strip, sql_ts
from civicpulse.schema import RAW_FIELDS
from civicpulse.sources import raw as R
from civicpulse.sources import tables


def field_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every field of every landed file, samples included."""
    return A.field_profile(tables.raw_requests(spark, data_dir))


_FIELD_VALUES_SQL = " UNION ALL ".join(f"SELECT source_file, '{f}' AS field, {f} AS v FROM raw_requests" for f in RAW_FIELDS)

FIELD_PROFILE_BY_FILE_SQL = f"""
WITH cells AS ({_FIELD_VALUES_SQL}),
counts AS (SELECT source_file, field, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL),
tops AS (SELECT *, row_number() OVER (PARTITION BY source_file, field ORDER BY n DESC, v) AS r FROM counts)
SELECT c.source_file, c.field, count(*) AS rows, count(*) - count(c.v) AS nulls, count(*) FILTER (WHERE {sql_strip('c.v')} = '') AS blanks,
       count(DISTINCT c.v) AS distinct_values, min(length(c.v)) AS shortest, max(length(c.v)) AS longest, any_value(t.v) AS top_value, any_value(t.n) AS top_rows
FROM cells c LEFT JOIN tops t ON c.source_file IS NOT DISTINCT FROM t.source_file AND c.field = t.field AND r = 1
GROUP BY c.source_file, c.field
"""


def source_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by month that are missing here, have changed at the source, or were withdrawn there."""
    return A.source_changes(tables.load(spark, data_dir, "upstream_requests"), R.monthly_rows(tables.raw_requests(spark, data_dir)))


_DIFFERS_SQL = " OR ".join(f"u.{f} IS DISTINCT FROM l.{f}" for f in RAW_FIELDS)

SOURCE_CHANGES_BY_MONTH_SQL = f"""
WITH u AS (SELECT * FROM upstream_requests WHERE unique_key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY record_id DESC) = 1),
l AS (
    SELECT * FROM raw_requests WHERE starts_with(source_file, '311_2') AND unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY landed_at DESC, source_file DESC, row_pos DESC) = 1
),
keys AS (
    SELECT CASE WHEN u.unique_key IS NULL THEN l.created_date ELSE u.created_date END AS created,
           u.unique_key IS NOT NULL AS there, l.unique_key IS NOT NULL AS here, {_DIFFERS_SQL} AS differs
    FROM u FULL JOIN l ON u.unique_key = l.unique_key
)
SELECT strftime({sql_ts('created')}, '%Y%m') AS month, count(*) FILTER (WHERE there) AS source_keys, count(*) FILTER (WHERE there AND NOT here) AS missing,
       count(*) FILTER (WHERE there AND here AND differs) AS changed, count(*) FILTER (WHERE here AND NOT there) AS withdrawn
FROM keys GROUP BY 1
"""
