"""Run reports: small one-row DataFrames written as one JSON document per run.

Per-key sections (files, classes, flags) are ``map<string, struct>`` columns built with
``map_from_entries`` on the executors; only the finished one-row report is ever read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sources.tables import if_present


def stamp(moment: _dt.datetime | None = None) -> str:
    """UTC stamp ``yyyyMMdd'T'HHmmss'Z'`` used in report and model names."""
    moment = moment or _dt.datetime.now(_dt.timezone.utc)
    return moment.strftime("%Y%m%dT%H%M%SZ")


def _run_at(run_at: _dt.datetime | None) -> F.Column:
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc)
    return F.lit(run_at.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def keyed_map(df: DataFrame, key: str, value_cols: list[str], alias: str) -> DataFrame:
    """Collapse one row per key into one ``map<key, struct>`` row (a report section).

    The section has one entry per file, class or flag -- small by construction.
    """
    entry = F.struct(F.col(key).alias("key"), F.struct(*value_cols).alias("value"))
    return df.agg(F.map_from_entries(F.collect_list(entry)).alias(alias))


def quality_report(stats: DataFrame, summed: list[str], run_at: _dt.datetime | None = None) -> DataFrame:
    """run_at, files (file name to its counters) and totals (file count and sums of ``summed``).

    One aggregate builds both sections, so the report needs no join.
    """
    values = [c for c in stats.columns if c != "source_file"]
    entry = F.struct(F.col("source_file").alias("key"), F.struct(*values).alias("value"))
    totals = F.struct(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in summed],
    )
    return stats.agg(
        _run_at(run_at).alias("run_at"),
        F.map_from_entries(F.collect_list(entry)).alias("files"),
        totals.alias("totals"),
    )


def write_report(spark: SparkSession, report: DataFrame, report_dir: str, kind: str, run_stamp: str | None = None) -> str:
    """Write a one-row report as a single JSON document under ``<report_dir>/<kind>/<stamp>``."""
    path = f"{report_dir.rstrip('/')}/{kind}/{run_stamp or stamp()}"
    report.coalesce(1).write.mode("overwrite").json(path)
    return path


def latest_file_stats(spark: SparkSession, report_dir: str, columns: list[str]) -> DataFrame | None:
    """Per-file counters of the newest quality report, as `quality_report` takes them; None before the first."""
    value = ", ".join(f"{c}: {'double' if c.startswith('pct_') else 'long'}" for c in columns)
    schema = f"run_at timestamp_ntz, files map<string, struct<{value}>>"
    found = if_present(lambda: spark.read.schema(schema).json(f"{report_dir.rstrip('/')}/quality/*"))
    if found is None:
        return None
    newest = found.orderBy(F.col("run_at").desc()).limit(1)
    return newest.select(F.explode("files").alias("source_file", "counts")).select("source_file", "counts.*")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path)
