"""Ingestion planning and audit: month windows, what still needs pulling, and page accounting.

The unit of pulling and storage is a half-open month window of creation time. A month counts as
landed only when a page of it was fetched successfully into a file; pages of aborted attempts
(no file) land nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions import lenient_timestamp
from civicpulse.schema import RAW_FIELDS


def _ts(value) -> Column:
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def month_windows(spark: SparkSession, start, end) -> DataFrame:
    """Split ``[start, end)`` at month starts; the first and last windows are clipped.

    Returns month (yyyyMM), window_start, window_end.
    """
    lo, hi = _ts(start), _ts(end)
    first = F.trunc(F.to_date(lo), "MM")
    months = F.explode(F.sequence(first, F.to_date(hi), F.expr("INTERVAL 1 MONTH")))
    starts = spark.range(1).select(months.alias("m")).select(F.col("m").cast("timestamp_ntz").alias("m"))
    return (
        starts.where(F.col("m") < hi)
        .select(
            F.date_format("m", "yyyyMM").alias("month"),
            F.greatest("m", lo).alias("window_start"),
            F.least(F.col("m") + F.expr("INTERVAL 1 MONTH"), hi).alias("window_end"),
        )
        .where(F.col("window_start") < F.col("window_end"))
    )


def landed_months(fetch_log: DataFrame) -> DataFrame:
    """Months with at least one successful page written into a file."""
    return (
        fetch_log.where(F.col("source_file").isNotNull() & (F.col("http_status") == 200))
        .select("month")
        .where(F.col("month").isNotNull())
        .distinct()
    )


def landing_plan(windows: DataFrame, landed: DataFrame, repull: list[str] | None = None) -> DataFrame:
    """Windows still to pull: not landed ('missing') or asked for again ('repull', which wins)."""
    repull = list(repull or [])
    marked = windows.join(landed.withColumn("_landed", F.lit(True)), "month", "left")
    reason = F.when(F.col("month").isin(repull) if repull else F.lit(False), F.lit("repull")).when(
        F.col("_landed").isNull(), F.lit("missing")
    )
    return marked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "month", "window_start", "window_end", "reason"
    )


def page_audit(fetch_log: DataFrame) -> DataFrame:
    """Per (month, source_file) pull attempt: pages, retries, repeats, rows and completeness.

    Pages are first reduced per (attempt, offset); NULL month and NULL file are their own groups.
    """
    ok = F.col("http_status") == 200
    per_page = fetch_log.groupBy("month", "source_file", "page_offset").agg(
        F.count_if(ok).alias("ok_rows"),
        F.count_if(~ok).alias("failed"),
        F.max_by(
            F.when(ok, F.col("rows_returned")), F.when(ok, F.struct("fetched_at", "fetch_id"))
        ).alias("latest_rows"),
        F.max(ok & (F.col("rows_returned") < F.col("page_size"))).alias("short"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return per_page.groupBy("month", "source_file").agg(
        F.count_if(F.col("ok_rows") > 0).alias("pages_ok"),
        F.sum("failed").cast("bigint").alias("pages_failed"),
        F.sum(F.greatest(F.col("ok_rows") - 1, F.lit(0))).cast("bigint").alias("repeat_fetches"),
        F.coalesce(F.sum("latest_rows"), F.lit(0)).cast("bigint").alias("rows_fetched"),
        F.max("short").alias("complete"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def reconcile(audit: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows fetched versus rows landed per landed file; a side with no rows gives 0."""
    fetched = (
        audit.where(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(F.sum("rows_fetched").cast("bigint").alias("rows_fetched"))
    )
    landed = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_landed"))
    both = fetched.join(landed, "source_file", "full_outer")
    f, l = F.coalesce("rows_fetched", F.lit(0)), F.coalesce("rows_landed", F.lit(0))
    return both.select(
        "source_file",
        f.alias("rows_fetched"),
        l.alias("rows_landed"),
        (l - f).alias("diff"),
        (l == f).alias("matches"),
    )


def source_records(raw: DataFrame) -> DataFrame:
    """Stand-in for the upstream dataset: the latest landed version of every keyed record."""
    order = F.struct("landed_at", "source_file", "row_pos", *[F.col(f) for f in RAW_FIELDS if f != "unique_key"])
    latest = raw.where(F.col("unique_key").isNotNull()).groupBy("unique_key").agg(F.max(order).alias("w"))
    return latest.select("unique_key", *[F.col(f"w.{f}").alias(f) for f in RAW_FIELDS if f != "unique_key"])


def window_records(records: DataFrame, window_start, window_end) -> DataFrame:
    """Records whose leniently parsed creation time lies in ``[window_start, window_end)``."""
    created = lenient_timestamp("created_date")
    return records.where((created >= _ts(window_start)) & (created < _ts(window_end)))


def paged(records: DataFrame, page_size: int) -> DataFrame:
    """Assign key-ordered pages: rank by key, page = rank div size, pos_in_page = rank mod size."""
    from civicpulse.operators.ordering import global_rank

    ranked = global_rank(records, [F.col("unique_key").asc()], "_rank")
    return ranked.withColumns(
        {
            "page": F.floor(F.col("_rank") / page_size).cast("bigint"),
            "pos_in_page": (F.col("_rank") % page_size).cast("bigint"),
        }
    ).drop("_rank")


def newest(records: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest records, unchanged, ranked 1..n (unparseable times last, ties by key).

    A top-n report: Spark keeps only ``n`` rows per task before the final merge.
    """
    from pyspark.sql import Window

    order = [F.col("_created").desc_nulls_last(), F.col("unique_key").asc_nulls_last()]
    top = records.withColumn("_created", lenient_timestamp("created_date")).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).drop("_created")


def preview(top: DataFrame) -> DataFrame:
    """Five display fields of ranked records; absent values show as '<missing>'."""
    shown = ["created_date", "agency", "complaint_type", "descriptor", "borough"]
    return top.select("rank", "unique_key", *[F.coalesce(F.col(c), F.lit("<missing>")).alias(c) for c in shown])


def newest_records(records: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest records with the five display fields."""
    return preview(newest(records, n))
