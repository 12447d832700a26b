"""Monitoring checks over clean rows: freshness, volume, flag rates and category drift.

"Recent" means ``created_date >= cutoff`` where the cutoff is the newest creation time minus
``recent_days`` (taken from the data, not the clock, keeping the time of day); "baseline" is
everything earlier. The cutoff is computed once per run and passed to every check as a literal,
so each check is a single aggregate over the clean rows and the predicate reaches the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import pct, round_half_even, round_half_up
from civicpulse.schema import MONITORED_FLAGS

RECENT_DAYS = 30
VOLUME_THRESHOLD = 0.25
DRIFT_MIN_POINTS = 1.0
DRIFT_MIN_RELATIVE = 0.25


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def newest_created(clean: DataFrame):
    """Greatest created_date, or None for an empty table (a small scalar aggregate)."""
    return clean.agg(F.max("created_date").alias("m")).first()["m"]


def recent_cutoff(clean: DataFrame, recent_days: int = RECENT_DAYS) -> _dt.datetime:
    """Newest created_date minus ``recent_days`` days; an empty table is an error."""
    newest = newest_created(clean)
    if newest is None:
        raise ValueError("no clean rows: the recent window cannot be placed on an empty table")
    return newest - _dt.timedelta(days=recent_days)




def is_recent(cutoff) -> Column:
    return F.col("created_date") >= _ts(cutoff)


def freshness(clean: DataFrame, as_of) -> DataFrame:
    """newest_record and its age in days at ``as_of`` (negative for future-dated data)."""
    newest = F.max("created_date")
    micros = F.timestamp_diff("MICROSECOND", newest, _ts(as_of))
    return clean.agg(
        newest.alias("newest_record"),
        round_half_up(micros / F.lit(86_400_000_000.0), 2).alias("age_days"),
    )


def volume_check(
    clean: DataFrame, cutoff, recent_days: int = RECENT_DAYS, threshold: float = VOLUME_THRESHOLD
) -> DataFrame:
    """Recent and baseline daily rates, the relative change and whether it alerts.

    Baseline days count calendar-date boundaries from the oldest record to the cutoff, at least 1.
    A zero baseline rate gives change 0. The alert uses the unrounded change.
    """
    recent = is_recent(cutoff)
    stats = clean.agg(
        F.count_if(recent).alias("recent_rows"),
        F.count_if(~recent).alias("baseline_rows"),
        F.min("created_date").alias("oldest"),
    )
    days = F.greatest(F.datediff(F.to_date(_ts(cutoff)), F.to_date("oldest")), F.lit(1))
    recent_rate = F.col("recent_rows") / F.lit(float(recent_days))
    baseline_rate = F.col("baseline_rows") / F.coalesce(days, F.lit(1))
    out = stats.withColumns({"recent_rate": recent_rate, "baseline_rate": baseline_rate})
    change = F.when(F.col("baseline_rate") == 0, F.lit(0.0)).otherwise(
        (F.col("recent_rate") - F.col("baseline_rate")) / F.col("baseline_rate")
    )
    return out.withColumn("change", change).select(
        "recent_rows",
        "baseline_rows",
        round_half_even("recent_rate", 0).cast("bigint").alias("recent_daily_rate"),
        round_half_even("baseline_rate", 0).cast("bigint").alias("baseline_daily_rate"),
        round_half_up("change", 4).alias("change_fraction"),
        (F.abs("change") >= F.lit(threshold)).alias("volume_alert"),
    )


def flag_rates(clean: DataFrame, cutoff, flags=MONITORED_FLAGS) -> DataFrame:
    """Per flag, the percentage of recent and of baseline rows with it set (0 for an empty window)."""
    recent = is_recent(cutoff)
    aggs = [F.count_if(recent).alias("_r"), F.count_if(~recent).alias("_b")]
    for f in flags:
        aggs.append(F.count_if(recent & F.col(f)).alias(f"{f}__r"))
        aggs.append(F.count_if(~recent & F.col(f)).alias(f"{f}__b"))
    wide = clean.agg(*aggs)

    def rate(n: str, d: str) -> Column:
        return F.coalesce(round_half_up(pct(n, d), 3), F.lit(0.0))

    rows = [
        F.struct(
            F.lit(f).alias("flag"),
            rate(f"{f}__r", "_r").alias("recent_pct"),
            rate(f"{f}__b", "_b").alias("baseline_pct"),
        )
        for f in flags
    ]
    return wide.select(F.inline(F.array(*rows)))


def category_counts(clean: DataFrame, cutoff, category: str = "complaint_type_norm") -> DataFrame:
    """Rows per category in each window, in one aggregate (partial counts combine map-side)."""
    recent = is_recent(cutoff)
    return clean.groupBy(F.col(category).alias("complaint_type")).agg(
        F.count_if(recent).alias("recent_n"), F.count_if(~recent).alias("baseline_n")
    )


def category_shares(clean: DataFrame, cutoff, category: str = "complaint_type_norm") -> DataFrame:
    """Each category's percentage share of the recent window and of the baseline, 3 places.

    Window totals are a scalar aggregate, so no step gathers the categories into one task.
    """
    counts = category_counts(clean, cutoff, category)
    totals = counts.agg(F.sum("recent_n").alias("r"), F.sum("baseline_n").alias("b")).first()
    r_total, b_total = (totals["r"] or 0), (totals["b"] or 0)
    return shares_from_counts(counts, r_total, b_total)


def shares_from_counts(counts: DataFrame, recent_total: int, baseline_total: int) -> DataFrame:
    def share(n: str, total: int) -> Column:
        if not total:
            return F.lit(0.0)
        return round_half_up(F.lit(100.0) * F.col(n) / F.lit(float(total)), 3)

    return counts.select(
        "complaint_type",
        share("baseline_n", baseline_total).alias("baseline_share_pct"),
        share("recent_n", recent_total).alias("recent_share_pct"),
    )


def drift_condition(
    baseline: Column, recent: Column, min_points: float = DRIFT_MIN_POINTS, min_relative: float = DRIFT_MIN_RELATIVE
) -> Column:
    """Both tests on already rounded shares: at least ``min_points`` and ``min_relative`` of baseline."""
    change = recent - baseline
    relative_ok = (baseline == 0) | (F.abs(change) / baseline >= F.lit(min_relative))
    return (F.abs(change) >= F.lit(min_points)) & relative_ok


def category_drift(
    shares: DataFrame, min_points: float = DRIFT_MIN_POINTS, min_relative: float = DRIFT_MIN_RELATIVE
) -> DataFrame:
    """Categories whose share moved enough, largest absolute change first, ties by name."""
    b, r = F.col("baseline_share_pct"), F.col("recent_share_pct")
    drifting = shares.where(drift_condition(b, r, min_points, min_relative)).withColumn("_change", r - b)
    order = Window.orderBy(F.abs("_change").desc(), F.col("complaint_type").asc_nulls_last())
    return drifting.select(
        F.row_number().over(order).cast("bigint").alias("rank"),
        "complaint_type",
        "baseline_share_pct",
        "recent_share_pct",
        round_half_up("_change", 3).alias("change_points"),
    )


def monthly_volume(clean: DataFrame) -> DataFrame:
    """Requests per calendar month of creation with the change from the previous listed month."""
    per_month = clean.groupBy(F.date_format("created_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints")
    )
    w = Window.orderBy("month")
    return per_month.withColumn("change_vs_prev", F.col("complaints") - F.lag("complaints").over(w))


def top_categories(clean: DataFrame, k: int = 10, category: str = "complaint_type_norm") -> DataFrame:
    """The ``k`` most frequent categories, ties by name; a top-k report."""
    counts = clean.groupBy(category).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(category).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col(category).asc_nulls_last())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), category, "n")


def type_share_by_month(clean: DataFrame, category: str = "complaint_type_norm") -> DataFrame:
    """Share of each category within each creation month, 3 places."""
    counts = clean.groupBy(F.date_format("created_date", "yyyy-MM").alias("month"), category).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("month").agg(F.sum("n").alias("_month_n"))
    return counts.join(totals, "month").select(
        "month", category, "n", round_half_up(pct("n", "_month_n"), 3).alias("share_pct")
    )


def flag_rates_by_month(clean: DataFrame) -> DataFrame:
    """Quality time series: the rate of every soft-failure flag per creation month."""
    names = {
        "flag_sentinel_borough": "pct_sentinel_borough",
        "flag_missing_descriptor": "pct_missing_descriptor",
        "flag_future_created": "pct_future_created",
        "flag_closed_before_created": "pct_closed_before_created",
        "flag_missing_coords": "pct_missing_coords",
        "flag_out_of_bounds_coords": "pct_out_of_bounds_coords",
    }
    counts = clean.groupBy(F.date_format("created_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f)).alias(f) for f in names]
    )
    return counts.select("month", "rows", *[round_half_up(pct(f, "rows"), 3).alias(n) for f, n in names.items()])


def closure_hours_by_agency(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per recorded agency: closed requests and the median and 90th percentile of hours to close.

    Requests closed before they were created are left out. Percentiles come from Spark's
    bounded-memory quantile summaries, so a very large agency never gathers its rows in one task.
    """
    closed = clean.where(F.col("closed_date").isNotNull() & ~F.col("flag_closed_before_created"))
    hours = F.timestamp_diff("SECOND", F.col("created_date"), F.col("closed_date")) / F.lit(3600.0)
    quantiles = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return closed.groupBy("agency").agg(F.count(F.lit(1)).alias("closed_rows"), quantiles.alias("q")).select(
        "agency", "closed_rows", F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours")
    )


def workload_by_borough(clean: DataFrame) -> DataFrame:
    """Requests per creation month, recorded agency and normalised borough (one aggregate)."""
    month = F.date_format("created_date", "yyyy-MM").alias("month")
    return clean.groupBy(month, "agency", "borough_norm").agg(F.count(F.lit(1)).alias("requests"))
