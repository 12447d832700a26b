"""Replay of the monitor for every past day, as if only earlier data existed.

For each day D the data are the rows created before D. Everything is derived from small tables
instead of one pass per day:

* per-day aggregates (rows, newest and oldest time) give, through a running max/min over a
  timeline of data days and query days, each D's newest record and so its cutoff;
* per-(type, day) counts with running sums give, for each D, the rows of each type before D and
  before the cutoff's day;
* only the rows created on a cutoff's own day are compared with the exact cutoff time, through an
  equality join on that day with the (parameter-bounded, broadcast) table of cutoffs.

Drift and volume are then evaluated per (D, type) and per D with the monitor's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import round_half_up
from civicpulse.operators.monitoring import DRIFT_MIN_POINTS, DRIFT_MIN_RELATIVE, RECENT_DAYS, VOLUME_THRESHOLD, drift_condition


def _days(first: str, last: str) -> Column:
    return F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 DAY")))


def daily_replay(
    clean: DataFrame,
    first_day: str,
    last_day: str,
    category: str = "complaint_type_norm",
    recent_days: int = RECENT_DAYS,
    threshold: float = VOLUME_THRESHOLD,
) -> DataFrame:
    """One row per day D with data before it: window sizes, volume change and alert, drifting types."""
    from civicpulse.session import ensure_checkpoint_dir

    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    rows = clean.select(F.col("created_date").alias("ts"), F.col(category).alias("type")).withColumn("day", F.to_date("ts"))
    per_day = rows.groupBy("day").agg(F.max("ts").alias("newest"), F.min("ts").alias("oldest"))
    queries = spark.range(1).select(_days(first_day, last_day).alias("day"))

    # Timeline: a query day sorts before the data of the same date, so it sees only earlier days.
    timeline = per_day.withColumn("kind", F.lit(1)).unionByName(
        queries.select("day", F.lit(None).cast("timestamp_ntz").alias("newest"), F.lit(None).cast("timestamp_ntz").alias("oldest"), F.lit(0).alias("kind"))
    )
    upto = Window.orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per day (data days plus the replayed days): a small table ordered in one task.
    cutoffs = (
        timeline.withColumns({"newest_before": F.max("newest").over(upto), "oldest_before": F.min("oldest").over(upto)})
        .where((F.col("kind") == 0) & F.col("newest_before").isNotNull())
        .select(
            F.col("day").alias("as_of_date"),
            (F.col("newest_before") - F.expr(f"INTERVAL {int(recent_days)} DAYS")).alias("cutoff"),
            "oldest_before",
        )
        .withColumn("cutoff_day", F.to_date("cutoff"))
    ).checkpoint(eager=True)

    # Rows of each type before a date x: running sums over per-(type, day) counts.
    per_type_day = rows.groupBy("type", "day").agg(F.count(F.lit(1)).alias("n"))
    lookups = (
        per_type_day.select("type").distinct()
        .select("type", _days(first_day, last_day).alias("as_of_date"))
        .join(F.broadcast(cutoffs), "as_of_date")
    )
    asks = lookups.select("type", "as_of_date", F.col("as_of_date").alias("day"), F.lit("before_d").alias("what")).unionByName(
        lookups.select("type", "as_of_date", F.col("cutoff_day").alias("day"), F.lit("before_cut_day").alias("what"))
    )
    series = per_type_day.select("type", "day", "n", F.lit(1).alias("kind"), F.lit(None).cast("date").alias("as_of_date"), F.lit(None).cast("string").alias("what")).unionByName(
        asks.select("type", "day", F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("kind"), "as_of_date", "what")
    )
    running = Window.partitionBy("type").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = series.withColumn("before", F.sum("n").over(running)).where(F.col("kind") == 0)
    wide = sums.groupBy("type", "as_of_date").pivot("what", ["before_d", "before_cut_day"]).agg(F.first("before"))

    # Rows on the cutoff's own day that precede the exact cutoff time.
    on_cut_day = (
        rows.join(F.broadcast(cutoffs.select("as_of_date", "cutoff", "cutoff_day")), F.col("day") == F.col("cutoff_day"))
        .where(F.col("ts") < F.col("cutoff"))
        .groupBy("type", "as_of_date")
        .agg(F.count(F.lit(1)).alias("early"))
    )
    counts = wide.join(on_cut_day, ["type", "as_of_date"], "left").select(
        "type",
        "as_of_date",
        (F.col("before_cut_day") + F.coalesce("early", F.lit(0))).alias("b"),
        (F.col("before_d") - F.col("before_cut_day") - F.coalesce("early", F.lit(0))).alias("r"),
    ).where((F.col("b") > 0) | (F.col("r") > 0))

    per_day_totals = Window.partitionBy("as_of_date")
    shares = counts.withColumns({"rt": F.sum("r").over(per_day_totals), "bt": F.sum("b").over(per_day_totals)})

    def share(n: str, total: str) -> Column:
        return F.when(F.col(total) == 0, F.lit(0.0)).otherwise(round_half_up(F.lit(100.0) * F.col(n) / F.col(total), 3))

    shares = shares.withColumns({"bs": share("b", "bt"), "rs": share("r", "rt")})
    drifting = shares.where(drift_condition(F.col("bs"), F.col("rs"), DRIFT_MIN_POINTS, DRIFT_MIN_RELATIVE))
    ordered = drifting.groupBy("as_of_date").agg(
        F.array_sort(F.collect_list(F.struct((-F.abs(F.col("rs") - F.col("bs"))).alias("k"), F.col("type").alias("t")))).alias("d")
    ).select("as_of_date", F.transform("d", lambda x: x["t"]).alias("drifting_types"))

    totals = shares.groupBy("as_of_date").agg(F.first("rt").alias("recent_rows"), F.first("bt").alias("baseline_rows"))
    vol = totals.join(cutoffs, "as_of_date")
    days = F.greatest(F.datediff("cutoff_day", F.to_date("oldest_before")), F.lit(1))
    recent_rate = F.col("recent_rows") / F.lit(float(recent_days))
    baseline_rate = F.col("baseline_rows") / days
    change = F.when(baseline_rate == 0, F.lit(0.0)).otherwise((recent_rate - baseline_rate) / baseline_rate)
    out = vol.withColumn("_change", change).join(ordered, "as_of_date", "left")
    return out.select(
        "as_of_date",
        F.col("recent_rows").cast("bigint").alias("recent_rows"),
        F.col("baseline_rows").cast("bigint").alias("baseline_rows"),
        round_half_up("_change", 4).alias("change_fraction"),
        (F.abs("_change") >= F.lit(threshold)).alias("volume_alert"),
        F.coalesce("drifting_types", F.array().cast("array<string>")).alias("drifting_types"),
    )


__all__ = ["daily_replay"]
