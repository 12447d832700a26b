"""Approximate aggregates for very large histories: bounded memory, mergeable, one pass.

* distinct keys per month: HyperLogLog++ (``approx_count_distinct``);
* most frequent categories: the frequent-items sketch behind Spark's ``approx_top_k``, which keeps
  at most ``max_items`` counters per task and merges them map-side;
* category shares: a seeded Bernoulli sample of each window, uniform without replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.monitoring import is_recent


def distinct_keys_by_month(monthly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct keys per storage month (keys compared as text)."""
    keyed = monthly.where(F.col("unique_key").isNotNull())
    return keyed.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("unique_key", rsd).cast("bigint").alias("approx_keys"),
    )


def top_k(df: DataFrame, column: str, k: int = 10, max_items: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values with approximate counts, from a frequent-items sketch."""
    sketch = df.agg(F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(max_items)})").alias("top"))
    return sketch.select(F.inline("top")).select(
        F.col("item").alias(column), F.col("count").cast("bigint").alias("approx_n")
    )


def sampled_shares(clean: DataFrame, cutoff, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Unrounded percentage shares of each category per window, from a ``fraction`` sample."""
    sample = clean.select("created_date", "complaint_type_norm").sample(False, fraction, seed)
    recent = is_recent(cutoff)
    counts = sample.groupBy(F.col("complaint_type_norm").alias("complaint_type")).agg(
        F.count_if(recent).alias("r"), F.count_if(~recent).alias("b")
    )
    totals = counts.agg(F.sum("r").alias("rt"), F.sum("b").alias("bt")).first()
    rt, bt = float(totals["rt"] or 0), float(totals["bt"] or 0)

    def share(c: str, total: float):
        return F.lit(0.0) if total == 0 else F.lit(100.0) * F.col(c) / F.lit(total)

    return counts.select(
        "complaint_type", share("b", bt).alias("baseline_share_pct"), share("r", rt).alias("recent_share_pct")
    )
