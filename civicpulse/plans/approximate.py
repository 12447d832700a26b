"""Approximate queries: cheap estimates for tracking very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators import approximate as A
from civicpulse.operators import monitoring as M
from civicpulse.plans.common import clean_layer, monthly
from civicpulse.plans.monitoring import monitor_input

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def approx_distinct_keys_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct request keys landed per storage month, estimated (HyperLogLog++)."""
    return A.distinct_keys_by_month(monthly(spark, data_dir))


def approx_top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent normalised complaint types from a frequent-items sketch."""
    return A.top_k(clean_layer(spark, data_dir, "complaint_type_norm"), "complaint_type_norm", 10)


def approx_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and baseline complaint-type shares from a 10% sample; the cutoff is exact."""
    clean = monitor_input(spark, data_dir)
    return A.sampled_shares(clean, M.recent_cutoff(clean), SAMPLE_FRACTION, SAMPLE_SEED)
