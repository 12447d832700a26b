"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where nothing has been written to its path yet.

    Any other failure is raised: state that can't be read must stop a job and not start it over.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw layer: one row per record per landed pull file, all fields strings."""
    return load(spark, data_dir, "raw_requests")


def fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "fetch_log")


def agency_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "agency_predictions")


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "model_versions")
