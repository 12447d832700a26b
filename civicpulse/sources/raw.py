"""The raw layer: monthly pulls as landed, with lineage, never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.schema import MONTHLY_PREFIX, RAW_FIELDS, SAMPLE_PREFIX


def monthly_rows(raw: DataFrame) -> DataFrame:
    """Rows of monthly pulls only; newest-record preview files are skipped.

    The prefix test is pushed to the Parquet scan as a ``StringStartsWith`` filter.
    """
    return raw.where(F.col("source_file").startswith(MONTHLY_PREFIX))


def read_raw_monthly(raw: DataFrame) -> DataFrame:
    """The twelve fields exactly as landed plus month, source_file and row_pos."""
    return monthly_rows(raw).select(*RAW_FIELDS, "month", "source_file", "row_pos")


def file_kind(source_file) -> "F.Column":
    """'monthly', 'sample' or 'other', from the landed file name."""
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    return (
        F.when(sf.startswith(MONTHLY_PREFIX), F.lit("monthly"))
        .when(sf.startswith(SAMPLE_PREFIX), F.lit("sample"))
        .otherwise(F.lit("other"))
    )

