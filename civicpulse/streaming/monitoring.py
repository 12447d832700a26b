"""Streaming volume and drift over accepted rows.

Daily volume is a windowed streaming aggregation without a watermark: rows that land months after
their day still count, and state stays one row per day. Sliding 30-day volumes add up its days. Session
windows group page fetches into pull sessions. Drift is kept current by recomputing the drift
table over the accepted rows after each batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicpulse.operators import monitoring as M
from civicpulse.streaming.ingest import ACCEPTED_COLUMNS

SESSION_GAP = "10 minutes 1 microsecond"  # a fetch at most 10 minutes after the previous one joins


def accepted_stream(spark: SparkSession, accepted_dir: str) -> DataFrame:
    """The accepted rows as they are written, with the columns that their stream keeps."""
    written = spark.read.parquet(accepted_dir)
    schema = written.select(*(c for c in ACCEPTED_COLUMNS if c in written.columns)).schema
    return spark.readStream.schema(schema).parquet(accepted_dir)


def daily_volume(accepted: DataFrame) -> DataFrame:
    """Accepted requests per calendar day of creation (one-day tumbling windows)."""
    return accepted.groupBy(F.window("created_date", "1 day")).agg(F.count(F.lit(1)).alias("requests"))


def sliding_volume(daily: DataFrame, days: int = 30) -> DataFrame:
    """Accepted requests in ``days``-day windows sliding by one day, from the current table of ``daily_volume``.

    Such windows hold whole days, so a request is counted once and not in each of its windows.
    """
    return daily.groupBy(F.window("window.start", f"{days} days", "1 day")).agg(F.sum("requests").alias("requests"))


def pull_sessions(fetches: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Page fetches grouped per month into sessions separated by idle gaps."""
    ok = F.col("http_status") == 200
    return fetches.groupBy("month", F.session_window("fetched_at", gap)).agg(
        F.min("fetched_at").alias("session_start"),
        F.max("fetched_at").alias("session_end"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~ok).alias("failures"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_returned"))), F.lit(0)).cast("bigint").alias("rows_returned"),
    )


def _write_result(result: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a batch's result, then record the batch: an empty result counts as one too."""
    result.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    result.sparkSession.range(batch_id, batch_id + 1).coalesce(1).write.mode("append").parquet(f"{table_dir}/_batches")


def to_table(agg: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the full current result of a streaming aggregate in ``table_dir``.

    Each batch rewrites the result under its batch id; the newest batch holds the current table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_result(batch, table_dir, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The result written by the newest batch of ``to_table``."""
    newest = spark.read.parquet(f"{table_dir}/_batches").agg(F.max("id")).first()[0]
    return spark.read.parquet(f"{table_dir}/batch_id={newest}")


class DriftBatch:
    """``foreachBatch`` function: recompute category drift over all accepted rows so far."""

    def __init__(self, accepted_dir: str, out_dir: str):
        self.accepted_dir = accepted_dir
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = spark.read.parquet(self.accepted_dir).select("created_date", "complaint_type_norm")
        newest = M.newest_created(accepted)
        if newest is None:
            return
        drift = M.category_drift(M.category_shares(accepted, newest - _dt.timedelta(days=M.RECENT_DAYS)))
        _write_result(drift, self.out_dir, batch_id)
