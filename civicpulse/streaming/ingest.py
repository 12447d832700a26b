"""Continuous keep-first validation of landing raw files, with restart from a checkpoint.

State is the table of claimed keys (one row per key ever claimed, including keys whose row was
later dropped as unparseable). For each micro-batch:

1. drop rows missing key or creation time, counting them per file;
2. per key, the batch's first row by (landed_at, source_file, row_pos) -- an aggregate, so a
   key with many copies is combined map-side -- unless an earlier batch already claimed it;
3. record the new claims, then parse, drop unparseable rows and normalise the survivors;
4. write claims, accepted rows and per-file counters under ``batch_id=<id>``.

Earlier batches are read with ``batch_id < id``; re-running a batch replaces its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicpulse.operators import validation as V
from civicpulse.schema import RAW_SCHEMA
from civicpulse.sources import raw as R
from civicpulse.sources import tables

ACCEPTED_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type_norm",
    "descriptor_norm",
    "borough_norm",
    "month",
    "source_file",
]

STREAM_STATS_COLUMNS = ["source_file", "rows_in", *V.DROP_COUNTERS, "rows_out"]


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The raw layer as a stream of landed files, oldest first, all fields as strings.

    With None a batch takes all files that have landed since the last one: a stream that is behind catches up at once.
    """
    stream = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(landing_dir)


def landed_json_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed JSON-array files (the landing format of the ingestion job) as a stream of raw rows.

    ``source_file`` comes from the landed file's folder and ``landed_at`` from the file's write
    time, so the stream carries the same lineage as the raw layer.
    """
    from civicpulse.sources.landing import first_position, parse_landed

    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .schema("value string, source_file string")
        .load(landing_dir)
        .withColumns({"landed_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz"), "start": first_position()})
    )
    return parse_landed(files, ["landed_at"])


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _landed_columns(columns: list[str]) -> list[str]:
    """The landed columns that these accepted columns and the order of arrival need."""
    return [*V.landed_fields(columns), "landed_at"]


class KeepFirstBatch:
    """``foreachBatch`` function: keep-first validation of one micro-batch against earlier ones.

    Accepted rows are written with ``columns`` only, some of ``ACCEPTED_COLUMNS``.
    """

    def __init__(self, state_dir: str, as_of, columns: list[str] = ACCEPTED_COLUMNS):
        self.state_dir = state_dir.rstrip("/")
        self.as_of = as_of
        self.columns = columns

    @property
    def claims_path(self) -> str:
        return f"{self.state_dir}/claims"

    @property
    def accepted_path(self) -> str:
        return f"{self.state_dir}/accepted"

    @property
    def stats_path(self) -> str:
        return f"{self.state_dir}/stats"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = R.monthly_rows(batch).select(*_landed_columns(self.columns)).persist()
        try:
            firsts = V.first_copies(rows, ("landed_at", "source_file", "row_pos"))
            claims = tables.if_present(lambda: spark.read.parquet(self.claims_path))
            if claims is not None:
                # merged in sorted order, as a hash table of all claims would fill a task
                earlier = claims.where(F.col("batch_id") < batch_id).select("unique_key").hint("merge")
                firsts = firsts.join(earlier, "unique_key", "left_anti")
            judged = V.judge(firsts, self.as_of)
            judged = judged.select(*dict.fromkeys(["unique_key", "source_file", "created_date", *self.columns])).persist()
            try:
                _write_partition(judged.select("unique_key"), self.claims_path, batch_id)
                _write_partition(judged.where("created_date IS NOT NULL").select(*self.columns), self.accepted_path, batch_id)
                _write_partition(V.quality_stats(rows, judged).select(*STREAM_STATS_COLUMNS), self.stats_path, batch_id)
            finally:
                judged.unpersist()
        finally:
            rows.unpersist()


def start_keep_first(
    stream: DataFrame, state_dir: str, checkpoint_dir: str, as_of=None, trigger: dict | None = None, columns: list[str] = ACCEPTED_COLUMNS
) -> StreamingQuery:
    """Start the keep-first validation stream; restarts resume from ``checkpoint_dir``.

    Readers that need few of the accepted columns name them: the others are then neither read nor parsed. Columns are
    chosen before a batch is made, as a batch reads all columns of its stream.
    """
    batches = R.monthly_rows(stream).select(*_landed_columns(columns)).writeStream
    writer = batches.foreachBatch(KeepFirstBatch(state_dir, as_of, columns)).option("checkpointLocation", checkpoint_dir)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def accepted_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """All accepted rows so far (one per key)."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/accepted").select(*ACCEPTED_COLUMNS)


def file_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """Validation counters of every file so far, summed over the batches that it arrived in."""
    counts = [c for c in STREAM_STATS_COLUMNS if c != "source_file"]
    stats = spark.read.parquet(f"{state_dir.rstrip('/')}/stats")
    return stats.groupBy("source_file").agg(*[F.sum(c).alias(c) for c in counts]).select(*STREAM_STATS_COLUMNS)
