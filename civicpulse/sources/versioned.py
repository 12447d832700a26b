"""Parquet tables that change by one small commit record.

Rows are written under a folder of their own first. Then a record is appended to the table's log that names the
folders whose rows are live, and for each the partition values that later writes have replaced. Readers follow the
newest record, so they see a write as a whole or not at all; one that was stopped changes nothing. Folders that no
record names any more are left where they are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.sources.tables import if_present

_LOG = "seq long, schema string, partition string, live array<struct<folder: string, replaced: array<string>>>"


def _latest(spark: SparkSession, path: str):
    log = if_present(lambda: spark.read.schema(_LOG).json(f"{path}/log"))
    return None if log is None else log.orderBy(F.col("seq").desc()).first()


def _write(rows: DataFrame, path: str, partition: str | None) -> str:
    folder = f"data/{uuid.uuid4().hex}"
    writer = rows.write.partitionBy(partition) if partition else rows.write
    writer.parquet(f"{path}/{folder}")
    return folder


def _commit(spark: SparkSession, path: str, seq: int, schema: T.StructType, partition: str | None, live: list) -> None:
    spark.createDataFrame([(seq, schema.json(), partition, live)], _LOG).coalesce(1).write.mode("append").json(f"{path}/log")


def replace_table(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Make `rows` the whole content of the table, creating it if needed."""
    spark, path = rows.sparkSession, path.rstrip("/")
    last = _latest(spark, path)
    folder = _write(rows, path, partition)
    _commit(spark, path, last["seq"] + 1 if last else 1, rows.schema, partition, [(folder, [])])


def replace_partitions(rows: DataFrame, path: str, values: list[str]) -> None:
    """Replace what the table holds for these partition values by `rows`; values without rows end up empty.

    Rows of other partition values are ignored, and those that the table holds stay as they are.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    last = _latest(spark, path)
    if last is None or not last["partition"]:
        raise ValueError(f"no partitioned table at {path}")
    folder = _write(rows.where(F.col(last["partition"]).isin(values)), path, last["partition"])
    kept = [(entry["folder"], sorted({*entry["replaced"], *values})) for entry in last["live"]]
    _commit(spark, path, last["seq"] + 1, T.StructType.fromJson(json.loads(last["schema"])), last["partition"], [*kept, (folder, [])])


def append_table(rows: DataFrame, path: str) -> DataFrame:
    """Add `rows`, with the table's columns, to what it holds; returns them as stored."""
    spark, path = rows.sparkSession, path.rstrip("/")
    last = _latest(spark, path)
    if last is None:
        raise ValueError(f"no table at {path}")
    schema = T.StructType.fromJson(json.loads(last["schema"]))
    folder = _write(rows.select(schema.names), path, last["partition"])
    _commit(spark, path, last["seq"] + 1, schema, last["partition"], [*((e["folder"], e["replaced"]) for e in last["live"]), (folder, [])])
    return spark.read.schema(schema).parquet(f"{path}/{folder}").select(schema.names)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows as of the newest commit, with the columns and types they were written with."""
    path = path.rstrip("/")
    last = _latest(spark, path)
    if last is None:
        raise FileNotFoundError(f"no table at {path}")
    schema = T.StructType.fromJson(json.loads(last["schema"]))
    found = None
    for entry in last["live"]:
        part = spark.read.schema(schema).parquet(f"{path}/{entry['folder']}")
        if entry["replaced"]:
            value = F.col(last["partition"])
            part = part.where(value.isNull() | ~value.isin(entry["replaced"]))
        part = part.select(schema.names)
        found = part if found is None else found.unionByName(part)
    return found

