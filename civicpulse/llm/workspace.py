"""Tables that a job of several steps writes for itself in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.session import scratch_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ADAPTIVE = "spark.sql.adaptive.enabled"


class Workspace:
    """Writes intermediate tables and removes them when a step has no more use for them.

    While it is open, Spark also removes the shuffle files of every finished query. So a job's need of disk is that of
    its largest step and not the sum of all.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, {}

    def __enter__(self) -> Workspace:
        self._before = self._spark.conf.get(_CLEANUP)
        self._spark.conf.set(_CLEANUP, "true")
        return self

    def __exit__(self, *_) -> None:
        self._spark.conf.set(_CLEANUP, self._before)

    def write(self, df: DataFrame) -> DataFrame:
        """The rows, read back from a table.

        A checkpoint would pass on what the optimizer has deduced about the columns, which grows with every
        step until planning takes longer than the work.
        """
        path = scratch_dir(self._spark, "workspace")
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that `write` has returned; others are left alone."""
        for table in tables:
            _, path = self._paths.pop(id(table), (None, None))
            if path:
                place = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(place, True)


def in_place(df: DataFrame, key: str, keep: DataFrame) -> DataFrame:
    """One row for each key in `keep`, as a checkpoint partitioned by key: joins on it move only the other side.

    Spark forgets the partitioning of plans that it adapts while they run.
    """
    spark = df.sparkSession
    before = spark.conf.get(_ADAPTIVE)
    spark.conf.set(_ADAPTIVE, "false")
    try:
        return df.repartition(key).join(keep, key, "left_semi").dropDuplicates([key]).checkpoint()
    finally:
        spark.conf.set(_ADAPTIVE, before)
