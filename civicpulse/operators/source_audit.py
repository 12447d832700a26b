"""What the source sends: a profile of every landed field, and how the source has changed since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import lenient_timestamp, strip_ws
from civicpulse.operators.skew import in_small_tasks
from civicpulse.schema import RAW_FIELDS


def field_profile(raw: DataFrame) -> DataFrame:
    """Counts, lengths and the most frequent value of every field in every landed file.

    Values are counted before they are compared, so that a field with few values hardly travels and no task holds
    all values of a field at once.
    """
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in RAW_FIELDS])
    values = in_small_tasks(raw).select("source_file", F.inline(fields)).groupBy("source_file", "field", "value").agg(F.count("*").alias("n"))
    given = F.col("value").isNotNull()
    return (
        values.groupBy("source_file", "field")
        .agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(~given, F.col("n"))), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(strip_ws("value") == "", F.col("n"))), F.lit(0)).alias("blanks"),
            F.count("value").alias("distinct_values"),
            F.min(F.length("value")).cast("long").alias("shortest"),
            F.max(F.length("value")).cast("long").alias("longest"),
            F.min(F.when(given, F.struct((-F.col("n")).alias("rank"), "value"))).alias("top"),
        )
        .select("source_file", "field", "rows", "nulls", "blanks", "distinct_values", "shortest", "longest", F.col("top.value").alias("top_value"), (-F.col("top.rank")).alias("top_rows"))
    )


def _month_of(created: str) -> Column:
    day = F.to_date(lenient_timestamp(created))
    return F.concat(F.lpad(F.year(day).cast("string"), 4, "0"), F.lpad(F.month(day).cast("string"), 2, "0"))


def source_changes(source: DataFrame, monthly: DataFrame) -> DataFrame:
    """Keys by month that only the source has, that differ between the two, and that the source no longer has.

    ``source`` has the upstream fields and a ``record_id``; of rows with one key the latest counts on either side.
    Both sides meet in one aggregate by key instead of a join of two.
    """
    fields = F.struct(*RAW_FIELDS)
    ours, theirs = monthly.where("unique_key IS NOT NULL"), source.where("unique_key IS NOT NULL")
    kept = theirs.select("unique_key", F.struct("record_id", fields.alias("fields")).alias("theirs"))
    landed = ours.select("unique_key", F.struct("landed_at", "source_file", "row_pos", fields.alias("fields")).alias("ours"))
    keys = kept.unionByName(landed, allowMissingColumns=True).groupBy("unique_key").agg(F.max("theirs").alias("theirs"), F.max("ours").alias("ours"))
    here, there = F.col("ours").isNotNull(), F.col("theirs").isNotNull()
    created = F.when(there, F.col("theirs.fields.created_date")).otherwise(F.col("ours.fields.created_date"))
    return (
        keys.select(created.alias("created"), here.alias("here"), there.alias("there"), (~F.col("ours.fields").eqNullSafe(F.col("theirs.fields"))).alias("differs"))
        .groupBy(_month_of("created").alias("month"))
        .agg(
            F.count_if("there").alias("source_keys"),
            F.count_if(F.col("there") & ~F.col("here")).alias("missing"),
            F.count_if(F.col("there") & F.col("here") & F.col("differs")).alias("changed"),
            F.count_if(F.col("here") & ~F.col("there")).alias("withdrawn"),
        )
    )
