"""Validation of the raw layer: hard failures are dropped and counted, soft ones flagged.

Order matters and follows the policy:

1. drop rows whose key or creation time is NULL (an empty string is not NULL);
2. keep the first remaining row per key by (source_file, row_pos) -- across and within files;
3. parse the two timestamps and two coordinates leniently;
4. drop rows whose creation time did not parse.

A key claimed in step 2 stays claimed even when its row is dropped in step 4.

Keep-first is one aggregate per key that carries the fields of the first copy along. Spark combines copies before
the shuffle, so no task receives all copies of a heavy key, and clean rows need one scan and one shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import lenient_double, lenient_timestamp, normalize_text, pct, round_half_up, strip_ws
from civicpulse.operators.skew import join_split_hot
from civicpulse.schema import (
    FLAGS,
    LAT_MAX,
    LAT_MIN,
    LON_MAX,
    LON_MIN,
    NORMALIZED_FIELDS,
    RAW_FIELDS,
    SENTINELS,
)

CLEAN_COLUMNS = [
    *RAW_FIELDS,
    *[f"{c}_norm" for c in NORMALIZED_FIELDS],
    *FLAGS,
    "month",
]

DROP_COUNTERS = [
    "dropped_missing_unique_key",
    "dropped_missing_created_date",
    "dropped_duplicate_unique_key",
    "dropped_unparseable_created_date",
]

STATS_COLUMNS = ["rows_in", *DROP_COUNTERS, "rows_out", *FLAGS]

def as_of_literal(as_of) -> Column:
    """A zone-less reference time; defaults to the current UTC time when None."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


PARSED = {
    "created_date": lenient_timestamp,
    "closed_date": lenient_timestamp,
    "latitude": lenient_double,
    "longitude": lenient_double,
}


#: The landed fields that each flag depends on.
FLAG_FIELDS = {
    "flag_sentinel_borough": {"borough"},
    "flag_missing_descriptor": {"descriptor"},
    "flag_future_created": {"created_date"},
    "flag_closed_before_created": {"created_date", "closed_date"},
    "flag_missing_coords": {"latitude", "longitude"},
    "flag_out_of_bounds_coords": {"latitude", "longitude"},
}


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse created/closed times and coordinates, where present, in place; bad values become NULL.

    Each value is stripped once in its own projection, which the parse then reads several times.
    """
    present = {c: parse for c, parse in PARSED.items() if c in df.columns}
    stripped = df.withColumns({f"_s_{c}": strip_ws(c) for c in present})
    parsed = stripped.withColumns({c: parse(f"_s_{c}", stripped=True) for c, parse in present.items()})
    return parsed.drop(*[f"_s_{c}" for c in present])


def normalize_columns(df: DataFrame, fields=NORMALIZED_FIELDS) -> DataFrame:
    """Add ``<field>_norm`` beside each present text field; originals are untouched."""
    present = [c for c in fields if c in df.columns]
    return df.withColumns({f"{c}_norm": normalize_text(c) for c in present})


def _is_sentinel(norm: str) -> Column:
    return F.lower(F.col(norm)).isin(*SENTINELS)


def flag_expressions(as_of) -> dict[str, Column]:
    """The six soft-failure flags over parsed, normalised columns; none is ever NULL."""
    lat, lon = F.col("latitude"), F.col("longitude")
    created, closed = F.col("created_date"), F.col("closed_date")
    has_coords = lat.isNotNull() & lon.isNotNull()
    in_box = lat.between(LAT_MIN, LAT_MAX) & lon.between(LON_MIN, LON_MAX)
    return {
        "flag_sentinel_borough": _is_sentinel("borough_norm"),
        "flag_missing_descriptor": _is_sentinel("descriptor_norm"),
        "flag_future_created": F.coalesce(created > as_of_literal(as_of), F.lit(False)),
        "flag_closed_before_created": F.coalesce(closed.isNotNull() & (closed < created), F.lit(False)),
        "flag_missing_coords": lat.isNull() | lon.isNull(),
        "flag_out_of_bounds_coords": has_coords & ~in_box,
    }


def add_flags(df: DataFrame, as_of=None) -> DataFrame:
    return df.withColumns({flag: value for flag, value in flag_expressions(as_of).items() if FLAG_FIELDS[flag] <= set(df.columns)})


def _has_identity() -> Column:
    return F.col("unique_key").isNotNull() & F.col("created_date").isNotNull()


def first_copies(monthly: DataFrame, order: tuple[str, ...] = ("source_file", "row_pos")) -> DataFrame:
    """One row per key: the first of its rows that pass step 1, as landed, and ``copies``, their number.

    Keys compare exactly as text. Rows that are equal in ``order`` have to be copies of each other. All columns of
    ``monthly`` pass through the shuffle: select those that are needed (see ``landed_fields``).
    """
    carried = [*order, *(c for c in monthly.columns if c not in ("unique_key", *order))]
    found = monthly.where(_has_identity()).groupBy("unique_key").agg(F.min(F.struct(*carried)).alias("first"), F.count(F.lit(1)).alias("copies"))
    return found.select(*(F.col(c if c == "unique_key" else f"first.{c}").alias(c) for c in monthly.columns), "copies")


def landed_fields(columns: list[str]) -> list[str]:
    """The landed columns that first copies need for these clean columns."""
    needed = {"unique_key", "created_date", "source_file", "row_pos"}
    for column in columns:
        needed |= FLAG_FIELDS.get(column, {column.removesuffix("_norm")})
    return [c for c in [*RAW_FIELDS, "month", "source_file", "row_pos"] if c in needed]


def judge(firsts: DataFrame, as_of=None) -> DataFrame:
    """First copies with parsed fields, norms and flags; ``created_date`` is NULL where it did not parse.

    Norms and flags of fields that the rows lack are left out.
    """
    return add_flags(normalize_columns(coerce_types(firsts)), as_of)


def clean_rows(judged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The surviving rows: unique keys, typed fields, norms, flags and month."""
    return judged.where(F.col("created_date").isNotNull()).select(*CLEAN_COLUMNS, *(extra or []))


def validate(monthly: DataFrame, as_of=None) -> DataFrame:
    """Raw monthly rows to clean rows in one plan (steps 1 to 4, norms and flags)."""
    return clean_rows(judge(first_copies(monthly), as_of))


def quality_stats(monthly: DataFrame, judged: DataFrame) -> DataFrame:
    """Per monthly file: rows in, the four drop counts, rows out, six flag counts, NULL-closed %.

    ``judged`` holds the first copies that these rows were allowed to claim; all other rows with a key and a time
    are duplicates. A row missing both key and time counts in both missing counters. Flags and the percentage
    cover the file's clean rows only; the percentage is NULL for a file with no clean rows. Flags that ``judged``
    lacks are left out, and so is the percentage without ``closed_date``.
    """
    flags = [f for f in FLAGS if f in judged.columns]
    landed = monthly.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("unique_key").isNull()).alias("dropped_missing_unique_key"),
        F.count_if(F.col("created_date").isNull()).alias("dropped_missing_created_date"),
        F.count_if(_has_identity()).alias("_eligible"),
    )
    clean = F.col("created_date").isNotNull()
    counted = {
        "_firsts": F.lit(True),
        "dropped_unparseable_created_date": ~clean,
        "rows_out": clean,
        **{f: clean & F.col(f) for f in flags},
    }
    percentage = []
    if "closed_date" in judged.columns:
        counted["_null_closed"] = clean & F.col("closed_date").isNull()
        percentage = [round_half_up(pct("_null_closed", "rows_out"), 2).alias("pct_null_closed_date")]
    kept = judged.groupBy("source_file").agg(*(F.count_if(condition).alias(name) for name, condition in counted.items()))
    both = landed.join(kept, "source_file", "left").fillna(0, list(counted))
    both = both.withColumn("dropped_duplicate_unique_key", F.col("_eligible") - F.col("_firsts"))
    counters = [c for c in STATS_COLUMNS if c not in FLAGS]
    return both.select("source_file", *counters, *flags, *percentage)


def quality_totals(stats: DataFrame) -> DataFrame:
    """Run totals: every per-file counter summed, plus the number of files. Zero files give zeros."""
    return stats.agg(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in STATS_COLUMNS],
    )


def rejects(monthly: DataFrame, judged: DataFrame) -> DataFrame:
    """Every dropped row with its first applicable reason and, for duplicates, the claiming row.

    Only keys with several copies or a time that did not parse have such rows. They are attached with a
    hot-key-aware join: duplicates of one very frequent key would otherwise all meet in one task.
    """
    rows = monthly.select("source_file", "row_pos", "unique_key", "created_date")
    nowhere = {"kept_source_file": F.lit(None).cast("string"), "kept_row_pos": F.lit(None).cast("bigint")}
    missing = F.when(F.col("unique_key").isNull(), F.lit("missing_unique_key")).otherwise(F.lit("missing_created_date"))
    incomplete = rows.where(~_has_identity()).withColumns({"reason": missing, **nowhere})

    unparseable = F.col("created_date").isNull()
    claims = judged.where((F.col("copies") > 1) | unparseable).select(
        "unique_key", F.col("source_file").alias("kept_source_file"), F.col("row_pos").alias("kept_row_pos"), unparseable.alias("unparseable"), "copies"
    )
    met = join_split_hot(rows.where(_has_identity()), claims, "unique_key", claims.select("unique_key", "copies"), "copies", "inner")
    claiming = (F.col("source_file") == F.col("kept_source_file")) & (F.col("row_pos") == F.col("kept_row_pos"))
    duplicates = met.where(~claiming).withColumn("reason", F.lit("duplicate_unique_key"))
    failed = met.where(claiming & F.col("unparseable")).withColumns({"reason": F.lit("unparseable_created_date"), **nowhere})
    cols = ["source_file", "row_pos", "unique_key", "created_date", "reason", "kept_source_file", "kept_row_pos"]
    return duplicates.select(cols).unionByName(failed.select(cols)).unionByName(incomplete.select(cols))
