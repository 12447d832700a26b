"""Column names and fixed policy values of the service-request data."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "unique_key"
CREATED = "created_date"
CLOSED = "closed_date"

# The twelve fields requested from the upstream service, in their upstream order.
RAW_FIELDS = [
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
    "descriptor",
    "borough",
    "incident_zip",
    "city",
    "status",
    "latitude",
    "longitude",
]

# Lineage columns the raw layer carries beside the fields.
LINEAGE = ["month", "source_file", "row_pos", "landed_at"]

# Text fields that get a normalised ``*_norm`` copy.
NORMALIZED_FIELDS = ["complaint_type", "descriptor", "borough", "city", "status"]

# Values that mean "no value" in a normalised text field, compared lower-cased.
SENTINELS = ["unspecified", "n/a", "na", "none", ""]

# Service-area bounding box, inclusive.
LAT_MIN, LAT_MAX = 40.4, 41.0
LON_MIN, LON_MAX = -74.3, -73.6

# File-name prefixes of the raw layer: monthly pulls and newest-record previews.
MONTHLY_PREFIX = "311_2"
SAMPLE_PREFIX = "311_sample_"

FLAGS = [
    "flag_sentinel_borough",
    "flag_missing_descriptor",
    "flag_future_created",
    "flag_closed_before_created",
    "flag_missing_coords",
    "flag_out_of_bounds_coords",
]

# The four flags the monitor compares between windows.
MONITORED_FLAGS = [
    "flag_sentinel_borough",
    "flag_missing_descriptor",
    "flag_missing_coords",
    "flag_closed_before_created",
]

RAW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS]
    + [
        T.StructField("month", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("row_pos", T.LongType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

# Landed JSON objects: the twelve fields, always read as strings, never inferred.
RAW_JSON_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])
