"""Column expressions: normalisation and lenient parsing."""

import datetime as dt

from pyspark.sql import functions as F

from civicpulse.functions import WHITESPACE_CLASS, lenient_double, lenient_timestamp, normalize_text, strip_ws
from civicpulse.functions.text import WHITESPACE


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_collapses_unicode_space_and_upper_cases(spark):
    values = ["\t loud   music\n", None, "Noise - Residential ", "a\x1cb", "  ", "ok"]
    got = _one(spark, values, normalize_text)
    assert got == ["LOUD MUSIC", "", "NOISE - RESIDENTIAL", "A B", "", "OK"]


def test_normalize_is_idempotent(spark):
    values = ["  Heat/Hot  Water　", "x y", "", None, "éclair  Ü"]
    once = _one(spark, values, normalize_text)
    twice = _one(spark, once, normalize_text)
    assert once == twice


def test_white_space_is_the_same_for_trimming_and_for_patterns(spark):
    """Each character up to U+3001, between letters and at the ends of made-up texts."""
    c = F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE")
    chars = spark.range(1, 0x3002).select(c.alias("c"))
    spaced = F.concat(F.col("c"), F.lit(" "), F.col("c"), F.lit("a"), F.col("c"), F.lit("b "), F.col("c"), F.lit("c"), F.col("c"), F.col("c"))
    texts = chars.select("c", spaced.alias("t"))
    stripped = F.regexp_replace("t", f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    collapsed = F.upper(F.trim(F.regexp_replace("t", f"{WHITESPACE_CLASS}+", " ")))
    assert texts.where((strip_ws("t") != stripped) | (normalize_text("t") != collapsed)).count() == 0
    assert {r["c"] for r in texts.where(F.col("c").rlike(WHITESPACE_CLASS)).collect()} == set(WHITESPACE)


def test_lenient_timestamp(spark):
    values = [
        "2025-08-01T09:15:00.000",
        " 2025-08-01 09:15:00 ",
        "2025-08-01T09:15:00.123456789",
        "2025-02-30T00:00:00",
        "not-a-date",
        "",
        "pending",
        "2025-08-01T09:15:00Z",
        "1900-01-01T00:00:00.000",
        None,
    ]
    got = _one(spark, values, lenient_timestamp)
    assert got[0] == dt.datetime(2025, 8, 1, 9, 15)
    assert got[1] == dt.datetime(2025, 8, 1, 9, 15)
    assert got[2] == dt.datetime(2025, 8, 1, 9, 15, 0, 123456)
    assert got[3:8] == [None] * 5
    assert got[8] == dt.datetime(1900, 1, 1)
    assert got[9] is None


def test_lenient_double(spark):
    values = ["40.7", " -73.9 ", "0", "NaN", "Infinity", "", "40.7d", "1e3", "1e999", ".5", "5.", None, "1.2.3"]
    got = _one(spark, values, lenient_double)
    assert got == [40.7, -73.9, 0.0, None, None, None, None, 1000.0, None, 0.5, 5.0, None, None]
