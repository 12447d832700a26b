"""Lenient parsing: bad values become NULL instead of failing the job.

Spark's ANSI casts throw on bad input and ``try_cast`` is more permissive than the policy wants
(it keeps ``NaN``, accepts a ``d`` suffix and drops zone offsets), so each value is first checked
against an explicit pattern and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.text import strip_ws

# yyyy-MM-dd, 'T' or one space, HH:mm:ss, optionally '.' and 1 to 9 digits; no zone.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"

# Optional sign, digits with at most one point, optional exponent. No NaN, no infinities.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_timestamp(c: Column | str, stripped: bool = False) -> Column:
    """Parse an ISO-like local time to TIMESTAMP_NTZ, truncating the fraction to microseconds.

    Impossible calendar values (Feb 30, hour 25) give NULL through ``try_cast``. Pass
    ``stripped=True`` for input already stripped of surrounding white space.
    """
    s = _col(c) if stripped else strip_ws(_col(c))
    # 19 characters of date and time, the point and at most six digits.
    head = F.substring(s, 1, 26)
    return F.when(s.rlike(TIMESTAMP_PATTERN), head.try_cast("timestamp_ntz"))


def lenient_double(c: Column | str, stripped: bool = False) -> Column:
    """Parse a decimal number to DOUBLE; anything else, including overflow to infinity, is NULL."""
    s = _col(c) if stripped else strip_ws(_col(c))
    d = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)
