"""Column expressions shared by the operators."""

from civicpulse.functions.text import normalize_text, strip_ws, WHITESPACE_CLASS
from civicpulse.functions.parse import lenient_timestamp, lenient_double, TIMESTAMP_PATTERN, NUMBER_PATTERN
from civicpulse.functions.numeric import round_half_up, round_half_even, pct

__all__ = [
    "normalize_text",
    "strip_ws",
    "WHITESPACE_CLASS",
    "lenient_timestamp",
    "lenient_double",
    "TIMESTAMP_PATTERN",
    "NUMBER_PATTERN",
    "round_half_up",
    "round_half_even",
    "pct",
]
