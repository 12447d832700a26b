"""Text normalisation as JVM-side column expressions.

Spark's ``trim`` strips only the space character and Java's plain ``\\s`` is ASCII-only, so white
space is spelled out as one explicit character class: the ASCII controls tab to carriage return,
the information separators U+001C to U+001F, space, next line, no-break space and every Unicode
space separator. The same class works in Java and RE2 regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus U+001C..U+001F which Python's str.split also treats as white space.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

#: The characters of the class, for trimming, which looks only at the ends of a text.
WHITESPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"

# Runs of white space other than a single space. Most characters are printable ASCII, which the first test passes over.
_UNEVEN_WS = f"[^!-~](?:(?<= ){WHITESPACE_CLASS}+|(?<={WHITESPACE_CLASS})(?<! ){WHITESPACE_CLASS}*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_text(c: Column | str) -> Column:
    """NULL to '', collapse white-space runs to one space, trim, upper-case (full Unicode rules).

    Idempotent, never NULL, and equal for values that differ only in case or spacing.
    """
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), _UNEVEN_WS, " ")
    return F.upper(F.trim(collapsed))
