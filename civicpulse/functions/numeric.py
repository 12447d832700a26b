"""Rounding and ratio helpers with the reporting conventions of the pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int) -> Column:
    """Round halves away from zero, as a DOUBLE."""
    return F.round(_col(c).cast("double"), places)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round halves to even (banker's rounding), as a DOUBLE."""
    return F.bround(_col(c).cast("double"), places)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator in double precision; NULL when the denominator is 0."""
    # multiplied first, so that exact halves stay exact for the rounding
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"), _col(denominator).cast("double"))
