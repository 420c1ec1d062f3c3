"""Numeric rounding and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN or infinity and null for null. Spark orders NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return F.when(is_finite(value), value.cast("double"))


def round_score(value: Column, decimals: int = 2) -> Column:
    """Round half away from zero, matching stored scores."""
    return F.round(value, decimals)


def round_report(value: Column, decimals: int) -> Column:
    """Round the scaled double half to even, so that reports agree with pandas and NumPy.

    This differs from ``bround``, which rounds the decimal representation: 1.015 becomes 1.02.
    """
    scale = 10**decimals
    return F.rint(value * scale) / scale


def plain_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest fixed-point string that round-trips; null if not finite."""
    magnitude = F.abs(value)
    # Up to 15 significant digits round-trip through a double; 17 uniquely identify any double.
    candidates = F.array(
        *[F.format_string(f"%.{digits - 1}e", magnitude) for digits in (15, 16, 17)]
    )
    lossless = F.filter(candidates, lambda text: text.cast("double") == magnitude)
    shortest = F.get(
        F.transform(F.slice(lossless, 1, 1), _expand_scientific_notation), 0
    )
    return F.when(
        is_finite(value), F.concat(F.when(value < 0, "-").otherwise(""), shortest)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to fixed-point, e.g. ``7.500e-03`` to ``0.0075``."""
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    digits = F.concat(
        F.repeat(F.lit("0"), -exponent),
        F.translate(F.substring_index(scientific, "e", 1), ".", ""),
        F.repeat(F.lit("0"), exponent),
    )
    fixed_point = F.overlay(digits, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    return F.regexp_replace(fixed_point, r"(?<=[0-9])0+$", "")
