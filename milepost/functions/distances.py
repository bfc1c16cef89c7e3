"""Parse, format and compare distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, instr, regexp_replace, when

# Floating-point sums of the same legs can differ with summation order, so totals within this
# relative tolerance are treated as equal.
TOLERANCE = 1e-12


def is_finite(distance: Column) -> Column:
    """Check that a distance is neither NaN nor infinite. Uses plain comparisons for Parquet predicate pushdown."""
    return (distance > -math.inf) & (distance < math.inf)


def is_valid_length(distance: Column) -> Column:
    """Check that a distance is finite and non-negative, as required by searches without a leg limit."""
    return (distance >= 0.0) & (distance < math.inf)


def is_shorter(total: Column, other: Column) -> Column:
    """Check whether one non-negative total is less than another by more than the relative tolerance."""
    return total < other * (1 - TOLERANCE)


def parse_distance(text: Column) -> Column:
    """Parse `text` as a double, returning null if it is invalid or not finite.

    Follows Java syntax, which allows surrounding whitespace, a sign, an exponent, hexadecimal and a d or f suffix.
    """
    number = text.try_cast("double")
    return when(F.abs(number) < math.inf, number)


def format_distance(distance: Column) -> Column:
    """Format a distance as the shortest string that round-trips to the same double: 5.0, 12.25, 1.0E7, 2.5E-4.

    Before version 19, Java prints some values in scientific notation with extra digits (2.0E23 as
    1.9999999999999998E23), so long ones are reformatted with 15, 16 and 17 significant digits.
    """
    text = distance.cast("string")
    candidates = [_format_scientific(distance, digits) for digits in (15, 16, 17)]
    shortest = coalesce(
        *[
            when(candidate.cast("double") == distance, candidate)
            for candidate in candidates
        ],
        text,
    )
    is_short = F.abs(distance).between(1e-3, 1e7) | (instr(text, "E") <= 17)
    return when(is_short, text).otherwise(shortest)


def _format_scientific(distance: Column, digits: int) -> Column:
    padded = format_string(f"%.{digits - 1}e", distance)
    return regexp_replace(padded, r"(\.\d+?)0*e\+?(-?)0*(\d+)", "$1E$2$3")
