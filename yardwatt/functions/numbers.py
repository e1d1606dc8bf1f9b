"""Column expressions for parsing, formatting, clipping and converting numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardwatt.functions.columns import as_column

WATTS_PER_KW = 1000.0

# Decimal places used when exporting and ranking scores and forecasts.
DECIMALS = 6

_DECIMAL_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)? *+\z"


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def parse_number(text: Column | str) -> Column:
    """Parse a number with a decimal comma or point; return null if it is invalid or has units."""
    text = as_column(text)
    normalized = F.when(
        text.rlike(_DECIMAL_NUMBER_PATTERN), F.replace(text, F.lit(","), F.lit("."))
    )
    return F.nullif(
        F.nullif(normalized.try_cast("double"), F.lit(math.inf)), F.lit(-math.inf)
    )


def format_decimal(value: Column | str) -> Column:
    """Format a finite double without exponent or trailing zeros: 2.0 is '2', 1e-4 is '0.0001'."""
    value = as_column(value)
    parts = F.split(F.abs(value).cast("string"), "E")
    digits = F.replace(parts[0], F.lit("."), F.lit(""))
    point_pos = (
        F.instr(parts[0], ".") - 1 + F.coalesce(F.get(parts, 1).cast("int"), F.lit(0))
    )
    zero = F.lit("0")
    padded = F.concat(
        F.repeat(zero, 1 - point_pos),
        digits,
        F.repeat(zero, point_pos - F.length(digits)),
    )
    formatted = F.overlay(padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, 0)
    sign = F.when(value < 0, "-").otherwise("")
    return F.concat(sign, F.regexp_replace(formatted, r"\.?0*\z", ""))


def clip(
    value: Column | str, lower: Column | float, upper: Column | float = math.inf
) -> Column:
    """Clip a value to the given bounds. Null values stay null, and null bounds are ignored."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, preserving the column's numeric type."""
    return F.coalesce(value, F.lit(0))


def kilowatts(watts: Column | str) -> Column:
    """Convert watts to kilowatts."""
    return as_column(watts) / WATTS_PER_KW


def round_stable(value: Column | str) -> Column:
    """Round to ``DECIMALS`` places so floating-point error does not affect ties or exports.

    Rounding at a higher precision first makes exact halves round consistently.
    """
    return F.round(F.round(value, DECIMALS + 5), DECIMALS)
