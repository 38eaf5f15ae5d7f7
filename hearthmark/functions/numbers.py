"""Numeric helpers. Null is the only missing value: NaN, infinities and non-numeric strings all become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, lit, try_divide, when

# Plain decimal or scientific notation. A cast alone would also accept '3d', 'NaN' and whitespace-padded strings.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return when(is_finite(value), value)


def sql_double(value: float) -> str:
    """Format ``value`` as a SQL double without losing precision.

    Parsing a wide expression from SQL is much faster than building it through Column API calls.
    """
    return f"double('{float(value)!r}')"


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null."""
    return when(text.rlike(NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` ('12', '12.0', '1.2e1') as a 64-bit integer without losing precision, or return null."""
    as_decimal = text.try_cast("decimal(38,18)")
    as_bigint = as_decimal.try_cast("bigint")
    return when(
        text.rlike(NUMBER_PATTERN),
        coalesce(text.try_cast("bigint"), when(as_decimal == as_bigint, as_bigint)),
    )


def safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    """Return the quotient, or ``default`` if it is null or not finite."""
    return coalesce(finite(try_divide(numerator, denominator)), lit(default))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles in order. Return null if any element is null."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return try_divide(array_sum(values), array_size(values))
