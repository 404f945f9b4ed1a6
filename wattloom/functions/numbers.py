"""Numeric expressions for missing values, unit conversion and rounding.

Doubles are pre-rounded to eight decimal places before the final rounding, so that
floating-point error cannot affect tie-breaking.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, lit, nullif, rint, signum, when
from pyspark.sql.types import DecimalType

ZERO_CELSIUS_IN_KELVIN = 273.15

_GUARD_PLACES = 8
# From this magnitude up, doubles cannot reliably resolve eight decimal places, so fall back to slower decimal rounding.
_SCALING_LIMIT = 1e7


def known(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def null_if_out_of_range(
    value: Column, lower_bound: float, upper_bound: float
) -> Column:
    """Replace values outside the inclusive bounds with null."""
    return when(value.between(lower_bound, upper_bound), value)


def kelvin_to_celsius(kelvin: Column) -> Column:
    return kelvin - ZERO_CELSIUS_IN_KELVIN


def _to_scaled_units(value: Column) -> Column:
    return rint(value * 10.0**_GUARD_PLACES)


def round_half_even(value: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimal places (at most eight), with ties to even."""
    rounded = (
        rint(_to_scaled_units(value) / 10.0 ** (_GUARD_PLACES - scale)) / 10.0**scale
    )
    decimal_fallback = bround(F.round(value, _GUARD_PLACES), scale)
    return when(F.abs(value) < _SCALING_LIMIT, rounded + 0.0).otherwise(
        decimal_fallback
    )


def fits_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Return whether a double is finite and within the range of the decimal type after rounding."""
    limit = (10**decimal_type.precision - 0.5) * 10.0 ** (
        _GUARD_PLACES - decimal_type.scale
    )
    return F.abs(_to_scaled_units(value)) < limit


def to_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Convert a double to a decimal, rounding half away from zero. Return null if it does not fit.

    Uses plain arithmetic because Spark's ``round`` and ``cast`` convert every double to a string internally.
    """
    divisor = 10.0 ** (_GUARD_PLACES - decimal_type.scale)
    unscaled = (
        (_to_scaled_units(value) + signum(value) * (divisor / 2)) / divisor
    ).cast("long")
    return when(
        fits_decimal(value, decimal_type),
        _decimal_from_unscaled(unscaled, decimal_type),
    )


def exact_ratio(
    numerator: Column,
    denominator: Column,
    decimal_type: DecimalType,
    ties_to_even: bool = False,
) -> Column:
    """Divide decimals or integers and round once, half away from zero by default. Return null for a zero divisor.

    This avoids double rounding: Spark's decimal division and average round to their own scale first, creating ties.
    """
    dividend = F.abs(numerator) * 10**decimal_type.scale
    divisor = nullif(F.abs(denominator), lit(0))
    quotient = call_function("div", dividend, divisor)
    tie_offset = dividend % divisor * 2 - divisor
    rounds_up = (
        (tie_offset > 0) | ((tie_offset == 0) & (quotient % 2 == 1))
        if ties_to_even
        else tie_offset >= 0
    )
    sign = when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return _decimal_from_unscaled(
        sign * (quotient + rounds_up.cast("long")), decimal_type
    )


def _decimal_from_unscaled(unscaled: Column, decimal_type: DecimalType) -> Column:
    """Build a decimal from its unscaled integer value, such as an amount in cents."""
    return (unscaled * lit(Decimal(1).scaleb(-decimal_type.scale))).cast(decimal_type)
