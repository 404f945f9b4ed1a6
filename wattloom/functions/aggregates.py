"""Statistical aggregate expressions. Undefined statistics return null, never NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    signum,
    skewness,
    sqrt,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import DecimalType

from wattloom.functions.numbers import exact_ratio, round_half_even

# Averaging equal doubles can change their low-order bits, so treat a relative range this small as constant.
_ROUNDING_TOLERANCE = 1e-13


def range_exceeds_tolerance(min_value: Column, max_value: Column) -> Column:
    """Return whether the minimum and maximum differ by more than floating-point rounding error."""
    return max_value - min_value > F.abs(max_value) * _ROUNDING_TOLERANCE


def is_non_constant(value: Column) -> Column:
    return range_exceeds_tolerance(F.min(value), F.max(value))


def mean(value: Column) -> Column:
    """Return the unrounded mean as a double. Spark's decimal average adds only four digits of scale."""
    return avg(value.cast("double"))


def exact_mean(
    value: Column, decimal_type: DecimalType, ties_to_even: bool = False
) -> Column:
    """Return the mean of the non-null decimals, without intermediate rounding."""
    return exact_ratio(F.sum(value), count(value), decimal_type, ties_to_even)


def correlation_from_moments(
    covariance: Column, x_variance: Column, y_variance: Column
) -> Column:
    """Compute Pearson's r from second moments, clamped to [-1, 1] to guard against rounding error."""
    r = try_divide(covariance, sqrt(x_variance) * sqrt(y_variance))
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r over rows where both values are non-null. Return null if either column is constant."""
    x, y = when(y.isNotNull(), x).cast("double"), when(x.isNotNull(), y).cast("double")
    return when(
        is_non_constant(x) & is_non_constant(y),
        correlation_from_moments(covar_pop(x, y), var_pop(x), var_pop(y)),
    )


def sample_skewness(value: Column) -> Column:
    """Compute bias-corrected skewness. Return null for fewer than three values or a constant column."""
    n = count(value).cast("double")
    return when(
        (n >= 3) & is_non_constant(value),
        skewness(value) * try_divide(sqrt(n * (n - 1)), n - 2),
    )


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    return avg(F.abs(actual - predicted))


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return rounded ``mae``, ``rmse``, ``mape_pct`` and ``r2`` over the rows that have a prediction.

    Rows with an actual value of zero are excluded from MAPE only.
    """
    error = actual - predicted
    scored_actual = when(predicted.isNotNull(), actual)
    mse = avg(error * error)
    r2 = when(
        is_non_constant(scored_actual), 1 - try_divide(mse, var_pop(scored_actual))
    )
    return [
        round_half_even(mean_absolute_error(actual, predicted), 1).alias("mae"),
        round_half_even(sqrt(mse), 1).alias("rmse"),
        round_half_even(avg(F.abs(try_divide(error, actual))) * 100, 2).alias(
            "mape_pct"
        ),
        round_half_even(r2, 4).alias("r2"),
    ]
