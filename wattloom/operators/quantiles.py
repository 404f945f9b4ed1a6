"""Exact quartiles and box plot statistics for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task. This module counts values first, then
computes cumulative counts in value order across the blocks of a ``Series``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    sqrt,
    try_divide,
    when,
)

from wattloom.operators.series import Series, with_running_total
from wattloom.operators.skew import join_lookup
from wattloom.runtime import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
_WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per group, materialized for reuse."""
    return materialize(
        df.where("value IS NOT NULL").groupBy(*keys, "value").count(), "value-counts"
    )


def summarize(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize value counts per group: count, mean, sample stddev, min, max and linearly interpolated quartiles."""
    value = col("value")
    count = col("count")
    n = col("n_values")
    totals = counts.groupBy(*keys).agg(
        F.sum(count).alias("n_values"),
        (F.sum(value * count) / F.sum(count)).alias("mean_value"),
    )
    cumulative_counts = join_lookup(
        with_running_total(
            Series.of(counts, keys, ["value"]), "count", "_up_to"
        ).to_frame(),
        totals,
        keys,
    )

    def value_at(index: Column) -> Column:
        return F.max(
            when(index.between(col("_up_to") - count, col("_up_to") - 1), value)
        )

    def quantile(probability: float) -> Column:
        position = (n - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    deviation = value - col("mean_value")
    return cumulative_counts.groupBy(*keys, "n_values", "mean_value").agg(
        sqrt(try_divide(F.sum(deviation * deviation * count), n - 1)).alias(
            "std_value"
        ),
        F.min(value).alias("min_value"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max(value).alias("max_value"),
    )


def box_stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles, whiskers (within 1.5 IQR) and outlier count from its value counts."""
    quartiles = summarize(counts, keys).select(*keys, "n_values", *QUARTILES)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * _WHISKER_IQR_MULTIPLIER + _FENCE_TOLERANCE
    within_fences = value.between(q1 - margin, q3 + margin)
    return (
        join_lookup(counts, quartiles, keys)
        .groupBy(*quartiles.columns)
        .agg(
            least(q1, F.min(when(within_fences, value))).alias("low_whisker"),
            greatest(q3, F.max(when(within_fences, value))).alias("high_whisker"),
            F.sum(when(within_fences, 0).otherwise(col("count"))).alias("n_outliers"),
        )
    )
