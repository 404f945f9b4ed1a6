"""Lags, trailing means and autocorrelation. Offsets and window sizes are measured in rows, not hours."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from wattloom.functions.aggregates import (
    correlation_from_moments,
    range_exceeds_tolerance,
)
from wattloom.operators.series import (
    IS_BLOCK_OWNED,
    Series,
    apply_lookback_window,
    with_overlap_rows,
)
from wattloom.runtime import ship_task_code

_PAIR_MOMENTS = (
    "x_mean",
    "y_mean",
    "xx",
    "yy",
    "xy",
    "x_min",
    "x_max",
    "y_min",
    "y_max",
)


def with_trailing_means(
    df: DataFrame,
    window: WindowSpec,
    value: Column,
    names_by_size: dict[int, str],
    skip: int = 0,
) -> DataFrame:
    """Add a trailing mean for each window size, ending ``skip`` rows back. It is null if any value is missing.

    Spark recomputes a sliding frame's sum for every row. When a size is a multiple of the previous one, its mean
    is therefore derived from the shorter means: a weekly mean costs seven terms on top of a daily one, not 168.
    """
    prev_size = None
    for size, name in sorted(names_by_size.items()):
        if prev_size and size % prev_size == 0:
            lagged_means = [
                F.lag(names_by_size[prev_size], offset).over(window)
                for offset in range(prev_size, size, prev_size)
            ]
            df = df.withColumn(
                name,
                reduce(add, lagged_means, col(names_by_size[prev_size]))
                / (size // prev_size),
            )
        else:
            frame = window.rowsBetween(1 - size - skip, -skip)
            df = df.withColumn(
                name,
                when(count(value).over(frame) == size, F.sum(value).over(frame) / size),
            )
        prev_size = size
    return df


def moving_averages(
    series: Series, value_col: str, sizes: Sequence[int] = (24, 168)
) -> Series:
    """Add ``ma<size>``, the moving average ending at the current row. It is null until the window is full."""
    names_by_size = {size: f"ma{size}" for size in sizes}
    value = col(value_col).cast("double")
    return apply_lookback_window(
        series,
        max(sizes),
        lambda df, window: with_trailing_means(df, window, value, names_by_size),
    )


def with_lag(series: Series, value_col: str, lag: int, output_col: str) -> Series:
    """Add the value from ``lag`` rows earlier."""
    return apply_lookback_window(
        series,
        lag,
        lambda df, window: df.withColumn(
            output_col, F.lag(value_col, lag).over(window)
        ),
    )


def autocorrelation(
    series: Series, value_col: str, lags: Sequence[int] = range(1, 193)
) -> DataFrame:
    """Compute ``n_pairs`` and the Pearson autocorrelation of the non-null values per series and ``lag_rows``.

    Lagged pairs are never materialized. Each block aggregates them into moments per lag, which Spark then merges.
    """
    ship_task_code()
    keys, order, lags = list(series.keys), list(series.order), list(lags)
    projected = series.rows.select(
        *series.block_keys, *order, col(value_col).cast("double").alias("_value")
    )
    with_overlap = with_overlap_rows(
        series.with_rows(projected.where("_value IS NOT NULL")), max(lags)
    )

    def compute_block_moments(block: pd.DataFrame) -> pd.DataFrame:
        values = block.sort_values(order)["_value"].to_numpy()
        n_overlap = int((~block[IS_BLOCK_OWNED]).sum())
        moments = [(lag, *_pair_moments(values, lag, n_overlap)) for lag in lags]
        moments_pdf = pd.DataFrame(moments, columns=["lag_rows", "n", *_PAIR_MOMENTS])
        return moments_pdf.assign(**{key: block[key].iloc[0] for key in keys})

    moment_fields = ", ".join(f"{name} double" for name in _PAIR_MOMENTS)
    schema = f"{projected.select(*keys).schema.toDDL()}, lag_rows int, n long, {moment_fields}"
    return _merge_moments(
        with_overlap.groupBy(*series.block_keys).applyInPandas(
            compute_block_moments, schema
        ),
        [*keys, "lag_rows"],
    )


def _pair_moments(values: np.ndarray, lag: int, n_overlap: int) -> tuple[float, ...]:
    """Return the count and ``_PAIR_MOMENTS`` of the lagged pairs whose later value is not an overlap row."""
    start = max(lag, n_overlap)
    if start >= len(values):
        return (0, *[np.nan] * len(_PAIR_MOMENTS))
    x, y = values[start - lag : -lag], values[start:]
    x_mean, y_mean = x.mean(), y.mean()
    dx, dy = x - x_mean, y - y_mean
    return (
        len(x),
        x_mean,
        y_mean,
        dx @ dx,
        dy @ dy,
        dx @ dy,
        x.min(),
        x.max(),
        y.min(),
        y.max(),
    )


def _merge_moments(block_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-block centred moments into a correlation, adding the between-block sums of squares and products."""
    n = col("n")
    group_window = Window.partitionBy(*keys)

    def subtract_overall_mean(name: str) -> Column:
        return col(name) - try_divide(
            F.sum(n * col(name)).over(group_window), F.sum(n).over(group_window)
        )

    dx, dy = col("dx"), col("dy")
    r = correlation_from_moments(
        F.sum(col("xy") + n * dx * dy),
        F.sum(col("xx") + n * dx * dx),
        F.sum(col("yy") + n * dy * dy),
    )
    both_vary = range_exceeds_tolerance(
        F.min("x_min"), F.max("x_max")
    ) & range_exceeds_tolerance(F.min("y_min"), F.max("y_max"))
    centred = block_moments.withColumns(
        {"dx": subtract_overall_mean("x_mean"), "dy": subtract_overall_mean("y_mean")}
    )
    return centred.groupBy(*keys).agg(
        F.sum(n).alias("n_pairs"), when(both_vary, r).alias("autocorr")
    )
