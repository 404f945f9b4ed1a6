"""Interpolate missing values and resample series to an hourly grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from wattloom.functions.aggregates import mean
from wattloom.functions.timestamps import MICROS_PER_DAY, MICROS_PER_HOUR, hour_start
from wattloom.operators.series import (
    BLOCK,
    Series,
    with_nearest_non_null,
    with_row_number,
)
from wattloom.operators.skew import get_min_block_rows
from wattloom.schema import LOAD, TS, ZONE

_AXIS = "_axis"
_MIN_BLOCK_HOURS = 256


def interpolate_by_time(
    series: Series, columns: Sequence[str], time: str = TS
) -> Series:
    """Linearly interpolate nulls by time, with no gap limit. Leading and trailing nulls take the nearest value."""
    return _interpolate(
        series.with_rows(series.rows.withColumn(_AXIS, unix_micros(time))), columns
    )


def interpolate_by_position(series: Series, columns: Sequence[str]) -> Series:
    """Interpolate nulls like ``interpolate_by_time``, but treat rows as evenly spaced."""
    return _interpolate(with_row_number(series, _AXIS), columns)


def _with_neighbours(
    series: Series, columns: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each column's previous and next non-null values and their positions on the interpolation axis."""
    position_exprs = [
        f"if({name} IS NULL, NULL, {_AXIS}) AS {name}_at" for name in columns
    ]
    with_positions = series.with_rows(series.rows.selectExpr("*", *position_exprs))
    return with_nearest_non_null(
        with_positions,
        [*columns, *[f"{name}_at" for name in columns], *extra_cols],
        _AXIS,
        look_ahead=True,
    ).rows


def _interpolate(series: Series, columns: Sequence[str]) -> Series:
    select_exprs = [
        _interpolation_sql(name) if name in columns else name
        for name in series.rows.columns
        if name != _AXIS
    ]
    return series.with_rows(_with_neighbours(series, columns).selectExpr(*select_exprs))


def _interpolation_sql(name: str) -> str:
    slope = (
        f"try_divide({name}_after - {name}_before, {name}_at_after - {name}_at_before)"
    )
    interpolated = f"{slope} * ({_AXIS} - {name}_at_before) + {name}_before"
    return f"coalesce({name}, {interpolated}, {name}_before, {name}_after) AS {name}"


def resample_hourly(
    readings: DataFrame,
    value_col: str = LOAD,
    keys: Sequence[str] = (ZONE,),
    span_hours: int | None = None,
) -> Series:
    """Resample each series hourly from its first reading to its last, counting non-null values in ``n_readings``.

    Each value is the hourly mean, or is interpolated by time. Readings are pre-aggregated before the shuffle,
    which caps every series at 8,784 rows per year. If the readings span many years, which a single mistyped
    date can cause, gaps are partitioned into time blocks before they are exploded. The span is computed from
    the data unless the caller supplies an upper bound in ``span_hours``.
    """
    block_hours = max(_MIN_BLOCK_HOURS, get_min_block_rows(readings.sparkSession))
    if span_hours is None:
        span_hours = readings.agg(
            (F.max(unix_micros(TS)) - F.min(unix_micros(TS))) / MICROS_PER_HOUR
        ).first()[0]
    is_long_span = (span_hours or 0) > 2 * block_hours
    hourly = readings.groupBy(*keys, hour_start(col(TS)).alias(TS)).agg(
        count(value_col).alias("n_readings"), mean(col(value_col)).alias(value_col)
    )
    observed = (Series.of if is_long_span else Series.whole)(
        hourly.withColumn(_AXIS, unix_micros(TS)), keys, [TS]
    )
    interval_end = coalesce(col(f"{_AXIS}_after") - MICROS_PER_HOUR, col(_AXIS))
    intervals = _with_neighbours(observed, [value_col], [_AXIS]).withColumns(
        {"_from": col(_AXIS), "_until": interval_end}
    )
    series = observed.with_rows(intervals)
    if is_long_span:
        series = Series(
            _split_intervals_by_period(intervals, block_hours * MICROS_PER_HOUR, BLOCK),
            tuple(keys),
            (TS,),
            lit(True),
        )

    # Split gaps by day first, so the array of hours stays bounded regardless of gap length.
    daily_intervals = _split_intervals_by_period(
        series.by_block(series.rows), MICROS_PER_DAY, "_day"
    )
    is_observed_hour = col("_hour") == col(_AXIS)
    grid = daily_intervals.withColumn(
        "_hour", explode(sequence("_from", "_until", lit(MICROS_PER_HOUR)))
    ).withColumns(
        {
            TS: timestamp_micros("_hour"),
            _AXIS: col("_hour"),
            "n_readings": when(is_observed_hour, col("n_readings")).otherwise(0),
            value_col: when(is_observed_hour, col(value_col)),
            f"{value_col}_before": coalesce(value_col, f"{value_col}_before"),
            f"{value_col}_at_before": coalesce(
                f"{value_col}_at", f"{value_col}_at_before"
            ),
        }
    )
    return series.with_rows(
        grid.selectExpr(
            *series.block_keys, TS, "n_readings", _interpolation_sql(value_col)
        )
    )


def _split_intervals_by_period(
    intervals: DataFrame, period_micros: int, period_col: str
) -> DataFrame:
    """Split each ``_from`` to ``_until`` interval at period boundaries, adding the period index as ``period_col``."""

    def period_index(time_col: str) -> Column:
        return expr(
            f"int(({time_col} - pmod({time_col}, {period_micros})) DIV {period_micros})"
        )

    period_start = col(period_col).cast("long") * period_micros
    return intervals.withColumn(
        period_col, explode(sequence(period_index("_from"), period_index("_until")))
    ).withColumns(
        {
            "_from": greatest("_from", period_start),
            "_until": least("_until", period_start + (period_micros - 1)),
        }
    )
