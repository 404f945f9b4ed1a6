"""Exploratory analyses of each zone's load.

Unless stated otherwise, functions take a DataFrame with ``zone_id``, ``ts`` and a non-null load, either as
a decimal (as stored) or a double (as in the analysis DataFrame). Only the yearly mean is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    last_day,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    month,
    regr_intercept,
    regr_slope,
    rint,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from wattloom.functions.aggregates import (
    exact_mean,
    mean,
    pearson,
    sample_skewness,
    is_non_constant,
)
from wattloom.functions.numbers import round_half_even
from wattloom.functions.timestamps import calendar_parts, utc_date, utc_year
from wattloom.operators.reports import WHOLE_MEGAWATTS
from wattloom.operators.rolling import moving_averages
from wattloom.operators.rows import union_with_label, filter_iso_time_range
from wattloom.operators.series import Series
from wattloom.operators.skew import join_lookup
from wattloom.schema import LOAD, SOLAR_AND_WIND, TS, ZONE

# Default period for measuring the effect of smoothing: January and February 2017.
SMOOTHING_START = "2017-01-01"
SMOOTHING_END = "2017-02-28 23:59:59.999999"

TEMPERATURE_BINS = 30
RENEWABLES_BINS = 25


def _has_decimal_load(records: DataFrame) -> bool:
    return isinstance(records.schema[LOAD].dataType, DecimalType)


def distribution(records: DataFrame) -> DataFrame:
    """Compute the row count, mean load and bias-corrected load skewness per zone."""
    load = col(LOAD).cast("double")
    return records.groupBy(ZONE).agg(
        count("*").alias("n_rows"),
        avg(load).alias("mean_load"),
        sample_skewness(load).alias("load_skewness"),
    )


def histogram(records: DataFrame, bins: int = 60) -> DataFrame:
    """Count records in equal-width, left-closed bins over each zone's load range. The last bin includes the maximum.

    Decimal loads are binned exactly. A constant load gets a one-megawatt range centred on its value.
    """
    padding = when(F.min(LOAD) == F.max(LOAD), expr("0.5")).otherwise(0)
    ranges = records.groupBy(ZONE).agg(
        (F.min(LOAD) - padding).alias("low"), (F.max(LOAD) + padding).alias("high")
    )
    low = col("low")
    span = col("high") - col("low")
    scaled = (col(LOAD) - low) * bins
    index = (
        call_function("div", scaled, span)
        if _has_decimal_load(records)
        else floor(scaled / span)
    )
    bin_no = least(index, lit(bins - 1)).cast("int").alias("bin_no")
    counts = (
        join_lookup(records, ranges, [ZONE])
        .groupBy(ZONE, "low", "high", bin_no)
        .count()
    )
    counts_by_bin = map_from_entries(collect_list(struct("bin_no", "count"))).alias(
        "by_bin"
    )
    zone_counts = counts.groupBy(ZONE, "low", "high").agg(counts_by_bin)

    def bin_edge(bin_index: Column) -> Column:
        return low.cast("double") + span.cast("double") * bin_index / bins

    return zone_counts.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        ZONE,
        "bin_no",
        bin_edge(col("bin_no")).alias("bin_low"),
        bin_edge(col("bin_no") + 1).alias("bin_high"),
        coalesce(try_element_at("by_bin", "bin_no"), lit(0)).alias("n_records"),
    )


def _load_totals(records: DataFrame, *group_columns: Column) -> DataFrame:
    totals = [count("*").alias("n"), F.sum(col(LOAD).cast("double")).alias("total")]
    return records.groupBy(ZONE, *group_columns).agg(*totals)


def _means_from_totals() -> list[Column]:
    return [
        F.sum("n").alias("n_records"),
        try_divide(F.sum("total"), F.sum("n")).alias("mean_load"),
    ]


def resample(records: DataFrame) -> DataFrame:
    """Compute mean load per ``day`` and ``month``, including empty periods. Months are labelled by their last day."""
    daily_totals = _load_totals(records, utc_date(col(TS)).alias("observed_day"))
    observed = col("observed_day")
    day = col("day")
    next_observed = lead(observed).over(Window.partitionBy(ZONE).orderBy(observed))
    calendar = (
        daily_totals.withColumn(
            "last_day", coalesce(date_sub(next_observed, 1), observed)
        )
        .withColumn("day", explode(sequence(observed, "last_day")))
        .withColumns(
            {
                name: when(day == observed, col(name)).otherwise(0)
                for name in ("n", "total")
            }
        )
        .withColumn("month", last_day(day))
    )
    periods = calendar.unpivot(
        [ZONE, "n", "total"], ["day", "month"], "grain", "period_date"
    )
    return periods.groupBy(ZONE, "grain", "period_date").agg(*_means_from_totals())


def yearly_means(records: DataFrame) -> DataFrame:
    """Compute mean load per year, including partial years, rounded half-even to whole megawatts."""
    load = col(LOAD)
    is_decimal = _has_decimal_load(records)
    rounded = (
        exact_mean(load, WHOLE_MEGAWATTS, ties_to_even=True)
        if is_decimal
        else round_half_even(avg(load), 0)
    )
    by_year = records.groupBy(ZONE, utc_year(col(TS)).alias("year_no"))
    return by_year.agg(count("*").alias("n_records"), rounded.alias("mean_load"))


def trend(records: DataFrame) -> DataFrame:
    """Compute monthly means and their least-squares trend line. Empty months still count on the time axis."""
    by_month = records.groupBy(ZONE, last_day(utc_date(col(TS))).alias("month_end"))
    zone_window = Window.partitionBy(ZONE)
    calendar_month = year("month_end") * 12 + month("month_end")
    monthly_means = by_month.agg(mean(col(LOAD)).alias("mean_load")).select(
        ZONE,
        "month_end",
        (calendar_month - F.min(calendar_month).over(zone_window)).alias("month_no"),
        "mean_load",
    )
    slope = regr_slope("mean_load", "month_no").over(zone_window)
    fitted = regr_intercept("mean_load", "month_no").over(zone_window) + slope * col(
        "month_no"
    )
    return monthly_means.withColumns(
        {"fitted_load": fitted, "trend_mw_per_year": slope * 12}
    )


def seasonal_profile(records: DataFrame) -> DataFrame:
    """Compute mean load by UTC hour, by weekday (0 is Monday) and by month in a single pass."""
    parts = calendar_parts(col(TS))
    totals = _load_totals(records, *[part.alias(name) for name, part in parts.items()])
    unpivoted = totals.unpivot([ZONE, "n", "total"], list(parts), "cycle_name", "slot")
    return unpivoted.groupBy(ZONE, "cycle_name", "slot").agg(*_means_from_totals())


def daily_extremes(profile: DataFrame) -> DataFrame:
    """Find each zone's hours of lowest and highest load in a seasonal profile. Ties go to the earlier hour."""
    mean_load = round_half_even(col("mean_load"), 6)
    return (
        profile.where(col("cycle_name") == "hour")
        .groupBy(ZONE)
        .agg(
            min_by("slot", struct(mean_load, "slot")).alias("low_hour"),
            min_by("slot", struct(-mean_load, "slot")).alias("peak_hour"),
        )
    )


def volatility_reduction(
    records: DataFrame,
    start: str = SMOOTHING_START,
    end: str = SMOOTHING_END,
    window_size: int = 24,
    order: tuple[str, ...] = (TS,),
) -> DataFrame:
    """Compute the percentage by which a moving average reduces load standard deviation, using only rows in range."""
    period_df = filter_iso_time_range(records, start, end).select(
        ZONE, *order, col(LOAD).cast("double")
    )
    smoothed = moving_averages(
        Series.of(period_df, [ZONE], order), LOAD, [window_size]
    ).to_frame()
    raw_std = stddev_samp(LOAD)
    smoothed_std = stddev_samp(f"ma{window_size}")
    return smoothed.groupBy(ZONE).agg(
        count("*").alias("n_records"),
        raw_std.alias("raw_std"),
        smoothed_std.alias("smoothed_std"),
        when(
            is_non_constant(col(LOAD)), (1 - try_divide(smoothed_std, raw_std)) * 100
        ).alias("reduction_pct"),
    )


def temperature_and_load(demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Pair mean temperature across cities (``x``) with load (``y``) for each stored record that has a temperature."""
    # Divide whole hundredths so that equal means produce identical doubles, regardless of the number of cities.
    hundredths = (F.sum("temp_c") * 100).cast("double") / count("temp_c")
    mean_temps = (
        weather.where("temp_c IS NOT NULL")
        .groupBy(ZONE, TS)
        .agg((hundredths / 100).alias("x"))
    )
    return demand.join(mean_temps, [ZONE, TS]).select(
        ZONE, "x", col(LOAD).cast("double").alias("y")
    )


def renewables_and_price(
    demand: DataFrame, generation: DataFrame, sources: DataFrame
) -> DataFrame:
    """Pair solar plus onshore wind output (``x``) with price (``y``) for each stored record that has all three."""
    source_ids = sources.where(col("source_name").isin(*SOLAR_AND_WIND)).select(
        "source_id"
    )
    renewables = join_lookup(
        generation.where("generation_mw IS NOT NULL"),
        source_ids,
        ["source_id"],
        "left_semi",
    )
    totals = renewables.groupBy(ZONE, TS).agg(
        F.sum("generation_mw").cast("double").alias("x"), count("*").alias("n")
    )
    joined = demand.where("price_actual IS NOT NULL").join(
        totals.where(col("n") == len(SOLAR_AND_WIND)), [ZONE, TS]
    )
    return joined.select(ZONE, "x", col("price_actual").cast("double").alias("y"))


def correlations(zones: DataFrame, pairs: dict[str, DataFrame]) -> DataFrame:
    """Compute the pair count and Pearson's r for every zone in ``zones`` and every named set of ``x``/``y`` pairs."""
    keys = [ZONE, "pair_name"]
    stats = (
        union_with_label(pairs, "pair_name")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_pairs"), pearson(col("x"), col("y")).alias("pearson_r")
        )
    )
    expected_keys = (
        zones.select(ZONE).distinct().withColumn("pair_name", explode(lit(list(pairs))))
    )
    return expected_keys.join(stats, keys, "left").fillna(0, ["n_pairs"])


def binned_mean(pairs: DataFrame, bins: int, output_column: str) -> DataFrame:
    """Average ``y`` in equal-width, right-closed bins over each zone's range of ``x``. Empty bins are omitted.

    The first bin is extended downwards by 0.1% of the range to include the minimum. A constant ``x`` falls in
    the middle bin. The input is scanned twice.
    """
    pairs = pairs.dropna(subset=["x", "y"])
    ranges = pairs.groupBy(ZONE).agg(
        F.min("x").alias("low"), (F.max("x") - F.min("x")).alias("span")
    )
    low, span = col("low"), col("span")
    position = when(span > 0, (col("x") - low) * bins / span).otherwise(bins / 2)
    bin_no = greatest(ceil(rint(position * 1e9) / 1e9) - 1, lit(0)).cast("int")
    means = (
        join_lookup(pairs, ranges, [ZONE])
        .groupBy(ZONE, low, span, bin_no.alias("bin_no"))
        .agg(count("*").alias("n_pairs"), avg("y").alias(output_column))
    )
    padding = when(col("bin_no") == 0, 0.001).otherwise(0.0)
    midpoint = low + span * ((col("bin_no") + 0.5) / bins - padding / 2)
    return means.select(
        ZONE, "bin_no", midpoint.alias("bin_mid"), "n_pairs", output_column
    )
