"""Profile raw tables: sizes, missing values, duplicates and the distribution of each measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType

from wattloom.functions.numbers import known, round_half_even
from wattloom.functions.text import any_of
from wattloom.operators.cleaning import parse_energy_readings, parse_weather_readings
from wattloom.operators.quantiles import QUARTILES, box_stats, summarize, value_counts
from wattloom.operators.rows import (
    cast_by_type,
    drop_null,
    first_per_key,
    union_all,
    union_with_label,
)
from wattloom.operators.skew import (
    estimate_skew,
    materialize_block_summary,
    compute_task_count,
)
from wattloom.runtime import get_cluster_parallelism
from wattloom.schema import CITY, WEATHER_VALID_RANGES, SEQ, TS, ZONE

# Sketches are sized for half the guaranteed rank error bound of 0.001.
_SKETCH_ACCURACY = 2_000


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: known(col(name)) for name, dtype in df.dtypes if dtype == "double"}
    )


def summarize_table(table: DataFrame, time_col: Column | None) -> DataFrame:
    """Return one row with the table's row count, column count and time range, if it has timestamps."""
    timestamps = table.select(
        (lit(None).cast("timestamp") if time_col is None else time_col).alias(TS)
    )
    return timestamps.agg(
        F.count("*").alias("n_rows"),
        lit(len(table.columns)).alias("n_columns"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )


def null_profile(table: DataFrame) -> DataFrame:
    """Count present and missing values per column, plus the total missing. NaN and infinities count as missing."""
    non_null_counts = array(*[F.count(name) for name in table.columns])
    counts = _nullify_non_finite(table).agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("present")
    )
    names, dtypes = (lit(list(part)) for part in zip(*table.dtypes, strict=True))
    total_non_null = aggregate(
        "present", lit(0).cast("long"), lambda acc, count: acc + count
    )
    column_stats = arrays_zip(
        names.alias("column_name"),
        dtypes.alias("column_type"),
        col("present").alias("n_present"),
    )
    return counts.select("*", inline(column_stats)).select(
        "column_name",
        "column_type",
        "n_present",
        (col("n_rows") - col("n_present")).alias("n_missing"),
        (col("n_rows") * len(table.columns) - total_non_null).alias("table_missing"),
    )


def count_duplicates(table: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Count total and duplicate rows per zone, comparing the columns in ``subset``.

    Most rows are unique, so map-side aggregation would only buffer each input split in memory. Rows are instead hashed
    into partitions of bounded size and compared there. Only hot keys, which hashing cannot spread, are pre-aggregated.
    """
    hashed = _nullify_non_finite(table.select(ZONE, *subset)).withColumn(
        "_hash", xxhash64(ZONE, *subset)
    )
    (n_rows, sample), skewed_parts = estimate_skew(hashed, ["_hash"]), []
    if sample is not None:
        hot_keys = (
            sample.groupBy("_hash", "_samples_per_block")
            .count()
            .where("count >= _samples_per_block")
        )
        hot_keys = materialize_block_summary(hot_keys.select("_hash"))
        hashed, skewed_parts = hashed.join(hot_keys, "_hash", "left_anti"), [
            hashed.join(hot_keys, "_hash", "left_semi")
        ]
    repartitioned = hashed.repartition(
        compute_task_count(table.sparkSession, n_rows), "_hash"
    )
    row_counts = union_all(
        part.groupBy("_hash", ZONE, *subset).count()
        for part in (repartitioned, *skewed_parts)
    )
    return row_counts.groupBy(ZONE).agg(
        F.sum("count").alias("n_rows"), F.sum(col("count") - 1).alias("n_duplicates")
    )


def describe(table: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute summary statistics and exact quartiles per zone and measure, to two decimals, ignoring missing values."""
    keys = [ZONE, "column_name"]
    unpivoted = _nullify_non_finite(table.select(ZONE, *measures)).unpivot(
        ZONE, list(measures), "column_name", "value"
    )
    summary = summarize(value_counts(unpivoted, keys), keys)
    zone_measures = (
        table.select(ZONE)
        .distinct()
        .withColumn("column_name", explode(lit(list(measures))))
    )
    statistics = [
        round_half_even(col(name), 2).alias(name)
        for name in summary.drop(*keys, "n_values").columns
    ]
    n_values = coalesce("n_values", lit(0)).alias("n_values")
    return zone_measures.join(summary, keys, "left").select(
        *keys, n_values, *statistics
    )


def approximate_quartiles(table: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each measure's exact count, min and max across all zones, and quartiles within a rank error of 0.001."""

    def build_stats_struct(name: str) -> Column:
        quartiles = percentile_approx(name, list(QUARTILES.values()), _SKETCH_ACCURACY)
        return struct(
            lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            *[
                quartiles[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ],
            F.max(name).alias("max_value"),
        )

    # One task merges all sketches, so their number should scale with cluster parallelism rather than file count.
    values = _nullify_non_finite(table.select(*measures)).coalesce(
        get_cluster_parallelism(table.sparkSession)
    )
    summary = values.agg(array(*map(build_stats_struct, measures)).alias("measures"))
    return summary.select(inline("measures"))


def city_row_counts(weather_feed: DataFrame, energy_feed: DataFrame) -> DataFrame:
    """Count parseable rows and distinct timestamps per raw city name, alongside the zone's parseable energy rows."""
    timestamp_counts = (
        drop_null(parse_weather_readings(weather_feed, []), [CITY, TS])
        .groupBy(ZONE, CITY, TS)
        .count()
    )
    city_counts = timestamp_counts.groupBy(ZONE, CITY).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_times")
    )
    energy_counts = (
        parse_energy_readings(energy_feed, [])
        .groupBy(ZONE)
        .agg(F.count(TS).alias("n_energy_rows"))
    )
    return city_counts.join(energy_counts, ZONE, "left").fillna(0, ["n_energy_rows"])


def city_means(weather_feed: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the mean of each raw measure per zone and raw city name, rounded to two decimals."""
    city_readings = weather_feed.where(col(CITY).isNotNull()).select(
        ZONE, CITY, *measures
    )
    numeric_readings = _nullify_non_finite(
        cast_by_type(city_readings, LongType(), DoubleType(), keep=[ZONE])
    )
    return numeric_readings.groupBy(ZONE, CITY).agg(
        *[round_half_even(avg(name), 2).alias(name) for name in measures]
    )


def weather_box_stats(weather_feed: DataFrame) -> DataFrame:
    """Compute box plot statistics per zone for pressure and wind speed, both ``raw`` and ``bounded`` to valid ranges."""
    measures = list(WEATHER_VALID_RANGES)
    deduplicated = first_per_key(
        drop_null(parse_weather_readings(weather_feed, measures), [CITY, TS]),
        [ZONE, CITY, TS],
        SEQ,
    )
    counts = value_counts(
        deduplicated.unpivot(ZONE, measures, "measure_name", "value"),
        [ZONE, "measure_name"],
    )
    in_valid_range = any_of(
        (col("measure_name") == name) & col("value").between(*bounds)
        for name, bounds in WEATHER_VALID_RANGES.items()
    )
    stages = union_with_label(
        {"raw": counts, "bounded": counts.where(in_valid_range)}, "stage"
    )
    return box_stats(stages, [ZONE, "measure_name", "stage"])
