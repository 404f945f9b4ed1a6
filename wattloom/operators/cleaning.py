"""Parse and clean the raw energy and weather feeds.

There are two cleaning paths. The storage path deduplicates by key, interpolates by time and trims city
names. The analysis path keeps duplicate energy rows, interpolates by row position and leaves names untrimmed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from wattloom.functions.numbers import (
    kelvin_to_celsius,
    known,
    round_half_even,
    null_if_out_of_range,
)
from wattloom.functions.text import strip_name
from wattloom.functions.timestamps import parse_utc
from wattloom.operators.gaps import interpolate_by_position, interpolate_by_time
from wattloom.operators.rows import drop_null
from wattloom.operators.series import IS_DUPLICATE, Series, deduplicate_by_arrival
from wattloom.operators.skew import balanced_join
from wattloom.schema import (
    CITY,
    ENERGY_MEASURES,
    GENERATION_MEASURES,
    WEATHER_VALID_RANGES,
    RAW_WEATHER_MEASURES,
    SEQ,
    SOURCE_NAMES,
    RAW_TIME_COLUMNS,
    TS,
    ZONE,
)

PARSED_TIME = "_parsed_time"


def _get_timestamp_column(feed: DataFrame, table_name: str) -> Column:
    return (
        col(PARSED_TIME)
        if PARSED_TIME in feed.columns
        else parse_utc(col(RAW_TIME_COLUMNS[table_name]))
    )


def with_parsed_time(feed: DataFrame, table_name: str) -> DataFrame:
    """Add the parsed timestamp up front, so a cached or materialized feed is not reparsed on every read."""
    return feed.withColumn(PARSED_TIME, _get_timestamp_column(feed, table_name))


def parse_energy_readings(
    feed: DataFrame, measures: Sequence[str] = ENERGY_MEASURES
) -> DataFrame:
    """Parse each row's UTC ``ts`` (null if unparseable) and replace NaN and infinite measures with null."""
    measure_cols = [known(col(name)).alias(name) for name in measures]
    return feed.select(
        SEQ, ZONE, _get_timestamp_column(feed, "energy_feed").alias(TS), *measure_cols
    )


def parse_weather_readings(
    feed: DataFrame,
    measures: Sequence[str] = RAW_WEATHER_MEASURES,
    strip_names: bool = False,
) -> DataFrame:
    """Parse weather rows like ``parse_energy_readings``. ``strip_names`` trims city names and nulls blank ones."""
    city = strip_name(col(CITY)) if strip_names else col(CITY)
    measure_cols = [known(col(name)).alias(name) for name in measures]
    return feed.select(
        SEQ,
        ZONE,
        city.alias(CITY),
        _get_timestamp_column(feed, "weather_feed").alias(TS),
        *measure_cols,
    )


def build_energy_series(
    feed: DataFrame, measures: Sequence[str] = ENERGY_MEASURES
) -> Series:
    """Build a per-zone series of rows with valid timestamps, ordered by timestamp and then by arrival."""
    return Series.of(
        parse_energy_readings(feed, measures), [ZONE], [TS, SEQ]
    ).transform(lambda df: drop_null(df, [TS]))


def blank_outliers(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]] = WEATHER_VALID_RANGES
) -> DataFrame:
    """Replace values outside their column's bounds with null, keeping the rows."""
    return df.withColumns(
        {
            name: null_if_out_of_range(col(name), *bounds[name])
            for name in df.columns
            if name in bounds
        }
    )


def convert_to_celsius(weather: DataFrame, places: int | None = None) -> DataFrame:
    """Replace ``temp_k`` with ``temp_c``, rounded half to even if ``places`` is given."""
    celsius = kelvin_to_celsius(col("temp_k"))
    converted = weather.withColumn(
        "temp_k", celsius if places is None else round_half_even(celsius, places)
    )
    return converted.withColumnRenamed("temp_k", "temp_c")


def clean_energy(
    feed: DataFrame,
    measures: Sequence[str] = ENERGY_MEASURES,
    keep_duplicates: bool = False,
) -> DataFrame:
    """Deduplicate by zone and timestamp, keeping the first arrival, and interpolate missing values by time.

    ``keep_duplicates`` retains the later rows so a load job can account for them without a second pass. They
    never affect interpolation and are identified by ``is_repeat`` and ``ingest_seq``.
    """
    deduplicated = deduplicate_by_arrival(
        parse_energy_readings(feed, measures), [ZONE], TS, SEQ, keep_duplicates
    )
    return interpolate_by_time(deduplicated, measures).rows.select(
        ZONE, TS, *measures, *_duplicate_marker_columns(keep_duplicates)
    )


def _duplicate_marker_columns(keep_duplicates: bool) -> list[str]:
    return [SEQ, IS_DUPLICATE] if keep_duplicates else []


def unpivot_generation(wide_df: DataFrame) -> DataFrame:
    """Unpivot generation measures into ``source_name`` and ``generation_mw``, keeping nulls and all other columns."""
    id_cols = [name for name in wide_df.columns if name not in GENERATION_MEASURES]
    renamed = wide_df.withColumnsRenamed(
        dict(zip(GENERATION_MEASURES, SOURCE_NAMES, strict=True))
    )
    return renamed.unpivot(id_cols, list(SOURCE_NAMES), "source_name", "generation_mw")


def clean_weather(feed: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Keep the first arrival per zone, trimmed city and timestamp, interpolate outliers and nulls, and convert to Celsius."""
    deduplicated = deduplicate_by_arrival(
        parse_weather_readings(feed, strip_names=True),
        [ZONE, CITY],
        TS,
        SEQ,
        keep_duplicates,
    )
    interpolated = interpolate_by_time(
        deduplicated.transform(blank_outliers), RAW_WEATHER_MEASURES
    )
    return convert_to_celsius(
        interpolated.rows.select(
            ZONE,
            CITY,
            TS,
            *RAW_WEATHER_MEASURES,
            *_duplicate_marker_columns(keep_duplicates),
        ),
        places=2,
    )


def zone_weather(
    feed: DataFrame, measures: Sequence[str] = RAW_WEATHER_MEASURES
) -> DataFrame:
    """Compute ``n_cities`` and the unweighted mean of cleaned city readings per zone and timestamp, in Celsius."""
    deduplicated = deduplicate_by_arrival(
        parse_weather_readings(feed, measures), [ZONE, CITY], TS, SEQ
    )
    interpolated = interpolate_by_position(
        deduplicated.transform(blank_outliers), measures
    )
    means = [avg(name).alias(name) for name in measures]
    return convert_to_celsius(
        interpolated.rows.groupBy(ZONE, TS).agg(count("*").alias("n_cities"), *means)
    )


def build_analysis_series(
    energy_feed: DataFrame,
    weather_feed: DataFrame,
    energy_measures: Sequence[str] = ENERGY_MEASURES,
    weather_measures: Sequence[str] = RAW_WEATHER_MEASURES,
) -> Series:
    """Left join the energy series to zone weather, then interpolate energy by position and weather by time."""
    energy = build_energy_series(energy_feed, energy_measures)
    weather = zone_weather(weather_feed, weather_measures).drop("n_cities")
    # Only a zone large enough to be split into blocks can have enough duplicate keys to skew the join.
    join = balanced_join if energy.is_cut else DataFrame.join
    merged = energy.with_rows(join(energy.rows, weather, [ZONE, TS], "left")).settled(
        "merged-feeds"
    )
    return interpolate_by_time(
        interpolate_by_position(merged, energy_measures), weather.drop(ZONE, TS).columns
    )
