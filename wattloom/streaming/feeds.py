"""Streaming queries over the raw feeds. Each ``start_`` function writes to a folder read by the matching ``read_`` function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.timestamps import hour_start
from wattloom.operators.cleaning import (
    blank_outliers,
    parse_energy_readings,
    convert_to_celsius,
    parse_weather_readings,
    with_parsed_time,
)
from wattloom.operators.quarantine import (
    quarantine_invalid_weather_keys,
    quarantine_unparseable_rows,
)
from wattloom.operators.rows import drop_null, first_per_key
from wattloom.schema import (
    CITY,
    LOAD,
    SEQ,
    RAW_TIME_COLUMNS,
    TS,
    WEATHER_MEASURES,
    ZONE,
)
from wattloom.streaming.deliveries import start
from wattloom.streaming.tables import StreamTable, by_month, quarantine

HOURLY_LOAD = StreamTable("hourly_load", by_month)
WEATHER = StreamTable("weather", by_month, (TS, ZONE))
LOAD_WITH_WEATHER = StreamTable("load_with_weather", by_month)
_READINGS = StreamTable("readings", by_month, (TS, ZONE))


def _merge_hourly_means(hours: DataFrame) -> DataFrame:
    n_readings = F.sum("n_readings")
    total_load = F.sum(col("n_readings") * col("mean_load"))
    return hours.groupBy(ZONE, TS).agg(
        n_readings.alias("n_readings"), (total_load / n_readings).alias("mean_load")
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return first_per_key(readings, [ZONE, CITY, TS], SEQ)


def start_hourly_load(
    energy_feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the hourly mean load per zone. Late readings update their hour's aggregate."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = drop_null(parse_energy_readings(batch_df, [LOAD]), [TS, LOAD])
        partial_agg_columns = {
            TS: hour_start(col(TS)),
            "n_readings": lit(1),
            "mean_load": col(LOAD),
        }
        HOURLY_LOAD.merge(
            readings.withColumns(partial_agg_columns).select(
                ZONE, *partial_agg_columns
            ),
            _merge_hourly_means,
            output,
            batch_id,
        )

    def quarantine_invalid_rows(batch_df: DataFrame, batch_id: int) -> None:
        quarantine(
            quarantine_unparseable_rows(batch_df, "energy_feed"), output, batch_id
        )

    return start(
        with_parsed_time(energy_feed, "energy_feed"),
        [process_batch, quarantine_invalid_rows],
        output,
        every,
    )


def read_hourly_load(spark: SparkSession, output: str) -> DataFrame:
    return HOURLY_LOAD.read(spark, output)


def _prepare_observations(weather_feed: DataFrame) -> DataFrame:
    valid_df = drop_null(
        parse_weather_readings(weather_feed, strip_names=True), [CITY, TS]
    )
    return convert_to_celsius(blank_outliers(valid_df), places=2).select(
        ZONE, CITY, TS, SEQ, *WEATHER_MEASURES
    )


def start_weather_intake(
    weather_feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that converts observations to Celsius and deduplicates them by zone, city and timestamp.

    The row with the lowest sequence number is kept, regardless of arrival order.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        WEATHER.merge(
            _prepare_observations(batch_df), _deduplicate_readings, output, batch_id
        )

    def quarantine_invalid_rows(batch_df: DataFrame, batch_id: int) -> None:
        quarantine(quarantine_invalid_weather_keys(batch_df), output, batch_id)

    return start(
        with_parsed_time(weather_feed, "weather_feed"),
        [process_batch, quarantine_invalid_rows],
        output,
        every,
    )


def read_weather_intake(spark: SparkSession, output: str) -> DataFrame:
    return WEATHER.read(spark, output)


def start_load_with_weather(
    energy_feed: DataFrame,
    weather_feed: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that joins each load reading with its zone's mean weather, regardless of arrival order.

    Spark's stream-stream join can only emit an unmatched reading by using a watermark, which drops late
    weather data. Instead, both feeds are merged into one table, where load readings have a null city, and
    each micro-batch recomputes the join for the affected monthly partitions.
    """

    def split_by_feed(batch_df: DataFrame) -> list[DataFrame]:
        return [
            batch_df.where(col("feed") == name).select(feed_df.columns)
            for name, feed_df in parsed_feeds.items()
        ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        energy_df, weather_df = split_by_feed(batch_df)
        load_readings = drop_null(parse_energy_readings(energy_df, [LOAD]), [TS])
        observations = _prepare_observations(weather_df).select(
            ZONE, CITY, TS, SEQ, "temp_c", "humidity"
        )
        readings = observations.unionByName(load_readings, allowMissingColumns=True)
        affected_months = _READINGS.merge(
            readings, _deduplicate_readings, output, batch_id
        )
        LOAD_WITH_WEATHER.replace(
            _combine_load_and_weather(
                _READINGS.read(batch_df.sparkSession, output, affected_months)
            ),
            affected_months,
            output,
            batch_id,
        )

    def quarantine_invalid_rows(batch_df: DataFrame, batch_id: int) -> None:
        energy_df, weather_df = split_by_feed(batch_df)
        quarantine(
            quarantine_unparseable_rows(energy_df, "energy_feed").unionByName(
                quarantine_invalid_weather_keys(weather_df)
            ),
            output,
            batch_id,
        )

    feeds = {
        "energy_feed": energy_feed.select(
            SEQ, ZONE, RAW_TIME_COLUMNS["energy_feed"], LOAD
        ),
        "weather_feed": weather_feed,
    }
    parsed_feeds = {
        name: with_parsed_time(feed_df, name) for name, feed_df in feeds.items()
    }
    energy_stream, weather_stream = (
        feed_df.withColumn("feed", lit(name)) for name, feed_df in parsed_feeds.items()
    )
    return start(
        energy_stream.unionByName(weather_stream, allowMissingColumns=True),
        [process_batch, quarantine_invalid_rows],
        output,
        every,
    )


def _combine_load_and_weather(readings: DataFrame) -> DataFrame:
    aggregated_df = readings.groupBy(ZONE, TS).agg(
        bool_or(col(CITY).isNull()).alias("has_reading"),
        F.max(LOAD).alias(LOAD),
        count(CITY).alias("n_cities"),
        avg("temp_c").alias("avg_temp_c"),
        avg("humidity").alias("avg_humidity"),
    )
    return aggregated_df.where("has_reading").drop("has_reading")


def read_load_with_weather(spark: SparkSession, output: str) -> DataFrame:
    return LOAD_WITH_WEATHER.read(spark, output)
