"""Build and flatten nested documents (one per zone and timestamp), and compute their five standard reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from wattloom.functions.numbers import known, round_half_even
from wattloom.functions.timestamps import month_label
from wattloom.operators.reports import PREVIEW_END, PREVIEW_START
from wattloom.operators.rows import filter_iso_time_range, top_per_group
from wattloom.operators.skew import join_lookup
from wattloom.schema import (
    CITY,
    DEMAND_MEASURES,
    GENERATION_MEASURES,
    LOAD,
    SOURCE_NAMES,
    TABLE_SCHEMAS,
    TS,
    WEATHER_MEASURES,
    ZONE,
)

DOCUMENT_COLUMNS = tuple(TABLE_SCHEMAS["hourly_records"].names)
DOCUMENT_ORDER = (TS, "record_id")


def nest_weather(weather: DataFrame) -> DataFrame:
    """Collect cleaned observations into one array per zone and timestamp, sorted by city."""
    observation = struct(col(CITY).alias("city"), *WEATHER_MEASURES)
    return weather.groupBy(ZONE, TS).agg(
        sort_array(collect_list(observation)).alias("weather")
    )


def build_documents(energy: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one document per cleaned energy row, with the weather for its exact timestamp or an empty array."""
    generation_map = map_from_arrays(
        lit(list(SOURCE_NAMES)), array(*GENERATION_MEASURES)
    )
    return energy.join(nest_weather(weather), [ZONE, TS], "left").select(
        ZONE,
        col(TS).alias("record_id"),
        TS,
        struct(*DEMAND_MEASURES).alias("demand"),
        generation_map.alias("generation"),
        coalesce("weather", array()).alias("weather"),
    )


def with_generation_entries(documents: DataFrame) -> DataFrame:
    """Convert the generation map to an array of entries sorted by key, since maps cannot be compared or sorted."""
    return documents.withColumn("generation", sort_array(map_entries("generation")))


def explode_weather(documents: DataFrame) -> DataFrame:
    """Explode weather arrays into one row per observation, numbered from 1 within each document."""
    exploded = documents.select(
        ZONE, "record_id", TS, posexplode("weather").alias("index", "observation")
    )
    return exploded.select(
        ZONE, "record_id", (col("index") + 1).alias("element_no"), TS, "observation.*"
    )


def _demand_value(name: str) -> Column:
    return known(col("demand")[name])


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per zone by ``ts``. Nulls rank lowest and ties go to the highest id."""
    latest_timestamps = documents.groupBy(ZONE).agg(F.max(TS).alias("_newest"))
    # Filter to the latest timestamp first, since sorting buffers full document payloads.
    candidates = join_lookup(documents, latest_timestamps, [ZONE], "left").where(
        f"_newest IS NULL OR {TS} = _newest"
    )
    return top_per_group(
        candidates.select(*DOCUMENT_COLUMNS),
        [ZONE],
        [desc(name) for name in DOCUMENT_ORDER],
    )


def day_preview(
    documents: DataFrame,
    start: str = PREVIEW_START,
    end: str = PREVIEW_END,
    limit: int = 10,
) -> DataFrame:
    """Return the timestamp and nested load of each zone's first ``limit`` documents in a time range."""
    load_only = when(col("demand").isNotNull(), struct(col("demand")[LOAD].alias(LOAD)))
    in_range = filter_iso_time_range(documents, start, end).select(
        ZONE, *DOCUMENT_ORDER, load_only.alias("demand")
    )
    return top_per_group(in_range, [ZONE], DOCUMENT_ORDER, limit, "row_no").select(
        ZONE, "row_no", TS, "demand"
    )


def monthly_demand_price(documents: DataFrame, months: int = 12) -> DataFrame:
    """Compute mean load and price for each zone's earliest months with data, rounded half to even."""
    timestamped = documents.where(col(TS).isNotNull())
    monthly = timestamped.groupBy(ZONE, month_label(col(TS)).alias("month_label")).agg(
        round_half_even(avg(_demand_value(LOAD)), 0).alias("avg_load_mw"),
        round_half_even(avg(_demand_value("price_actual")), 2).alias("avg_price"),
    )
    return top_per_group(monthly, [ZONE], ["month_label"], months)


def city_average_temperature(documents: DataFrame) -> DataFrame:
    """Compute mean temperature per zone and raw city name, ranked warmest first before the final rounding."""
    observations = documents.select(
        ZONE, inline(arrays_zip("weather.city", "weather.temp_c"))
    )
    city_means = observations.groupBy(ZONE, "city").agg(
        round_half_even(avg(known(col("temp_c"))), 8).alias("mean")
    )
    rank_window = Window.partitionBy(ZONE).orderBy(
        desc_nulls_last("mean"), asc_nulls_last("city")
    )
    return city_means.select(
        ZONE,
        row_number().over(rank_window).alias("warm_rank"),
        "city",
        round_half_even(col("mean"), 2).alias("avg_temp_c"),
    )


def peak_hours(documents: DataFrame, limit: int = 5) -> DataFrame:
    """Return each zone's highest finite loads, breaking ties by earliest timestamp and then lowest id."""
    loads = documents.select(
        ZONE, *DOCUMENT_ORDER, _demand_value(LOAD).alias("load_mw")
    ).where("load_mw IS NOT NULL")
    order_cols = [desc("load_mw"), asc_nulls_last(TS), "record_id"]
    return top_per_group(loads, [ZONE], order_cols, limit, "peak_rank").select(
        ZONE, "peak_rank", TS, "load_mw"
    )
