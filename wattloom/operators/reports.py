"""The five standard reports on the relational store. Decimal results are exact and round half away from zero."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, max_by
from pyspark.sql.types import DecimalType

from wattloom.functions.aggregates import exact_mean
from wattloom.functions.numbers import exact_ratio
from wattloom.functions.timestamps import month_start
from wattloom.operators.rows import filter_iso_time_range, top_per_group
from wattloom.operators.skew import join_lookup
from wattloom.schema import AMOUNT_TYPE, DEMAND_MEASURES, LOAD, TS, ZONE

# Default preview range: the first and last hour of a single day.
PREVIEW_START = "2018-06-01 00:00:00"
PREVIEW_END = "2018-06-01 23:00:00"

MWH_PER_TWH = 1_000_000
WHOLE_MEGAWATTS = DecimalType(10, 0)
_TEMPERATURE_TYPE = DecimalType(6, 2)


def get_latest_records(demand: DataFrame) -> DataFrame:
    """Return the latest record and the record count (``n_records``) for each zone. Supports streaming input."""
    latest_measures = [max_by(name, TS).alias(name) for name in DEMAND_MEASURES]
    return demand.groupBy(ZONE).agg(
        F.max(TS).alias(TS), *latest_measures, count("*").alias("n_records")
    )


def get_latest_snapshot(
    demand: DataFrame, generation: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each zone's latest record with the mean temperature and total generation at the same timestamp.

    ``legacy_generation_mw`` counts generation once per reporting city, as older reports did.
    """
    join_keys = [ZONE, TS]
    details = generation.select(*join_keys, "generation_mw").unionByName(
        weather.select(*join_keys, "temp_c", lit(1).alias("_city")),
        allowMissingColumns=True,
    )
    latest = get_latest_records(demand).select(*join_keys, LOAD, "price_actual")
    total_generation = F.sum("generation_mw")
    n_cities = greatest(count("_city"), lit(1))
    totals = (
        join_lookup(details, latest.select(*join_keys), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            exact_mean(col("temp_c"), _TEMPERATURE_TYPE).alias("avg_temp_c"),
            total_generation.cast("decimal(20,0)").alias("total_generation_mw"),
            (total_generation * n_cities)
            .cast("decimal(20,0)")
            .alias("legacy_generation_mw"),
        )
    )
    return latest.join(totals, join_keys, "left")


def day_preview(
    demand: DataFrame,
    start: str = PREVIEW_START,
    end: str = PREVIEW_END,
    limit: int = 10,
) -> DataFrame:
    """Return each zone's first ``limit`` records between ``start`` and ``end``, inclusive."""
    first_records = top_per_group(
        filter_iso_time_range(demand, start, end), [ZONE], [TS], limit, "row_no"
    )
    return first_records.select(ZONE, "row_no", TS, LOAD, "price_actual")


def monthly_demand_price(demand: DataFrame, months: int = 12) -> DataFrame:
    """Return the monthly mean load and price for each zone's earliest months with data."""
    monthly = demand.groupBy(ZONE, month_start(col(TS)).alias("month_start")).agg(
        exact_mean(col(LOAD), WHOLE_MEGAWATTS).alias("avg_load_mw"),
        exact_mean(col("price_actual"), AMOUNT_TYPE).alias("avg_price"),
    )
    return top_per_group(monthly, [ZONE], ["month_start"], months)


def generation_mix(generation: DataFrame, sources: DataFrame) -> DataFrame:
    """Return renewable and non-renewable energy totals and shares per zone. Each input row counts as one hour."""
    classified = join_lookup(
        generation, sources.select("source_id", "is_renewable"), ["source_id"]
    )
    totals = classified.groupBy(ZONE, "is_renewable").agg(
        F.sum("generation_mw").alias("mwh")
    )
    totals = totals.withColumn("zone_mwh", F.sum("mwh").over(Window.partitionBy(ZONE)))
    return totals.select(
        ZONE,
        "is_renewable",
        exact_ratio(col("mwh"), lit(MWH_PER_TWH), DecimalType(20, 2)).alias(
            "total_twh"
        ),
        exact_ratio(col("mwh") * 100, col("zone_mwh"), DecimalType(20, 1)).alias(
            "pct_of_total"
        ),
    )


def peak_hours_with_weather(
    demand: DataFrame, weather: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each zone's highest loads among timestamps with weather data, breaking ties by earliest timestamp."""
    mean_specs = {
        "avg_temp_c": ("temp_c", _TEMPERATURE_TYPE),
        "avg_humidity": ("humidity", DecimalType(5, 0)),
    }
    weather_totals = weather.groupBy(ZONE, TS).agg(
        *[F.sum(name).alias(f"sum_{name}") for name, _ in mean_specs.values()],
        *[count(name).alias(f"n_{name}") for name, _ in mean_specs.values()],
    )
    load_with_weather = demand.select(ZONE, TS, LOAD).join(weather_totals, [ZONE, TS])
    peaks = top_per_group(
        load_with_weather, [ZONE], [desc(LOAD), TS], limit, "peak_rank"
    )
    # Exact division is slow, so defer it until only the peak rows remain.
    for mean_col, (name, data_type) in mean_specs.items():
        peaks = peaks.withColumn(
            mean_col, exact_ratio(col(f"sum_{name}"), col(f"n_{name}"), data_type)
        )
    return peaks.select(ZONE, "peak_rank", TS, LOAD, *mean_specs)
