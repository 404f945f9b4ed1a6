"""Exploratory analysis jobs that merge the raw feeds into one table and compute summary statistics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattloom.functions.aggregates import pearson
from wattloom.operators import analysis
from wattloom.operators.cleaning import build_analysis_series
from wattloom.operators.profiling import null_profile
from wattloom.operators.quarantine import quarantine_unparseable_rows
from wattloom.operators.rolling import autocorrelation, moving_averages
from wattloom.operators.series import Series
from wattloom.runtime import run_concurrently, materialize
from wattloom.schema import (
    CITY,
    ENERGY_MEASURES,
    FEEDS,
    LOAD,
    SEQ,
    SOLAR_AND_WIND,
    TS,
    WEATHER_MEASURES,
    ZONE,
)
from wattloom.sources.tables import read_tables, write_table, write_tables
from wattloom.sources.versions import publish

log = logging.getLogger(__name__)

SUMMARY_LAGS = (1, 24, 168)
_SOLAR, _WIND = (f"generation_{source}" for source in SOLAR_AND_WIND)


def build_analysis_frame(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish and return ``analysis_frame``. Also publishes ``missing_cells`` (nulls per column) and ``quarantine``."""
    energy_feed, weather_feed = read_tables(spark, source, *FEEDS)
    df = build_analysis_series(energy_feed, weather_feed).rows.select(
        SEQ, ZONE, TS, *ENERGY_MEASURES, *WEATHER_MEASURES
    )
    quarantine = quarantine_unparseable_rows(energy_feed, "energy_feed").unionByName(
        quarantine_unparseable_rows(weather_feed, "weather_feed", col(CITY))
    )
    with publish(spark, output) as version:
        written = write_tables(
            {"analysis_frame": df, "quarantine": quarantine}, version
        )["analysis_frame"]
        null_counts = write_table(null_profile(written), version, "missing_cells")
    log.info(
        "%d cells of the analysis frame are still missing",
        null_counts.first().table_missing,
    )
    return written


def study_demand(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish the data for every chart in the study, plus ``findings`` (one row per zone). Returns ``findings``."""
    merged = build_analysis_series(
        *read_tables(spark, source, *FEEDS),
        [LOAD, "price_actual", _SOLAR, _WIND],
        ["temp_k"],
    )
    rows_with_load = merged.to_frame().where(col(LOAD).isNotNull())
    df = materialize(
        rows_with_load.withColumn("renewables", col(_SOLAR) + col(_WIND)),
        "analysis-frame",
    )
    builders = _study_tables(df)
    with publish(spark, output) as version:

        def build_and_write(name: str) -> DataFrame:
            return write_table(builders[name](), version, name)

        written = dict(
            zip(
                builders,
                run_concurrently(
                    spark, [partial(build_and_write, name) for name in builders]
                ),
                strict=True,
            )
        )
        return write_table(_summarize_findings(df, written), version, "findings")


def _study_tables(df: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    order_cols = (TS, SEQ)
    load_series = Series.of(df.select(ZONE, *order_cols, LOAD), [ZONE], order_cols)

    def build_binned_curve(
        x_col: str, y_col: str, bins: int, output_col: str
    ) -> DataFrame:
        return analysis.binned_mean(
            df.select(ZONE, col(x_col).alias("x"), col(y_col).alias("y")),
            bins,
            output_col,
        )

    return {
        "autocorrelation": lambda: autocorrelation(load_series, LOAD),
        "temperature_curve": lambda: build_binned_curve(
            "temp_c", LOAD, analysis.TEMPERATURE_BINS, "mean_load"
        ),
        "renewables_curve": lambda: build_binned_curve(
            "renewables", "price_actual", analysis.RENEWABLES_BINS, "mean_price"
        ),
        "moving_averages": lambda: moving_averages(load_series, LOAD).to_frame(),
        "smoothing": lambda: analysis.volatility_reduction(df, order=order_cols),
        "histogram": lambda: analysis.histogram(df),
        "period_means": lambda: analysis.resample(df),
        "yearly_means": lambda: analysis.yearly_means(df),
        "trend": lambda: analysis.trend(df),
        "seasonal_profile": lambda: analysis.seasonal_profile(df),
    }


def _summarize_findings(df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    def autocorr_at_lag(lag: int) -> Column:
        return F.max(when(col("lag_rows") == lag, col("autocorr"))).alias(
            f"autocorr_{lag}"
        )

    summaries = [
        analysis.distribution(df),
        analysis.daily_extremes(tables["seasonal_profile"]),
        tables["trend"].where("month_no = 0").select(ZONE, "trend_mw_per_year"),
        tables["autocorrelation"]
        .groupBy(ZONE)
        .agg(*map(autocorr_at_lag, SUMMARY_LAGS)),
        tables["smoothing"].select(ZONE, "reduction_pct"),
        df.groupBy(ZONE).agg(
            pearson(col(LOAD), col("temp_c")).alias("load_temp_r"),
            pearson(col("renewables"), col("price_actual")).alias("renewables_price_r"),
        ),
    ]
    return reduce(lambda acc, summary: acc.join(summary, ZONE, "left"), summaries)
