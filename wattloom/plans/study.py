"""Plans for exploratory analysis of each zone's load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs import study
from wattloom.operators import analysis, rolling
from wattloom.operators.series import Series
from wattloom.runtime import materialize, create_scratch_folder
from wattloom.schema import FACT_TABLES, LOAD, TS, ZONE
from wattloom.sources.tables import read_table, read_tables


def _demand(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "energy_demand")


def _load_series(spark: SparkSession, folder: str) -> Series:
    return Series.of(_demand(spark, folder).select(ZONE, TS, LOAD), [ZONE], [TS])


def demand_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full demand analysis on the raw feeds and return summary metrics per zone."""
    return study.study_demand(spark, folder, create_scratch_folder(spark, "study"))


def load_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics, including skewness, for each zone's load."""
    return analysis.distribution(_demand(spark, folder))


def load_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of each zone's load with 60 equal-width bins."""
    return analysis.histogram(_demand(spark, folder))


def resample_load(spark: SparkSession, folder: str) -> DataFrame:
    """Resample load to daily and monthly means, including periods with no data."""
    return analysis.resample(_demand(spark, folder))


def yearly_mean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean load per zone and year."""
    return analysis.yearly_means(_demand(spark, folder))


def load_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each zone's monthly mean load."""
    return analysis.trend(_demand(spark, folder))


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's daily, weekly and yearly seasonal profiles."""
    return analysis.seasonal_profile(_demand(spark, folder))


def load_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the autocorrelation of each zone's load at lags of 1 to 192 rows."""
    return rolling.autocorrelation(_load_series(spark, folder), LOAD)


def load_lag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each load with its 24-row lag for a day-over-day scatter plot."""
    return (
        rolling.with_lag(_load_series(spark, folder), LOAD, 24, "load_lag24")
        .to_frame()
        .dropna(subset="load_lag24")
    )


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing moving averages of load over 24-row and 168-row windows."""
    return rolling.moving_averages(_load_series(spark, folder), LOAD).to_frame()


def volatility_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much a 24-row moving average reduces load volatility in January and February 2017."""
    return analysis.volatility_reduction(_demand(spark, folder))


def load_and_price_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlations of load with temperature and of price with solar and wind generation."""
    demand_df, generation_df, weather_df, sources_df = read_tables(
        spark, folder, *FACT_TABLES, "generation_sources"
    )
    pair_dfs = {
        "load_temp": analysis.temperature_and_load(demand_df, weather_df),
        "renewables_price": analysis.renewables_and_price(
            demand_df, generation_df, sources_df
        ),
    }
    return analysis.correlations(demand_df, pair_dfs)


def temperature_load_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean load per temperature bin to show the effect of heating and cooling demand."""
    pairs_df = analysis.temperature_and_load(
        *read_tables(spark, folder, "energy_demand", "weather_observations")
    )
    return analysis.binned_mean(
        materialize(pairs_df, "pairs"), analysis.TEMPERATURE_BINS, "mean_load"
    )


def renewables_price_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean price per bin of solar and wind generation."""
    tables = read_tables(
        spark, folder, "energy_demand", "energy_generation", "generation_sources"
    )
    pairs_df = analysis.renewables_and_price(*tables)
    return analysis.binned_mean(
        materialize(pairs_df, "pairs"), analysis.RENEWABLES_BINS, "mean_price"
    )
