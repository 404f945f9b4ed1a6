"""Feature engineering: load lags, trailing means and calendar features.

Two sources of look-ahead bias are accepted. Gaps are interpolated using later values before the train/holdout
split, and the experiments use the actual temperature of the target hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    col,
    collect_list,
    count,
    desc,
    element_at,
    expr,
    get,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wattloom.functions.text import first_matching_label
from wattloom.functions.timestamps import (
    add_hours,
    calendar_parts,
    cyclical_encoding,
    timestamp_literal,
)
from wattloom.operators.cleaning import build_analysis_series, parse_energy_readings
from wattloom.operators.gaps import resample_hourly
from wattloom.operators.rolling import with_trailing_means
from wattloom.operators.rows import drop_null, top_per_group
from wattloom.operators.series import Series, apply_lookback_window
from wattloom.operators.skew import join_lookup
from wattloom.schema import LOAD, SEQ, TS, ZONE

HOLDOUT_START = "2018-01-01"
SPLIT = "split_name"

LAGS = {1: "load_lag1", 24: "load_lag24", 168: "load_lag168"}
MOVING_AVERAGES = {24: "load_ma24", 168: "load_ma168"}
MAX_LOOKBACK_ROWS = max(*LAGS, *MOVING_AVERAGES)
CALENDAR_FEATURES = (
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
)
LOAD_FEATURES = (*LAGS.values(), *MOVING_AVERAGES.values(), *CALENDAR_FEATURES)
EXPERIMENT_FEATURES = (*LOAD_FEATURES, "temp_c")

# Per-timestep inputs and sequence length for the recurrent model.
SEQUENCE_SIGNALS = (
    LOAD,
    "temp_c",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "is_weekend",
)
SEQUENCE_LENGTH = 24

# A forecast reads nine days of history: the one-week feature lookback plus a margin.
HISTORY_HOURS = 216


def calendar_features(ts: Column) -> dict[str, Column]:
    parts = calendar_parts(ts)
    values = [
        (parts["weekday"] >= 5).cast("int"),
        *cyclical_encoding(parts["hour"], 24),
        *cyclical_encoding(parts["weekday"], 7),
        *cyclical_encoding(parts["month"], 12),
    ]
    return dict(zip(CALENDAR_FEATURES, values, strict=True))


def _with_lag_and_rolling_features(rows: DataFrame, window: WindowSpec) -> DataFrame:
    with_lags = rows.withColumns(
        {name: F.lag(LOAD, lag).over(window) for lag, name in LAGS.items()}
    )
    return with_trailing_means(with_lags, window, col(LOAD), MOVING_AVERAGES, skip=1)


def with_load_features(series: Series) -> DataFrame:
    """Add ``LOAD_FEATURES`` to every row. No feature uses the current row's load."""
    return (
        apply_lookback_window(series, MAX_LOOKBACK_ROWS, _with_lag_and_rolling_features)
        .to_frame()
        .withColumns(calendar_features(col(TS)))
    )


def build_features_from_history(loads: Column, ts: Column) -> dict[str, Column]:
    """Build ``LOAD_FEATURES`` for hour ``ts`` from an array of the preceding hourly loads (at least one week)."""
    lags = {name: try_element_at(loads, lit(-lag)) for lag, name in LAGS.items()}
    means = {
        name: aggregate(
            F.slice(loads, -size, size), lit(0.0), lambda acc, load: acc + load
        )
        / size
        for size, name in MOVING_AVERAGES.items()
    }
    return lags | means | calendar_features(ts)


def _has_complete_features(features: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in (LOAD, *features)))


def _split_name(holdout_start: str) -> Column:
    return when(col(TS) < timestamp_literal(holdout_start), "train").otherwise("test")


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feature DataFrame into training and holdout sets."""
    return df.where(col(SPLIT) == "train"), df.where(col(SPLIT) == "test")


def build_hourly_load_grid(energy_feed: DataFrame) -> Series:
    """Resample each zone's raw load to a continuous hourly grid."""
    return resample_hourly(drop_null(parse_energy_readings(energy_feed, [LOAD]), [TS]))


def load_feature_frame(grid: Series, holdout_start: str = HOLDOUT_START) -> DataFrame:
    """Build the production model's features, labeling each hour as train, test or incomplete."""
    split_name = when(
        _has_complete_features(LOAD_FEATURES), _split_name(holdout_start)
    ).otherwise("incomplete")
    return with_load_features(grid).select(
        ZONE, TS, LOAD, *LOAD_FEATURES, split_name.alias(SPLIT)
    )


def experiment_feature_frame(
    energy_feed: DataFrame, weather_feed: DataFrame, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Return analysis rows with non-null load and ``EXPERIMENT_FEATURES``, labeled as train or test."""
    features_df = with_load_features(
        build_analysis_series(energy_feed, weather_feed, [LOAD], ["temp_k"])
    )
    complete_df = features_df.where(_has_complete_features(EXPERIMENT_FEATURES))
    return complete_df.select(
        SEQ,
        ZONE,
        TS,
        LOAD,
        *EXPERIMENT_FEATURES,
        _split_name(holdout_start).alias(SPLIT),
    )


def with_history(
    df: DataFrame, signals: Column, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add the signal arrays of the zone's previous ``length`` rows as ``history``, dropping rows with too few."""

    def add_history(rows: DataFrame, window: WindowSpec) -> DataFrame:
        timesteps = [
            F.lag("_signals", lag).over(window) for lag in range(length, 0, -1)
        ]
        return (
            rows.withColumn("_signals", signals)
            .withColumn("history", array(*timesteps))
            .drop("_signals")
        )

    rows = apply_lookback_window(
        Series.of(df, [ZONE], [TS, SEQ]), length, add_history
    ).to_frame()
    return rows.where(get("history", 0).isNotNull())


def get_recent_records(
    demand: DataFrame, hours: int = HISTORY_HOURS, key: str = ZONE
) -> DataFrame:
    """Return the records within ``hours`` of each series' latest timestamp, inclusive."""
    cutoffs = demand.groupBy(key).agg(add_hours(F.max(TS), -hours).alias("_start"))
    return (
        join_lookup(demand, cutoffs, [key])
        .where(col(TS) >= col("_start"))
        .drop("_start")
    )


def build_recent_hourly_grid(demand: DataFrame, key: str = ZONE) -> DataFrame:
    """Resample recent records hourly, with counts per hour (``n_records``) and per series (``zone_records``).

    ``is_short`` flags series with a week of records or less, which cannot be forecast.
    """
    grid = resample_hourly(
        get_recent_records(demand.select(key, TS, LOAD), key=key),
        keys=[key],
        span_hours=HISTORY_HOURS,
    )
    with_counts = grid.rows.withColumn(
        "zone_records", F.sum("n_readings").over(Window.partitionBy(key))
    )
    is_short = col("zone_records") <= MAX_LOOKBACK_ROWS
    return with_counts.select(
        key,
        TS,
        col("n_readings").alias("n_records"),
        LOAD,
        "zone_records",
        is_short.alias("is_short"),
    )


def build_next_hour_features(demand: DataFrame, key: str = ZONE) -> DataFrame:
    """Build features for the hour after each series' latest record. If unavailable, ``status`` gives the reason."""
    histories = (
        build_recent_hourly_grid(demand, key)
        .groupBy(key)
        .agg(
            F.max(TS).alias("_last_hour"),
            F.max("zone_records").alias("n_records"),
            F.max("is_short").alias("is_short"),
            sort_array(collect_list(struct(TS, LOAD)))[LOAD].alias("_loads"),
        )
    )
    loads = col("_loads")
    last_hour = col("_last_hour")
    forecast_ts = add_hours(last_hour, 1)
    status = first_matching_label(
        {
            "short_history": col("is_short"),
            "incomplete": F.size(loads) < MAX_LOOKBACK_ROWS,
            "ok": lit(True),
        }
    )
    features = [
        when(status == "ok", value).alias(name)
        for name, value in build_features_from_history(loads, forecast_ts).items()
    ]
    return histories.select(
        key,
        forecast_ts.alias("forecast_ts"),
        "n_records",
        status.alias("status"),
        *features,
    )


def build_backtest_features(demand: DataFrame) -> DataFrame:
    """Return load and features for the stored hours that can be predicted from earlier records alone.

    Both the target hour and the previous hour must be observed. An interpolated previous hour would leak the target.
    """

    def add_backtest_columns(rows: DataFrame, window: WindowSpec) -> DataFrame:
        is_observed = col("n_readings") > 0
        return _with_lag_and_rolling_features(
            rows.withColumn("_fair", is_observed & F.lag(is_observed).over(window)),
            window,
        )

    hourly = apply_lookback_window(
        resample_hourly(demand.select(ZONE, TS, LOAD)),
        MAX_LOOKBACK_ROWS,
        add_backtest_columns,
    ).to_frame()
    features_df = hourly.where("_fair").withColumns(calendar_features(col(TS)))
    return features_df.where(_has_complete_features(LOAD_FEATURES)).select(
        ZONE, TS, LOAD, *LOAD_FEATURES
    )


def get_latest_sequences(
    energy_feed: DataFrame, weather_feed: DataFrame, signals: Column
) -> DataFrame:
    """Return the signal ``history`` of each zone's latest 24 readings, with a ``status`` showing whether it is usable."""
    analysis_df = build_analysis_series(
        energy_feed, weather_feed, [LOAD], ["temp_k"]
    ).to_frame()
    latest_readings = top_per_group(
        analysis_df, [ZONE], [desc(TS), desc(SEQ)], SEQUENCE_LENGTH
    )
    timestep = struct(TS, SEQ, LOAD, signals.alias("signals"))
    status_conditions = {
        "short_history": count("*") < SEQUENCE_LENGTH,
        "incomplete": ~bool_and(_has_complete_features(["temp_c"])),
        "ok": lit(True),
    }
    sequences = (
        latest_readings.withColumns(calendar_features(col(TS)))
        .groupBy(ZONE)
        .agg(
            first_matching_label(status_conditions).alias("status"),
            sort_array(collect_list(timestep)).alias("_steps"),
        )
    )
    latest_step = element_at("_steps", -1)
    latest_cols = latest_step[TS].alias("latest_ts"), latest_step[LOAD].alias(
        "latest_load"
    )
    return sequences.select(
        ZONE, "status", *latest_cols, col("_steps.signals").alias("history")
    )
